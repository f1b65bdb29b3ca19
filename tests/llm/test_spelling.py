"""Spelling variants of small texts made up for these tests, against a plain comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from cardvault.llm import spelling
from cardvault.llm.spelling import group_spelling_variants, near_words, one_edit_pairs


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def vocabulary(seed, count, letters="abé"):
    draw = random.Random(seed)
    return sorted({"".join(draw.choice(letters) for _ in range(draw.randrange(9))) for _ in range(count)})


@pytest.mark.parametrize("seed", range(5))
def test_composition_accepts_the_pairs_one_edit_apart(seed):
    words = vocabulary(seed, 150)
    expected = {tuple(sorted((a, b), key=lambda w: (len(w), w))) for a in words for b in words if near(a, b)}
    assert one_edit_pairs(words) == expected


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_divided_parts_lose_no_pair(spark, crowd):
    words = [word for word in vocabulary(9, 300) if word]
    table = spark.createDataFrame([(word, i) for i, word in enumerate(words)], "word string, n long")
    found = sorted((row.word, row.near, words[row.near_n]) for row in near_words(table, crowd=crowd).collect())
    assert found == sorted((a, b, b) for a in words for b in words if near(a, b))


def test_variants_lead_to_their_root(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 50)
    counts = {"letters": 130, "leters": 26, "lettres": 4, "leterz": 5, "Letters": 1, "straße": 30, "strasse": 5, "strase": 5, "short": 90, "shorts": 5,
              "bridge": 6, "bridgé": 30, "bridgè": 30}
    words = [word for word, n in counts.items() for _ in range(n)]
    random.Random(1).shuffle(words)
    texts = [" ".join(words[:200]), "1-2;".join(words[200:]), None, "", "x" * 1000, " \n", "北京"]
    table = spark.createDataFrame([(i, text, "y") for i, text in enumerate(texts)], "doc_id long, text string, word string")
    found = {row.word: tuple(row)[1:] for row in group_spelling_variants(table).collect()}

    counted = Counter(word.lower() for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    known = {word: n for word, n in counted.items() if len(word) >= 6 and n >= 5}
    assert found == {
        "letters": (None, "letters", 131, 1, None), "leters": ("letters", "letters", 26, 2, 131), "leterz": ("leters", "letters", 5, 1, 26),
        "straße": (None, "straße", 30, 1, None), "strase": ("straße", "straße", 5, 2, 30), "strasse": (None, "strasse", 5, 1, None),
        "shorts": (None, "shorts", 5, 0, None), "bridge": ("bridgè", "bridgè", 6, 2, 30), "bridgé": (None, "bridgé", 30, 2, None),
        "bridgè": (None, "bridgè", 30, 2, None)}
    assert {word: row[2] for word, row in found.items()} == known
    assert group_spelling_variants(table.limit(0)).count() == 0
