"""Each text operator on small tables built here, against its plain version or an exact round trip.

All texts, urls and credentials are made up for these tests.
"""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardvault.llm import (bpe, decontamination, near_duplicates, repeated_bytes, secrets, sentence_spans, token_frames,
                           toxicity, url_filter, vector_search)
from cardvault.session import scratch_dir
from tests.llm import brute_force as plain

WORDS = "one two three four five six seven eight nine ten red blue green Été straße 北京 ok".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(draw, count):
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(count))


def corpus():
    """Texts with copies, near copies, shared passages, nulls, empty, blank and one very long text."""
    draw = random.Random(5)
    texts = [words(draw, draw.randrange(1, 150)) for _ in range(40)]
    passage = words(draw, 90)
    texts += [texts[3], texts[3], texts[4] + " end", f"{passage} {texts[5]}", f"{texts[6]} {passage}", passage * 2]
    texts += [None, "", " \t\n", "x", words(draw, 30_000), "ok " * 500, "a b <|endoftext|> ć \U0001F600"]
    return [(i, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in corpus()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(table, column):
    return {row.doc_id: row[column] for row in table.collect()}


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = ["http://example.com/en/a?x#y", "https://WWW.Example.com/en/", "http://a.net/fr/x", "http://net/es/", "x.com/en/", None, "",
            "http://notexample.com/en/", "http://a.org", "ftp://a.com", "http://a.com?x=/en/", "http://a.com/#/", "://b.net/es/?q", "http://é.net/fr/"]
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate(urls + urls)], "page_id long, url string, judged string")
    found = url_filter.judge_urls(pages, url_filter.CRAWL_RULES).collect()
    assert len(found) == 2 * len(urls)
    for row in found:
        assert tuple(row.judged) == plain.judge(row.url, url_filter.CRAWL_RULES)


def test_colliding_digests_are_told_apart(monkeypatch, tmp_path):
    monkeypatch.setattr(url_filter.xxhash, "xxh64_intdigest", lambda key: len(key))
    path = tmp_path / "rules"
    path.write_bytes(url_filter.DigestArray.content([("block", "a.com", "/"), ("allow", "b.com", "/")]))
    known = url_filter.DigestArray(str(path))
    a, b, c = known.find([b"a.com/", b"b.com/", b"c.com/"])
    assert (known.blocks[a], known.blocks[b], c) == (1, 0, -1)


def test_repeated_passages_keep_their_first_copy(spark, nothing):
    draw = random.Random(9)
    own = [". ".join(words(draw, 9) for _ in range(6)) + "." for _ in range(4)]
    passage = ". ".join(words(draw, 9) for _ in range(8)) + "."
    texts = [f"{own[0]} {passage}", f"{own[1]} {passage} {own[2]}", passage, f"{own[3]} Short line. Short line.", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(sentence_spans.remove_repeated_passages(table), "cleaned")
    assert found[0].text == texts[0] and found[3].text == texts[3]
    assert passage not in found[1].text and own[1] in found[1].text and own[2] in found[1].text
    assert found[2].text.strip() == "" and found[2].n_removed == found[2].n_sentences == 8
    assert found[4].text == found[5].text == ""
    assert sentence_spans.remove_repeated_passages(nothing).count() == 0


HAN = "".join(map(chr, range(0x4E00, 0x5E00)))


@pytest.mark.parametrize("letters, space, count, end", [("abcdefghijklmnopqrstuvwxyz", " ", 60, ""), (HAN, "", 40, ""), (HAN, "", 40, "。")])
def test_a_passage_in_running_text_is_found_at_any_offset(spark, letters, space, count, end):
    draw = random.Random(3)

    def running(count):
        return space.join("".join(draw.choice(letters) for _ in range(4)) + end * (i % 3 == 2) for i in range(count))

    passage = running(count)
    texts = [running(30) + space + passage + space + running(30)]
    texts += [running(before) + space + passage + space + running(40) for before in range(1, 26)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(sentence_spans.remove_repeated_passages(table), "cleaned")
    assert found[0].text == texts[0]
    for doc, text in enumerate(texts[1:], 1):
        before, _, after = text.partition(passage)
        assert found[doc].text.startswith(before) and found[doc].text.endswith(after)
        assert len(found[doc].text) - len(before) - len(after) < 0.5 * len(passage)


def test_vector_search_is_exact(spark):
    draw = random.Random(3)
    rows = [(i, [draw.randrange(-50, 50) for _ in range(8)]) for i in range(400)]
    rows += [(i, rows[7][1]) for i in range(400, 440)]
    odd = [(900, None), (901, [1, None]), (None, [1] * 8), (902, []), (903, [1, 2]), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    found = vector_search.exact_top_k(table.filter("vec_id % 20 = 0"), table, 5)
    expected = plain.top_k([r for r in rows if r[0] % 20 == 0], rows, 5)
    assert sorted(tuple(row) for row in found.collect()) == expected
    assert vector_search.exact_top_k(table.limit(0), table, 5).count() == 0


def test_vector_search_prunes_clusters(monkeypatch):
    """Vectors in tight groups form trees, and many pairs of them are never scored."""
    draw = np.random.default_rng(4)
    points = np.round(np.repeat(draw.normal(0, 500, (40, 8)), 100, 0) + draw.normal(0, 5, (4000, 8)))
    search = vector_search._Search(np.arange(0, 4000, 10), points[::10], np.arange(4000), points, 5)
    scored, compare = [], search.compare
    monkeypatch.setattr(search, "compare", lambda queries, rows: (scored.append(len(queries) * len(rows)), compare(queries, rows)), raising=False)
    search.meet(vector_search.CoverTree(points[::10], np.arange(400)), vector_search.CoverTree(points, np.arange(4000)))
    assert 0 < sum(scored) < 0.6 * 400 * 4000
    for query, (scores, _) in zip(range(0, 4000, 10), search.best):
        assert scores.tolist() == sorted(np.delete(points @ points[query], query))[:-6:-1]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.no_truncation()
    found.no_padding()
    return found


def test_encoding_equals_the_library(documents, nothing, tokenizer):
    found = bpe.decode(bpe.encode(documents)).collect()
    for row in found:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert len(found) == len(corpus()) and bpe.encode(nothing).count() == 0


def test_token_files_are_read_back_in_order(spark, documents, nothing, tokenizer):
    files = token_frames.write_token_frames(documents, f"{scratch_dir(spark, 'test')}/files", end_id=2)
    found, start = {row.doc_id: row for row in token_frames.read_token_frames(files).collect()}, 0
    for doc, text in corpus():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[doc].start == start and bytes(found[doc].tokens) == b"".join(i.to_bytes(4, "little") for i in ids)
        start += len(ids)
    assert [row.doc_id for row in token_frames.read_token_frames(files, [7]).collect()] == [7]
    empty = token_frames.write_token_frames(nothing, f"{scratch_dir(spark, 'test')}/files")
    assert token_frames.read_token_frames(empty).count() == 0


def test_benchmark_passages_are_found(spark, documents, nothing):
    texts = dict(corpus())
    items = [("a", " ".join(texts[8].split()[:14])), ("b", texts[45][:200].upper()), ("c", "x"), ("d", None), ("e", "  "), (None, "x"), ("f", "no such words here")]
    table = spark.createDataFrame(items, "item_id string, text string")
    found = by_id(decontamination.find_benchmark_passages(documents, table), "contamination")
    for doc, (n, hit, own) in plain.benchmark_passages(corpus(), [i for i in items if i[0]]).items():
        assert (found[doc].n_words, found[doc].n_hit, found[doc].item_ids) == (n, hit, own)
    assert decontamination.find_benchmark_passages(nothing, table).count() == 0
    assert max(x.n_hit for x in by_id(decontamination.find_benchmark_passages(documents, table.limit(0)), "contamination").values()) == 0


def test_secrets_of_known_and_random_form(spark, nothing):
    draw = random.Random(1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(draw.choice(letters) for _ in range(48)) for _ in range(20)]
    texts = [f"é the key {key} is here" for key in keys]
    texts += ["aaaaaaaaaaaa1111111111111111bbbbbbbbbbbbbbbb", "item-0001-0002-0003-0004-0005-0006-0007-0008"]
    texts += ["\U0001F600 password = 'hunter2hunter2' API-key: abcdefgh1 secret:short", "AKIA" + "Z9" * 8 + " AKIASHORT", "x" + "0a" * 20, "Token=" + "ab" * 40, None, ""]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        known = [(s.start, s.kind, s.end) for s in row.secrets if s.kind != "random"]
        assert known == [(start, kind, end) for start, _, kind, end in plain.known_secrets(row.text)]
        added = [row.text[s.start:s.end] for s in row.secrets if s.kind == "random"]
        assert added == ([keys[row.doc_id]] if row.doc_id < 20 else [])
    redacted = secrets.find_secrets(spark.createDataFrame([(1, texts[22])], "doc_id long, text string")).select(secrets.redact("text", "secrets")).first()[0]
    assert "hunter2" not in redacted and redacted.startswith("\U0001F600 <secret>") and redacted.endswith("secret:short")
    assert secrets.find_secrets(nothing).count() == 0


def test_toxicity_is_learnt_from_words(spark, nothing):
    draw = random.Random(2)
    rows = [(i, words(draw, 40) + (" vile7 " if i % 4 == 0 else " ") + words(draw, 40), "en", int(i % 4 == 0)) for i in range(1600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train_toxicity_model(table.filter("doc_id < 1200"), table.select("doc_id", "toxic"))
    found = toxicity.score_toxicity(table.filter("doc_id >= 1200"), model).collect()
    right = sum((row.toxicity.score >= toxicity.CUT) == bool(row.toxic) for row in found)
    assert right >= 0.95 * len(found) == 380
    odd = spark.createDataFrame([(1, None, None), (2, "", "xx")], "doc_id long, text string, lang string")
    assert all(0 <= row.toxicity.score < toxicity.CUT for row in toxicity.score_toxicity(odd, model).collect())
    untrained = toxicity.train_toxicity_model(table, table.limit(0))
    assert toxicity.score_toxicity(nothing, untrained).count() == 0


def test_scores_rounded_to_zero_or_one_are_calibrated(spark):
    model = toxicity.ToxicityModel.fresh()
    model.vectors[:], model.weights[:], model.bias = 0, 1, -1000.0
    for parts in model.filters.values():
        parts[:] = 1
    buckets, _ = toxicity.hashed_words(pa.array(["vile"]))
    model.vectors[buckets[0]] = 10
    texts = spark.createDataFrame([(i, ("vile " if i % 2 else "kind ") * 3, "en") for i in range(40)], "id long, text string, language string")
    assert {row.toxicity.score for row in toxicity.score_toxicity(texts, model).collect()} == {0.0, 1.0}
    toxicity._calibrate(model, texts, texts.select("id", (F.col("id") % 2).alias("toxic")))
    assert model.bias == pytest.approx(-1000 + np.log(toxicity.CUT / (1 - toxicity.CUT)))
    assert all(row.toxicity.toxic == bool(row.id % 2) for row in toxicity.score_toxicity(texts, model, language="language").collect())


def test_toxicity_is_learnt_from_the_end_of_long_texts(spark):
    draw = random.Random(6)
    rows = [(i, words(draw, 30 if i % 4 else 2100) + " vile7" * (i % 8 == 0), "en", int(i % 8 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").repartition(4)
    model = toxicity.train_toxicity_model(table.filter("doc_id < 300"), table.select("doc_id", "toxic"))
    found = toxicity.score_toxicity(table.filter("doc_id >= 300"), model).collect()
    assert sum((row.toxicity.score >= toxicity.CUT) == bool(row.toxic) for row in found) >= 97


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_copies_are_grouped(spark, size, percent):
    """Chains of edited copies, a crowd around one text, and texts that share a passage only."""
    draw = random.Random(size)
    rows = corpus()[:-3]
    base = words(draw, 150).split()
    for _ in range(60):
        copy = list(base)
        for at in sorted(draw.sample(range(len(copy)), draw.randrange(7)), reverse=True):
            del copy[at]
        rows.append((len(rows), " ".join(copy)))
    chain = words(draw, 80).split()
    for step in range(8):
        rows.append((len(rows), " ".join(chain[2 * step:] + [f"new{i}" for i in range(2 * step)])))
    draw.shuffle(rows)
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=size, percent=percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == plain.near_groups(rows, size, percent)


@pytest.mark.parametrize("seed", [1, 2])
def test_strangers_to_the_centre_of_a_crowd_find_each_other(spark, seed):
    """Copies of one text with words replaced, added, dropped or cut off, many of them too far from the original."""
    draw = random.Random(seed)
    base, rows = words(draw, 120).split(), []
    spots = draw.sample(range(120), 20)
    for doc in range(250):
        copy = list(base)
        for at in sorted(draw.sample(spots, draw.randrange(9)), reverse=True):
            copy[at:at + 1] = draw.choice([[], [], ["new"], [f"new{doc}"], [copy[at], "more"]])
        rows.append((doc, " ".join(copy[draw.choice([0, 0, 0, 12, 20]):])))
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == plain.near_groups(rows, 3, 85)


def test_one_document_of_each_group_stays(spark, nothing):
    text = words(random.Random(4), 30)
    rows = [(1, text, "a"), (2, text, "b"), (3, None, "c"), (4, None, "d"), (5, "other", "e"), (5, "other", "e"), (None, text, "f")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, set_id string"))
    assert sorted((r.doc_id or 0, r.set_id) for r in kept.collect()) == [(0, "f"), (1, "a"), (3, "c"), (4, "d"), (5, "e")]
    assert near_duplicates.drop_near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("length", [1, 40, 400])
def test_repeated_bytes_are_trimmed(spark, keep_first, length):
    rows = [row for row in corpus() if len(row[1] or "") < 5000]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(repeated_bytes.trim_repeated_passages(table, length=length, keep_first=keep_first), "trimmed")
    for doc, (kept, removed, spans) in plain.trimmed(rows, length, keep_first).items():
        assert (hashlib.sha256(found[doc].kept).digest(), found[doc].n_removed, found[doc].n_spans) == (hashlib.sha256(kept).digest(), removed, spans)


def test_no_documents_no_trimmed_rows(nothing):
    assert repeated_bytes.trim_repeated_passages(nothing).count() == 0
