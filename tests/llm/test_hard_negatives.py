"""Hard negatives of small tables made up for these tests, against a plain search of all pairs."""

import random

import numpy as np
import pytest

from cardvault.llm import hard_negatives
from cardvault.llm.hard_negatives import SortedLists, mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, anchor string"


def plain(rows, positives, negatives, low, high):
    rows, found = {id_: (label, vector) for id_, label, vector in rows}, []
    for anchor in (id_ for id_ in rows if id_ % 10 == 0):
        label, own = rows[anchor]
        scored = sorted((-sum(x * y for x, y in zip(own, vector)), id_, other) for id_, (other, vector) in rows.items() if id_ != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:positives]:
            good = [row for row in scored if row[2] != label and low * -score <= 100 * -row[0] <= high * -score][:negatives]
            found += [(anchor, positive, rank, id_, -score, -other) for rank, (other, id_, _) in enumerate(good, 1)]
    return sorted(found)


@pytest.mark.parametrize("block, spread", [(1 << 14, 40), (50, 40), (50, 2)])
def test_negatives_equal_a_search_of_all_pairs(spark, monkeypatch, block, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    draw = random.Random(spread)
    rows = [(i, draw.choice([0, 0, 0, 1, 2]), [draw.randrange(-spread, spread + 1) for _ in range(6)]) for i in range(300)]
    rows += [(i, 1, rows[20][2]) for i in range(300, 330)] + [(330, 7, [0] * 6), (340, 2, [0] * 6)]
    odd = [(900, None, [1] * 6), (910, 1, None), (920, 1, [1, None]), (None, 1, [1] * 6), (930, 1, []), (940, 1, [5, 5]), rows[10], rows[7]]
    table = spark.createDataFrame([(*row, "x") for row in rows + odd], SCHEMA)
    found = mine_hard_negatives(table, table.vec_id % 10 == 0, positives=3, negatives=4)
    assert sorted(tuple(row) for row in found.collect()) == plain(rows, 3, 4, 30, 90)
    assert mine_hard_negatives(table.limit(0), table.vec_id % 10 == 0).count() == 0


def test_the_search_stops_early():
    """Where a few components carry most of the length, the threshold ends a search before most vectors are scored."""
    draw = np.random.default_rng(1)
    points = (draw.normal(0, 1, (5000, 16)) * 500 / 2 ** np.arange(16)).astype(np.int64)
    lists = SortedLists(np.arange(5000), np.zeros(5000), points)
    for anchor in points[:20]:
        (places, scores), = lists.search(anchor, np.ones(5000, bool), np.array([-np.inf]), np.array([np.inf]), 5)
        assert scores.tolist() == sorted(points @ anchor)[:-6:-1]
    assert lists.scored < 20 * 5000 / 2
