"""Brute-force checks for the near-hash search, identity groups and approximate aggregates."""

import random

import pytest
from pyspark.sql import functions as F

from cardvault.operators import hamming
from cardvault.plans import analytics


def rand_hash(rng):
    return f"{rng.getrandbits(64):016x}"


def flip(h, bits, rng):
    v = int(h, 16)
    for b in rng.sample(range(64), bits):
        v ^= 1 << b
    return f"{v:016x}"


def test_distant_hashes_are_dropped_where_they_meet(spark):
    hashes = spark.createDataFrame([("a", [1, 2, 3, 4]), ("b", [1, 2, 3, 5]), ("c", [1, 9999, 7777, 5])], "id string, bands array<int>")
    pairs = hamming.near_pairs(hashes, hashes)
    assert {tuple(row) for row in pairs.collect()} == {("a", "a", 0), ("b", "b", 0), ("c", "c", 0), ("a", "b", 1), ("b", "a", 1)}
    # Their number grows with the square of the table, so the join itself has to drop them.
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert all("bit_count" in line for line in plan.splitlines() if "Join Inner" in line)


def test_approximate_quantiles_within_bounds(spark, small_root):
    from cardvault.sources.tables import read_table

    prices = read_table(spark, small_root, "price_point")
    keys = ["market", "source", "grading_company", "grade", "currency"]
    approx = analytics.price_quantiles_approx(prices).collect()
    groups = {}
    for r in prices.select(*keys, "price").collect():
        groups.setdefault(tuple(r[k] for k in keys), []).append(r["price"])
    for r in approx:
        values = sorted(groups[tuple(r[k] for k in keys)])
        n = len(values)
        assert r["n"] == n
        tol = max(1, int(0.01 * n))
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact_rank = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks, col
            assert min(abs(k - exact_rank) for k in ranks) <= tol + 1, (col, r)


def test_distinct_printings_estimate(spark, small_root):
    from cardvault.sources.tables import read_table

    prices = read_table(spark, small_root, "price_point")
    exact = {(r.source, r.market): r.n for r in prices.filter(F.col("printing_id").isNotNull())
             .groupBy("source", "market").agg(F.countDistinct("printing_id").alias("n")).collect()}
    for r in analytics.priced_printings_approx(prices).collect():
        want = exact[(r.source, r.market)]
        if want < 1000:
            assert r.printings == want
        else:
            assert abs(r.printings - want) <= 0.05 * want


@pytest.mark.parametrize("pos,size", [(0, 30), (25, 10), (10_000, 30)])
def test_card_slice_matches_sorted_order(spark, small_root, pos, size):
    from cardvault.sources.tables import read_table

    cards = read_table(spark, small_root, "card")
    ordered = sorted(((r.number is None, r.number or "", r.id) for r in cards.collect()))
    want = [(i + 1, None if o[0] else o[1]) for i, o in enumerate(ordered)][pos:pos + size]
    got = sorted((r["rank"], r["number"]) for r in analytics.card_batch_slice(cards, pos, size).collect())
    assert got == want
