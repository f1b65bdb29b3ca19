"""The backfill in calls: the same rows and tables wherever it stops. All names, ids and prices here are made up."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from cardvault.plans.backfill_calls import BackfillState, run_price_backfill
from cardvault.session import scratch_dir
from cardvault.sources.tables import Tables
from tests.builders import T0, rows_df


def outcome(spark, root, state):
    now = BackfillState(spark, root, state)
    printings = now.printings().withColumn("external_ids", F.map_entries("external_ids"))
    return [sorted(map(repr, rows.collect())) for rows in (now.calls(), printings, now.prices())]


def test_stops_and_failures_change_nothing(spark, small_root):
    whole, parts = scratch_dir(spark, "whole"), scratch_dir(spark, "parts")
    calls = run_price_backfill(spark, small_root, whole).orderBy("call_no").collect()
    total = Tables(spark, small_root).card.count()
    assert [c.pos for c in calls] == [min(30 * c.call_no, total) for c in calls] and calls[-1].done and calls[-1].processed < 30
    assert sum(c.products for c in calls) > 0 and sum(c.prices for c in calls) > 0
    for n in (1, 0):
        assert run_price_backfill(spark, small_root, parts, calls=1).count() == 2 - n
    # What a failed run has written is never read.
    left = BackfillState(spark, small_root, parts)
    left.printings().write.parquet(f"{parts}/{left.ledger.new_part()}/card_printing.parquet")
    run_price_backfill(spark, small_root, parts)
    assert outcome(spark, small_root, parts) == outcome(spark, small_root, whole)
    steps = len(left.ledger.parts())
    run_price_backfill(spark, small_root, parts)
    assert len(left.ledger.parts()) == steps


def listing(id_, name, tcg=None, loose=None):
    return {"id": id_, "product-name": name, "console-name": "One Piece Japanese" if tcg is None else "One Piece", "tcg-id": tcg, "loose-price": loose,
            "manual-only-price": None, "graded-price": None, "box-only-price": None, "bgs-10-price": None, "condition-17-price": None,
            "condition-18-price": None}


def test_later_calls_replace_and_numbers_repeat(spark, tmp_path):
    root = str(tmp_path / "tables")
    numbers = [f"KX01-{i:03d}" for i in range(60)]
    numbers[3] = numbers[2]  # two cards with one number
    cards = [{"id": f"card{i:02d}", "set_id": "s", "number": n, "name": "x", "colors": [], "created_at": T0} for i, n in enumerate(numbers)]
    known = {"id": "known", "card_id": "card00", "language": "EN", "variant": "normal", "is_exclusive": False, "external_ids": {}, "created_at": T0,
             "origin": "STANDARD", "tcgplayer_id": "77"}

    def price(id_, source, value):
        return {"id": id_, "printing_id": "known", "market": "EN", "source": source, "price": Decimal(value), "currency": "USD", "captured_at": T0, "created_at": T0}

    def answer(code, minutes, products, error=None, run="r"):
        return {"run_id": run, "batch_no": 1, "code": code, "error": error, "fetched_at": T0 + dt.timedelta(minutes=minutes), "products": products}

    answers = [
        answer("KX01-000", 9, [listing("1", "Hero KX01-000", "77", "100")]),
        answer("KX01-000", 3, [listing("1", "Hero KX01-000", "77", "999")]),  # an older answer
        answer("KX01-002", 1, [listing("2", "Twin KX01-002", loose="200")]), answer("KX01-002", 1, [listing("2", "Twin KX01-002", loose="200")]),
        answer("KX01-005", 1, None, "timeout"),
        answer("KX01-040", 1, [listing("3", "Hero KX01-040", "77", "300"), listing("4", "Other KX99-001", "77", "400")])]
    for name, rows in (("card", cards), ("card_printing", [known]), ("price_response", answers),
                       ("price_point", [price("old", "PRICECHARTING", 5), price("other", "CARDMARKET", 6)])):
        rows_df(spark, name, rows).write.parquet(f"{root}/{name}.parquet")

    state = scratch_dir(spark, "calls")
    calls = run_price_backfill(spark, root, state, calls=1).collect()
    assert [tuple(c) for c in calls] == [(1, 0, 30, 3, 2, 3, 1, 30, 60, False)]
    now = BackfillState(spark, root, state)
    assert sorted((p.printing_id == "known", p.source, float(p.price)) for p in now.prices().collect()) == [
        (False, "PRICECHARTING", 2.0), (False, "PRICECHARTING", 2.0), (True, "CARDMARKET", 6.0), (True, "PRICECHARTING", 1.0)]
    calls = run_price_backfill(spark, root, state).orderBy("call_no").collect()
    assert [tuple(c) for c in calls[1:]] == [(2, 30, 30, 1, 0, 1, 0, 60, 60, False), (3, 60, 0, 0, 0, 0, 0, 60, 60, True)]
    assert sorted(float(p.price) for p in now.prices().filter("printing_id = 'known'").collect()) == [3.0, 6.0]
    assert now.printings().count() == 2 and os.path.isdir(state)
