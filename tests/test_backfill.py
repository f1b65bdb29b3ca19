"""Price backfill scenarios: routing, listing printings, replacement across batches."""

import datetime as dt
from decimal import Decimal

from cardvault.plans import backfill as bf
from tests.builders import rows_df

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def listing(_id, name, console="Corsair Cards", tcg=None, loose=None, graded=None, box=None, bgs=None):
    return {"id": _id, "product-name": name, "console-name": console, "tcg-id": tcg, "loose-price": loose,
            "manual-only-price": None, "graded-price": graded, "box-only-price": box, "bgs-10-price": bgs,
            "condition-17-price": None, "condition-18-price": None}


def response(run, batch, code, products, minutes=0, error=None):
    return {"run_id": run, "batch_no": batch, "code": code, "error": error,
            "fetched_at": T0 + dt.timedelta(minutes=minutes), "products": products}


def setup(spark):
    cards = rows_df(spark, "card", [{"id": "c1", "set_id": "s", "number": "OP01-016", "name": "Mira", "colors": []}])
    printings = rows_df(spark, "card_printing", [
        {"id": "p1", "card_id": "c1", "language": "EN", "variant": "normal", "tcgplayer_id": "777",
         "is_exclusive": False, "external_ids": {}, "origin": "STANDARD"}])
    prices = rows_df(spark, "price_point", [
        {"id": "x1", "printing_id": "p1", "market": "EN", "source": "PRICECHARTING", "price": Decimal("1.00"),
         "currency": "USD", "captured_at": T0},
        {"id": "x2", "printing_id": "p1", "market": "EN", "source": "TCGPLAYER", "price": Decimal("2.00"),
         "currency": "USD", "captured_at": T0}])
    return cards, printings, prices


def test_jp_listing_with_known_marketplace_id_gets_its_own_printing(spark):
    cards, printings, _ = setup(spark)
    resp = rows_df(spark, "price_response", [response("r", 0, "OP01-016", [
        listing("9", "Mira [Manga] OP01-016", console="Corsair Cards Japanese", tcg="777", loose="1999"),
        listing("8", "Mira OP01-016", tcg="777", loose="500")])])
    routes = {r.pos: (r.route, r.printing_id, r.source_ref) for r in bf.listing_resolve(resp, printings, cards).collect()}
    assert routes[0] == ("card", None, "pricecharting:9")
    assert routes[1] == ("tcgplayer", "p1", None)
    new = bf.listing_printing_upsert(resp, printings, cards).first()
    assert (new.source_ref, new.language, new.variant, new.origin, new.set_id) == (
        "pricecharting:9", "JP", "manga", "STANDARD", None)


def test_unpriced_listing_still_clears_old_backfill_prices(spark):
    cards, printings, prices = setup(spark)
    resp = rows_df(spark, "price_response", [response("r", 0, "OP01-016", [listing("8", "Mira OP01-016", tcg="777")])])
    out = bf.price_replace(prices, resp, printings, cards).collect()
    assert [(r.source, r.price) for r in out] == [("TCGPLAYER", Decimal("2.00"))]


def test_later_batch_replaces_earlier_one_even_if_unpriced(spark):
    cards, printings, prices = setup(spark)
    resp = rows_df(spark, "price_response", [
        response("r", 0, "OP01-016", [listing("8", "Mira OP01-016", tcg="777", loose="1999", box="5000",
                                              graded="0", bgs="-1")]),
        response("r", 1, "OP01-016", [listing("8", "Mira OP01-016", tcg="777", loose="100")], minutes=5)])
    fresh = sorted((r.grading_company, r.grade, r.price) for r in bf.price_backfill(resp, printings, cards).collect())
    assert fresh == [(None, None, Decimal("1.00"))]
    first_only = resp.filter("batch_no = 0")
    fresh0 = sorted((r.grading_company or "", r.price) for r in bf.price_backfill(first_only, printings, cards).collect())
    assert fresh0 == [("", Decimal("19.99")), ("PSA", Decimal("50.00"))]


def test_second_backfill_changes_nothing(spark):
    cards, printings, prices = setup(spark)
    resp = rows_df(spark, "price_response", [response("r", 0, "OP01-016", [
        listing("8", "Mira OP01-016", tcg="777", loose="1999"), listing("9", "Mira [Alt] OP01-016", loose="10")])])
    once = bf.price_replace(prices, resp, printings, cards)
    cols = ["id", "printing_id", "market", "source", "grading_company", "grade", "price", "currency", "captured_at"]
    first = sorted(tuple(r) for r in once.select(*cols).collect())
    snapshot = rows_df(spark, "price_point", [r.asDict() for r in once.select(*cols).collect()])
    twice = bf.price_replace(snapshot, resp, printings, cards)
    assert sorted(tuple(r) for r in twice.select(*cols).collect()) == first


def test_failed_call_and_report(spark):
    cards, printings, _ = setup(spark)
    resp = rows_df(spark, "price_response", [
        response("r", 0, "OP01-016", [listing("8", "Mira OP01-016", tcg="777", loose="1999"),
                                      listing("7", "Mira OP01-0161", loose="5")]),
        response("r", 0, "OP01-017", None, error="timeout " * 50, minutes=1)])
    rep = bf.price_sync_report(resp, printings, cards).first()
    assert (rep.processed, rep.products, rep.prices, rep.errors, rep.jp_created) == (2, 1, 1, 1, 0)
    assert len(rep.last_error) == 200
