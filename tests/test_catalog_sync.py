"""Catalog sync scenarios: merge rules, page order, price appends and run reports."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardvault.plans import catalog_sync as cs
from cardvault.plans import feeds
from tests.builders import empty, item, page, pages_df, rows_df


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_card_feed_fills_set_date_sealed_feed_does_not(spark):
    sets = rows_df(spark, "card_set", [{"id": "s1", "code": "OP01", "name": "Old", "release_date": None,
                                        "created_at": dt.datetime(2025, 1, 1)}])
    pages = pages_df(spark, [page("r1", 1, [item("a", "OP01-001", "Luffy", date="2024-05-17", tcg="11")]),
                             page("r2", 1, [item("b", "B1", "Box", date="2024-05-17", sealed_type="booster_box")],
                                  kind="sealed", minutes=5)])
    card_sets = by(cs.set_upsert(pages, sets, "card"), "code")
    assert card_sets["OP01"]["release_date"] == dt.date(2024, 5, 17)
    assert card_sets["OP01"]["id"] == "s1" and card_sets["OP01"]["name"] == "Romance Dawn"
    sealed_sets = by(cs.set_upsert(pages, sets, "sealed"), "code")
    assert sealed_sets["OP01"]["release_date"] is None


def test_first_set_owns_card_and_last_name_wins(spark):
    pages = pages_df(spark, [
        page("r1", 1, [item("a", "OP01-001", "Luffy", set_code="A1", set_name="Alpha", tcg="11")]),
        page("r2", 1, [item("b", "OP01-001", "Luffy Prime (Parallel)", set_code="B1", set_name="Beta", tcg="12")],
             minutes=5),
    ])
    cards = by(cs.card_upsert(pages, empty(spark, "card"), empty(spark, "card_set")), "number")
    assert cards["OP01-001"]["set_code"] == "A1"
    assert cards["OP01-001"]["name"] == "Luffy Prime"


def test_printing_keeps_image_and_overwrites_label(spark):
    pages = pages_df(spark, [
        page("r1", 1, [item("a", "OP01-001", "Luffy (Alt Art)", tcg="11", image="img/1")]),
        page("r2", 1, [item("a", "OP01-001", "Luffy", tcg="11", image=None)], minutes=5),
    ])
    out = by(cs.printing_upsert(pages, empty(spark, "card_printing"), empty(spark, "card"),
                                empty(spark, "card_set")), "source_ref")
    p = out["tcgplayer:11"]
    assert p["image_url"] == "img/1" and p["variant_label"] is None and p["variant"] == "normal"
    assert p["language"] == "EN"


def test_zero_price_kept_null_price_adds_nothing(spark):
    pages = pages_df(spark, [page("r1", 1, [item("a", "OP01-001", "Luffy", tcg="11", price="0"),
                                            item("b", "OP01-002", "Zoro", tcg="12", price=None)])])
    prices = cs.card_price_append(pages, empty(spark, "card_printing"), empty(spark, "card"),
                                  empty(spark, "card_set")).collect()
    assert [(r["source_ref"], r["price"]) for r in prices] == [("tcgplayer:11", Decimal("0.00"))]


def test_duplicate_in_page_first_position_wins_before_null_test(spark):
    pages = pages_df(spark, [page("r1", 1, [item("a", "OP01-001", "Luffy", tcg="11", price=None),
                                            item("a", "OP01-001", "Luffy", tcg="11", price="5")])])
    prices = cs.card_price_append(pages, empty(spark, "card_printing"), empty(spark, "card"),
                                  empty(spark, "card_set")).collect()
    assert prices == []


def test_replayed_page_adds_no_new_price_id(spark):
    p1 = page("r1", 1, [item("a", "OP01-001", "Luffy", tcg="11", price="3")])
    once = cs.card_price_append(pages_df(spark, [p1]), empty(spark, "card_printing"), empty(spark, "card"),
                                empty(spark, "card_set")).select("id").collect()
    twice = cs.card_price_append(pages_df(spark, [p1, p1]), empty(spark, "card_printing"), empty(spark, "card"),
                                 empty(spark, "card_set")).select("id").distinct().collect()
    assert once == twice


def test_page_window_and_report(spark):
    full = [item(str(i), f"OP01-{i:03d}", "X", tcg=str(100 + i)) for i in range(100)]
    pages = pages_df(spark, [
        page("r1", 1, full), page("r1", 2, full), page("r1", 3, None, status=503), page("r1", 4, full[:5]),
        page("r2", 5, full), page("r2", 6, full[:10]), page("r2", 7, full),
        page("r3", 1, full), page("r3", 3, full),
        page("r4", 1, full), page("r4", 1, full), page("r4", 2, []),
    ])
    chosen = sorted((r.run_id, r.page, r.last) for r in feeds.chosen_pages(pages).collect())
    assert chosen == [("r1", 1, False), ("r1", 2, True), ("r2", 5, False), ("r2", 6, True), ("r3", 1, True),
                      ("r4", 1, True)]
    report = by(cs.catalog_sync_report(pages), "run_id")
    assert (report["r1"]["pages"], report["r1"]["last_status"], report["r1"]["done"], report["r1"]["next_page"]) \
        == (2, 503, False, 3)
    assert (report["r2"]["done"], report["r2"]["next_page"], report["r2"]["imported"]) == (True, None, 110)
    assert (report["r3"]["next_page"], report["r3"]["last_status"]) == (2, None)
    assert (report["r4"]["pages"], report["r4"]["imported"], report["r4"]["next_page"]) == (1, 100, 2)
    capped = feeds.chosen_pages(pages, max_pages=1).filter(F.col("run_id") == "r1").collect()
    assert [r.page for r in capped] == [1]


def test_one_pass_equals_page_by_page(spark):
    """Folding all pages at once equals applying them one at a time."""
    p = [page("r1", 1, [item("a", "OP01-001", "Luffy (Alt)", tcg="11", image=None, rarity="")]),
         page("r0", 1, [item("a", "OP01-001", "Luffy", tcg="11", image="i2", rarity="SR")], minutes=5),
         page("r2", 1, [item("a", "OP01-001", "Luffy (Manga)", tcg="11", image=None, rarity="")], minutes=10)]
    printings = empty(spark, "card_printing")
    for i in range(len(p)):
        step = cs.printing_upsert(pages_df(spark, [p[i]]), printings, empty(spark, "card"), empty(spark, "card_set"))
        step_row = step.first().asDict()
        printings = rows_df(spark, "card_printing", [{
            "id": step_row["id"], "card_id": step_row["card_number"], "language": step_row["language"],
            "variant": step_row["variant"], "variant_label": step_row["variant_label"],
            "image_url": step_row["image_url"], "rarity": step_row["rarity"],
            "tcgplayer_id": step_row["tcgplayer_id"], "origin": step_row["origin"],
            "source_ref": step_row["source_ref"], "is_exclusive": False, "external_ids": {},
            "created_at": dt.datetime(2026, 1, 1)}])
    sequential = printings.first()
    at_once = cs.printing_upsert(pages_df(spark, p), empty(spark, "card_printing"), empty(spark, "card"),
                                 empty(spark, "card_set")).first()
    for col in ("variant", "variant_label", "image_url", "rarity", "tcgplayer_id", "origin"):
        assert sequential[col] == at_once[col], col
