"""Rows that the syncs and imports write, worked out by hand from small tables made up here."""

import datetime as dt

from cardvault.operators.merge import replace_by_id
from cardvault.plans import catalog_sync
from cardvault.sources.tables import table_schema

NOW = dt.datetime(2026, 5, 1)


def item(code, name, tcg, set_code):
    return {"_id": None, "code": code, "name": name, "sealed_type": None, "set": {"code": set_code, "name": set_code, "release_date": "2026-01-02"},
            "attributes": {"CardType": "Leader", "Rarity": "R"}, "images": [], "markets": {"tcgplayer": {"id": tcg, "prices": {"market": "1.50"}}}}


def save(spark, root, name, rows):
    spark.createDataFrame(rows, table_schema(name)).write.parquet(f"{root}/{name}.parquet")


def card_root(spark, root, pages):
    save(spark, root, "catalog_page", pages)
    save(spark, root, "card_set", [("s1", "KX01", "Old", None, None, NOW)])
    save(spark, root, "card", [("c1", "s1", "KX01-001", "One", None, [], None, NOW)])
    save(spark, root, "card_printing", [("p1", "c1", "JP", None, "normal", None, True, None, None, None, "77", None, {"a": "b"}, NOW, "STANDARD", "gone", "tcgplayer:77")])
    save(spark, root, "price_point", [])


def page(number, items, status=200):
    return ("r1", "card", number, status, NOW, items)


def test_card_sync_fills_new_rows_and_keeps_old_links(spark, tmp_path):
    root = str(tmp_path / "in")
    # The known reference 77 moves to another card number; 78 is new.
    card_root(spark, root, [page(1, [item("KX01-009", "Nine", "77", "KX01"), item("KX02-001", "New", "78", "KX02")])])
    out = str(tmp_path / "out")
    catalog_sync.write_catalog_sync(spark, root, out, "card")
    prints = {r.source_ref: r for r in spark.read.parquet(f"{out}/card_printing.parquet").collect()}
    cards = {r.number: r for r in spark.read.parquet(f"{out}/card.parquet").collect()}
    sets = {r.code: r for r in spark.read.parquet(f"{out}/card_set.parquet").collect()}
    old, new = prints["tcgplayer:77"], prints["tcgplayer:78"]
    assert (old.id, old.card_id, old.set_id, old.language, old.is_exclusive, old.external_ids) == ("p1", "c1", "gone", "JP", True, {"a": "b"})
    assert (new.card_id, new.set_id, new.language) == (cards["KX02-001"].id, sets["KX02"].id, "EN")
    assert new.is_exclusive is False and new.external_ids == {} and new.created_at is not None
    assert cards["KX02-001"].colors == [] and cards["KX02-001"].created_at is not None
    assert cards["KX01-001"].set_id == "s1"
    assert {(r.printing_id, str(r.price)) for r in spark.read.parquet(f"{out}/price_point.parquet").collect()} == {("p1", "1.50"), (new.id, "1.50")}


def test_changed_rows_replace_stored_ones(spark):
    stored = spark.createDataFrame([("a", "old", 1), ("b", None, 2), ("b", "old", 3), (None, "old", 4)], "id string, name string, kept int")
    changed = spark.createDataFrame([("b", "new"), ("c", None), (None, "new")], "id string, name string")
    found = replace_by_id(stored, changed).select("id", "name", "kept", "is_changed", "is_stored").collect()
    assert sorted(map(tuple, found), key=repr) == sorted([
        ("a", "old", 1, None, True), ("b", "new", 2, True, True), ("b", "new", 3, True, True), (None, "old", 4, None, True),
        ("c", None, None, True, None), (None, "new", None, True, None)], key=repr)


def test_failed_page_after_a_short_one_is_not_reported(spark):
    full = [item(f"KX01-{i:03d}", "x", str(i), "KX01") for i in range(1, 101)]
    pages = spark.createDataFrame([page(1, full), page(2, full[:3]), page(3, None, 503)], table_schema("catalog_page"))
    row = catalog_sync.catalog_sync_report(pages).first()
    assert (row.pages, row.done, row.last_status, row.next_page) == (2, True, None, None)
    limited = catalog_sync.catalog_sync_report(pages.filter("page != 2").union(
        spark.createDataFrame([page(2, None, 503)], table_schema("catalog_page")))).first()
    assert (limited.pages, limited.done, limited.last_status, limited.next_page) == (1, False, 503, 2)
