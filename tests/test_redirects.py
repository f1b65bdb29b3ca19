"""Syncs after a merge of printings. All names, ids and prices here are made up."""

import datetime as dt
from decimal import Decimal

from cardvault.plans.backfill import write_price_backfill
from cardvault.plans.backfill_calls import BackfillState, run_price_backfill
from cardvault.plans.catalog_sync import write_catalog_sync
from cardvault.plans.printing_merge import write_printing_merge
from cardvault.sources.tables import read_table
from tests.builders import T0, item, page, rows_df
from tests.test_backfill_calls import listing


def test_syncs_find_the_kept_printing(spark, tmp_path):
    root, merged, synced = (str(tmp_path / name) for name in ("tables", "merged", "synced"))

    def printing(id_, ref, day):
        return {"id": id_, "card_id": "c", "language": "EN", "variant": "normal", "is_exclusive": False, "external_ids": {}, "origin": "STANDARD",
                "created_at": T0 + dt.timedelta(days=day), "source_ref": ref}

    printings = [printing("kept", "tcgplayer:11", 0), printing("copy", "tcgplayer:12", 1), printing("listed", "pricecharting:9", 2)]
    feed = [page("r", 1, [item("a", "KX01-001", "Hero", "KX01", tcg="11", price="1"), item("b", "KX01-001", "Hero (Foil)", "KX01", tcg="12", price="2")])]
    search = {"run_id": "r", "batch_no": 1, "code": "KX01-001", "fetched_at": T0, "products": [listing("9", "Hero [Other] KX01-001", None, "300")]}
    tables = {"card_set": [{"id": "s", "code": "KX01", "name": "First", "created_at": T0}], "card_printing": printings,
              "card": [{"id": "c", "set_id": "s", "number": "KX01-001", "name": "Hero", "colors": [], "created_at": T0}],
              "collection_item": [], "card_image": [], "price_point": [], "catalog_page": feed, "price_response": [search]}
    for name, rows in tables.items():
        rows_df(spark, name, rows).write.parquet(f"{root}/{name}.parquet")
    assert [(row.printing_id, row.merged) for row in write_printing_merge(spark, root, merged).collect()] == [("kept", 2)]
    for name in ("card_set", "card", "catalog_page", "price_response"):
        read_table(spark, root, name).write.parquet(f"{merged}/{name}.parquet")

    write_catalog_sync(spark, merged, synced)
    assert [(row.id, row.source_ref, row.variant_label) for row in read_table(spark, synced, "card_printing").collect()] == [("kept", "tcgplayer:11", None)]
    assert sorted((row.printing_id, row.price) for row in spark.read.parquet(f"{synced}/price_added.parquet").collect()) == [("kept", Decimal(1)), ("kept", Decimal(2))]

    write_price_backfill(spark, merged, f"{synced}/backfill")
    run_price_backfill(spark, merged, f"{synced}/calls")
    calls = BackfillState(spark, merged, f"{synced}/calls")
    for rows in (read_table(spark, f"{synced}/backfill", "card_printing"), calls.printings()):
        assert [(row.id, row.variant_label) for row in rows.collect()] == [("kept", None)]
    for rows in (read_table(spark, f"{synced}/backfill", "price_point"), calls.prices()):
        assert [(row.printing_id, row.price) for row in rows.collect()] == [("kept", Decimal(3))]


def test_redirects_follow_later_merges(spark, tmp_path):
    first, second, third = (str(tmp_path / name) for name in "abc")

    def write(root, ids):
        rows = [{"id": id_, "card_id": "c", "language": "EN", "variant": "normal", "is_exclusive": False, "external_ids": {}, "origin": "STANDARD",
                 "created_at": T0 + dt.timedelta(days=day), "source_ref": f"r{id_}"} for id_, day in ids]
        rows_df(spark, "card_printing", rows).write.mode("overwrite").parquet(f"{root}/card_printing.parquet")

    write(first, [("b", 1), ("c", 2)])
    for name in ("collection_item", "card_image", "price_point"):
        rows_df(spark, name, []).write.parquet(f"{first}/{name}.parquet")
    write_printing_merge(spark, first, second)
    write(second, [("a", 0), ("b", 1)])
    write_printing_merge(spark, second, third)
    redirects = read_table(spark, third, "printing_redirect")
    assert sorted(map(tuple, redirects.collect())) == [("b", "rb", "a"), ("c", "rc", "a")]
