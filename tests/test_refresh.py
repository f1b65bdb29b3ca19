"""The refresh from raw responses, run twice."""

from pyspark.sql import functions as F

from cardvault.plans.backfill import own_reference_first
from cardvault.plans.feeds import chosen_pages
from cardvault.plans.refresh import refresh_from_responses, refreshed_folders
from cardvault.session import scratch_dir
from cardvault.sources.tables import Tables, read_table
from tests.builders import T0, rows_df


def test_a_second_refresh_changes_nothing(spark, small_root):
    first, second = scratch_dir(spark, "refresh"), scratch_dir(spark, "refresh")
    changes = refresh_from_responses(spark, small_root, first).collect()
    assert len(changes) == len({row.item_id for row in changes}) > 0
    assert any(row.value_before != row.value_after for row in changes)
    again = refresh_from_responses(spark, small_root, second, refreshed_folders(first)).collect()
    assert {row.item_id: row.value_before for row in again} == {row.item_id: row.value_after for row in changes}
    assert all(row.value_before == row.value_after for row in again)
    for name, folder in refreshed_folders(first).items():
        one, two = (read_table(spark, where, name) for where in (folder, refreshed_folders(second)[name]))
        if "external_ids" in one.columns:
            one, two = (rows.withColumn("external_ids", F.map_entries("external_ids")) for rows in (one, two))
        assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty(), name
    grown = read_table(spark, refreshed_folders(first)["price_point"], "price_point")
    assert grown.join(Tables(spark, small_root).price_point, "id", "left_anti").count() > 0


def test_the_named_printing_takes_the_marketplace_id(spark):
    """Printings made up for the test."""
    printings = rows_df(spark, "card_printing", [
        {"id": id_, "card_id": "c", "language": "EN", "variant": "normal", "is_exclusive": False, "external_ids": {}, "created_at": T0, "tcgplayer_id": tcg, "source_ref": ref}
        for id_, tcg, ref in (("a", "1", "tcgplayer:1"), ("b", "1", None), ("c", "1", "x"), ("d", "2", None), ("e", "2", "y"), ("f", None, "tcgplayer:2"))])
    known = {row.id: row.tcgplayer_id for row in own_reference_first(printings).collect()}
    assert known == {"a": "1", "b": None, "c": None, "d": "2", "e": "2", "f": None}
