"""Refresh the whole catalog from raw feed responses and show what that does to the collection's value.

The steps are the library's own jobs, each on the tables that the one before has
written: landing, card sync, sealed sync, price backfill. The syncs write only the
prices they add, so the price table is written once, by the last step.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.plans.backfill import own_reference_first, write_price_backfill
from cardvault.plans.catalog_calls import MERGED, NO_LIMIT
from cardvault.plans.catalog_sync import write_added_prices, write_catalog_sync
from cardvault.plans.feeds import CatalogRun
from cardvault.plans.landing import land_feeds
from cardvault.plans.valuation import collection_value
from cardvault.plans.views import app_collection
from cardvault.session import scratch_dir
from cardvault.sources.tables import Tables, read_table, table_schema


def refreshed_folders(out_root: str) -> dict[str, str]:
    """Where a refresh has left the newest version of each table it changes."""
    out = out_root.rstrip("/")
    return {"card": f"{out}/card", "card_set": f"{out}/sealed", "product": f"{out}/sealed", "card_printing": f"{out}/prices", "price_point": f"{out}/prices"}


def landed_calls(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The landed pages and searches, with unreadable responses as failed calls, so that a sync stops at such a page."""
    pages, searches = (read_table(spark, folder, name) for name in ("catalog_page", "price_response"))
    broken = spark.read.schema(table_schema("feed_response")).parquet(f"{folder}/quarantine.parquet")
    no_pages = broken.filter("feed != 'price'").select("run_id", F.col("feed").alias("kind"), F.col("seq").alias("page"), F.lit(0).alias("status"), "fetched_at")
    no_searches = broken.filter("feed = 'price'").select("run_id", F.col("seq").alias("batch_no"), "code", F.lit("unreadable").alias("error"), "fetched_at")
    return pages.unionByName(no_pages, allowMissingColumns=True), searches.unionByName(no_searches, allowMissingColumns=True)


def _value(t: Tables, name: str) -> DataFrame:
    # Ids of new prices say nothing about which of equally new ones should count; the greatest price does.
    return collection_value(t.collection_item, t.card_printing, t.card, t.card_set, t.price_point, tie="price").select("item_id", F.col("value_eur").alias(name))


def refresh_from_responses(spark: SparkSession, root: str, out_root: str, stored: Mapping[str, str] | None = None) -> DataFrame:
    """Land all responses, sync every run to its end, backfill the prices; return each holding's value before and after.

    ``stored`` names other folders for single tables, such as those of an earlier
    refresh: a second refresh from the same responses changes nothing. Besides the
    tables of :func:`refreshed_folders`, ``out_root`` gets the landed pages and
    searches with the unreadable bodies (``landed``), the rejected rows of both
    syncs (``quarantine`` in their folders) and the ``app_collection``.
    """
    out, before = out_root.rstrip("/"), Tables(spark, root, stored)
    land_feeds(spark, root, f"{out}/landed")
    pages, searches = landed_calls(spark, f"{out}/landed")
    # New rows carry the time of the newest response, so that a repeated refresh writes the same ones.
    stamp = F.lit(before.feed_response.agg(F.max("fetched_at")).first()[0]).cast("timestamp")
    folders = dict(stored or {})
    for kind in ("card", "sealed"):
        run = CatalogRun(pages.filter(F.col("kind") == kind), NO_LIMIT, run_ts=stamp)
        write_catalog_sync(spark, root, f"{out}/{kind}", kind, stamp, run, folders, add_prices=False)
        folders |= dict.fromkeys(MERGED[kind], f"{out}/{kind}")
    added = write_added_prices(before.price_point, [f"{out}/card", f"{out}/sealed"])
    write_price_backfill(spark, root, f"{out}/prices", searches, folders, before.price_point.unionByName(added), own_reference_first)

    after = Tables(spark, root, {**(stored or {}), **refreshed_folders(out)})
    app_collection(after.collection_item, after.card_printing, after.card, after.card_set, after.price_point).write.parquet(f"{out}/app_collection.parquet")
    return _value(before, "value_before").join(_value(after, "value_after"), "item_id", "left")


def raw_feed_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh into a new folder of tables and return how each holding's value changed."""
    return refresh_from_responses(spark, root, scratch_dir(spark, "refresh"))
