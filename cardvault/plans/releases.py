"""Follow announced sets, products and promos through the notices of watched sites.

Notices name items freely, so they are matched to the catalog by code or name.
Dates move and announcements are cancelled: the history says what was believed
when, and the watch list what is believed now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardvault.functions.text import trim_ws
from cardvault.session import scratch_dir
from cardvault.sources.tables import Tables

ENTRY = ["kind", "item", "language"]


def _plain(text: str):
    return F.lower(trim_ws(F.col(text)))


def matched_notices(notices: DataFrame, sets: DataFrame, products: DataFrame) -> DataFrame:
    """Notices that name something, with the id of the set or product meant, or else the plain name."""
    def least(table: DataFrame, key: str, name: str) -> DataFrame:
        return table.groupBy(_plain(key).alias("named")).agg(F.min("id").alias(name)).filter("named is not null")

    named = notices.withColumn("named", _plain("item")).filter("named != ''")
    for table in (least(sets, "code", "by_code"), least(sets, "name", "by_name"), least(products, "name", "by_product")):
        named = named.join(table, "named", "left")
    found = F.when(F.col("kind") == "set", F.coalesce("by_code", "by_name")).when(F.col("kind") == "product", F.col("by_product"))
    return named.select("id", "kind", F.coalesce(found, "named").alias("item"), found.isNotNull().alias("matched"),
                        F.upper(trim_ws(F.col("language"))).alias("language"), "release_date", F.coalesce("cancelled", F.lit(False)).alias("cancelled"), "seen_at")


def release_history(notices: DataFrame) -> DataFrame:
    """For each entry, the unbroken stretches of time with one release date and one state; ``notices`` are matched."""
    order = Window.partitionBy(*ENTRY).orderBy("seen_at", "id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    told = notices.withColumn("release_date", F.last("release_date", ignorenulls=True).over(so_far)).withColumn("next", F.lead("seen_at").over(order))
    # Of notices seen at one instant the last one holds.
    told = told.filter("next is null or next != seen_at")
    by_time = Window.partitionBy(*ENTRY).orderBy("seen_at")
    state = F.struct("release_date", "cancelled")
    changes = told.withColumn("before", F.lag(state).over(by_time)).filter(~F.col("before").eqNullSafe(state))
    return changes.select(*ENTRY[:2], "matched", "language", F.col("seen_at").alias("valid_from"), F.lead("seen_at").over(by_time).alias("valid_to"),
                          "release_date", "cancelled")


def watch_list(history: DataFrame, today) -> DataFrame:
    """What is believed now: each entry announced, released or cancelled."""
    status = F.when(F.col("cancelled"), "cancelled").when(F.col("release_date") <= today, "released").otherwise("announced")
    return history.filter("valid_to is null").select(*ENTRY, "matched", "release_date", status.alias("status"), F.col("valid_from").alias("since"))


def release_watch_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the current watch list, as of the newest notice, and return the whole history."""
    t, folder = Tables(spark, root), scratch_dir(spark, "releases")
    matched_notices(t.release_notice, t.card_set, t.product).write.parquet(f"{folder}/notices.parquet")
    notices = spark.read.parquet(f"{folder}/notices.parquet")
    release_history(notices).write.parquet(f"{folder}/history.parquet")
    history = spark.read.parquet(f"{folder}/history.parquet")
    newest = notices.agg(F.max("seen_at")).first()[0]
    watch_list(history, F.lit(newest).cast("date")).write.parquet(f"{folder}/watch_list.parquet")
    return history
