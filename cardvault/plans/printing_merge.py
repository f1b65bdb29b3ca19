"""Merge printings that are stored more than once for one card, language and variant.

Which printing a repeated one now means is a small table: it has a row only for
the absorbed printings. Holdings, images and prices are moved by a join with it,
which adaptive execution broadcasts once it has measured it, so the price table
is read and written without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.session import scratch_dir
from cardvault.sources.tables import Tables, read_table, read_table_if_stored

IDENTITY = ["card_id", "language", "variant"]
FILLED = ["image_url", "rarity", "oja_id", "collectr_id", "tcgplayer_id", "cardmarket_id"]


def merged_printings(printings: DataFrame) -> DataFrame:
    """The kept printings (the earliest of each kind, then the least id), nulls filled from the next one that has a value."""
    def first(value: str):
        return F.min(F.when(F.col(value).isNotNull(), F.struct("created_at", "id", value)))[value]

    kinds = printings.groupBy(*IDENTITY).agg(F.min(F.struct("created_at", "id"))["id"].alias("id"), (F.count("*") - 1).alias("merged"),
                                             *(first(name).alias(f"first_{name}") for name in FILLED))
    kept = printings.join(kinds.drop(*IDENTITY), "id")
    return kept.select(*(F.col(f"first_{name}").alias(name) if name in FILLED else F.col(name) for name in printings.columns), "merged")


def printing_redirects(printings: DataFrame) -> DataFrame:
    """What each absorbed printing's id and source reference mean now."""
    kept = printings.groupBy(*IDENTITY).agg(F.min(F.struct("created_at", "id"))["id"].alias("printing_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    same = [F.col(f"p.{name}").eqNullSafe(F.col(f"k.{name}")) for name in IDENTITY]
    return printings.alias("p").join(kept.alias("k"), same).filter("p.id != k.printing_id").select(
        F.col("p.id").alias("absorbed_id"), F.col("p.source_ref").alias("absorbed_ref"), "printing_id")


def moved(rows: DataFrame, redirects: DataFrame) -> DataFrame:
    """Rows with the kept printing in place of an absorbed one."""
    now = redirects.select(F.col("absorbed_id").alias("printing_id"), F.col("printing_id").alias("kept_id"))
    return rows.join(now, "printing_id", "left").select(
        *(F.coalesce("kept_id", "printing_id").alias(name) if name == "printing_id" else F.col(name) for name in rows.columns))


def write_printing_merge(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write the merged printings, the redirects and everything that has moved; return one row per kept printing.

    A second run over the written tables finds nothing to merge. Redirects of
    earlier merges stay and follow printings that are absorbed now.
    """
    t, out = Tables(spark, root), out_root.rstrip("/")
    redirects, earlier = printing_redirects(t.card_printing), read_table_if_stored(spark, root, "printing_redirect")
    if earlier is not None:
        redirects = redirects.unionByName(moved(earlier.join(redirects, "absorbed_id", "left_anti"), redirects))
    redirects.write.parquet(f"{out}/printing_redirect.parquet")
    redirects = spark.read.parquet(f"{out}/printing_redirect.parquet")
    merged_printings(t.card_printing).write.parquet(f"{out}/merged_printing.parquet")
    report = spark.read.parquet(f"{out}/merged_printing.parquet")
    report.drop("merged").write.parquet(f"{out}/card_printing.parquet")
    for name, rows in (("collection_item", t.collection_item), ("card_image", t.card_image), ("price_point", t.price_point)):
        moved(rows, redirects).write.parquet(f"{out}/{name}.parquet")
    counted = {"holdings": read_table(spark, out, "collection_item"), "images": read_table(spark, out, "card_image"),
               "prices": read_table(spark, out, "price_point").select("printing_id", "id").distinct()}
    for name, rows in counted.items():
        count = rows.filter("printing_id is not null").groupBy(F.col("printing_id").alias("id")).agg(F.count("*").alias(name))
        report = report.join(count, "id", "left")
    return report.fillna(0, list(counted)).select(F.col("id").alias("printing_id"), "merged", *counted, *FILLED)


def printing_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge repeated printings into new tables and return what each kept one has now."""
    return write_printing_merge(spark, root, scratch_dir(spark, "printing-merge"))
