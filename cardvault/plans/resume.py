"""Small updates of stored tables: rows added if their key is new, and stamps of updated holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.sources.tables import Tables, table_conform, table_path


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``target`` plus the rows of ``rows`` whose key is new; existing rows stay as they are."""
    return target.unionByName(rows.join(target.select(*keys), list(keys), "left_anti").select(*target.columns))


def insert_if_absent_job(spark: SparkSession, root: str) -> DataFrame:
    """Sets named by the catalog pages added to the set table when their code is new."""
    from cardvault.plans.catalog_sync import set_upsert

    t = Tables(spark, root)
    named = set_upsert(t.catalog_page, t.card_set, "card").select("id", "code", "name", "series", "release_date")
    named = named.withColumn("created_at", F.current_timestamp())
    return insert_if_absent(t.card_set, named, ["code"])


def holding_update_stamp(holdings: DataFrame, changes: DataFrame, run_ts) -> DataFrame:
    """Apply per-holding changes and stamp every updated row with ``run_ts``, changed or not.

    ``changes`` has ``id`` and the new values of some columns; holdings without
    a change row keep their values and stamp.
    """
    cols = [c for c in changes.columns if c != "id"]
    ch = changes.select("id", *[F.col(c).alias(f"__new_{c}") for c in cols], F.lit(True).alias("__hit"))
    j = holdings.join(ch, "id", "left")
    out = [F.when(F.col("__hit"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in cols
           else (F.when(F.col("__hit"), run_ts).otherwise(F.col("updated_at")).alias("updated_at")
                 if c == "updated_at" else F.col(c)) for c in holdings.columns]
    return j.select(*out)


CONDITION_FIX = r"[\s\-]+"


def holding_update_stamp_job(spark: SparkSession, root: str) -> DataFrame:
    """Canonicalise holding conditions ('Near Mint' -> NEAR_MINT, 'sealed' -> SEALED) as an update.

    Every holding with a condition is updated and stamped, even when its value
    was already canonical.
    """
    t = Tables(spark, root)
    run_ts = F.current_timestamp()
    out = []
    for name, df in (("collection_item", t.collection_item), ("collection_product_item", t.collection_product_item)):
        changes = df.filter(F.col("condition").isNotNull()).select(
            "id", F.upper(F.regexp_replace(F.trim("condition"), CONDITION_FIX, "_")).alias("condition"))
        stamped = holding_update_stamp(df, changes, run_ts)
        out.append(stamped.select(F.lit(name).alias("table_name"), "id", "condition", "updated_at"))
    return out[0].unionByName(out[1])


def table_conform_job(spark: SparkSession, root: str) -> DataFrame:
    """Printings, prices and holdings, read in the layout of their files and conformed to the declared one, each as JSON.

    Values that are there stay; a column that a file lacks gets its default.
    """
    out = []
    for name in ("card_printing", "price_point", "collection_item"):
        rows = table_conform(spark.read.parquet(table_path(root, name)), name)
        out.append(rows.select(F.lit(name).alias("table_name"), "id", F.to_json(F.struct(*rows.columns)).alias("conformed")))
    return out[0].unionByName(out[1]).unionByName(out[2])
