"""Finish a collection import: matched rows of uploaded files become holdings.

Free text is typed field by field. A row with an unusable quantity or price is
set aside with its reason. New holdings, errors and the list of applied files are
committed together, so a file is applied once, however often the job runs or
stops (see :mod:`cardvault.sources.ledger`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.functions.text import trim_ws
from cardvault.operators.merge import stable_id
from cardvault.plans.imports import csv_import_stage, match_rows
from cardvault.session import scratch_dir
from cardvault.sources.ledger import Ledger
from cardvault.sources.tables import Tables, table_conform, table_schema

CONDITIONS = ["MINT", "NEAR_MINT", "EXCELLENT", "GOOD", "LIGHT_PLAYED", "PLAYED", "POOR"]
SOURCE_APPS = ["OJA", "COLLECTR", "PSA", "BECKETT", "TCGPLAYER", "CARDMARKET", "MANUAL", "SCAN", "PRICECHARTING"]


def typed_quantity(text: Column) -> Column:
    """Digits that make a number above zero; 1 if nothing is given, null if it can't be used."""
    number = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))
    return F.when(text.isNull() | (text == ""), F.lit(1)).when(number > 0, number)


def typed_price(text: Column) -> Column:
    """An amount in any common notation: a point or comma before the last one or two digits is the decimal mark."""
    amount = F.regexp_replace(text, "^€", "")
    cents = F.regexp_extract(amount, r"[.,]([0-9]{1,2})\z", 1)
    whole = F.regexp_replace(F.regexp_replace(amount, r"[.,][0-9]{1,2}\z", ""), "[.,]", "")
    return F.when(F.concat(whole, cents).rlike(r"^[0-9]+\z"), F.concat(F.lit("0"), whole, F.lit("."), cents, F.lit("0")).try_cast("decimal(12,2)"))


def typed_import(matched: DataFrame) -> DataFrame:
    """Matched import rows with typed fields, and the reason why a row can't be used."""
    rows = matched.filter("status = 'matched'").select("file_name", "line_no", "source", "uploaded_at", F.col("matched_printing_id").alias("printing_id"),
                                                       *(trim_ws(F.col(name)).alias(name) for name in ("quantity", "condition", "acquired_price")))
    quantity, price = typed_quantity(F.col("quantity")), typed_price(F.col("acquired_price"))
    condition = F.replace(F.upper("condition"), F.lit(" "), F.lit("_"))
    unpriced = F.col("acquired_price").isNull() | (F.col("acquired_price") == "")
    return rows.select("file_name", "line_no", "uploaded_at", "printing_id", quantity.alias("quantity"), F.when(condition.isin(CONDITIONS), condition).alias("condition"),
                       price.alias("acquired_price"), F.when(F.col("source").isin(SOURCE_APPS), F.col("source")).otherwise("OTHER").alias("source_app"),
                       F.when(quantity.isNull(), "bad_quantity").when(~unpriced & price.isNull(), "bad_price").alias("reject_reason"))


def current_holdings(spark: SparkSession, root: str, state: str) -> DataFrame:
    """The stored holdings and all that imports have added."""
    return Tables(spark, root).collection_item.unionByName(Ledger(spark, state).read("collection_item", table_schema("collection_item")))


def apply_import(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Turn the matched rows of files that are new to ``state`` into holdings, and return these rows."""
    t, ledger = Tables(spark, root), Ledger(spark, state)
    applied = ledger.read("import_batch", table_schema("import_batch"))
    uploads = t.csv_upload.join(applied.select(F.col("filename").alias("file_name")), "file_name", "left_anti")
    part = ledger.new_part()
    typed_import(match_rows(csv_import_stage(uploads), t.card_printing)).write.parquet(f"{ledger.root}/{part}/typed.parquet")
    rows = spark.read.parquet(f"{ledger.root}/{part}/typed.parquet")
    holdings = rows.filter("reject_reason is null").select(
        stable_id("collection_item", F.col("file_name"), F.col("line_no")).alias("id"), "printing_id", "quantity", "condition", "acquired_price", "source_app",
        F.col("uploaded_at").alias("created_at"), F.col("uploaded_at").alias("updated_at"))
    errors = rows.filter("reject_reason is not null").select(
        stable_id("import_row", F.col("file_name"), F.col("line_no")).alias("id"), stable_id("import_batch", F.col("file_name")).alias("batch_id"),
        F.lit("error").alias("status"), F.col("reject_reason").alias("message"))
    batches = uploads.groupBy(F.col("file_name").alias("filename")).agg(
        F.min("source").alias("source"), F.count("*").cast("int").alias("row_count"), F.min("uploaded_at").alias("imported_at")).select(
        "*", stable_id("import_batch", F.col("filename")).alias("id"), F.lit("processed").alias("status"))
    ledger.commit(part, {"collection_item": table_conform(holdings, "collection_item"), "import_row": table_conform(errors, "import_row"),
                         "import_batch": table_conform(batches, "import_batch")})
    return rows.drop("uploaded_at")


def collection_import_apply_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply every uploaded file and return each matched row with its outcome."""
    return apply_import(spark, root, scratch_dir(spark, "import-apply"))
