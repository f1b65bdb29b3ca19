"""Structured Streaming versions of the syncs and the latest-price view.

Catalog pages and marketplace responses can land in any order, and the sync
results depend on the whole ordered history (a late page still applies in its
run and page order). So the streams *land* their input in a folder of their own
and the batch job then folds over everything landed. Spark's file sink records
which files belong to a finished micro-batch, and the checkpoint records which
input was consumed, so a stopped stream resumes where it left off and lands
nothing twice.

The latest-price stream is a streaming aggregation: its state holds one row per
price series (not per price) and takes late rows without a watermark. Each
micro-batch writes only the series it changed.

The jobs keep their work in a folder named after the table folder they read, so
the next call continues from the last one's checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.plans.backfill import price_backfill, write_price_backfill
from cardvault.plans.catalog_sync import catalog_sync_report, write_full_sync
from cardvault.plans.views import PRICE_LATEST_COLUMNS
from cardvault.session import checkpoint_root, scratch_dir, use_utc
from cardvault.sources.tables import Tables, table_schema


def table_stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one stored table as they land: single files, or part files in the table's folder."""
    use_utc(spark)
    reader = spark.readStream.schema(table_schema(name))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


def land(stream: DataFrame, landing: str, checkpoint: str, available_now: bool = True):
    """Write the stream to ``landing`` exactly once."""
    writer = stream.writeStream.format("parquet").option("path", landing).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed(spark: SparkSession, landing: str, name: str) -> DataFrame:
    return spark.read.schema(table_schema(name)).parquet(landing)


def work_folder(spark: SparkSession, job: str, root: str) -> str:
    """The folder in which a job keeps its checkpoint for one table folder."""
    return f"{checkpoint_root(spark)}/{job}-{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:20]}"


def run_catalog_sync_stream(spark: SparkSession, root: str, work: str, out_root: str | None = None) -> DataFrame:
    """Land catalog pages from ``root`` into ``work`` and report every run over all landed pages.

    With ``out_root``, also writes the card and sealed syncs' tables over
    everything landed (see :func:`cardvault.plans.catalog_sync.write_full_sync`).
    """
    query = land(table_stream(spark, root, "catalog_page"), f"{work}/landing", f"{work}/checkpoint")
    query.awaitTermination()
    pages = landed(spark, f"{work}/landing", "catalog_page")
    if out_root is not None:
        return write_full_sync(spark, root, out_root, pages=pages)
    return catalog_sync_report(pages)


def run_price_backfill_stream(spark: SparkSession, root: str, work: str, out_root: str | None = None) -> DataFrame:
    """Land marketplace responses and run the backfill over everything landed.

    With ``out_root``, also writes the backfill's tables there.
    """
    query = land(table_stream(spark, root, "price_response"), f"{work}/landing", f"{work}/checkpoint")
    query.awaitTermination()
    responses = landed(spark, f"{work}/landing", "price_response")
    if out_root is not None:
        return write_price_backfill(spark, root, out_root, responses)
    t = Tables(spark, root)
    return price_backfill(responses, t.card_printing, t.card)


def latest_price_stream(prices: DataFrame) -> DataFrame:
    """Streaming newest price per (printing, market, source, company, grade); no watermark."""
    keys = ["printing_id", "market", "source", "grading_company", "grade"]
    best = prices.groupBy(*keys).agg(F.max(F.struct("captured_at", "id", "price", "currency")).alias("b"))
    return best.select(*keys, "b.price", "b.currency", "b.captured_at")


def run_price_latest_stream(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Keep the latest prices current from streamed prices; returns them after the stream."""
    changes = f"{work}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch that is run again after a stop repeats rows, which changes no newest price.
        batch.write.mode("append").parquet(f"{changes}/batch={batch_id}")

    query = (latest_price_stream(table_stream(spark, root, "price_point")).writeStream.outputMode("update")
             .foreachBatch(write).option("checkpointLocation", f"{work}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    keys = ["printing_id", "market", "source", "grading_company", "grade"]
    newest = F.max_by(F.struct("price", "currency", "captured_at"), "batch")
    return spark.read.parquet(changes).groupBy(*keys).agg(newest.alias("b")).select(*keys, "b.*").select(*PRICE_LATEST_COLUMNS)


def catalog_sync_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Continue the catalog stream and write both syncs' tables to a new folder; returns the reports."""
    return run_catalog_sync_stream(spark, root, work_folder(spark, "catalog-sync-stream", root), scratch_dir(spark, "catalog-sync"))


def price_backfill_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Continue the response stream and write the backfill's tables to a new folder; returns the added prices."""
    return run_price_backfill_stream(spark, root, work_folder(spark, "price-backfill-stream", root), scratch_dir(spark, "price-backfill"))


def price_latest_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Continue the price stream and return the newest price of every series."""
    return run_price_latest_stream(spark, root, work_folder(spark, "price-latest-stream", root))
