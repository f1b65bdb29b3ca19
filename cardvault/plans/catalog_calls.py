"""Sync catalog runs to their end in calls of a few pages, from a cursor that survives a stop.

A run's calls follow from where its walk ends: the first short, empty, failed or
missing page. They are thus cut from the page sequence by arithmetic instead of
one after the other, and all calls that one run of the job makes are merged by
one set of joins. Card runs come first, then sealed ones, each in order of their
start, so that the merged tables are those of one sync without a page limit,
wherever the job stops. Tables, new prices and the calls' report are committed
together (see :mod:`cardvault.sources.ledger`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.plans.catalog_sync import page_outcomes, write_added_prices, write_catalog_sync
from cardvault.plans.feeds import MAX_PAGES, CatalogRun, page_window, run_order
from cardvault.session import scratch_dir
from cardvault.sources.ledger import Ledger
from cardvault.sources.tables import Tables, read_table, table_schema

NO_LIMIT = 1 << 30
CALLS = ("run_id string, kind string, call_no int, start_page int, pages int, imported bigint, errors int, last_status int, done boolean, "
         "next_page int")
WRITTEN = "place int, kind string, folder string"
# The tables that a sync of each kind merges.
MERGED = {"card": ["card_set", "card", "card_printing"], "sealed": ["card_set", "product"]}


def planned_calls(pages: DataFrame, max_pages: int = 10) -> DataFrame:
    """Every call that syncs all runs to their end, with the pages it takes."""
    walk = page_window(pages, NO_LIMIT)
    taken = F.greatest(F.col("last_page") - F.col("start_page") + 1, F.lit(0))
    ended = F.coalesce((F.col("last_page") == F.col("first_short")) & (taken > 0), F.lit(False))
    # After full calls, one more meets the page that can't be taken.
    calls = F.when(ended, F.ceil(taken / max_pages)).otherwise(F.floor(taken / max_pages) + 1)
    cut = walk.select("*", taken.alias("taken"), ended.alias("ended"), calls.alias("calls")).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("calls").cast("int"))).alias("call_no"))
    start = F.col("start_page") + (F.col("call_no") - 1) * max_pages
    number = F.least(F.lit(max_pages), F.col("taken") - (F.col("call_no") - 1) * max_pages)
    last = F.col("call_no") == F.col("calls")
    failed = last & ~F.col("ended") & (F.col("first_bad") == F.col("last_page") + 1) & (F.col("first_bad_status") != 200)
    done = last & F.col("ended")
    return cut.select("run_id", "kind", "call_no", start.cast("int").alias("start_page"), number.cast("int").alias("pages"),
                      F.when(failed, F.col("first_bad_status")).cast("int").alias("last_status"), done.alias("done"),
                      F.when(~done, start + number).cast("int").alias("next_page"))


class SyncState:
    """The tables of a sync as its committed calls have left them."""

    def __init__(self, spark: SparkSession, root: str, state: str):
        self.spark, self.root, self.ledger = spark, root, Ledger(spark, state)

    def calls(self) -> DataFrame:
        return self.ledger.read("calls", CALLS)

    def written(self) -> DataFrame:
        """The folders of merged tables in the order in which they were written."""
        return self.ledger.read("merged", WRITTEN)

    def folders(self) -> dict[str, str]:
        """The folder that has the newest version of each merged table."""
        return {table: row.folder for row in sorted(self.written().collect()) for table in MERGED[row.kind]}

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folders().get(name, self.root), name)

    def prices(self) -> DataFrame:
        """The stored prices and all that calls have added."""
        prices = read_table(self.spark, self.root, "price_point")
        added = [f"{row.folder}/price_added.parquet" for row in self.written().collect()]
        return prices.unionByName(self.spark.read.schema(table_schema("price_point")).parquet(*added)) if added else prices


def run_catalog_sync(spark: SparkSession, root: str, state: str, max_pages: int = 10, calls: int | None = None) -> DataFrame:
    """Make up to ``calls`` more calls (by default all) of ``max_pages`` pages, and return the report of every call so far.

    ``state`` is a shared folder that keeps the report, from which the next call
    follows, and all tables. New rows are stamped with the newest page's fetch time.
    """
    if not 1 <= max_pages <= MAX_PAGES:
        raise ValueError(f"a call takes 1 to {MAX_PAGES} pages")
    now, landed = SyncState(spark, root, state), Tables(spark, root).catalog_page
    part = now.ledger.new_part()
    folder, order = f"{now.ledger.root}/{part}", run_order(landed)
    pending = planned_calls(landed, max_pages).join(now.calls().select("run_id", "call_no"), ["run_id", "call_no"], "left_anti").join(order, "run_id")
    if calls is not None:
        pending = pending.orderBy("kind", "run_started", "run_id", "call_no").limit(calls)
    pending.write.parquet(f"{folder}/pending.parquet")
    pending = spark.read.parquet(f"{folder}/pending.parquet")
    kinds = sorted(row.kind for row in pending.select("kind").distinct().collect())
    if not kinds:
        return now.calls()

    stamp = F.lit(landed.agg(F.max("fetched_at")).first()[0])
    taken = pending.filter("pages > 0").select("run_id", F.explode(F.expr("sequence(start_page, start_page + pages - 1)")).alias("page"), "call_no")
    folders, place, merged = now.folders(), now.written().count(), []
    for kind in kinds:
        rows = landed.filter(F.col("kind") == kind).join(taken.select("run_id", "page"), ["run_id", "page"], "left_semi")
        run = CatalogRun(rows, NO_LIMIT, order, stamp)
        # Before the sync, which goes on with the staged rows and then releases them.
        page_outcomes(run).write.parquet(f"{folder}/{kind}/outcomes.parquet")
        write_catalog_sync(spark, root, f"{folder}/{kind}", kind, stamp, run, folders, add_prices=False)
        merged.append((place + len(merged), kind, f"{folder}/{kind}"))
        folders |= {table: f"{folder}/{kind}" for table in MERGED[kind]}
    write_added_prices(read_table(spark, root, "price_point"), [f"{folder}/{kind}" for kind in kinds])
    outcomes = spark.read.parquet(*(f"{folder}/{kind}/outcomes.parquet" for kind in kinds))
    counted = taken.join(outcomes, ["run_id", "page"]).groupBy("run_id", "call_no").agg(
        F.sum("accepted").alias("imported"), F.count_if("has_reject").cast("int").alias("errors"))
    report = pending.join(counted, ["run_id", "call_no"], "left").fillna(0, ["imported", "errors"])
    now.ledger.commit(part, {"calls": report.select(*(column.split()[0] for column in CALLS.split(", "))),
                             "merged": spark.createDataFrame(merged, WRITTEN)})
    return now.calls()


def catalog_sync_resume_job(spark: SparkSession, root: str) -> DataFrame:
    """Sync every landed run to its end; one row per call of ten pages."""
    return run_catalog_sync(spark, root, scratch_dir(spark, "catalog-calls"))
