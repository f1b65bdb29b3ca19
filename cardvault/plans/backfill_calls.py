"""Run the price backfill in calls of thirty cards, from a cursor that survives a stop.

A call searches the next thirty card numbers, defines the printings of their
listings and replaces the earlier backfill prices of every printing it touches.
All calls that one run makes are computed by one set of joins, since the cards
of each follow from their ranks: nothing loops over calls. What a run adds and
the cursor after each of its calls are committed together (see
:mod:`cardvault.sources.ledger`). A run may thus end after any call, by choice or
by failure, and the next one goes on from there with the same result.

The price table is never copied. A run adds its prices and the list of printings
it touched; the current table is the stored one without the backfill prices of
touched printings, and with the additions of the last call that touched each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cardvault.operators.merge import stable_id
from cardvault.operators.ranking import global_rank
from cardvault.plans.analytics import card_order
from cardvault.plans.backfill import (BACKFILL_SOURCE, fold_listing_printings, grade_prices, matched_listings, replace_prices,
                                      resolve_listings, touched_targets)
from cardvault.plans.references import References
from cardvault.session import scratch_dir
from cardvault.sources.ledger import Ledger
from cardvault.sources.tables import Tables, table_conform, table_schema

SLICE = 30
CALLS = ("call_no int, pos_before bigint, processed int, products int, jp_created int, prices int, errors int, pos bigint, "
         "total bigint, done boolean")
TOUCHED = "target string, call_no int"


def planned_calls(cards: DataFrame, size: int = SLICE) -> DataFrame:
    """Every call from a new cursor to the end: its number, cards taken, and the cursor before and after it."""
    # After the last full slice comes one more call, which takes fewer cards or none.
    calls = cards.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("total") / size))).alias("k"))
    taken = F.least(F.lit(size), F.col("total") - F.col("k") * size)
    return calls.select((F.col("k") + 1).cast("int").alias("call_no"), (F.col("k") * size).alias("pos_before"), taken.cast("int").alias("processed"),
                        (F.col("k") * size + taken).alias("pos"), "total", (taken < size).alias("done"))


def _with_call(table: str) -> StructType:
    """A stored table's layout with the call that wrote the row."""
    return StructType([*table_schema(table).fields, StructField("call_no", IntegerType())])


def latest_answers(responses: DataFrame) -> DataFrame:
    """For each searched code the newest response."""
    newest = F.max(F.struct("fetched_at", "run_id", "batch_no", "error", "products"))
    return responses.groupBy("code").agg(newest.alias("answer")).select("code", "answer.fetched_at", "answer.error", "answer.products")


class BackfillState:
    """The tables of a backfill as its committed calls have left them."""

    def __init__(self, spark: SparkSession, root: str, state: str):
        self.stored, self.ledger = Tables(spark, root), Ledger(spark, state)

    def calls(self) -> DataFrame:
        return self.ledger.read("calls", CALLS)

    def printings(self) -> DataFrame:
        """The stored printings with those that the backfill has created or changed."""
        changed = self.ledger.read("card_printing", _with_call("card_printing"))
        last = changed.groupBy("id").agg(F.max_by(F.struct(*changed.columns), "call_no").alias("row")).select("row.*").drop("call_no")
        return self.stored.card_printing.join(last.select("id"), "id", "left_anti").unionByName(last)

    def prices(self) -> DataFrame:
        """The stored prices with the backfill's in place of the earlier ones."""
        touched = self.ledger.read("touched", TOUCHED).groupBy("target").agg(F.max("call_no").alias("call_no"))
        added = self.ledger.read("price_point", _with_call("price_point"))
        fresh = added.join(touched.withColumnRenamed("target", "printing_id"), ["printing_id", "call_no"], "left_semi").drop("call_no")
        return replace_prices(self.stored.price_point, fresh, touched)


def run_price_backfill(spark: SparkSession, root: str, state: str, calls: int | None = None) -> DataFrame:
    """Make up to ``calls`` more calls (by default all) and return the report of every call so far.

    ``state`` is a shared folder that keeps the cursor and all additions. Once a
    call was the last one, further runs change nothing.
    """
    now = BackfillState(spark, root, state)
    last = now.calls().agg(F.max("call_no").alias("n"), F.max("pos").alias("pos"), F.max("done").alias("done")).first()
    if last.done:
        return now.calls()
    first, part = last.n or 0, now.ledger.new_part()
    in_run = F.col("call_no") > first if calls is None else F.col("call_no").between(first + 1, first + calls)
    cards, printings = now.stored.card, now.printings()
    references = References(spark, root, printings)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{now.ledger.root}/{part}/{name}.parquet")
        return spark.read.parquet(f"{now.ledger.root}/{part}/{name}.parquet")

    ranked = global_rank(cards.select("id", "number"), card_order(cards)).withColumn("call_no", F.ceil(F.col("rank") / SLICE).cast("int"))
    # A number on several cards is searched for each: a search is known by its card, and a call is one batch.
    searches = stored(ranked.filter(in_run).join(latest_answers(now.stored.price_response), F.col("number") == F.col("code"), "left").select(
        F.col("id").alias("run_id"), F.col("call_no").alias("batch_no"), F.col("number").alias("code"), "error", "fetched_at", "products"), "searches")
    resolved = stored(touched_targets(resolve_listings(searches, references.printings, cards), references.printings).drop("source_ref").withColumn(
        "target", F.when(F.col("is_new"), stable_id("card_printing", F.col("ref"))).otherwise(F.col("target"))), "listings")

    touched = stored(resolved.groupBy("target").agg(F.max("batch_no").alias("call_no")), "touched")
    priced = grade_prices(resolved)
    lasting = priced.withColumnRenamed("batch_no", "call_no").join(touched, ["target", "call_no"], "left_semi")
    added = lasting.select(
        F.lit(None).cast("string").alias("product_id"),
        stable_id("price_point", F.col("run_id"), F.col("code"), F.col("pos"), F.col("price_column")).alias("id"), F.col("target").alias("printing_id"),
        F.col("language").alias("market"), F.lit(BACKFILL_SOURCE).alias("source"), "grading_company", "grade", F.col("price_value").alias("price"),
        F.lit("USD").alias("currency"), F.col("fetched_at").alias("captured_at"), F.col("fetched_at").alias("created_at"), "call_no")

    order = F.struct("batch_no", "code", "run_id", "pos")
    defined = references.own(fold_listing_printings(resolved, references.printings, order))
    when = resolved.filter("route = 'card'").groupBy(F.col("ref").alias("source_ref")).agg(
        F.max("batch_no").alias("call_no"), F.min(F.struct(order, "fetched_at"))["fetched_at"].alias("created_at"))
    defined = defined.join(when, "source_ref")
    # A known printing keeps everything but its label.
    known = printings.drop("variant_label").join(defined.select("id", "variant_label", "call_no"), "id")
    created = table_conform(defined.join(printings.select("id"), "id", "left_anti"), "card_printing")
    created = created.join(defined.select("id", "call_no"), "id")

    def count(rows: DataFrame, name: str, condition=F.lit(True)) -> DataFrame:
        return rows.groupBy(F.col("batch_no").alias("call_no")).agg(F.count_if(condition).cast("int").alias(name))

    report = planned_calls(cards).filter(in_run)
    for counted in (count(matched_listings(searches), "products"), count(priced, "prices"), count(searches, "errors", F.col("error").isNotNull()),
                    count(resolved, "jp_created", (F.col("language") == "JP") & (F.col("route") == "card"))):
        report = report.join(counted, "call_no", "left")
    report = report.fillna(0, ["products", "prices", "errors", "jp_created"])

    now.ledger.commit(part, {"price_point": added, "card_printing": known.unionByName(created), "calls": report})
    return now.calls()


def price_backfill_resume_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the backfill from a new cursor until every card has been searched; one row per call."""
    return run_price_backfill(spark, root, scratch_dir(spark, "backfill")).drop("pos_before")


def backfill_resume_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the backfill to its end and return how each call moved the cursor."""
    return run_price_backfill(spark, root, scratch_dir(spark, "backfill")).select(
        "call_no", "pos_before", "processed", F.col("pos").alias("pos_after"), "total", "done")
