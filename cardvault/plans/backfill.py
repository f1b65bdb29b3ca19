"""Price backfill from landed marketplace searches.

Each landed response is one search for a card number. Its listings are kept
when their name really names the code, resolved to a printing (by marketplace
id for EN listings, else to a listing printing under the searched card), and
their seven cent columns become priced (company, grade) rows. For every
printing a backfill touches, the backfill source's earlier prices are replaced
by those of the latest batch that touched it, priced or not.

All lookups are joins -- no table is collected -- and the only join against
the large price table is an anti-join on the touched printings, which
adaptive execution either broadcasts (when the touched set is measured small)
or runs as a skew-split sort-merge join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.functions import listings as lst
from cardvault.functions.catalog import catalog_source_ref, listing_source_ref, variant_label, variant_slug
from cardvault.operators.merge import stable_id
from cardvault.sources.feeds import catalog_feed_scan, price_feed_scan
from cardvault.session import scratch_dir
from cardvault.sources.tables import Tables, table_conform
from cardvault.plans.memo import shared_plan
from cardvault.plans.references import References

BACKFILL_SOURCE = "PRICECHARTING"


@shared_plan
def listing_rows(responses: DataFrame) -> DataFrame:
    """Every listing with its derived language, label, variant, marketplace id and reference."""
    rows = price_feed_scan(responses, with_error=True)
    labelled = rows.select(
        "*",
        lst.listing_language(F.col("console_name")).alias("language"),
        lst.listing_label(F.col("product_name")).alias("variant_label"),
        lst.listing_tcg_id(F.col("tcg_id")).alias("tcg_key"),
        listing_source_ref(F.col("listing_id")).alias("source_ref"))
    return labelled.withColumn("variant", lst.listing_variant("variant_label"))


@shared_plan
def matched_listings(responses: DataFrame) -> DataFrame:
    """Listings whose name names the searched code."""
    return listing_rows(responses).filter(lst.names_code(F.col("product_name"), F.col("code")))


def _grade_stack_sql() -> str:
    rows = []
    for feed, company, grade in lst.GRADE_COLUMNS:
        company_sql = f"'{company}'" if company else "CAST(NULL AS STRING)"
        grade_sql = f"CAST({grade} AS DECIMAL(3,1))" if grade else "CAST(NULL AS DECIMAL(3,1))"
        rows.append(f"'{feed}', {company_sql}, {grade_sql}, `{lst.flat_name(feed)}`")
    return f"stack({len(rows)}, {', '.join(rows)}) AS (price_column, grading_company, grade, cents)"


def grade_prices(listings: DataFrame) -> DataFrame:
    """The seven cent columns of each listing as priced (company, grade) rows above zero."""
    out = listings.select("*", F.expr(_grade_stack_sql()))
    out = out.withColumn("price_value", lst.cents_to_price(F.col("cents"))).drop("cents")
    return out.filter(F.col("price_value").isNotNull())


@shared_plan
def tcg_lookup(printings: DataFrame) -> DataFrame:
    """One printing per marketplace id: the greatest printing id when several share it."""
    return (printings.filter(F.col("tcgplayer_id").isNotNull())
            .groupBy(F.col("tcgplayer_id").alias("tcg_key"))
            .agg(F.max(F.struct("id", "card_id")).alias("p"))
            .select("tcg_key", F.col("p.id").alias("tcg_printing_id"), F.col("p.card_id").alias("tcg_card_id")))


@shared_plan
def card_lookup(cards: DataFrame) -> DataFrame:
    """One card per number: the least card id when several share it."""
    return (cards.filter(F.col("number").isNotNull()).groupBy(F.col("number").alias("code"))
            .agg(F.min("id").alias("code_card_id")))


@shared_plan
def resolve_listings(responses: DataFrame, printings: DataFrame, cards: DataFrame) -> DataFrame:
    """Matched listings of successful responses, each routed to a printing or to its card.

    Route 'tcgplayer': an EN listing whose marketplace id is a known printing's.
    Route 'card': every other listing, under the card numbered as the searched
    code, identified by its listing reference; dropped without such a card or
    without a listing id.
    """
    ok = matched_listings(responses.filter(F.col("error").isNull()))
    joined = (ok.join(tcg_lookup(printings), "tcg_key", "left")
              .join(card_lookup(cards), "code", "left"))
    by_tcg = (F.col("language") == "EN") & F.col("tcg_printing_id").isNotNull()
    routed = joined.select(
        "*",
        F.when(by_tcg, "tcgplayer").when(F.col("code_card_id").isNotNull() & F.col("source_ref").isNotNull(), "card")
        .alias("route"))
    return routed.filter(F.col("route").isNotNull()).select(
        "*",
        F.when(F.col("route") == "tcgplayer", F.col("tcg_printing_id")).alias("printing_id"),
        F.when(F.col("route") == "tcgplayer", F.col("tcg_card_id")).otherwise(F.col("code_card_id")).alias("card_id"),
        F.when(F.col("route") == "card", F.col("source_ref")).alias("ref"))


def listing_resolve(responses, printings, cards) -> DataFrame:
    return resolve_listings(responses, printings, cards).select(
        "run_id", "batch_no", "code", "pos", "route", "printing_id", "card_id", "language",
        F.col("ref").alias("source_ref"))


@shared_plan
def existing_by_ref(printings: DataFrame) -> DataFrame:
    """One existing printing per reference: the least id when several share it."""
    return (printings.filter(F.col("source_ref").isNotNull()).groupBy("source_ref")
            .agg(F.min_by(F.struct("id", *[c for c in printings.columns if c not in ("id", "source_ref")]),
                          F.col("id")).alias("p"))
            .select("source_ref", "p.*"))


def listing_order():
    return F.struct("fetched_at", "run_id", "batch_no", "code", "pos")


@shared_plan
def listing_printing_upsert(responses, printings, cards) -> DataFrame:
    """Printings defined by 'card'-route listings, created or updated, keyed by reference.

    The last applied listing's label overwrites ``variant_label``; an existing
    printing keeps every other column. A new printing takes its first listing's
    card, language and variant, origin STANDARD, and an id derived from its
    reference.
    """
    return fold_listing_printings(resolve_listings(responses, printings, cards), printings, listing_order())


def fold_listing_printings(resolved: DataFrame, printings: DataFrame, order: Column) -> DataFrame:
    """The printings that resolved listings define, if the listings are applied in ``order``."""
    routed = resolved.filter(F.col("route") == "card")
    folded = routed.groupBy(F.col("ref").alias("source_ref")).agg(
        F.max(F.struct(order.alias("o"), F.col("variant_label").alias("v")))["v"].alias("variant_label"),
        F.min(F.struct(order.alias("o"), F.col("card_id").alias("card_id"), F.col("language").alias("language"),
                       F.col("variant").alias("variant"))).alias("first"))
    old = existing_by_ref(printings).select("source_ref", "id", "card_id", "language", "variant", "origin", "set_id",
                                            "image_url", "tcgplayer_id")
    j = folded.join(old.withColumn("matched", F.lit(True)), "source_ref", "left")
    new = F.col("matched").isNull()
    return j.select(
        "source_ref",
        F.when(new, stable_id("card_printing", F.col("source_ref"))).otherwise(F.col("id")).alias("id"),
        F.when(new, F.col("first.card_id")).otherwise(F.col("card_id")).alias("card_id"),
        F.when(new, F.col("first.language")).otherwise(F.col("language")).alias("language"),
        F.when(new, F.col("first.variant")).otherwise(F.col("variant")).alias("variant"),
        F.col("variant_label"),
        F.when(new, F.lit("STANDARD")).otherwise(F.col("origin")).alias("origin"),
        F.when(new, F.lit(None).cast("string")).otherwise(F.col("set_id")).alias("set_id"),
        F.when(new, F.lit(None).cast("string")).otherwise(F.col("image_url")).alias("image_url"),
        F.when(new, F.lit(None).cast("string")).otherwise(F.col("tcgplayer_id")).alias("tcgplayer_id"))


@shared_plan
def touched_targets(resolved: DataFrame, printings: DataFrame) -> DataFrame:
    """Each resolved listing with the printing it touches: an id, or a new printing's reference."""
    refs = existing_by_ref(printings).select("source_ref", F.col("id").alias("ref_printing_id"))
    j = resolved.join(refs, F.col("ref") == refs["source_ref"], "left").drop(refs["source_ref"])
    target = F.coalesce(F.col("printing_id"), F.col("ref_printing_id"), F.col("ref"))
    is_new = F.col("printing_id").isNull() & F.col("ref_printing_id").isNull()
    return j.withColumn("target", target).withColumn("is_new", is_new)


@shared_plan
def touched_printings(responses, printings, cards) -> DataFrame:
    t = touched_targets(resolve_listings(responses, printings, cards), printings)
    return t.groupBy("target").agg(F.max("is_new").alias("is_new"))


@shared_plan
def batch_order(responses: DataFrame) -> DataFrame:
    """Per landed batch, its place in apply order: least fetched_at, then run, then batch number."""
    return (responses.groupBy("run_id", "batch_no").agg(F.min("fetched_at").alias("batch_started"))
            .withColumn("batch_key", F.struct("batch_started", "run_id", "batch_no")))


@shared_plan
def fresh_prices(responses, printings, cards) -> DataFrame:
    """The backfill's final rows: for each touched printing, its latest touching batch's prices."""
    t = touched_targets(resolve_listings(responses, printings, cards), printings)
    t = t.join(batch_order(responses).select("run_id", "batch_no", "batch_key"), ["run_id", "batch_no"])
    last = t.groupBy("target").agg(F.max("batch_key").alias("last_batch"))
    priced = grade_prices(t)
    fresh = priced.join(last, "target").filter(F.col("batch_key") == F.col("last_batch"))
    return fresh.select(
        F.col("target").alias("printing_ref"), "is_new", F.col("language").alias("market"), "grading_company",
        "grade", F.col("price_value").alias("price"), F.lit("USD").alias("currency"),
        F.col("fetched_at").alias("captured_at"), "run_id", "batch_no", "code", "pos", "price_column")


BACKFILLED = ["printing_ref", "market", "grading_company", "grade", "price", "currency", "captured_at"]


def price_backfill(responses, printings, cards) -> DataFrame:
    return fresh_prices(responses, printings, cards).select(*BACKFILLED)


PRICE_OUT = ["printing_id", "product_id", "market", "source", "grading_company", "grade", "price", "currency",
             "captured_at"]


def replace_prices(prices: DataFrame, fresh: DataFrame, touched: DataFrame) -> DataFrame:
    """Prices without the backfill source's rows of touched printings, plus the fresh rows.

    Only backfill-source rows go through the anti-join; every other row passes
    straight through, so most of the table never meets a shuffle.
    """
    backfilled = prices.filter(F.col("source") == BACKFILL_SOURCE)
    others = prices.filter((F.col("source") != BACKFILL_SOURCE) | F.col("source").isNull())
    kept = backfilled.join(touched.select(F.col("target").alias("printing_id")), "printing_id", "left_anti")
    return others.unionByName(kept).unionByName(fresh, allowMissingColumns=True)


def price_replace(prices, responses, printings, cards, fresh: DataFrame | None = None) -> DataFrame:
    """All prices after the backfill; ``fresh`` are its ``fresh_prices`` if they are stored already."""
    fresh = fresh_prices(responses, printings, cards) if fresh is None else fresh
    upserted = listing_printing_upsert(responses, printings, cards).select("source_ref", F.col("id").alias("new_id"))
    fresh = (fresh.join(upserted, fresh["printing_ref"] == upserted["source_ref"], "left")
             .select(F.coalesce("new_id", "printing_ref").alias("printing_id"), F.lit(None).cast("string")
                     .alias("product_id"), "market", F.lit(BACKFILL_SOURCE).alias("source"), "grading_company",
                     "grade", "price", "currency", "captured_at",
                     # The fetch time, so that a second run writes the same rows.
                     F.col("captured_at").alias("created_at"),
                     stable_id("price_point", F.col("run_id"), F.col("batch_no"), F.col("code"), F.col("pos"),
                               F.col("price_column")).alias("id")))
    touched = touched_printings(responses, printings, cards)
    touched = (touched.join(upserted, touched["target"] == upserted["source_ref"], "left")
               .select(F.coalesce("new_id", "target").alias("target")))
    return replace_prices(prices, fresh, touched)


def price_sync_report(responses, printings, cards) -> DataFrame:
    """One row per landed batch: codes, matched listings, prices, errors and JP card-route listings."""
    per_batch = responses.groupBy("run_id", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("processed"),
        F.count_if(F.col("error").isNotNull()).cast("int").alias("errors"),
        F.max(F.when(F.col("error").isNotNull(), F.struct("fetched_at", "code", "error")))["error"].alias("err"))
    matched = matched_listings(responses).groupBy("run_id", "batch_no").agg(
        F.count(F.lit(1)).cast("int").alias("products"))
    resolved = resolve_listings(responses, printings, cards)
    jp = resolved.groupBy("run_id", "batch_no").agg(
        F.count_if((F.col("language") == "JP") & (F.col("route") == "card")).cast("int").alias("jp_created"))
    priced = grade_prices(resolved).groupBy("run_id", "batch_no").agg(F.count(F.lit(1)).cast("int").alias("prices"))
    out = (per_batch.join(matched, ["run_id", "batch_no"], "left").join(priced, ["run_id", "batch_no"], "left")
           .join(jp, ["run_id", "batch_no"], "left"))
    return out.select("run_id", "batch_no", "processed", F.coalesce("products", F.lit(0)).alias("products"),
                      F.coalesce("prices", F.lit(0)).alias("prices"), "errors",
                      F.coalesce("jp_created", F.lit(0)).alias("jp_created"),
                      F.substring("err", 1, 200).alias("last_error"))


# --- jobs over stored tables -------------------------------------------------

def _args(t: Tables):
    return t.price_response, t.card_printing, t.card


def price_feed_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return price_feed_scan(Tables(spark, root).price_response)


def listing_attributes_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_rows(Tables(spark, root).price_response).select(
        "run_id", "batch_no", "code", "pos", "language", "variant_label", "variant",
        F.col("tcg_key").alias("tcg_id"))


def listing_code_match_job(spark: SparkSession, root: str) -> DataFrame:
    return matched_listings(Tables(spark, root).price_response).select(
        "run_id", "batch_no", "code", "pos", "listing_id", "product_name")


def grade_price_unpivot_job(spark: SparkSession, root: str) -> DataFrame:
    rows = grade_prices(matched_listings(Tables(spark, root).price_response))
    return rows.select("run_id", "batch_no", "code", "pos", "price_column", F.col("language").alias("market"),
                       "grading_company", "grade", F.col("price_value").alias("price"))


def listing_resolve_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_resolve(*_args(Tables(spark, root)))


def touched_printings_job(spark: SparkSession, root: str) -> DataFrame:
    return touched_printings(*_args(Tables(spark, root)))


def listing_printing_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    return listing_printing_upsert(*_args(Tables(spark, root)))


def price_replace_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return price_replace(t.price_point, *_args(t)).select(*PRICE_OUT)


def price_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the backfill into a new folder of tables and return the price rows it has added."""
    return write_price_backfill(spark, root, scratch_dir(spark, "price-backfill"))


def price_sync_report_job(spark: SparkSession, root: str) -> DataFrame:
    return price_sync_report(*_args(Tables(spark, root)))


def variant_normalize_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct variant label from catalog names and listing names, with its slug."""
    t = Tables(spark, root)
    from_catalog = catalog_feed_scan(t.catalog_page).select(variant_label("name").alias("variant_label"))
    from_listings = price_feed_scan(t.price_response).select(
        lst.listing_label(F.col("product_name")).alias("variant_label"))
    labels = from_catalog.unionByName(from_listings).distinct()
    return labels.select("variant_label", variant_slug("variant_label").alias("variant"))


def source_ref_assign_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    items = catalog_feed_scan(t.catalog_page).select(
        "run_id", F.lit("catalog").alias("origin"), F.col("page").alias("page_or_batch"),
        F.col("pos").cast("string").alias("pos_key"),
        catalog_source_ref(F.col("tcgplayer_id"), F.col("item_id")).alias("source_ref"))
    found = price_feed_scan(t.price_response).select(
        "run_id", F.lit("listing").alias("origin"), F.col("batch_no").alias("page_or_batch"),
        F.concat_ws("|", F.col("code"), F.col("pos").cast("string")).alias("pos_key"),
        listing_source_ref(F.col("listing_id")).alias("source_ref"))
    return items.unionByName(found)


def own_reference_first(printings: DataFrame) -> DataFrame:
    """Printings as a backfill should look them up if, of several with one marketplace id, the one that it names is meant."""
    owner = F.col("source_ref") == F.concat(F.lit("tcgplayer:"), F.col("tcgplayer_id"))
    named = printings.filter(owner).select("tcgplayer_id", F.lit(True).alias("named")).distinct()
    known = F.when(F.col("named").isNull() | owner, F.col("tcgplayer_id"))
    return printings.join(named, "tcgplayer_id", "left").withColumn("tcgplayer_id", known).select(*printings.columns)


def write_price_backfill(spark: SparkSession, root: str, out_root: str, responses: DataFrame | None = None, overrides=None,
                         prices: DataFrame | None = None, lookup=None) -> DataFrame:
    """Run the backfill, write its tables and return the price rows it has added.

    Writes the printing table, the price table, the added rows and the batch
    report as new tables below ``out_root``; inputs are never changed, so a
    failed run leaves the previous state readable and a rerun on the same
    responses gives the same tables. ``responses`` and ``prices`` replace the
    landed and stored ones, ``overrides`` reads named tables from other roots, and
    ``lookup`` may change the printings in which listings are looked up.
    """
    t = Tables(spark, root, overrides)
    responses = t.price_response if responses is None else responses
    printings, cards, out = t.card_printing, t.card, out_root.rstrip("/")
    references = References(spark, root, printings)
    known = references.printings if lookup is None else lookup(references.printings)
    # All steps below start from the same resolved listings; there are as many as the responses have, so they wait on disk.
    resolved = resolve_listings(responses, known, cards).persist(StorageLevel.DISK_ONLY)
    try:
        upserted = references.own(listing_printing_upsert(responses, known, cards))
        labels = upserted.select("id", F.col("variant_label").alias("new_label"), F.lit(True).alias("hit"))
        updated = printings.join(labels, "id", "left")
        updated = (updated.withColumn("variant_label", F.when(F.col("hit"), F.col("new_label"))
                                      .otherwise(F.col("variant_label"))).drop("new_label", "hit"))
        created = upserted.join(printings.select("id"), "id", "left_anti")
        updated.unionByName(table_conform(created, "card_printing", natural_key=["source_ref"])).write.parquet(f"{out}/card_printing.parquet")
        fresh_prices(responses, known, cards).write.parquet(f"{out}/fresh_prices.parquet")
        fresh = spark.read.parquet(f"{out}/fresh_prices.parquet")
        prices = price_replace(t.price_point if prices is None else prices, responses, known, cards, fresh)
        table_conform(prices, "price_point").write.parquet(f"{out}/price_point.parquet")
        price_sync_report(responses, known, cards).write.parquet(f"{out}/price_sync_report.parquet")
    finally:
        resolved.unpersist()
    return fresh.select(*BACKFILLED)
