"""What the collection is worth.

Valuation rules: a PSA 10 holding (graded, company PSA, grade 10) takes its
printing's newest PSA 10 price when there is one; otherwise the newest raw JP
price, then the newest raw EN price. Only USD prices value a holding, and a
caller-given rate turns dollars into euros (0.92 by default). The value is
unit price x quantity x rate, rounded half up to cents; an unpriced holding
stays null rather than counting as zero.

All prices are reduced per printing in one partially aggregated pass before
they meet the holdings, so the job scans ``price_point`` once and no join
carries a hot printing's rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardvault.operators.latest import newest_per_group, newest_where
from cardvault.plans import views
from cardvault.session import scratch_dir
from cardvault.sources.tables import Tables
from cardvault.plans.memo import shared_plan

DEFAULT_RATE = 0.92
MONEY = "decimal(12,2)"


def _rate(rate: float) -> Column:
    return F.lit(Decimal(str(rate)))


def is_psa10(prefix: str = "") -> Column:
    return (F.col(f"{prefix}is_graded") & (F.col(f"{prefix}grading_company") == "PSA")
            & (F.col(f"{prefix}grade") == F.lit(10).cast("decimal(3,1)")))


def euro_value(unit_price: Column, quantity: Column, rate: float) -> Column:
    """unit_price x quantity x rate, rounded half up to cents."""
    return F.round(unit_price * quantity.cast("decimal(10,0)") * _rate(rate), 2).cast(MONEY)


@shared_plan
def reference_prices_both(prices: DataFrame, tie: str = "id") -> DataFrame:
    """Per printing: the three newest reference prices in any currency and in USD only; of equally new ones, that of greatest ``tie``."""
    slotted = views.price_context_filter(prices.filter(F.col("printing_id").isNotNull()))
    order = [F.col("captured_at"), F.col(tie)]
    usd = F.col("currency") == "USD"
    aggs = []
    for slot in ("jp", "en", "psa10"):
        aggs.append(newest_where(F.col("slot") == slot, order, F.col("price")).alias(f"price_{slot}"))
        aggs.append(newest_where((F.col("slot") == slot) & usd, order, F.col("price")).alias(f"usd_{slot}"))
    return slotted.groupBy("printing_id").agg(*aggs)


@shared_plan
def _held(items, printings, cards, sets, source="OJA") -> DataFrame:
    held = views.collection_by_source(items, source).select(
        F.col("id").alias("item_id"), "printing_id", "quantity", "is_graded", "grading_company", "grade",
        "acquired_date")
    p = printings.select(F.col("id").alias("printing_id"), "card_id", "language")
    c = cards.select(F.col("id").alias("card_id"), "set_id", F.col("number").alias("card_number"))
    s = sets.select(F.col("id").alias("set_id"), F.col("code").alias("set_code"),
                    F.col("name").alias("set_name"))
    return held.join(p, "printing_id").join(c, "card_id").join(s, "set_id")


def _valued(rows: DataFrame, rate: float) -> DataFrame:
    psa = is_psa10() & F.col("usd_psa10").isNotNull()
    slot = (F.when(psa, "psa10").when(F.col("usd_jp").isNotNull(), "jp")
            .when(F.col("usd_en").isNotNull(), "en"))
    unit = F.when(psa, F.col("usd_psa10")).otherwise(F.coalesce("usd_jp", "usd_en"))
    return (rows.withColumn("price_slot", slot).withColumn("unit_price", unit.cast(MONEY))
            .withColumn("value_eur", euro_value(F.col("unit_price"), F.col("quantity"), rate)))


def collection_value(items, printings, cards, sets, prices, rate: float = DEFAULT_RATE, tie: str = "id") -> DataFrame:
    """Each OJA card holding valued in euros from its printing's USD reference prices."""
    rows = _held(items, printings, cards, sets).join(reference_prices_both(prices, tie=tie), "printing_id", "left")
    return _valued(rows, rate).select("item_id", "quantity", "price_slot", "unit_price", "value_eur")


def app_collection_valued(items, printings, cards, sets, prices, rate: float = DEFAULT_RATE) -> DataFrame:
    """The app collection's key columns with its three prices (any currency) and its euro value."""
    rows = _held(items, printings, cards, sets).join(reference_prices_both(prices), "printing_id", "left")
    return _valued(rows, rate).select("item_id", "quantity", "card_number", "set_code", "language", "price_jp",
                                      "price_en", "price_psa10", "price_slot", "value_eur")


def summarize(valued: DataFrame) -> DataFrame:
    """One row: lines, copies, PSA 10 lines, total euro value and unpriced lines."""
    return valued.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0).cast("bigint")).alias("copies"),
        F.count_if(F.coalesce(is_psa10(), F.lit(False))).alias("psa10_lines"),
        F.coalesce(F.sum("value_eur"), F.lit(0)).cast("decimal(22,2)").alias("total_eur"),
        F.count_if(F.col("value_eur").isNull()).alias("unpriced"))


def collection_summary(items, printings, cards, sets, prices, rate: float = DEFAULT_RATE) -> DataFrame:
    rows = _held(items, printings, cards, sets).join(reference_prices_both(prices), "printing_id", "left")
    return summarize(_valued(rows, rate))


def collection_value_by_set(items, printings, cards, sets, prices, rate: float = DEFAULT_RATE) -> DataFrame:
    """The valued collection broken down by set: lines, copies, value and unpriced lines."""
    rows = _held(items, printings, cards, sets).join(reference_prices_both(prices), "printing_id", "left")
    return _valued(rows, rate).groupBy("set_code", "set_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0).cast("bigint")).alias("copies"),
        F.coalesce(F.sum("value_eur"), F.lit(0)).cast("decimal(22,2)").alias("value_eur"),
        F.count_if(F.col("value_eur").isNull()).alias("unpriced"))


def collection_value_history(items, printings, cards, sets, prices, rate: float = DEFAULT_RATE) -> DataFrame:
    """The collection's euro value at the end of each month of the USD reference price history.

    At the end of a month every holding is valued by the rules above with the
    prices known by then (newest captured before the next month, UTC), counting
    a holding from the month of its acquisition date (always, when the date is
    missing). Months run from the first one in which a holding is priced to the
    last month of the USD reference prices; a month lists its priced lines and
    copies and their value.

    Prices are first reduced to the newest per printing, slot and month with a
    partially aggregated ``groupBy``, so a heavily traded printing shrinks to one
    row per month before any other step. Each monthly price then stays in force
    until the next month that has one: a window over one printing's months
    (never more rows than months) finds that month, and ``sequence`` spells out
    the months in between. Holdings are grouped by printing, PSA 10 flag,
    quantity and acquisition month -- lines alike in these have the same value
    each month -- before they meet the monthly prices.
    """
    month = F.to_date(F.date_trunc("month", F.col("captured_at")))
    slotted = views.price_context_filter(prices.filter(F.col("printing_id").isNotNull())).filter(
        (F.col("currency") == "USD") & F.col("captured_at").isNotNull())
    monthly = slotted.withColumn("month", month).groupBy("printing_id", "slot", "month").agg(
        F.max(F.struct("captured_at", "id", "price"))["price"].alias("price"))
    last_month = monthly.agg(F.max("month")).first()[0]
    if last_month is None:
        last_month = dt.date(1970, 1, 1)
    held = (_held(items, printings, cards, sets)
            .withColumn("psa10", F.coalesce(is_psa10(), F.lit(False)))
            .withColumn("since", F.to_date(F.date_trunc("month", F.col("acquired_date"))))
            .groupBy("printing_id", "psa10", "quantity", "since").agg(F.count(F.lit(1)).alias("lines")))
    monthly = monthly.join(held.select("printing_id").distinct(), "printing_id", "left_semi")
    in_force = monthly.withColumn("until", F.coalesce(
        F.date_add(F.lead("month").over(Window.partitionBy("printing_id", "slot").orderBy("month")), -1),
        F.lit(last_month)))
    grid = (in_force.select("printing_id", "slot", "price",
                            F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))).alias("month"))
            .groupBy("printing_id", "month").agg(
                *[F.max(F.when(F.col("slot") == slot, F.col("price"))).alias(f"usd_{slot}")
                  for slot in ("jp", "en", "psa10")]))
    rows = held.join(grid, "printing_id").filter(F.col("since").isNull() | (F.col("since") <= F.col("month")))
    unit = F.when(F.col("psa10") & F.col("usd_psa10").isNotNull(), F.col("usd_psa10")).otherwise(
        F.coalesce("usd_jp", "usd_en")).cast(MONEY)
    priced = rows.withColumn("line_value", euro_value(unit, F.col("quantity"), rate)).filter(
        F.col("line_value").isNotNull())
    return priced.groupBy("month").agg(
        F.sum("lines").alias("priced_lines"),
        F.coalesce(F.sum(F.col("lines") * F.col("quantity").cast("bigint")), F.lit(0).cast("bigint")).alias(
            "priced_copies"),
        F.sum(F.col("line_value") * F.col("lines").cast("decimal(20,0)")).cast("decimal(22,2)").alias("value_eur"),
    ).select("month", F.last_day("month").alias("month_end"), "priced_lines", "priced_copies", "value_eur")


def catalog_summary(sets, cards, printings, prices) -> DataFrame:
    """Row counts of sets, cards, printings and price points, every row counted."""
    one = [sets.agg(F.count(F.lit(1)).alias("sets")), cards.agg(F.count(F.lit(1)).alias("cards")),
           printings.agg(F.count(F.lit(1)).alias("printings")),
           prices.agg(F.count(F.lit(1)).alias("price_points"))]
    out = one[0]
    for part in one[1:]:
        out = out.crossJoin(part)  # one-row aggregates: the product stays one row
    return out


def graded_item_price(items, printings, cards, sets, prices) -> DataFrame:
    """Each graded holding with its printing's newest price for the same company and grade."""
    enriched = views.collection_enriched(items, printings, cards, sets).filter(F.col("is_graded"))
    graded = prices.filter(F.col("printing_id").isNotNull() & F.col("grading_company").isNotNull()
                           & F.col("grade").isNotNull())
    newest = newest_per_group(graded, ["printing_id", "grading_company", "grade"], ["captured_at", "id"],
                              ["price", "currency", "market", "source", "captured_at"])
    return (enriched.select("item_id", "printing_id", "grading_company", "grade")
            .join(newest, ["printing_id", "grading_company", "grade"], "left")
            .select("item_id", "printing_id", "grading_company", "grade", "price", "currency", "market", "source",
                    "captured_at"))


def sealed_collection_value(items, products, prices, rate: float = DEFAULT_RATE) -> DataFrame:
    """Each sealed holding valued from its product's newest raw EN USD price."""
    raw_en = prices.filter(F.col("product_id").isNotNull() & (F.col("market") == "EN")
                           & F.col("grading_company").isNull() & (F.col("currency") == "USD"))
    newest = newest_per_group(raw_en, ["product_id"], ["captured_at", "id"], ["price"])
    held = items.select(F.col("id").alias("item_id"), "product_id", "quantity").join(
        products.select(F.col("id").alias("product_id")).distinct(), "product_id")
    return (held.join(newest, "product_id", "left")
            .select("item_id", "product_id", "quantity", F.col("price").alias("unit_price"),
                    euro_value(F.col("price"), F.col("quantity"), rate).alias("value_eur")))


# --- jobs over stored tables -------------------------------------------------

def _card_args(t: Tables):
    return t.collection_item, t.card_printing, t.card, t.card_set, t.price_point


def collection_value_job(spark: SparkSession, root: str) -> DataFrame:
    return collection_value(*_card_args(Tables(spark, root)))


def collection_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return collection_summary(*_card_args(Tables(spark, root)))


def collection_value_history_job(spark: SparkSession, root: str) -> DataFrame:
    return collection_value_history(*_card_args(Tables(spark, root)))


def collection_value_by_set_job(spark: SparkSession, root: str) -> DataFrame:
    return collection_value_by_set(*_card_args(Tables(spark, root)))


def catalog_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog_summary(t.card_set, t.card, t.card_printing, t.price_point)


def graded_item_price_job(spark: SparkSession, root: str) -> DataFrame:
    return graded_item_price(*_card_args(Tables(spark, root)))


def sealed_collection_value_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sealed_collection_value(t.collection_product_item, t.product, t.price_point)


def app_collection_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the priced collection and its summary to a new folder, and return the valued holdings."""
    refresh_app_collection(spark, root, scratch_dir(spark, "app-collection"))
    return app_collection_valued(*_card_args(Tables(spark, root)))


def refresh_app_collection(spark: SparkSession, root: str, out_root: str, rate: float = DEFAULT_RATE) -> DataFrame:
    """Scheduled refresh: write the priced app collection and its one-row summary.

    The valued collection is written once and the summary is computed from the
    written table, so prices are scanned a single time per refresh.
    """
    t = Tables(spark, root)
    full = views.app_collection(*_card_args(t))
    valued = collection_value(*_card_args(t), rate=rate).select("item_id", "price_slot", "unit_price", "value_eur")
    path = f"{out_root.rstrip('/')}/app_collection.parquet"
    full.join(valued, "item_id").write.parquet(path)
    written = spark.read.parquet(path)
    summarize(written.withColumn("is_graded", F.col("is_graded"))).write.parquet(
        f"{out_root.rstrip('/')}/collection_summary.parquet")
    return written
