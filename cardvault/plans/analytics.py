"""Price and catalog analytics: coverage, staleness, monthly series, quantiles, counts.

These steer backfills and feed dashboards. All of them aggregate with
``groupBy`` so map tasks combine rows before the shuffle, which keeps one
heavily traded printing from loading a single reducer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.operators.latest import newest_per_group
from cardvault.operators.ranking import global_rank
from cardvault.plans.views import LANGUAGES
from cardvault.session import scratch_dir
from cardvault.sources.tables import Tables

SERIES_KEYS = ["printing_id", "market", "source", "grading_company", "grade"]


def price_coverage(sets, cards, printings, prices) -> DataFrame:
    """Per set and market: printings, those with any price, those with a raw price."""
    flags = (prices.filter(F.col("printing_id").isNotNull() & F.col("market").isin(*LANGUAGES))
             .groupBy("printing_id").agg(
                 *[F.max(F.col("market") == m).alias(f"any_{m}") for m in LANGUAGES],
                 *[F.max((F.col("market") == m) & F.col("grading_company").isNull()).alias(f"raw_{m}")
                   for m in LANGUAGES]))
    p = printings.select(F.col("id").alias("printing_id"), "card_id")
    c = cards.select(F.col("id").alias("card_id"), "set_id")
    s = sets.select(F.col("id").alias("set_id"), F.col("code").alias("set_code"))
    per_printing = p.join(c, "card_id").join(s, "set_id").join(flags, "printing_id", "left")
    per_set = per_printing.groupBy("set_code").agg(
        F.count(F.lit(1)).alias("printings"),
        *[F.count_if(F.coalesce(F.col(f"any_{m}"), F.lit(False))).alias(f"priced_{m}") for m in LANGUAGES],
        *[F.count_if(F.coalesce(F.col(f"raw_{m}"), F.lit(False))).alias(f"rawp_{m}") for m in LANGUAGES])
    all_sets = sets.select(F.col("code").alias("set_code")).distinct().join(per_set, "set_code", "left")
    markets = F.array(*[F.struct(F.lit(m).alias("market"), F.col(f"priced_{m}").alias("priced"),
                                 F.col(f"rawp_{m}").alias("raw_priced")) for m in LANGUAGES])
    return (all_sets.select("set_code", "printings", F.inline(markets))
            .select("set_code", "market", F.coalesce("printings", F.lit(0)).cast("bigint").alias("printings"),
                    F.coalesce("priced", F.lit(0)).cast("bigint").alias("priced"),
                    F.coalesce("raw_priced", F.lit(0)).cast("bigint").alias("raw_priced")))


DEFAULT_AS_OF = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def stale_prices(prices: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Printing price series whose newest observation is older than ``as_of`` minus ``days``."""
    as_of_col = F.lit(as_of).cast("timestamp")
    last = (prices.filter(F.col("printing_id").isNotNull()).groupBy(*SERIES_KEYS)
            .agg(F.max("captured_at").alias("last_captured_at")))
    age_seconds = F.unix_micros(as_of_col) - F.unix_micros(F.col("last_captured_at"))
    return (last.filter(F.col("last_captured_at") < as_of_col - F.make_dt_interval(F.lit(days)))
            .select(*SERIES_KEYS, "last_captured_at",
                    F.floor(age_seconds / F.lit(86_400_000_000)).cast("int").alias("age_days")))


def price_monthly_series(prices: DataFrame) -> DataFrame:
    """Per printing series and UTC calendar month: last price, low, high and count.

    Replayed copies share an id and count once: rows are first reduced to one
    per id (a shuffle on the id, which spreads evenly), then aggregated with
    map-side combining.
    """
    keys = SERIES_KEYS + ["currency"]
    one_per_id = prices.filter(F.col("printing_id").isNotNull()).dropDuplicates(["id"])
    monthly = one_per_id.withColumn("month", F.to_date(F.date_trunc("month", F.col("captured_at"))))
    return monthly.groupBy(*keys, "month").agg(
        F.max(F.struct("captured_at", "id", "price"))["price"].alias("last_price"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("n"))


PRICE_COLUMNS = ["id", "printing_id", "product_id", "market", "source", "grading_company", "grade", "price",
                 "currency", "captured_at", "created_at"]


def price_replay_dedup(prices: DataFrame) -> DataFrame:
    """One price row per id; when copies differ, the greatest created_at, then captured_at."""
    rest = [c for c in PRICE_COLUMNS if c not in ("id", "created_at", "captured_at")]
    out = newest_per_group(prices, ["id"], ["created_at", "captured_at", *rest], ["created_at", "captured_at", *rest])
    return out.select(*PRICE_COLUMNS)


def language_coverage(cards, printings) -> DataFrame:
    """Per card: which of the four languages it is printed in, and its printing count."""
    per_card = printings.groupBy("card_id").agg(
        *[F.max(F.col("language") == lang).alias(f"has_{lang.lower()}") for lang in LANGUAGES],
        F.count(F.lit(1)).alias("printings"))
    out = cards.select(F.col("id").alias("card_id"), "number").join(per_card, "card_id", "left")
    return out.select("card_id", "number",
                      *[F.coalesce(F.col(f"has_{lang.lower()}"), F.lit(False)).alias(f"has_{lang.lower()}")
                        for lang in LANGUAGES],
                      F.coalesce("printings", F.lit(0)).cast("bigint").alias("printings"))


def price_quantiles_approx(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per market, source, company, grade, currency.

    ``percentile_approx`` keeps a bounded quantile sketch per group (rank error
    about n / accuracy), merges sketches across tasks, and returns prices
    present in the group.
    """
    keys = ["market", "source", "grading_company", "grade", "currency"]
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    out = prices.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(*keys, "n", *[F.col("q")[i].cast("decimal(12,2)").alias(name)
                                    for i, name in enumerate(["p10", "p50", "p90"])])


EXACT_BELOW = 1_000


def priced_printings_approx(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct printings priced per source and market, with exact row counts.

    A HyperLogLog++ sketch per group estimates the distinct count within about
    ``rsd``. Groups the sketch places near or below ``EXACT_BELOW`` are counted
    exactly, by a two-stage distinct over those groups' rows only.
    """
    priced = prices.filter(F.col("printing_id").isNotNull())
    est = priced.groupBy("source", "market").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("printing_id", rsd).alias("estimate"))
    small = est.filter(F.col("estimate") < F.lit(int(EXACT_BELOW * 1.2))).select("source", "market")
    exact = (priced.join(small, ["source", "market"], "left_semi").select("source", "market", "printing_id")
             .distinct().groupBy("source", "market").agg(F.count(F.lit(1)).alias("exact")))
    joined = est.join(exact, ["source", "market"], "left")
    return joined.select("source", "market", "rows",
                         F.coalesce("exact", "estimate").cast("bigint").alias("printings"))


def card_count(cards: DataFrame) -> DataFrame:
    """The number of card rows, repeats and nulls included."""
    return cards.agg(F.count(F.lit(1)).alias("total"))


def card_order(cards: DataFrame):
    """Cards in backfill order: number in code-point order (nulls last), then id."""
    return [F.col("number").asc_nulls_last(), F.col("id").asc_nulls_last()]


def card_batch_slice(cards: DataFrame, pos: int = 0, size: int = 30) -> DataFrame:
    """Rows ``pos+1 .. pos+size`` of the card order, with their 1-based rank."""
    ranked = global_rank(cards.select("id", "number"), card_order(cards))
    return (ranked.filter((F.col("rank") > F.lit(pos)) & (F.col("rank") <= F.lit(pos + size)))
            .select(F.col("rank").cast("bigint").alias("rank"), "number"))


# --- jobs over stored tables -------------------------------------------------

def price_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return price_coverage(t.card_set, t.card, t.card_printing, t.price_point)


def stale_prices_job(spark: SparkSession, root: str) -> DataFrame:
    return stale_prices(Tables(spark, root).price_point)


PRICE_CHANGE_SHARE = Decimal("0.2")
"""Default alert level: the newest price differs from the previous one by more than 20 %."""


def price_change_alerts(prices: DataFrame, min_share: Decimal = PRICE_CHANGE_SHARE) -> DataFrame:
    """Price series whose newest observation moved more than ``min_share`` against the one before it.

    A series is one printing in one market, source, grading company, grade and
    currency; observations are ordered by (captured_at, id). The newest one per
    series comes from a partially aggregated ``groupBy``. The previous one is the
    newest among the series' other observations: every observation is joined to
    its series' newest (adaptive execution splits the join when one series holds
    many rows) and aggregated again, carrying the newest values through the
    grouping, so no window ever sorts a whole series in one task. Replayed copies
    of the newest observation (same id) never count as its previous one. The
    test is exact decimal arithmetic, ``|new - previous| > min_share * previous``;
    a series whose previous price is not positive raises no alert. The share is
    an exact decimal rounded half away from zero to six places.
    """
    keys = SERIES_KEYS + ["currency"]
    obs = prices.filter(F.col("printing_id").isNotNull() & F.col("price").isNotNull()
                        & F.col("captured_at").isNotNull()).select(*keys, "captured_at", "id", "price")
    newest = newest_per_group(obs, keys, ["captured_at", "id"], ["captured_at", "id", "price"]).select(
        *[F.col(k).alias(f"n_{k}") for k in keys], F.col("captured_at").alias("n_at"), F.col("id").alias("n_id"),
        F.col("price").alias("n_price"))
    same_series = [obs[k].eqNullSafe(newest[f"n_{k}"]) for k in keys]
    older = obs.join(newest, same_series).filter(
        (F.struct("captured_at", "id") < F.struct("n_at", "n_id")) & ~F.col("id").eqNullSafe(F.col("n_id")))
    pairs = older.groupBy(*keys, "n_at", "n_price").agg(F.max(F.struct("captured_at", "id", "price")).alias("p"))
    prev = F.col("p.price")
    moved = (prev > 0) & (F.abs(F.col("n_price") - prev) > F.lit(min_share) * prev)
    return pairs.filter(moved).select(
        *keys, prev.alias("previous_price"), F.col("p.captured_at").alias("previous_at"),
        F.col("n_price").alias("price"), F.col("n_at").alias("captured_at"),
        F.round((F.col("n_price") - prev) / prev, 6).alias("change_share"))


def price_monthly_series_job(spark: SparkSession, root: str) -> DataFrame:
    return price_monthly_series(Tables(spark, root).price_point)


def price_change_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    return price_change_alerts(Tables(spark, root).price_point)


def price_replay_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return write_price_replay_dedup(spark, root, scratch_dir(spark, "price-dedup"))


def language_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return language_coverage(t.card, t.card_printing)


def price_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return price_quantiles_approx(Tables(spark, root).price_point)


def priced_printings_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return priced_printings_approx(Tables(spark, root).price_point)


def card_count_job(spark: SparkSession, root: str) -> DataFrame:
    return card_count(Tables(spark, root).card)


def card_batch_slice_job(spark: SparkSession, root: str) -> DataFrame:
    return card_batch_slice(Tables(spark, root).card)


def write_price_replay_dedup(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write the price table without repeated rows to a new folder and return it."""
    path = f"{out_root.rstrip('/')}/price_point.parquet"
    price_replay_dedup(Tables(spark, root).price_point).write.parquet(path)
    return spark.read.parquet(path)
