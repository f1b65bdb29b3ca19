"""How complete the collection is in each set, and what the missing cards would cost.

Only prices of printings of missing cards are looked at: the price table meets a
semi-join first, and is then reduced to one price per printing by partial
aggregation, so a heavily traded printing is no heavier than others.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.session import scratch_dir
from cardvault.sources.tables import Tables

DEFAULT_RATE = Decimal("0.92")


def shopping_list(cards: DataFrame, printings: DataFrame, items: DataFrame, prices: DataFrame) -> DataFrame:
    """Each card of which no copy is held, with its cheapest printing and price in dollars, if any has one."""
    owned = printings.join(items.filter("quantity > 0").select(F.col("printing_id").alias("id")), "id", "left_semi").select(F.col("card_id").alias("id"))
    missing = cards.join(owned, "id", "left_anti").select(F.col("id").alias("card_id"), "set_id", "number", "name")
    offered = printings.join(missing, "card_id", "left_semi").select(F.col("id").alias("printing_id"), "card_id")
    raw = prices.filter("grading_company is null and currency = 'USD' and price > 0 and printing_id is not null")
    newest = raw.join(offered, "printing_id", "left_semi").groupBy("printing_id").agg(F.max(F.struct("captured_at", "id", "price"))["price"].alias("price"))
    cheapest = newest.join(offered, "printing_id").groupBy("card_id").agg(F.min(F.struct("price", "printing_id")).alias("best"))
    return missing.join(cheapest, "card_id", "left").select("card_id", "set_id", "number", "name", "best.printing_id", "best.price")


def set_completion(sets: DataFrame, cards: DataFrame, wanted: DataFrame, rate: Decimal = DEFAULT_RATE) -> DataFrame:
    """Per set: its cards, those held and missing, and the cost of the missing ones in euros; ``wanted`` is the shopping list."""
    counted = cards.groupBy("set_id").agg(F.count("*").alias("cards"))
    lacking = wanted.groupBy("set_id").agg(F.count("*").alias("missing"), F.count_if(F.col("price").isNull()).alias("unpriced"), F.sum("price").alias("usd"))
    cost = F.round(F.coalesce("usd", F.lit(Decimal(0))) * F.lit(rate), 2).cast("decimal(22,2)")
    number = {name: F.coalesce(name, F.lit(0)) for name in ("cards", "missing", "unpriced")}
    return sets.select(F.col("id").alias("set_id"), F.col("code").alias("set_code")).join(counted, "set_id", "left").join(lacking, "set_id", "left").select(
        "set_id", "set_code", number["cards"].alias("cards"), (number["cards"] - number["missing"]).alias("owned"), number["missing"].alias("missing"),
        number["unpriced"].alias("unpriced"), cost.alias("missing_eur"))


def set_completion_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the shopping list and return how complete each set is."""
    t, path = Tables(spark, root), f"{scratch_dir(spark, 'completion')}/shopping_list.parquet"
    shopping_list(t.card, t.card_printing, t.collection_item, t.price_point).write.parquet(path)
    return set_completion(t.card_set, t.card, spark.read.parquet(path))
