"""The catalog's read views: enriched holdings, reference prices and the app collection.

Every function takes DataFrames and returns a DataFrame; the ``*_job``
functions read the stored tables under a root folder first.

Scale notes. ``price_point`` is by far the largest table and one printing may
hold a large share of its rows. Prices are always reduced per printing with a
partially aggregated ``groupBy`` before any join, so no join sees the hot key
with more than one row. How each join runs is left to adaptive execution,
which broadcasts only a side measured small at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.operators.latest import newest_per_group, newest_where, oldest_per_group
from cardvault.sources.tables import Tables
from cardvault.plans.memo import shared_plan

LANGUAGES = ["JP", "EN", "FR", "CN"]


def price_slot(prices: DataFrame) -> Column:
    """The reference slot a price row can fill: 'jp', 'en', 'psa10' or null.

    Raw JP and raw EN need a null grading company and that market (the grade is
    not tested); PSA 10 needs company PSA and grade 10 in any market.
    """
    raw = F.col("grading_company").isNull()
    return (F.when(raw & (F.col("market") == "JP"), F.lit("jp"))
            .when(raw & (F.col("market") == "EN"), F.lit("en"))
            .when((F.col("grading_company") == "PSA") & (F.col("grade") == F.lit(10).cast("decimal(3,1)")),
                  F.lit("psa10")))


def price_context_filter(prices: DataFrame) -> DataFrame:
    """Price rows tagged with the slot they can fill; rows fitting none are dropped."""
    fits = (F.col("grading_company").isNull() & F.col("market").isin("JP", "EN")) | (
        (F.col("grading_company") == "PSA") & (F.col("grade") == F.lit(10).cast("decimal(3,1)")))
    return prices.filter(fits).select(
        "id", "printing_id", "product_id", price_slot(prices).alias("slot"), "market", "source",
        "grading_company", "grade", "price", "currency", "captured_at")


@shared_plan
def reference_prices(prices: DataFrame) -> DataFrame:
    """Newest raw JP, raw EN and PSA 10 price per printing, in one shuffle.

    Newest is greatest ``captured_at``, then greatest ``id``. Only printings
    with at least one slotted price appear.
    """
    slotted = price_context_filter(prices.filter(F.col("printing_id").isNotNull()))
    order = [F.col("captured_at"), F.col("id")]
    return slotted.groupBy("printing_id").agg(
        newest_where(F.col("slot") == "jp", order, F.col("price")).alias("price_jp"),
        newest_where(F.col("slot") == "en", order, F.col("price")).alias("price_en"),
        newest_where(F.col("slot") == "psa10", order, F.col("price")).alias("price_psa10"),
    )


def latest_reference_prices(printings: DataFrame, prices: DataFrame) -> DataFrame:
    """Every printing with its own newest JP, EN and PSA 10 price (never a sibling's)."""
    refs = reference_prices(prices)
    return (printings.select(F.col("id").alias("printing_id"))
            .join(refs, "printing_id", "left")
            .select("printing_id", "price_jp", "price_en", "price_psa10"))


@shared_plan
def printing_image_fallback(printings: DataFrame) -> DataFrame:
    """Every printing with an image: its own, else the earliest-created sibling's that has one.

    Siblings share the card and may be in any language; ties on ``created_at``
    go to the least id. ``image_from`` says 'own', 'sibling' or 'none'. An
    empty string counts as an image.
    """
    firsts = oldest_per_group(printings.filter(F.col("image_url").isNotNull()), ["card_id"],
                              ["created_at", "id"], ["image_url"]).withColumnRenamed("image_url", "sibling_url")
    joined = printings.select("id", "card_id", "image_url").join(firsts, "card_id", "left")
    return joined.select(
        F.col("id").alias("printing_id"), "card_id",
        F.coalesce("image_url", "sibling_url").alias("image_url"),
        F.when(F.col("image_url").isNotNull(), "own").when(F.col("sibling_url").isNotNull(), "sibling")
        .otherwise("none").alias("image_from"))


def collection_by_source(items: DataFrame, source: str = "OJA") -> DataFrame:
    """Card holdings recorded by one source app (exact match; null sources drop)."""
    return items.filter(F.col("source_app") == F.lit(source))


def _sets(sets: DataFrame) -> DataFrame:
    return sets.select(F.col("id").alias("set_id"), F.col("code").alias("set_code"),
                       F.col("name").alias("set_name"))


def collection_enriched(items: DataFrame, printings: DataFrame, cards: DataFrame, sets: DataFrame) -> DataFrame:
    """Every card holding with its printing, card and set (inner joins), 21 columns."""
    p = printings.select(F.col("id").alias("printing_id"), "card_id", "language", "rarity", "variant",
                         "is_exclusive", "image_url")
    c = cards.select(F.col("id").alias("card_id"), F.col("set_id"), F.col("number").alias("card_number"),
                     F.col("name").alias("card_name"), "category", "colors")
    i = items.select(F.col("id").alias("item_id"), "printing_id", "quantity", "condition", "is_graded",
                     "grading_company", "cert_number", "grade", "acquired_price", "acquired_currency")
    return (i.join(p, "printing_id").join(c, "card_id").join(_sets(sets), "set_id")
            .select("item_id", "quantity", "condition", "is_graded", "grading_company", "cert_number", "grade",
                    "acquired_price", "acquired_currency", "printing_id", "language", "rarity", "variant",
                    "is_exclusive", "image_url", "card_number", "card_name", "category", "colors", "set_code",
                    "set_name"))


def product_collection_enriched(items: DataFrame, products: DataFrame, sets: DataFrame) -> DataFrame:
    """Every sealed holding with its product (inner) and, when known, its set (left)."""
    p = products.select(F.col("id").alias("product_id"), "set_id", "language", "product_type",
                        F.col("name").alias("product_name"), "is_exclusive", "image_url")
    i = items.select(F.col("id").alias("item_id"), "product_id", "quantity", "condition", "acquired_price",
                     "acquired_currency")
    return (i.join(p, "product_id").join(_sets(sets), "set_id", "left")
            .select("item_id", "quantity", "condition", "acquired_price", "acquired_currency", "product_id",
                    "language", "product_type", "product_name", "is_exclusive", "image_url", "set_code",
                    "set_name"))


def app_collection(items: DataFrame, printings: DataFrame, cards: DataFrame, sets: DataFrame,
                   prices: DataFrame, source: str = "OJA") -> DataFrame:
    """The app's flat priced collection: one row per holding of ``source`` with all parents.

    Joins holding -> printing -> card -> the card's set (inner), then the
    printing's image with sibling fallback and its three reference prices.
    The holdings are filtered first so every later join works on them only.
    """
    held = collection_by_source(items, source).select(
        F.col("id").alias("item_id"), "printing_id", "quantity", "is_graded", "grading_company", "cert_number",
        "grade")
    p = printings.select(F.col("id").alias("printing_id"), "card_id", "language", "variant", "variant_label",
                         "origin")
    c = cards.select(F.col("id").alias("card_id"), "set_id", F.col("number").alias("card_number"),
                     F.col("name").alias("card_name"), "category")
    images = printing_image_fallback(printings).select("printing_id", "image_url")
    refs = reference_prices(prices)
    return (held.join(p, "printing_id").join(c, "card_id").join(_sets(sets), "set_id")
            .join(images, "printing_id", "left").join(refs, "printing_id", "left")
            .select("item_id", "quantity", "is_graded", "grading_company", "cert_number", "grade", "language",
                    "variant", "variant_label", "origin", "image_url", "card_number", "card_name", "category",
                    "set_code", "set_name", "price_jp", "price_en", "price_psa10"))


PRICE_LATEST_COLUMNS = ["printing_id", "market", "source", "grading_company", "grade", "price", "currency",
                        "captured_at"]


def price_latest(prices: DataFrame) -> DataFrame:
    """Newest price per (printing, market, source, company, grade); nulls group together.

    Currency and product are not in the key, so all sealed prices of one
    market, source and grade collapse into one group under a null printing.
    """
    keys = ["printing_id", "market", "source", "grading_company", "grade"]
    out = newest_per_group(prices, keys, ["captured_at", "id"], ["price", "currency", "captured_at"])
    return out.select(*PRICE_LATEST_COLUMNS)


def price_latest_by_target(prices: DataFrame) -> DataFrame:
    """Newest price per (printing, product, market, source, company, grade)."""
    keys = ["printing_id", "product_id", "market", "source", "grading_company", "grade"]
    return newest_per_group(prices, keys, ["captured_at", "id"], ["price", "currency", "captured_at"])


def set_availability(sets: DataFrame, availability: DataFrame) -> DataFrame:
    """One row per set with its least release date and presence flag in each language."""
    per_set = (availability.filter(F.col("language").isin(*LANGUAGES))
               .groupBy("set_id").agg(
                   *[F.min(F.when(F.col("language") == lang, F.col("release_date"))).alias(f"release_{lang.lower()}")
                     for lang in LANGUAGES],
                   *[F.max(F.col("language") == lang).alias(f"available_{lang.lower()}") for lang in LANGUAGES]))
    out = sets.select(F.col("id").alias("set_id"), "code").join(per_set, "set_id", "left")
    return out.select("set_id", "code", *[f"release_{lang.lower()}" for lang in LANGUAGES],
                      *[F.coalesce(F.col(f"available_{lang.lower()}"), F.lit(False)).alias(f"available_{lang.lower()}")
                        for lang in LANGUAGES])


# --- jobs over stored tables -------------------------------------------------

def price_context_filter_job(spark: SparkSession, root: str) -> DataFrame:
    return price_context_filter(Tables(spark, root).price_point)


def collection_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return collection_by_source(t.collection_item).select(
        "id", "printing_id", "quantity", "condition", "is_graded", "grading_company", "cert_number", "grade",
        "source_app")


def collection_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return collection_enriched(t.collection_item, t.card_printing, t.card, t.card_set)


def product_collection_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_collection_enriched(t.collection_product_item, t.product, t.card_set)


def latest_reference_prices_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return latest_reference_prices(t.card_printing, t.price_point)


def printing_image_fallback_job(spark: SparkSession, root: str) -> DataFrame:
    return printing_image_fallback(Tables(spark, root).card_printing)


def app_collection_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return app_collection(t.collection_item, t.card_printing, t.card, t.card_set, t.price_point)


def price_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return price_latest(Tables(spark, root).price_point)


def price_latest_by_target_job(spark: SparkSession, root: str) -> DataFrame:
    return price_latest_by_target(Tables(spark, root).price_point)


def set_availability_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return set_availability(t.card_set, t.card_set_availability)
