"""Landed feeds: catalog pages and marketplace search responses, one item per row.

Feeds land as JSON Lines (one fetched page or response per line) or as Parquet
with the same nested layout. Both are read with the declared schema, never
inferred, so a provider adding or renaming a field cannot change types, and
only the fields a job uses are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.functions.listings import GRADE_COLUMNS, flat_name
from cardvault.session import use_utc
from cardvault.sources.tables import table_schema


def read_landed(spark: SparkSession, path: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Read landed ``catalog_page`` or ``price_response`` rows with their declared schema."""
    use_utc(spark)
    reader = spark.read.schema(table_schema(feed))
    return reader.json(path) if fmt == "json" else reader.parquet(path)


def catalog_feed_scan(pages: DataFrame) -> DataFrame:
    """One row per catalog item of every landed page, with page, position and flat fields.

    A null or empty ``data`` array gives no rows; a page landed twice gives its
    items twice. Fields are copied as text, untrimmed and uncast.
    """
    items = pages.select("run_id", "kind", "page", "status", "fetched_at",
                         F.posexplode("data").alias("pos", "item"))
    it = F.col("item")
    first_image = F.get(it["images"], 0)
    return items.select(
        "run_id", "kind", "page", "status", "fetched_at", F.col("pos").cast("int").alias("pos"),
        it["_id"].alias("item_id"), it["code"].alias("code"), it["name"].alias("name"),
        it["sealed_type"].alias("sealed_type"), it["set"]["code"].alias("set_code"),
        it["set"]["name"].alias("set_name"), it["set"]["release_date"].alias("set_release_date"),
        it["attributes"]["CardType"].alias("card_type"), it["attributes"]["Rarity"].alias("rarity"),
        first_image["large"].alias("image_large"), first_image["medium"].alias("image_medium"),
        it["markets"]["tcgplayer"]["id"].alias("tcgplayer_id"),
        it["markets"]["tcgplayer"]["prices"]["market"].alias("market_price"))


PRICE_TEXT_COLUMNS = [flat_name(c) for c, _, _ in GRADE_COLUMNS]


def price_feed_scan(responses: DataFrame, with_error: bool = False) -> DataFrame:
    """One row per listing of every landed search response, tagged with the searched code.

    A failed call (null or empty ``products``) gives no rows. Listing fields are
    copied as text; the hyphenated feed names become underscored columns.
    """
    extra = ["error"] if with_error else []
    rows = responses.select("run_id", "batch_no", "code", "fetched_at", *extra,
                            F.posexplode("products").alias("pos", "p"))
    p = F.col("p")
    return rows.select(
        "run_id", "batch_no", "code", "fetched_at", *extra, F.col("pos").cast("int").alias("pos"),
        p["id"].alias("listing_id"), p["product-name"].alias("product_name"),
        p["console-name"].alias("console_name"), p["tcg-id"].alias("tcg_id"),
        *[p[c].alias(flat_name(c)) for c, _, _ in GRADE_COLUMNS])
