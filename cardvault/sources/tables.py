"""Stored table layouts, the table reader and schema conformance.

Each table lives under a root folder as ``<root>/<name>.parquet`` (a file or a
folder of part files). Reading with the declared schema keeps column pruning
and filter pushdown working and fails fast on a layout change.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardvault.session import use_utc

# Declared column layouts of the stored tables, in stored column order.
TABLE_DDL: dict[str, str] = {
    "card_set": "id string, code string, name string, series string, release_date date, created_at timestamp",
    "card_set_availability": "set_id string, language string, release_date date",
    "card": (
        "id string, set_id string, number string, name string, category string, "
        "colors array<string>, card_type string, created_at timestamp"
    ),
    "card_printing": (
        "id string, card_id string, language string, rarity string, variant string, variant_label string, "
        "is_exclusive boolean, image_url string, oja_id string, collectr_id string, tcgplayer_id string, "
        "cardmarket_id string, external_ids map<string,string>, created_at timestamp, origin string, "
        "set_id string, source_ref string"
    ),
    "product": (
        "id string, set_id string, language string, product_type string, name string, product_code string, "
        "description string, is_exclusive boolean, image_url string, oja_id string, collectr_id string, "
        "tcgplayer_id string, cardmarket_id string, external_ids map<string,string>, release_date date, "
        "created_at timestamp"
    ),
    "price_point": (
        "id string, printing_id string, market string, source string, grading_company string, "
        "grade decimal(3,1), price decimal(12,2), currency string, captured_at timestamp, "
        "created_at timestamp, product_id string"
    ),
    "collection_item": (
        "id string, printing_id string, quantity int, condition string, is_graded boolean, "
        "grading_company string, cert_number string, grade decimal(3,1), grade_subscores string, "
        "acquired_date date, acquired_price decimal(12,2), acquired_currency string, "
        "storage_location string, source_app string, notes string, created_at timestamp, updated_at timestamp"
    ),
    "collection_product_item": (
        "id string, product_id string, quantity int, condition string, acquired_date date, "
        "acquired_price decimal(12,2), acquired_currency string, storage_location string, "
        "source_app string, notes string, created_at timestamp, updated_at timestamp"
    ),
    "printing_redirect": "absorbed_id string, absorbed_ref string, printing_id string",
    "card_image": (
        "id string, printing_id string, product_id string, url string, kind string, phash string, "
        "is_primary boolean, created_at timestamp"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "catalog_page": (
        "run_id string, kind string, page int, status int, fetched_at timestamp, "
        "data array<struct<_id: string, code: string, name: string, sealed_type: string, "
        "set: struct<code: string, name: string, release_date: string>, "
        "attributes: struct<CardType: string, Rarity: string>, "
        "images: array<struct<large: string, medium: string>>, "
        "markets: struct<tcgplayer: struct<id: string, prices: struct<market: string>>>>>"
    ),
    "price_response": (
        "run_id string, batch_no int, code string, error string, fetched_at timestamp, "
        "products array<struct<id: string, `product-name`: string, `console-name`: string, "
        "`tcg-id`: string, `loose-price`: string, `manual-only-price`: string, `graded-price`: string, "
        "`box-only-price`: string, `bgs-10-price`: string, `condition-17-price`: string, "
        "`condition-18-price`: string>>"
    ),
    "feed_response": "id string, run_id string, feed string, seq int, code string, status int, fetched_at timestamp, body string",
    "release_notice": (
        "id string, source_url string, title string, kind string, item string, language string, announced_date date, "
        "release_date date, cancelled boolean, seen_at timestamp"
    ),
    "csv_upload": "file_name string, source string, uploaded_at timestamp, line_no int, line string",
    "import_batch": (
        "id string, source string, filename string, row_count int, status string, notes string, "
        "imported_at timestamp"
    ),
    "import_row": "id string, batch_id string, raw string, matched_printing_id string, status string, message string",
    "sync_cursor": "job string, pos bigint, total bigint, done boolean, updated_at timestamp",
    "release_watch": (
        "id string, language string, title string, kind string, announced_date date, release_date date, "
        "source_url string, status string, detected_at timestamp"
    ),
    "market_opportunity": (
        "id string, printing_id string, product_id string, opportunity_type string, market string, "
        "score decimal(5,2), rationale string, source_url string, status string, detected_at timestamp"
    ),
}


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    use_utc(spark)
    return spark.read.schema(table_schema(name)).parquet(table_path(root, name))


def read_table_if_stored(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """One stored table, or None if no job has written it yet."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Tables:
    """Lazy access to the stored tables under one root: ``Tables(spark, root).card``."""

    def __init__(self, spark: SparkSession, root: str, overrides: Mapping[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.overrides = dict(overrides or {})
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.overrides.get(name, self.root), name)
        return self._cache[name]


# Column defaults applied when a row's layout lacks the column entirely.
# ``None`` marks a value made per row (ids and stamps).
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "card_set": {"id": None, "created_at": None},
    "card": {"id": None, "colors": [], "created_at": None},
    "card_printing": {
        "id": None, "variant": "normal", "is_exclusive": False, "external_ids": {},
        "created_at": None, "origin": "STANDARD",
    },
    "collection_item": {
        "id": None, "quantity": 1, "is_graded": False, "acquired_currency": "EUR",
        "created_at": None, "updated_at": None,
    },
    "price_point": {"id": None, "currency": "EUR", "captured_at": None, "created_at": None},
    "product": {"id": None, "is_exclusive": False, "external_ids": {}, "created_at": None},
    "collection_product_item": {
        "id": None, "quantity": 1, "condition": "SEALED", "acquired_currency": "EUR",
        "created_at": None, "updated_at": None,
    },
    "card_image": {"id": None, "kind": "front", "is_primary": False, "created_at": None},
    "import_batch": {"id": None, "status": "pending", "imported_at": None},
    "import_row": {"id": None, "status": "pending"},
    "sync_cursor": {"pos": 0, "done": False, "updated_at": None},
}


def _default_column(table: str, name: str, dtype, run_ts: Column, natural: list[str]) -> Column:
    default = COLUMN_DEFAULTS.get(table, {}).get(name, "__absent__")
    if default == "__absent__":
        return F.lit(None).cast(dtype)
    if name == "id":
        parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in natural] or [F.lit("")]
        return F.md5(F.concat_ws("\u0001", F.lit(table), *parts)).cast(dtype)
    if default is None:
        return run_ts.cast(dtype)
    if isinstance(default, list):
        return F.array().cast(dtype)
    if isinstance(default, dict):
        return F.create_map().cast(dtype)
    return F.lit(default).cast(dtype)


def table_conform(df: DataFrame, table: str, run_ts: Column | None = None,
                  natural_key: list[str] | None = None) -> DataFrame:
    """Cast rows to a stored table's layout and fill defaults for absent columns.

    A column present in ``df`` is cast (an explicit null stays null); a column
    the rows' layout lacks takes its declared default: a generated id (an md5
    of the table name and the natural key, so retries agree), the run time for
    stamps, or the literal default (``normal``, ``STANDARD``, ``EUR``, 1, ...).
    Columns not in the layout are dropped. ``try_cast`` keeps a bad value from
    failing the job; it becomes null and the domain checks report it.
    """
    schema = table_schema(table)
    run_ts = run_ts if run_ts is not None else F.current_timestamp()
    present = set(df.columns)
    natural = [c for c in (natural_key or []) if c in present]
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name)
                        if field.dataType.simpleString() != df.schema[field.name].dataType.simpleString()
                        else F.col(field.name))
        else:
            cols.append(_default_column(table, field.name, field.dataType, run_ts, natural).alias(field.name))
    return df.select(*cols)


def fill_new_rows(df: DataFrame, table: str, is_new: Column, names: list[str], run_ts: Column) -> DataFrame:
    """Give rows that a merge has just created the defaults of the columns the merge doesn't set."""
    return df.withColumns({
        name: F.when(is_new, _default_column(table, name, df.schema[name].dataType, run_ts, [])).otherwise(F.col(name))
        for name in names})
