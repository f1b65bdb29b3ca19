"""Staging of landed catalog pages: normalize, validate, type, deduplicate, window.

A sync call walks a run's pages in order, so the staged rows carry their run,
page and position and every later step orders by those columns instead of by
arrival. The staged frame is narrow (one ``select`` over the exploded items),
so Spark runs it inside the scan's stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.functions import catalog as cat
from cardvault.functions.text import blank_to_null
from cardvault.sources.feeds import catalog_feed_scan
from cardvault.sources.tables import Tables
from cardvault.plans.memo import shared_plan

PAGE_SIZE = 100
MAX_PAGES = 60

STAGED_COLUMNS = ["run_id", "kind", "page", "pos", "fetched_at", "set_code", "set_name", "release_date", "number",
                  "card_name", "category", "variant", "variant_label", "rarity", "origin", "image_url",
                  "tcgplayer_id", "source_ref", "price", "product_type"]


def _absent_id_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {x} IN ('', '0') THEN CAST(NULL AS STRING) ELSE {x} END"


def _map_sql(table: dict[str, str]) -> str:
    return "map(" + ", ".join(f"'{k}', '{v}'" for k, v in table.items()) + ")"


@shared_plan
def staged_items(pages: DataFrame) -> DataFrame:
    """Catalog items of good pages (status 200) flattened into the staged columns.

    Also keeps ``item_id`` (the feed's own id), which the validity rules need.
    Written as one SQL select list so the whole stage is one projection.
    """
    items = catalog_feed_scan(pages.filter(F.col("status") == 200))
    card_category = f"CASE WHEN card_type IS NOT NULL THEN try_element_at({_map_sql(cat.CARD_CATEGORIES)}, card_type) END"
    sealed = f"coalesce(CASE WHEN sealed_type IS NOT NULL THEN try_element_at({_map_sql(cat.SEALED_TYPES)}, sealed_type) END, 'OTHER')"
    tcg = _absent_id_sql("tcgplayer_id")
    first = items.selectExpr(
        "run_id", "kind", "page", "pos", "fetched_at",
        "coalesce(nullif(set_code, ''), 'MISC') AS set_code",
        "coalesce(nullif(set_name, ''), nullif(set_code, ''), 'MISC') AS set_name",
        "coalesce(set_release_date, '') AS release_date",
        "nullif(code, '') AS number",
        f"CASE WHEN kind = 'card' THEN coalesce(nullif({cat.clean_name_sql('name')}, ''), code) ELSE name END AS card_name",
        f"CASE WHEN kind = 'card' THEN coalesce({card_category}, '') END AS category",
        f"{cat.variant_label_sql('name')} AS variant_label",
        "coalesce(rarity, '') AS rarity",
        "coalesce(image_large, image_medium) AS image_url",
        f"{tcg} AS tcgplayer_id",
        f"CASE WHEN {tcg} IS NOT NULL THEN concat('tcgplayer:', {tcg}) "
        "WHEN item_id IS NOT NULL AND item_id <> '' THEN concat('apitcg:', item_id) END AS source_ref",
        "market_price AS price",
        f"CASE WHEN kind <> 'card' THEN {sealed} END AS product_type",
        "item_id")
    return first.selectExpr(
        "run_id", "kind", "page", "pos", "fetched_at", "set_code", "set_name", "release_date", "number",
        "card_name", "category", f"{cat.variant_slug_sql('variant_label')} AS variant", "variant_label", "rarity",
        f"{cat.print_origin_sql('set_code', 'set_name')} AS origin",
        "image_url", "tcgplayer_id", "source_ref", "price", "product_type", "item_id")


def catalog_normalize(pages: DataFrame) -> DataFrame:
    return staged_items(pages).select(*STAGED_COLUMNS)


def valid_rows(staged: DataFrame) -> DataFrame:
    """Rows a merge may use: card rows need a non-empty number; other kinds all pass."""
    return staged.filter((F.col("kind") != "card") | (F.col("number").isNotNull() & (F.col("number") != "")))


FULL_DATE = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?\z"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def coerce_date(text: Column) -> Column:
    """A full year-month-day prefix followed by nothing, 'T' or a space, as a date."""
    return F.when(text.rlike(FULL_DATE), F.substring(text, 1, 10).try_cast("date"))


def coerce_price(text: Column) -> Column:
    """A plain decimal number rounded half up to cents (null when out of range)."""
    return F.when(text.rlike(PLAIN_DECIMAL),
                  F.round(text.try_cast("decimal(38,12)"), 2).try_cast("decimal(12,2)"))


def typed_rows(valid: DataFrame) -> DataFrame:
    """Valid staged rows with typed date, price, category and rarity, and a reject reason.

    A bad date, a bad price, no feed id at all, or a sealed row without a name
    rejects the row; the first reason in that order is kept. Accepted rows have
    a null reason.
    """
    price_text = f"nullif({cat.trim_sql('price')}, '')"
    date = f"CASE WHEN release_date rlike r'{FULL_DATE}' THEN try_cast(substring(release_date, 1, 10) AS DATE) END"
    price = (f"CASE WHEN {price_text} rlike r'{PLAIN_DECIMAL}' "
             f"THEN try_cast(round(try_cast({price_text} AS DECIMAL(38,12)), 2) AS DECIMAL(12,2)) END")
    step = valid.selectExpr("*", f"{date} AS __date", f"{price_text} AS __price_text", f"{price} AS __price")
    reason = ("CASE WHEN release_date <> '' AND __date IS NULL THEN 'bad_date' "
              "WHEN __price_text IS NOT NULL AND __price IS NULL THEN 'bad_price' "
              "WHEN tcgplayer_id IS NULL AND (item_id IS NULL OR item_id = '') THEN 'no_id' "
              "WHEN kind <> 'card' AND (card_name IS NULL OR card_name = '') THEN 'no_name' END")
    typed = {
        "release_date": "CASE WHEN release_date <> '' THEN __date END",
        "price": "__price",
        "category": "nullif(category, '')",
        "rarity": "nullif(rarity, '')",
    }
    cols = [f"{typed[c]} AS {c}" if c in typed else f"`{c}`" for c in valid.columns]
    return step.selectExpr(*cols, f"{reason} AS reject_reason")


def feed_type_coerce(pages: DataFrame) -> DataFrame:
    return typed_rows(valid_rows(staged_items(pages))).select(
        "run_id", "page", "pos", "release_date", "price", "category", "rarity", "reject_reason")


def dedup_key(key: str) -> Column:
    """The merge key text of a staged row: set code, number, reference, or type|name."""
    if key == "product":
        return F.concat(F.col("product_type"), F.lit("|"), F.col("card_name"))
    if key in ("set_code", "number", "source_ref"):
        return F.col(key)
    raise ValueError(f"unknown merge key {key!r}")


def accepted_rows(pages: DataFrame) -> DataFrame:
    return typed_rows(valid_rows(staged_items(pages))).filter(F.col("reject_reason").isNull())


def feed_dedup(accepted: DataFrame, key: str = "source_ref") -> DataFrame:
    """One row per (run, page, key value): the least position wins; a page landed twice is one."""
    return (accepted.withColumn("key_value", dedup_key(key))
            .groupBy("run_id", "page", "key_value").agg(F.min("pos").alias("pos"))
            .select("run_id", "page", "key_value", "pos"))


@shared_plan
def page_window(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per run: the pages a sync call would process, and why the walk ended.

    Returns one row per run with ``start_page``, ``last_page`` (the last chosen
    page, ``start_page - 1`` when none), ``last_items``, and ``stop_status``
    (the status of a failed page that stopped the walk). Computed from per-run
    aggregates: the first failed or empty page, the first missing page and the
    first short page bound the walk, so no per-run loop is needed.
    """
    landed = pages.select("run_id", "kind", "page", "status", "fetched_at",
                          F.coalesce(F.size("data"), F.lit(-1)).alias("items"))
    # A page landed more than once counts once: keep its latest landing.
    once = landed.groupBy("run_id", "page").agg(
        F.max(F.struct("fetched_at", "status", "items", "kind")).alias("l"))
    once = once.select("run_id", "page", "l.status", "l.items", "l.kind")
    ok = (F.col("status") == 200) & (F.col("items") > 0)
    nxt = once.select("run_id", (F.col("page") - 1).alias("page")).withColumn("has_next", F.lit(True))
    marked = once.join(nxt, ["run_id", "page"], "left")
    per_run = marked.groupBy("run_id").agg(
        F.min("page").alias("start_page"),
        F.min(F.when(~ok, F.col("page"))).alias("first_bad"),
        F.min(F.when(F.col("has_next").isNull(), F.col("page") + 1)).alias("first_missing"),
        F.min(F.when(ok & (F.col("items") < PAGE_SIZE), F.col("page"))).alias("first_short"),
        F.min(F.when(~ok, F.struct("page", "status")))["status"].alias("first_bad_status"),
        F.min_by("kind", "page").alias("kind"))
    last = F.least(F.col("first_bad") - 1, F.col("first_missing") - 1, F.col("first_short"),
                   F.col("start_page") + max_pages - 1)
    return per_run.withColumn("last_page", last)


@shared_plan
def chosen_pages(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """The (run, page) pairs a sync call would process, with kind, item count and last flag."""
    window = page_window(pages, max_pages).select("run_id", "start_page", "last_page")
    once = (pages.select("run_id", "kind", "page", "fetched_at", F.coalesce(F.size("data"), F.lit(-1)).alias("items"))
            .groupBy("run_id", "page").agg(F.max(F.struct("fetched_at", "items", "kind")).alias("l"))
            .select("run_id", "page", "l.kind", "l.items"))
    return (once.join(window, "run_id")
            .filter((F.col("page") >= F.col("start_page")) & (F.col("page") <= F.col("last_page")))
            .select("run_id", "kind", "page", F.col("items").cast("int").alias("items"),
                    (F.col("page") == F.col("last_page")).alias("last")))


@shared_plan
def run_order(pages: DataFrame) -> DataFrame:
    """Per run, its place in apply order: its least ``fetched_at``, then its id."""
    return pages.groupBy("run_id").agg(F.min("fetched_at").alias("run_started"))


class CatalogRun:
    """The staged rows of a set of landed pages, computed once and shared by every merge.

    A sync reads the same staged rows for up to four merges, the price appends
    and the report, so the chosen pages and the typed rows on them are cached
    (memory, spilling to disk) instead of being rebuilt from the raw pages for
    each consumer. Call :meth:`release` when done.
    """

    def __init__(self, pages: DataFrame, max_pages: int = MAX_PAGES, order: DataFrame | None = None, run_ts: Column | None = None):
        """``order`` gives the runs' places if ``pages`` has only some pages of them; ``run_ts`` stamps new rows."""
        self.pages = pages
        self.max_pages = max_pages
        self.order = order
        self.run_ts = F.current_timestamp() if run_ts is None else run_ts
        self._cached: list[DataFrame] = []
        self._memo: dict = {}

    @classmethod
    def of(cls, pages) -> "CatalogRun":
        return pages if isinstance(pages, CatalogRun) else cls(pages)

    def keep(self, df: DataFrame) -> DataFrame:
        """Compute a frame once for all that read it, until :meth:`release`."""
        df = df.cache()
        self._cached.append(df)
        return df

    def memo(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @property
    def window(self) -> DataFrame:
        return self.memo("window", lambda: self.keep(page_window(self.pages, self.max_pages)))

    @property
    def chosen(self) -> DataFrame:
        return self.memo("chosen", lambda: self.keep(chosen_pages(self.pages, self.max_pages)))

    @property
    def typed(self) -> DataFrame:
        """Valid, typed staged rows of the chosen pages, accepted and rejected."""
        def build():
            rows = typed_rows(valid_rows(staged_items(self.pages)))
            return self.keep(rows.join(self.chosen.select("run_id", "page"), ["run_id", "page"], "left_semi"))
        return self.memo("typed", build)

    @property
    def run_order(self) -> DataFrame:
        return self.memo("run_order", lambda: run_order(self.pages) if self.order is None else self.order)

    def applied(self, kind: str, key: str) -> DataFrame:
        """Accepted rows of ``kind``, one per (run, page, key), least position winning, in apply order."""
        def build():
            acc = self.typed.filter((F.col("kind") == kind) & F.col("reject_reason").isNull())
            acc = acc.withColumn("key_value", dedup_key(key))
            first = acc.groupBy("run_id", "page", "key_value").agg(F.min(F.struct("pos", *[
                c for c in acc.columns if c not in ("run_id", "page", "key_value", "pos")])).alias("r"))
            rows = first.select("run_id", "page", "key_value", "r.*").join(self.run_order, "run_id")
            return self.keep(rows.withColumn("apply_order", F.struct("run_started", "run_id", "page")))
        return self.memo(("applied", kind, key), build)

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()
        self._cached.clear()
        self._memo.clear()


def applied_rows(pages, kind: str, key: str, max_pages: int = MAX_PAGES) -> DataFrame:
    """Accepted rows of ``kind`` on chosen pages, one per (run, page, key), least position winning.

    Adds ``apply_order``, a struct (run start, run id, page) that sorts pages in
    the order a sequential sync would apply them.
    """
    run = pages if isinstance(pages, CatalogRun) else CatalogRun(pages, max_pages)
    return run.applied(kind, key)


# --- jobs over stored tables -------------------------------------------------

def catalog_feed_scan_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_feed_scan(Tables(spark, root).catalog_page)


def catalog_normalize_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_normalize(Tables(spark, root).catalog_page)


def catalog_valid_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return valid_rows(staged_items(Tables(spark, root).catalog_page)).select("run_id", "page", "pos", "kind",
                                                                            "number")


def feed_type_coerce_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_type_coerce(Tables(spark, root).catalog_page)


def feed_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_dedup(accepted_rows(Tables(spark, root).catalog_page))


def catalog_page_window_job(spark: SparkSession, root: str) -> DataFrame:
    return chosen_pages(Tables(spark, root).catalog_page)


def card_name_parse_job(spark: SparkSession, root: str) -> DataFrame:
    items = catalog_feed_scan(Tables(spark, root).catalog_page)
    return items.select("run_id", "page", "pos", "name", cat.clean_name("name").alias("clean_name"),
                        cat.variant_label("name").alias("variant_label"))


def print_origin_classify_job(spark: SparkSession, root: str) -> DataFrame:
    items = catalog_feed_scan(Tables(spark, root).catalog_page)
    set_code = F.coalesce(blank_to_null(F.col("set_code")), F.lit("MISC"))
    set_name = F.coalesce(blank_to_null(F.col("set_name")), set_code)
    pairs = items.select(set_code.alias("set_code"), set_name.alias("set_name")).distinct()
    return pairs.select("set_code", "set_name", cat.print_origin("set_code", "set_name").alias("origin"))


def taxonomy_map_job(spark: SparkSession, root: str) -> DataFrame:
    items = catalog_feed_scan(Tables(spark, root).catalog_page)
    raw = F.when(F.col("kind") == "card", F.col("card_type")).otherwise(F.col("sealed_type"))
    pairs = items.select("kind", raw.alias("raw_value")).distinct()
    mapped = F.when(F.col("kind") == "card", cat.card_category(F.col("raw_value"))).otherwise(
        cat.product_type(F.col("raw_value")))
    return pairs.select("kind", "raw_value", mapped.alias("mapped"))
