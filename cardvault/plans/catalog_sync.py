"""Catalog sync: merge landed catalog pages into sets, cards, printings and products.

A sync call walks each run's pages in order and merges every page into the
tables before the next. Here all chosen pages are merged at once: rows are
deduplicated per page and key, then folded per key in apply order (run start,
run id, page) with the column rules of each table -- overwrite, fill or keep
(see :mod:`cardvault.operators.merge`). One pass over all runs therefore gives
the tables that running the calls one by one would give, and a replay of the
same pages changes nothing because new ids and price ids derive from natural
keys.

Rules per table:

* sets from card pages: name overwritten, release date filled;
* sets from sealed pages: name overwritten, release date kept (set on insert);
* cards, keyed by number: name overwritten, category filled, first set kept;
* EN printings, keyed by source reference: variant, label and origin
  overwritten; image, rarity and marketplace id filled; card, set and
  language kept;
* EN sealed products, keyed by (type, name): image and marketplace id
  filled; set and release date kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardvault.operators.merge import fold_by_key, replace_by_id, stable_id
from cardvault.plans.feeds import MAX_PAGES, CatalogRun, applied_rows
from cardvault.plans.references import References
from cardvault.session import scratch_dir
from cardvault.sources.tables import Tables, fill_new_rows, table_conform, table_schema

ORDER = "apply_order"


def _one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Existing rows with one row per key value: the least id."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.min_by(F.struct(*[c for c in df.columns if c != key]), F.col("id")).alias("e"))
            .select(key, "e.*"))


def set_upsert(pages: DataFrame, sets: DataFrame, kind: str = "card") -> DataFrame:
    """Sets named by the chosen pages of ``kind``, merged with the existing set rows.

    Card pages overwrite the name and fill the release date; sealed pages
    overwrite the name and never touch an existing set's date (a new set takes
    its first row's date).
    """
    date_rule = "fill" if kind == "card" else "keep"
    rows = applied_rows(pages, kind, "set_code")
    folded = fold_by_key(rows, ["set_code"], ORDER, {"set_name": "overwrite", "release_date": date_rule})
    old = _one_per_key(sets.select("code", "id", "series", "release_date", "created_at"), "code")
    old = old.select(F.col("code").alias("set_code"), F.col("id").alias("old_id"), "series",
                     F.col("release_date").alias("old_date"), F.lit(True).alias("matched"))
    j = folded.join(old, "set_code", "left")
    new = F.col("matched").isNull()
    if kind == "card":
        date = F.coalesce(F.col("release_date"), F.col("old_date"))
    else:
        date = F.when(new, F.col("release_date")).otherwise(F.col("old_date"))
    return j.select(F.col("set_code").alias("code"),
                    F.when(new, stable_id("card_set", F.col("set_code"))).otherwise(F.col("old_id")).alias("id"),
                    F.col("set_name").alias("name"), F.col("series"), date.alias("release_date"))


def merged_sets(pages, sets: DataFrame, kind: str = "card") -> DataFrame:
    """The whole set table after a merge: touched sets replaced, untouched ones unchanged."""
    run = CatalogRun.of(pages)
    return run.memo(("merged_sets", kind, id(sets)), lambda: _merged_sets(run, sets, kind))


def _merged_sets(pages, sets: DataFrame, kind: str) -> DataFrame:
    rows = replace_by_id(sets, set_upsert(pages, sets, kind))
    created = F.when(F.col("is_changed"), F.coalesce("created_at", pages.run_ts)).otherwise(F.col("created_at"))
    return rows.withColumn("created_at", created).select(*sets.columns)


def _set_codes(sets: DataFrame) -> DataFrame:
    return sets.select(F.col("id").alias("set_id"), F.col("code").alias("set_code"))


def card_upsert(pages, cards: DataFrame, sets: DataFrame) -> DataFrame:
    """Cards from chosen card pages keyed by number: name overwritten, category filled, first set kept."""
    run = CatalogRun.of(pages)
    return run.memo(("card_upsert", id(cards), id(sets)), lambda: _card_upsert(run, cards, sets))


def _card_upsert(pages, cards: DataFrame, sets: DataFrame) -> DataFrame:
    all_sets = merged_sets(pages, sets, "card")
    rows = applied_rows(pages, "card", "number").join(
        all_sets.select(F.col("code").alias("set_code")).distinct(), "set_code", "left_semi")
    folded = fold_by_key(rows, ["number"], ORDER, {"card_name": "overwrite", "category": "fill",
                                                    "set_code": "keep"})
    old = _one_per_key(cards.select("number", "id", "set_id", "category"), "number").select(
        "number", F.col("id").alias("old_id"), F.col("set_id").alias("old_set_id"),
        F.col("category").alias("old_category"), F.lit(True).alias("matched"))
    code_of = all_sets.groupBy(F.col("id").alias("old_set_id")).agg(F.min("code").alias("old_set_code"))
    j = folded.join(old, "number", "left").join(code_of, "old_set_id", "left")
    new = F.col("matched").isNull()
    return j.select(
        "number",
        F.when(new, stable_id("card", F.col("number"))).otherwise(F.col("old_id")).alias("id"),
        F.when(new, F.col("set_code")).otherwise(F.col("old_set_code")).alias("set_code"),
        F.col("card_name").alias("name"),
        F.coalesce(F.col("category"), F.col("old_category")).alias("category"), "old_set_id", new.alias("is_new"))


def printing_upsert(pages, printings: DataFrame, cards: DataFrame, sets: DataFrame) -> DataFrame:
    """EN printings from chosen card pages keyed by source reference.

    Every existing printing with the reference is returned (a null reference
    never matches), with the card and set it has (``old_card_id``,
    ``old_set_id``); a new one gets language EN and its first row's card and set.
    """
    run = CatalogRun.of(pages)
    return run.memo(("printing_upsert", id(printings), id(cards), id(sets)),
                    lambda: _printing_upsert(run, printings, cards, sets))


def _printing_upsert(pages, printings: DataFrame, cards: DataFrame, sets: DataFrame) -> DataFrame:
    rows = applied_rows(pages, "card", "source_ref").filter(F.col("source_ref").isNotNull())
    folded = fold_by_key(rows, ["source_ref"], ORDER, {
        "variant": "overwrite", "variant_label": "overwrite", "origin": "overwrite",
        "image_url": "fill", "rarity": "fill", "tcgplayer_id": "fill",
        "number": "keep", "set_code": "keep"})
    all_sets = merged_sets(pages, sets, "card")
    old = printings.filter(F.col("source_ref").isNotNull()).select(
        "source_ref", F.col("id").alias("old_id"), F.col("card_id").alias("old_card_id"),
        F.col("set_id").alias("old_set_id"), F.col("language").alias("old_language"),
        F.col("image_url").alias("old_image_url"), F.col("rarity").alias("old_rarity"),
        F.col("tcgplayer_id").alias("old_tcgplayer_id"), F.lit(True).alias("matched"))
    card_numbers = cards.groupBy(F.col("id").alias("old_card_id")).agg(F.min("number").alias("old_number"))
    set_codes = all_sets.groupBy(F.col("id").alias("old_set_id")).agg(F.min("code").alias("old_set_code"))
    j = (folded.join(old, "source_ref", "left").join(card_numbers, "old_card_id", "left")
         .join(set_codes, "old_set_id", "left"))
    new = F.col("matched").isNull()
    return j.select(
        "source_ref",
        F.when(new, stable_id("card_printing", F.col("source_ref"))).otherwise(F.col("old_id")).alias("id"),
        F.when(new, F.col("number")).otherwise(F.col("old_number")).alias("card_number"),
        F.when(new, F.col("set_code")).otherwise(F.col("old_set_code")).alias("set_code"),
        F.when(new, F.lit("EN")).otherwise(F.col("old_language")).alias("language"),
        "variant", "variant_label", "origin",
        F.coalesce("image_url", "old_image_url").alias("image_url"),
        F.coalesce("rarity", "old_rarity").alias("rarity"),
        F.coalesce("tcgplayer_id", "old_tcgplayer_id").alias("tcgplayer_id"), "old_card_id", "old_set_id", new.alias("is_new"))


def product_upsert(pages, products: DataFrame, sets: DataFrame) -> DataFrame:
    """EN sealed products from chosen sealed pages keyed by (type, name)."""
    run = CatalogRun.of(pages)
    return run.memo(("product_upsert", id(products), id(sets)), lambda: _product_upsert(run, products, sets))


def _product_upsert(pages, products: DataFrame, sets: DataFrame) -> DataFrame:
    rows = applied_rows(pages, "sealed", "product").withColumnRenamed("card_name", "name")
    folded = fold_by_key(rows, ["product_type", "name"], ORDER, {
        "image_url": "fill", "tcgplayer_id": "fill", "set_code": "keep", "release_date": "keep"})
    all_sets = merged_sets(pages, sets, "sealed")
    en = products.filter(F.col("language") == "EN")
    old = (en.groupBy("product_type", "name")
           .agg(F.min_by(F.struct("id", "set_id", "release_date", "image_url", "tcgplayer_id"), F.col("id")).alias("e"))
           .select("product_type", "name", F.col("e.id").alias("old_id"), F.col("e.set_id").alias("old_set_id"),
                   F.col("e.release_date").alias("old_date"), F.col("e.image_url").alias("old_image_url"),
                   F.col("e.tcgplayer_id").alias("old_tcgplayer_id"), F.lit(True).alias("matched")))
    set_ids = all_sets.groupBy(F.col("code").alias("set_code")).agg(F.min("id").alias("new_set_id"))
    set_codes = all_sets.groupBy(F.col("id").alias("old_set_id")).agg(F.min("code").alias("old_set_code"))
    j = (folded.join(old, ["product_type", "name"], "left").join(set_ids, "set_code", "left")
         .join(set_codes, "old_set_id", "left"))
    new = F.col("matched").isNull()
    return j.select(
        "product_type", "name",
        F.when(new, stable_id("product", F.lit("EN"), F.col("product_type"), F.col("name"))).otherwise(
            F.col("old_id")).alias("id"),
        F.when(new, F.when(F.col("new_set_id").isNotNull(), F.col("set_code"))).otherwise(
            F.col("old_set_code")).alias("set_code"),
        F.when(new, F.col("release_date")).otherwise(F.col("old_date")).alias("release_date"),
        F.coalesce("image_url", "old_image_url").alias("image_url"),
        F.coalesce("tcgplayer_id", "old_tcgplayer_id").alias("tcgplayer_id"),
        F.when(new, F.col("new_set_id")).otherwise(F.col("old_set_id")).alias("set_id"))


def card_price_append(pages: DataFrame, printings: DataFrame, cards: DataFrame, sets: DataFrame) -> DataFrame:
    """One raw EN marketplace price per printing reference per applied card page.

    The per-page winner is chosen before the null test, so a winning row
    without a price adds nothing. The id hashes (run, page, reference,
    printing), so a replayed page yields ids already present.
    """
    rows = applied_rows(pages, "card", "source_ref").filter(F.col("price").isNotNull())
    # Every reference on the pages is there, with each printing that has it.
    targets = printing_upsert(pages, printings, cards, sets).select("source_ref", F.col("id").alias("printing_id")).distinct()
    j = rows.join(targets, "source_ref")
    return j.select(
        stable_id("price_point", F.col("run_id"), F.col("page"), F.col("source_ref"), F.col("printing_id")).alias("id"),
        "run_id", "page", "source_ref", "printing_id", F.lit("EN").alias("market"), F.lit("TCGPLAYER").alias("source"),
        F.lit("USD").alias("currency"), "price", F.col("fetched_at").alias("captured_at"))


def sealed_price_append(pages: DataFrame, products: DataFrame, sets: DataFrame) -> DataFrame:
    """One raw EN marketplace price per sealed product per applied sealed page."""
    rows = (applied_rows(pages, "sealed", "product").filter(F.col("price").isNotNull())
            .withColumnRenamed("card_name", "name"))
    merged = product_upsert(pages, products, sets).select("product_type", "name", F.col("id").alias("product_id"))
    old = products.filter(F.col("language") == "EN").select("product_type", "name", F.col("id").alias("product_id"))
    targets = merged.unionByName(old).distinct()
    j = rows.join(targets, ["product_type", "name"])
    return j.select(
        stable_id("price_point", F.col("run_id"), F.col("page"), F.col("product_type"), F.col("name"),
                  F.col("product_id")).alias("id"),
        "run_id", "page", "product_type", "name", "product_id", F.lit("EN").alias("market"),
        F.lit("TCGPLAYER").alias("source"), F.lit("USD").alias("currency"), "price",
        F.col("fetched_at").alias("captured_at"))


def write_full_sync(spark: SparkSession, root: str, out_root: str, pages: DataFrame | None = None) -> DataFrame:
    """Card sync, then sealed sync on the card sync's tables; returns both runs' reports.

    Sets named by card pages are merged first, so a sealed page never fills a
    set's release date that a card page set. Card outputs go to
    ``out_root/card``, final tables to ``out_root/sealed``. The price table is
    written once, with the prices that both syncs have added.
    """
    out, prices = out_root.rstrip("/"), Tables(spark, root).price_point
    cards = write_catalog_sync(spark, root, f"{out}/card", "card", pages=pages, add_prices=False)
    chained = {name: f"{out}/card" for name in ("card_set", "card", "card_printing")}
    sealed = write_catalog_sync(spark, root, f"{out}/sealed", "sealed", pages=pages, overrides=chained, add_prices=False)
    added = write_added_prices(prices, [f"{out}/card", f"{out}/sealed"])
    prices.unionByName(added).write.parquet(f"{out}/sealed/price_point.parquet")
    return cards.unionByName(sealed)


def page_outcomes(run: CatalogRun) -> DataFrame:
    """Per processed page: the number of accepted rows, and whether any was rejected."""
    # A page landed twice counts once: one row per (run, page, position).
    per_pos = run.typed.groupBy("run_id", "page", "pos").agg(
        F.max(F.col("reject_reason").isNotNull()).alias("rejected"))
    return per_pos.groupBy("run_id", "page").agg(
        F.count_if(~F.col("rejected")).alias("accepted"), F.max("rejected").alias("has_reject"))


def catalog_sync_report(pages, max_pages: int = MAX_PAGES) -> DataFrame:
    """One row per landed run, as a sync call would report it."""
    run = pages if isinstance(pages, CatalogRun) else CatalogRun(pages, max_pages)
    window = run.window
    per_run = page_outcomes(run).groupBy("run_id").agg(
        F.sum("accepted").alias("imported"), F.count_if(F.col("has_reject")).alias("errors"))
    w = window.join(per_run, "run_id", "left")
    pages_n = F.greatest(F.col("last_page") - F.col("start_page") + 1, F.lit(0))
    done = F.coalesce((F.col("last_page") == F.col("first_short")) & (pages_n > 0), F.lit(False))
    # A short page or the page limit ends the walk before a failed page is asked for.
    stopped_by_bad = F.coalesce(F.col("last_page") + 1 == F.col("first_bad"), F.lit(False)) & ~done & (pages_n < run.max_pages)
    last_status = F.when(stopped_by_bad & (F.col("first_bad_status") != 200), F.col("first_bad_status"))
    return w.select(
        "run_id", "kind", F.col("start_page").cast("int").alias("start_page"), pages_n.cast("int").alias("pages"),
        F.coalesce("imported", F.lit(0)).cast("bigint").alias("imported"),
        F.coalesce("errors", F.lit(0)).cast("int").alias("errors"), last_status.cast("int").alias("last_status"),
        done.alias("done"), F.when(~done, F.col("last_page") + 1).cast("int").alias("next_page"))


def catalog_key_resolve(pages, cards: DataFrame, sets: DataFrame) -> DataFrame:
    """Accepted card rows on chosen pages with their card and set ids (inner joins)."""
    run = CatalogRun.of(pages)
    rows = run.typed.filter((F.col("kind") == "card") & F.col("reject_reason").isNull())
    c = cards.select(F.col("number"), F.col("id").alias("card_id"))
    s = sets.select(F.col("code").alias("set_code"), F.col("id").alias("set_id"))
    return rows.join(c, "number").join(s, "set_code").select("run_id", "page", "pos", "number", "set_code",
                                                                "card_id", "set_id")


def _first_id(table: DataFrame, key: str, id_name: str) -> DataFrame:
    """One id for each key value: the least."""
    return table.groupBy(key).agg(F.min("id").alias(id_name))


def write_added_prices(stored: DataFrame, folders: list[str]) -> DataFrame:
    """Write each sync's ``price_added``, its ``price_found`` without prices that are stored already; returns all of them.

    The stored ids are read once for all syncs, and only those that were found
    again meet the found prices.
    """
    spark, schema = stored.sparkSession, table_schema("price_point")
    found = spark.read.schema(schema).parquet(*(f"{folder}/price_found.parquet" for folder in folders))
    known = stored.select("id").join(found.select("id"), "id", "left_semi").cache()
    try:
        for folder in folders:
            one = spark.read.schema(schema).parquet(f"{folder}/price_found.parquet")
            one.join(known, "id", "left_anti").write.parquet(f"{folder}/price_added.parquet")
    finally:
        known.unpersist()
    return spark.read.schema(schema).parquet(*(f"{folder}/price_added.parquet" for folder in folders))


def write_catalog_sync(spark: SparkSession, root: str, out_root: str, kind: str = "card", run_ts=None,
                       pages: DataFrame | CatalogRun | None = None, overrides=None, copy_prices: bool = True, add_prices: bool = True) -> DataFrame:
    """One sync of every landed page of ``kind``: quarantine, merges, price append and report.

    Writes new tables under ``out_root`` (inputs are never overwritten in
    place): ``quarantine`` (rejected rows with their reason), the merged
    ``card_set`` and ``card``/``card_printing`` or ``product`` tables with
    untouched rows included, ``price_found`` with the pages' prices, ``price_added``
    with those that are new (price ids hash run, page and key, so a replayed page
    adds none), and ``catalog_sync_report``. With ``copy_prices`` also ``price_point``,
    the stored and the new prices together. Without ``add_prices`` both are left to
    :func:`write_added_prices`, which serves several syncs at once. Returns the report. ``pages`` replaces the landed
    pages of ``root``; ``overrides`` reads named state tables from other roots.
    """
    t = Tables(spark, root, overrides)
    out = out_root.rstrip("/")
    run_ts = run_ts if run_ts is not None else F.current_timestamp()
    landed = pages if pages is not None else t.catalog_page
    run = landed if isinstance(landed, CatalogRun) else CatalogRun(landed.filter(F.col("kind") == kind), run_ts=run_ts)
    try:
        run.typed.filter(F.col("reject_reason").isNotNull()).write.parquet(
            f"{out}/quarantine.parquet")
        # The merges below look sets up in the merged table again.
        sets = run.keep(merged_sets(run, t.card_set, kind))
        table_conform(sets, "card_set", run_ts).write.parquet(f"{out}/card_set.parquet")
        set_ids = _first_id(spark.read.parquet(f"{out}/card_set.parquet").withColumnRenamed("code", "set_code"), "set_code", "new_set_id")
        set_id = F.when(F.col("is_new"), F.col("new_set_id")).otherwise(F.col("old_set_id"))
        if kind == "card":
            cards = card_upsert(run, t.card, t.card_set).join(set_ids, "set_code", "left").withColumn("set_id", set_id)
            rows = fill_new_rows(replace_by_id(t.card, cards), "card", F.col("is_new"), ["colors", "created_at"], run_ts)
            table_conform(rows, "card", run_ts).write.parquet(f"{out}/card.parquet")
            card_ids = _first_id(spark.read.parquet(f"{out}/card.parquet").withColumnRenamed("number", "card_number"), "card_number", "new_card_id")
            references = References(spark, root, t.card_printing)
            prints = (references.own(printing_upsert(run, references.printings, t.card, t.card_set)).join(set_ids, "set_code", "left")
                      .join(card_ids, "card_number", "left").withColumn("set_id", set_id)
                      .withColumn("card_id", F.when(F.col("is_new"), F.col("new_card_id")).otherwise(F.col("old_card_id"))))
            rows = fill_new_rows(replace_by_id(t.card_printing, prints), "card_printing", F.col("is_new"),
                                 ["is_exclusive", "external_ids", "created_at"], run_ts)
            table_conform(rows, "card_printing", run_ts).write.parquet(f"{out}/card_printing.parquet")
            fresh = card_price_append(run, references.printings, t.card, t.card_set)
        else:
            prods = product_upsert(run, t.product, t.card_set).drop("set_code").withColumn("language", F.lit("EN"))
            rows = fill_new_rows(replace_by_id(t.product, prods), "product", F.col("is_stored").isNull(),
                                 ["is_exclusive", "external_ids", "created_at"], run_ts)
            table_conform(rows, "product", run_ts).write.parquet(f"{out}/product.parquet")
            fresh = sealed_price_append(run, t.product, t.card_set)
        table_conform(fresh.withColumn("created_at", run_ts), "price_point", run_ts).write.parquet(f"{out}/price_found.parquet")
        if add_prices:
            added = write_added_prices(t.price_point, [out])
            if copy_prices:
                t.price_point.unionByName(added).write.parquet(f"{out}/price_point.parquet")
        catalog_sync_report(run).write.parquet(f"{out}/catalog_sync_report.parquet")
    finally:
        run.release()
    return spark.read.parquet(f"{out}/catalog_sync_report.parquet")


# --- jobs over stored tables -------------------------------------------------

def set_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return set_upsert(CatalogRun(t.catalog_page), t.card_set, "card")


def sealed_set_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return set_upsert(CatalogRun(t.catalog_page), t.card_set, "sealed").drop("series")


def card_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return card_upsert(CatalogRun(t.catalog_page), t.card, t.card_set).drop("old_set_id", "is_new")


def printing_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return printing_upsert(CatalogRun(t.catalog_page), t.card_printing, t.card, t.card_set).select(
        "source_ref", "id", "card_number", "set_code", "language", "variant", "variant_label", "origin",
        "image_url", "rarity", "tcgplayer_id")


def product_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return product_upsert(CatalogRun(t.catalog_page), t.product, t.card_set).drop("set_id")


def card_price_append_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return card_price_append(CatalogRun(t.catalog_page), t.card_printing, t.card, t.card_set).drop("id")


def sealed_price_append_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sealed_price_append(CatalogRun(t.catalog_page), t.product, t.card_set).drop("id")


def catalog_sync_report_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_sync_report(CatalogRun(Tables(spark, root).catalog_page))


def catalog_key_resolve_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return catalog_key_resolve(CatalogRun(t.catalog_page), t.card, t.card_set)


def catalog_sync_cards_job(spark: SparkSession, root: str) -> DataFrame:
    """Sync all landed card pages into a new folder of tables and return the report."""
    return write_catalog_sync(spark, root, scratch_dir(spark, "card-sync"), "card", copy_prices=False)


def catalog_sync_sealed_job(spark: SparkSession, root: str) -> DataFrame:
    """Sync all landed sealed pages into a new folder of tables and return the report."""
    return write_catalog_sync(spark, root, scratch_dir(spark, "sealed-sync"), "sealed", copy_prices=False)
