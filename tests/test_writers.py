"""The table-writing jobs: outputs are complete, and reruns or replays change nothing."""

import os
import shutil

from pyspark.sql import functions as F

from cardvault.plans import backfill, catalog_sync, valuation
from cardvault.sources.tables import read_table


def copy_root(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        source = os.path.join(src, f"{n}.parquet")
        if os.path.isdir(source):
            shutil.copytree(source, os.path.join(dst, f"{n}.parquet"))
        else:
            shutil.copy(source, os.path.join(dst, f"{n}.parquet"))


ALL = ["card_set", "card_set_availability", "card", "card_printing", "product", "price_point", "collection_item",
       "collection_product_item", "card_image", "catalog_page", "price_response", "csv_upload"]


def test_catalog_sync_writer_is_repeatable(spark, small_root, tmp_path):
    out1 = str(tmp_path / "run1")
    report = catalog_sync.write_catalog_sync(spark, small_root, out1, "card")
    assert report.count() == read_table(spark, small_root, "catalog_page").filter("kind = 'card'").select(
        "run_id").distinct().count()
    before = read_table(spark, small_root, "price_point").count()
    after = spark.read.parquet(f"{out1}/price_point.parquet").count()
    appended = catalog_sync.card_price_append(read_table(spark, small_root, "catalog_page").filter("kind = 'card'"),
                                              read_table(spark, small_root, "card_printing"),
                                              read_table(spark, small_root, "card"),
                                              read_table(spark, small_root, "card_set")).count()
    assert after - before == appended
    # every set of the old table survives the merge
    old_sets = read_table(spark, small_root, "card_set").select("id")
    assert old_sets.join(spark.read.parquet(f"{out1}/card_set.parquet"), "id", "left_anti").count() == 0
    quarantined = spark.read.parquet(f"{out1}/quarantine.parquet")
    assert quarantined.filter(F.col("reject_reason").isNull()).count() == 0
    # second run over the first run's tables with the same pages: no new price
    root2 = str(tmp_path / "state2")
    copy_root(out1, root2, ["card_set", "card", "card_printing", "price_point"])
    copy_root(small_root, root2, ["catalog_page"])
    out2 = str(tmp_path / "run2")
    catalog_sync.write_catalog_sync(spark, root2, out2, "card")
    assert spark.read.parquet(f"{out2}/price_point.parquet").count() == after
    assert spark.read.parquet(f"{out2}/card_printing.parquet").count() == \
        spark.read.parquet(f"{out1}/card_printing.parquet").count()


def test_sealed_sync_writer(spark, small_root, tmp_path):
    out = str(tmp_path / "sealed")
    catalog_sync.write_catalog_sync(spark, small_root, out, "sealed")
    products = spark.read.parquet(f"{out}/product.parquet")
    assert products.count() >= read_table(spark, small_root, "product").count()
    assert products.filter(F.col("id").isNull()).count() == 0


def test_backfill_writer_second_run_changes_nothing(spark, small_root, tmp_path):
    out1 = str(tmp_path / "b1")
    backfill.write_price_backfill(spark, small_root, out1)
    root2 = str(tmp_path / "s2")
    copy_root(out1, root2, ["card_printing", "price_point"])
    copy_root(small_root, root2, ["card", "price_response"])
    out2 = str(tmp_path / "b2")
    backfill.write_price_backfill(spark, root2, out2)
    cols = ["printing_id", "product_id", "market", "source", "grading_company", "grade", "price", "currency",
            "captured_at"]
    first = spark.read.parquet(f"{out1}/price_point.parquet").select(*cols)
    second = spark.read.parquet(f"{out2}/price_point.parquet").select(*cols)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert spark.read.parquet(f"{out2}/card_printing.parquet").count() == \
        spark.read.parquet(f"{out1}/card_printing.parquet").count()


def test_refresh_writes_collection_and_summary(spark, small_root, tmp_path):
    out = str(tmp_path / "app")
    written = valuation.refresh_app_collection(spark, small_root, out)
    assert written.count() == valuation.app_collection_valued(*[read_table(spark, small_root, n) for n in (
        "collection_item", "card_printing", "card", "card_set", "price_point")]).count()
    summary = spark.read.parquet(f"{out}/collection_summary.parquet").first()
    assert summary.lines == written.count()
