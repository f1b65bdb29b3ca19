"""Streams resume from their checkpoint and end where the batch jobs end."""

import os
import shutil

from cardvault.plans import backfill, catalog_sync, views
from cardvault.sources.tables import read_table
from cardvault.streaming import jobs
from tests.compare import rows_of


def split_copy(src_root, dst, name, parts):
    """Copy one table as several files, so a stream sees them arrive one by one."""
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    n = table.num_rows
    step = max(1, n // parts)
    os.makedirs(dst, exist_ok=True)
    # reversed order: later rows land first, as late arrivals would
    for i, start in enumerate(reversed(range(0, n, step))):
        pq.write_table(table.slice(start, step), os.path.join(dst, f"{name}-{i:03d}.parquet"))


def test_catalog_stream_restart_equals_batch(spark, small_root, tmp_path):
    src = str(tmp_path / "in")
    split_copy(small_root, src, "catalog_page", 4)
    work = str(tmp_path / "work")
    first = jobs.land(jobs.table_stream(spark, src, "catalog_page", files_per_trigger=1),
                      f"{work}/landing", f"{work}/checkpoint")
    first.awaitTermination()
    # a second start on the same checkpoint lands nothing twice
    again = jobs.run_catalog_sync_stream(spark, src, work)
    batch = catalog_sync.catalog_sync_report(read_table(spark, small_root, "catalog_page"))
    assert sorted(rows_of(again), key=repr) == sorted(rows_of(batch), key=repr)
    landed = jobs.landed(spark, f"{work}/landing", "catalog_page").count()
    assert landed == read_table(spark, small_root, "catalog_page").count()


def test_catalog_stream_writes_the_batch_tables(spark, small_root, tmp_path):
    src = str(tmp_path / "in")
    split_copy(small_root, src, "catalog_page", 3)
    for name in ("card_set", "card", "card_printing", "product", "price_point"):
        shutil.copy(os.path.join(small_root, f"{name}.parquet"), os.path.join(src, f"{name}.parquet"))
    streamed = str(tmp_path / "streamed")
    jobs.run_catalog_sync_stream(spark, src, str(tmp_path / "work"), out_root=streamed)
    batch = str(tmp_path / "batch")
    catalog_sync.write_full_sync(spark, small_root, batch)
    cols = {"card_set": ["id", "code", "name", "release_date"], "product": ["id", "product_type", "name"],
            "price_point": ["id", "printing_id", "product_id", "price", "captured_at"]}
    for name, keep in cols.items():
        a = spark.read.parquet(f"{streamed}/sealed/{name}.parquet").select(*keep)
        b = spark.read.parquet(f"{batch}/sealed/{name}.parquet").select(*keep)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    # The price table is written once, with what both syncs have added.
    assert not os.path.exists(f"{batch}/card/price_point.parquet")
    prices = read_table(spark, small_root, "price_point").unionByName(
        spark.read.parquet(f"{batch}/card/price_added.parquet", f"{batch}/sealed/price_added.parquet"))
    assert sorted(prices.select("id").collect()) == sorted(read_table(spark, f"{batch}/sealed", "price_point").select("id").collect())


def test_price_latest_stream_equals_batch(spark, small_root, tmp_path):
    src = str(tmp_path / "in")
    split_copy(small_root, src, "price_point", 3)
    out = jobs.run_price_latest_stream(spark, src, str(tmp_path / "work"))
    batch = views.price_latest(read_table(spark, small_root, "price_point"))
    assert sorted(rows_of(out), key=repr) == sorted(rows_of(batch), key=repr)


def test_backfill_stream_equals_batch(spark, small_root, tmp_path):
    src = str(tmp_path / "in")
    split_copy(small_root, src, "price_response", 3)
    for name in ("card", "card_printing"):
        shutil.copy(os.path.join(small_root, f"{name}.parquet"), os.path.join(src, f"{name}.parquet"))
    out = jobs.run_price_backfill_stream(spark, src, str(tmp_path / "work"))
    t_cards = read_table(spark, small_root, "card")
    t_print = read_table(spark, small_root, "card_printing")
    batch = backfill.price_backfill(read_table(spark, small_root, "price_response"), t_print, t_cards)
    assert sorted(rows_of(out), key=repr) == sorted(rows_of(batch), key=repr)
