"""Rows of an older layout get defaults, and keep what they have. The rows are made up for this test."""

import json

from cardvault.plans.resume import table_conform_job
from cardvault.sources.tables import Tables
from tests.builders import T0, rows_df


def test_real_values_stay_and_absent_columns_are_filled(spark, tmp_path):
    root = str(tmp_path)
    printing = {"id": "p", "card_id": "c", "language": "EN", "variant": "manga", "is_exclusive": True, "external_ids": {}, "created_at": T0, "origin": "PROMO"}
    rows_df(spark, "card_printing", [printing]).drop("source_ref").write.parquet(f"{root}/card_printing.parquet")
    rows_df(spark, "price_point", [{"id": "x", "market": "EN"}]).drop("currency").write.parquet(f"{root}/price_point.parquet")
    rows_df(spark, "collection_item", [{"id": "i", "quantity": 3}]).drop("is_graded").write.parquet(f"{root}/collection_item.parquet")
    found = {row.table_name: json.loads(row.conformed) for row in table_conform_job(spark, root).collect()}
    assert (found["card_printing"]["origin"], found["card_printing"]["variant"]) == ("PROMO", "manga")
    assert found["price_point"]["currency"] == "EUR" and found["collection_item"]["is_graded"] is False and found["collection_item"]["quantity"] == 3


def test_all_rows_are_conformed(spark, small_root):
    t = Tables(spark, small_root)
    assert table_conform_job(spark, small_root).count() == t.card_printing.count() + t.price_point.count() + t.collection_item.count()
