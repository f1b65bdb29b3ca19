"""Merged printings, applied imports and release notices. All names, ids and prices here are made up."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardvault.plans.import_apply import apply_import, current_holdings
from cardvault.plans.printing_merge import write_printing_merge
from cardvault.plans.releases import matched_notices, release_history, watch_list
from cardvault.session import scratch_dir
from cardvault.sources.tables import Tables, read_table
from tests.builders import T0, rows_df


def test_a_second_merge_changes_nothing(spark, small_root):
    """A third of the printings is stored twice for this test, and the copies have half of the holdings, images and prices."""
    root, first, second = (scratch_dir(spark, "merge") for _ in range(3))
    before, third = Tables(spark, small_root), F.pmod(F.xxhash64("id"), F.lit(3)) == 0
    copies = before.card_printing.filter(third).withColumns({"id": F.concat("id", F.lit("-b")), "created_at": F.expr("created_at + interval 1 day")})
    before.card_printing.union(copies).write.parquet(f"{root}/card_printing.parquet")
    twice = copies.select(F.regexp_replace("id", "-b$", "").alias("printing_id"), F.col("id").alias("copy"))
    for name in ("collection_item", "card_image", "price_point"):
        rows = read_table(spark, small_root, name)
        to_copy = F.col("copy").isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(2)) == 0)
        rows.join(twice, "printing_id", "left").withColumn("printing_id", F.when(to_copy, F.col("copy")).otherwise(F.col("printing_id"))).select(
            *rows.columns).write.parquet(f"{root}/{name}.parquet")

    report = write_printing_merge(spark, root, first)
    merged, kept = report.agg(F.sum("merged"), F.count("*")).first()
    assert merged >= copies.count() > 0 and merged + kept == read_table(spark, root, "card_printing").count()
    redirects = spark.read.parquet(f"{first}/printing_redirect.parquet")
    assert redirects.count() == merged
    for name in ("collection_item", "card_image", "price_point"):
        rows = read_table(spark, first, name)
        assert rows.count() == read_table(spark, small_root, name).count()
        assert rows.join(redirects, rows.printing_id == redirects.absorbed_id, "left_semi").count() == 0
    again = write_printing_merge(spark, first, second)
    assert again.filter("merged > 0").count() == 0
    for name in ("card_printing", "collection_item", "card_image", "price_point"):
        one, two = (read_table(spark, folder, name) for folder in (first, second))
        one, two = (t.drop("external_ids") for t in (one, two))
        assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty()


def test_imports_are_typed_and_applied_once(spark, tmp_path):
    root, state = str(tmp_path / "tables"), scratch_dir(spark, "apply")
    cells = [("2", "near mint", '"1,200.50"'), ("", "", ""), ("0", "MINT", "1"), ("3x", "x", "1"), ("1", "Light Played", '"€4,5"'), (" 5 ", "poor", "1.200"),
             ("1", "", "€ 4"), ("1", "", ".5"), ("1", "", "free"), ("99999999999", "", "€"), ("1", "", "€")]
    lines = ["external_id,quantity,condition,acquired_price", *(f"7,{','.join(row)}" for row in cells), "8,1,MINT,1"]
    uploads = [{"file_name": "a.csv", "source": source, "uploaded_at": T0, "line_no": i, "line": line}
               for source in ["TCGPLAYER"] for i, line in enumerate(lines, 1)]
    printing = {"id": "p", "card_id": "c", "language": "EN", "variant": "normal", "is_exclusive": False, "external_ids": {}, "created_at": T0, "tcgplayer_id": "7"}
    held = {"id": "old", "printing_id": "p", "quantity": 1, "is_graded": False, "created_at": T0, "updated_at": T0}
    for name, rows in (("csv_upload", uploads), ("card_printing", [printing]), ("collection_item", [held])):
        rows_df(spark, name, rows).write.parquet(f"{root}/{name}.parquet")
    found = {row.line_no: (row.quantity, row.condition, row.acquired_price, row.reject_reason) for row in apply_import(spark, root, state).collect()}
    assert found == {
        2: (2, "NEAR_MINT", Decimal("1200.50"), None), 3: (1, None, None, None), 4: (None, "MINT", Decimal(1), "bad_quantity"),
        5: (None, None, Decimal(1), "bad_quantity"), 6: (1, "LIGHT_PLAYED", Decimal("4.50"), None), 7: (5, "POOR", Decimal(1200), None),
        8: (1, None, None, "bad_price"), 9: (1, None, Decimal("0.50"), None), 10: (1, None, None, "bad_price"), 11: (None, None, None, "bad_quantity"),
        12: (1, None, None, "bad_price")}
    assert apply_import(spark, root, state).count() == 0
    holdings = current_holdings(spark, root, state).collect()
    assert len(holdings) == 6 and {(h.source_app, h.acquired_currency, h.is_graded) for h in holdings if h.id != "old"} == {("TCGPLAYER", "EUR", False)}


def test_release_dates_move(spark):
    def notice(i, hour, item, date=None, cancelled=None, kind="set", language="EN"):
        return {"id": f"n{i}", "source_url": "u", "title": "t", "kind": kind, "item": item, "language": language, "release_date": date and dt.date(2026, 1, date),
                "cancelled": cancelled, "seen_at": T0 + dt.timedelta(hours=hour)}

    notices = [notice(1, 1, " KX01 ", 5), notice(2, 2, "First Set", None), notice(3, 3, "kx01", 9), notice(4, 3, "kx01", 8), notice(5, 6, "kx01", None, True),
               notice(6, 1, " ", 1), notice(7, 1, None, 1), notice(8, 1, "Unknown", None, kind="promo", language=None), notice(9, 1, "BOX", 1, kind="product", language="jp ")]
    sets = [{"id": "s2", "code": "KX01", "name": "Other", "created_at": T0}, {"id": "s1", "code": "KX02", "name": "first set", "created_at": T0},
            {"id": "s3", "code": "FIRST SET", "name": "x", "created_at": T0}]
    products = [{"id": i, "name": "Box", "language": "EN", "product_type": "OTHER", "is_exclusive": False, "external_ids": {}, "created_at": T0} for i in ("b", "a")]
    history = release_history(matched_notices(rows_df(spark, "release_notice", notices), rows_df(spark, "card_set", sets), rows_df(spark, "product", products)))

    def hours(time):
        return time and round((time.replace(tzinfo=dt.timezone.utc) - T0).total_seconds() / 3600)

    found = sorted((r.item, r.matched, r.language or "", hours(r.valid_from), hours(r.valid_to), r.release_date and r.release_date.day, r.cancelled) for r in history.collect())
    assert found == [("a", True, "JP", 1, None, 1, False), ("s2", True, "EN", 1, 3, 5, False), ("s2", True, "EN", 3, 6, 8, False), ("s2", True, "EN", 6, None, 8, True),
                     ("s3", True, "EN", 2, None, None, False), ("unknown", False, "", 1, None, None, False)]
    today = {row.item: row.status for row in watch_list(history, F.lit(dt.date(2026, 1, 2))).collect()}
    assert today == {"a": "released", "s2": "cancelled", "s3": "announced", "unknown": "announced"}
