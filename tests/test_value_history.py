"""The value history ends where the current valuation stands."""

from pyspark.sql import functions as F

from cardvault.jobs import JOBS


def test_last_month_equals_current_value(spark, small_root):
    history = JOBS["collection_value_history"](spark, small_root)
    last = history.orderBy(F.col("month").desc()).first()
    summary = JOBS["collection_summary"](spark, small_root).first()
    late = (spark.read.parquet(f"{small_root}/collection_item.parquet")
            .filter(F.col("acquired_date") > F.lit(last["month_end"])).count())
    assert late == 0
    assert last["priced_lines"] == summary["lines"] - summary["unpriced"]
    assert last["value_eur"] == summary["total_eur"]


def test_months_are_consecutive_and_values_whole(spark, small_root):
    rows = JOBS["collection_value_history"](spark, small_root).orderBy("month").collect()
    months = [r["month"] for r in rows]
    for a, b in zip(months, months[1:]):
        assert (b.year * 12 + b.month) - (a.year * 12 + a.month) == 1
    assert all(r["value_eur"] > 0 and r["priced_copies"] >= r["priced_lines"] for r in rows)
