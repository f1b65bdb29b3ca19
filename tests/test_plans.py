"""Plan shape: no Python UDFs, no cartesian products, and one scan of the price table."""

import pytest

from cardvault.jobs import JOBS
from cardvault.plans import backfill
from cardvault.plans.catalog_sync import card_price_append, merged_sets
from cardvault.plans.feeds import CatalogRun
from cardvault.sources.tables import Tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_app_collection_scans_prices_once(spark, small_root):
    plan = plan_text(JOBS["app_collection"](spark, small_root))
    assert plan.count("price_point.parquet") == 1


def formatted(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_prices_filtered_at_scan(spark, small_root):
    plan = formatted(spark, JOBS["sealed_collection_value"](spark, small_root))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "market" in line]
    assert pushed and "EqualTo(market,EN)" in pushed[0] and "IsNull(grading_company)" in pushed[0]
    assert "EqualTo(currency,USD)" in pushed[0]


def test_price_scan_reads_only_needed_columns(spark, small_root):
    plan = formatted(spark, JOBS["price_latest"](spark, small_root))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "product_id" not in schema and "created_at" not in schema


@pytest.mark.parametrize("name", ["app_collection", "collection_enriched", "price_coverage", "collection_value"])
def test_building_a_plan_starts_no_job(spark, small_root, name):
    spark.sparkContext.setJobGroup(f"plan {name}", "builds a plan only")
    JOBS[name](spark, small_root)
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup(f"plan {name}")) == []


def scans(df, name):
    """How often a plan reads the files of one stored table."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    found = [leaves.apply(i) for i in range(leaves.size())]
    return sum(leaf.nodeName().startswith("Scan parquet") and f"{name}.parquet" in leaf.toString() for leaf in found)


def test_merges_read_stored_tables_once_for_each_key(spark, small_root):
    t = Tables(spark, small_root)
    run = CatalogRun(t.catalog_page.filter("kind = 'card'"))
    try:
        # Once by code and once by id.
        assert scans(merged_sets(run, t.card_set, "card"), "card_set") == 2
        assert scans(card_price_append(run, t.card_printing, t.card, t.card_set), "card_printing") == 1
    finally:
        run.release()


def test_backfill_resolves_listings_once(spark, small_root, tmp_path, monkeypatch):
    report, reads = backfill.price_sync_report, []

    def counted(*args):
        reads.append(scans(report(*args), "price_response"))
        return report(*args)

    monkeypatch.setattr(backfill, "price_sync_report", counted)
    backfill.write_price_backfill(spark, small_root, str(tmp_path))
    # Batches and matched listings; resolved listings are stored by then.
    assert reads == [2]
