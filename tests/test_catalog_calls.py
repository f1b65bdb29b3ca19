"""Catalog runs synced in calls: the tables of one sync without a page limit. Names, ids and prices are made up."""

import pytest

from cardvault.plans.catalog_calls import NO_LIMIT, SyncState, planned_calls, run_catalog_sync
from cardvault.plans.catalog_sync import write_catalog_sync
from cardvault.plans.feeds import CatalogRun
from cardvault.session import scratch_dir
from cardvault.sources.tables import Tables, read_table
from tests.builders import item, page, pages_df


def test_a_long_run_is_cut_into_calls(spark):
    full = [item(str(i), "OP01-001", "x") for i in range(100)]
    rows = [page("long", i, full) for i in range(5, 25)] + [page("long", 25, full[:3]), page("long", 26, full)]
    rows += [page("fails", i, full) for i in range(1, 5)] + [page("fails", 5, None, status=503)]
    rows += [page("broken", 1, None, status=429), page("gap", 1, full), page("gap", 3, full), page("empty", 1, [])]
    found = sorted(tuple(row) for row in planned_calls(pages_df(spark, rows), 4).collect())
    assert found == [
        ("broken", "card", 1, 1, 0, 429, False, 1), ("empty", "card", 1, 1, 0, None, False, 1),
        ("fails", "card", 1, 1, 4, None, False, 5), ("fails", "card", 2, 5, 0, 503, False, 5), ("gap", "card", 1, 1, 1, None, False, 2),
        *[("long", "card", i + 1, 5 + 4 * i, 4, None, False, 9 + 4 * i) for i in range(5)], ("long", "card", 6, 25, 1, None, True, None)]


def rows_of(table):
    return sorted(map(repr, table.drop("created_at").collect()))


def test_stops_and_call_sizes_change_no_table(spark, small_root):
    whole = scratch_dir(spark, "whole")
    pages = Tables(spark, small_root).catalog_page
    write_catalog_sync(spark, small_root, f"{whole}/card", "card", pages=CatalogRun(pages.filter("kind = 'card'"), NO_LIMIT))
    chained = {name: f"{whole}/card" for name in ("card_set", "card", "card_printing", "price_point")}
    write_catalog_sync(spark, small_root, f"{whole}/sealed", "sealed", pages=CatalogRun(pages.filter("kind = 'sealed'"), NO_LIMIT), overrides=chained)

    state = scratch_dir(spark, "calls")
    first = run_catalog_sync(spark, small_root, state, max_pages=3, calls=2)
    assert first.count() == 2
    calls = run_catalog_sync(spark, small_root, state, max_pages=3)
    assert calls.count() == planned_calls(pages, 3).count() and run_catalog_sync(spark, small_root, state, max_pages=3).count() == calls.count()
    now = SyncState(spark, small_root, state)
    for name, folder in (("card", "card"), ("card_printing", "card"), ("card_set", "sealed"), ("product", "sealed")):
        assert rows_of(now.table(name)) == rows_of(read_table(spark, f"{whole}/{folder}", name)), name
    assert rows_of(now.prices()) == rows_of(read_table(spark, f"{whole}/sealed", "price_point"))
    with pytest.raises(ValueError):
        run_catalog_sync(spark, small_root, state, max_pages=61)
