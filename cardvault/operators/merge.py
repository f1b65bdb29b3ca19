"""Keyed merges that give the result of applying ordered batches one by one.

Feed rows arrive in many pages that a sequential loader would apply in order,
each page overwriting, filling or keeping columns of the row with its key.
Applying all pages at once is a fold per key, and each rule is an order-aware
aggregate, so one shuffle on the key replaces the sequential loop:

* ``overwrite``: the value of the last applied row, null included;
* ``fill``: the last non-null value (null when there is none);
* ``keep``: the value of the first applied row, null included.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = ("overwrite", "fill", "keep")


def fold_rule(rule: str, order: Column, value: Column) -> Column:
    """Aggregate expression for one column under one merge rule."""
    ordered = F.struct(order.alias("o"), value.alias("v"))
    if rule == "overwrite":
        return F.max(ordered)["v"]
    if rule == "fill":
        return F.max(F.when(value.isNotNull(), ordered))["v"]
    if rule == "keep":
        return F.min(ordered)["v"]
    raise ValueError(f"unknown merge rule {rule!r}; use one of {RULES}")


def fold_by_key(rows: DataFrame, keys: Sequence[str], order: Column | str,
                rules: Mapping[str, str], extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Fold ordered rows into one row per key under per-column rules.

    ``order`` must be unique within a key (for example run order, then page),
    so every rule has one answer. ``extra`` adds further aggregate columns.
    """
    order = F.col(order) if isinstance(order, str) else order
    aggs = [fold_rule(rule, order, F.col(c)).alias(c) for c, rule in rules.items()]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return rows.groupBy(*keys).agg(*aggs)


def replace_by_id(table: DataFrame, changed: DataFrame) -> DataFrame:
    """The whole table with changed rows in place of the stored rows that have their id.

    Columns that ``changed`` lacks keep the stored values. Two more columns tell
    where a row comes from: ``is_changed`` and ``is_stored`` are true or null. One
    full join serves kept, updated and new rows, so both sides are read once.
    """
    both = [c for c in table.columns if c != "id" and c in changed.columns]
    stored = table.withColumnsRenamed({c: f"stored_{c}" for c in both}).withColumn("is_stored", F.lit(True))
    rows = changed.withColumn("is_changed", F.lit(True)).join(stored, "id", "full")
    return rows.withColumns({c: F.when(F.col("is_changed"), F.col(c)).otherwise(F.col(f"stored_{c}")) for c in both})


def stable_id(table: str, *parts: Column) -> Column:
    """A deterministic id for a new row: md5 of the table name and its natural key.

    Retries and replays compute the same id, so re-running a job cannot create
    a second copy of a row.
    """
    return F.md5(F.to_json(F.array(F.lit(table), *[p.cast("string") for p in parts])))
