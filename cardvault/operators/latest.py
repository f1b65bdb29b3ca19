"""Newest row per group, planned as an aggregation rather than a ranking window.

``groupBy(keys).agg(max(struct(order..., values...)))`` combines rows inside
each map task before the shuffle (partial aggregation), so a group that holds
a large share of all rows -- one heavily traded printing -- is reduced to one
row per task before it reaches a reducer. A ``row_number`` window would send
every row of that group to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ordering(order: Sequence[str | Column], values: Sequence[str]) -> Column:
    fields = []
    for i, o in enumerate(order):
        fields.append((F.col(o) if isinstance(o, str) else o).alias(f"__o{i}"))
    fields += [F.col(v).alias(v) for v in values]
    return F.struct(*fields)


def newest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     values: Sequence[str]) -> DataFrame:
    """One row per ``keys`` group: the values of the row greatest in ``order``.

    Nulls in the keys group together (plain ``groupBy`` semantics). Rows equal
    in every order column must be equal in ``values`` for the result to be
    deterministic, so callers put a unique tie-breaker (an id) last in
    ``order``; exact repeated rows then collapse to one.
    """
    best = df.groupBy(*keys).agg(F.max(_ordering(order, values)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{v}").alias(v) for v in values])


def oldest_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                     values: Sequence[str]) -> DataFrame:
    """As :func:`newest_per_group`, keeping the row least in ``order``."""
    best = df.groupBy(*keys).agg(F.min(_ordering(order, values)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{v}").alias(v) for v in values])


def newest_where(cond: Column, order: Sequence[Column], value: Column) -> Column:
    """Aggregate expression: ``value`` of the row greatest in ``order`` among rows meeting ``cond``.

    Several of these in one ``agg`` pick per-slot newest values in a single
    shuffle; a group with no row meeting ``cond`` gives null.
    """
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)] + [value.alias("__v")]
    return F.max(F.when(cond, F.struct(*fields)))["__v"]
