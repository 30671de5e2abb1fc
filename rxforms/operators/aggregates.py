"""Distinct-value lists in first-seen order.

``collect_distinct`` groups rows by keys and lists the distinct values of one
column, ordered by the smallest ``order_by`` value at which each value occurs,
ties broken by the value itself with nulls first; a null value is kept once.
Without ``order_by`` the list is ordered by value, nulls first.

It runs in two aggregation steps: first one row per (keys, value) holding the
smallest order value, then one list per key. The first step is combined inside
each task before anything is shuffled, so a group with very many rows shrinks to
one row per distinct value before it reaches the task that builds its list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands for a null order value: smaller than any real one, as a null sorts
# first. Keeping the order value a plain long (not a struct) lets Spark use
# hash aggregation for the minimum.
NULL_ORDER = -(2**63)


def order_value(column: str | Column) -> Column:
    """The order value as a non-null long, nulls mapped to ``NULL_ORDER``."""
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col.cast("long"), F.lit(NULL_ORDER))


def ordered_values(entries: Column, value_field: str = "v") -> Column:
    """Sort an array of ``struct(o, v)`` entries and keep the ``v`` fields; [] becomes null.

    Entries sort by ``o``, then by ``v`` with nulls first.
    """
    values = F.transform(F.array_sort(entries), lambda e: e[value_field])
    return F.when(F.size(values) > 0, values)


def collect_distinct(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    order_by: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """One row per non-null key with the distinct values of ``value`` as ``name``."""
    name = name or f"{value}s"
    rows = df
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    if order_by is not None:
        first = rows.groupBy(*keys, value).agg(F.min(order_value(order_by)).alias("_first"))
        entry = F.struct(F.col("_first").alias("o"), F.col(value).alias("v"))
    else:
        first = rows.select(*keys, value).distinct()
        entry = F.struct(F.col(value).alias("v"))
    return first.groupBy(*keys).agg(ordered_values(F.collect_list(entry)).alias(name))


def named_bucket(
    df: DataFrame,
    name: str,
    predicate: Column,
    keys: Sequence[str],
    value: str,
    order_by: str | None = None,
) -> DataFrame:
    """One bucket of a decoded frame: rows meeting ``predicate``, as a distinct list ``name`` per key."""
    return collect_distinct(df.where(predicate), keys, value, order_by, name)
