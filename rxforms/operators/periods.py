"""Periods over a changing set: cut overlapping intervals wherever one of them starts or ends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxforms.operators.skew import dealt


def periods(intervals: DataFrame, keys: Sequence[str], item: Column, partitions: int | None = None) -> DataFrame:
    """One row per key and period in which the same intervals are in force.

    ``intervals`` has the keys and two dates, ``start_date`` (included) and
    ``end_date`` (excluded, null while open); empty intervals must be left out.
    The result has ``start_date``, ``end_date`` (null for the last period) and
    ``items``: ``item`` of every interval in force, in no particular order. A
    period between intervals has no items. Repeated intervals count once.

    The dates of a key are numbered, so that an interval covers a run of
    numbers. Nothing is joined, and the rows in between are as many as the
    result has items. A key's rows are in one task; reduce them first.
    ``partitions`` is how many tasks share the keys; left as None, Spark chooses
    by the size of the intervals, which take far more room once they are cut.
    """
    keys = list(keys)
    spans = intervals.select(*keys, item.alias("_item"), "start_date", "end_date")
    dates = dealt(spans, partitions, *keys).select("*", F.explode(F.array("start_date", "end_date")).alias("_date"))
    number = F.dense_rank().over(Window.partitionBy(*keys).orderBy("_date")).alias("_number")
    numbered = dates.where(F.col("_date").isNotNull()).select("*", number)
    last = F.max("_number").over(Window.partitionBy(*keys)).alias("_last")
    covered = (
        numbered.select("*", last)
        .groupBy(*keys, "_item", "start_date", "end_date")
        .agg(F.min("_number").alias("_from"), F.max("_number").alias("_to"), F.max("_last").alias("_last"))
    )
    to = F.when(F.col("end_date").isNull(), F.col("_last")).otherwise(F.col("_to") - 1)

    def entry(number: Column, date: Column, items: Column) -> Column:
        return F.struct(number.alias("number"), date.alias("date"), items.alias("items"))

    inside = F.transform(
        F.sequence("_from", to),
        lambda n: entry(n, F.when(n == F.col("_from"), F.col("start_date")), F.array("_item")),
    )
    after = F.when(F.col("end_date").isNotNull(), F.array(entry(F.col("_to"), F.col("end_date"), F.slice(F.array("_item"), 1, 0))))
    entries = covered.select(*keys, F.inline(F.concat(inside, F.coalesce(after, F.slice(inside, 1, 0)))))
    by_number = entries.groupBy(*keys, "number").agg(
        F.max("date").alias("start_date"), F.flatten(F.collect_list("items")).alias("items")
    )
    following = F.lead("start_date").over(Window.partitionBy(*keys).orderBy("start_date"))
    return by_number.select(*keys, "start_date", following.alias("end_date"), "items")
