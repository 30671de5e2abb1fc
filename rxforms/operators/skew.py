"""Skew-aware equi-joins.

One form (a bulk history form) can own a large share of all drug-change rows,
and a hash join sends every row of a key to one task. ``salted_join`` finds the
keys of the large side that hold more rows than one task should process, spreads
each such key's rows over several salt values, and copies the matching rows of
the small side once per salt. Other keys join as usual.

A key is hot when it holds more than about two fair shares of the rows (the
row count divided by the shuffle partitions, ``ROWS_PER_TASK`` at most). Where
the session's shuffle partitions would get more rows than that, the join uses as
many partitions as it needs, so a task's memory does not grow with the tables.
The hot-key list is the result of
one aggregation over the key column, holding only the hot ones (the
most frequent keys), so it can be broadcast with a known size. Keys outside the list are joined exactly as well; they are only not
split. Spark's adaptive skew-join handling remains on as a second line for what
the list misses.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Fair share of a task at most, however many rows there are for each of the session's shuffle partitions.
ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SkewPolicy:
    """When a join key counts as hot, and how far its rows are spread.

    ``rows_per_task`` is the share of rows one task should get. Left as None it
    is the big side's row count divided by ``spark.sql.shuffle.partitions``, or
    ``ROWS_PER_TASK`` if that is less. A
    key is hot when it alone holds more than ``hot_factor`` shares, and its rows
    are then spread over ``ceil(rows / share)`` salts.
    """

    rows_per_task: int | None = None
    hot_factor: float = 2.0


DEFAULT_POLICY = SkewPolicy()


class HotKeys(list[tuple[Any, int]]):
    """Hot keys, each with its number of salts.

    ``partitions`` is how many the rows need for fair shares, or None if the
    session's shuffle partitions are enough.
    """

    def __init__(self, keys: Iterable[tuple[Any, int]] = (), partitions: int | None = None):
        super().__init__(keys)
        self.partitions = partitions


def dealt(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    """``df`` with the rows of each key together, in so many partitions or, if None, the session's number."""
    return df.repartition(*keys) if partitions is None else df.repartition(partitions, *keys)


def hot_keys(df: DataFrame, key: str, policy: SkewPolicy = DEFAULT_POLICY) -> HotKeys:
    """Hot keys of ``df`` with the number of salts each needs (see ``SkewPolicy``).

    Keys are counted and compared in Spark; only hot ones reach the driver.
    Fewer than ``partitions / hot_factor`` keys can hold so many shares, or
    ``rows / rows_per_task`` when the share is given.
    """
    counts = df.select(F.col(key).alias("k")).where(F.col("k").isNotNull()).groupBy("k").count()
    if policy.rows_per_task is not None:
        hot = counts.where(F.col("count") > policy.rows_per_task).orderBy(F.desc("count"), "k")
        return HotKeys((r["k"], math.ceil(r["count"] / policy.rows_per_task)) for r in hot.collect())
    # All uses of the counts read one shuffle, so the rows are scanned once.
    partitions = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("rows"))
    share = F.greatest(F.lit(1), F.least(F.lit(ROWS_PER_TASK), F.ceil(F.col("rows") / partitions)))
    hot = counts.crossJoin(F.broadcast(total)).where(F.col("count") > policy.hot_factor * share)
    found = hot.select("k", "count", share.alias("share")).unionByName(
        total.select(F.lit(None).cast(df.schema[key].dataType).alias("k"), F.col("rows").alias("count"), share.alias("share"))
    )
    *keys, rows = found.orderBy(F.col("k").isNull(), F.desc("count"), "k").collect()
    needed = math.ceil(rows["count"] / rows["share"])
    return HotKeys(((r["k"], math.ceil(r["count"] / r["share"])) for r in keys), needed if needed > partitions else None)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str = "inner",
    policy: SkewPolicy = DEFAULT_POLICY,
    hot: HotKeys | None = None,
) -> DataFrame:
    """``big`` joined to ``small`` on ``big[big_key] == small[small_key]``.

    ``how`` is one of ``inner``, ``left`` (big preserved), ``left_semi`` or
    ``left_anti``; in all of them each big row meets the small rows of its key
    inside its own salt, so the result equals the plain join. Null keys never
    match. Output columns: big's, then small's (none for semi and anti joins).
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    if hot is None:
        hot = hot_keys(big, big_key, policy)
    b = big.alias("_big")
    s = small.alias("_small")
    if not hot:
        if hot.partitions is not None:
            b = dealt(big, hot.partitions, big_key).alias("_big")
            s = dealt(small, hot.partitions, small_key).alias("_small")
        return b.join(s, F.col(f"_big.{big_key}") == F.col(f"_small.{small_key}"), how)

    spark = big.sparkSession
    key_type = big.schema[big_key].dataType
    hot_df = spark.createDataFrame(
        hot,
        T.StructType([T.StructField("_hot_key", key_type), T.StructField("_salts", T.IntegerType())]),
    )
    # Fewer hot keys than shuffle partitions: a bounded broadcast.
    hot_b = F.broadcast(hot_df)

    big_cols = big.columns
    small_cols = small.columns
    b = (
        big.join(hot_b, F.col(big_key) == F.col("_hot_key"), "left")
        .withColumn(
            "_bsalt",
            F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
                # A hash, not a random number: a task that runs again deals its rows alike.
                F.pmod(F.xxhash64(*[F.col(c) for c in big_cols]), F.col("_salts")).cast("int")
            ),
        )
        .select(*[F.col(c) for c in big_cols], "_bsalt")
    )
    s = (
        small.join(hot_b, F.col(small_key) == F.col("_hot_key"), "left")
        .withColumn(
            "_ssalt",
            F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)),
        )
        .select(*[F.col(c) for c in small_cols], "_ssalt")
    )
    if hot.partitions is not None:
        b = dealt(b, hot.partitions, big_key, "_bsalt")
        s = dealt(s, hot.partitions, small_key, "_ssalt")
    b, s = b.alias("_big"), s.alias("_small")
    cond = (F.col(f"_big.{big_key}") == F.col(f"_small.{small_key}")) & (
        F.col("_big._bsalt") == F.col("_small._ssalt")
    )
    joined = b.join(s, cond, how)
    out = [F.col(f"_big.{c}") for c in big_cols]
    if how in ("inner", "left"):
        out += [F.col(f"_small.{c}") for c in small_cols]
    return joined.select(*out)
