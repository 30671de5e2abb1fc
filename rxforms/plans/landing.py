"""Land all tables of a study as one fixed copy that every later job reads."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforms import schemas
from rxforms.sources.tables import FileSource, JdbcSource, RangeSplit, read_table


def land_study(
    spark: SparkSession, source: FileSource | JdbcSource, root: str, splits: Mapping[str, RangeSplit] | None = None
) -> FileSource:
    """Copy the six study tables unchanged into a new folder below ``root`` and return it as a source.

    Tables are read whole with their declared schemas. ``splits`` names the
    key ranges in which to read a table, which a database serves over several
    connections. Every row lands once either way, rows without a key included.
    Each call writes a folder of its own, so landing again never doubles a copy,
    and a landing that failed half-way is never taken for a whole one: its
    source isn't returned.
    """
    copy = FileSource(f"{root.rstrip('/')}/study-{uuid.uuid4().hex}")
    for table in schemas.TABLES:
        read_table(spark, source, table, split=(splits or {}).get(table)).write.parquet(copy.path(table))
    return copy


def column_counts(spark: SparkSession, source: FileSource | JdbcSource) -> DataFrame:
    """One row per study table and column: the table's rows, and those in which the column is filled."""
    return reduce(DataFrame.unionByName, [_filled(read_table(spark, source, t), t) for t in schemas.TABLES])


def _filled(table: DataFrame, name: str) -> DataFrame:
    counts = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in table.columns])
    per_column = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_filled")) for c in table.columns]
    return counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("n_rows"), F.inline(F.array(*per_column))).select(
        "table_name", "column_name", "n_rows", "n_filled"
    )


# Equivalent SQL (DuckDB dialect): rows and filled values of every column of the six tables.
COLUMN_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows, count({column}) AS n_filled FROM {table}"
    for table, schema in schemas.TABLES.items()
    for column in schema.fieldNames()
)
