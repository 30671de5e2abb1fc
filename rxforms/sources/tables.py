"""Table and query scans over a file store or a JDBC database.

A *source* says where tables live. ``FileSource`` is a folder of Parquet (or any
Spark file format) tables; ``JdbcSource`` is a database reached through Spark's
JDBC reader. ``read_table`` reads one whole table; ``read_query`` runs one SQL
statement where the tables are stored and loads its result.

Both readers accept a ``RangeSplit`` that cuts the read into ranges of a numeric
column. On JDBC each range becomes one partition with its own ``WHERE`` clause,
so a large table is fetched over many connections in parallel. On files the
same ranges become one filtered scan each; that only pays off for a copy sorted
by the column, where Parquet skips row groups by their statistics, since Spark
already splits a file scan by itself. The ranges are half-open and the first one
also takes nulls, so together they return every row exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxforms import schemas


@dataclass(frozen=True)
class FileSource:
    """Tables stored as files: ``layout`` maps a table name to its path."""

    root: str
    format: str = "parquet"
    layout: str = "{root}/{table}.parquet"

    def path(self, table: str) -> str:
        return self.layout.format(root=self.root.rstrip("/"), table=table)


@dataclass(frozen=True)
class JdbcSource:
    """A database reached over JDBC. Credentials go in ``options``, not in the URL."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class RangeSplit:
    """Split a read into ``num_partitions`` ranges of a numeric ``column``.

    Missing bounds are looked up with one min/max query against the source.
    """

    column: str
    num_partitions: int
    lower: int | None = None
    upper: int | None = None


def range_predicates(column: str, lower: int, upper: int, num_partitions: int) -> list[str]:
    """SQL predicates that cut ``column`` into contiguous half-open ranges.

    The first range is open below and also holds nulls, the last is open above,
    so every row satisfies exactly one predicate whatever the actual bounds.
    """
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    if num_partitions == 1 or upper <= lower:
        return ["1 = 1"]
    stride = max(1, -(-(upper - lower) // num_partitions))
    cuts = []
    bound = lower + stride
    while bound <= upper and len(cuts) < num_partitions - 1:
        cuts.append(bound)
        bound += stride
    if not cuts:
        return ["1 = 1"]
    preds = [f"{column} < {cuts[0]} OR {column} IS NULL"]
    for lo, hi in zip(cuts, cuts[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {cuts[-1]}")
    return preds


def _jdbc_reader(spark: SparkSession, source: JdbcSource):
    return spark.read.format("jdbc").option("url", source.url).options(**dict(source.options))


def _custom_schema(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)


def _bounds(df: DataFrame, column: str) -> tuple[int, int]:
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return (0, 0)
    return (int(row["lo"]), int(row["hi"]))


def _split_frame(df: DataFrame, split: RangeSplit) -> DataFrame:
    lower, upper = split.lower, split.upper
    if lower is None or upper is None:
        lo, hi = _bounds(df, split.column)
        lower = lo if lower is None else lower
        upper = hi if upper is None else upper
    preds = range_predicates(f"`{split.column}`", lower, upper, split.num_partitions)
    parts = [df.where(F.expr(p)) for p in preds]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_table(
    spark: SparkSession,
    source: FileSource | JdbcSource,
    table: str,
    schema: T.StructType | None = None,
    split: RangeSplit | None = None,
) -> DataFrame:
    """Read a whole table. ``schema`` defaults to the declared schema of a known table."""
    schema = schema if schema is not None else schemas.TABLES.get(table)
    if isinstance(source, FileSource):
        reader = spark.read.format(source.format)
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(source.path(table))
        return _split_frame(df, split) if split is not None else df
    if isinstance(source, JdbcSource):
        reader = _jdbc_reader(spark, source)
        if schema is not None:
            reader = reader.option("customSchema", _custom_schema(schema))
        if split is None:
            return reader.option("dbtable", table).load()
        return _jdbc_split_read(spark, source, table, split, schema)
    raise TypeError(f"unsupported source: {source!r}")


def _jdbc_split_read(spark, source, dbtable, split, schema=None) -> DataFrame:
    lower, upper = split.lower, split.upper
    if lower is None or upper is None:
        lo, hi = (
            _jdbc_reader(spark, source)
            .option("query", f"SELECT MIN({split.column}) AS lo, MAX({split.column}) AS hi FROM {dbtable}")
            .load()
            .first()
        )
        lower = (int(lo) if lo is not None else 0) if lower is None else lower
        upper = (int(hi) if hi is not None else 0) if upper is None else upper
    props = {k: str(v) for k, v in dict(source.options).items()}
    if schema is not None:
        props["customSchema"] = _custom_schema(schema)
    preds = range_predicates(split.column, lower, upper, split.num_partitions)
    return spark.read.jdbc(source.url, dbtable, predicates=preds, properties=props)


def read_query(
    spark: SparkSession,
    source: FileSource | JdbcSource,
    sql: str,
    tables: Sequence[str] = (),
    split: RangeSplit | None = None,
) -> DataFrame:
    """Run one SQL statement where the tables are stored and load its result.

    On a database the statement runs on the server. On a file store Spark is the
    engine that runs it: each name in ``tables`` is written ``{name}`` in the
    statement and bound to its files, read with the declared schema. The
    binding uses private view names, so no session view is created or replaced.
    """
    if isinstance(source, JdbcSource):
        if split is None:
            return _jdbc_reader(spark, source).option("query", sql).load()
        # JDBC cannot combine "query" with partitioning; wrap it as a derived table.
        return _jdbc_split_read(spark, source, f"({sql}) q", split)
    if isinstance(source, FileSource):
        frames = {table: read_table(spark, source, table) for table in tables}
        df = spark.sql(sql, **frames)
        return _split_frame(df, split) if split is not None else df
    raise TypeError(f"unsupported source: {source!r}")


@dataclass(frozen=True)
class FormTables:
    """The form tables of one study extract, read with their declared schemas."""

    header: DataFrame
    detail: DataFrame
    status_book: DataFrame
    reason_book: DataFrame


def load_form_tables(spark: SparkSession, source: FileSource | JdbcSource) -> FormTables:
    return FormTables(
        header=read_table(spark, source, "form_header"),
        detail=read_table(spark, source, "form_detail"),
        status_book=read_table(spark, source, "dose_status_book"),
        reason_book=read_table(spark, source, "reason_book"),
    )
