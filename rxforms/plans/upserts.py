"""Tables updated in place by key: partitioned Parquet tables in Spark's catalog.

A ``CatalogTable`` is partitioned by ``_kb``, a bucket number computed from the key
columns: by default a hash modulo a fixed number of buckets, or any expression
of the keys (such as the month of a date key) when new rows cluster in a few of
its values. An upsert reads only the partitions its new rows fall in, merges them
with those rows, and replaces exactly those partitions.

Nothing is overwritten. The merged rows are written to a new folder, then the
partitions are pointed at it. A stop before that leaves the earlier rows; a stop
in between leaves each partition with either its earlier or its new rows, and
running the same batch again completes them. Folders that no partition uses can
be deleted once no reader needs them. A table has one writer at a time.

Every merge here is idempotent: applying the same rows again, or re-running a
batch after a failure in the middle of its write, leaves the same content.

Tables that outlive a session need a catalog that does, such as a metastore.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from rxforms.operators.decode import decode_detail
from rxforms.operators.joins import join_details
from rxforms.operators.skew import DEFAULT_POLICY, SkewPolicy, hot_keys
from rxforms.operators.versions import latest_versions
from rxforms.sources.codebooks import Codebook
from rxforms.spec import FormSpec

BUCKET_COLUMN = "_kb"

#: Files of different buckets that a task writes at once. Rows of further buckets are sorted first.
OPEN_FILES = 32


@dataclass(frozen=True)
class CatalogTable:
    path: str
    keys: tuple[str, ...]
    schema: T.StructType
    buckets: int = 64
    bucket_expr: str | None = None  # SQL expression of the keys; overrides the hash
    catalog_name: str | None = None

    @property
    def name(self) -> str:
        """Name in Spark's catalog; unless one was given, it is made from the path."""
        folder = re.sub(r"\W", "_", self.path.rstrip("/").rsplit("/", 1)[-1])
        return self.catalog_name or f"{folder}_{zlib.crc32(self.path.encode()):08x}"

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(BUCKET_COLUMN, T.IntegerType())])

    def bucket_of(self) -> "F.Column":
        if self.bucket_expr is not None:
            return F.expr(self.bucket_expr).cast("int")
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET_COLUMN, self.bucket_of())

    def read_all(self, spark: SparkSession) -> DataFrame:
        """All current rows; an empty frame before the first write.

        Fails if rows were written under ``path`` that this catalog knows nothing of.
        """
        if spark.catalog.tableExists(self.name):
            return spark.table(self.name)
        try:
            spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], self.stored_schema)
        raise RuntimeError(f"{self.path} holds rows, but the catalog has no table {self.name}: use the catalog it was written with")

    def read_buckets(self, spark: SparkSession, buckets: list[int]) -> DataFrame:
        """Rows of the given buckets only; the filter prunes partitions at listing time."""
        return self.read_all(spark).where(F.col(BUCKET_COLUMN).isin(buckets))

    def table(self, spark: SparkSession) -> DataFrame:
        return self.read_all(spark).select(*self.schema.fieldNames())

    def replace_buckets(self, merged: DataFrame, whole: bool = False, kept: DataFrame | None = None) -> str:
        """Replace every bucket present in ``merged``, or the ``whole`` table, with its rows; returns their folder.

        Rebalancing gives a bucket few files of a good size, however many
        shuffle partitions there are, and splits a large bucket. Stored rows of
        these buckets that stay, ``kept``, come from such files and are written as they are read.

        A task writes its buckets side by side. With one file open at a time,
        Spark would sort all rows of the task by bucket, and spill them.
        """
        spark, folder = merged.sparkSession, f"{self.path}/{uuid.uuid4().hex}"
        rows = merged.select(*self.stored_schema.fieldNames()).hint("rebalance", BUCKET_COLUMN)
        if kept is not None:
            rows = rows.unionByName(kept)
        with open_files(spark, OPEN_FILES):
            rows.write.partitionBy(BUCKET_COLUMN).parquet(folder)
        self._point_to(spark, folder, touched_buckets(spark.read.schema(self.stored_schema).parquet(folder)), whole)
        return folder

    def _point_to(self, spark: SparkSession, folder: str, buckets: list[int], whole: bool) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.stored_schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet PARTITIONED BY ({BUCKET_COLUMN}) LOCATION '{self.path}'")
        known = {int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        place = {b: (f"PARTITION ({BUCKET_COLUMN} = {b})", f"LOCATION '{folder}/{BUCKET_COLUMN}={b}'") for b in buckets}
        for b in known.intersection(buckets):
            spark.sql(f"ALTER TABLE {self.name} {place[b][0]} SET {place[b][1]}")
        if new := [" ".join(place[b]) for b in buckets if b not in known]:
            spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(new)}")
        if gone := [f"PARTITION ({BUCKET_COLUMN} = {b})" for b in known.difference(buckets) if whole]:
            spark.sql(f"ALTER TABLE {self.name} DROP {', '.join(gone)}")


@contextmanager
def open_files(spark: SparkSession, number: int) -> Iterator[None]:
    """Let each task of a partitioned write have at least so many files open, for the time being."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(max(number, int(before))))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def touched_buckets(rows: DataFrame) -> list[int]:
    """Bucket numbers present in ``rows``: at most the table's bucket count."""
    return sorted(r[0] for r in rows.select(BUCKET_COLUMN).distinct().collect())


def upsert_latest(
    spark: SparkSession, table: CatalogTable, updates: DataFrame, spec: FormSpec = FormSpec()
) -> None:
    """Keep one row per key, the one with the greatest ``modified``, merging ``updates`` in."""
    incoming = table.with_bucket(latest_versions(updates, spec)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        buckets = touched_buckets(incoming)
        if not buckets:
            return
        current = table.read_buckets(spark, buckets)
        table.replace_buckets(latest_versions(current.unionByName(incoming), spec))
    finally:
        incoming.unpersist()


def upsert_decoded_forms(
    spark: SparkSession,
    table: CatalogTable,
    header_versions: DataFrame,
    detail: DataFrame,
    status_book: Codebook,
    reason_book: Codebook,
    spec: FormSpec = FormSpec(),
    policy: SkewPolicy = DEFAULT_POLICY,
) -> None:
    """Merge newly arrived header versions into a decoded-form table keyed by the form key.

    For every form whose incoming latest version is newer than the stored one
    (or that is not stored yet), all of its decoded rows are replaced by the
    decoding of the new version against ``detail``. Older or equal versions
    change nothing, and buckets without a newer version are not written again.

    Few of the arriving forms are stored already. Their keys are a small table of
    known size, so the stored rows need no shuffle to leave out the replaced ones.
    """
    key = spec.header_key
    incoming = table.with_bucket(latest_versions(header_versions, spec)).persist(StorageLevel.MEMORY_AND_DISK)
    held = [incoming]
    try:
        current = table.read_buckets(spark, touched_buckets(incoming))
        stored = current.groupBy(key).agg(F.max(spec.modified).alias("_stored"))
        newer = incoming.join(stored, key, "left").where(F.col("_stored").isNull() | (F.col(spec.modified) > F.col("_stored")))
        newer = newer.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(newer)
        buckets = touched_buckets(newer)
        if not buckets:
            return
        replaced = newer.where(F.col("_stored").isNotNull()).select(key).persist(StorageLevel.MEMORY_AND_DISK)
        held.append(replaced)
        replaced.count()  # From here on Spark knows its size.
        forms = newer.drop("_stored", BUCKET_COLUMN)
        hot = hot_keys(detail, spec.detail_key, policy)
        # Labels are added after the join, which then moves codes only.
        fresh = decode_detail(join_details(forms, detail, spec, policy, hot), status_book, reason_book, spec)
        kept = table.read_buckets(spark, buckets).join(replaced, key, "left_anti")
        table.replace_buckets(table.with_bucket(fresh), kept=kept)
    finally:
        for rows in held:
            rows.unpersist()
