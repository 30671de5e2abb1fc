"""Structured Streaming jobs over folders of arriving Parquet files.

``land_medication_stream`` appends each new medication file to a Parquet table
through Spark's file sink, whose commit log makes every record land exactly once.

``decode_detail_stream`` and ``summarize_detail_stream`` process each
micro-batch with the batch operators (skew-aware join, broadcast decoding,
pre-reduced summary) inside ``foreachBatch``. Their writes are keyed by batch
id or merged idempotently, so a batch that is re-run after a failure replaces
its own output instead of adding to it. No watermark is used: a drug change
entered months after its date still updates the row of that date. Rows whose
form header has not landed yet wait and are retried with later batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from rxforms import schemas
from rxforms.functions.predicates import Bucket
from rxforms.operators.decode import decode_detail
from rxforms.operators.joins import matched_details, restrict_to_keys
from rxforms.operators.skew import DEFAULT_POLICY, SkewPolicy
from rxforms.plans.summary import drug_lists_from, first_lines
from rxforms.plans.upserts import BUCKET_COLUMN, CatalogTable, touched_buckets
from rxforms.sources.codebooks import Codebook
from rxforms.spec import FormSpec


HeaderSource = DataFrame | Callable[[], DataFrame]


def _current(header: HeaderSource) -> DataFrame:
    """The header table as of this micro-batch.

    A DataFrame keeps the file listing it was created with; pass a function
    that reads the table to see headers landed while the stream runs.
    """
    return header() if callable(header) else header


def table_files(path: str) -> str:
    """A path for the streaming jobs that reads one stored table, be it a file or a folder of part files.

    Spark streams a folder, or whatever a pattern matches, but no single file
    by its name; this is a pattern that matches ``path`` only.
    """
    return f"{path[:-1]}[{path[-1]}]"


def _file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, pattern: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows, or none if nothing was ever written; any other read error propagates."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _start(writer, available_now: bool) -> StreamingQuery:
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def land_medication_stream(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append arriving medication files, unchanged, to the Parquet table at ``target``."""
    stream = _file_stream(spark, folder, schemas.MEDICATIONS, pattern, files_per_batch)
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


_DETAIL_COLUMNS = schemas.FORM_DETAIL.fieldNames()


def _row_hash() -> "F.Column":
    return F.xxhash64(*[F.col(c) for c in _DETAIL_COLUMNS])


def _with_waiting_details(
    spark: SparkSession, root: str, batch: DataFrame, batch_id: int, header: DataFrame, spec: FormSpec
) -> DataFrame:
    """The batch plus earlier unmatched rows whose form has now landed; keeps the rest waiting.

    Rows of batch n that find no form are written once to ``waiting/batch_id=n``.
    A waiting row is identified by (batch it came from, row hash); when a later
    batch m writes it, the pair goes to ``matched/batch_id=m``. Earlier batches'
    markers exclude rows already written, and a re-run of batch m overwrites
    only its own files, so every row is written exactly once. Copies of a row
    share their identity and are written together.
    """
    forms = header.select(F.col(spec.header_key).alias("_form")).where(F.col("_form").isNotNull()).distinct()
    has_form = F.col(spec.detail_key) == F.col("_form")
    fresh = batch.select(*_DETAIL_COLUMNS)
    unmatched = fresh.where(F.col(spec.detail_key).isNotNull()).join(forms, has_form, "left_anti")
    unmatched.write.mode("overwrite").parquet(f"{root}/waiting/batch_id={batch_id}")

    waiting_schema = T.StructType([*schemas.FORM_DETAIL.fields, T.StructField("batch_id", T.IntegerType())])
    marker_schema = T.StructType(
        [
            T.StructField("_from", T.IntegerType()),
            T.StructField("_hash", T.LongType()),
            T.StructField("batch_id", T.IntegerType()),
        ]
    )
    earlier = _read_if_there(spark, f"{root}/waiting", waiting_schema).where(F.col("batch_id") < batch_id)
    done = _read_if_there(spark, f"{root}/matched", marker_schema).where(F.col("batch_id") < batch_id)
    candidates = (
        earlier.withColumn("_hash", _row_hash())
        .withColumnRenamed("batch_id", "_from")
        .join(done.select("_from", "_hash"), ["_from", "_hash"], "left_anti")
    )
    ready = candidates.join(forms, has_form, "left_semi").checkpoint(eager=True)
    ready.select("_from", "_hash").distinct().write.mode("overwrite").parquet(f"{root}/matched/batch_id={batch_id}")
    return fresh.unionByName(ready.select(*_DETAIL_COLUMNS))


def decoded_batches(spark: SparkSession, target: str) -> DataFrame:
    """The table written by ``decode_detail_stream``, without its batch column."""
    return spark.read.parquet(target).drop("batch_id")


def decode_detail_stream(
    spark: SparkSession,
    folder: str,
    header: HeaderSource,
    status_book: Codebook,
    reason_book: Codebook,
    target: str,
    checkpoint: str,
    spec: FormSpec = FormSpec(),
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
    policy: SkewPolicy = DEFAULT_POLICY,
    waiting_root: str | None = None,
) -> StreamingQuery:
    """Join each arriving drug-change row to its form header(s), decode it, and append it.

    Rows whose form is not in ``header`` when their batch runs are not written.
    With ``waiting_root`` they are kept there and written by the first later
    batch that finds their form (pass ``header`` as a function that reads the
    header table); without it, headers should land before their rows. Each micro-batch
    writes the folder ``batch_id=<n>`` under ``target`` in overwrite mode, so a
    re-run batch replaces its own rows.
    """
    stream = _file_stream(spark, folder, schemas.FORM_DETAIL, pattern, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        headers = _current(header)
        if waiting_root is not None:
            batch = _with_waiting_details(spark, waiting_root, batch, batch_id, headers, spec)
        decoded = decode_detail(batch, status_book, reason_book, spec)
        # Few forms of a large table occur in a batch; only those are dealt out for the join.
        forms = restrict_to_keys(headers, spec.header_key, batch, spec.detail_key)
        rows = matched_details(forms, decoded, spec, policy)
        rows.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


@dataclass(frozen=True)
class SummaryTables:
    """The two tables a streaming summary maintains.

    ``first_lines`` holds, per (participant, date, drug), the first line number
    in each bucket; ``summary`` holds the published drug lists; ``waiting``
    holds drug-change rows whose form header has not landed yet. Both are
    partitioned the same way, by month or day of the change date
    (``layout="month"`` or ``"day"``) or by a hash of (participant, date)
    (``layout="hash"``), so one summary row and all of its drugs always sit in
    the same partition.

    Changes arrive roughly in entry order and only a few are entered late, so
    with a date layout a batch rewrites the recent dates and the few older
    ones its late rows fall in, not the whole table (on the sf0.1 extract a
    batch of 5% of the rows touches about 20 of 85 months). ``day`` keeps the
    rewritten share small on very large tables at the cost of more files.
    """

    first_lines: CatalogTable
    summary: CatalogTable
    names: tuple[str, ...]
    waiting: CatalogTable | None = None


def summary_tables(
    root: str,
    buckets: list[Bucket],
    spec: FormSpec = FormSpec(),
    num_buckets: int = 64,
    layout: str = "month",
) -> SummaryTables:
    keys = (spec.participant, spec.change_date)
    date = f"`{spec.change_date}`"
    layouts = {
        "day": f"year({date}) * 10000 + month({date}) * 100 + day({date})",
        "month": f"year({date}) * 100 + month({date})",
        "hash": None,
    }
    if layout not in layouts:
        raise ValueError(f"unknown layout: {layout}")
    partition_expr = layouts[layout]
    base = [
        T.StructField(spec.participant, T.StringType()),
        T.StructField(spec.change_date, T.DateType()),
    ]
    names = tuple(b.name for b in buckets)
    lines_schema = T.StructType(
        [*base, T.StructField(spec.drug, T.StringType()), *[T.StructField(n, T.LongType()) for n in names]]
    )
    summary_schema = T.StructType([*base, *[T.StructField(n, T.ArrayType(T.StringType())) for n in names]])
    return SummaryTables(
        first_lines=CatalogTable(f"{root}/first_lines", keys, lines_schema, num_buckets, partition_expr),
        summary=CatalogTable(f"{root}/summary", keys, summary_schema, num_buckets, partition_expr),
        names=names,
        waiting=CatalogTable(f"{root}/waiting", (spec.detail_key,), schemas.FORM_DETAIL, num_buckets),
    )


def split_waiting_rows(
    spark: SparkSession, waiting: CatalogTable, batch: DataFrame, header: DataFrame, spec: FormSpec = FormSpec()
) -> tuple[DataFrame, DataFrame]:
    """The batch plus earlier waiting rows, split into rows whose form has landed and rows still waiting.

    Rows whose form key is null can never match and are not kept. Both parts
    come from one checkpoint, so the waiting table can be replaced later
    without reading itself.
    """
    rows = batch.select(*schemas.FORM_DETAIL.fieldNames()).unionByName(waiting.table(spark))
    rows = rows.where(F.col(spec.detail_key).isNotNull())
    forms = header.select(F.col(spec.header_key).alias("_form")).where(F.col("_form").isNotNull()).distinct()
    flagged = (
        rows.join(forms.withColumn("_has_form", F.lit(True)), F.col(spec.detail_key) == F.col("_form"), "left")
        .drop("_form")
        .checkpoint(eager=True)
    )
    matched = flagged.where(F.col("_has_form")).drop("_has_form")
    still = flagged.where(F.col("_has_form").isNull()).drop("_has_form")
    return matched, still


def _replace_waiting(waiting: CatalogTable, still: DataFrame) -> None:
    # Copies of a row add nothing to the summary, so re-runs cannot grow the waiting set.
    waiting.replace_buckets(waiting.with_bucket(still.distinct()), whole=True)


def update_summary(
    spark: SparkSession,
    tables: SummaryTables,
    detail_rows: DataFrame,
    header: DataFrame,
    buckets: list[Bucket],
    status_book: Codebook,
    reason_book: Codebook,
    spec: FormSpec = FormSpec(),
) -> None:
    """Fold a batch of drug-change rows into the summary tables.

    Only the (participant, date) buckets the batch touches are read and
    rewritten. First line numbers merge by minimum, so repeated rows and
    re-run batches change nothing. Rows whose form has not landed are kept in
    ``tables.waiting``, which is rewritten after the summary, so a stop between
    the writes retries them instead of losing them.
    """
    names = list(tables.names)
    still = None
    if tables.waiting is not None:
        detail_rows, still = split_waiting_rows(spark, tables.waiting, detail_rows, header, spec)
    forms = restrict_to_keys(header, spec.header_key, detail_rows, spec.detail_key)
    # Used twice (touched buckets, then the merge); lost blocks are recomputed from lineage.
    lines = tables.first_lines.with_bucket(
        first_lines(forms, detail_rows, buckets, spec, status_book, reason_book)
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = touched_buckets(lines)
        if not touched:
            if still is not None:
                _replace_waiting(tables.waiting, still)
            return
        stored = tables.first_lines.read_buckets(spark, touched)
        merged = (
            stored.unionByName(lines)
            .groupBy(BUCKET_COLUMN, spec.participant, spec.change_date, spec.drug)
            .agg(*[F.min(n).alias(n) for n in names])
            .checkpoint(eager=True)
        )
    finally:
        lines.unpersist()
    tables.first_lines.replace_buckets(merged)
    summary = drug_lists_from(merged, names, spec, extra_keys=(BUCKET_COLUMN,))
    tables.summary.replace_buckets(summary)
    # Last: until this write, the previous waiting rows stay and are retried on a re-run.
    if still is not None:
        _replace_waiting(tables.waiting, still)


def summarize_detail_stream(
    spark: SparkSession,
    folder: str,
    header: HeaderSource,
    buckets: list[Bucket],
    status_book: Codebook,
    reason_book: Codebook,
    tables: SummaryTables,
    checkpoint: str,
    spec: FormSpec = FormSpec(),
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the summary tables current as drug-change files arrive.

    A row whose form header has not landed yet waits in ``tables.waiting`` and
    is retried with every later batch (a batch runs when new files arrive);
    pass ``header`` as a function that reads the header table so that newly
    landed headers are seen. A row is matched
    with the versions of its form present at that time, so a later version
    that changes the gate is picked up by rebuilding (``build_treatment_summary``)
    or by the summary over the latest versions.
    """
    stream = _file_stream(spark, folder, schemas.FORM_DETAIL, pattern, files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        update_summary(spark, tables, batch, _current(header), buckets, status_book, reason_book, spec)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)
