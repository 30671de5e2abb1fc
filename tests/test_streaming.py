"""Incremental jobs: a stop and restart loses and repeats nothing; replays change nothing."""

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rxforms import schemas
from rxforms.functions.predicates import treatment_buckets
from rxforms.operators.joins import orphan_detail_rows
from rxforms.operators.versions import latest_versions
from rxforms.plans import catalog, forms, upserts
from rxforms.plans.upserts import CatalogTable, upsert_decoded_forms, upsert_latest
from rxforms.streaming import (
    decode_detail_stream,
    land_medication_stream,
    summarize_detail_stream,
    summary_tables,
    update_summary,
)
from rxforms.streaming.jobs import decoded_batches, table_files
from tests.conftest import data_root, spark_rows

SPEC = catalog.SPEC


@pytest.fixture(scope="module")
def location():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def work(scratch):
    path = os.path.join(scratch, uuid.uuid4().hex)
    os.makedirs(path)
    return path


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def deliver(spark, df, order_by, inbox, pieces):
    """Append ``df`` to ``inbox`` as ``pieces`` files, in ``order_by`` order; returns the file groups' count."""
    ranked = df.repartitionByRange(pieces, order_by).withColumn("_p", F.spark_partition_id())
    staged = os.path.join(inbox + "-staged")
    ranked.write.partitionBy("_p").parquet(staged)
    return [os.path.join(staged, f"_p={i}") for i in range(pieces)]


def push(spark, paths, schema, inbox):
    for path in paths:
        spark.read.schema(schema).parquet(path).coalesce(1).write.mode("append").parquet(inbox)


def test_summary_stream_restart_equals_batch(spark, location, work):
    study = catalog.open_study(spark, location)
    buckets = treatment_buckets(SPEC, study.labels)
    tables = summary_tables(f"{work}/tables", buckets, SPEC, num_buckets=4)
    pieces = deliver(spark, study.detail, "entered_at", f"{work}/inbox", 4)
    for group in (pieces[:2], pieces[2:]):
        push(spark, group, schemas.FORM_DETAIL, f"{work}/inbox")
        summarize_detail_stream(
            spark, f"{work}/inbox", study.header, buckets, study.status_book, study.reason_book,
            tables, f"{work}/ckpt", SPEC, files_per_batch=1,
        ).awaitTermination()
    batch = catalog.treatment_summary(spark, location)
    assert rows(tables.summary.table(spark)) == rows(batch)


@pytest.mark.parametrize("layout", ["month", "hash"])
def test_summary_update_replay_changes_nothing(spark, location, work, layout):
    study = catalog.open_study(spark, location)
    buckets = treatment_buckets(SPEC, study.labels)
    tables = summary_tables(f"{work}/tables", buckets, SPEC, num_buckets=4, layout=layout)
    first, second = study.detail.randomSplit([0.5, 0.5], seed=3)
    for part in (first, second, second):
        update_summary(spark, tables, part, study.header, buckets, study.status_book, study.reason_book, SPEC)
    assert rows(tables.summary.table(spark)) == rows(catalog.treatment_summary(spark, location))


def test_decode_stream_restart(spark, location, work):
    study = catalog.open_study(spark, location)
    pieces = deliver(spark, study.detail, "entered_at", f"{work}/inbox", 4)
    for group in (pieces[:1], pieces[1:]):
        push(spark, group, schemas.FORM_DETAIL, f"{work}/inbox")
        decode_detail_stream(
            spark, f"{work}/inbox", lambda: study.header, study.status_book, study.reason_book,
            f"{work}/out", f"{work}/ckpt", SPEC, files_per_batch=2,
        ).awaitTermination()
    expected = forms.decoded_form(study.header, study.detail, study.status_book, study.reason_book, SPEC).where(
        F.col(SPEC.detail_key).isNotNull()
    )
    assert rows(decoded_batches(spark, f"{work}/out")) == rows(expected)


def test_medication_landing_exactly_once(spark, location, work):
    meds = spark.read.schema(schemas.MEDICATIONS).parquet(f"{location}/medications.parquet")
    pieces = deliver(spark, meds, "record_id", f"{work}/inbox", 3)
    for group in (pieces[:1], pieces[1:], []):
        push(spark, group, schemas.MEDICATIONS, f"{work}/inbox")
        land_medication_stream(spark, f"{work}/inbox", f"{work}/landed", f"{work}/ckpt").awaitTermination()
    landed = spark.read.schema(schemas.MEDICATIONS).parquet(f"{work}/landed")
    assert rows(landed) == rows(meds)


def test_current_forms_upsert_is_idempotent(spark, location, work):
    header = spark.read.schema(schemas.FORM_HEADER).parquet(f"{location}/form_header.parquet")
    table = CatalogTable(f"{work}/current", (SPEC.header_key,), schemas.FORM_HEADER, 4)
    old, new = header.randomSplit([0.5, 0.5], seed=5)
    for part in (new, old, new):
        upsert_latest(spark, table, part, SPEC)
    assert rows(table.table(spark)) == rows(latest_versions(header, SPEC))


def test_decoded_form_upsert_replaces_edited_forms(spark, location, work):
    study = catalog.open_study(spark, location)
    schema = forms.decoded_schema(schemas.FORM_HEADER, schemas.FORM_DETAIL, SPEC)
    table = CatalogTable(f"{work}/decoded", (SPEC.header_key,), schema, 4)
    ranked = study.header.withColumn("_late", F.col("modified") > F.lit("2019-01-01").cast("timestamp_ntz"))
    early = ranked.where(~F.col("_late")).drop("_late")
    late = ranked.where(F.col("_late")).drop("_late")
    for part in (early, late, late, early):
        upsert_decoded_forms(spark, table, part, study.detail, study.status_book, study.reason_book, SPEC)
    expected = forms.decoded_form(
        latest_versions(study.header, SPEC), study.detail, study.status_book, study.reason_book, SPEC
    )
    assert rows(table.table(spark)) == rows(expected)


def test_decoded_form_upsert_writes_only_newer_forms(spark, location, work):
    study = catalog.open_study(spark, location)
    schema = forms.decoded_schema(schemas.FORM_HEADER, schemas.FORM_DETAIL, SPEC)
    table = CatalogTable(f"{work}/decoded", (SPEC.header_key,), schema, 4)
    current = latest_versions(study.header, SPEC)
    upsert_decoded_forms(spark, table, current, study.detail, study.status_book, study.reason_book, SPEC)
    before, written = rows(table.table(spark)), os.listdir(table.path)
    upsert_decoded_forms(spark, table, current, study.detail, study.status_book, study.reason_book, SPEC)
    assert os.listdir(table.path) == written
    edited = current.orderBy(SPEC.header_key).limit(1).withColumn("modified", F.lit("2030-01-01").cast("timestamp_ntz"))
    upsert_decoded_forms(spark, table, edited, study.detail, study.status_book, study.reason_book, SPEC)
    (newest,) = set(os.listdir(table.path)) - set(written)
    assert len([name for name in os.listdir(f"{table.path}/{newest}") if name.startswith("_kb=")]) == 1
    assert sum(rows(table.table(spark)).values()) == sum(before.values())


def test_summary_stream_rows_wait_for_late_headers(spark, location, work):
    study = catalog.open_study(spark, location)
    buckets = treatment_buckets(SPEC, study.labels)
    tables = summary_tables(f"{work}/tables", buckets, SPEC, num_buckets=4)
    pieces = deliver(spark, study.detail, "entered_at", f"{work}/inbox", 2)
    # all versions of one form land together; forms land in two groups
    half = F.pmod(F.xxhash64(SPEC.header_key), F.lit(2)) == 0
    early, late = study.header.where(half), study.header.where(~half)
    early.write.parquet(f"{work}/headers/part=1")

    def headers():
        return spark.read.schema(schemas.FORM_HEADER).parquet(f"{work}/headers")

    for step, group in enumerate((pieces, [])):
        if step == 1:
            late.write.parquet(f"{work}/headers/part=2")
            # a batch must arrive for waiting rows to be retried
            push(spark, pieces[:1], schemas.FORM_DETAIL, f"{work}/inbox")
        push(spark, group, schemas.FORM_DETAIL, f"{work}/inbox")
        summarize_detail_stream(
            spark, f"{work}/inbox", headers, buckets, study.status_book, study.reason_book,
            tables, f"{work}/ckpt", SPEC, files_per_batch=1,
        ).awaitTermination()
    assert rows(tables.summary.table(spark)) == rows(catalog.treatment_summary(spark, location))


def test_stop_before_waiting_rows_are_saved_loses_nothing(spark, location, work, monkeypatch):
    import rxforms.streaming.jobs as jobs

    study = catalog.open_study(spark, location)
    buckets = treatment_buckets(SPEC, study.labels)
    tables = summary_tables(f"{work}/tables", buckets, SPEC, num_buckets=4)
    half = F.pmod(F.xxhash64(SPEC.header_key), F.lit(2)) == 0
    early_header = study.header.where(half)

    # First batch: only half of the forms have landed, the other rows wait.
    update_summary(spark, tables, study.detail, early_header, buckets, study.status_book, study.reason_book, SPEC)
    assert tables.waiting.table(spark).count() > 0

    # Second batch stops after writing the summary, before saving the waiting rows.
    second = study.detail.limit(10)

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "_replace_waiting", stop)
    with pytest.raises(RuntimeError):
        update_summary(spark, tables, second, study.header, buckets, study.status_book, study.reason_book, SPEC)
    monkeypatch.undo()

    # The re-run of that batch finds the old waiting rows again; only rows of no form keep waiting.
    update_summary(spark, tables, second, study.header, buckets, study.status_book, study.reason_book, SPEC)
    orphans = orphan_detail_rows(study.header, study.detail, SPEC).where(F.col(SPEC.detail_key).isNotNull())
    assert set(rows(tables.waiting.table(spark))) == set(rows(orphans))
    assert rows(tables.summary.table(spark)) == rows(catalog.treatment_summary(spark, location))


def test_decode_stream_rows_wait_for_late_headers(spark, location, work):
    study = catalog.open_study(spark, location)
    pieces = deliver(spark, study.detail, "entered_at", f"{work}/inbox", 2)
    # all versions of one form land together; forms land in two groups
    half = F.pmod(F.xxhash64(SPEC.header_key), F.lit(2)) == 0
    study.header.where(half).write.parquet(f"{work}/headers/part=1")

    def headers():
        return spark.read.schema(schemas.FORM_HEADER).parquet(f"{work}/headers").drop("part")

    for step in range(2):
        if step == 1:
            study.header.where(~half).write.parquet(f"{work}/headers/part=2")
            # a batch must arrive for waiting rows to be retried: an empty one will do
            study.detail.limit(0).coalesce(1).write.mode("append").parquet(f"{work}/inbox")
        else:
            push(spark, pieces, schemas.FORM_DETAIL, f"{work}/inbox")
        decode_detail_stream(
            spark, f"{work}/inbox", headers, study.status_book, study.reason_book,
            f"{work}/out", f"{work}/ckpt", SPEC, files_per_batch=1, waiting_root=f"{work}/waiting",
        ).awaitTermination()
    expected = forms.decoded_form(study.header, study.detail, study.status_book, study.reason_book, SPEC).where(
        F.col(SPEC.detail_key).isNotNull()
    )
    assert rows(decoded_batches(spark, f"{work}/out")) == rows(expected)


def test_waiting_details_replay_writes_each_row_once(spark, location, work):
    from rxforms.streaming.jobs import _with_waiting_details

    study = catalog.open_study(spark, location)
    half = F.pmod(F.xxhash64(SPEC.header_key), F.lit(2)) == 0
    empty = study.detail.limit(0)
    # batch 0 sees half of the forms: its other rows wait
    _with_waiting_details(spark, f"{work}/w", study.detail, 0, study.header.where(half), SPEC).count()
    waiting = (
        spark.read.schema(schemas.FORM_DETAIL)
        .parquet(f"{work}/w/waiting")
        .select(*schemas.FORM_DETAIL.fieldNames())
    )
    assert waiting.count() > 0
    # batch 1 sees all forms and returns the waiting rows that now have one; a re-run returns the same
    late = _with_waiting_details(spark, f"{work}/w", empty, 1, study.header, SPEC)
    replay = _with_waiting_details(spark, f"{work}/w", empty, 1, study.header, SPEC)
    assert rows(late) == rows(replay)
    orphans = orphan_detail_rows(study.header, waiting, SPEC)
    assert rows(late.unionByName(orphans)) == rows(waiting)
    # batch 2 returns none of them again
    assert _with_waiting_details(spark, f"{work}/w", empty, 2, study.header, SPEC).count() == 0


def test_buckets_are_written_without_sorting_them(spark, work, monkeypatch):
    table = CatalogTable(f"{work}/kept", ("Q001X0",), schemas.FORM_HEADER, bucket_expr="Q001X0")
    when = dt.datetime(2020, 1, 1)
    row = lambda key, day: (key, None, 1000, None, when, when, when + dt.timedelta(days=day), "clerk", None)
    forms_of = lambda day, *keys: spark.createDataFrame([row(k, day) for k in keys], schemas.FORM_HEADER).coalesce(1)
    spark.sql(f"CREATE TABLE by_bucket (n INT) USING parquet PARTITIONED BY (b INT) LOCATION '{work}/by_bucket'")
    setting, write, plans = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    before = spark.conf.get(setting)

    def parquet(writer, path, *others, **more):
        plans.append(spark.sql("EXPLAIN INSERT INTO by_bucket SELECT 1, CAST(id AS INT) FROM range(9)").first()[0])
        write(writer, path, *others, **more)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    upsert_latest(spark, table, forms_of(0, *range(upserts.OPEN_FILES + 9)))  # more buckets than a task has files open
    upsert_latest(spark, table, forms_of(1, 0, 1))
    spark.sql("DROP TABLE by_bucket")
    assert len(plans) == 2 and all("WriteFiles" in p and "Sort" not in p for p in plans)
    assert spark.conf.get(setting) == before
    assert rows(table.table(spark)) == Counter(row(k, int(k < 2)) for k in range(upserts.OPEN_FILES + 9))


@pytest.mark.parametrize("switched", [0, 1])
def test_a_stop_while_partitions_are_switched_leaves_complete_rows(spark, work, monkeypatch, switched):
    table = CatalogTable(f"{work}/kept", ("Q001X0",), schemas.FORM_HEADER, bucket_expr="Q001X0")
    when = dt.datetime(2020, 1, 1)
    row = lambda key, later: (key, "P1", 1000, 1, when, when, when + dt.timedelta(days=later), "clerk", None)
    days = lambda: {r["Q001X0"]: r["modified"].day for r in table.table(spark).collect()}
    upsert_latest(spark, table, spark.createDataFrame([row(1, 0), row(2, 0)], schemas.FORM_HEADER))
    newer = spark.createDataFrame([row(1, 1), row(2, 1), row(3, 1)], schemas.FORM_HEADER)
    point_to = CatalogTable._point_to

    def stopped(table, spark, folder, buckets, whole):
        point_to(table, spark, folder, buckets[:switched], whole)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(CatalogTable, "_point_to", stopped)
        with pytest.raises(RuntimeError):
            upsert_latest(spark, table, newer)
    assert days() == {1: 1 + switched, 2: 1}
    upsert_latest(spark, table, newer)
    assert days() == {1: 2, 2: 2, 3: 2}
    spark.sql(f"DROP TABLE {table.name}")
    with pytest.raises(RuntimeError, match="catalog"):
        table.table(spark)


@pytest.mark.parametrize("stored_as", ["file", "folder"])
def test_stream_of_a_stored_table(spark, scratch, stored_as):
    table = os.path.join(data_root(), "sf0.001", "medications.parquet")
    if stored_as == "folder":
        parts = os.path.join(scratch, "in_parts", "medications.parquet")
        spark.read.parquet(table).repartition(3).write.parquet(parts)
        table = parts
    target, checkpoint = (os.path.join(scratch, f"{name}_{stored_as}") for name in ("landed_table", "landed_checkpoint"))
    land_medication_stream(spark, table_files(table), target, checkpoint).awaitTermination()
    assert Counter(spark_rows(spark.read.parquet(target))) == Counter(spark_rows(spark.read.parquet(table)))
