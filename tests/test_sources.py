"""Range-split reads return every row exactly once; declared schemas are enforced."""

import os
from collections import Counter

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from rxforms import schemas
from rxforms.plans import catalog, extracts
from rxforms.sources.tables import FileSource, RangeSplit, range_predicates, read_query, read_table
from tests.conftest import data_root


@settings(max_examples=60, deadline=None)
@given(
    lower=st.integers(-1000, 1000),
    width=st.integers(0, 5000),
    parts=st.integers(1, 40),
    values=st.lists(st.one_of(st.none(), st.integers(-10_000, 10_000)), max_size=40),
)
def test_range_predicates_cover_each_value_once(lower, width, parts, values):
    preds = range_predicates("v", lower, lower + width, parts)
    assert 1 <= len(preds) <= parts
    con = duckdb.connect()
    con.sql("CREATE TABLE t (i INTEGER, v BIGINT)")
    for i, v in enumerate(values):
        con.execute("INSERT INTO t VALUES (?, ?)", [i, v])
    hits = Counter()
    for p in preds:
        for (i,) in con.sql(f"SELECT i FROM t WHERE {p}").fetchall():
            hits[i] += 1
    assert all(hits[i] == 1 for i in range(len(values)))


def test_split_read_equals_single_read(spark):
    source = FileSource(os.path.join(data_root(), "sf0.01"))
    single = read_table(spark, source, "medications")
    split = read_table(spark, source, "medications", split=RangeSplit("record_id", 7))
    assert split.schema == schemas.MEDICATIONS
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, single.collect()))


def test_medication_extract_lands_parquet(spark):
    landed = catalog.medication_extract(spark, os.path.join(data_root(), "odd"))
    raw = spark.read.parquet(os.path.join(data_root(), "odd", "medications.parquet"))
    assert landed.schema == schemas.MEDICATIONS
    assert Counter(map(tuple, landed.collect())) == Counter(map(tuple, raw.collect()))


def test_query_scan_runs_one_statement(spark):
    source = FileSource(os.path.join(data_root(), "sf0.001"))
    df = read_query(spark, source, "SELECT count(*) AS n FROM {form_header}", tables=("form_header",))
    assert df.first()["n"] == read_table(spark, source, "form_header").count()
    joined = extracts.form_join_query(spark, source)
    assert joined.columns[:2] == ["Q001X0", "PID"]
    assert not spark.catalog.tableExists("form_header")


def test_declared_schema_rejects_drift(spark, scratch):
    path = os.path.join(scratch, "drift")
    spark.createDataFrame([("x", 1)], "record_id string, quantity int").write.parquet(f"{path}/medications.parquet")
    df = read_table(spark, FileSource(path), "medications")
    try:
        df.collect()
    except Exception as err:
        assert "record_id" in str(err) or "Parquet" in str(err) or "column" in str(err).lower()
    else:
        raise AssertionError("a string record_id was read as bigint")
