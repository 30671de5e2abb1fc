"""Unit cases: colliding column names, code key types, label search."""

import pytest

from rxforms.functions.predicates import label_contains
from rxforms.operators.decode import decode
from rxforms.operators.joins import align, join_details
from rxforms.sources.codebooks import codebook
from rxforms.spec import FormSpec


def test_colliding_detail_columns_get_suffix(spark):
    header = spark.createDataFrame([(1, "A", "h")], "Q001X0 long, PID string, note string")
    detail = spark.createDataFrame([(1, "d", "x"), (2, "o", "y")], "QID1X0 long, NOTE string, rx_code string")
    out = join_details(header, detail, FormSpec())
    assert out.columns == ["Q001X0", "PID", "note", "QID1X0", "NOTE_detail", "rx_code"]
    assert [tuple(r) for r in out.collect()] == [(1, "A", "h", 1, "d", "x")]


def test_integer_code_column_decodes_as_text(spark):
    book = codebook(spark, {"-3": "n/a", "12": "done"}, "reason")
    rows = spark.createDataFrame([(-3,), (12,), (7,), (None,)], "c int")
    got = {r["c"]: r["reason"] for r in decode(rows, "c", book, code_as="code_y").collect()}
    assert got == {-3: "n/a", 12: "done", 7: None, None: None}


def test_fractional_code_column_is_rejected(spark):
    book = codebook(spark, {"1": "x"}, "status")
    rows = spark.createDataFrame([(1.0,)], "c double")
    with pytest.raises(TypeError):
        decode(rows, "c", book)


def test_label_contains_is_case_sensitive(spark):
    rows = spark.createDataFrame([("Resumed after hold",), ("Dose changed (not resumed)",), (None,)], "s string")
    got = [r[0] for r in rows.select(label_contains("s", "Resumed")).collect()]
    assert got == [True, False, None]
    regex = [r[0] for r in rows.select(label_contains("s", "^Resumed", regex=True)).collect()]
    assert regex == [True, False, None]


def test_align_keeps_every_key_once(spark):
    a = spark.createDataFrame([("P", 1, ["x"]), ("Q", 1, ["y"])], "PID string, d int, a array<string>")
    b = spark.createDataFrame([("P", 1, ["z"]), ("R", 2, None)], "PID string, d int, b array<string>")
    got = {(r[0], r[1]): (r[2], r[3]) for r in align([a, b], ["PID", "d"]).collect()}
    assert got == {("P", 1): (["x"], ["z"]), ("Q", 1): (["y"], None), ("R", 2): (None, None)}


def test_restrict_to_keys(spark):
    from rxforms.operators.joins import restrict_to_keys

    df = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k long, v string")
    keys = spark.createDataFrame([(2,), (2,), (None,)], "key long")
    assert [r["v"] for r in restrict_to_keys(df, "k", keys, "key").collect()] == ["b"]
