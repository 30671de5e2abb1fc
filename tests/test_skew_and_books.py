"""Salted joins equal plain joins; code books reject broken input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rxforms.operators import skew
from rxforms.operators.skew import SkewPolicy, hot_keys, salted_join
from rxforms.sources.codebooks import CodebookError, codebook


@pytest.fixture(scope="module")
def sides(spark):
    # One key holds most rows; nulls and an unmatched key on both sides.
    big = spark.createDataFrame(
        [(1, i) for i in range(200)] + [(2, 1), (2, 2), (None, 3), (7, 4)],
        "k long, v int",
    )
    small = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b"), (None, "n"), (9, "z")], "sk long, w string")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_equals_plain(spark, sides, how):
    big, small = sides
    policy = SkewPolicy(rows_per_task=10)
    assert hot_keys(big, "k", policy) == [(1, 20)]
    salted = salted_join(big, small, "k", "sk", how, policy)
    plain = big.join(small, big["k"] == small["sk"], how)
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))


def test_every_hot_key_is_split_as_far_as_needed(spark):
    big = spark.range(60_000).selectExpr("id % 12000 as k").union(spark.range(50_000).selectExpr("0L as k"))
    hot = hot_keys(big, "k", SkewPolicy(rows_per_task=4))
    assert len(hot) == 12_000 and hot[0] == (0, 12_502)


def test_salted_plan_spreads_hot_key(spark, sides):
    big, small = sides
    joined = salted_join(big, small, "k", "sk", "inner", SkewPolicy(rows_per_task=10))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "_bsalt" in plan and "_ssalt" in plan


@pytest.mark.parametrize("hot_rows", [0, 1000])
def test_a_task_gets_no_more_rows_when_tables_grow(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    big = spark.range(4000).selectExpr("id AS k", "id AS v").union(spark.range(hot_rows).selectExpr("7L AS k", "id AS v"))
    small = spark.range(4000).selectExpr("id AS sk", "id AS w")
    joined = salted_join(big, small, "k", "sk")
    assert joined.count() == 4000 + hot_rows
    assert max(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()) < 400


def test_book_rejects_null_code(spark):
    df = spark.createDataFrame([("1", "a"), (None, "b")], "code string, status string")
    with pytest.raises(CodebookError):
        codebook(spark, df, "status")


def test_book_rejects_repeated_code(spark):
    df = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "c")], "code string, status string")
    with pytest.raises(CodebookError):
        codebook(spark, df, "status")


def test_book_rejects_null_key_in_mapping(spark):
    with pytest.raises(CodebookError):
        codebook(spark, {None: "x"}, "status")


def test_book_keeps_labels_and_casts_integer_codes(spark):
    df = spark.createDataFrame([(1, "Begun "), (-3, "n/a")], "code int, reason string")
    book = codebook(spark, df, "reason", lookup=["1"])
    assert book.size == 2
    assert book.known == {"1": "Begun "}
    assert book.labels_for(["-3", "5"]) == {"-3": "n/a", "5": None}
    assert dict(book.frame.collect()) == {"1": "Begun ", "-3": "n/a"}


def test_book_rejects_fractional_codes(spark):
    df = spark.createDataFrame([(1.0, "x")], "code double, reason string")
    with pytest.raises(TypeError):
        codebook(spark, df, "reason")


def test_decoding_is_exact(spark):
    from rxforms.operators.decode import decode

    book = codebook(spark, {"5": "Stopped", "12": "Done"}, "status")
    rows = spark.createDataFrame([(" 5",), ("05",), ("",), ("5",), (None,)], "c string")
    out = {r["c"]: r["status"] for r in decode(rows, "c", book, code_as="code_x").collect()}
    assert out == {" 5": None, "05": None, "": None, "5": "Stopped", None: None}
    assert decode(rows, "c", book, code_as="code_x").where(F.col("code_x").isNotNull()).count() == 1


def test_books_validated_together(spark):
    from rxforms.sources.codebooks import validated_codebooks

    status = spark.createDataFrame([("1", "First"), ("5", "Stopped")], "code string, status string")
    reason = spark.createDataFrame([("12", "Done "), ("1", "Grade 1")], "code string, reason string")
    books = validated_codebooks(spark, {"status": (status, ["1", "5", "9"]), "reason": (reason, ["12"])})
    assert books["status"].known == {"1": "First", "5": "Stopped", "9": None}
    assert books["reason"].known == {"12": "Done "}
    assert books["reason"].size == 2
    repeated = reason.unionByName(reason)
    with pytest.raises(CodebookError):
        validated_codebooks(spark, {"status": (status, ["1"]), "reason": (repeated, ["12"])})


def test_hot_key_rows_spread_over_tasks(spark, sides):
    big, small = sides
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        salted = salted_join(big, small, "k", "sk", "inner", SkewPolicy(rows_per_task=10))
        per_task = salted.where("k = 1").groupBy(F.spark_partition_id()).count().collect()
        plain = big.join(small, big["k"] == small["sk"]).where("k = 1").groupBy(F.spark_partition_id()).count()
        assert len(per_task) > 1
        assert plain.count() == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
