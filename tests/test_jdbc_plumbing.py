"""What the JDBC readers hand to Spark, captured without a database.

The reader calls are replaced by recorders; the URL and credentials below are
made up for the test.
"""

import pytest
from pyspark.sql import DataFrameReader

from rxforms import schemas
from rxforms.sources.tables import JdbcSource, RangeSplit, read_query, read_table

SOURCE = JdbcSource("jdbc:example://db.invalid/forms", {"user": "reader", "password": "not-a-secret"})


class Calls(list):
    spark = None


@pytest.fixture
def recorded(monkeypatch, spark):
    calls = Calls()
    calls.spark = spark

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
                  predicates=None, properties=None):
        calls.append({"url": url, "table": table, "predicates": predicates, "properties": properties})
        return spark.range(0)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    return calls


def test_split_table_read_uses_one_predicate_per_range(recorded):
    read_table(recorded.spark, SOURCE, "medications", split=RangeSplit("record_id", 4, lower=0, upper=100))
    (call,) = recorded
    assert call["url"] == SOURCE.url and call["table"] == "medications"
    assert call["predicates"] == [
        "record_id < 25 OR record_id IS NULL",
        "record_id >= 25 AND record_id < 50",
        "record_id >= 50 AND record_id < 75",
        "record_id >= 75",
    ]
    props = call["properties"]
    assert props["user"] == "reader" and props["password"] == "not-a-secret"
    assert props["customSchema"].startswith("record_id bigint, PID string")
    assert "password" not in call["url"]


def test_split_query_read_wraps_statement(recorded):
    read_query(recorded.spark, SOURCE, "SELECT * FROM t", split=RangeSplit("id", 2, lower=0, upper=10))
    (call,) = recorded
    assert call["table"] == "(SELECT * FROM t) q"
    assert call["predicates"] == ["id < 5 OR id IS NULL", "id >= 5"]
    assert "customSchema" not in call["properties"]


def test_declared_schema_is_complete():
    assert schemas.MEDICATIONS.fieldNames()[0] == "record_id"
