"""Invariants of the summary and the decoded form on real extracts."""

import os

import pytest
from pyspark.sql import functions as F

from rxforms.plans import catalog, forms, summary
from rxforms.spec import FormSpec
from tests.conftest import data_root

SPEC = FormSpec()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def study(request, spark):
    return catalog.open_study(spark, os.path.join(data_root(), request.param))


def test_summary_keys_unique_and_lists_distinct(study):
    s = summary.treatment_summary(study.header, study.detail, study.status_book, study.reason_book, study.labels)
    keys = s.groupBy("PID", "rx_modification_date").count()
    assert keys.where("count > 1").count() == 0
    assert s.where(F.col("PID").isNull() | F.col("rx_modification_date").isNull()).count() == 0
    for name in summary.BUCKET_NAMES:
        col = F.col(name)
        assert s.where(col.isNotNull() & (F.size(F.array_distinct(col)) != F.size(col))).count() == 0
        assert s.where(col.isNotNull() & (F.size(col) == 0)).count() == 0
    all_null = F.lit(True)
    for name in summary.BUCKET_NAMES:
        all_null = all_null & F.col(name).isNull()
    assert s.where(all_null).count() == 0


def test_repartitioned_input_changes_nothing(study):
    def run(header, detail):
        s = summary.treatment_summary(header, detail, study.status_book, study.reason_book, study.labels)
        return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in s.collect())

    assert run(study.header, study.detail) == run(study.header.repartition(13), study.detail.repartition(5, "rx_code"))


def test_decoding_keeps_row_count(study):
    decoded = forms.decode_detail(study.detail, study.status_book, study.reason_book, SPEC)
    assert decoded.count() == study.detail.count()
