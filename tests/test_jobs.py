"""The batch jobs write the tables they promise, and the summary job replaces its output."""

import os
from collections import Counter

from rxforms.plans import catalog
from rxforms.plans.jobs import build_decoded_form, build_treatment_summary
from tests.conftest import data_root


def rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_decoded_form_job(spark, scratch):
    source = os.path.join(data_root(), "odd")
    paths = build_decoded_form(spark, source, os.path.join(scratch, "job-decoded"))
    assert rows(spark.read.parquet(paths["decoded_form"])) == rows(catalog.decoded_form(spark, source))
    assert rows(spark.read.parquet(paths["orphan_detail_rows"])) == rows(catalog.orphan_rows(spark, source))
    assert rows(spark.read.parquet(paths["undecodable_detail_rows"])) == rows(catalog.undecodable_rows(spark, source))


def test_summary_job_replaces_previous(spark, scratch):
    target = os.path.join(scratch, "job-summary")
    small = os.path.join(data_root(), "sf0.001")
    build_treatment_summary(spark, os.path.join(data_root(), "odd"), target, num_buckets=8)
    table, folder = build_treatment_summary(spark, small, target, num_buckets=8)
    expected = catalog.treatment_summary(spark, small)
    assert rows(table.table(spark)) == rows(expected)
    assert rows(spark.read.parquet(folder).select(*expected.columns)) == rows(expected)


def test_command_line(spark, scratch, capsys):
    from rxforms.__main__ import main

    small = os.path.join(data_root(), "sf0.001")
    main(["treatment-summary", small, os.path.join(scratch, "cli-summary")])
    out = capsys.readouterr().out
    assert out.startswith("treatment_summary: ")
    path = out.split(": ", 1)[1].strip()
    assert spark.read.parquet(path).count() == catalog.treatment_summary(spark, small).count()


def test_decoded_form_job_never_replaces_output(spark, scratch):
    source = os.path.join(data_root(), "sf0.001")
    target = os.path.join(scratch, "job-decoded-once")
    build_decoded_form(spark, source, target)
    before = rows(spark.read.parquet(os.path.join(target, "decoded_form")))
    try:
        build_decoded_form(spark, os.path.join(data_root(), "odd"), target)
    except Exception as err:
        assert "already exists" in str(err) or "PATH_ALREADY_EXISTS" in str(err)
    else:
        raise AssertionError("existing output was replaced")
    assert rows(spark.read.parquet(os.path.join(target, "decoded_form"))) == before
