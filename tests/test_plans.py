"""Plan shape: pruned and filtered scans, no Python, one shuffle for the final lists."""

import os

import pytest

from rxforms.plans import catalog
from tests.conftest import data_root


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def location():
    return os.path.join(data_root(), "sf0.01")


def test_summary_plan(spark, location):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(catalog.treatment_summary(spark, location))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "FullOuter" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortAggregate" not in plan
    # the comment columns are never read
    assert "rx_comment" not in plan and "form_comment" not in plan
    assert "IsNotNull(rx_modification_date)" in plan
    shuffles = plan.count("Exchange hashpartitioning")
    # detail reduction, header reduction, join (two sides), final lists
    assert shuffles <= 5


def test_filter_pushes_gate_to_header_scan(spark, location):
    plan = physical(catalog.started_changes(spark, location))
    assert "EqualTo(Q002X0,1)" in plan


def test_events_report_prunes_columns(spark, location):
    plan = physical(catalog.drug_bucket_participants(spark, location))
    assert "rx_dose" not in plan and "entered_at" not in plan


def test_interruption_rates_shuffle_the_days_once(spark, location):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(catalog.interruption_rates(spark, location))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    days = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert sum("ReusedExchange" in line for line in days) == len(days) - 1 == 1
    # once for the days, once for the reasons
    assert plan.count("Scan parquet [QID1X0") == 2


def test_dispensing_gaps_window_months_not_histories(spark, location):
    from rxforms.plans.dispensing import dispensing_gaps
    from rxforms.sources.tables import FileSource, read_table

    plan = physical(dispensing_gaps(read_table(spark, FileSource(location), "medications")))
    assert "Python" not in plan and "Pandas" not in plan
    assert "_month" in plan.split("Window [lead(dispensed_at")[1].split("\n")[0]
