"""The hand-worked golden case: join, decoding and the treatment summary."""

import pytest

from rxforms.functions.predicates import resolve_labels, treatment_buckets
from rxforms.operators.skew import SkewPolicy
from rxforms.plans import forms, summary
from rxforms.sources.codebooks import codebook
from rxforms.spec import FormSpec
from tests.fixtures import GOLDEN_SUMMARY, REASON_LABELS, STATUS_LABELS, day, golden_tables

SPEC = FormSpec()


@pytest.fixture(scope="module")
def golden(spark):
    header, detail = golden_tables(spark)
    status = codebook(spark, STATUS_LABELS, "status")
    reason = codebook(spark, REASON_LABELS, "reason")
    return header, detail, status, reason, resolve_labels(status, reason, SPEC)


def as_map(df):
    return {(r[0], r[1]): tuple(r[2:]) for r in df.collect()}


@pytest.mark.parametrize("rows_per_task", [2_000_000, 1])
def test_decoded_form_counts(golden, rows_per_task):
    header, detail, status, reason, _ = golden
    decoded = forms.decoded_form(header, detail, status, reason, SPEC, SkewPolicy(rows_per_task=rows_per_task))
    rows = decoded.collect()
    assert len(rows) == 22
    assert sum(r["status"] is None for r in rows) == 3
    assert sum(r["reason"] is None for r in rows) == 4
    # the label of code 11 keeps its trailing space
    assert "Reason 11 " in {r["reason"] for r in rows}
    # childless C and the null-key F appear once each with null detail columns
    padded = [r for r in rows if r["QID1X0"] is None]
    assert sorted(r["PID"] for r in padded) == ["C", "F"]


def test_summary(golden):
    header, detail, status, reason, labels = golden
    got = as_map(summary.treatment_summary(header, detail, status, reason, labels, SPEC))
    assert got == {k: tuple(v) for k, v in GOLDEN_SUMMARY.items()}


def test_summary_as_written_adds_gate_zero_row(golden):
    header, detail, status, reason, labels = golden
    got = as_map(summary.treatment_summary_as_written(header, detail, status, reason, labels, SPEC))
    expected = {k: tuple(v) for k, v in GOLDEN_SUMMARY.items()}
    expected[("B", day("2004-01-05"))] = (None, None, None, ["RX1"], None)
    assert got == expected


def test_align_equals_one_pass(golden):
    header, detail, status, reason, labels = golden
    one_pass = as_map(summary.treatment_summary(header, detail, status, reason, labels, SPEC))
    aligned = as_map(summary.align_buckets(header, detail, status, reason, labels, SPEC))
    assert one_pass == aligned


def test_repeated_rows_change_nothing(golden):
    header, detail, status, reason, labels = golden
    doubled_header = header.unionByName(header)
    doubled_detail = detail.unionByName(detail)
    once = as_map(summary.treatment_summary(header, detail, status, reason, labels, SPEC))
    twice = as_map(summary.treatment_summary(doubled_header, doubled_detail, status, reason, labels, SPEC))
    assert once == twice


def test_filters_split_every_gated_stop(golden):
    header, detail, status, reason, labels = golden
    buckets = {b.name: b for b in treatment_buckets(SPEC, labels)}
    disc = forms.changes_in(header, detail, status, reason, buckets["rx_discontinued"], SPEC).count()
    done = forms.changes_in(header, detail, status, reason, buckets["rx_off"], SPEC).count()
    decoded = forms.decoded_form(header, detail, status, reason, SPEC)
    stops = decoded.where("Q002X0 = 1 AND status = 'Stopped'").count()
    assert (disc, done, stops) == (3, 1, 4)


def test_summary_from_decoded_form(golden):
    header, detail, status, reason, labels = golden
    decoded = forms.decoded_form(header, detail, status, reason, SPEC)
    for buckets in (treatment_buckets(SPEC, labels), summary.as_written_buckets(SPEC, labels)):
        from_decoded = as_map(summary.summary_from_decoded(decoded, buckets, SPEC))
        direct = as_map(summary.drug_lists(header, detail, buckets, SPEC, status, reason))
        assert from_decoded == direct
