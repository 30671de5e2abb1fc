"""Random small form tables: the summary equals a direct computation of its definition."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rxforms import schemas
from rxforms.functions.predicates import resolve_labels, treatment_buckets
from rxforms.operators.aggregates import named_bucket
from rxforms.operators.skew import SkewPolicy
from rxforms.plans import forms, summary
from rxforms.sources.codebooks import codebook
from rxforms.spec import FormSpec
from tests.fixtures import REASON_LABELS, STATUS_LABELS

SPEC = FormSpec()
STAMP = dt.datetime(2020, 1, 1)
DAYS = [dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(1900, 1, 1)]

keys = st.one_of(st.none(), st.integers(1, 4))
headers = st.lists(
    st.tuples(keys, st.sampled_from(["A", "B", "b ", None]), st.sampled_from([0, 1, 2, None])),
    max_size=8,
)
details = st.lists(
    st.tuples(
        keys,
        st.integers(1, 4),
        st.sampled_from(["RX1", "RX2", "rx1", None]),
        st.sampled_from(["1", "2", "3", "4", "5", "6", "7", " 5", "", None]),
        st.sampled_from(["12", "14", " 12", "32", None]),
        st.sampled_from(DAYS + [None]),
    ),
    max_size=14,
)


def expected_summary(header_rows, detail_rows):
    status, reason = STATUS_LABELS, REASON_LABELS
    first = defaultdict(dict)
    for key, pid, gate in header_rows:
        for dkey, line, drug, s_code, r_code, day in detail_rows:
            if key is None or dkey != key or pid is None or day is None or gate != 1:
                continue
            s, r = status.get(s_code), reason.get(r_code)
            kinds = []
            if s == status["1"]:
                kinds.append("rx_on")
            if s == status["3"]:
                kinds.append("rx_held")
            if s == status["5"] and r != reason["12"]:
                kinds.append("rx_discontinued")
            if s is not None and "Resumed" in s:
                kinds.append("rx_resumed")
            if s == status["5"] and r == reason["12"]:
                kinds.append("rx_off")
            for kind in kinds:
                slot = first[(pid, day)].setdefault(kind, {})
                slot[drug] = min(line, slot.get(drug, line))
    out = {}
    for k, by_kind in first.items():
        lists = []
        for kind in summary.BUCKET_NAMES:
            drugs = by_kind.get(kind)
            if not drugs:
                lists.append(None)
                continue
            order = sorted(drugs.items(), key=lambda kv: (kv[1], kv[0] is not None, kv[0] or ""))
            lists.append([d for d, _ in order])
        out[k] = tuple(lists)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(header_rows=headers, detail_rows=details, salted=st.booleans())
def test_summary_matches_definition(spark, header_rows, detail_rows, salted):
    header = spark.createDataFrame(
        [(k, p, 1000, g, STAMP, STAMP, STAMP, "c", None) for k, p, g in header_rows], schemas.FORM_HEADER
    )
    detail = spark.createDataFrame(
        [(k, l, d, s, r, day, None, STAMP, None) for k, l, d, s, r, day in detail_rows], schemas.FORM_DETAIL
    )
    status = codebook(spark, STATUS_LABELS, "status")
    reason = codebook(spark, REASON_LABELS, "reason")
    labels = resolve_labels(status, reason, SPEC)
    got = summary.treatment_summary(header, detail, status, reason, labels, SPEC)
    got_map = {(r[0], r[1]): tuple(r[2:]) for r in got.collect()}
    assert got_map == expected_summary(header_rows, detail_rows)

    # The same lists come from the decoded form directly.
    from_decoded = summary.summary_from_decoded(
        forms.decoded_form(header, detail, status, reason, SPEC), treatment_buckets(SPEC, labels), SPEC
    )
    assert {(r[0], r[1]): tuple(r[2:]) for r in from_decoded.collect()} == got_map

    # The decoded form keeps one row per matching pair plus one per childless header.
    policy = SkewPolicy(rows_per_task=1 if salted else 2_000_000)
    decoded = forms.decoded_form(header, detail, status, reason, SPEC, policy)
    pairs = sum(1 for h in header_rows for d in detail_rows if h[0] is not None and h[0] == d[0])
    childless = sum(1 for h in header_rows if not any(h[0] is not None and h[0] == d[0] for d in detail_rows))
    assert decoded.count() == pairs + childless

    # The generic one-bucket operator over the decoded form agrees with the summary's column.
    held = named_bucket(
        forms.decoded_form(header, detail, status, reason, SPEC),
        "rx_held",
        (F.col(SPEC.gate) == 1) & (F.col(SPEC.status) == STATUS_LABELS["3"]),
        [SPEC.participant, SPEC.change_date],
        SPEC.drug,
        SPEC.order,
    )
    held_map = {(r[0], r[1]): r[2] for r in held.collect()}
    assert held_map == {k: v[1] for k, v in got_map.items() if v[1] is not None}
