"""The decoded form and the row-level selections made from it.

The decoded form is each form header joined to its drug-change rows (headers
without rows kept once, orphan rows dropped, copies multiplying) with the
dose-status and reason codes decoded into labels. The selections below return
one row per decoded row that passes a bucket test, so repeats are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxforms.functions.predicates import Bucket, BucketLabels, bucket_condition, gate_open, label_contains
from rxforms.operators.decode import decode_detail
from rxforms.operators.joins import join_details, matched_details
from rxforms.operators.skew import DEFAULT_POLICY, SkewPolicy, hot_keys
from rxforms.sources.codebooks import Codebook
from rxforms.spec import FormSpec


def decoded_form(
    header: DataFrame,
    detail: DataFrame,
    status_book: Codebook,
    reason_book: Codebook,
    spec: FormSpec = FormSpec(),
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Header columns, detail columns, then ``code_x, status, code_y, reason``.

    Decoding happens on the detail rows before the join (two broadcast lookups in
    the scan stage); the join itself is skew-aware (see ``join_details``).
    """
    hot = hot_keys(detail, spec.detail_key, policy)
    return join_details(header, decode_detail(detail, status_book, reason_book, spec), spec, policy, hot)


def changes_in(
    header: DataFrame,
    detail: DataFrame,
    status_book: Codebook,
    reason_book: Codebook,
    bucket: Bucket,
    spec: FormSpec = FormSpec(),
    policy: SkewPolicy = DEFAULT_POLICY,
    require_keys: bool = False,
) -> DataFrame:
    """Decoded rows (header and detail columns) that fall in ``bucket``.

    Both halves of the bucket's terms are applied to their own side before the
    join, so only candidate forms and candidate rows are shuffled. With
    ``require_keys`` rows also need a participant and a change date.
    """
    # Filters drop null conditions like false ones, and plain comparisons reach the scan.
    forms = header.where(reduce(Column.__or__, [f for f, _ in bucket.terms]))
    rows = decode_detail(detail, status_book, reason_book, spec).where(
        reduce(Column.__or__, [r for _, r in bucket.terms])
    )
    if require_keys:
        forms = forms.where(F.col(spec.participant).isNotNull())
        rows = rows.where(F.col(spec.change_date).isNotNull())
    joined = matched_details(forms, rows, spec, policy)
    if len(bucket.terms) > 1:
        joined = joined.where(bucket_condition(bucket))
    return joined


def change_columns(spec: FormSpec = FormSpec()) -> list[str]:
    return [spec.participant, spec.visit, spec.drug, spec.change_date]


def project_changes(decoded: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep participant, visit, drug and change date of every decoded row, repeats included."""
    return decoded.select(*(columns or change_columns()))


def unbucketed_bucket(spec: FormSpec, labels: BucketLabels) -> Bucket:
    """Rows on counted forms that meet none of the summary's bucket tests."""
    known = [l for l in (labels.started, labels.held, labels.stopped) if l is not None]
    status = F.col(spec.status)
    in_some = label_contains(status, labels.resumed_text)
    if known:
        in_some = status.isin(known) | in_some
    return Bucket("unbucketed", ((gate_open(spec), ~F.coalesce(in_some, F.lit(False))),))


def unbucketed_changes(
    header: DataFrame,
    detail: DataFrame,
    status_book: Codebook,
    reason_book: Codebook,
    labels: BucketLabels,
    spec: FormSpec = FormSpec(),
    policy: SkewPolicy = DEFAULT_POLICY,
) -> DataFrame:
    rows = changes_in(
        header, detail, status_book, reason_book, unbucketed_bucket(spec, labels), spec, policy, require_keys=True
    )
    return rows.select(*change_columns(spec), spec.status_code, spec.status)


# Equivalent SQL (DuckDB dialect) over tables registered under their own names.
# Tests compare the jobs above with these statements.

# Each header with its detail rows and both labels.
DECODED_FORM_SQL = """
SELECT h.*, d.*, s.code AS code_x, s.status, r.code AS code_y, r.reason
FROM form_header h
LEFT JOIN form_detail d ON d.QID1X0 = h.Q001X0
LEFT JOIN dose_status_book s ON s.code = d.Q001A2
LEFT JOIN reason_book r ON r.code = d.rx_modification_reason
"""

# Each header with its detail rows, no decoding.
JOIN_DETAILS_SQL = """
SELECT h.*, d.*
FROM form_header h
LEFT JOIN form_detail d ON d.QID1X0 = h.Q001X0
"""

# Detail rows with their dose-status label.
DECODE_STATUS_SQL = """
SELECT d.*, s.code AS code_x, s.status
FROM form_detail d
LEFT JOIN dose_status_book s ON s.code = d.Q001A2
"""

# Detail rows with their reason label.
DECODE_REASON_SQL = """
SELECT d.*, r.code AS code_y, r.reason
FROM form_detail d
LEFT JOIN reason_book r ON r.code = d.rx_modification_reason
"""

# Participant, visit, drug and date of every decoded row.
PROJECT_CHANGES_SQL = f"""
SELECT PID, VisitID, rx_code, rx_modification_date FROM ({DECODED_FORM_SQL}) f
"""


def _changes_sql(condition: str) -> str:
    return f"""
SELECT PID, VisitID, rx_code, rx_modification_date FROM ({DECODED_FORM_SQL}) f
WHERE Q002X0 = 1 AND {condition}
"""


_STARTED = "(SELECT status FROM dose_status_book WHERE code = '1')"
_HELD = "(SELECT status FROM dose_status_book WHERE code = '3')"
_STOPPED = "(SELECT status FROM dose_status_book WHERE code = '5')"
_COMPLETED = "(SELECT reason FROM reason_book WHERE code = '12')"

# First doses on counted forms.
STARTED_CHANGES_SQL = _changes_sql(f"status = {_STARTED}")
# Holds on counted forms.
HELD_CHANGES_SQL = _changes_sql(f"status = {_HELD}")
# Resumptions on counted forms.
RESUMED_CHANGES_SQL = _changes_sql("strpos(status, 'Resumed') > 0")
# Stops on counted forms for any reason but completed follow-up.
DISCONTINUED_CHANGES_SQL = _changes_sql(f"status = {_STOPPED} AND reason IS DISTINCT FROM {_COMPLETED}")
# Stops on counted forms because follow-up was completed.
COMPLETED_CHANGES_SQL = _changes_sql(f"status = {_STOPPED} AND reason = {_COMPLETED}")

# Changes on counted forms that reach no summary bucket.
UNBUCKETED_CHANGES_SQL = f"""
SELECT PID, VisitID, rx_code, rx_modification_date, Q001A2, status FROM ({DECODED_FORM_SQL}) f
WHERE Q002X0 = 1 AND PID IS NOT NULL AND rx_modification_date IS NOT NULL
  AND NOT coalesce(status IN ({_STARTED}, {_HELD}, {_STOPPED}) OR strpos(status, 'Resumed') > 0, false)
"""


def decoded_schema(header_schema, detail_schema, spec: FormSpec = FormSpec()):
    """Schema of the decoded form for the given header and detail schemas."""
    text = T.StringType()
    extra = [spec.status_code_as, spec.status, spec.reason_code_as, spec.reason]
    return T.StructType(
        [*header_schema.fields, *detail_schema.fields, *[T.StructField(n, text) for n in extra]]
    )
