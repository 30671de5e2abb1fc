"""The treatment summary: per participant and change date, which drugs changed how.

``drug_lists`` builds any set of buckets in one pass over the data:

1. Decode the drug-change rows and keep those that can fall in some bucket.
2. Reduce them to one row per (form, change date, drug) holding, for each row
   condition, the smallest line number that meets it. Copies and a form's many
   rows collapse here, inside each task, before anything is shuffled.
3. Reduce the headers to distinct (form, participant, form-condition flags), so
   copies and unchanged versions of a form collapse the same way.
4. Join the two on the form key; both sides are now small per key.
5. Per bucket, the first line number is the least over its terms of the row
   minimum whose form condition holds.
6. Shuffle once by (participant, date) and build each bucket's list: distinct
   drugs ordered by first line number, ties by drug with nulls first; an empty
   bucket is null, and a key with no bucket is not emitted.

This replaces the five filtered groupings and four outer joins that the same
result takes when each bucket is built on its own (see ``align_buckets``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxforms.functions.predicates import (
    Bucket,
    BucketLabels,
    as_written_buckets,
    bucket_condition,
    treatment_buckets,
)
from rxforms.operators.aggregates import order_value, ordered_values
from rxforms.operators.decode import decode_reason, decode_status
from rxforms.operators.joins import align
from rxforms.operators.quality import participant_key
from rxforms.operators.versions import latest_versions
from rxforms.sources.codebooks import Codebook
from rxforms.spec import FormSpec

BUCKET_NAMES = ("rx_on", "rx_held", "rx_discontinued", "rx_resumed", "rx_off")


def _any(conds: list[Column]) -> Column:
    return reduce(Column.__or__, conds) if conds else F.lit(False)


def first_lines(
    header: DataFrame,
    detail: DataFrame,
    buckets: list[Bucket],
    spec: FormSpec = FormSpec(),
    status_book: Codebook | None = None,
    reason_book: Codebook | None = None,
) -> DataFrame:
    """Steps 1-5: one row per (participant, date, drug) in some bucket, not yet unique.

    Each bucket column holds the first line number at which the drug meets the
    bucket on that date (as a long; see ``order_value``), or null. The same (participant,
    date, drug) can occur once per form; ``drug_lists_from`` merges them.
    """
    keys = [spec.participant, spec.change_date]
    row_conds: dict[str, tuple[int, Column]] = {}
    form_conds: dict[str, tuple[int, Column]] = {}

    def index(store: dict[str, tuple[int, Column]], cond: Column) -> int:
        text = str(cond)
        if text not in store:
            store[text] = (len(store), cond)
        return store[text][0]

    plan = [(b.name, [(index(form_conds, f), index(row_conds, r)) for f, r in b.terms]) for b in buckets]
    rconds = [c for _, c in sorted(row_conds.values(), key=lambda t: t[0])]
    fconds = [c for _, c in sorted(form_conds.values(), key=lambda t: t[0])]

    rows = detail
    if status_book is not None:
        rows = decode_status(rows, status_book, spec)
    if reason_book is not None:
        rows = decode_reason(rows, reason_book, spec)
    rows = rows.where(
        F.col(spec.detail_key).isNotNull() & F.col(spec.change_date).isNotNull() & _any(rconds)
    )
    per_form = rows.groupBy(spec.detail_key, spec.change_date, spec.drug).agg(
        *[
            F.min(F.when(c, order_value(spec.order))).alias(f"_r{i}")
            for i, c in enumerate(rconds)
        ]
    )
    forms = (
        header.where(F.col(spec.header_key).isNotNull() & F.col(spec.participant).isNotNull() & _any(fconds))
        .select(
            F.col(spec.header_key).alias("_form"),
            F.col(spec.participant),
            *[F.coalesce(c, F.lit(False)).alias(f"_f{j}") for j, c in enumerate(fconds)],
        )
        .distinct()
    )
    joined = per_form.join(forms, F.col(spec.detail_key) == F.col("_form"))

    def first_line(terms: list[tuple[int, int]]) -> Column:
        options = [F.when(F.col(f"_f{j}"), F.col(f"_r{i}")) for j, i in terms]
        return options[0] if len(options) == 1 else F.least(*options)

    names = [name for name, _ in plan]
    return joined.select(*keys, spec.drug, *[first_line(terms).alias(name) for name, terms in plan]).where(
        _any([F.col(n).isNotNull() for n in names])
    )


def drug_lists_from(
    lines: DataFrame, names: list[str], spec: FormSpec = FormSpec(), extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Step 6: merge first lines per (participant, date, drug) and build the ordered lists.

    One shuffle by (participant, date) serves both aggregations.
    """
    keys = [*extra_keys, spec.participant, spec.change_date]
    per_drug = (
        lines.repartition(spec.participant, spec.change_date)
        .groupBy(*keys, spec.drug)
        .agg(*[F.min(n).alias(n) for n in names])
    )
    return per_drug.groupBy(*keys).agg(
        *[
            ordered_values(
                F.collect_list(
                    F.when(
                        F.col(n).isNotNull(),
                        F.struct(F.col(n).alias("o"), F.col(spec.drug).alias("v")),
                    )
                )
            ).alias(n)
            for n in names
        ]
    )


def drug_lists(
    header: DataFrame,
    detail: DataFrame,
    buckets: list[Bucket],
    spec: FormSpec = FormSpec(),
    status_book: Codebook | None = None,
    reason_book: Codebook | None = None,
) -> DataFrame:
    """One row per (participant, change date) with one drug list per bucket.

    Books are needed when a bucket's row condition reads the decoded labels.
    """
    lines = first_lines(header, detail, buckets, spec, status_book, reason_book)
    return drug_lists_from(lines, [b.name for b in buckets], spec)


def summary_from_decoded(decoded: DataFrame, buckets: list[Bucket], spec: FormSpec = FormSpec()) -> DataFrame:
    """Drug lists from an already decoded form (header, detail and label columns in one frame).

    For callers that keep the decoded form as a table, such as the one
    ``upsert_decoded_forms`` maintains. Rows are reduced to one per
    (participant, date, drug) before the lists are built.
    """
    keys = [spec.participant, spec.change_date]
    conds = {b.name: bucket_condition(b) for b in buckets}
    rows = decoded.where(
        F.col(spec.participant).isNotNull() & F.col(spec.change_date).isNotNull() & _any(list(conds.values()))
    )
    lines = rows.groupBy(*keys, spec.drug).agg(
        *[F.min(F.when(c, order_value(spec.order))).alias(n) for n, c in conds.items()]
    )
    return drug_lists_from(lines, list(conds), spec)


def treatment_summary(
    header: DataFrame,
    detail: DataFrame,
    status_book: Codebook,
    reason_book: Codebook,
    labels: BucketLabels,
    spec: FormSpec = FormSpec(),
    buckets: list[Bucket] | None = None,
) -> DataFrame:
    """rx_on, rx_held, rx_discontinued, rx_resumed, rx_off per participant and change date."""
    buckets = buckets if buckets is not None else treatment_buckets(spec, labels)
    return drug_lists(header, detail, buckets, spec, status_book, reason_book)


def treatment_summary_as_written(
    header, detail, status_book, reason_book, labels: BucketLabels, spec: FormSpec = FormSpec()
) -> DataFrame:
    """The summary with the legacy resumed test (also admits gate-0 non-resumptions)."""
    return drug_lists(header, detail, as_written_buckets(spec, labels), spec, status_book, reason_book)


def treatment_summary_current(
    header, detail, status_book, reason_book, labels: BucketLabels, spec: FormSpec = FormSpec()
) -> DataFrame:
    """The summary over the latest saved version of each form only.

    Rows sharing a form key and ``modified`` are copies, so picking the latest
    version from the few columns the summary reads picks the same version as
    picking it from whole rows, without carrying free-text columns through the
    aggregation.
    """
    needed = header.select(spec.header_key, spec.modified, spec.participant, spec.gate)
    return treatment_summary(latest_versions(needed, spec), detail, status_book, reason_book, labels, spec)


def treatment_summary_by_participant_key(
    header, detail, status_book, reason_book, labels: BucketLabels, spec: FormSpec = FormSpec()
) -> DataFrame:
    """The summary keyed by ``pid_key``, the participant id with case, spaces and hyphens ignored.

    Spelling variants of one participant's id fall into one row per date.
    """
    normalized = header.withColumn(spec.participant, participant_key(spec.participant))
    result = treatment_summary(normalized, detail, status_book, reason_book, labels, spec)
    return result.withColumnRenamed(spec.participant, "pid_key")


def named_bucket(
    header, detail, status_book, reason_book, bucket: Bucket, spec: FormSpec = FormSpec()
) -> DataFrame:
    """One bucket on its own: one row per key that has it, with its drug list."""
    return drug_lists(header, detail, [bucket], spec, status_book, reason_book)


def drugs_per_date(header: DataFrame, detail: DataFrame, spec: FormSpec = FormSpec(), name: str = "rx_codes"):
    """Distinct drugs on any change row per participant and date, gate and status ignored."""
    anything = Bucket(name, ((F.lit(True), F.lit(True)),))
    return drug_lists(header, detail, [anything], spec)


def align_buckets(
    header, detail, status_book, reason_book, labels: BucketLabels, spec: FormSpec = FormSpec()
) -> DataFrame:
    """The summary assembled from five separately built buckets by full outer joins."""
    frames = [
        named_bucket(header, detail, status_book, reason_book, b, spec)
        for b in treatment_buckets(spec, labels)
    ]
    return align(frames, [spec.participant, spec.change_date])


def bucket_members(lines: DataFrame, names: list[str], spec: FormSpec = FormSpec()) -> DataFrame:
    """One row per (participant, date, bucket, drug) present in the summary, without positions.

    The same set as the elements of the summary's lists, taken straight from the
    first-line rows, so reports that only count or compare members skip
    building and unfolding the lists.
    """
    keys = [spec.participant, spec.change_date]
    per_drug = lines.groupBy(*keys, spec.drug).agg(*[F.min(n).alias(n) for n in names])
    tags = F.array(*[F.when(F.col(n).isNotNull(), F.lit(n)) for n in names])
    return (
        per_drug.select(*keys, F.explode(tags).alias("bucket"), spec.drug)
        .where(F.col("bucket").isNotNull())
    )


def treatment_change_events(
    summary: DataFrame, spec: FormSpec = FormSpec(), names: tuple[str, ...] = BUCKET_NAMES
) -> DataFrame:
    """One row per element of each non-null bucket: key, bucket name, 1-based position, drug."""
    keys = [spec.participant, spec.change_date]
    lists = F.array(*[F.struct(F.lit(n).alias("bucket"), F.col(n).alias("drugs")) for n in names])
    return (
        summary.select(*keys, F.explode(lists).alias("_b"))
        .select(*keys, F.col("_b.bucket").alias("bucket"), F.posexplode("_b.drugs").alias("_pos", spec.drug))
        .select(*keys, "bucket", (F.col("_pos") + 1).cast("int").alias("position"), spec.drug)
    )


# Equivalent SQL (DuckDB dialect): each bucket built on its own, then pivoted.

_LATEST_HEADER_SQL = """
SELECT * FROM form_header
QUALIFY row_number() OVER (PARTITION BY Q001X0 ORDER BY modified DESC) = 1
"""


def _decoded_sql(header: str) -> str:
    return f"""
SELECT h.*, d.*, s.code AS code_x, s.status, r.code AS code_y, r.reason
FROM {header} h
JOIN form_detail d ON d.QID1X0 = h.Q001X0
LEFT JOIN dose_status_book s ON s.code = d.Q001A2
LEFT JOIN reason_book r ON r.code = d.rx_modification_reason
"""


_LABELS = """
SELECT (SELECT status FROM dose_status_book WHERE code = '1') AS l_on,
       (SELECT status FROM dose_status_book WHERE code = '3') AS l_held,
       (SELECT status FROM dose_status_book WHERE code = '5') AS l_stop,
       (SELECT reason FROM reason_book WHERE code = '12') AS l_done
"""

_BUCKET_TESTS = {
    "rx_on": "Q002X0 = 1 AND status = l_on",
    "rx_held": "Q002X0 = 1 AND status = l_held",
    "rx_discontinued": "Q002X0 = 1 AND status = l_stop AND reason IS DISTINCT FROM l_done",
    "rx_resumed": "Q002X0 = 1 AND strpos(status, 'Resumed') > 0",
    "rx_off": "Q002X0 = 1 AND status = l_stop AND reason = l_done",
}


def _lists_sql(tests: dict[str, str], header: str = "form_header") -> str:
    parts = "\n  UNION ALL ".join(
        f"SELECT '{name}' AS bucket, PID, rx_modification_date, rx_code, line_no FROM f, lbl WHERE {test}"
        for name, test in tests.items()
    )
    columns = ",\n  ".join(f"first(drugs) FILTER (WHERE bucket = '{n}') AS {n}" for n in tests)
    return f"""
WITH f AS ({_decoded_sql(header)}),
lbl AS ({_LABELS}),
t AS (
  {parts}
),
firsts AS (
  SELECT bucket, PID, rx_modification_date, rx_code, min(line_no) AS first_line
  FROM t WHERE PID IS NOT NULL AND rx_modification_date IS NOT NULL
  GROUP BY bucket, PID, rx_modification_date, rx_code
),
lists AS (
  SELECT bucket, PID, rx_modification_date,
         list(rx_code ORDER BY first_line, rx_code NULLS FIRST) AS drugs
  FROM firsts GROUP BY bucket, PID, rx_modification_date
)
SELECT PID, rx_modification_date,
  {columns}
FROM lists GROUP BY PID, rx_modification_date
"""


# The five drug lists per participant and change date.
TREATMENT_SUMMARY_SQL = _lists_sql(_BUCKET_TESTS)

# The same with the legacy resumed test, which also admits gate-0 non-resumptions.
TREATMENT_SUMMARY_AS_WRITTEN_SQL = _lists_sql(
    {
        **_BUCKET_TESTS,
        "rx_resumed": "((Q002X0 = 1 AND strpos(status, 'Resumed') > 0)"
        " OR (Q002X0 = 0 AND NOT coalesce(strpos(status, 'Resumed') > 0, false)))",
    }
)

# The summary over the latest version of each form.
TREATMENT_SUMMARY_CURRENT_SQL = _lists_sql(_BUCKET_TESTS, header=f"({_LATEST_HEADER_SQL})")

# Held drugs per participant and date, as one bucket.
HELD_DRUGS_SQL = _lists_sql({"rx_held": _BUCKET_TESTS["rx_held"]})

# Distinct drugs on any change row per participant and date.
DRUGS_PER_DATE_SQL = _lists_sql({"rx_codes": "true"})

_UNPIVOT = " UNION ALL ".join(
    f"SELECT PID, rx_modification_date, '{n}' AS bucket, {n} AS drugs FROM s" for n in BUCKET_NAMES
)

# One row per element of each non-null bucket list.
TREATMENT_CHANGE_EVENTS_SQL = f"""
WITH s AS ({TREATMENT_SUMMARY_SQL}),
u AS ({_UNPIVOT})
SELECT PID, rx_modification_date, bucket, CAST(r.i AS INTEGER) AS position, drugs[r.i] AS rx_code
FROM u, range(1, len(u.drugs) + 1) AS r(i)
WHERE drugs IS NOT NULL
"""

# The summary keyed by the normalized participant id.
TREATMENT_SUMMARY_BY_PARTICIPANT_KEY_SQL = f"""
SELECT PID AS pid_key, * EXCLUDE (PID) FROM ({
    _lists_sql(_BUCKET_TESTS, header="(SELECT * REPLACE (upper(replace(trim(PID), '-', '')) AS PID) FROM form_header)")
}) s
"""
