"""Monitoring reports built on the treatment summary and the drug-change rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforms.functions.predicates import BucketLabels, gate_open
from rxforms.operators.decode import decode_detail
from rxforms.plans.summary import BUCKET_NAMES, TREATMENT_CHANGE_EVENTS_SQL, TREATMENT_SUMMARY_SQL
from rxforms.sources.codebooks import Codebook
from rxforms.spec import FormSpec


def drug_bucket_participants(events: DataFrame, spec: FormSpec = FormSpec()) -> DataFrame:
    """Per drug and bucket: distinct participants and distinct participant-dates.

    A drug occurs at most once in one bucket list, so the events are already
    unique per (participant, date, bucket, drug) and the participant-dates are
    a plain count.
    """
    return events.groupBy(spec.drug, "bucket").agg(
        F.countDistinct(spec.participant).alias("n_participants"),
        F.count(F.lit(1)).alias("n_dates"),
    )


def approx_participants_per_drug(events: DataFrame, spec: FormSpec = FormSpec(), log_buckets: int = 14) -> DataFrame:
    """Per drug and bucket, an estimate of the distinct participants from a HyperLogLog sketch.

    Sketches merge across tasks, so a drug on a large share of rows costs no
    more than any other. Small groups are kept exactly inside the sketch; with
    2^14 buckets the standard error of large ones is below 1%.
    """
    sketch = F.hll_sketch_agg(spec.participant, F.lit(log_buckets))
    return events.groupBy(spec.drug, "bucket").agg(F.hll_sketch_estimate(sketch).cast("double").alias("participants_est"))


def monthly_change_counts(summary: DataFrame, spec: FormSpec = FormSpec(), names=BUCKET_NAMES) -> DataFrame:
    """Per calendar month and bucket: summary rows with the bucket, and drugs in them."""
    month = F.trunc(F.col(spec.change_date), "month").alias("month")
    lists = F.array(*[F.struct(F.lit(n).alias("bucket"), F.col(n).alias("drugs")) for n in names])
    return (
        summary.select(month, F.explode(lists).alias("_b"))
        .where(F.col("_b.drugs").isNotNull())
        .groupBy("month", F.col("_b.bucket").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.size("_b.drugs")).cast("long").alias("n_drugs"))
    )


def stop_reasons_by_drug(
    header: DataFrame,
    detail: DataFrame,
    status_book: Codebook,
    reason_book: Codebook,
    labels: BucketLabels,
    spec: FormSpec = FormSpec(),
) -> DataFrame:
    """Stops on counted forms per drug and decoded reason: distinct participant-dates and participants.

    Stop rows are reduced to distinct (form, date, drug, reason) and forms to
    distinct (form, participant) before they are joined, so copies and large
    forms collapse inside each task.
    """
    # A status book without a label for stops has a null one here, which equals nothing.
    stops = decode_detail(detail, status_book, reason_book, spec).where(
        (F.col(spec.status) == F.lit(labels.stopped)) & F.col(spec.change_date).isNotNull()
    )
    stops = stops.select(
        F.col(spec.detail_key).alias("_form"), spec.change_date, spec.drug, spec.reason
    ).distinct()
    forms = (
        header.where(gate_open(spec) & F.col(spec.participant).isNotNull())
        .select(F.col(spec.header_key).alias("_form"), spec.participant)
        .distinct()
    )
    pairs = stops.join(forms, "_form").select(spec.drug, spec.reason, spec.participant, spec.change_date).distinct()
    return pairs.groupBy(spec.drug, spec.reason).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.countDistinct(spec.participant).alias("n_participants"),
    )


def last_change_per_drug(events: DataFrame, spec: FormSpec = FormSpec()) -> DataFrame:
    """Per participant and (non-null) drug: the latest change date and the buckets on it."""
    keys = [spec.participant, spec.drug]
    per_date = (
        events.where(F.col(spec.drug).isNotNull())
        .repartition(*keys)
        .groupBy(*keys, spec.change_date)
        .agg(F.array_sort(F.collect_set("bucket")).alias("buckets"))
    )
    latest = per_date.groupBy(*keys).agg(F.max(F.struct(spec.change_date, "buckets")).alias("_l"))
    return latest.select(
        *keys, F.col(f"_l.{spec.change_date}").alias("last_date"), F.col("_l.buckets").alias("last_buckets")
    )


def entry_lag_quantiles(detail: DataFrame, spec: FormSpec = FormSpec(), accuracy: int = 10_000) -> DataFrame:
    """Per year of change: row count and approximate median and 90th percentile of entry lag in days.

    The percentile sketch has rank error about 1/``accuracy`` and merges across
    tasks.
    """
    lag = F.datediff(F.to_date(F.col(spec.entered_at)), F.col(spec.change_date))
    rows = detail.where(F.col(spec.change_date).isNotNull()).select(
        F.year(spec.change_date).alias("year"), lag.alias("lag")
    )
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.percentile_approx("lag", 0.5, accuracy).cast("int").alias("lag_p50"),
        F.percentile_approx("lag", 0.9, accuracy).cast("int").alias("lag_p90"),
    )


def monthly_dispensing(medications: DataFrame) -> DataFrame:
    """Pharmacy dispensing per calendar month and drug, for supply monitoring.

    One row per month of ``dispensed_at`` and drug code as stored (a missing
    code is its own group): dispensings, participants, units dispensed net of
    returns, units returned, and days of supply handed out. A plain grouped
    aggregation: partial sums per task, so a common drug costs no more than a
    rare one. Participants are counted exactly, as distinct ids.
    """
    month = F.trunc(F.col("dispensed_at").cast("date"), "month").alias("month")
    quantity = F.col("quantity")
    return medications.groupBy(month, F.col("rx_code")).agg(
        F.count(F.lit(1)).alias("n_dispensings"),
        F.countDistinct("PID").alias("n_participants"),
        F.sum(quantity).cast("long").alias("units_net"),
        F.sum(F.when(quantity < 0, -quantity)).cast("long").alias("units_returned"),
        F.sum("days_supply").cast("long").alias("days_supplied"),
    )


# Equivalent SQL (DuckDB dialect) for the exact reports.

# Participants and participant-dates per drug and bucket.
DRUG_BUCKET_PARTICIPANTS_SQL = f"""
WITH e AS ({TREATMENT_CHANGE_EVENTS_SQL}),
k AS (SELECT DISTINCT rx_code, bucket, PID, rx_modification_date FROM e)
SELECT rx_code, bucket, count(DISTINCT PID) AS n_participants, count(*) AS n_dates
FROM k GROUP BY rx_code, bucket
"""

# Summary rows and listed drugs per month and bucket.
MONTHLY_CHANGE_COUNTS_SQL = f"""
WITH s AS ({TREATMENT_SUMMARY_SQL}),
u AS ({" UNION ALL ".join(f"SELECT rx_modification_date, '{n}' AS bucket, {n} AS drugs FROM s" for n in BUCKET_NAMES)})
SELECT CAST(date_trunc('month', rx_modification_date) AS DATE) AS month, bucket,
       count(*) AS n_rows, CAST(sum(len(drugs)) AS BIGINT) AS n_drugs
FROM u WHERE drugs IS NOT NULL
GROUP BY 1, 2
"""

# Stops per drug and reason label.
STOP_REASONS_BY_DRUG_SQL = """
WITH f AS (
  SELECT h.PID, d.rx_modification_date, d.rx_code, r.reason
  FROM form_header h
  JOIN form_detail d ON d.QID1X0 = h.Q001X0
  LEFT JOIN dose_status_book s ON s.code = d.Q001A2
  LEFT JOIN reason_book r ON r.code = d.rx_modification_reason
  WHERE h.Q002X0 = 1 AND h.PID IS NOT NULL AND d.rx_modification_date IS NOT NULL
    AND s.status = (SELECT status FROM dose_status_book WHERE code = '5')
),
k AS (SELECT DISTINCT rx_code, reason, PID, rx_modification_date FROM f)
SELECT rx_code, reason, count(*) AS n_changes, count(DISTINCT PID) AS n_participants
FROM k GROUP BY rx_code, reason
"""

# Latest change date per participant and drug, with the buckets on it.
LAST_CHANGE_PER_DRUG_SQL = f"""
WITH e AS ({TREATMENT_CHANGE_EVENTS_SQL}),
m AS (SELECT PID, rx_code, max(rx_modification_date) AS last_date FROM e
      WHERE rx_code IS NOT NULL GROUP BY PID, rx_code)
SELECT m.PID, m.rx_code, m.last_date, list_sort(list_distinct(list(e.bucket))) AS last_buckets
FROM m JOIN e ON e.PID = m.PID AND e.rx_code = m.rx_code AND e.rx_modification_date = m.last_date
GROUP BY m.PID, m.rx_code, m.last_date
"""

# Dispensing per month and drug.
MONTHLY_DISPENSING_SQL = """
SELECT CAST(date_trunc('month', CAST(dispensed_at AS DATE)) AS DATE) AS month, rx_code,
       count(*) AS n_dispensings, count(DISTINCT PID) AS n_participants,
       CAST(sum(quantity) AS BIGINT) AS units_net,
       CAST(sum(CASE WHEN quantity < 0 THEN -quantity END) AS BIGINT) AS units_returned,
       CAST(sum(days_supply) AS BIGINT) AS days_supplied
FROM medications GROUP BY 1, 2
"""
