"""The history of the treatment summary: what it said on any past day.

Forms are saved again and drug changes are entered late, so the summary of a
past date keeps changing. This job says for each of its rows from when until
when it read as it does, which lets an old report be reproduced.

A drug's place in a list is known while two things hold: its row has been
entered, and the form's version of the day counts and names the participant.
Both are intervals of days. Where the intervals of one (participant, change
date) overlap, ``periods`` cuts them; each period then has one set of lists.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxforms.functions.predicates import BucketLabels, gate_open, treatment_buckets
from rxforms.operators.aggregates import order_value
from rxforms.operators.decode import decode_detail
from rxforms.operators.periods import periods
from rxforms.plans.summary import BUCKET_NAMES
from rxforms.sources.codebooks import Codebook
from rxforms.spec import FormSpec

#: Drug changes for each task that cuts periods. One takes about a kilobyte there, in several sorts.
CHANGES_PER_TASK = 250_000


def counted_intervals(header: DataFrame, spec: FormSpec = FormSpec()) -> DataFrame:
    """When each form counted, and for which participant: ``valid_from``, and ``valid_until`` (null: still).

    Of several versions saved on a day the latest one stands.
    """
    saved = F.col(spec.modified)
    version = F.struct(saved, F.col(spec.participant).alias("participant"), F.coalesce(gate_open(spec), F.lit(False)).alias("counts"))
    per_day = (
        header.where(F.col(spec.header_key).isNotNull())
        .groupBy(F.col(spec.header_key).alias("form_key"), saved.cast("date").alias("valid_from"))
        .agg(F.max(version).alias("_v"))
    )
    until = F.lead("valid_from").over(Window.partitionBy("form_key").orderBy("valid_from"))
    return (
        per_day.select("form_key", "_v.participant", "_v.counts", "valid_from", until.alias("valid_until"))
        .where(F.col("counts") & F.col("participant").isNotNull())
        .drop("counts")
    )


def summary_history(
    header: DataFrame,
    detail: DataFrame,
    status_book: Codebook,
    reason_book: Codebook,
    labels: BucketLabels,
    spec: FormSpec = FormSpec(),
) -> DataFrame:
    """One row per (participant, change date) and longest run of days with the same five lists.

    ``known_from`` is the first day of the run and ``known_until`` the first day
    after it, null if the row still stands. Days without any list have no row.
    """
    in_bucket = {b.name: b.terms[0][1] for b in treatment_buckets(spec, labels)}
    tags = F.array_compact(F.array(*[F.when(test, F.lit(i)) for i, test in enumerate(in_bucket.values())]))
    rows = (
        decode_detail(detail, status_book, reason_book, spec)
        .where(F.col(spec.detail_key).isNotNull() & F.col(spec.change_date).isNotNull())
        .select(
            F.col(spec.detail_key).alias("form_key"),
            spec.change_date,
            F.explode(tags).alias("bucket"),
            spec.drug,
            F.col(spec.entered_at).cast("date").alias("entered"),
            order_value(spec.order).alias("line"),
        )
        .groupBy("form_key", spec.change_date, "bucket", spec.drug, "entered")
        .agg(F.min("line").alias("line"))
    )
    known = _first_lines(rows, ["form_key", spec.change_date, "bucket", spec.drug]).join(counted_intervals(header, spec), "form_key").select(
        F.col("participant").alias(spec.participant),
        spec.change_date,
        F.struct("bucket", "line", F.col(spec.drug).alias("drug")).alias("entry"),
        F.greatest("entered", "valid_from").alias("start_date"),
        F.least("valid_until", "replaced").alias("end_date"),
    )
    keys = list(spec.summary_keys)
    lasting = known.where(F.col("end_date").isNull() | (F.col("start_date") < F.col("end_date")))
    pieces = periods(lasting, keys, F.col("entry"), _tasks(detail))
    lists = pieces.select(*keys, "start_date", *[_drugs(i).alias(name) for i, name in enumerate(BUCKET_NAMES)])
    return _merged(lists, keys)


def _tasks(detail: DataFrame) -> int | None:
    """How many tasks should cut the periods; None if they need no more than Spark makes anyway, one for each core."""
    spark = detail.sparkSession
    made = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    needed = math.ceil(detail.count() / CHANGES_PER_TASK)
    return needed if needed > made else None


def _first_lines(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that lower the least line of their keys on the day they are entered, and the day each is ``replaced``.

    A drug's place depends on its first line alone. However many rows a form
    gets, day by day, only one for each drug and bucket is then in force at a time.
    """
    order = Window.partitionBy(*keys).orderBy("entered")
    before = F.min("line").over(order.rowsBetween(Window.unboundedPreceding, -1))
    lower = rows.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("line") < F.col("_before")))
    return lower.drop("_before").withColumn("replaced", F.lead("entered").over(order))


def _drugs(bucket: int) -> Column:
    """The distinct drugs of one bucket by first line, ties by drug with nulls first; null if there are none."""
    entries = F.array_sort(F.filter("items", lambda e: e["bucket"] == bucket))
    drugs = F.array_distinct(F.transform(entries, lambda e: e["drug"]))
    return F.when(F.size(drugs) > 0, drugs)


def _merged(lists: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring periods with equal lists and drop those without any.

    The periods of a key follow each other without a gap, so one with new lists lasts until the next such one.
    """
    order = Window.partitionBy(*keys).orderBy("start_date")
    content = F.struct(*BUCKET_NAMES)
    changed = (F.row_number().over(order) == 1) | ~F.lag(content).over(order).eqNullSafe(content)
    until = F.lead("start_date").over(order)
    runs = lists.withColumn("_new", changed).where("_new").withColumn("known_until", until)
    return runs.where(F.coalesce(*BUCKET_NAMES).isNotNull()).select(
        *keys, F.col("start_date").alias("known_from"), "known_until", *BUCKET_NAMES
    )


def summary_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The treatment summary as it stood at the end of ``day``."""
    stood = (F.col("known_from") <= F.lit(day)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(day)))
    return history.where(stood).drop("known_from", "known_until")
