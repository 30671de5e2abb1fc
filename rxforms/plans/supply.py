"""Pharmacy dispensings set against the treatment that the forms record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxforms.plans.histories import KEYS, respelled
from rxforms.plans.summary import BUCKET_NAMES


def treatment_adherence(spells: DataFrame, medications: DataFrame) -> DataFrame:
    """Days on each drug, and those of them that a dispensed supply covers.

    ``spells`` are the observed treatment spells. A supply lasts ``days_supply``
    days from its dispensing. Overlapping supplies count once and nothing is
    carried forward; returns (negative quantities) supply nothing. ``coverage``
    is null for a participant with no day on the drug.

    Both kinds of interval become steps up and down, summed per day. Running
    sums then say for how long a participant was on the drug, and for how much
    of that time supplied, without pairing spells with supplies.
    """
    supplied = medications.where(
        F.col("PID").isNotNull() & F.col("rx_code").isNotNull() & (F.col("days_supply") > 0)
        & (F.col("quantity").isNull() | (F.col("quantity") >= 0))
    )
    begins = F.col("dispensed_at").cast("date")
    supplies = supplied.select(
        respelled("PID").alias("participant"),
        respelled("rx_code").alias("drug"),
        begins.alias("start_date"),
        F.date_add(begins, F.col("days_supply")).alias("end_date"),
    )

    def steps(intervals: DataFrame, treated: int, covered: int) -> DataFrame:
        ends = [
            F.struct(F.col(c).alias("day"), F.lit(sign * treated).alias("treated"), F.lit(sign * covered).alias("covered"))
            for c, sign in (("start_date", 1), ("end_date", -1))
        ]
        return intervals.select(*KEYS, F.lit(bool(treated)).alias("known"), F.inline(F.array(*ends)))

    net = (
        steps(spells, 1, 0)
        .unionByName(steps(supplies, 0, 1))
        .groupBy(*KEYS, "day")
        .agg(F.sum("treated").alias("treated"), F.sum("covered").alias("covered"), F.max("known").alias("known"))
    )
    order = Window.partitionBy(*KEYS).orderBy("day")
    levels = net.select(
        *KEYS,
        "known",
        F.sum("treated").over(order).alias("treated"),
        F.sum("covered").over(order).alias("covered"),
        F.date_diff(F.lead("day").over(order), F.col("day")).cast("long").alias("days"),
    )
    sums = levels.groupBy(*KEYS).agg(
        F.max("known").alias("known"),
        F.coalesce(F.sum(F.when(F.col("treated") > 0, F.col("days"))), F.lit(0)).alias("days_on"),
        F.coalesce(F.sum(F.when((F.col("treated") > 0) & (F.col("covered") > 0), F.col("days"))), F.lit(0)).alias("days_covered"),
    )
    coverage = F.when(F.col("days_on") > 0, F.col("days_covered") / F.col("days_on"))
    return sums.where("known").select(*KEYS, "days_on", "days_covered", coverage.alias("coverage"))


def last_changes(medications: DataFrame, changes: DataFrame) -> DataFrame:
    """Every dispensing with the latest change of that drug on or before its day.

    ``changes`` is the result of ``bucket_changes``. ``change_buckets`` and
    ``form_keys`` list the kinds and forms of the changes on ``change_date``. All
    three are null where no change is known. Every medication row is returned
    once, returns and rows without a participant or drug included.

    The latest change is looked up once per participant, drug and day, since
    both sides have at most one row per day then. The dispensings are joined to
    that by equal keys, which Spark can split when one key has very many.
    """
    per_bucket = [F.max(F.col(b).isNotNull()).alias(b) for b in BUCKET_NAMES]
    names = F.array_compact(F.array(*[F.when(F.col(b), F.lit(b)) for b in sorted(BUCKET_NAMES)]))
    per_day = (
        changes.groupBy(*KEYS, "change_date")
        .agg(*per_bucket, F.array_sort(F.collect_set("form_key")).alias("form_keys"))
        .select(*KEYS, "change_date", names.alias("change_buckets"), "form_keys")
    )
    found = ["change_date", "change_buckets", "form_keys"]
    kept = ["record_id", "PID", "rx_code", "dispensed_at", "quantity"]
    keyed = medications.select(
        *kept,
        respelled("PID").alias("participant"),
        respelled("rx_code").alias("drug"),
        F.col("dispensed_at").cast("date").alias("day"),
    )
    matchable = F.col("PID").isNotNull() & F.col("rx_code").isNotNull() & F.col("dispensed_at").isNotNull()
    asked = keyed.where(matchable).select(*KEYS, "day").distinct()
    timeline = per_day.select(*KEYS, F.col("change_date").alias("day"), F.struct(*found).alias("change")).unionByName(
        asked, allowMissingColumns=True
    )
    # The default frame takes in all rows of the same day, whichever comes first.
    latest = F.last("change", ignorenulls=True).over(Window.partitionBy(*KEYS).orderBy("day"))
    answers = timeline.select(*KEYS, "day", latest.alias("latest"), F.col("change").isNull().alias("asked")).where("asked")
    matched = keyed.where(matchable).join(answers, [*KEYS, "day"]).select(*kept, *[F.col(f"latest.{c}").alias(c) for c in found])
    return matched.unionByName(medications.where(~matchable).select(*kept), allowMissingColumns=True)
