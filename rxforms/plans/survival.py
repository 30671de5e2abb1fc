"""How long participants stay on a drug before an early stop (Kaplan-Meier estimate)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxforms.plans.histories import KEYS, last_reports
from rxforms.spec import FormSpec


def time_to_stop(days: DataFrame, header: DataFrame, spec: FormSpec = FormSpec()) -> DataFrame:
    """One row per participant and drug ever started: ``day`` on which the observation ends, and ``stopped``.

    Days count from the first dose. The first stop on or after it ends the
    observation. Completed follow-up is no early stop (``stopped`` is false); on a
    day with both, the early stop counts. Without a stop, the observation
    ends with the participant's latest visit report. Holds and resumptions
    don't matter.
    """
    first = F.min(F.when(F.col("rx_on").isNotNull(), F.col("change_date"))).over(Window.partitionBy(*KEYS))
    after = days.withColumn("_first", first).where(F.col("change_date") >= F.col("_first"))

    def earliest(bucket: str):
        return F.min(F.when(F.col(bucket).isNotNull(), F.col("change_date")))

    subjects = after.groupBy(*KEYS, "_first").agg(
        earliest("rx_discontinued").alias("_stop"), earliest("rx_off").alias("_done")
    )
    stopped = F.col("_stop").isNotNull() & (F.col("_done").isNull() | (F.col("_stop") <= F.col("_done")))
    end = F.coalesce(F.least("_stop", "_done"), F.greatest("last_report", "_first"))
    return subjects.join(last_reports(header, spec), "participant", "left").select(
        *KEYS, F.date_diff(end, F.col("_first")).alias("day"), stopped.alias("stopped")
    )


def discontinuation_curve(subjects: DataFrame) -> DataFrame:
    """Per drug and day on which observations end: subjects at risk, stopped and censored, and the share still on.

    ``still_on`` is the product of ``1 - discontinued / at_risk`` up to that day.
    Subjects are counted per day first; only the days are ordered.
    """
    ends = subjects.groupBy("drug", "day").agg(
        F.count_if("stopped").alias("discontinued"), F.count_if(~F.col("stopped")).alias("censored")
    )
    order = Window.partitionBy("drug").orderBy("day")
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = ends.withColumn("at_risk", F.sum(F.col("discontinued") + F.col("censored")).over(onward))
    still_on = F.product(1 - F.col("discontinued") / F.col("at_risk")).over(order)
    return at_risk.select("drug", "day", "at_risk", "discontinued", "censored", still_on.alias("still_on"))
