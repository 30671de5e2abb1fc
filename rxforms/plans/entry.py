"""How the forms were entered: each clerk's sessions, and changes that contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxforms.operators.skew import dealt, hot_keys, salted_join
from rxforms.plans.histories import KEYS, counted_forms, dated_rows
from rxforms.spec import FormSpec


def entry_sessions(header: DataFrame, spec: FormSpec = FormSpec(), pause_minutes: int = 30) -> DataFrame:
    """Each clerk's form entries grouped into sessions without a pause of ``pause_minutes``.

    Each form counts once, by its first saved version. ``longest_delay`` is the
    greatest number of days from the visit report to the entry.

    Sessions are built per clerk and day first. What is then joined over midnight
    is at most a few sessions per day, so an account that enters a large share
    of all forms is not one task's work.
    """
    clerk, created = spec.created_by, spec.created
    others = [c for c in (clerk, created, spec.reported_at)]
    forms = header.groupBy(spec.header_key).agg(F.min(F.struct(spec.modified, *others)).alias("_first")).select("_first.*")
    delay = F.date_diff(F.col(created).cast("date"), F.col(spec.reported_at).cast("date"))
    within_day = Window.partitionBy(clerk, "_day").orderBy(created)
    across_days = Window.partitionBy(clerk).orderBy("session_start")

    def number(rows: DataFrame, begins: str, ends: str, order) -> DataFrame:
        """Number the sessions: a new one begins unless less than the pause has passed."""
        before = F.lag(ends).over(order)
        goes_on = F.col(begins) < before + F.make_dt_interval(mins=F.lit(pause_minutes))
        return rows.withColumn("_new", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("_session", F.sum("_new").over(order))

    daily = (
        number(forms.withColumn("_day", F.col(created).cast("date")), created, created, within_day)
        .groupBy(clerk, "_day", "_session")
        .agg(
            F.min(created).alias("session_start"),
            F.max(created).alias("session_end"),
            F.count(F.lit(1)).alias("n_forms"),
            F.max(delay).alias("longest_delay"),
        )
        .drop("_session")
    )
    return (
        number(daily, "session_start", "session_end", across_days)
        .groupBy(clerk, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_forms").alias("n_forms"),
            F.max("longest_delay").alias("longest_delay"),
        )
        .drop("_session")
    )


# The codes that may come before each status code in a drug's history; None is the start of it.
ALLOWED_BEFORE = {
    "1": (None,),
    "2": ("1", "2", "4", "6"),
    "3": ("1", "2", "4", "6"),
    "4": ("3",),
    "5": ("1", "2", "3", "4", "6"),
    "6": ("5",),
}


def status_conflicts(header: DataFrame, detail: DataFrame, spec: FormSpec = FormSpec()) -> DataFrame:
    """Drug changes that contradict the change just before them, such as the resumption of a drug never held.

    A drug's changes follow each other by date, line number, form and code.
    The order within a date is settled first; a date's first change then looks
    back to the last one of the date before, so no task orders more than one
    day's rows or one row per day. The rows are dealt over as many tasks as they
    need (see ``hot_keys``), and copies are dropped where a date's rows meet.
    """
    changes = (
        dated_rows(detail, spec)
        .where(F.col(spec.status_code).isin(*ALLOWED_BEFORE))
        .select("form_key", "drug", "change_date", F.col(spec.order).alias("line_no"), F.col(spec.status_code).alias("status_code"))
    )
    hot = hot_keys(changes, "form_key")
    forms = counted_forms(header, spec).withColumnRenamed("form_key", "_form")
    rows = salted_join(changes, forms, "form_key", "_form", hot=hot).drop("_form")
    rows = dealt(rows, hot.partitions, *KEYS, "change_date").distinct()
    place = ["line_no", "form_key", "status_code"]
    in_day = Window.partitionBy(*KEYS, "change_date").orderBy(*place)
    last_of_day = rows.groupBy(*KEYS, "change_date").agg(F.max(F.struct(*place)).alias("_last"))
    days = dealt(last_of_day, hot.partitions, *KEYS).select(
        *KEYS, "change_date", F.lag("_last.status_code").over(Window.partitionBy(*KEYS).orderBy("change_date")).alias("_earlier")
    )
    ordered = rows.withColumn("_before", F.lag("status_code").over(in_day)).join(days, [*KEYS, "change_date"])
    previous = F.coalesce("_before", "_earlier")
    allowed = F.lit(False)
    for code, before in ALLOWED_BEFORE.items():
        known = previous.isNull() if None in before else F.coalesce(previous.isin(*before), F.lit(False))
        allowed = allowed | ((F.col("status_code") == code) & known)
    return ordered.where(~allowed).select(
        *KEYS, "change_date", "line_no", "form_key", "status_code", previous.alias("previous_code")
    )
