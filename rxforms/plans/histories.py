"""Treatment histories: when each participant was on which drugs.

The treatment summary lists what changed on a date. These jobs carry the
changes forward. A start or resumption puts a drug on, a hold or stop takes it
off, and the state lasts until the drug's next change. Only the latest version
of each form counts, and changes on the placeholder date are left out, since
nobody knows when they happened.

Participants and drugs are respelled first (see ``respelled``), so spelling
variants share one history. Each step reduces a history to one row per change
date before it is ordered: a history then has at most as many rows as the
study has days, however many form rows it was typed in.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxforms.functions.predicates import BucketLabels, gate_open, treatment_buckets
from rxforms.operators.aggregates import order_value
from rxforms.operators.decode import decode_detail
from rxforms.operators.periods import periods
from rxforms.operators.versions import latest_versions
from rxforms.plans.summary import BUCKET_NAMES
from rxforms.sources.codebooks import Codebook
from rxforms.spec import FormSpec

ON_BUCKETS = ("rx_on", "rx_resumed")
OFF_BUCKETS = ("rx_discontinued", "rx_held", "rx_off")
KEYS = ("participant", "drug")


def respelled(column: str) -> Column:
    """An identifier without spaces and hyphens, with a-z in upper case."""
    return F.translate(F.col(column), ascii_lowercase + " -", ascii_uppercase)


def counted_forms(header: DataFrame, spec: FormSpec = FormSpec()) -> DataFrame:
    """(form_key, participant) of the forms whose latest version counts."""
    needed = header.where(F.col(spec.header_key).isNotNull()).select(
        spec.header_key, spec.modified, spec.participant, spec.gate
    )
    return (
        latest_versions(needed, spec)
        .where(gate_open(spec) & F.col(spec.participant).isNotNull())
        .select(F.col(spec.header_key).alias("form_key"), respelled(spec.participant).alias("participant"))
    )


def dated_rows(detail: DataFrame, spec: FormSpec = FormSpec()) -> DataFrame:
    """Drug-change rows of a known form, drug and date, with ``form_key``, ``drug`` and ``change_date``."""
    return detail.where(
        F.col(spec.detail_key).isNotNull()
        & F.col(spec.drug).isNotNull()
        & (F.col(spec.change_date) != F.lit(spec.placeholder_date))
    ).select(
        "*",
        F.col(spec.detail_key).alias("form_key"),
        respelled(spec.drug).alias("drug"),
        F.col(spec.change_date).alias("change_date"),
    )


def bucket_changes(
    header: DataFrame,
    detail: DataFrame,
    status_book: Codebook,
    reason_book: Codebook,
    labels: BucketLabels,
    spec: FormSpec = FormSpec(),
) -> DataFrame:
    """One row per form, participant, drug and change date in some summary bucket.

    Each bucket column holds the greatest line number that is in the bucket, or
    null. A form's rows are reduced before they are joined to their form.
    """
    in_bucket = {b.name: b.terms[0][1] for b in treatment_buckets(spec, labels)}
    rows = dated_rows(decode_detail(detail, status_book, reason_book, spec), spec)
    lines = rows.groupBy("form_key", "drug", "change_date").agg(
        *[F.max(F.when(test, order_value(spec.order))).alias(name) for name, test in in_bucket.items()]
    )
    changed = F.coalesce(*BUCKET_NAMES).isNotNull()
    return lines.where(changed).join(counted_forms(header, spec), "form_key")


def change_days(changes: DataFrame) -> DataFrame:
    """``bucket_changes`` merged over forms: one row per participant, drug and change date, with ``on``.

    The row with the greatest line number decides whether the drug is on after
    that date; off wins ties.
    """
    days = changes.groupBy(*KEYS, "change_date").agg(*[F.max(b).alias(b) for b in BUCKET_NAMES])
    on, off = F.greatest(*ON_BUCKETS), F.greatest(*OFF_BUCKETS)
    return days.withColumn("on", on.isNotNull() & (off.isNull() | (on > off)))


def switches(days: DataFrame) -> DataFrame:
    """The change dates on which a drug really goes on or off; a drug is off before its first change."""
    order = Window.partitionBy(*KEYS).orderBy("change_date")
    before = F.coalesce(F.lag("on").over(order), F.lit(False))
    return days.repartition("participant").withColumn("_before", before).where(F.col("on") != F.col("_before")).drop("_before")


def treatment_spells(days: DataFrame) -> DataFrame:
    """One row per participant, drug and unbroken time on it: ``start_date``, and ``end_date``, its first day off.

    ``end_date`` is null while the drug is on.
    """
    order = Window.partitionBy(*KEYS).orderBy("change_date")
    ended = F.lead("change_date").over(order)
    return (
        switches(days)
        .select(*KEYS, F.col("change_date").alias("start_date"), ended.alias("end_date"), "on")
        .where("on")
        .drop("on")
    )


def regimen_timeline(days: DataFrame) -> DataFrame:
    """Which drugs each participant was on: one row per longest period with the same drugs.

    ``drugs`` is in code-point order, and empty when the participant is on none.
    The timeline begins with the first drug put on; ``end_date`` is the first day
    of the next period, null for the last.
    """
    combined = periods(treatment_spells(days), ["participant"], F.col("drug"))
    return combined.select("participant", "start_date", "end_date", F.array_sort("items").alias("drugs"))


def last_reports(header: DataFrame, spec: FormSpec = FormSpec()) -> DataFrame:
    """The date of each participant's latest visit report, over all form versions."""
    return (
        header.where(F.col(spec.participant).isNotNull())
        .groupBy(respelled(spec.participant).alias("participant"))
        .agg(F.max(F.col(spec.reported_at).cast("date")).alias("last_report"))
    )


def observed_spells(days: DataFrame, header: DataFrame, spec: FormSpec = FormSpec()) -> DataFrame:
    """Treatment spells with the first day after the observed time as ``end_date`` of those still open.

    A participant is observed through their latest visit report, and at least
    until the last day on which any of their drugs went on or off.
    """
    order = Window.partitionBy("participant")
    last_switch = F.max(F.coalesce("end_date", "start_date")).over(order)
    spells = treatment_spells(days).withColumn("_last_switch", last_switch)
    seen_until = F.greatest("_last_switch", F.date_add("last_report", 1))
    return spells.join(last_reports(header, spec), "participant", "left").select(
        *KEYS, "start_date", F.coalesce("end_date", seen_until).alias("end_date")
    )


def drugs_on_by_day(spells: DataFrame) -> DataFrame:
    """Participants on each drug on each day, from ``observed_spells``; days with none are left out.

    Starts and ends are summed per drug and day first. What is ordered per drug
    is one row per day, so a common drug costs no more than a rare one.
    """
    steps = spells.select(
        "drug",
        F.inline(
            F.array(
                F.struct(F.col("start_date").alias("day"), F.lit(1).alias("step")),
                F.struct(F.col("end_date").alias("day"), F.lit(-1).alias("step")),
            )
        ),
    )
    net = steps.groupBy("drug", "day").agg(F.sum("step").alias("step")).where("step != 0")
    order = Window.partitionBy("drug").orderBy("day")
    levels = net.select(
        "drug", "day", F.sum("step").over(order).alias("participants"), F.lead("day").over(order).alias("next_day")
    )
    days = F.sequence("day", F.date_sub("next_day", 1))
    return levels.where("participants > 0").select("drug", F.explode(days).alias("day"), "participants")


def treatment_episodes(days: DataFrame) -> DataFrame:
    """On-treatment intervals per participant and drug, numbered from 1, with how each one ended.

    An episode runs from the date that puts the drug on to the next date that
    takes it off, which is null while the drug is on. ``end_kinds`` lists the
    buckets that took it off. A history that opens with a hold or stop begins
    with an episode of unknown start.
    """
    order = Window.partitionBy(*KEYS).orderBy("change_date")
    before = F.lag("on").over(order)
    changed = days.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("on") != F.col("_before")))
    kinds = F.array_compact(F.array(*[F.when(F.col(b).isNotNull(), F.lit(b)) for b in OFF_BUCKETS]))
    ends = F.struct(F.col("change_date").alias("date"), kinds.alias("kinds"))
    marked = changed.select(
        *KEYS, "change_date", "on", ends.alias("_end"), F.lead(ends).over(order).alias("_next"), "_before"
    )
    episodes = marked.where(F.col("on") | F.col("_before").isNull()).select(
        *KEYS,
        F.row_number().over(order).alias("episode"),
        F.when(F.col("on"), F.col("change_date")).alias("start_date"),
        F.when(F.col("on"), F.col("_next")).otherwise(F.col("_end")).alias("_end"),
    )
    return episodes.select(
        *KEYS, "episode", "start_date", F.col("_end.date").alias("end_date"), F.col("_end.kinds").alias("end_kinds")
    )


def interruption_rates(
    header: DataFrame,
    detail: DataFrame,
    status_book: Codebook,
    reason_book: Codebook,
    labels: BucketLabels,
    spec: FormSpec = FormSpec(),
) -> DataFrame:
    """Per drug and reason, how often it interrupts treatment, also per 100 years of treatment.

    A hold or early stop interrupts treatment if it falls on a day that takes
    the drug off. One with several reasons counts under each; a missing or
    unknown reason is a reason of its own.
    """
    days = change_days(bucket_changes(header, detail, status_book, reason_book, labels, spec))
    # No key is null. Spark derives this filter from the joins below, but not for both uses of the
    # days; with it in both, the uses are alike, and the days are made and shuffled once.
    days = days.where(" AND ".join(f"{k} IS NOT NULL" for k in KEYS))
    in_bucket = {b.name: b.terms[0][1] for b in treatment_buckets(spec, labels)}
    reasons = (
        dated_rows(decode_detail(detail, status_book, reason_book, spec), spec)
        .where(in_bucket["rx_held"] | in_bucket["rx_discontinued"])
        .select("form_key", "drug", "change_date", spec.reason)
        .distinct()
        .join(counted_forms(header, spec), "form_key")
    )
    ended = treatment_spells(days).where("end_date IS NOT NULL").select(*KEYS, F.col("end_date").alias("change_date"))
    counts = (
        reasons.join(ended, [*KEYS, "change_date"])
        .select("drug", F.col(spec.reason).alias("reason"), "participant", "change_date")
        .distinct()
        .groupBy("drug", "reason")
        .agg(F.count(F.lit(1)).alias("interruptions"), F.countDistinct("participant").alias("participants"))
    )
    time_on = observed_spells(days, header, spec).groupBy("drug").agg(
        (F.sum(F.date_diff("end_date", "start_date")) / F.lit(365.25)).alias("years_on")
    )
    rate = F.when(F.col("years_on") > 0, 100 * F.col("interruptions") / F.col("years_on"))
    return counts.join(time_on, "drug").select("drug", "reason", "interruptions", "participants", "years_on", rate.alias("rate"))
