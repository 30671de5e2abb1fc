"""Dose changes: what the dose was before and after, and which way it went."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxforms.operators.aggregates import order_value
from rxforms.plans.histories import KEYS, counted_forms, dated_rows
from rxforms.spec import FormSpec

# A number and a unit, such as 300MG or 2TABS; the unit without its plural s.
DOSE_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)([A-Z]+?)S?$"


def parsed_dose(column: str) -> Column:
    """A typed dose as ``struct(amount, unit)``, or null if it is not a number and a unit.

    Spaces, case and a final s don't matter: ``300mg`` is 300 MG, ``2 tabs`` is 2 TAB.
    """
    typed = F.translate(F.col(column), ascii_lowercase + " ", ascii_uppercase)
    amount = F.regexp_extract(typed, DOSE_PATTERN, 1).cast("double")
    unit = F.regexp_extract(typed, DOSE_PATTERN, 2)
    return F.when(typed.rlike(DOSE_PATTERN), F.struct(amount.alias("amount"), unit.alias("unit")))


def dose_adjustments(header: DataFrame, detail: DataFrame, spec: FormSpec = FormSpec()) -> DataFrame:
    """One row per participant, drug and date with a recorded dose change on a counted form.

    The new dose is the one on the dose-change rows. The previous dose is the
    one on any row of the drug's latest earlier date that has one. Of several
    doses on a date the greatest line number counts, then amount, then unit.
    ``direction`` is null if a dose is missing or the units differ.
    """
    changed = F.coalesce(F.col(spec.status_code) == F.lit(spec.dose_changed_code), F.lit(False))
    rows = dated_rows(detail, spec).select(
        "form_key", "drug", "change_date", changed.alias("changed"), order_value(spec.order).alias("line"), parsed_dose(spec.dose).alias("dose")
    )
    dose = F.when(F.col("dose").isNotNull(), F.struct("line", "dose.amount", "dose.unit"))

    def reduced(rows: DataFrame, keys: list[str], any_dose: Column, new_dose: Column) -> DataFrame:
        return rows.groupBy(*keys, "change_date").agg(
            F.max("changed").alias("changed"), F.max(any_dose).alias("any_dose"), F.max(new_dose).alias("new_dose")
        )

    per_form = reduced(rows.where("changed OR dose IS NOT NULL"), ["form_key", "drug"], dose, F.when(F.col("changed"), dose))
    days = reduced(per_form.join(counted_forms(header, spec), "form_key"), [*KEYS], F.col("any_dose"), F.col("new_dose"))
    earlier = Window.partitionBy(*KEYS).orderBy("change_date").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("any_dose", ignorenulls=True).over(earlier)
    comparable = F.col("new_dose.unit") == F.col("previous.unit")
    new, old = F.col("new_dose.amount"), F.col("previous.amount")
    direction = F.when(comparable, F.when(new > old, "increased").when(new < old, "reduced").otherwise("unchanged"))
    return days.withColumn("previous", previous).where("changed").select(
        *KEYS,
        "change_date",
        new.alias("amount"),
        F.col("new_dose.unit").alias("unit"),
        old.alias("previous_amount"),
        F.col("previous.unit").alias("previous_unit"),
        direction.alias("direction"),
    )
