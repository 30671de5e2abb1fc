"""Gaps between dispensings: when a participant's supply of a drug ends, and when the next one follows.

A long history is never one window. The next dispensing is looked for within
the month first; a month's last dispensing takes the first one of the next
month that has any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dispensing_gaps(medications: DataFrame) -> DataFrame:
    """One row per dispensing with a known participant, drug and time: next dispensing and gap.

    Returns (negative or zero quantities) are no dispensings. Drug codes are
    matched without regard to case and outer spaces, and returned as stored.
    """
    rows = medications.where(
        F.col("PID").isNotNull()
        & F.col("rx_code").isNotNull()
        & F.col("dispensed_at").isNotNull()
        & (F.col("quantity").isNull() | (F.col("quantity") > 0))
    ).select(
        "record_id",
        "PID",
        "rx_code",
        "dispensed_at",
        "days_supply",
        F.upper(F.trim("rx_code")).alias("_drug"),
        F.trunc("dispensed_at", "month").alias("_month"),
    )
    month = ["PID", "_drug", "_month"]
    in_month = Window.partitionBy(*month).orderBy("dispensed_at", "record_id")
    months = rows.groupBy(*month).agg(F.min("dispensed_at").alias("_first"))
    next_month = F.lead("_first").over(Window.partitionBy("PID", "_drug").orderBy("_month")).alias("_later")
    nexts = rows.withColumn("_next", F.lead("dispensed_at").over(in_month)).join(months.select(*month, next_month), month)
    supply_end = F.date_add(F.col("dispensed_at").cast("date"), F.coalesce(F.col("days_supply"), F.lit(0)))
    following = F.coalesce("_next", "_later")
    return nexts.select(
        "record_id",
        "PID",
        "rx_code",
        "dispensed_at",
        "days_supply",
        supply_end.alias("supply_end"),
        following.alias("next_dispensed_at"),
        F.datediff(following.cast("date"), supply_end).alias("gap_days"),
    )


# Equivalent SQL (DuckDB dialect): the same with a window per participant and drug.
DISPENSING_GAPS_SQL = """
WITH d AS (
  SELECT record_id, PID, rx_code, dispensed_at, days_supply,
         CAST(CAST(dispensed_at AS DATE) + coalesce(days_supply, 0) AS DATE) AS supply_end,
         lead(dispensed_at) OVER (PARTITION BY PID, upper(trim(rx_code)) ORDER BY dispensed_at, record_id) AS next_dispensed_at
  FROM medications
  WHERE PID IS NOT NULL AND rx_code IS NOT NULL AND dispensed_at IS NOT NULL
    AND (quantity IS NULL OR quantity > 0)
)
SELECT record_id, PID, rx_code, dispensed_at, days_supply, supply_end, next_dispensed_at,
       CAST(date_diff('day', supply_end, CAST(next_dispensed_at AS DATE)) AS INTEGER) AS gap_days
FROM d
"""
