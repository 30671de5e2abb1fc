"""Data-quality checks on the drug-change rows: undecodable codes and repeated rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforms.operators.decode import _code_key
from rxforms.sources.codebooks import Codebook
from rxforms.spec import FormSpec


def _book_codes(book: Codebook) -> DataFrame:
    return book.frame.select(F.col("code").alias("_book_code"))


def _unknown(detail: DataFrame, column: str, book: Codebook) -> DataFrame:
    """Rows whose non-null ``column`` equals no code of ``book`` exactly."""
    rows = detail.where(F.col(column).isNotNull())
    return rows.join(_book_codes(book), _code_key(rows, column) == F.col("_book_code"), "left_anti")


def unknown_code_rows(
    detail: DataFrame, status_book: Codebook, reason_book: Codebook, spec: FormSpec = FormSpec()
) -> DataFrame:
    """Drug-change rows with a status or reason code that its book cannot decode.

    Each such row appears once, with ``unknown_in`` naming the offending column(s).
    """
    status_bad = ~F.coalesce(F.col("_s_ok"), F.lit(False))
    reason_bad = ~F.coalesce(F.col("_r_ok"), F.lit(False))
    status_codes = _book_codes(status_book).withColumn("_s_ok", F.lit(True))
    reason_codes = _book_codes(reason_book).withColumnRenamed("_book_code", "_book_reason").withColumn(
        "_r_ok", F.lit(True)
    )
    flagged = (
        detail.join(status_codes, _code_key(detail, spec.status_code) == F.col("_book_code"), "left")
        .join(reason_codes, _code_key(detail, spec.reason_code) == F.col("_book_reason"), "left")
        .withColumn(
            "unknown_in",
            F.array_compact(
                F.array(
                    F.when(F.col(spec.status_code).isNotNull() & status_bad, F.lit(spec.status_code)),
                    F.when(F.col(spec.reason_code).isNotNull() & reason_bad, F.lit(spec.reason_code)),
                )
            ),
        )
    )
    return flagged.where(F.size("unknown_in") > 0).select(*detail.columns, "unknown_in")


def unknown_code_counts(
    detail: DataFrame, status_book: Codebook, reason_book: Codebook, spec: FormSpec = FormSpec()
) -> DataFrame:
    """One row per code column and raw value that its book cannot decode, with its row count.

    Nulls are not listed. Counting is combined per task before the shuffle, so a
    value on very many rows costs one partial count per task.
    """
    parts = [
        _unknown(detail, column, book).select(
            F.lit(column).alias("code_column"), _code_key(detail, column).alias("raw_code")
        )
        for column, book in ((spec.status_code, status_book), (spec.reason_code, reason_book))
    ]
    unknown = reduce(DataFrame.unionByName, parts)
    return unknown.groupBy("code_column", "raw_code").agg(F.count(F.lit(1)).alias("n_rows"))


def detail_duplicates(detail: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows that occur more than once (nulls compare equal), with their number of copies."""
    columns = columns or detail.columns
    return (
        detail.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


# Equivalent SQL (DuckDB dialect).

# Undecodable codes per code column and raw value.
UNKNOWN_CODE_COUNTS_SQL = """
SELECT 'Q001A2' AS code_column, Q001A2 AS raw_code, count(*) AS n_rows
FROM form_detail WHERE Q001A2 IS NOT NULL AND Q001A2 NOT IN (SELECT code FROM dose_status_book)
GROUP BY Q001A2
UNION ALL
SELECT 'rx_modification_reason', rx_modification_reason, count(*)
FROM form_detail WHERE rx_modification_reason IS NOT NULL
  AND rx_modification_reason NOT IN (SELECT code FROM reason_book)
GROUP BY rx_modification_reason
"""

# Detail rows that occur more than once, with their copies.
DETAIL_DUPLICATES_SQL = """
SELECT *, count(*) AS copies FROM form_detail GROUP BY ALL HAVING count(*) > 1
"""


def participant_key(column: str = "PID"):
    """A participant id with case, surrounding spaces and hyphens ignored."""
    return F.upper(F.regexp_replace(F.trim(F.col(column)), "-", ""))


def participant_spelling_variants(header: DataFrame, spec: FormSpec = FormSpec()) -> DataFrame:
    """Participant ids typed in more than one way, with each spelling and its row count.

    One row per normalized id that has several spellings: ``usual_pid`` is the
    most frequent spelling (ties to the smallest), ``spellings`` lists all of
    them in code-point order, ``n_rows`` counts the header rows. Counts are
    taken per spelling first, so a participant with very many forms costs one
    row per spelling in the final grouping.
    """
    per_spelling = (
        header.where(F.col(spec.participant).isNotNull())
        .groupBy(participant_key(spec.participant).alias("pid_key"), F.col(spec.participant).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_spelling.groupBy("pid_key")
        .agg(
            F.min(F.struct(F.negative(F.col("n")).alias("neg"), F.col("spelling"))).alias("_usual"),
            F.array_sort(F.collect_list("spelling")).alias("spellings"),
            F.sum("n").alias("n_rows"),
        )
        .where(F.size("spellings") > 1)
        .select("pid_key", F.col("_usual.spelling").alias("usual_pid"), "spellings", "n_rows")
    )


# Participant ids typed in several ways.
PARTICIPANT_SPELLING_VARIANTS_SQL = """
WITH s AS (
  SELECT upper(replace(trim(PID), '-', '')) AS pid_key, PID AS spelling, count(*) AS n
  FROM form_header WHERE PID IS NOT NULL GROUP BY 1, 2
)
SELECT pid_key, arg_min(spelling, (-n, spelling)) AS usual_pid,
       list_sort(list(spelling)) AS spellings, sum(n) AS n_rows
FROM s GROUP BY pid_key HAVING count(*) > 1
"""

# Detail rows with a status or reason code their book cannot decode.
UNDECODABLE_DETAIL_ROWS_SQL = """
SELECT d.*, list_filter([
    CASE WHEN d.Q001A2 IS NOT NULL AND s.code IS NULL THEN 'Q001A2' END,
    CASE WHEN d.rx_modification_reason IS NOT NULL AND r.code IS NULL THEN 'rx_modification_reason' END
  ], lambda x: x IS NOT NULL) AS unknown_in
FROM form_detail d
LEFT JOIN dose_status_book s ON s.code = d.Q001A2
LEFT JOIN reason_book r ON r.code = d.rx_modification_reason
WHERE (d.Q001A2 IS NOT NULL AND s.code IS NULL)
   OR (d.rx_modification_reason IS NOT NULL AND r.code IS NULL)
"""
