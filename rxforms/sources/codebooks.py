"""Code books: small code-to-label relations that decode coded form answers.

A book is data supplied by the caller, as a mapping or a DataFrame with a
``code`` column and one label column. Labels are kept exactly as given (no
trimming, no case change). A book with a null or repeated code is rejected,
because a repeated code would multiply every row it decodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class CodebookError(ValueError):
    """A code book has a null or repeated code."""


@dataclass(frozen=True)
class Codebook:
    """A validated book: ``frame`` has columns ``code`` and ``label``; ``size`` is its row count."""

    frame: DataFrame
    label: str
    size: int
    known: Mapping[str, str | None] = field(default_factory=dict)

    def labels_for(self, codes: Iterable[str]) -> dict[str, str | None]:
        """Labels of a few given codes; a code missing from the book maps to None.

        Codes looked up during validation are answered without a query; others
        fetch at most one row per code, as codes in a validated book are unique.
        """
        wanted = sorted(set(codes))
        if all(c in self.known for c in wanted):
            return {c: self.known[c] for c in wanted}
        rows = self.frame.where(F.col("code").isin(wanted)).select("code", self.label).collect()
        found = {r["code"]: r[self.label] for r in rows}
        return {c: found.get(c) for c in wanted}


def _code_column(frame: DataFrame) -> DataFrame:
    dtype = frame.schema["code"].dataType
    if isinstance(dtype, T.StringType):
        return frame
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return frame.withColumn("code", F.col("code").cast("string"))
    raise TypeError(f"code book codes must be text or integers, not {dtype.simpleString()}")


def codebook(
    spark: SparkSession,
    entries: Mapping[str, str] | DataFrame,
    label: str,
    code: str = "code",
    lookup: Iterable[str] = (),
) -> Codebook:
    """Validate a book and return it as a ``(code, label)`` relation.

    ``entries`` is either a mapping from code to label or a DataFrame holding
    columns ``code`` (name configurable) and ``label``. Raises ``CodebookError``
    if any code is null or appears twice. Labels of the codes in ``lookup`` are
    fetched by the same validation query.
    """
    lookup = sorted(set(lookup))
    if isinstance(entries, Mapping):
        if any(k is None for k in entries):
            raise CodebookError(f"{label} book has a null code")
        pairs = [(str(k), None if v is None else str(v)) for k, v in entries.items()]
        schema = T.StructType(
            [T.StructField("code", T.StringType()), T.StructField(label, T.StringType())]
        )
        frame = spark.createDataFrame(pairs, schema)
    else:
        frame = _code_column(entries.select(F.col(code).alias("code"), F.col(label)))
    stats = frame.agg(
        F.count(F.lit(1)).alias("n"),
        F.count("code").alias("n_codes"),
        F.countDistinct("code").alias("n_distinct"),
        *[F.max(F.when(F.col("code") == F.lit(c), F.col(label))).alias(f"_l{i}") for i, c in enumerate(lookup)],
    ).first()
    if stats["n_codes"] != stats["n"]:
        raise CodebookError(f"{label} book has {stats['n'] - stats['n_codes']} null code(s)")
    if stats["n_distinct"] != stats["n_codes"]:
        raise CodebookError(
            f"{label} book repeats codes: {stats['n_codes']} codes but {stats['n_distinct']} distinct"
        )
    known = {c: stats[f"_l{i}"] for i, c in enumerate(lookup)}
    return Codebook(frame=frame, label=label, size=int(stats["n"]), known=known)


def validated_codebooks(
    spark: SparkSession, books: Mapping[str, tuple[DataFrame, Iterable[str]]], code: str = "code"
) -> dict[str, Codebook]:
    """Validate several books in one Spark job.

    ``books`` maps a label column name to the book's DataFrame and the codes
    whose labels to fetch. Fails like ``codebook`` on a null or repeated code.
    """
    frames = {
        label: _code_column(df.select(F.col(code).alias("code"), F.col(label))) for label, (df, _) in books.items()
    }
    lookups = {label: sorted(set(codes)) for label, (_, codes) in books.items()}
    tagged = None
    for label, frame in frames.items():
        part = frame.select(F.lit(label).alias("_book"), "code", F.col(label).alias("_label"))
        tagged = part if tagged is None else tagged.unionByName(part)
    # Only the looked-up codes of each book are collected: a few rows per book.
    wanted = F.lit(False)
    for label, codes in lookups.items():
        if codes:
            wanted = wanted | ((F.col("_book") == F.lit(label)) & F.col("code").isin(codes))
    rows = (
        tagged.groupBy("_book")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("code").alias("n_codes"),
            F.countDistinct("code").alias("n_distinct"),
            F.collect_list(F.when(wanted, F.struct("code", "_label"))).alias("_known"),
        )
        .collect()
    )
    stats = {r["_book"]: r for r in rows}
    out = {}
    for label, frame in frames.items():
        r = stats.get(label)
        n, n_codes, n_distinct = (r["n"], r["n_codes"], r["n_distinct"]) if r else (0, 0, 0)
        if n_codes != n:
            raise CodebookError(f"{label} book has {n - n_codes} null code(s)")
        if n_distinct != n_codes:
            raise CodebookError(f"{label} book repeats codes: {n_codes} codes but {n_distinct} distinct")
        found = {e["code"]: e["_label"] for e in (r["_known"] if r else [])}
        known = {c: found.get(c) for c in lookups[label]}
        out[label] = Codebook(frame=frame, label=label, size=int(n), known=known)
    return out


def sorted_codebook(book: Codebook) -> DataFrame:
    """The book ordered by code as text (binary, i.e. Unicode code point order)."""
    return book.frame.orderBy(F.col("code").asc_nulls_first())


# Equivalent SQL (DuckDB dialect).

# The dose-status book as stored.
STATUS_BOOK_SQL = "SELECT code, status FROM dose_status_book"
# The reason book as stored.
REASON_BOOK_SQL = "SELECT code, reason FROM reason_book"
# The dose-status book ordered by code.
SORTED_STATUS_BOOK_SQL = "SELECT code, status FROM dose_status_book ORDER BY code"
# Which dose-status labels mark a resumption.
RESUMPTION_LABELS_SQL = (
    "SELECT code, status, strpos(status, 'Resumed') > 0 AS has_resumed FROM dose_status_book"
)
