"""Decoding coded answers through a code book (a many-to-one left join)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxforms.sources.codebooks import Codebook
from rxforms.spec import FormSpec


def _code_key(df: DataFrame, column: str):
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.StringType):
        return F.col(column)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.col(column).cast("string")
    raise TypeError(f"{column} is {dtype.simpleString()}; codes must be text or integers")


def decode(
    df: DataFrame,
    column: str,
    book: Codebook,
    label_as: str | None = None,
    code_as: str | None = None,
) -> DataFrame:
    """Add ``code_as`` and ``label_as`` from the book entry whose code equals ``column``.

    The match is exact: case and white space count, nothing is trimmed. Both new
    columns are null when the code is null or not in the book. Every input row is
    kept once, because codes in a validated book are unique.
    """
    label_as = label_as or book.label
    code_as = code_as or "code"
    for name in (label_as, code_as):
        if name in df.columns:
            raise ValueError(f"decoding {column} would duplicate column {name}")
    right = book.frame.select(F.col("code").alias(code_as), F.col(book.label).alias(label_as))
    return df.join(right, _code_key(df, column) == right[code_as], "left")


def decode_status(df: DataFrame, book: Codebook, spec: FormSpec = FormSpec()) -> DataFrame:
    return decode(df, spec.status_code, book, label_as=spec.status, code_as=spec.status_code_as)


def decode_reason(df: DataFrame, book: Codebook, spec: FormSpec = FormSpec()) -> DataFrame:
    return decode(df, spec.reason_code, book, label_as=spec.reason, code_as=spec.reason_code_as)


def decode_detail(
    detail: DataFrame, status_book: Codebook, reason_book: Codebook, spec: FormSpec = FormSpec()
) -> DataFrame:
    """Drug-change rows with both labels: ``code_x``, ``status``, ``code_y``, ``reason``."""
    return decode_reason(decode_status(detail, status_book, spec), reason_book, spec)
