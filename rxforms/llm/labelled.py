"""Labelled documents for training small classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, limit: int) -> DataFrame:
    """``(text, label)`` of at most ``limit`` labelled documents, chosen by a hash of their key.

    ``label`` is 0 or 1. Rows without a key or label are left out; for a key
    labelled several times the mean decides, and a draw counts as 1. The bound
    holds for the labels, so the join's small side never has more rows.
    """
    chosen = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(key).alias("_key"))
        .agg((F.avg(label) >= 0.5).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_key"), "_key")
        .limit(limit)
    )
    texts = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "_key").select("text", F.col("_label").alias("label"))


def in_fold(key: str, folds: int, fold: int):
    """Whether the CRC-32 of the key, as text, falls in one of ``folds`` equal folds; a missing key never does."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
