"""Joining a form header to its repeating group, and aligning per-bucket frames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforms.operators.skew import DEFAULT_POLICY, HotKeys, SkewPolicy, dealt, hot_keys, salted_join
from rxforms.spec import FormSpec


def _detail_without_collisions(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Rename detail columns whose names (ignoring case) also occur in the header."""
    taken = {c.lower() for c in header.columns}
    renames = {c: f"{c}_detail" for c in detail.columns if c.lower() in taken}
    return detail.withColumnsRenamed(renames) if renames else detail


def childless_forms(
    header: DataFrame, detail: DataFrame, spec: FormSpec = FormSpec(), partitions: int | None = None
) -> DataFrame:
    """Header rows whose key matches no non-null detail key; copies and versions kept.

    The detail side is reduced to its distinct keys first (partial aggregation per
    task), so a form with very many detail rows costs one row in the shuffle.
    Headers with a null key cannot match and skip the join. ``partitions`` is how
    many the join uses; left as None, Spark chooses.
    """
    keys = (
        detail.select(F.col(spec.detail_key).alias("_detail_key"))
        .where(F.col("_detail_key").isNotNull())
        .distinct()
    )
    key = F.col(spec.header_key)
    known = header.where(key.isNotNull())
    known = known if partitions is None else dealt(known, partitions, spec.header_key)
    unmatched = known.join(keys, key == F.col("_detail_key"), "left_anti")
    return unmatched.unionByName(header.where(key.isNull()))


def orphan_detail_rows(
    header: DataFrame,
    detail: DataFrame,
    spec: FormSpec = FormSpec(),
    policy: SkewPolicy = DEFAULT_POLICY,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Detail rows whose key is null or matches no header key; copies kept.

    Rows with a null key skip the join (they would all hash to one task), and
    the hot keys of the rest are salted.
    """
    keys = (
        header.select(F.col(spec.header_key).alias("_header_key"))
        .where(F.col("_header_key").isNotNull())
        .distinct()
    )
    key = F.col(spec.detail_key)
    unmatched = salted_join(detail.where(key.isNotNull()), keys, spec.detail_key, "_header_key", "left_anti", policy, hot)
    return unmatched.unionByName(detail.where(key.isNull()))


def matched_details(
    header: DataFrame,
    detail: DataFrame,
    spec: FormSpec = FormSpec(),
    policy: SkewPolicy = DEFAULT_POLICY,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner join of header rows to detail rows: header columns, then detail columns.

    The detail side is the large one; its hot form keys are salted.
    """
    detail = _detail_without_collisions(header, detail)
    joined = salted_join(detail, header, spec.detail_key, spec.header_key, "inner", policy, hot)
    return joined.select(*header.columns, *detail.columns)


def join_details(
    header: DataFrame,
    detail: DataFrame,
    spec: FormSpec = FormSpec(),
    policy: SkewPolicy = DEFAULT_POLICY,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join of each header row to its detail rows (``header_key = detail_key``).

    Every pair of matching rows appears (copies multiply); a header row with no
    detail row appears once with null detail columns; detail rows with a null or
    unmatched key are absent. Detail columns whose names collide with header
    columns get a ``_detail`` suffix.

    Written as an inner join plus the childless headers rather than as a left
    outer join: an outer join can only split its preserved side when a key is
    skewed, and here the skew is on the detail side.
    """
    detail = _detail_without_collisions(header, detail)
    hot = hot_keys(detail, spec.detail_key, policy) if hot is None else hot
    matched = matched_details(header, detail, spec, policy, hot)
    childless = childless_forms(header, detail, spec, hot.partitions).select(
        *header.columns,
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in detail.schema.fields],
    )
    return matched.unionByName(childless)


def restrict_to_keys(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``keys[key]``; Spark chooses how to join by the key set's size."""
    wanted = keys.select(F.col(key).alias("_restrict_key")).where(F.col("_restrict_key").isNotNull()).distinct()
    return df.join(wanted, F.col(column) == F.col("_restrict_key"), "left_semi")


def align(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join of frames that are each unique on ``keys``; keys are coalesced.

    A frame that lacks a key contributes nulls to that key's row.
    """
    if not frames:
        raise ValueError("nothing to align")
    return reduce(lambda a, b: a.join(b, on=list(keys), how="full"), frames)


# Equivalent SQL (DuckDB dialect).

# Header rows without any detail row.
CHILDLESS_FORMS_SQL = """
SELECT h.* FROM form_header h
WHERE NOT EXISTS (SELECT 1 FROM form_detail d WHERE d.QID1X0 = h.Q001X0)
"""

# Detail rows that belong to no header.
ORPHAN_DETAIL_ROWS_SQL = """
SELECT d.* FROM form_detail d
WHERE d.QID1X0 IS NULL OR NOT EXISTS (SELECT 1 FROM form_header h WHERE h.Q001X0 = d.QID1X0)
"""
