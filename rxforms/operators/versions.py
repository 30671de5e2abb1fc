"""Form versions: the extract holds every saved version of a form header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforms.spec import FormSpec


def latest_versions(header: DataFrame, spec: FormSpec = FormSpec()) -> DataFrame:
    """One row per form key: the version with the greatest ``modified``.

    Rows sharing key and ``modified`` are copies, so the choice is fixed; the
    remaining columns only break ties deterministically. Implemented as a max
    over a struct rather than a window, so copies and versions of one form are
    reduced inside each task before the shuffle.
    """
    others = [c for c in header.columns if c not in (spec.header_key, spec.modified)]
    latest = header.groupBy(spec.header_key).agg(
        F.max(F.struct(spec.modified, *others)).alias("_latest")
    )
    return latest.select(
        *[F.col(spec.header_key) if c == spec.header_key else F.col(f"_latest.{c}").alias(c) for c in header.columns]
    )


# Equivalent SQL (DuckDB dialect): the latest saved version of each form.
LATEST_VERSIONS_SQL = """
SELECT * FROM form_header
QUALIFY row_number() OVER (PARTITION BY Q001X0 ORDER BY modified DESC) = 1
"""


def gate_edits(header: DataFrame, spec: FormSpec = FormSpec()) -> DataFrame:
    """Forms whose saved versions disagree on the gate, with the first and the latest gate.

    These are the forms for which the summary over all versions and the summary
    over the latest version can differ. One row per form key: participant and
    gate of the earliest and of the latest version, and the number of distinct
    versions (by ``modified``). Computed in one aggregation over the few
    columns it needs.
    """
    versions = header.select(spec.header_key, spec.modified, spec.participant, spec.gate)
    per_form = versions.groupBy(spec.header_key).agg(
        F.min(F.struct(spec.modified, spec.gate)).alias("_first"),
        F.max(F.struct(spec.modified, spec.gate, spec.participant)).alias("_last"),
        F.countDistinct(spec.modified).alias("n_versions"),
        F.countDistinct(F.coalesce(F.col(spec.gate).cast("string"), F.lit("null"))).alias("_gates"),
    )
    return per_form.where(F.col("_gates") > 1).select(
        spec.header_key,
        F.col(f"_last.{spec.participant}").alias(spec.participant),
        F.col(f"_first.{spec.gate}").alias("first_gate"),
        F.col(f"_last.{spec.gate}").alias("latest_gate"),
        "n_versions",
    )


# Forms whose versions disagree on the gate.
GATE_EDITS_SQL = """
SELECT Q001X0,
       arg_max_null(PID, (modified, Q002X0, PID)) AS PID,
       arg_min_null(Q002X0, (modified, Q002X0)) AS first_gate,
       arg_max_null(Q002X0, (modified, Q002X0, PID)) AS latest_gate,
       count(DISTINCT modified) AS n_versions
FROM form_header
GROUP BY Q001X0
HAVING count(DISTINCT coalesce(CAST(Q002X0 AS VARCHAR), 'null')) > 1
"""
