"""Batch jobs that read an extract folder and write tables to an output folder.

``build_decoded_form`` writes the decoded form and, alongside it, the rows
that cannot enter it: drug-change rows of no known form and rows whose codes
the books cannot decode. ``build_treatment_summary`` writes the summary,
replacing the previous one, in the partitioned table that the streaming
summary keeps current (``rxforms.plans.upserts.CatalogTable``).
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rxforms.functions.predicates import treatment_buckets
from rxforms.operators import quality
from rxforms.operators.decode import decode_detail
from rxforms.operators.joins import join_details, orphan_detail_rows
from rxforms.operators.skew import DEFAULT_POLICY, SkewPolicy, hot_keys
from rxforms.plans.catalog import SPEC, open_study
from rxforms.plans.summary import drug_lists_from, first_lines
from rxforms.plans.upserts import BUCKET_COLUMN, CatalogTable
from rxforms.spec import FormSpec
from rxforms.streaming.jobs import summary_tables


def build_decoded_form(
    spark: SparkSession,
    source: str,
    target: str,
    spec: FormSpec = SPEC,
    policy: SkewPolicy = DEFAULT_POLICY,
) -> dict[str, str]:
    """Write ``decoded_form`` and the quarantine tables under ``target``; returns their paths.

    The tables must not exist yet: this job never replaces earlier output.
    """
    study = open_study(spark, source, spec)
    hot = hot_keys(study.detail, spec.detail_key, policy)
    decoded_detail = decode_detail(study.detail, study.status_book, study.reason_book, spec)
    paths = {
        "decoded_form": f"{target}/decoded_form",
        "orphan_detail_rows": f"{target}/quarantine/orphan_detail_rows",
        "undecodable_detail_rows": f"{target}/quarantine/undecodable_detail_rows",
    }
    join_details(study.header, decoded_detail, spec, policy, hot).write.mode("errorifexists").parquet(
        paths["decoded_form"]
    )
    orphan_detail_rows(study.header, study.detail, spec, policy, hot).write.mode("errorifexists").parquet(
        paths["orphan_detail_rows"]
    )
    quality.unknown_code_rows(study.detail, study.status_book, study.reason_book, spec).write.mode(
        "errorifexists"
    ).parquet(paths["undecodable_detail_rows"])
    return paths


def build_treatment_summary(
    spark: SparkSession, source: str, target: str, spec: FormSpec = SPEC, num_buckets: int = 64
) -> tuple[CatalogTable, str]:
    """Write the treatment summary below ``target``, keyed by participant and date; returns the table and its folder.

    The previous summary stays readable until the new one is complete. The first
    line numbers behind it are written to ``target``/first_lines, so a
    streaming job can continue from this table.
    """
    study = open_study(spark, source, spec)
    buckets = treatment_buckets(spec, study.labels)
    tables = summary_tables(target, buckets, spec, num_buckets)
    lines = tables.first_lines.with_bucket(
        first_lines(study.header, study.detail, buckets, spec, study.status_book, study.reason_book)
    )
    merged = lines.groupBy(BUCKET_COLUMN, spec.participant, spec.change_date, spec.drug).agg(
        *[F.min(n).alias(n) for n in tables.names]
    )
    tables.first_lines.replace_buckets(merged, whole=True)
    stored = tables.first_lines.read_all(spark)
    summary = drug_lists_from(stored, list(tables.names), spec, extra_keys=(BUCKET_COLUMN,))
    return tables.summary, tables.summary.replace_buckets(summary, whole=True)
