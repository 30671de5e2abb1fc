"""Ready-to-run jobs, one per published table, each taking a session and the
location of a study extract (a folder of Parquet tables named as in
``rxforms.schemas.TABLES``) and returning the result as a DataFrame.

Code books are validated when a job is built, so a broken book fails the job
before any result is produced.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rxforms import schemas
from rxforms.functions.predicates import (
    Bucket,
    BucketLabels,
    label_contains,
    resolve_labels,
    treatment_buckets,
)
from rxforms.operators import quality
from rxforms.operators.decode import decode_reason, decode_status
from rxforms.operators.joins import childless_forms, join_details, orphan_detail_rows
from rxforms.operators.versions import gate_edits, latest_versions
from rxforms.plans import doses, entry, extracts, forms, histories, landing, release, reports, summary, supply, survival
from rxforms.plans.dispensing import dispensing_gaps
from rxforms.plans.summary_history import summary_history
from rxforms.plans.upserts import CatalogTable, upsert_latest
from rxforms.plans.workspace import new_location
from rxforms.sources.codebooks import Codebook, codebook, sorted_codebook, validated_codebooks
from rxforms.sources.tables import FileSource, read_table
from rxforms.spec import FormSpec

SPEC = FormSpec()


@dataclass(frozen=True)
class Study:
    header: DataFrame
    detail: DataFrame
    status_book: Codebook
    reason_book: Codebook
    labels: BucketLabels


def open_study(spark: SparkSession, location: str, spec: FormSpec = SPEC) -> Study:
    """Read the form tables of an extract and validate both books in one job."""
    source = FileSource(location)
    books = validated_codebooks(
        spark,
        {
            "status": (
                read_table(spark, source, "dose_status_book"),
                (spec.started_code, spec.held_code, spec.stopped_code),
            ),
            "reason": (read_table(spark, source, "reason_book"), (spec.completed_code,)),
        },
    )
    status_book, reason_book = books["status"], books["reason"]
    return Study(
        header=read_table(spark, source, "form_header"),
        detail=read_table(spark, source, "form_detail"),
        status_book=status_book,
        reason_book=reason_book,
        labels=resolve_labels(status_book, reason_book, spec),
    )


def _bucket(study: Study, name: str) -> Bucket:
    return next(b for b in treatment_buckets(SPEC, study.labels) if b.name == name)


# --- code books -----------------------------------------------------------------


def status_codebook(spark: SparkSession, location: str) -> DataFrame:
    """The dose-status book as (code, status); fails on a null or repeated code."""
    return codebook(spark, read_table(spark, FileSource(location), "dose_status_book"), "status").frame


def reason_codebook(spark: SparkSession, location: str) -> DataFrame:
    """The reason book as (code, reason); fails on a null or repeated code."""
    return codebook(spark, read_table(spark, FileSource(location), "reason_book"), "reason").frame


def status_codebook_by_code(spark: SparkSession, location: str) -> DataFrame:
    """The dose-status book ordered by code as text."""
    book = codebook(spark, read_table(spark, FileSource(location), "dose_status_book"), "status")
    return sorted_codebook(book)


def resumption_labels(spark: SparkSession, location: str) -> DataFrame:
    """Each dose-status entry with whether its label marks a resumption (case-sensitive)."""
    book = codebook(spark, read_table(spark, FileSource(location), "dose_status_book"), "status")
    return book.frame.select(
        "code", "status", label_contains("status", SPEC.resumed_text).alias("has_resumed")
    )


# --- decoding and the decoded form ----------------------------------------------------


def detail_with_status(spark: SparkSession, location: str) -> DataFrame:
    """Every drug-change row with code_x and status from the dose-status book."""
    source = FileSource(location)
    book = codebook(spark, read_table(spark, source, "dose_status_book"), "status")
    return decode_status(read_table(spark, source, "form_detail"), book, SPEC)


def detail_with_reason(spark: SparkSession, location: str) -> DataFrame:
    """Every drug-change row with code_y and reason from the reason book."""
    source = FileSource(location)
    book = codebook(spark, read_table(spark, source, "reason_book"), "reason")
    return decode_reason(read_table(spark, source, "form_detail"), book, SPEC)


def forms_with_details(spark: SparkSession, location: str) -> DataFrame:
    """Each header left-joined to its drug-change rows (copies multiply, orphans dropped)."""
    source = FileSource(location)
    return join_details(read_table(spark, source, "form_header"), read_table(spark, source, "form_detail"), SPEC)


def forms_by_source_query(spark: SparkSession, location: str) -> DataFrame:
    """The same join, obtained as one statement run where the tables are stored."""
    return extracts.form_join_query(spark, FileSource(location))


def decoded_form(spark: SparkSession, location: str) -> DataFrame:
    """Headers with their drug-change rows and both decoded labels."""
    s = open_study(spark, location)
    return forms.decoded_form(s.header, s.detail, s.status_book, s.reason_book, SPEC)


def changes_projected(spark: SparkSession, location: str) -> DataFrame:
    """Participant, visit, drug and change date of every decoded row."""
    return forms.project_changes(decoded_form(spark, location), forms.change_columns(SPEC))


def _bucket_rows(spark: SparkSession, location: str, name: str) -> DataFrame:
    s = open_study(spark, location)
    rows = forms.changes_in(s.header, s.detail, s.status_book, s.reason_book, _bucket(s, name), SPEC)
    return rows.select(*forms.change_columns(SPEC))


def started_changes(spark: SparkSession, location: str) -> DataFrame:
    """First doses on counted forms, one row per decoded row."""
    return _bucket_rows(spark, location, "rx_on")


def held_changes(spark: SparkSession, location: str) -> DataFrame:
    """Temporary holds on counted forms, one row per decoded row."""
    return _bucket_rows(spark, location, "rx_held")


def resumed_changes(spark: SparkSession, location: str) -> DataFrame:
    """Resumptions (after a hold or a stop) on counted forms, one row per decoded row."""
    return _bucket_rows(spark, location, "rx_resumed")


def discontinued_changes(spark: SparkSession, location: str) -> DataFrame:
    """Stops on counted forms for any reason but completed follow-up (a missing reason included)."""
    return _bucket_rows(spark, location, "rx_discontinued")


def completed_changes(spark: SparkSession, location: str) -> DataFrame:
    """Stops on counted forms because follow-up was completed."""
    return _bucket_rows(spark, location, "rx_off")


def unbucketed_changes(spark: SparkSession, location: str) -> DataFrame:
    """Changes on counted forms that no summary bucket takes, with their status code and label."""
    s = open_study(spark, location)
    return forms.unbucketed_changes(s.header, s.detail, s.status_book, s.reason_book, s.labels, SPEC)


# --- summaries ----------------------------------------------------------------------------


def drugs_per_participant_date(spark: SparkSession, location: str) -> DataFrame:
    """Distinct drugs per participant and change date in first-seen order, gate and status ignored."""
    source = FileSource(location)
    return summary.drugs_per_date(
        read_table(spark, source, "form_header"), read_table(spark, source, "form_detail"), SPEC
    )


def held_drugs(spark: SparkSession, location: str) -> DataFrame:
    """The held bucket on its own: held drugs per participant and change date."""
    s = open_study(spark, location)
    return summary.named_bucket(s.header, s.detail, s.status_book, s.reason_book, _bucket(s, "rx_held"), SPEC)


def treatment_summary(spark: SparkSession, location: str) -> DataFrame:
    """The five drug lists per participant and change date."""
    s = open_study(spark, location)
    return summary.treatment_summary(s.header, s.detail, s.status_book, s.reason_book, s.labels, SPEC)


def treatment_summary_as_written(spark: SparkSession, location: str) -> DataFrame:
    """The summary with the legacy resumed test."""
    s = open_study(spark, location)
    return summary.treatment_summary_as_written(s.header, s.detail, s.status_book, s.reason_book, s.labels, SPEC)


def treatment_summary_current(spark: SparkSession, location: str) -> DataFrame:
    """The summary over the latest saved version of each form."""
    s = open_study(spark, location)
    return summary.treatment_summary_current(s.header, s.detail, s.status_book, s.reason_book, s.labels, SPEC)


def treatment_summary_by_participant_key(spark: SparkSession, location: str) -> DataFrame:
    """The summary keyed by the normalized participant id."""
    s = open_study(spark, location)
    return summary.treatment_summary_by_participant_key(
        s.header, s.detail, s.status_book, s.reason_book, s.labels, SPEC
    )


def aligned_buckets(spark: SparkSession, location: str) -> DataFrame:
    """The summary assembled from five separately built buckets by full outer joins."""
    s = open_study(spark, location)
    return summary.align_buckets(s.header, s.detail, s.status_book, s.reason_book, s.labels, SPEC)


def treatment_change_events(spark: SparkSession, location: str) -> DataFrame:
    """One row per drug in each bucket list, with its 1-based position."""
    return summary.treatment_change_events(treatment_summary(spark, location), SPEC)


def summary_members(spark: SparkSession, location: str) -> DataFrame:
    """(participant, date, bucket, drug) for every drug in the summary's lists."""
    s = open_study(spark, location)
    buckets = treatment_buckets(SPEC, s.labels)
    lines = summary.first_lines(s.header, s.detail, buckets, SPEC, s.status_book, s.reason_book)
    return summary.bucket_members(lines, [b.name for b in buckets], SPEC)


def drug_bucket_participants(spark: SparkSession, location: str) -> DataFrame:
    """Participants and participant-dates per drug and bucket."""
    return reports.drug_bucket_participants(summary_members(spark, location), SPEC)


def approx_participants_per_drug(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct participants per drug and bucket (HyperLogLog++, 1% standard error)."""
    return reports.approx_participants_per_drug(summary_members(spark, location), SPEC)


def monthly_change_counts(spark: SparkSession, location: str) -> DataFrame:
    """Summary rows and listed drugs per calendar month and bucket."""
    return reports.monthly_change_counts(treatment_summary(spark, location), SPEC)


def stop_reasons_by_drug(spark: SparkSession, location: str) -> DataFrame:
    """Stops on counted forms per drug and reason label: participant-dates and participants."""
    s = open_study(spark, location)
    return reports.stop_reasons_by_drug(s.header, s.detail, s.status_book, s.reason_book, s.labels, SPEC)


def last_change_per_drug(spark: SparkSession, location: str) -> DataFrame:
    """Per participant and drug, the latest change date and the buckets on it."""
    return reports.last_change_per_drug(summary_members(spark, location), SPEC)


def entry_lag_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Per change year, row count and approximate median and 90th percentile of entry lag in days."""
    return reports.entry_lag_quantiles(read_table(spark, FileSource(location), "form_detail"), SPEC)


# --- treatment histories ----------------------------------------------------------------------


def _bucket_changes(s: Study) -> DataFrame:
    return histories.bucket_changes(s.header, s.detail, s.status_book, s.reason_book, s.labels, SPEC)


def treatment_episodes(spark: SparkSession, location: str) -> DataFrame:
    """On-treatment intervals per participant and drug, rebuilt from the changes."""
    return histories.treatment_episodes(histories.change_days(_bucket_changes(open_study(spark, location))))


def regimen_timeline(spark: SparkSession, location: str) -> DataFrame:
    """The combination of drugs each participant was on, one row per period."""
    return histories.regimen_timeline(histories.change_days(_bucket_changes(open_study(spark, location))))


def _observed_spells(s: Study) -> DataFrame:
    return histories.observed_spells(histories.change_days(_bucket_changes(s)), s.header, SPEC)


def drugs_on_by_day(spark: SparkSession, location: str) -> DataFrame:
    """Participants on each drug on each day."""
    return histories.drugs_on_by_day(_observed_spells(open_study(spark, location)))


def treatment_adherence(spark: SparkSession, location: str) -> DataFrame:
    """Days on each drug and the share of them that dispensed supplies cover."""
    medications = read_table(spark, FileSource(location), "medications")
    return supply.treatment_adherence(_observed_spells(open_study(spark, location)), medications)


def dispensing_last_change(spark: SparkSession, location: str) -> DataFrame:
    """Every dispensing with the latest change of that drug before it."""
    medications = read_table(spark, FileSource(location), "medications")
    return supply.last_changes(medications, _bucket_changes(open_study(spark, location)))


def discontinuation_curve(spark: SparkSession, location: str) -> DataFrame:
    """Per drug, the estimated share of participants still on it after each day."""
    s = open_study(spark, location)
    return survival.discontinuation_curve(survival.time_to_stop(histories.change_days(_bucket_changes(s)), s.header, SPEC))


def interruption_rates(spark: SparkSession, location: str) -> DataFrame:
    """Per drug and reason, how often it interrupts treatment."""
    s = open_study(spark, location)
    return histories.interruption_rates(s.header, s.detail, s.status_book, s.reason_book, s.labels, SPEC)


def dose_adjustments(spark: SparkSession, location: str) -> DataFrame:
    """Recorded dose changes with the dose before and after."""
    source = FileSource(location)
    return doses.dose_adjustments(read_table(spark, source, "form_header"), read_table(spark, source, "form_detail"), SPEC)


def summary_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Write the summary's history as a table below the checkpoint folder and return it."""
    s = open_study(spark, location)
    target = new_location(spark, "summary_history")
    history = summary_history(s.header, s.detail, s.status_book, s.reason_book, s.labels, SPEC)
    history.write.parquet(target)
    return spark.read.schema(history.schema).parquet(target)


# --- data quality ----------------------------------------------------------------------------


def orphan_rows(spark: SparkSession, location: str) -> DataFrame:
    """Drug-change rows of no form (null or unmatched key), to quarantine."""
    source = FileSource(location)
    return orphan_detail_rows(
        read_table(spark, source, "form_header"), read_table(spark, source, "form_detail"), SPEC
    )


def forms_without_details(spark: SparkSession, location: str) -> DataFrame:
    """Header rows that have no drug-change row."""
    source = FileSource(location)
    header = read_table(spark, source, "form_header")
    return childless_forms(header, read_table(spark, source, "form_detail"), SPEC)


def unknown_codes(spark: SparkSession, location: str) -> DataFrame:
    """Status and reason codes that no book decodes, with their row counts."""
    s = open_study(spark, location)
    return quality.unknown_code_counts(s.detail, s.status_book, s.reason_book, SPEC)


def undecodable_rows(spark: SparkSession, location: str) -> DataFrame:
    """Drug-change rows to quarantine because a code cannot be decoded."""
    s = open_study(spark, location)
    return quality.unknown_code_rows(s.detail, s.status_book, s.reason_book, SPEC)


def participant_spellings(spark: SparkSession, location: str) -> DataFrame:
    """Participant ids typed in more than one way."""
    return quality.participant_spelling_variants(read_table(spark, FileSource(location), "form_header"), SPEC)


def status_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Drug changes that contradict the change before them."""
    source = FileSource(location)
    return entry.status_conflicts(read_table(spark, source, "form_header"), read_table(spark, source, "form_detail"), SPEC)


def entry_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Each clerk's form entries, grouped into sessions."""
    return entry.entry_sessions(read_table(spark, FileSource(location), "form_header"), SPEC)


def repeated_detail_rows(spark: SparkSession, location: str) -> DataFrame:
    """Drug-change rows that occur more than once, with their number of copies."""
    return quality.detail_duplicates(read_table(spark, FileSource(location), "form_detail"))


def forms_with_gate_edits(spark: SparkSession, location: str) -> DataFrame:
    """Forms whose saved versions disagree on the gate."""
    return gate_edits(read_table(spark, FileSource(location), "form_header"), SPEC)


def latest_forms(spark: SparkSession, location: str) -> DataFrame:
    """The latest saved version of each form header."""
    return latest_versions(read_table(spark, FileSource(location), "form_header"), SPEC)


# --- extracts ------------------------------------------------------------------------------------


def dictionary_in_display_order(spark: SparkSession, location: str) -> DataFrame:
    """The data dictionary ordered by kind, then display position."""
    return extracts.ordered_dictionary(read_table(spark, FileSource(location), "form_dictionary"))


def dispensing_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Dispensings, participants, units and days of supply per month and drug."""
    return reports.monthly_dispensing(read_table(spark, FileSource(location), "medications"))


def gaps_between_dispensings(spark: SparkSession, location: str) -> DataFrame:
    """Per dispensing, the next dispensing of the same drug and the gap after its supply ends."""
    return dispensing_gaps(read_table(spark, FileSource(location), "medications"))


def medication_table(spark: SparkSession, location: str) -> DataFrame:
    """The whole medication table, read with its declared schema."""
    return read_table(spark, FileSource(location), "medications")


def medication_extract(spark: SparkSession, location: str) -> DataFrame:
    """Land the medication table under the session's checkpoint folder.

    Files are split by Spark's file scan already; a record-key range split
    (``RangeSplit``) is for database sources, where it opens parallel reads.
    """
    target = new_location(spark, "medications")
    return extracts.land_medications(spark, FileSource(location), target)


def deidentified_release(spark: SparkSession, location: str, secret: bytes | None = None) -> DataFrame:
    """Write drug changes and dispensings under pseudonyms below the checkpoint folder and return them.

    Releases made with one ``secret`` can be linked with each other. Without
    one, a new secret is drawn and forgotten, so nobody can link the release.
    """
    s = open_study(spark, location)
    medications = read_table(spark, FileSource(location), "medications")
    target = new_location(spark, "release")
    rows = release.deidentified_release(
        s.header, s.detail, medications, s.status_book, s.reason_book, secret or secrets.token_bytes(32), SPEC
    )
    rows.write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def study_landing(spark: SparkSession, location: str) -> DataFrame:
    """Land all study tables below the checkpoint folder and count what the copies hold."""
    copy = landing.land_study(spark, FileSource(location), new_location(spark, "landed"))
    return landing.column_counts(spark, copy)


def current_forms(spark: SparkSession, location: str) -> DataFrame:
    """Upsert the header extract into a fresh current-forms table and return the table."""
    table = CatalogTable(new_location(spark, "current_forms"), (SPEC.header_key,), schemas.FORM_HEADER, 16)
    upsert_latest(spark, table, read_table(spark, FileSource(location), "form_header"), SPEC)
    return table.table(spark)
