"""Every job with an exact answer equals its equivalent SQL run in DuckDB."""

import os
from collections import Counter

import pytest

from rxforms.operators import joins, quality, versions
from rxforms.plans import catalog, dispensing, extracts, forms, reports, summary
from rxforms.sources import codebooks
from tests.conftest import data_root, duck, duck_rows, spark_rows

CASES = {
    "status_codebook": (catalog.status_codebook, codebooks.STATUS_BOOK_SQL),
    "reason_codebook": (catalog.reason_codebook, codebooks.REASON_BOOK_SQL),
    "sorted_codebook": (catalog.status_codebook_by_code, codebooks.SORTED_STATUS_BOOK_SQL),
    "label_contains": (catalog.resumption_labels, codebooks.RESUMPTION_LABELS_SQL),
    "decode_status": (catalog.detail_with_status, forms.DECODE_STATUS_SQL),
    "decode_reason": (catalog.detail_with_reason, forms.DECODE_REASON_SQL),
    "join_details": (catalog.forms_with_details, forms.JOIN_DETAILS_SQL),
    "query_scan": (catalog.forms_by_source_query, extracts.FORM_JOIN_REFERENCE_SQL),
    "decoded_form": (catalog.decoded_form, forms.DECODED_FORM_SQL),
    "project_changes": (catalog.changes_projected, forms.PROJECT_CHANGES_SQL),
    "filter_started": (catalog.started_changes, forms.STARTED_CHANGES_SQL),
    "filter_held": (catalog.held_changes, forms.HELD_CHANGES_SQL),
    "filter_resumed": (catalog.resumed_changes, forms.RESUMED_CHANGES_SQL),
    "filter_discontinued": (catalog.discontinued_changes, forms.DISCONTINUED_CHANGES_SQL),
    "filter_completed": (catalog.completed_changes, forms.COMPLETED_CHANGES_SQL),
    "unbucketed_changes": (catalog.unbucketed_changes, forms.UNBUCKETED_CHANGES_SQL),
    "collect_distinct": (catalog.drugs_per_participant_date, summary.DRUGS_PER_DATE_SQL),
    "named_bucket": (catalog.held_drugs, summary.HELD_DRUGS_SQL),
    "treatment_summary": (catalog.treatment_summary, summary.TREATMENT_SUMMARY_SQL),
    "treatment_summary_as_written": (catalog.treatment_summary_as_written, summary.TREATMENT_SUMMARY_AS_WRITTEN_SQL),
    "treatment_summary_current": (catalog.treatment_summary_current, summary.TREATMENT_SUMMARY_CURRENT_SQL),
    "align_buckets": (catalog.aligned_buckets, summary.TREATMENT_SUMMARY_SQL),
    "treatment_summary_by_participant_key": (
        catalog.treatment_summary_by_participant_key,
        summary.TREATMENT_SUMMARY_BY_PARTICIPANT_KEY_SQL,
    ),
    "treatment_change_events": (catalog.treatment_change_events, summary.TREATMENT_CHANGE_EVENTS_SQL),
    "drug_bucket_participants": (catalog.drug_bucket_participants, reports.DRUG_BUCKET_PARTICIPANTS_SQL),
    "monthly_change_counts": (catalog.monthly_change_counts, reports.MONTHLY_CHANGE_COUNTS_SQL),
    "stop_reasons_by_drug": (catalog.stop_reasons_by_drug, reports.STOP_REASONS_BY_DRUG_SQL),
    "last_change_per_drug": (catalog.last_change_per_drug, reports.LAST_CHANGE_PER_DRUG_SQL),
    "orphan_detail_rows": (catalog.orphan_rows, joins.ORPHAN_DETAIL_ROWS_SQL),
    "childless_forms": (catalog.forms_without_details, joins.CHILDLESS_FORMS_SQL),
    "unknown_code_counts": (catalog.unknown_codes, quality.UNKNOWN_CODE_COUNTS_SQL),
    "detail_duplicates": (catalog.repeated_detail_rows, quality.DETAIL_DUPLICATES_SQL),
    "undecodable_detail_rows": (catalog.undecodable_rows, quality.UNDECODABLE_DETAIL_ROWS_SQL),
    "participant_spelling_variants": (catalog.participant_spellings, quality.PARTICIPANT_SPELLING_VARIANTS_SQL),
    "latest_form_versions": (catalog.latest_forms, versions.LATEST_VERSIONS_SQL),
    "gate_edits": (catalog.forms_with_gate_edits, versions.GATE_EDITS_SQL),
    "ordered_dictionary": (catalog.dictionary_in_display_order, extracts.ORDERED_DICTIONARY_SQL),
    "medication_extract": (catalog.medication_extract, extracts.MEDICATIONS_SQL),
    "table_scan": (catalog.medication_table, extracts.MEDICATIONS_SQL),
    "monthly_dispensing": (catalog.dispensing_by_month, reports.MONTHLY_DISPENSING_SQL),
    "dispensing_gaps": (catalog.gaps_between_dispensings, dispensing.DISPENSING_GAPS_SQL),
}

ORDERED = {"sorted_codebook": (0,), "ordered_dictionary": (1, 2)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, name, scale):
    location = os.path.join(data_root(), scale)
    job, sql = CASES[name]
    got = spark_rows(job(spark, location))
    want = duck_rows(duck(location), sql)
    assert len(got) == len(want)
    assert Counter(got) == Counter(want)
    if name in ORDERED:
        idx = ORDERED[name]
        assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in want]
