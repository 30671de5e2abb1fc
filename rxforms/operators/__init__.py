"""DataFrame operators: skew-aware joins, decoding, distinct lists, data-quality checks."""

from rxforms.operators.aggregates import collect_distinct, named_bucket, ordered_values
from rxforms.operators.decode import decode, decode_detail, decode_reason, decode_status
from rxforms.operators.joins import (
    align,
    childless_forms,
    join_details,
    matched_details,
    orphan_detail_rows,
)
from rxforms.operators.quality import detail_duplicates, unknown_code_counts, unknown_code_rows
from rxforms.operators.skew import SkewPolicy, hot_keys, salted_join
from rxforms.operators.versions import latest_versions

__all__ = [
    "SkewPolicy",
    "align",
    "childless_forms",
    "collect_distinct",
    "decode",
    "decode_detail",
    "decode_reason",
    "decode_status",
    "detail_duplicates",
    "hot_keys",
    "join_details",
    "latest_versions",
    "matched_details",
    "named_bucket",
    "ordered_values",
    "orphan_detail_rows",
    "salted_join",
    "unknown_code_counts",
    "unknown_code_rows",
]
