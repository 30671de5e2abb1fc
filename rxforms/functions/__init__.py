"""Column expressions used by the form jobs."""

from rxforms.functions.predicates import (
    Bucket,
    BucketLabels,
    as_written_buckets,
    bucket_condition,
    gate_open,
    is_completed,
    is_discontinued,
    is_held,
    is_resumed,
    is_started,
    label_contains,
    resolve_labels,
    treatment_buckets,
)

__all__ = [
    "Bucket",
    "BucketLabels",
    "as_written_buckets",
    "bucket_condition",
    "gate_open",
    "is_completed",
    "is_discontinued",
    "is_held",
    "is_resumed",
    "is_started",
    "label_contains",
    "resolve_labels",
    "treatment_buckets",
]
