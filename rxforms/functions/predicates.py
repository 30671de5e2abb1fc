"""Predicates that sort decoded drug changes into the summary's buckets.

A drug change counts only on a *counted* form, one whose gate column equals the
open value (1). The dose-status label then decides the bucket:

  rx_on            status is the label of the "first dose" code
  rx_held          status is the label of the "held" code
  rx_resumed       status contains the resumption text (case-sensitive)
  rx_off           status is the "stopped" label and the reason is the
                   "follow-up completed" label
  rx_discontinued  status is the "stopped" label and the reason is anything
                   else, including a missing reason

Labels are compared exactly, as the books store them. A bucket is a set of
*terms*, each a pair of a condition on the form header and a condition on the
decoded drug-change row; a row belongs to the bucket when its form and the row
satisfy both halves of at least one term. Keeping the two halves apart lets the
summary reduce the drug-change rows before joining them to their forms.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxforms.sources.codebooks import Codebook
from rxforms.spec import FormSpec


def label_contains(column: str | Column, text: str, regex: bool = False) -> Column:
    """Case-sensitive, unanchored search of ``text`` in a label; null in, null out."""
    col = F.col(column) if isinstance(column, str) else column
    return col.rlike(text) if regex else col.contains(text)


@dataclass(frozen=True)
class BucketLabels:
    """The labels the bucket tests compare with, looked up from the two books."""

    started: str | None
    held: str | None
    stopped: str | None
    completed: str | None
    resumed_text: str


def resolve_labels(status_book: Codebook, reason_book: Codebook, spec: FormSpec) -> BucketLabels:
    status = status_book.labels_for([spec.started_code, spec.held_code, spec.stopped_code])
    reason = reason_book.labels_for([spec.completed_code])
    return BucketLabels(
        started=status[spec.started_code],
        held=status[spec.held_code],
        stopped=status[spec.stopped_code],
        completed=reason[spec.completed_code],
        resumed_text=spec.resumed_text,
    )


def _equals(column: str, label: str | None) -> Column:
    return F.lit(False) if label is None else (F.col(column) == F.lit(label))


def gate_open(spec: FormSpec) -> Column:
    return F.col(spec.gate) == F.lit(spec.gate_open)


def started_row(spec: FormSpec, labels: BucketLabels) -> Column:
    return _equals(spec.status, labels.started)


def held_row(spec: FormSpec, labels: BucketLabels) -> Column:
    return _equals(spec.status, labels.held)


def resumed_row(spec: FormSpec, labels: BucketLabels) -> Column:
    return label_contains(spec.status, labels.resumed_text)


def completed_row(spec: FormSpec, labels: BucketLabels) -> Column:
    return _equals(spec.status, labels.stopped) & _equals(spec.reason, labels.completed)


def discontinued_row(spec: FormSpec, labels: BucketLabels) -> Column:
    stopped = _equals(spec.status, labels.stopped)
    if labels.completed is None:
        return stopped
    # A missing reason is "anything but completed": negate the null-safe equality.
    return stopped & ~F.col(spec.reason).eqNullSafe(F.lit(labels.completed))


def is_started(spec: FormSpec, labels: BucketLabels) -> Column:
    return gate_open(spec) & started_row(spec, labels)


def is_held(spec: FormSpec, labels: BucketLabels) -> Column:
    return gate_open(spec) & held_row(spec, labels)


def is_resumed(spec: FormSpec, labels: BucketLabels) -> Column:
    return gate_open(spec) & resumed_row(spec, labels)


def is_discontinued(spec: FormSpec, labels: BucketLabels) -> Column:
    return gate_open(spec) & discontinued_row(spec, labels)


def is_completed(spec: FormSpec, labels: BucketLabels) -> Column:
    return gate_open(spec) & completed_row(spec, labels)


@dataclass(frozen=True)
class Bucket:
    """A named bucket: a row belongs when some (form condition, row condition) term holds."""

    name: str
    terms: tuple[tuple[Column, Column], ...]


def bucket_condition(bucket: Bucket) -> Column:
    """The bucket as one predicate over the decoded form (header and detail columns)."""
    parts = [F.coalesce(f, F.lit(False)) & F.coalesce(r, F.lit(False)) for f, r in bucket.terms]
    return reduce(lambda a, b: a | b, parts)


def treatment_buckets(spec: FormSpec, labels: BucketLabels) -> list[Bucket]:
    """The five buckets of the treatment summary, in output column order."""
    gate = gate_open(spec)
    return [
        Bucket("rx_on", ((gate, started_row(spec, labels)),)),
        Bucket("rx_held", ((gate, held_row(spec, labels)),)),
        Bucket("rx_discontinued", ((gate, discontinued_row(spec, labels)),)),
        Bucket("rx_resumed", ((gate, resumed_row(spec, labels)),)),
        Bucket("rx_off", ((gate, completed_row(spec, labels)),)),
    ]


def as_written_buckets(spec: FormSpec, labels: BucketLabels) -> list[Bucket]:
    """The summary buckets with the legacy resumed test.

    That test compared the gate with ``1 & is_resumed`` because of operator
    precedence, which also admits every non-resumed change on a form whose gate
    is 0. The other four buckets are unchanged.
    """
    buckets = treatment_buckets(spec, labels)
    resumed = F.coalesce(resumed_row(spec, labels), F.lit(False))
    closed = F.col(spec.gate) == F.lit(0)
    as_written = Bucket("rx_resumed", ((gate_open(spec), resumed), (closed, ~resumed)))
    return [as_written if b.name == "rx_resumed" else b for b in buckets]
