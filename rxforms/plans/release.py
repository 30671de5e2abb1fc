"""Drug changes and dispensings prepared for researchers outside the study."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxforms.operators.decode import decode_detail
from rxforms.plans.histories import counted_forms, respelled
from rxforms.sources.codebooks import Codebook
from rxforms.spec import FormSpec


def with_pseudonyms(participants: DataFrame, secret: bytes) -> DataFrame:
    """``participants`` with ``participant_code``, a keyed digest (HMAC-SHA-256) of ``participant``.

    The same participant and secret always give the same code; without the
    secret a code can't be traced back. The secret travels with the tasks only.
    As a literal in an expression it would show in query plans and event logs.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [hmac.new(secret, p.encode(), hashlib.sha256).hexdigest() for p in batch.column("participant").to_pylist()]
            yield batch.append_column("participant_code", pa.array(codes, pa.string()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in participants.schema)
    return participants.mapInArrow(encode, f"{schema}, participant_code string")


def deidentified_release(
    header: DataFrame,
    detail: DataFrame,
    medications: DataFrame,
    status_book: Codebook,
    reason_book: Codebook,
    secret: bytes,
    spec: FormSpec = FormSpec(),
) -> DataFrame:
    """One row per drug change on a counted form and per dispensing, without anything that names a person.

    Participants have pseudonyms, and dates are days since the participant's
    earliest one. Staff, record keys and free text are left out. Repeated
    drug-change rows count once; rows without a participant or a known date
    are left out.
    """
    known = F.col("date").isNotNull() & (F.col("date") != F.lit(spec.placeholder_date))
    changes = (
        decode_detail(detail.distinct(), status_book, reason_book, spec)
        .join(counted_forms(header, spec), F.col(spec.detail_key) == F.col("form_key"))
        .select(
            "participant",
            F.lit("change").alias("kind"),
            F.col(spec.change_date).alias("date"),
            respelled(spec.drug).alias("drug"),
            F.col(spec.status).alias("status"),
            F.col(spec.reason).alias("reason"),
            F.lit(None).cast("int").alias("quantity"),
            F.lit(None).cast("int").alias("days_supply"),
        )
    )
    dispensings = medications.where(F.col("PID").isNotNull()).select(
        respelled("PID").alias("participant"),
        F.lit("dispensing").alias("kind"),
        F.col("dispensed_at").cast("date").alias("date"),
        respelled("rx_code").alias("drug"),
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("string").alias("reason"),
        "quantity",
        "days_supply",
    )
    rows = changes.unionByName(dispensings).where(known)
    people = with_pseudonyms(rows.groupBy("participant").agg(F.min("date").alias("first_date")), secret)
    return rows.join(people, "participant").select(
        "participant_code",
        "kind",
        F.date_diff("date", "first_date").alias("day"),
        "drug",
        "status",
        "reason",
        "quantity",
        "days_supply",
    )
