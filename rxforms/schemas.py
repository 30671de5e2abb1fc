"""Declared schemas of the input tables.

Jobs read with these schemas instead of inferring them, so a source whose column
types drift fails at the scan instead of producing silently different joins.
"""

from __future__ import annotations

from pyspark.sql import types as T

FORM_HEADER = T.StructType(
    [
        T.StructField("Q001X0", T.LongType()),
        T.StructField("PID", T.StringType()),
        T.StructField("VisitID", T.IntegerType()),
        T.StructField("Q002X0", T.IntegerType()),
        T.StructField("report_datetime", T.TimestampNTZType()),
        T.StructField("created", T.TimestampNTZType()),
        T.StructField("modified", T.TimestampNTZType()),
        T.StructField("user_created", T.StringType()),
        T.StructField("form_comment", T.StringType()),
    ]
)

FORM_DETAIL = T.StructType(
    [
        T.StructField("QID1X0", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("rx_code", T.StringType()),
        T.StructField("Q001A2", T.StringType()),
        T.StructField("rx_modification_reason", T.StringType()),
        T.StructField("rx_modification_date", T.DateType()),
        T.StructField("rx_dose", T.StringType()),
        T.StructField("entered_at", T.TimestampNTZType()),
        T.StructField("rx_comment", T.StringType()),
    ]
)

MEDICATIONS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("PID", T.StringType()),
        T.StructField("dispensed_at", T.TimestampNTZType()),
        T.StructField("rx_code", T.StringType()),
        T.StructField("dose_mg", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("days_supply", T.IntegerType()),
        T.StructField("pharmacy_site", T.StringType()),
        T.StructField("dispensed_by", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

FORM_DICTIONARY = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("DICTTYPE", T.StringType()),
        T.StructField("SHOWORDER", T.IntegerType()),
        T.StructField("FIELDNAME", T.StringType()),
        T.StructField("prompt", T.StringType()),
        T.StructField("DATATYPE", T.StringType()),
    ]
)

DOSE_STATUS_BOOK = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("status", T.StringType())]
)

REASON_BOOK = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("reason", T.StringType())]
)

TABLES = {
    "form_header": FORM_HEADER,
    "form_detail": FORM_DETAIL,
    "medications": MEDICATIONS,
    "form_dictionary": FORM_DICTIONARY,
    "dose_status_book": DOSE_STATUS_BOOK,
    "reason_book": REASON_BOOK,
}
