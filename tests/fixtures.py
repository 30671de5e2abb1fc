"""Small hand-built form tables that cover the edge cases of the summary.

All rows and labels are made up for the tests.
"""

import datetime as dt

from rxforms import schemas


def _header_row(pid, visit, key, gate, modified=None):
    stamp = modified or dt.datetime(2004, 1, 1, 9, 0, 0)
    return (key, pid, visit, gate, stamp, stamp, stamp, "clerk1", None)


def _detail_row(key, line, drug, status, reason, date):
    day = None if date is None else dt.date.fromisoformat(date)
    return (key, line, drug, status, reason, day, None, dt.datetime(2004, 6, 1, 8, 0, 0), None)


GOLDEN_HEADER = [
    _header_row("A", 1, 10, 1),
    _header_row("A", 2, 11, 1),
    _header_row("B", 1, 20, 0),
    _header_row("C", 1, 30, 1),
    _header_row(None, 1, 40, 1),
    _header_row("D", 1, 50, None),
    _header_row("E", 1, 60, 1),
    _header_row("F", 1, None, 1),
]

GOLDEN_DETAIL = [
    _detail_row(10, 1, "RX3", "1", "11", "2004-01-05"),
    _detail_row(10, 2, "RX1", "1", "11", "2004-01-05"),
    _detail_row(11, 3, "RX3", "1", "11", "2004-01-05"),
    _detail_row(11, 4, "RX1", "3", "20", "2004-02-01"),
    _detail_row(11, 5, "RX3", "5", "14", "2004-02-01"),
    _detail_row(11, 6, "RX2", "1", "11", "2004-02-01"),
    _detail_row(11, 7, "RX1", "4", "70", "2004-03-01"),
    _detail_row(11, 8, "RX3", "6", "16", "2004-03-01"),
    _detail_row(11, 9, "RX1", "2", "52", "2004-04-01"),
    _detail_row(11, 10, "RX1", "5", "12", "2004-05-01"),
    _detail_row(11, 11, "RX2", "5", None, "2004-05-01"),
    _detail_row(11, 12, "RX3", "5", "32", "2004-05-01"),
    _detail_row(20, 13, "RX1", "1", "11", "2004-01-05"),
    _detail_row(20, 14, "RX2", "4", "70", "2004-01-05"),
    _detail_row(40, 15, "RX1", "1", "11", "2004-01-05"),
    _detail_row(50, 16, "RX1", "1", "11", "2004-01-05"),
    _detail_row(60, 17, None, "1", "11", "2004-01-05"),
    _detail_row(60, 18, "RX1", "1", "11", "2004-01-05"),
    _detail_row(60, 19, "RX1", "3", "-3", None),
    _detail_row(60, 20, "RX1", "7", "11", "2004-06-01"),
    _detail_row(99, 21, "RX1", "1", "11", "2004-01-05"),
    _detail_row(None, 22, "RX1", "1", "11", "2004-01-05"),
]

STATUS_LABELS = {
    "1": "Started",
    "2": "Adjusted (not resumed)",
    "3": "Held",
    "4": "Resumed (hold)",
    "5": "Stopped",
    "6": "Resumed (stop)",
}

REASON_CODES = (
    ["-3", "0", "1", "2", "3"]
    + [str(c) for c in range(11, 17)]
    + [str(c) for c in range(20, 32)]
    + [str(c) for c in range(33, 43)]
    + ["50", "51", "52", "60", "70", "80", "81", "82", "83", "84", "90", "98"]
)
REASON_LABELS = {c: ("Completed" if c == "12" else f"Reason {c}") for c in REASON_CODES}
REASON_LABELS["11"] = "Reason 11 "


def golden_tables(spark):
    header = spark.createDataFrame(GOLDEN_HEADER, schemas.FORM_HEADER)
    detail = spark.createDataFrame(GOLDEN_DETAIL, schemas.FORM_DETAIL)
    return header, detail


def day(text):
    return dt.date.fromisoformat(text)


GOLDEN_SUMMARY = {
    ("A", day("2004-01-05")): (["RX3", "RX1"], None, None, None, None),
    ("A", day("2004-02-01")): (["RX2"], ["RX1"], ["RX3"], None, None),
    ("A", day("2004-03-01")): (None, None, None, ["RX1", "RX3"], None),
    ("A", day("2004-05-01")): (None, None, ["RX2", "RX3"], None, ["RX1"]),
    ("E", day("2004-01-05")): ([None, "RX1"], None, None, None, None),
}
