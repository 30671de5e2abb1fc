"""Dispensing gaps across months, against a direct per-history computation.

The dispensing rows are made up for the test: one participant's drug history
holds most rows, over several months, with some codes in lower case.
"""

import datetime as dt

import pandas as pd

from rxforms import schemas
from rxforms.plans.dispensing import dispensing_gaps


def direct(rows):
    pdf = pd.DataFrame(rows, columns=schemas.MEDICATIONS.fieldNames())
    pdf = pdf[pdf.PID.notna() & pdf.rx_code.notna() & pdf.dispensed_at.notna()]
    pdf = pdf[pdf.quantity.isna() | (pdf.quantity > 0)]
    pdf["drug"] = pdf.rx_code.str.strip().str.upper()
    pdf = pdf.sort_values(["PID", "drug", "dispensed_at", "record_id"])
    out = {}
    for _, g in pdf.groupby(["PID", "drug"], sort=False):
        recs = list(g.itertuples(index=False))
        for i, r in enumerate(recs):
            nxt = recs[i + 1].dispensed_at if i + 1 < len(recs) else None
            end = r.dispensed_at.date() + dt.timedelta(days=0 if pd.isna(r.days_supply) else int(r.days_supply))
            gap = None if nxt is None else (nxt.date() - end).days
            out[r.record_id] = (nxt, gap)
    return out


def test_gaps_across_months(spark):
    start = dt.datetime(2020, 1, 1, 9, 0)
    rows = []
    for i in range(300):
        # one long history, with a return and a repeated timestamp
        rows.append((i, "P1", start + dt.timedelta(days=i // 2), "qlv " if i % 50 == 9 else "QLV", 300.0, -5 if i == 7 else 30, 28, "S1", "u", None))
    for i in range(300, 320):
        rows.append((i, f"P{i % 4}", start + dt.timedelta(days=i), "KVN", 150.0, 10, 14, "S2", "u", None))
    rows.append((400, None, start, "QLV", 300.0, 30, 28, "S1", "u", None))
    rows.append((401, "P9", start, None, 300.0, 30, None, "S1", "u", None))
    rows.append((402, "P9", start, "ZMT", None, None, None, "S1", "u", None))
    meds = spark.createDataFrame(rows, schemas.MEDICATIONS)
    expected = direct(rows)
    got = {r["record_id"]: (r["next_dispensed_at"], r["gap_days"]) for r in dispensing_gaps(meds).collect()}
    assert got == expected
