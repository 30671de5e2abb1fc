"""Treatment histories on hand-worked rows, and against equivalent SQL on whole extracts.

All rows are made up for the tests.
"""

import datetime as dt
import os
from collections import Counter

import pytest

from pyspark.sql import functions as F
from rxforms import schemas
from rxforms.functions.predicates import resolve_labels
from rxforms.operators import skew
from rxforms.plans import catalog, doses, entry, histories, history_sql, landing, release, summary, summary_history, supply, survival
from rxforms.sources.codebooks import codebook
from rxforms.sources.tables import FileSource, RangeSplit, read_table
from rxforms.spec import FormSpec
from tests.conftest import data_root, duck, duck_rows, spark_rows
from tests.fixtures import REASON_LABELS, STATUS_LABELS, day

SPEC = FormSpec()
CASES = {
    "regimen_timeline": history_sql.REGIMEN_TIMELINE_SQL,
    "drugs_on_by_day": history_sql.DRUGS_ON_BY_DAY_SQL,
    "treatment_adherence": history_sql.TREATMENT_ADHERENCE_SQL,
    "dispensing_last_change": history_sql.DISPENSING_LAST_CHANGE_SQL,
    "discontinuation_curve": history_sql.DISCONTINUATION_CURVE_SQL,
    "interruption_rates": history_sql.INTERRUPTION_RATES_SQL,
    "dose_adjustments": history_sql.DOSE_ADJUSTMENTS_SQL,
    "status_conflicts": history_sql.STATUS_CONFLICTS_SQL,
    "entry_sessions": history_sql.ENTRY_SESSIONS_SQL,
    "study_landing": landing.COLUMN_COUNTS_SQL,
}


def rounded(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_equivalent_sql(spark, name, scale):
    location = os.path.join(data_root(), scale)
    got = Counter(map(rounded, spark_rows(getattr(catalog, name)(spark, location))))
    assert got == Counter(map(rounded, duck_rows(duck(location), CASES[name])))


def header(spark, *rows):
    """Forms as (key, participant, gate, day reported[, day saved])."""
    at = [(k, p, g, dt.datetime.fromisoformat(f"{d} 09:00:00"), dt.datetime.fromisoformat(f"{(s or [d])[0]} 10:00:00")) for k, p, g, d, *s in rows]
    return spark.createDataFrame([(k, p, 1, g, r, m, m, "clerk", None) for k, p, g, r, m in at], schemas.FORM_HEADER)


def detail(spark, *rows):
    """Drug changes as (form, line, drug, status code, day[, reason code, dose, day entered])."""
    full = [(*r, *[None] * (8 - len(r))) for r in rows]
    return spark.createDataFrame(
        [
            (form, line, drug, code, reason, day(on), dose, dt.datetime.fromisoformat(f"{entered or on} 12:00:00"), None)
            for form, line, drug, code, on, reason, dose, entered in full
        ],
        schemas.FORM_DETAIL,
    )


@pytest.fixture(scope="module")
def books(spark):
    status = codebook(spark, spark.createDataFrame(list(STATUS_LABELS.items()), "code string, status string"), "status")
    reason = codebook(spark, spark.createDataFrame(list(REASON_LABELS.items()), "code string, reason string"), "reason")
    return status, reason, resolve_labels(status, reason, SPEC)


@pytest.fixture(scope="module")
def study(spark, books):
    forms = header(
        spark,
        (1, "b-1", 1, "2020-01-10"),
        (2, "B1 ", 1, "2020-03-01"),
        (3, "B1", 0, "2020-03-02"),
        (4, "C2", 1, "2020-01-01"),
        (5, "D3", 1, "2020-01-05"),
    )
    changes = detail(
        spark,
        (1, 1, "abc", "1", "2020-01-01"),
        (1, 2, "XYZ", "1", "2020-01-01"),
        (1, 2, "XYZ", "1", "2020-01-01"),
        (2, 1, "ABC ", "3", "2020-02-01", "20"),
        (2, 2, "XYZ", "1", "2020-02-01"),
        (2, 3, "ABC", "4", "2020-02-11"),
        # Resumed and stopped on one day: the greater line decides, and a stop wins a tie.
        (2, 4, "ABC", "4", "2020-02-21"),
        (2, 5, "ABC", "5", "2020-02-21", "14"),
        (2, 6, "XYZ", "5", "2020-02-21", "12"),
        (2, 6, "XYZ", "6", "2020-02-21"),
        (3, 1, "ABC", "1", "2020-02-25"),
        # Started after the last report; the placeholder date and an unknown drug don't count.
        (4, 1, "ABC", "1", "2020-01-02"),
        (4, 1, "ABC", "5", "1900-01-01"),
        (4, 9, None, "5", "2020-01-03"),
        # Never on a drug.
        (5, 1, "ABC", "5", "2020-01-03"),
    )
    return forms, changes, histories.bucket_changes(forms, changes, *books, SPEC)


def test_timeline(study):
    got = spark_rows(histories.regimen_timeline(histories.change_days(study[2])))
    assert sorted(got) == [
        ("B1", day("2020-01-01"), day("2020-02-01"), ("ABC", "XYZ")),
        ("B1", day("2020-02-01"), day("2020-02-11"), ("XYZ",)),
        ("B1", day("2020-02-11"), day("2020-02-21"), ("ABC", "XYZ")),
        ("B1", day("2020-02-21"), None, ()),
        ("C2", day("2020-01-02"), None, ("ABC",)),
    ]


def test_episodes(study):
    got = spark_rows(histories.treatment_episodes(histories.change_days(study[2])))
    assert Counter(got) == Counter(
        [
            ("B1", "ABC", 1, day("2020-01-01"), day("2020-02-01"), ("rx_held",)),
            ("B1", "ABC", 2, day("2020-02-11"), day("2020-02-21"), ("rx_discontinued",)),
            ("B1", "XYZ", 1, day("2020-01-01"), day("2020-02-21"), ("rx_off",)),
            ("C2", "ABC", 1, day("2020-01-02"), None, None),
            ("D3", "ABC", 1, None, day("2020-01-03"), ("rx_discontinued",)),
        ]
    )


def test_episodes_like_a_walk_through_each_history(spark):
    study = catalog.open_study(spark, os.path.join(data_root(), "sf0.001"))
    changes = histories.bucket_changes(study.header, study.detail, study.status_book, study.reason_book, study.labels, SPEC)
    lines = {}
    for row in changes.collect():
        lines.setdefault((row["participant"], row["drug"]), {}).setdefault(row["change_date"], []).extend(
            (row[b], b in histories.OFF_BUCKETS, b) for b in summary.BUCKET_NAMES if row[b] is not None
        )
    want = Counter()
    for key, dates in lines.items():
        episode, on, start = 0, None, None
        for date, found in sorted(dates.items()):
            off = max(found)[1]
            if on is None or off == on:
                episode += off is False or on is None
                if off:
                    want[(*key, episode, start, date, tuple(sorted({b for _, o, b in found if o})))] += 1
                start = None if off else date
                on = not off
        if on:
            want[(*key, episode, start, None, None)] += 1
    assert Counter(spark_rows(catalog.treatment_episodes(spark, os.path.join(data_root(), "sf0.001")))) == want


def test_days_on_and_coverage(spark, study):
    spells = histories.observed_spells(histories.change_days(study[2]), study[0], SPEC)
    at = dt.datetime(2020, 1, 28, 23, 0)
    bought = [("B-1", "abc", at, 30, 10), ("B1", "ABC", at, None, 3), ("B1", "ABC", dt.datetime(2020, 2, 15), 5, 90)]
    bought += [("B1", "XYZ", at, -5, 30), (None, "XYZ", at, 5, 30), ("D3", "ABC", at, 5, 30)]
    medications = spark.createDataFrame([(i, p, t, c, 1.0, q, d, "S", "u", None) for i, (p, c, t, q, d) in enumerate(bought)], schemas.MEDICATIONS)
    got = {r[:2]: r[2:] for r in spark_rows(supply.treatment_adherence(spells, medications))}
    # ABC: 31 + 10 days on; 28 to 31 January and 15 to 20 February are supplied.
    assert got == {("B1", "ABC"): (41, 10, 10 / 41), ("B1", "XYZ"): (51, 0, 0.0), ("C2", "ABC"): (0, 0, None)}
    per_day = {(r["drug"], r["day"]): r["participants"] for r in histories.drugs_on_by_day(spells).collect()}
    assert len(per_day) == 41 + 51 and set(per_day.values()) == {1}
    assert ("ABC", day("2020-02-01")) not in per_day and ("ABC", day("2020-01-31")) in per_day


def test_last_change_of_each_dispensing(spark, study):
    rows = [("b1", "abc", "2020-02-01 00:00:00"), ("B1", "ABC", "2019-12-31 23:59:59"), ("B1", "XYZ", "2021-01-01 00:00:00"), (None, "ABC", "2021-01-01 00:00:00")]
    medications = spark.createDataFrame(
        [(i, p, dt.datetime.fromisoformat(t), c, 1.0, 30, 30, "S", "u", None) for i, (p, c, t) in enumerate(rows * 2)], schemas.MEDICATIONS
    )
    got = {r[0]: r[5:] for r in spark_rows(supply.last_changes(medications, study[2]))}
    none = (None, None, None)
    want = [(day("2020-02-01"), ("rx_held",), (2,)), none, (day("2020-02-21"), ("rx_off", "rx_resumed"), (2,)), none]
    assert got == dict(enumerate(want * 2))


def test_survival_curve(spark, books):
    forms = header(spark, *[(i, f"P{i}", 1, "2020-03-01") for i in range(1, 7)])
    changes = [(i, 1, "A", "1", "2020-01-01") for i in range(1, 6)]
    changes += [
        (1, 2, "A", "5", "2020-01-11", "14"),
        (2, 2, "A", "5", "2020-01-11", "12"),
        # An early stop wins over completed follow-up on the same day; a later start doesn't matter.
        (3, 2, "A", "5", "2020-01-21", "12"),
        (3, 3, "A", "5", "2020-01-21", "14"),
        (3, 4, "A", "1", "2020-01-25"),
        # Started after the last report: observed for no day.
        (6, 1, "A", "1", "2020-04-01"),
    ]
    days = histories.change_days(histories.bucket_changes(forms, detail(spark, *changes), *books, SPEC))
    got = sorted(spark_rows(survival.discontinuation_curve(survival.time_to_stop(days, forms, SPEC))))
    assert [r[:5] for r in got] == [("A", 0, 6, 0, 1), ("A", 10, 5, 1, 1), ("A", 20, 3, 1, 0), ("A", 60, 2, 0, 2)]
    assert [r[5] for r in got] == pytest.approx([1, 4 / 5, 4 / 5 * 2 / 3, 4 / 5 * 2 / 3])


def test_interruption_rates(study, books):
    got = spark_rows(histories.interruption_rates(study[0], study[1], *books, SPEC))
    years = 41 / 365.25
    assert Counter(map(rounded, got)) == Counter(
        map(rounded, [("ABC", "Reason 20", 1, 1, years, 100 / years), ("ABC", "Reason 14", 1, 1, years, 100 / years)])
    )


def test_typed_doses(spark):
    typed = ["300mg", " 300 MG", "2 tabs", ".5 ml", "1. G", "unk", "mg", "300", "", None, "1.2.3 mg", "5 mg daily", "7 s"]
    doses_read = spark.createDataFrame([(t,) for t in typed], "t string").select(doses.parsed_dose("t")).collect()
    want = [(300, "MG"), (300, "MG"), (2, "TAB"), (0.5, "ML"), (1, "G"), *[None] * 6, (5, "MGDAILY"), (7, "S")]
    assert [r[0] and tuple(r[0]) for r in doses_read] == want


def test_dose_adjustments(spark):
    forms = header(spark, (1, "P", 1, "2020-01-01"), (2, "P", 0, "2020-01-01"))
    changes = detail(
        spark,
        (1, 1, "A", "1", "2020-01-01", None, "300 mg"),
        (1, 2, "A", "2", "2020-02-01", None, "unk"),
        (1, 3, "A", "2", "2020-03-01", None, "150mg"),
        (1, 4, "A", "2", "2020-03-01", None, "200mg"),
        (1, 5, "A", "9", "2020-03-01", None, "900mg"),
        (1, 6, "A", "2", "2020-04-01", None, "2 tabs"),
        (1, 7, "A", "2", "2020-05-01", None, "2 tab"),
        (2, 1, "A", "2", "2020-06-01", None, "2 tab"),
    )
    assert sorted(spark_rows(doses.dose_adjustments(forms, changes, SPEC))) == [
        ("P", "A", day("2020-02-01"), None, None, 300.0, "MG", None),
        ("P", "A", day("2020-03-01"), 200.0, "MG", 300.0, "MG", "reduced"),
        ("P", "A", day("2020-04-01"), 2.0, "TAB", 900.0, "MG", None),
        ("P", "A", day("2020-05-01"), 2.0, "TAB", 2.0, "TAB", "unchanged"),
    ]


def test_status_conflicts(spark):
    forms = header(spark, (1, "P", 1, "2020-01-01"), (2, "p", 1, "2020-01-01"))
    changes = detail(
        spark,
        (1, 1, "A", "1", "2020-01-01"),
        (1, 1, "A", "1", "2020-01-01"),
        (1, 2, "A", "3", "2020-01-01"),
        (2, 2, "A", "3", "2020-01-01"),
        (1, 3, "A", " 5", "2020-01-02"),
        (1, 3, "A", "6", "2020-01-03"),
        (1, 4, "B", "2", "2020-01-03"),
    )
    assert sorted(spark_rows(entry.status_conflicts(forms, changes, SPEC))) == [
        ("P", "A", day("2020-01-01"), 2, 2, "3", "3"),
        ("P", "A", day("2020-01-03"), 3, 1, "6", "3"),
        ("P", "B", day("2020-01-03"), 4, 1, "2", None),
    ]


def test_status_conflicts_are_dealt_by_the_number_of_changes(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20)
    forms = header(spark, (1, "P", 1, "2020-01-01"))
    changes = detail(spark, *[(1, i, f"D{i}", "2", "2020-01-01") for i in range(800)])
    found = entry.status_conflicts(forms, changes, SPEC)
    tasks = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 800
    assert max(r["count"] for r in tasks) < 60


def test_sessions_go_on_over_midnight(spark):
    times = ["2020-01-01 23:20:00", "2020-01-01 23:49:59", "2020-01-02 00:10:00", "2020-01-02 00:40:00", "2020-01-02 00:40:00"]
    rows = [(i, "P", 1, 1, dt.datetime(2020, 1, 1), dt.datetime.fromisoformat(t), dt.datetime.fromisoformat(t), "u", None) for i, t in enumerate(times)]
    later_version = (0, "P", 1, 1, dt.datetime(2019, 1, 1), dt.datetime(2020, 1, 1, 1), dt.datetime(2021, 1, 1), "v", None)
    forms = spark.createDataFrame([*rows, rows[1], later_version], schemas.FORM_HEADER)
    at = [dt.datetime.fromisoformat(t) for t in times]
    assert sorted(spark_rows(entry.entry_sessions(forms, SPEC))) == [("u", at[0], at[2], 3, 1), ("u", at[3], at[4], 2, 1)]


def test_summary_history_rows(spark, books):
    # Saved on 1 January, saved with a closed gate on 5 January, and opened again on 8 January.
    forms = header(spark, (1, "P", 1, "2020-01-01"), (1, "P", 0, "2020-01-01", "2020-01-05"), (1, "P", 1, "2020-01-01", "2020-01-08"))
    changes = detail(
        spark,
        (1, 2, "A", "1", "2019-12-01", None, None, "2020-01-01"),
        (1, 1, "B", "1", "2019-12-01", None, None, "2020-01-03"),
        (1, 9, "B", "1", "2019-12-01", None, None, "2020-01-04"),
    )
    history = summary_history.summary_history(forms, changes, *books, SPEC)
    rest = (None,) * 4
    on = day("2019-12-01")
    assert sorted(spark_rows(history)) == [
        ("P", on, day("2020-01-01"), day("2020-01-03"), ("A",), *rest),
        ("P", on, day("2020-01-03"), day("2020-01-05"), ("B", "A"), *rest),
        ("P", on, day("2020-01-08"), None, ("B", "A"), *rest),
    ]


def test_summary_history_holds_one_line_of_a_drug_at_a_time(spark, books, monkeypatch):
    forms = header(spark, (1, "P", 1, "2020-01-01"))
    lines = [5, 7, 3, 9, 3, 1, 8]
    changes = detail(spark, *[(1, n, "A", "1", "2019-12-01", None, None, f"2020-01-0{i}") for i, n in enumerate(lines, 1)])
    seen = []

    def periods(intervals, *others):
        seen.extend(spark_rows(intervals.select("entry.line", "start_date", "end_date")))
        return cut(intervals, *others)

    cut = summary_history.periods
    monkeypatch.setattr(summary_history, "periods", periods)
    history = summary_history.summary_history(forms, changes, *books, SPEC)
    assert sorted(seen, reverse=True) == [
        (5, day("2020-01-01"), day("2020-01-03")), (3, day("2020-01-03"), day("2020-01-06")), (1, day("2020-01-06"), None),
    ]
    assert spark_rows(history) == [("P", day("2019-12-01"), day("2020-01-01"), None, ("A",), *(None,) * 4)]


def test_summary_history_is_dealt_by_the_number_of_changes(spark, books, monkeypatch):
    monkeypatch.setattr(summary_history, "CHANGES_PER_TASK", 20)
    forms = header(spark, *[(i, f"P{i}" if i else None, 1, "2020-01-01") for i in range(401)])
    changes = [(i, 1, None if i == 1 else "A", "1", "2019-12-01", None, None, "2020-01-02") for i in range(401)]
    odd = (None, 1, "A", "1", "2019-12-01", None, None, "2020-01-02")
    history = summary_history.summary_history(forms, detail(spark, *changes, *changes, odd), *books, SPEC)
    tasks = [r["count"] for r in history.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 400 and max(tasks) < 40
    stands = (day("2019-12-01"), day("2020-01-02"), None)
    assert sorted(spark_rows(history)) == sorted((f"P{i}", *stands, (None if i == 1 else "A",), *(None,) * 4) for i in range(1, 401))


def test_summary_history_reproduces_past_days(spark):
    location = os.path.join(data_root(), "sf0.001")
    s = catalog.open_study(spark, location)
    history = catalog.summary_as_of(spark, location).cache()
    for until in (dt.date(2016, 5, 1), dt.date(2019, 2, 3), dt.date(2100, 1, 1)):
        then = summary.treatment_summary_current(
            s.header.where(F.col("modified").cast("date") <= until),
            s.detail.where(F.col("entered_at").cast("date") <= until),
            s.status_book, s.reason_book, s.labels, SPEC,
        )
        assert Counter(spark_rows(summary_history.summary_on(history, until))) == Counter(spark_rows(then))
    touching = history.alias("a").join(history.alias("b"), [*SPEC.summary_keys]).where("a.known_until = b.known_from")
    lists = [f"a.{b} <=> b.{b}" for b in summary.BUCKET_NAMES]
    assert touching.where(" AND ".join(lists)).count() == 0


def test_landing_keeps_every_row_once(spark, scratch):
    source = FileSource(os.path.join(data_root(), "odd"))
    splits = {"form_header": RangeSplit("Q001X0", 3), "form_detail": RangeSplit("QID1X0", 4), "medications": RangeSplit("record_id", 2)}
    copies = [landing.land_study(spark, source, scratch, s) for s in (None, splits, None)]
    assert len({c.root for c in copies}) == 3
    for table in schemas.TABLES:
        want = Counter(spark_rows(read_table(spark, source, table)))
        for copy in copies:
            assert Counter(spark_rows(read_table(spark, copy, table))) == want


def test_release_names_nobody(spark, study, books):
    forms, changes, _ = study
    medications = spark.createDataFrame(
        [(1, "b 1", dt.datetime(2019, 12, 31), "abc", 1.0, -3, 7, "S", "u", "note"), (2, None, dt.datetime(2019, 1, 1), "abc", 1.0, 3, 7, "S", "u", None)],
        schemas.MEDICATIONS,
    )

    def rows(secret):
        return spark_rows(release.deidentified_release(forms, changes, medications, *books[:2], secret, SPEC))

    # The secrets are made up for the test.
    got, again, other = rows(b"one"), rows(b"one"), rows(b"two")
    assert Counter(got) == Counter(again) and {r[0] for r in got}.isdisjoint(r[0] for r in other)
    assert len({r[0] for r in got}) == 3 and len(got) == 9 + 2 + 1 + 1
    person = next(r[0] for r in got if r[1] == "dispensing")
    mine = [r[1:] for r in got if r[0] == person]
    assert ("dispensing", 0, "ABC", None, None, -3, 7) in mine
    assert ("change", 1, "ABC", "Started", None, None, None) in mine
    assert ("change", 32, "ABC", "Held", "Reason 20", None, None) in mine
