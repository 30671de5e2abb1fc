"""Approximate reports within their stated error."""

import os
from collections import defaultdict

import pytest

from rxforms.plans import catalog, reports
from tests.conftest import data_root, duck


@pytest.fixture(scope="module")
def location():
    return os.path.join(data_root(), "sf0.01")


def test_participant_estimates_within_five_percent(spark, location):
    est = {(r[0], r[1]): r[2] for r in catalog.approx_participants_per_drug(spark, location).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in duck(location).sql(reports.DRUG_BUCKET_PARTICIPANTS_SQL).fetchall()
    }
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lag_quantiles_meet_rank_bounds(spark, scale):
    location = os.path.join(data_root(), scale)
    got = {r["year"]: r for r in catalog.entry_lag_quantiles(spark, location).collect()}
    lags = defaultdict(list)
    for year, lag in duck(location).sql(
        "SELECT year(rx_modification_date), date_diff('day', rx_modification_date, CAST(entered_at AS DATE)) "
        "FROM form_detail WHERE rx_modification_date IS NOT NULL"
    ).fetchall():
        lags[year].append(lag)
    assert got.keys() == lags.keys()
    for year, values in lags.items():
        n = len(values)
        row = got[year]
        assert row["n_rows"] == n
        for q, v in ((0.5, row["lag_p50"]), (0.9, row["lag_p90"])):
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * n
