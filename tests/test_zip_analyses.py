"""Spikes, safety mentions and the price model."""

import datetime as dt

import numpy as np
import pytest

from citylake.plans import zip_analyses as za
from tests.compare import assert_same
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_against_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(za.zip_crime_spikes(spark, d), duck(d), za.ZIP_CRIME_SPIKES_SQL)
    assert_same(za.safety_mentions_by_zip(spark, d), duck(d), za.SAFETY_MENTIONS_BY_ZIP_SQL)


def test_spike_needs_more_than_the_limit(spark):
    monday = dt.date(2024, 1, 1)
    # Weeks 0 to 7 alternate 2 and 4: mean 3, deviation 1. Week 8 is the one judged.
    for n, alert in ((6, False), (7, True)):
        counts = [("90001", monday + dt.timedelta(weeks=w), 2 + 2 * (w % 2)) for w in range(8)]
        counts.append(("90001", monday + dt.timedelta(weeks=8), n))
        got = za.weekly_spikes(spark.createDataFrame(counts, "zip_code string, week_start date, reports long")).collect()
        assert [(r.reports, r.baseline_mean) for r in got] == ([(n, 3.0)] if alert else [])


def test_model_equals_a_direct_fit(spark):
    rng = np.random.default_rng(7)
    zips, entire = rng.integers(0, 900, 200), rng.integers(0, 2, 200)
    y = 4 + 0.2 * np.log1p(zips) + 0.5 * entire + rng.normal(0, 0.3, 200)
    rows = spark.createDataFrame([(float(a), int(b), int(c)) for a, b, c in zip(y, zips, entire)], "y double, zip_reports long, entire int")
    a = np.column_stack([np.ones(200), np.log1p(zips), entire])
    want, rss, *_ = np.linalg.lstsq(a, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(a.T @ a)) * rss[0] / 197)
    got = za.least_squares(rows).collect()
    assert [r.term for r in got] == ["intercept", "log_reports", "entire_home"]
    assert np.allclose([r.estimate for r in got], want) and np.allclose([r.std_error for r in got], errors)
    for few in (rows.where("entire = 1"), rows.limit(0), rows.limit(1)):
        assert all(r.estimate is None and r.std_error is None for r in za.least_squares(few).collect())
