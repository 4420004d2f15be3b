"""Clearance curves and crimes before a stay."""

import datetime as dt
import random

import pytest

from citylake.plans import case_histories as ch
from tests.compare import assert_same
from tests.conftest import duck


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_against_sql(spark, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(ch.crime_clearance_curves(spark, d), duck(d), ch.CRIME_CLEARANCE_CURVES_SQL)
    assert_same(ch.stay_crime_exposure(spark, d), duck(d), ch.STAY_CRIME_EXPOSURE_SQL)


def test_durations(spark):
    day = lambda n, hour=0: dt.datetime(2024, 3, 1) + dt.timedelta(days=n, hours=hour)
    # Made-up histories: (id, report, time, status).
    rows = [
        (1, "cleared", day(0), "IC"), (2, "cleared", day(4, 23), "AA"), (3, "cleared", day(9), "IC"), (4, "cleared", day(10), "AO"),
        (5, "open", day(2), "IC"), (6, "open", day(20), "IC"),
        (7, "status before opening", day(1), "AA"), (8, "status before opening", day(15), "IC"),
        (10, "same hour", day(3), "AA"), (9, "same hour", day(3), "IC"),
        (12, "never open", day(3), "AA"), (13, None, day(3), "IC"), (14, "no status", day(3), None),
    ]
    versions = spark.createDataFrame([(i, t, n, s, n) for i, n, t, s in rows],
                                     "revision_id long, revised_at timestamp_ntz, dr_no string, status string, crm_cd string")
    got = {r.crm_cd: (r.days, r.clears) for r in ch.case_durations(versions).collect()}
    assert got == {"cleared": (4, True), "open": (18, False), "status before opening": (5, False), "same hour": (0, True)}
    assert ch.open_shares(ch.case_durations(versions.limit(0)), ["crm_cd"]).count() == 0


def test_open_shares_by_hand(spark):
    cases = spark.createDataFrame([("a", 1, True), ("a", 1, False), ("a", 3, True), ("a", 3, True)], "k string, days int, clears boolean")
    got = [tuple(r) for r in ch.open_shares(cases, ["k"]).orderBy("days").collect()]
    assert got == [("a", 1, 4, 1, 0.75), ("a", 3, 2, 2, 0.0)]


def test_reports_before_by_counting(spark):
    rng, start = random.Random(4), dt.date(2024, 1, 1)
    date = lambda: start + dt.timedelta(days=rng.randrange(60))
    crimes = [(rng.choice("xy"), str(rng.randrange(12)), date()) for _ in range(80)] + [("x", "1", None)]
    dates = sorted({(z, date()) for z in "xyz" for _ in range(30)})
    got = ch.reports_before(spark.createDataFrame(crimes, "zip_code string, id_crime string, day date"),
                            spark.createDataFrame(dates, "zip_code string, date date"), days=7).collect()
    want = {(z, d, len({i for zip_code, i, day in crimes if zip_code == z and day and 1 <= (d - day).days <= 7})) for z, d in dates}
    assert len(got) == len(dates) and {tuple(r) for r in got} == want
