"""Time between events: hand-written cases and a brute-force check."""

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from citylake.operators.recurrence import mean_gap_by_key, time_between_events


def t(d, h=0, m=0):
    return dt.datetime(2020, 3, d, h, m)


def test_hand_written_zip(spark):
    # id, zip, ts: two equal times give a zero gap; gaps round before the mean.
    rows = [
        ("0", "90016", None), ("1", "90016", t(1)), ("3", "90016", t(1, 12)), ("4", "90016", t(2)),
        ("5", "90016", t(2)), ("6", "90007", t(5, 9)),
    ]
    df = spark.createDataFrame(rows, "id string, zip string, ts timestamp_ntz")
    out = {r.id: r for r in time_between_events(df, ["zip"], "ts", order=["id"]).collect()}
    assert out["0"].previous_date is None and out["0"].diff_days is None
    assert out["1"].previous_date is None
    assert out["3"].previous_date == t(1) and out["3"].diff_days == 1.0
    assert out["4"].previous_date == t(1, 12) and out["4"].diff_days == 1.0
    assert out["5"].previous_date == t(2) and out["5"].diff_days == 0.0
    assert {r.mtbc_in_days for k, r in out.items() if k != "6"} == {1.0}
    assert out["6"].mtbc_in_days is None


def brute_force(rows):
    """Sort each key's rows in Python and walk them."""
    by_key = {}
    for r in rows:
        by_key.setdefault(r[1], []).append(r)
    out = []
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[2] is not None, r[2] or dt.datetime.min, r[0], r[3] is not None, r[3] or ""))
        prev, gaps, res = None, [], []
        for i, r in enumerate(rs):
            p = rs[i - 1][2] if i else None
            d = None if p is None or r[2] is None else float(int((r[2] - p).total_seconds() / 86400 + 0.5))
            if d is not None:
                gaps.append(d)
            res.append((r[0], key, r[2], r[3], p, d))
        mean = float(int(sum(gaps) / len(gaps) + 0.5)) if gaps else None
        out += [x + (mean,) for x in res]
    return sorted(out, key=repr)


def test_matches_brute_force_with_copies_and_ties(spark):
    random.seed(7)
    rows = []
    for i in range(400):
        key = random.choice(["a", "b", "c", "hot", "hot", "hot"])
        ts = None if random.random() < 0.05 else dt.datetime(2021, 1, 1) + dt.timedelta(
            hours=random.choice([0, 6, 12, 13, 30, 200, 1000]) * random.randint(0, 5))
        rid = str(random.randint(0, 50))
        rows.append((rid, key, ts, random.choice(["x", "y", None])))
    rows += rows[:40]  # exact copies
    df = spark.createDataFrame(rows, "id string, k string, ts timestamp_ntz, other string")
    got = time_between_events(df, ["k"], "ts", order=["id", "other"]).select(
        "id", "k", "ts", "other", "previous_date", "diff_days", "mtbc_in_days").collect()
    assert sorted([tuple(r) for r in got], key=repr) == brute_force(rows)


def test_mean_gap_matches_window(spark):
    rows = [("z", dt.datetime(2020, 1, 1) + dt.timedelta(hours=7 * i * i)) for i in range(30)] + [("y", dt.datetime(2020, 1, 1))]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz")
    w = Window.partitionBy("k").orderBy("ts")
    gap = F.round(F.timestamp_diff("SECOND", F.lag("ts").over(w), F.col("ts")) / 86400, 0)
    expected = {r.k: r.m for r in df.withColumn("g", gap).groupBy("k").agg(F.round(F.avg("g"), 0).alias("m")).collect()}
    got = {r.k: r.mtbc_in_days for r in mean_gap_by_key(df, ["k"], "ts").collect()}
    assert got == expected
