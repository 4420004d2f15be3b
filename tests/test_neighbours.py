"""Followers in space and time, and nearest listings under conditions, against all pairs."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from citylake.plans import neighbours
from citylake.plans.neighbours import followed_events, nearest_alternatives

DEGREE = 111320.0


def apart(a, b) -> float:
    return math.hypot((b[0] - a[0]) * DEGREE, (b[1] - a[1]) * DEGREE * math.cos(math.radians(a[0])))


def test_followed_events_equal_all_pairs(spark):
    # Made up: a crowd at one point, clusters, the equator and a pole, keys that return and equal times.
    rng = random.Random(5)
    spots = [(34.0455, -118.2515)] * 5 + [(34.0455 + rng.uniform(-.01, .01), -118.2515 + rng.uniform(-.01, .01)) for _ in range(60)]
    spots += [(0.0001, 0.0), (-0.0001, 0.0005), (90.0, 10.0), (89.9999, -170.0)]
    rows = [(rng.choice("xy"), f"r{rng.randrange(500)}", *rng.choice(spots), rng.randrange(0, 4000)) for _ in range(900)]
    for seconds in (40, 700):
        found = followed_events(spark.createDataFrame(rows, "kind string, key string, lat double, lon double, at long"), "kind", "key", 250.0, seconds)
        wanted = {(k, d): False for k, d, *_ in rows}
        for k, d, *p, t in rows:
            wanted[k, d] |= any(k == k2 and d != d2 and 0 < t2 - t <= seconds and apart(p, p2) <= 250 for k2, d2, *p2, t2 in rows)
        assert {(r.kind, r.key): r.followed for r in found.collect()} == wanted


def test_a_crowd_at_one_point_meets_no_pairs(spark):
    # Made up: 200,000 reports at one place, one a minute; all pairs would be four thousand million.
    crowd = spark.range(200_000).selectExpr("'x' kind", "string(id) key", "34.0D lat", "-118.0D lon", "id * 60 at")
    found = followed_events(crowd, "kind", "key", 250.0, 14 * 86400)
    assert found.where("followed").count() == 199_999


def test_a_lonely_event_visits_few_cells(spark, monkeypatch):
    # Made up: events so far apart that none has a follower in its cell.
    lonely = spark.range(2000).selectExpr("'x' kind", "string(id) key", "34 + id * 0.00731D lat", "-118 + id * 0.00913D lon", "id at")
    visited, around = [], neighbours.cells_around
    monkeypatch.setattr(neighbours, "cells_around", lambda *a: visited.append(around(*a)) or visited[-1])
    assert followed_events(lonely, "kind", "key", 250.0, 3600).where("followed").isEmpty()
    assert lonely.agg(F.avg(F.size(visited[0]))).first()[0] < 5


def test_nearest_alternatives_equal_all_pairs(spark):
    # Made up: dense and lonely listings, equal places and prices.
    rng = random.Random(6)
    rows = [(f"{k}", rng.choice(["room", "home"]), 34 + round(rng.gauss(0, .01), 3), -118 + round(rng.gauss(0, .01), 3),
             float(rng.randrange(5, 15) * 10), rng.randrange(6)) for k in range(400)]
    found = nearest_alternatives(spark.createDataFrame(rows, "id string, kind string, lat double, lon double, price double, crimes long"), 2000.0, 3)
    wanted = {}
    for i, kind, *p, price, crimes in rows:
        near = sorted((apart(p, q), j) for j, kind2, *q, price2, crimes2 in rows if kind == kind2 and price2 <= price and crimes2 < crimes)
        wanted |= {(i, n): (round(d, 5), j) for n, (d, j) in enumerate([x for x in near if x[0] <= 2000][:3], 1)}
    assert {(r.id, r.position): (round(r.distance_m, 5), r.alternative_id) for r in found.collect()} == wanted
