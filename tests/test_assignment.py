"""Nearest safe point: ties, incidents, validity and exactness against a full search."""

import math
import random

import pytest

from emberline.operators import assign, skew, spatial
from emberline.functions.geo import EARTH_RADIUS_M
from tests.builders import T0, fires, trucks
import datetime as dt


def _nearest(spark, f_rows, t_rows):
    return assign.nearest_safe_zone(trucks(spark, t_rows), fires(spark, f_rows)).collect()


def test_single_nearest(spark):
    rows = _nearest(spark, [(1, 1, 0.00145, 0.0, 1), (2, 1, 0.00245, 0.0, 1)], [(1, 1, 0.0, 0.0)])
    assert len(rows) == 1
    assert rows[0].suggested_latitude == pytest.approx(0.001) and rows[0].suggested_longitude == 0.0
    assert round(rows[0].distance_in_meters_to_safe_zone, 3) == 111.195


def test_repeated_nearest_reading_gives_identical_rows(spark):
    rows = _nearest(spark, [(1, 1, 0.00145, 0.0, 1), (3, 1, 0.00145, 0.0, 1), (2, 1, 0.00245, 0.0, 1)],
                    [(1, 1, 0.0, 0.0)])
    assert len(rows) == 2 and rows[0] == rows[1]


def test_time_is_ignored(spark):
    later = T0 + dt.timedelta(days=1)
    rows = _nearest(spark, [(1, 1, 0.00145, 0.0, 1, later), (2, 1, 0.00245, 0.0, 1)], [(1, 1, 0.0, 0.0)])
    assert len(rows) == 1 and rows[0].suggested_latitude == pytest.approx(0.001)


def test_other_incident_does_not_count(spark):
    rows = _nearest(spark, [(1, 2, 0.00145, 0.0, 1), (2, 1, 0.00245, 0.0, 1)], [(1, 1, 0.0, 0.0)])
    assert len(rows) == 1 and round(rows[0].distance_in_meters_to_safe_zone, 3) == 222.390


def test_trucks_without_an_answer(spark):
    f = [(1, 1, 0.00145, 0.0, 1), (2, 3, 0.001, 0.0, 9)]
    t = [(1, 1, 0.0, 0.0, False), (2, 1, 0.0, 0.0, None), (3, 1, float("nan"), 0.0), (4, 1, None, 0.0),
         (5, 3, 0.0, 0.0), (6, None, 0.0, 0.0), (7, 4, 0.0, 0.0)]
    assert _nearest(spark, f, t) == []
    reasons = {r.fire_truck_id: r.reason for r in
               assign.unassigned_trucks(trucks(spark, t), fires(spark, f)).collect()}
    assert reasons == {1: "not_valid", 2: "not_valid", 3: "no_position", 4: "no_position", 5: "no_safe_point",
                       6: "no_incident", 7: "no_readings"}


def test_far_truck_is_assigned_but_not_advised(spark):
    f, t = [(1, 1, 0.02045, 0.0, 1)], [(1, 1, 0.0, 0.0)]
    rows = assign.nearest_safe_zone(trucks(spark, t), fires(spark, f))
    assert round(rows.first().distance_in_meters_to_safe_zone, 3) == 2223.899
    assert assign.movement_advisories(rows).count() == 0


def test_advisory_bounds_are_exclusive(spark):
    df = spark.createDataFrame([(d,) for d in (50.0, 50.001, 1499.999, 1500.0)],
                               "distance_in_meters_to_safe_zone double")
    kept = sorted(r[0] for r in assign.movement_advisories(df).collect())
    assert kept == [50.001, 1499.999]


def _brute(qs, ps):
    def hav(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        h = math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + math.cos(p1) * math.cos(p2) * \
            math.sin(math.radians(b[1] - a[1]) / 2) ** 2
        return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1.0)))
    out = {}
    for q in qs:
        ds = [(hav(q[1:], p[1:]), p) for p in ps if p[0] == q[0]]
        if ds:
            best = min(d for d, _ in ds)
            out[q] = (best, sorted(p[1:] for d, p in ds if d <= best * (1 + 1e-12)))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pruned_search_equals_full_search(spark, seed):
    """Random clouds with far outliers, (0, 0), swapped positions and exact repeats."""
    rnd = random.Random(seed)

    def pos():
        kind = rnd.random()
        if kind < 0.05:
            return (0.0, 0.0)
        if kind < 0.1:
            return (-121.7 + rnd.random(), 39.7 + rnd.random())
        if kind < 0.15:
            return (rnd.uniform(-80, 80), rnd.uniform(-179, 179))
        return (round(39.7 + rnd.random() * 0.3, 5), round(-121.9 + rnd.random() * 0.3, 4))

    ps = [(rnd.randint(1, 3), *pos()) for _ in range(300)]
    ps += ps[:20]
    qs = list({(rnd.randint(1, 4), *pos()) for _ in range(120)})
    pdf = spark.createDataFrame(ps, "g long, plat double, plon double")
    pts = pdf.groupBy("g", "plat", "plon").count()
    qdf = spark.createDataFrame(qs, "g long, qlat double, qlon double")
    got = spatial.nearest_points(qdf, pts, ["g"], "qlat", "qlon", "plat", "plon", "count").collect()
    expected = _brute(qs, list(set(ps)))
    by_q = {}
    for r in got:
        by_q.setdefault((r.g, r.qlat, r.qlon), []).append((r.distance_m, (r.plat, r.plon)))
    assert set(by_q) == set(expected)
    for q, (best, winners) in expected.items():
        ds = by_q[q]
        assert all(d == pytest.approx(best, rel=1e-9, abs=1e-6) for d, _ in ds)
        assert sorted(p for _, p in ds) == winners


def test_as_of_window_edges_to_the_microsecond(spark):
    t = T0 + dt.timedelta(hours=1, microseconds=500_000)
    def at(delta_us):
        return t + dt.timedelta(microseconds=delta_us)
    hour = 3_600_000_000
    # Made-up readings: code 1 puts each safe point 0.00045 degrees south of the reading.
    f = [(1, 1, 0.00055, 0.0, 1, at(-hour - 100_000)),   # just before the window: ignored although nearest
         (2, 1, 0.00065, 0.0, 1, at(-hour + 100_000)),   # just inside the start
         (3, 1, 0.00145, 0.0, 1, at(0)),                 # exactly at the report time: inside
         (4, 1, 0.00046, 0.0, 1, at(200_000)),           # after the report: ignored
         (5, 1, 0.00245, 0.0, 1, at(-hour // 2))]        # in the middle of the window
    rows = assign.nearest_safe_zone_as_of(trucks(spark, [(1, 1, 0.0, 0.0, True, 1, 1, "x", t)]), fires(spark, f)).collect()
    assert len(rows) == 1 and rows[0].suggested_latitude == pytest.approx(0.0002)
    f2 = [r for r in f if r[0] != 2]
    rows = assign.nearest_safe_zone_as_of(trucks(spark, [(1, 1, 0.0, 0.0, True, 1, 1, "x", t)]), fires(spark, f2)).collect()
    assert len(rows) == 1 and rows[0].suggested_latitude == pytest.approx(0.001)


def test_few_pairs_leave_the_search_where_points_are_dense(spark):
    """6,000 made-up points within some 500 metres: a query may not be paired with all that lie around it."""
    rnd = random.Random(5)

    def place():
        return 39.7 + rnd.random() * 0.0049, -121.9 + rnd.random() * 0.0049

    points = spark.createDataFrame([(1, *place(), 1) for _ in range(6000)], "g long, _p_lat double, _p_lon double, _p_w long")
    queries = spark.createDataFrame([(1, *place()) for _ in range(500)], "g long, _q_lat double, _q_lon double")
    for k in (1, 3):
        pairs = spatial._candidates(queries, points, ["g"], k, 0.0, 0.0, spatial.Grid(tile_rows=256))
        assert 500 * k <= pairs.count() <= 2000 * k


def test_large_incident_is_paired_in_blocks_on_both_sides(spark):
    """2,000 readings and 1,000 reports (made up) in blocks of 1,000 pairs: every pair once."""
    readings = spark.range(2000).selectExpr("1 AS event_id", "id AS reading")
    reports = spark.range(1000).selectExpr("1 AS event_id", "id AS report")
    pairs = skew.blockwise_equi_join(readings, reports, "event_id", 1000, "reading", "report")
    assert pairs.count() == pairs.distinct().count() == 2_000_000
