"""Dispatch from delivered files, perimeter growth, and forecasts and trust scores on held-out rows."""

import itertools
import random

import duckdb
from pyspark.sql import functions as F

from emberline.operators import dispatch, forecast, perimeter, trust
from emberline.plans import assignment, loading
from emberline.plans import dispatch as jobs
from emberline.sources.tables import read_table
from tests.builders import T0, fires
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_dispatch_from_files_is_the_nearest_search_over_the_loaded_tables(spark):
    folder = data_dir("sf0.001")
    fire_events, fire_trucks_location = (
        load(spark, folder).toPandas() for load in (loading.load_fire_readings, loading.load_truck_reports))
    expected = duckdb.sql(f"""SELECT event_id, fire_truck_id, fire_truck_name, round(d, 3) AS distance_in_meters_to_safe_zone,
        suggested_latitude, suggested_longitude, d > 50 AND d < 1500 AS should_move
        FROM (SELECT *, distance_in_meters_to_safe_zone AS d FROM ({assignment.NEAREST_SAFE_ZONE_SQL}))""").df()
    assert len(expected) and len(fire_events) and len(fire_trucks_location)
    assert_same_rows(jobs.dispatch_from_files(spark, folder).toPandas(), expected)


def _area(points) -> float:
    """Area inside the edges that leave every other point on their left."""
    points, double = sorted(set(points)), 0.0
    for (ax, ay), (bx, by) in itertools.permutations(points, 2):
        if all((bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0 for x, y in points if (x, y) not in ((ax, ay), (bx, by))):
            double += ax * by - ay * bx
    return double / 2


def test_perimeter_grows_day_by_day(spark):
    import datetime as dt
    import math
    import statistics

    rng, rows = random.Random(5), []
    for i in range(60):  # made-up sensors spread at random, one of them misplaced
        rows.append((i, 1, 39 + rng.random() / 10, -121 + rng.random() / 10, 1, T0 + dt.timedelta(days=i // 20 * 2)))
    rows += [(90, 1, 0.0, 0.0, 1), (91, 1, None, -121.0, 1), (92, 2, 10.0, 10.0, 1), (93, 2, 10.1, 10.1, 1), (94, None, 1.0, 1.0, 1)]
    got = {(r.event_id, r.day): r for r in perimeter.fire_perimeter_growth(fires(spark, rows)).collect()}
    placed = [r for r in rows if r[1] == 1 and r[2] is not None]
    lat0, lon0 = (statistics.median(r[i] for r in placed) for i in (2, 3))
    flat = lambda r: (6371 * math.cos(math.radians(lat0)) * math.radians(r[3] - lon0), 6371 * math.radians(r[2] - lat0))
    before = 0.0
    for step in range(3):
        row = got.pop((1, (T0 + dt.timedelta(days=2 * step)).date()))
        area = _area([flat(r) for r in rows[:20 * (step + 1)]])
        assert row.readings == 20 * (step + 1)
        assert abs(row.area_km2 - area) < 2e-6 and abs(row.growth_km2 - (area - before)) < 2e-6
        before = area
    assert [(r.event_id, r.readings, r.area_km2, r.growth_km2) for r in got.values()] == [(2, 2, 0.0, 0.0)]


def test_forecast_beats_the_last_value_on_held_out_readings(spark):
    series = read_table(spark, data_dir("sf0.1"), "sensor_series").withColumnRenamed("series_reading_id", "fire_location_id")
    sensor = ["event_id", "fire_latitude", "fire_longitude"]
    start = series.groupBy(*sensor).agg(F.min("event_time").alias("start"))
    errors = []
    for hours in (3, 5, 7):
        past = series.join(start, sensor).where(F.col("event_time") <= F.col("start") + F.expr(f"INTERVAL {hours} HOURS"))
        made = forecast.temperature_forecast(past.drop("start"), history_hours=1, damping=0.75)
        known = series.where("sensor_temp_degrees_celsius < 9999").select(
            *sensor, F.col("event_time").alias("forecast_time"), "sensor_temp_degrees_celsius")
        actual = F.col("sensor_temp_degrees_celsius")
        errors.append(made.join(known, [*sensor, "forecast_time"]).agg(
            F.avg(F.abs(F.col("forecast_temperature") - actual)).alias("trend"),
            F.avg(F.abs(F.col("last_temperature") - actual)).alias("last")).first())
    assert sum(e.trend for e in errors) < 0.9 * sum(e.last for e in errors), errors


def test_refill_partner_ties_go_to_the_lesser_report(spark):
    latest = spark.createDataFrame(
        [(1, "dry", 9, 10.0, 10.0, 0, 0), (1, "b", 8, 10.001, 10.0, 5678, 2000), (1, "a", 7, 9.999, 10.0, 5600, 2000),
         (2, "alone", 6, float("nan"), 1.0, 0, 3785)],
        "event_id long, vehicle_key string, fire_truck_id long, latitude double, longitude double, "
        "litres_of_water long, litres_of_fuel long")
    got = {(r.vehicle_key, r.resource): (r.partner_key, r.partner_litres) for r in dispatch.refill_partners(latest).collect()}
    assert got == {("dry", "water"): ("a", 5600), ("dry", "fuel"): (None, None), ("alone", "water"): (None, None)}
