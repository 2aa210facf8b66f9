"""Streaming jobs equal their batch counterparts after deliveries in parts and a restart."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from emberline.operators import assign, fires as fire_ops
from emberline.schemas import FIRE_EVENTS, FIRE_TRUCKS, SENSOR_SERIES
from emberline.sources.tables import read_fires
from emberline.streaming import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _deliver(df, folder, name, key, lo, hi):
    """Writes rows with lo <= key < hi as one more delivered file in ``folder``."""
    tmp = tempfile.mkdtemp(prefix="emberline-part-")
    df.where((F.col(key) >= lo) & (F.col(key) < hi)).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}-{lo:09d}.parquet"))


def test_hourly_stats_survive_a_restart(spark):
    fires = read_fires(spark, data_dir("sf0.001"))
    inbox, run = tempfile.mkdtemp(prefix="emberline-inbox-"), tempfile.mkdtemp(prefix="emberline-run-")
    _deliver(fires, inbox, "fire_events", "fire_location_id", 0, 1000)
    _deliver(fires, inbox, "fire_events", "fire_location_id", 1000, 1800)
    stream = lambda: jobs.table_stream(spark, inbox, "fire_events", FIRE_EVENTS)
    jobs.hourly_stats_stream(stream(), f"{run}/out", f"{run}/cp")
    _deliver(fires, inbox, "fire_events", "fire_location_id", 1800, 10 ** 9)
    jobs.hourly_stats_stream(stream(), f"{run}/out", f"{run}/cp")
    got = jobs.read_latest(spark, f"{run}/out", ["event_id", "hour_start"], jobs.HOURLY_SCHEMA).toPandas()
    assert_same_rows(got, fire_ops.hourly_incident_stats(fires).toPandas())


def test_heat_alerts_once_per_distinct_reading(spark):
    fires = read_fires(spark, data_dir("sf0.001"))
    inbox, run = tempfile.mkdtemp(prefix="emberline-inbox-"), tempfile.mkdtemp(prefix="emberline-run-")
    _deliver(fires, inbox, "fire_events", "fire_location_id", 1300, 10 ** 9)  # later keys arrive first
    stream = lambda: jobs.table_stream(spark, inbox, "fire_events", FIRE_EVENTS)
    jobs.heat_alerts_stream(stream(), f"{run}/out", f"{run}/cp")
    _deliver(fires, inbox, "fire_events", "fire_location_id", 0, 1300)
    jobs.heat_alerts_stream(stream(), f"{run}/out", f"{run}/cp")
    raw = jobs.read_alerts(spark, f"{run}/out")
    assert raw.count() == raw.select("alert_id").distinct().count()
    content = [c for c in FIRE_EVENTS.fieldNames() if c != "fire_location_id"]
    expected = (fires.where(F.col("sensor_temp_degrees_celsius") >= 800).groupBy(*content)
                .agg(F.min("fire_location_id").alias("alert_id")))
    assert sorted(r[0] for r in raw.select("alert_id").collect()) == sorted(
        r[0] for r in expected.select("alert_id").collect())


def test_a_copy_in_a_later_batch_raises_no_second_alert(spark):
    from tests.builders import T0, fires as make_fires
    hot = lambda key, temp: (key, 1, 1.0, 2.0, 1, T0, 5.0, temp)  # made-up readings of one place and time
    rows = make_fires(spark, [hot(5, 900), hot(6, 900), hot(7, 700), hot(11, 900), hot(12, 950), hot(21, 900), hot(22, None)])
    inbox, run = tempfile.mkdtemp(prefix="emberline-inbox-"), tempfile.mkdtemp(prefix="emberline-run-")
    for lo in (0, 10, 20):
        _deliver(rows, inbox, "fire_events", "fire_location_id", lo, lo + 10)
        jobs.heat_alerts_stream(jobs.table_stream(spark, inbox, "fire_events", FIRE_EVENTS), f"{run}/out", f"{run}/cp")
    assert sorted(r.alert_id for r in spark.read.parquet(f"{run}/out").collect()) == [5, 12]


def test_nearest_safe_zone_updates_in_small_batches(spark):
    from tests.builders import fires as make_fires, trucks as make_trucks
    # Made-up rows in incident 1, with a truck at (0, 0); code 1 puts each safe point 0.00045 degrees south.
    fires = make_fires(spark, [
        (10, 1, 0.01045, 0.0, 1),      # far safe point, the only one at first
        (11, 1, 0.00045, 0.003, 1),    # a nearer one arrives later
        (12, 1, 0.00045, -0.003, 1),   # exactly as near: a tie in a later batch
        (13, 1, 0.00045, 0.003, 1),    # the same safe point again: its count grows
        (14, 1, 0.5, 0.0, 1),          # far away: changes nothing
        (15, 2, 1.00045, 1.0, 1),      # incident 2 gets its first reading with its first truck
    ])
    trucks = make_trucks(spark, [
        (1, 1, 0.0, 0.0), (2, 1, 0.01, 0.0001), (3, 1, 0.0, 0.0),
        (4, 2, 1.001, 1.0), (5, 1, 0.0, 0.0, False)])
    inbox, run = tempfile.mkdtemp(prefix="emberline-inbox-"), tempfile.mkdtemp(prefix="emberline-run-")
    r = lambda: jobs.table_stream(spark, inbox, "fire_events", FIRE_EVENTS, files_per_batch=1)
    t = lambda: jobs.table_stream(spark, inbox, "fire_trucks_location", FIRE_TRUCKS, files_per_batch=1)
    _deliver(trucks, inbox, "fire_trucks_location", "fire_truck_id", 1, 2)
    _deliver(fires, inbox, "fire_events", "fire_location_id", 10, 11)
    jobs.nearest_safe_zone_stream(r(), t(), f"{run}/state", f"{run}/cp")
    for (tl, th), (rl, rh) in [((2, 3), (11, 12)), ((3, 4), (12, 14)), ((4, 6), (14, 16))]:
        _deliver(trucks, inbox, "fire_trucks_location", "fire_truck_id", tl, th)
        _deliver(fires, inbox, "fire_events", "fire_location_id", rl, rh)
    jobs.nearest_safe_zone_stream(r(), t(), f"{run}/state", f"{run}/cp")
    want = assign.nearest_safe_zone(trucks, fires).toPandas()
    assert len(want[want.fire_truck_id == 1]) == 3
    assert_same_rows(jobs.read_assignments(spark, f"{run}/state").toPandas(), want)
    assert_same_rows(jobs.read_assignments(spark, f"{run}/state", advisories_only=True).toPandas(),
                     assign.movement_advisories(assign.nearest_safe_zone(trucks, fires)).toPandas())
    log = spark.read.parquet(f"{run}/state/positions")
    rewrites = log.where((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)).select("_batch").distinct()
    assert rewrites.count() >= 3


def test_silence_alerts_follow_late_and_repeated_readings(spark):
    """Made-up sensors: late readings correct, split and remove alerts, across a restart after every delivery."""
    start = dt.datetime(2024, 7, 24, 12, 0)
    at = lambda minute: start + dt.timedelta(minutes=minute)
    row = lambda key, sensor, minute: (key, 1, at(minute), float(sensor), 0.0, 1, 5.0, 300)
    deliveries = [
        [row(1, 1, 0), row(2, 1, 100), row(3, 2, 0), row(4, 3, 80)],    # 1 silent 0 to 100; 2 silent since 0; 3 just in time
        [row(11, 1, 50), row(12, 1, 100), row(13, 2, 20)],              # late: splits 1's silence; 2's starts later
        [row(21, 1, 20), row(22, 1, 35), row(23, 2, 101)],              # late: removes 1's first part; 2 is heard again
        [row(31, 1, 20), (32, 1, None, 9.0, 0.0, 1, 5.0, 300), (33, 1, at(900), float("nan"), 0.0, 1, 5.0, 300)],
    ]
    expected = [
        {(1, 0, 100), (2, 0, None)},
        {(1, 0, 50), (1, 50, 100), (2, 20, None)},
        {(1, 50, 100), (2, 20, 101), (3, 80, None)},
        {(1, 50, 100), (2, 20, 101), (3, 80, None)},
    ]
    inbox, run = tempfile.mkdtemp(prefix="emberline-inbox-"), tempfile.mkdtemp(prefix="emberline-run-")
    minute = lambda t: None if t is None else int((t - start).total_seconds() // 60)
    for n, (rows, alerts) in enumerate(zip(deliveries, expected)):
        _deliver(spark.createDataFrame(rows, SENSOR_SERIES), inbox, "sensor_series", "series_reading_id", n * 10, n * 10 + 10)
        jobs.silence_alerts_stream(jobs.table_stream(spark, inbox, "sensor_series", SENSOR_SERIES), f"{run}/out", f"{run}/cp")
        got = [(int(r.fire_latitude), minute(r.silent_since), minute(r.heard_again))
               for r in jobs.read_silences(spark, f"{run}/out").collect()]
        assert sorted(got, key=str) == sorted(alerts, key=str)
    log = spark.read.parquet(f"{run}/out/alerts")
    assert log.where("_batch = 3").count() == 0  # repeated and unusable readings change nothing
    assert log.where("fire_latitude = 1 AND change = 'withdrawn'").count() == 1
