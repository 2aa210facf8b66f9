"""Per-sensor time series: a sensor is a fixed position within an incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.compass import wind_bearing, wind_label
from emberline.functions.geo import is_real
from emberline.operators.series import with_neighbours

SENSOR_KEY = ["event_id", "fire_latitude", "fire_longitude"]


def _seconds_between(earlier: str, later: str) -> F.Column:
    return F.expr(f"timestampdiff(SECOND, {earlier}, {later})")


def sensor_readings(fires: DataFrame) -> DataFrame:
    """Readings with incident, time and a real position: those that belong to a sensor."""
    return fires.where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull()
                       & is_real("fire_latitude") & is_real("fire_longitude"))


def latest_sensor_reading(fires: DataFrame) -> DataFrame:
    """Latest reading of each sensor (time, then key, decide) and its reading count."""
    latest = F.max(F.struct("event_time", "fire_location_id", "wind_direction", "wind_speed_m_per_sec",
                            "sensor_temp_degrees_celsius"))
    return (sensor_readings(fires).groupBy(*SENSOR_KEY)
            .agg(latest.alias("_r"), F.count(F.lit(1)).alias("readings"))
            .select(*SENSOR_KEY, "_r.fire_location_id", "_r.event_time", "_r.wind_direction",
                    "_r.wind_speed_m_per_sec", "_r.sensor_temp_degrees_celsius", "readings"))


def sensor_temperature_change(fires: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Temperature change and time gap since the same sensor's previous reading."""
    prev = with_neighbours(sensor_readings(fires), SENSOR_KEY, "event_time", "fire_location_id",
                           ["sensor_temp_degrees_celsius"], block_seconds, following=False)
    return prev.select(
        "fire_location_id", "event_id", F.col("previous.fire_location_id").alias("previous_id"),
        _seconds_between("previous.event_time", "event_time").alias("seconds_since_previous"),
        (F.col("sensor_temp_degrees_celsius") - F.col("previous.sensor_temp_degrees_celsius"))
        .alias("temperature_change"))


def sensor_outages(fires: DataFrame, gap_minutes: int = 60, block_seconds: int = 3600) -> DataFrame:
    """Consecutive readings of a sensor more than ``gap_minutes`` apart."""
    pairs = with_neighbours(sensor_readings(fires), SENSOR_KEY, "event_time", "fire_location_id", [],
                            block_seconds, previous=False).select(
        *SENSOR_KEY, F.col("event_time").alias("gap_start"), F.col("fire_location_id").alias("before_id"),
        F.col("following.event_time").alias("gap_end"), F.col("following.fire_location_id").alias("after_id"))
    return (pairs.where(F.col("gap_end") > F.col("gap_start") + F.expr(f"INTERVAL {gap_minutes} MINUTES"))
            .select(*SENSOR_KEY, "gap_start", "gap_end", "before_id", "after_id"))


def wind_shift_alerts(fires: DataFrame, within_minutes: int = 60, min_turn_deg: int = 90,
                      block_seconds: int = 3600) -> DataFrame:
    """Consecutive known-wind readings of a sensor that turn by ``min_turn_deg`` or more within the window."""
    known = sensor_readings(fires).where(F.col("wind_direction").between(1, 8))
    pairs = with_neighbours(known, SENSOR_KEY, "event_time", "fire_location_id", ["wind_direction"],
                            block_seconds, previous=False).select(
        "event_id", F.col("fire_location_id").alias("before_id"), F.col("event_time").alias("_t0"),
        F.col("wind_direction").alias("_c0"), F.col("following.fire_location_id").alias("after_id"),
        F.col("following.event_time").alias("after_time"), F.col("following.wind_direction").alias("_c1"))
    diff = F.abs(wind_bearing("_c1") - wind_bearing("_c0"))
    turn = F.least(diff, F.lit(360) - diff).cast("long")
    return (pairs.where(F.col("after_id").isNotNull()
                        & (F.col("after_time") <= F.col("_t0") + F.expr(f"INTERVAL {within_minutes} MINUTES")))
            .withColumn("turn_deg", turn)
            .where(F.col("turn_deg") >= min_turn_deg)
            .select("event_id", "before_id", "after_id", "after_time", wind_label("_c0").alias("from_label"),
                    wind_label("_c1").alias("to_label"), "turn_deg"))


def late_reading_report(fires: DataFrame, late_minutes: int = 60, block_keys: int = 50_000) -> DataFrame:
    """Readings loaded after a reading of their incident taken more than ``late_minutes`` later.

    ``high_water`` is the latest time among earlier-loaded readings of the same
    incident: a running maximum in key order. A single window over an incident
    would put a large incident on one task, so keys are cut into blocks of
    ``block_keys``: the maximum of each (incident, block) is computed and carried
    forward over the incident's earlier blocks (a table of one row per block),
    and the running maximum inside a block is a window bounded by the block size.
    """
    timed = (fires.where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull())
             .select("fire_location_id", "event_id", "event_time",
                     F.floor(F.col("fire_location_id") / F.lit(block_keys)).alias("_block")))
    per_block = timed.groupBy("event_id", "_block").agg(F.max("event_time").alias("_block_max"))
    earlier = Window.partitionBy("event_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select("event_id", "_block", F.max("_block_max").over(earlier).alias("_before_block"))
    inside = Window.partitionBy("event_id", "_block").orderBy("fire_location_id").rowsBetween(
        Window.unboundedPreceding, -1)
    within = timed.withColumn("_in_block", F.max("event_time").over(inside))
    hw = within.join(carried, ["event_id", "_block"], "inner").withColumn(
        "high_water", F.greatest("_in_block", "_before_block"))
    late = hw.where(F.col("high_water") > F.col("event_time") + F.expr(f"INTERVAL {late_minutes} MINUTES"))
    return late.select("fire_location_id", "event_id", "event_time", "high_water",
                       _seconds_between("event_time", "high_water").alias("lateness_seconds"))
