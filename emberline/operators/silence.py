"""Sensors that fall silent: readings folded to runs without a long gap, and the silences between runs.

A run is all that has to be remembered of the readings in it. Runs can be merged
in any order and any number of times, so late and repeated readings lead to the
same silences as readings in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.functions.geo import is_real

SENSOR = ["event_id", "fire_latitude", "fire_longitude"]
_SENSOR_FIELDS = [T.StructField("event_id", T.LongType()), T.StructField("fire_latitude", T.DoubleType()),
                  T.StructField("fire_longitude", T.DoubleType())]
RUN_SCHEMA = T.StructType([*_SENSOR_FIELDS, T.StructField("heard_from", T.TimestampNTZType()),
                           T.StructField("heard_to", T.TimestampNTZType())])
SILENCE_SCHEMA = T.StructType([*_SENSOR_FIELDS, T.StructField("silent_since", T.TimestampNTZType()),
                               T.StructField("heard_again", T.TimestampNTZType())])


def _minutes(n: int) -> Column:
    return F.make_dt_interval(mins=F.lit(n))


def reading_runs(readings: DataFrame, limit_minutes: int) -> DataFrame:
    """One run per sensor and time block of ``limit_minutes``, within which no gap can be too long.

    A plain aggregate, so a sensor's readings are folded before they are shuffled.
    Readings without a sensor position, incident or time take no part.
    """
    heard = readings.where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull()
                           & is_real("fire_latitude") & is_real("fire_longitude"))
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', event_time)")
    block = micros - F.pmod(micros, F.lit(limit_minutes * 60_000_000))
    return (heard.groupBy(*SENSOR, block.alias("_block"))
            .agg(F.min("event_time").alias("heard_from"), F.max("event_time").alias("heard_to")).drop("_block"))


def merge_runs(runs: DataFrame, limit_minutes: int) -> DataFrame:
    """Runs of a sensor that overlap or lie at most ``limit_minutes`` apart, made one."""
    by_time = Window.partitionBy(*SENSOR).orderBy("heard_from", "heard_to")
    reach = F.max("heard_to").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reach.isNull() | (F.col("heard_from") > reach + _minutes(limit_minutes)), 1).otherwise(0)
    return (runs.withColumn("_starts", starts)
            .withColumn("_run", F.sum("_starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*SENSOR, "_run").agg(F.min("heard_from").alias("heard_from"), F.max("heard_to").alias("heard_to"))
            .drop("_run"))


def silences(runs: DataFrame, limit_minutes: int) -> DataFrame:
    """The silence after each merged run. The last run of a sensor is followed by one
    only if the latest reading of any sensor came more than ``limit_minutes`` later."""
    latest = runs.agg(F.max("heard_to").cast("string").alias("t")).first()["t"]
    following = F.lead("heard_from").over(Window.partitionBy(*SENSOR).orderBy("heard_from"))
    overdue = F.col("heard_to") + _minutes(limit_minutes) < F.lit(latest).cast("timestamp_ntz")
    return (runs.withColumn("heard_again", following).where(F.col("heard_again").isNotNull() | overdue)
            .select(*SENSOR, F.col("heard_to").alias("silent_since"), "heard_again"))
