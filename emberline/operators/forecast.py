"""Short-range temperature forecast per sensor from its own past readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.sensors import SENSOR_KEY, sensor_readings

# Temperature a faulty sensor reports instead of a measurement.
FAULTY_TEMPERATURE = 9999


def temperature_forecast(fires: DataFrame, horizon_minutes: int = 60, history_hours: int = 24, damping: float = 1.0,
                         least_span_minutes: int = 20) -> DataFrame:
    """Forecast of each sensor's temperature ``horizon_minutes`` after its last reading.

    The last temperature is carried along the least-squares trend of the readings
    in the ``history_hours`` before it, leaving out faulty-sensor values.
    ``damping`` is the share of the trend that is expected to last. Readings that
    span less than ``least_span_minutes`` say nothing about a trend, so the last
    temperature is then carried forward as it is.
    """
    temperature = F.col("sensor_temp_degrees_celsius").cast("double")
    usable = sensor_readings(fires).where(temperature.isNotNull() & (temperature != FAULTY_TEMPERATURE))
    hours = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'2024-01-01 00:00:00', event_time)") / F.lit(3600.0)
    usable = usable.withColumn("_h", hours)
    last = usable.groupBy(*SENSOR_KEY).agg(
        F.max(F.struct("event_time", "fire_location_id", "sensor_temp_degrees_celsius", "_h")).alias("_last"))
    before = F.col("_h") - F.col("_last._h")
    fit = (usable.join(last, SENSOR_KEY).where(before >= -float(history_hours)).groupBy(*SENSOR_KEY, "_last")
           .agg(F.count(F.lit(1)).alias("readings"), F.regr_slope(temperature, before).alias("_slope"),
                F.min(before).alias("_first")))
    slope = F.when(F.col("_first") <= -least_span_minutes / 60.0, F.col("_slope"))
    rise = F.coalesce(slope, F.lit(0.0)) * (damping * horizon_minutes / 60.0)
    return fit.select(*SENSOR_KEY, F.col("_last.event_time").alias("last_time"),
                      F.col("_last.sensor_temp_degrees_celsius").alias("last_temperature"),
                      (F.col("_last.event_time") + F.expr(f"INTERVAL {horizon_minutes} MINUTES")).alias("forecast_time"),
                      (F.col("_last.sensor_temp_degrees_celsius") + rise).alias("forecast_temperature"),
                      slope.alias("slope_per_hour"), "readings")
