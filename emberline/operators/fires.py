"""Transforms of the fire sensor readings: safe points, wind arrows, heat, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions import compass, text
from emberline.schemas import FIRE_COLUMNS


def for_incident(df: DataFrame, event_id: int) -> DataFrame:
    """Rows of one incident; the filter reaches the Parquet scan."""
    return df.where(F.col("event_id") == F.lit(event_id))


def with_safe_points(fires: DataFrame, lat: str = "fire_latitude", lon: str = "fire_longitude",
                     code: str = "wind_direction") -> DataFrame:
    """Adds ``suggested_latitude``/``suggested_longitude``, one fixed step upwind.

    The wind code is the direction the wind blows *toward*; the safe point lies
    opposite. Unknown codes and NULL or NaN coordinates give NULL. A feed that
    reports where the wind blows *from* must be turned round first, or the safe
    point lands downwind.
    """
    return fires.withColumns({
        "suggested_latitude": compass.safe_latitude(lat, code),
        "suggested_longitude": compass.safe_longitude(lon, code),
    })


def safe_zones(fires: DataFrame) -> DataFrame:
    """Reading key, incident and safe point of every reading."""
    return with_safe_points(fires).select("fire_location_id", "event_id", "suggested_latitude",
                                          "suggested_longitude")


def wind_vectors(fires: DataFrame, deg_per_mps: float = compass.ARROW_DEG_PER_MPS) -> DataFrame:
    """Compass label, bearing and downwind arrow end of every reading."""
    return fires.select(
        "fire_location_id", "event_id",
        compass.wind_label("wind_direction").alias("wind_label"),
        compass.wind_bearing("wind_direction").cast("long").alias("bearing_deg"),
        compass.arrow_end_latitude("fire_latitude", "wind_direction", "wind_speed_m_per_sec",
                                   deg_per_mps).alias("end_latitude"),
        compass.arrow_end_longitude("fire_longitude", "wind_direction", "wind_speed_m_per_sec",
                                    deg_per_mps).alias("end_longitude"),
    )


def temperature_range(fires: DataFrame) -> DataFrame:
    """Least and greatest temperature per incident (partial aggregation before the shuffle)."""
    return (fires.where(F.col("event_id").isNotNull())
            .groupBy("event_id")
            .agg(F.min("sensor_temp_degrees_celsius").alias("temp_min"),
                 F.max("sensor_temp_degrees_celsius").alias("temp_max")))


def heat_scale(fires: DataFrame) -> DataFrame:
    """Temperature on a 0 (coolest of the incident) to 1 (hottest) scale; 0.5 when flat."""
    t = F.col("sensor_temp_degrees_celsius")
    ranges = temperature_range(fires)
    scaled = (fires.where(F.col("event_id").isNotNull())
              .select("fire_location_id", "event_id", "sensor_temp_degrees_celsius")
              .join(ranges, "event_id", "left"))
    span = F.col("temp_max") - F.col("temp_min")
    heat = (F.when(t.isNull(), F.lit(None).cast("double"))
            .when(span == 0, F.lit(0.5))
            .otherwise(F.try_divide((t - F.col("temp_min")).cast("double"), span.cast("double"))))
    return scaled.select("fire_location_id", "event_id", "temp_min", "temp_max", heat.alias("heat"))


def fire_labels(fires: DataFrame) -> DataFrame:
    """Hover texts of each reading's fire point and wind arrow ends."""
    return fires.select(
        "fire_location_id",
        text.fire_label("sensor_temp_degrees_celsius").alias("fire_label"),
        text.start_label("sensor_temp_degrees_celsius", "fire_latitude", "fire_longitude").alias("start_label"),
        text.end_label("wind_speed_m_per_sec", "wind_direction").alias("end_label"),
    )


def fire_timeline(fires: DataFrame, event_id: int) -> DataFrame:
    """All readings of one incident, oldest first, key as the tie-break."""
    return for_incident(fires, event_id).select(*FIRE_COLUMNS).orderBy(
        F.col("event_time").asc_nulls_first(), F.col("fire_location_id"))


def incident_fire_layer(fires: DataFrame, event_id: int) -> DataFrame:
    """The fire layer of one incident's map, in time order: heat, arrow end and hover texts."""
    one = for_incident(fires, event_id)
    heat = heat_scale(one).select("fire_location_id", "heat")
    arrows = wind_vectors(one).select("fire_location_id", "end_latitude", "end_longitude")
    labels = fire_labels(one)
    layer = (one.select("fire_location_id", "event_time", "fire_latitude", "fire_longitude")
             .join(heat, "fire_location_id", "left")
             .join(arrows, "fire_location_id", "left")
             .join(labels, "fire_location_id", "left"))
    return layer.orderBy(F.col("event_time").asc_nulls_first(), F.col("fire_location_id"))


def hour_start(ts: str):
    """The clock hour of a zone-free timestamp, still zone-free (no session-zone conversion)."""
    t = F.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hourly_incident_stats(fires: DataFrame) -> DataFrame:
    """Readings, hottest temperature and mean wind speed per incident and clock hour."""
    return (fires.where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull())
            .groupBy("event_id", hour_start("event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.max("sensor_temp_degrees_celsius").alias("max_temperature"),
                 F.avg("wind_speed_m_per_sec").alias("mean_wind_speed")))


def wind_direction_counts(fires: DataFrame) -> DataFrame:
    """How often the wind blew toward each compass direction, per incident."""
    label = F.coalesce(compass.wind_label("wind_direction"), F.lit("unknown"))
    counts = (fires.where(F.col("event_id").isNotNull())
              .groupBy("event_id", label.alias("wind_label"))
              .agg(F.count(F.lit(1)).alias("readings")))
    total = F.sum("readings").over(Window.partitionBy("event_id"))
    return counts.withColumn("share", F.col("readings") / total)


def heat_grid(fires: DataFrame, cell_deg: float = 0.001) -> DataFrame:
    """Readings and temperatures gathered into square cells of ``cell_deg`` degrees."""
    lat, lon = F.col("fire_latitude"), F.col("fire_longitude")
    placed = fires.where(F.col("event_id").isNotNull() & lat.isNotNull() & ~F.isnan(lat)
                         & lon.isNotNull() & ~F.isnan(lon))
    return (placed.groupBy("event_id",
                           F.floor(lat / F.lit(cell_deg)).cast("long").alias("cell_lat"),
                           F.floor(lon / F.lit(cell_deg)).cast("long").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.max("sensor_temp_degrees_celsius").alias("max_temperature"),
                 F.avg("sensor_temp_degrees_celsius").alias("mean_temperature")))


def approx_temperature_quantiles(fires: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of temperature per incident.

    ``percentile_approx`` keeps a bounded sketch per incident (merged map-side),
    so a large incident never gathers its values in one place; the relative
    rank error is at most 1 / accuracy.
    """
    t = F.col("sensor_temp_degrees_celsius")
    q = F.percentile_approx(t, [0.5, 0.9, 0.99], accuracy)
    return (fires.where(F.col("event_id").isNotNull() & t.isNotNull())
            .groupBy("event_id")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("event_id", "readings",
                    F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90"),
                    F.col("_q")[2].cast("long").alias("p99")))
