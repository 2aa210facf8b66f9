"""Data quality: repeated deliveries and per-incident counts of suspect values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.geo import is_real
from emberline.functions.text import vehicle_key
from emberline.schemas import FIRE_COLUMNS, FUEL_CAPACITY_L, TRUCK_COLUMNS, WATER_CAPACITY_L

FIRE_CONTENT = [c for c in FIRE_COLUMNS if c != "fire_location_id"]
TRUCK_CONTENT = [c for c in TRUCK_COLUMNS if c != "fire_truck_id"]


def _copy_groups(df: DataFrame, key: str, content: list[str]) -> DataFrame:
    """Rows equal in every content column (NULL = NULL, NaN = NaN, as grouping does)."""
    return df.groupBy(*content).agg(F.min(key).alias("first_id"), F.count(F.lit(1)).alias("copies"),
                                    F.max(key).alias("last_id"))


def duplicate_readings(fires: DataFrame) -> DataFrame:
    return (_copy_groups(fires, "fire_location_id", FIRE_CONTENT).where(F.col("copies") >= 2)
            .select("first_id", "copies", "last_id"))


def duplicate_truck_reports(trucks: DataFrame) -> DataFrame:
    return (_copy_groups(trucks, "fire_truck_id", TRUCK_CONTENT).where(F.col("copies") >= 2)
            .select("first_id", "copies", "last_id"))


def first_deliveries(fires: DataFrame) -> DataFrame:
    """Each reading once: the delivery with the least key, all columns as stored."""
    first = F.min(F.struct(*FIRE_COLUMNS))
    return fires.groupBy(*FIRE_CONTENT).agg(first.alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in FIRE_COLUMNS])


def _n_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.col("_n")).otherwise(0)).cast("long")


def reading_quality_report(fires: DataFrame) -> DataFrame:
    """Per incident (NULL incident as its own row): counts of missing or suspect values.

    Every count depends only on the content columns, so the table is first
    folded to distinct contents with their multiplicity (which also yields the
    repeated deliveries), then summed per incident: two aggregations, no join.
    """
    groups = fires.groupBy(*FIRE_CONTENT).agg(F.count(F.lit(1)).alias("_n"))
    lat, lon = F.col("fire_latitude"), F.col("fire_longitude")
    code = F.col("wind_direction")
    return groups.groupBy("event_id").agg(
        F.sum("_n").cast("long").alias("readings"),
        _n_if(F.col("event_time").isNull()).alias("missing_time"),
        _n_if(~(is_real(lat) & is_real(lon))).alias("missing_position"),
        _n_if((lat == 0) & (lon == 0)).alias("zero_position"),
        _n_if((is_real(lat) & ((lat < -90) | (lat > 90))) | (is_real(lon) & ((lon < -180) | (lon > 180))))
        .alias("out_of_range"),
        _n_if(code.isNull() | ~code.between(1, 8)).alias("unknown_wind"),
        _n_if(F.col("wind_speed_m_per_sec").isNull()).alias("missing_speed"),
        _n_if(F.col("sensor_temp_degrees_celsius").isNull()).alias("missing_temperature"),
        F.sum(F.col("_n") - 1).cast("long").alias("copies"))


def truck_report_quality(trucks: DataFrame, water_max: int = WATER_CAPACITY_L,
                         fuel_max: int = FUEL_CAPACITY_L) -> DataFrame:
    """Per incident: invalid, unplaced, unnamed, overfull and repeated reports, and name variants."""
    groups = trucks.groupBy(*TRUCK_CONTENT).agg(F.count(F.lit(1)).alias("_n"))
    lat, lon = F.col("latitude"), F.col("longitude")
    return groups.groupBy("event_id").agg(
        F.sum("_n").cast("long").alias("reports"),
        _n_if(~F.coalesce(F.col("valid"), F.lit(False))).alias("not_valid"),
        _n_if(~(is_real(lat) & is_real(lon))).alias("missing_position"),
        _n_if((lat == 0) & (lon == 0)).alias("zero_position"),
        _n_if(F.col("fire_truck_name").isNull()).alias("missing_name"),
        _n_if(F.col("litres_of_water") > water_max).alias("water_over"),
        _n_if(F.col("litres_of_fuel") > fuel_max).alias("fuel_over"),
        (F.countDistinct("fire_truck_name") - F.countDistinct(vehicle_key("fire_truck_name")))
        .cast("long").alias("name_variants"),
        F.sum(F.col("_n") - 1).cast("long").alias("copies"))
