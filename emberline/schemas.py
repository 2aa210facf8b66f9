"""Declared schemas of the two tables, their defaults, bounds and sort keys."""

from __future__ import annotations

from pyspark.sql import types as T

FIRE_EVENTS = T.StructType([
    T.StructField("fire_location_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("fire_latitude", T.DoubleType()),
    T.StructField("fire_longitude", T.DoubleType()),
    T.StructField("wind_direction", T.LongType()),
    T.StructField("wind_speed_m_per_sec", T.DoubleType()),
    T.StructField("sensor_temp_degrees_celsius", T.LongType()),
])

# Readings of the fixed sensors that report regularly: a key of their own, otherwise the same columns.
SENSOR_SERIES = T.StructType([T.StructField("series_reading_id", T.LongType()), *FIRE_EVENTS.fields[1:]])

FIRE_TRUCKS = T.StructType([
    T.StructField("fire_truck_id", T.LongType()),
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("litres_of_water", T.LongType()),
    T.StructField("litres_of_fuel", T.LongType()),
    T.StructField("fire_truck_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("valid", T.BooleanType()),
])

RAW_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Fields of one delivered reading line, in file order (the key is generated).
FIRE_FILE_FIELDS = ["event_id", "event_time", "fire_latitude", "fire_longitude",
                    "wind_direction", "wind_speed_m_per_sec", "sensor_temp_degrees_celsius"]
# Fields of one delivered truck report line, in file order.
TRUCK_FILE_FIELDS = ["event_id", "event_time", "litres_of_water", "litres_of_fuel",
                     "fire_truck_name", "latitude", "longitude"]

# Column defaults used where a load omits the column entirely.
TRUCK_DEFAULTS = {"litres_of_water": 1893, "litres_of_fuel": 1500, "valid": True}
TRUCK_NAME_MAX = 50
WATER_CAPACITY_L = 5678
FUEL_CAPACITY_L = 3785

# Declared storage order of each table.
FIRE_SORT_KEYS = ["fire_location_id", "event_id", "event_time"]
TRUCK_SORT_KEYS = ["event_id", "fire_truck_id", "event_time"]

FIRE_COLUMNS = [f.name for f in FIRE_EVENTS.fields]
TRUCK_COLUMNS = [f.name for f in FIRE_TRUCKS.fields]
