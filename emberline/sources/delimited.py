"""Parsing delivered comma-separated lines into typed rows, with a reason for every bad line.

Each delivered file arrives as rows of (file_path, line_number, line). Lines are
split on commas outside double quotes; a field may be quoted, and the quotes
are removed. Every field is checked against its declared type with Spark
expressions, so parsing runs on the executors and a bad line is named, not
silently turned into NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.schemas import FIRE_FILE_FIELDS, TRUCK_FILE_FIELDS, TRUCK_NAME_MAX

END_OF_DATA = "\\."
_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"
_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

# Declared kind of each file field.
FIRE_FIELD_KINDS = {
    "event_id": "integer", "event_time": "time", "fire_latitude": "real", "fire_longitude": "real",
    "wind_direction": "integer", "wind_speed_m_per_sec": "real", "sensor_temp_degrees_celsius": "integer",
}
TRUCK_FIELD_KINDS = {
    "event_id": "integer", "event_time": "time", "litres_of_water": "integer", "litres_of_fuel": "integer",
    "fire_truck_name": "text", "latitude": "real", "longitude": "real",
}


def _time_value(v: Column) -> Column:
    part = [F.regexp_extract(v, _TIME, i).cast("int") for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5].cast("decimal(8,6)"))
    return F.when(v.rlike(_TIME) & (part[5] < 60), ts)


def with_fields(lines: DataFrame) -> DataFrame:
    """Adds ``_parts``, the line split at commas with an even number of quotes after them.

    Lines are cut at their quotes first, and commas outside quotes become line
    breaks, which no line holds. That takes time in proportion to the line.
    """
    df = lines.withColumn("_pieces", F.split("line", '"', -1)).withColumn("_quotes", F.size("_pieces") - 1)
    outside = F.transform("_pieces", lambda piece, at: F.when((F.col("_quotes") - at) % 2 == 0, F.translate(piece, ",", "\n"))
                          .otherwise(piece))
    return df.withColumn("_parts", F.split(F.array_join(outside, '"'), "\n", -1)).drop("_pieces", "_quotes")


def parse_fields(lines: DataFrame, fields: list[str], kinds: dict[str, str],
                 text_max: int | None = None) -> DataFrame:
    """Adds the typed fields, ``is_data`` (false for the end marker) and ``reason`` (NULL when good).

    The work is staged (raw field, unquoted value, typed value, fault) so each
    step is computed once per line and the generated code stays small.
    """
    df = with_fields(lines)
    raw = {f"_raw{i}": F.try_element_at(F.col("_parts"), F.lit(i + 1)) for i in range(len(fields))}
    df = df.withColumns(raw)
    unquoted = {}
    for i in range(len(fields)):
        r = F.col(f"_raw{i}")
        quoted = r.rlike(r'^".*"$') & (F.length(r) >= 2)
        unquoted[f"_val{i}"] = F.when(quoted, F.expr(f"substr(_raw{i}, 2, length(_raw{i}) - 2)")).otherwise(r)
    df = df.withColumns(unquoted)
    typed, faults = {}, []
    for i, name in enumerate(fields):
        raw_c, value = F.col(f"_raw{i}"), F.col(f"_val{i}")
        kind = kinds[name]
        if kind == "text":
            present = F.coalesce(raw_c, F.lit("")) != ""
            typed[name] = F.when(present, value)
            if text_max is not None:
                faults.append((present & (F.length(value) > text_max), f"{name} longer than {text_max}"))
            continue
        present = F.coalesce(value, F.lit("")) != ""
        if kind == "integer":
            parsed = F.when(value.rlike(_INTEGER), value.try_cast("long"))
            message = f"{name} is not an integer"
        elif kind == "real":
            parsed = F.when(value.rlike(_DECIMAL), value.try_cast("double"))
            message = f"{name} is not a number"
        else:
            parsed = _time_value(value)
            message = f"{name} is not a valid yyyy-MM-dd HH:mm:ss time"
        typed[name] = F.when(present, parsed)
        faults.append(((F.coalesce(F.col(f"_val{i}"), F.lit("")) != "") & F.col(name).isNull(), message))
    df = df.withColumns(typed)
    reason = F.when(F.size("_parts") != len(fields), F.lit(f"expected {len(fields)} fields"))
    for cond, text in faults:
        reason = reason.when(cond, F.lit(text))
    is_data = F.col("line") != F.lit(END_OF_DATA)
    # The partition id (always >= 0) is non-deterministic to the optimizer, so a filter
    # on ``reason`` stays above this projection instead of being rewritten into every
    # parse step; each step then runs once per line.
    out = df.withColumn("is_data", is_data).withColumn(
        "reason", F.when(is_data & (F.spark_partition_id() >= 0), reason))
    helpers = ["_parts"] + [f"_raw{i}" for i in range(len(fields))] + [f"_val{i}" for i in range(len(fields))]
    return out.drop(*helpers)


def parse_fire_lines(lines: DataFrame) -> DataFrame:
    return parse_fields(lines, FIRE_FILE_FIELDS, FIRE_FIELD_KINDS)


def parse_truck_lines(lines: DataFrame, name_max: int = TRUCK_NAME_MAX) -> DataFrame:
    return parse_fields(lines, TRUCK_FILE_FIELDS, TRUCK_FIELD_KINDS, text_max=name_max)


def bad_lines(parsed: DataFrame, source: str) -> DataFrame:
    """Every bad line as stored, with the source name and the reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select(F.lit(source).alias("source"), "file_path", "line_number", "line", "reason"))


def clean_file_rows(parsed: DataFrame) -> DataFrame:
    """Data lines of files that hold no bad line (a file loads whole or not at all)."""
    rejected = parsed.where(F.col("reason").isNotNull()).select("file_path").distinct()
    return parsed.where(F.col("is_data")).join(rejected, "file_path", "left_anti")


def rejected_files(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("reason").isNotNull()).groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("bad_lines"), F.min("line_number").alias("first_bad_line")))
