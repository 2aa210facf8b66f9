"""Table scans and ordered, all-or-nothing writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.schemas import FIRE_EVENTS, FIRE_TRUCKS, RAW_LINES

TABLE_SCHEMAS = {
    "fire_events": FIRE_EVENTS,
    "fire_trucks_location": FIRE_TRUCKS,
    "fire_event_lines": RAW_LINES,
    "truck_report_lines": RAW_LINES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table under ``root`` with its declared schema (never inferred)."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def read_fires(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fire_events")


def read_trucks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fire_trucks_location")


def read_fire_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fire_event_lines")


def read_truck_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "truck_report_lines")


def list_sorted(df: DataFrame, keys: list[str]) -> DataFrame:
    """The whole table in ascending key order (a range-partitioned global sort)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def write_sorted(df: DataFrame, path: str, keys: list[str], mode: str = "errorifexists") -> None:
    """Writes ``df`` range-partitioned and sorted by ``keys``, so files and row groups
    hold key ranges and their statistics prune scans on those keys."""
    (df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys])
     .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])
     .write.mode(mode).parquet(path))
