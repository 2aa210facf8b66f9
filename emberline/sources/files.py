"""Delivered text files read as (file_path, line_number, line) rows, the input of the loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.schemas import FIRE_EVENTS, FIRE_TRUCKS
from emberline.sources.loader import fire_rows, truck_rows


def read_delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files under ``path``, with its file and 1-based line number.

    A large file is read as several splits, each by one task. A line's number is
    its place inside its split (a window per split, bounded by the split size)
    plus the line count of the file's earlier splits, carried over a table of one
    row per split. No window ever holds a whole file, so one huge delivery is
    numbered by as many tasks as it has splits.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line"))
    in_split = Window.partitionBy("file_path", "_block").orderBy("_pos")
    numbered = raw.withColumn("_i", F.row_number().over(in_split))
    splits = raw.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_path", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return numbered.join(starts, ["file_path", "_block"]).select(
        "file_path", (F.col("_start") + F.col("_i")).cast("long").alias("line_number"), "line")


def load_csv(spark: SparkSession, path: str, kind: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and rejected files of headerless, comma-separated, double-quoted files.

    ``kind`` is ``"readings"`` or ``"trucks"``; the field order is the declared
    file order of that table, and a file with any bad line loads nothing.
    """
    lines = read_delivered_lines(spark, path)
    if kind == "readings":
        rows, rejected = fire_rows(lines)
        return rows.select(*FIRE_EVENTS.fieldNames()), rejected
    if kind == "trucks":
        rows, rejected = truck_rows(lines)
        return rows.select(*FIRE_TRUCKS.fieldNames()), rejected
    raise ValueError(f"unknown kind {kind!r}")

