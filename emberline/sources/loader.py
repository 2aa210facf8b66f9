"""Loading delivered reading and truck report files into the typed tables.

A file is one load: if any of its lines is bad the whole file is rejected and
reported, and the other files load. Row keys are numbered 1, 2, 3, ... in path
order, then line order. Tables are written sorted by their declared keys and
published only once completely written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.schemas import (FIRE_COLUMNS, FIRE_EVENTS, FIRE_SORT_KEYS, FIRE_TRUCKS, TRUCK_COLUMNS,
                               TRUCK_DEFAULTS, TRUCK_SORT_KEYS)
from emberline.session import new_run_dir, written
from emberline.sources import delimited, publish
from emberline.sources.keys import number_rows


def _staged(parsed: DataFrame, purpose: str) -> DataFrame:
    """Parsed lines written once as a typed staging table; rejection, numbering and the
    final write all read it instead of parsing the text again."""
    return written(parsed.drop("line"), new_run_dir(parsed.sparkSession, purpose), "parsed")


def with_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Adds each defaulted column the load did not supply; supplied columns keep their NULLs."""
    missing = {name: F.lit(value) for name, value in defaults.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def fire_rows(lines: DataFrame, start: int = 1) -> tuple[DataFrame, DataFrame]:
    """Typed reading rows of the clean files and the rejected files with their bad-line counts."""
    parsed = _staged(delimited.parse_fire_lines(lines), "staging_fire_lines")
    keyed = number_rows(delimited.clean_file_rows(parsed), "fire_location_id", start)
    rows = keyed.select(*[F.col(f.name).cast(f.dataType) for f in FIRE_EVENTS.fields])
    return rows, delimited.rejected_files(parsed)


def truck_rows(lines: DataFrame, start: int = 1) -> tuple[DataFrame, DataFrame]:
    """Typed truck report rows (valid defaulted to true) and the rejected files."""
    parsed = _staged(delimited.parse_truck_lines(lines), "staging_truck_lines")
    keyed = number_rows(delimited.clean_file_rows(parsed), "fire_truck_id", start)
    present = keyed.select("fire_truck_id", *[c for c in TRUCK_COLUMNS if c in keyed.columns and c != "fire_truck_id"])
    filled = with_defaults(present, TRUCK_DEFAULTS)
    rows = filled.select(*[F.col(f.name).cast(f.dataType) for f in FIRE_TRUCKS.fields])
    return rows, delimited.rejected_files(parsed)


def load_fire_readings(spark: SparkSession, lines: DataFrame, table_root: str) -> DataFrame:
    """Loads all clean reading files as a new published version; returns the rejected files."""
    rows, rejected = fire_rows(lines)
    publish.publish(rows.select(*FIRE_COLUMNS), table_root, FIRE_SORT_KEYS)
    rejected.write.mode("append").parquet(f"{table_root}/_rejected")
    return spark.read.parquet(f"{table_root}/_rejected")


def load_truck_reports(spark: SparkSession, lines: DataFrame, table_root: str) -> DataFrame:
    rows, rejected = truck_rows(lines)
    publish.publish(rows.select(*TRUCK_COLUMNS), table_root, TRUCK_SORT_KEYS)
    rejected.write.mode("append").parquet(f"{table_root}/_rejected")
    return spark.read.parquet(f"{table_root}/_rejected")


def reload_fire_table(spark: SparkSession, lines: DataFrame, table_root: str) -> DataFrame:
    """Creates the readings table if absent and replaces its contents from the delivered files.

    The old version stays readable until the new one is published, and reruns
    (also after a run that stopped part way) leave exactly one copy of the rows.
    Versions that this program has replaced are dropped.
    """
    publish.create_if_absent(spark, table_root, FIRE_EVENTS, FIRE_SORT_KEYS)
    load_fire_readings(spark, lines, table_root)
    publish.drop_replaced(spark, table_root)
    return publish.read_current(spark, table_root, FIRE_EVENTS)


RESENT = r"((?:-resend)*)\.csv\z"


def replaced_files(parsed: DataFrame) -> DataFrame:
    """file_path and replaced_by of every file that a clean resent file replaces.

    A file is resent under its own path with ``-resend`` before the final ``.csv``,
    once or more, so a clean resent file replaces the original and every earlier
    sending. One with a bad line replaces nothing.
    """
    files = parsed.groupBy("file_path").agg(F.bool_or(F.col("reason").isNotNull()).alias("bad")).select(
        "file_path", "bad", F.regexp_replace("file_path", RESENT, ".csv").alias("original"),
        F.length(F.regexp_extract("file_path", RESENT, 1)).alias("sending"))
    latest = files.where(~F.col("bad")).groupBy("original").agg(
        F.max_by("file_path", "sending").alias("replaced_by"), F.max("sending").alias("latest"))
    return files.join(latest, "original").where(F.col("sending") < F.col("latest")).select("file_path", "replaced_by")


def apply_resent_files(spark: SparkSession, lines: DataFrame, table_root: str) -> DataFrame:
    """Publishes the readings of all files with resent ones in place of their originals, and drops the outdated table.

    The rejected files and the replacements are listed beside the table, in
    ``_rejected`` and ``_replaced``, for each run anew.
    """
    parsed = _staged(delimited.parse_fire_lines(lines), "staging_fire_lines")
    replaced = replaced_files(parsed)
    rows = delimited.clean_file_rows(parsed).join(replaced.select("file_path"), "file_path", "left_anti")
    keyed = number_rows(rows, "fire_location_id").select(*[F.col(f.name).cast(f.dataType) for f in FIRE_EVENTS.fields])
    version = publish.publish(keyed, table_root, FIRE_SORT_KEYS)
    delimited.rejected_files(parsed).write.parquet(f"{table_root}/_rejected/run={version}")
    replaced.write.parquet(f"{table_root}/_replaced/run={version}")
    publish.drop_replaced(spark, table_root)
    return publish.read_current(spark, table_root, FIRE_EVENTS)


def quarantine_bad_lines(fire_lines: DataFrame, truck_lines: DataFrame, target: str) -> DataFrame:
    """Writes every bad line of both kinds of delivered files to the quarantine table at ``target``."""
    bad = (delimited.bad_lines(delimited.parse_fire_lines(fire_lines), "readings")
           .unionByName(delimited.bad_lines(delimited.parse_truck_lines(truck_lines), "trucks")))
    bad.write.mode("errorifexists").parquet(target)
    return fire_lines.sparkSession.read.parquet(target)
