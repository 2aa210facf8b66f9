"""Loading jobs, each taking (spark, folder of the delivered line tables).

Their output goes to a fresh folder under the session's shared folder
(``spark.checkpoint.dir``); each job returns the table it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.schemas import FIRE_EVENTS, FIRE_TRUCKS
from emberline.session import new_run_dir
from emberline.sources import incremental, loader, publish
from emberline.sources.tables import read_fire_lines, read_truck_lines


def load_fire_readings(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_dir(spark, "fire_events")
    loader.load_fire_readings(spark, read_fire_lines(spark, root), target)
    return publish.read_current(spark, target, FIRE_EVENTS)


def load_truck_reports(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_dir(spark, "fire_trucks_location")
    loader.load_truck_reports(spark, read_truck_lines(spark, root), target)
    return publish.read_current(spark, target, FIRE_TRUCKS)


def table_reload(spark: SparkSession, root: str) -> DataFrame:
    """Reloads the readings table twice from the same files: the second run replaces the first."""
    target = new_run_dir(spark, "fire_events_reload")
    lines = read_fire_lines(spark, root)
    loader.reload_fire_table(spark, lines, target)
    return loader.reload_fire_table(spark, lines, target)


def apply_resent_files(spark: SparkSession, root: str) -> DataFrame:
    """Loads the files as first delivered, then repairs the table from the resent ones."""
    target, lines = new_run_dir(spark, "fire_events_repaired"), read_fire_lines(spark, root)
    loader.load_fire_readings(spark, lines.where(~F.col("file_path").endswith("-resend.csv")), target)
    return loader.apply_resent_files(spark, lines, target)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_dir(spark, "quarantine")
    return loader.quarantine_bad_lines(read_fire_lines(spark, root), read_truck_lines(spark, root),
                                       f"{target}/bad_lines")


def incremental_reading_load(spark: SparkSession, root: str) -> DataFrame:
    """Runs the incremental load twice over all delivered files; the second run adds nothing."""
    target = new_run_dir(spark, "fire_events_incremental")
    lines = read_fire_lines(spark, root)
    incremental.load_new_files(spark, lines, target, "readings")
    incremental.load_new_files(spark, lines, target, "readings")
    return incremental.read_loaded(spark, target, "readings")


def incremental_truck_load(spark: SparkSession, root: str) -> DataFrame:
    target = new_run_dir(spark, "fire_trucks_incremental")
    lines = read_truck_lines(spark, root)
    incremental.load_new_files(spark, lines, target, "trucks")
    incremental.load_new_files(spark, lines, target, "trucks")
    return incremental.read_loaded(spark, target, "trucks")
