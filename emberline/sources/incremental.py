"""Exactly-once incremental loading of delivered files across runs, stops and restarts.

A table folder holds one data folder per run and a commit log. A run loads the
files that no committed run has loaded (resent files have their own paths and
load again), writes its rows to a fresh run folder and then appends one commit
record per file, loaded or rejected. Readers only read the run folders named in
the commit log, so a run that stops before committing leaves nothing visible
and its files are simply loaded by the next run. Rows are only ever appended:
earlier rows and their keys never change, and new keys continue after the
largest committed key.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.schemas import FIRE_COLUMNS, FIRE_EVENTS, FIRE_SORT_KEYS, FIRE_TRUCKS, TRUCK_COLUMNS, TRUCK_SORT_KEYS
from emberline.sources.loader import fire_rows, truck_rows
from emberline.sources.tables import write_sorted

_COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("max_key", T.LongType()),
])

_KINDS = {
    "readings": (fire_rows, "fire_location_id", FIRE_COLUMNS, FIRE_SORT_KEYS, FIRE_EVENTS),
    "trucks": (truck_rows, "fire_truck_id", TRUCK_COLUMNS, TRUCK_SORT_KEYS, FIRE_TRUCKS),
}


def commit_log(spark: SparkSession, table_root: str) -> DataFrame:
    try:
        return spark.read.schema(COMMIT_SCHEMA).json(f"{table_root}/{_COMMITS}")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        raise


def load_new_files(spark: SparkSession, lines: DataFrame, table_root: str, kind: str) -> DataFrame:
    """One run: loads the files not committed before and returns this run's commit records."""
    to_rows, key, columns, sort_keys, _ = _KINDS[kind]
    log = commit_log(spark, table_root)
    last_key = log.agg(F.max("max_key").alias("m")).first()["m"] or 0
    new_lines = lines.join(log.select("file_path").distinct(), "file_path", "left_anti")
    rows, rejected = to_rows(new_lines, start=last_key + 1)
    run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    run_path = f"{table_root}/run-{run_id}"
    write_sorted(rows.select(*columns), run_path, sort_keys)
    written = spark.read.parquet(run_path)
    loaded = (new_lines.select("file_path").distinct()
              .join(rejected.select("file_path"), "file_path", "left_anti")
              .crossJoin(F.broadcast(written.agg(F.max(key).alias("max_key"))))
              .select(F.lit(run_id).alias("run_id"), "file_path", F.lit("loaded").alias("status"), "max_key"))
    refused = rejected.select(F.lit(run_id).alias("run_id"), "file_path", F.lit("rejected").alias("status"),
                              F.lit(None).cast("long").alias("max_key"))
    records = loaded.unionByName(refused)
    records.coalesce(1).write.mode("append").json(f"{table_root}/{_COMMITS}")
    return commit_log(spark, table_root).where(F.col("run_id") == run_id)


def read_loaded(spark: SparkSession, table_root: str, kind: str) -> DataFrame:
    """The table as committed: the rows of every committed run."""
    _, _, columns, _, schema = _KINDS[kind]
    runs = [r["run_id"] for r in commit_log(spark, table_root).select("run_id").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table_root}/run-{r}" for r in runs]).select(*columns)
