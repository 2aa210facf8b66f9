"""Versioned tables: a new version is written completely before it is published.

A table is a folder of versions plus a log of published version names. A
reload writes a fresh version folder, and only after that write has committed
is the name appended to the log. Readers take the newest published version, so
a load that fails part way leaves the previous contents readable, and any
number of reruns leaves exactly one current copy. Versions that the running
program has itself replaced can be dropped; older ones are left to whoever keeps
the storage.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.sources.tables import write_sorted

_LOG = "_published"
_LOG_SCHEMA = T.StructType([T.StructField("version", T.StringType()), T.StructField("rows", T.LongType())])

_made_here: set[str] = set()  # folders of the versions that this program has written


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def published_versions(spark: SparkSession, table_root: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG_SCHEMA).json(f"{table_root}/{_LOG}")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], _LOG_SCHEMA)
        raise


def current_version(spark: SparkSession, table_root: str) -> str | None:
    row = published_versions(spark, table_root).agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def version_path(table_root: str, version: str) -> str:
    return f"{table_root}/version-{version}"


def publish_files(spark: SparkSession, table_root: str, write: Callable[[str], int]) -> str:
    """Publishes the folder that ``write`` fills at the path it is given; it returns the number of rows."""
    version = _new_version()
    _made_here.add(version_path(table_root, version))
    rows = write(version_path(table_root, version))
    spark.createDataFrame([(version, rows)], _LOG_SCHEMA).coalesce(1).write.mode("append").json(
        f"{table_root}/{_LOG}")
    return version


def publish(df: DataFrame, table_root: str, sort_keys: list[str]) -> str:
    """Writes ``df`` sorted by ``sort_keys`` as a new version, then publishes it."""
    def write(path: str) -> int:
        write_sorted(df, path, sort_keys)
        return df.sparkSession.read.parquet(path).count()

    return publish_files(df.sparkSession, table_root, write)


def drop_replaced(spark: SparkSession, table_root: str) -> list[str]:
    """Deletes the table's versions before the current one that this program has written, and returns their names.

    Anything else under ``table_root`` stays: versions of other programs, files
    that are no version, and versions that were never published.
    """
    current = current_version(spark, table_root)
    published = [row["version"] for row in published_versions(spark, table_root).select("version").collect()]
    dropped = sorted(v for v in published if v != current and version_path(table_root, v) in _made_here)
    for version in dropped:
        path = spark._jvm.org.apache.hadoop.fs.Path(version_path(table_root, version))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _made_here.remove(version_path(table_root, version))
    return dropped


def create_if_absent(spark: SparkSession, table_root: str, schema: T.StructType, sort_keys: list[str]) -> None:
    """Publishes an empty version with the declared schema when the table has none."""
    if current_version(spark, table_root) is None:
        publish(spark.createDataFrame([], schema), table_root, sort_keys)


def read_current(spark: SparkSession, table_root: str, schema: T.StructType) -> DataFrame:
    version = current_version(spark, table_root)
    if version is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    return spark.read.schema(schema).parquet(version_path(table_root, version))
