"""Structured Streaming jobs over arriving readings and truck reports.

Each job reads its tables as file streams, keeps its state in a checkpoint and
writes every micro-batch to a folder named by the batch id, replacing that
folder if the batch is replayed after a restart, so no batch is lost or
counted twice. Results are read back by keeping, for every key, the rows of
the latest batch that wrote it (merge on read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberline.operators import assign, silence
from emberline.operators.fires import hour_start
from emberline.operators.fleet import identified_reports
from emberline.operators.quality import FIRE_CONTENT
from emberline.schemas import FIRE_EVENTS, FIRE_TRUCKS

BATCH_COL = "_batch"


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 files_per_batch: int = 64) -> DataFrame:
    """A table arriving in ``folder``, read with the declared schema.

    Everything whose path matches ``{name}*.parquet`` belongs to it: single files
    as well as folders of part files, whatever the parts are called.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{folder.rstrip('/')}/{name}*.parquet"))


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.IntegerType())])


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{BATCH_COL}={batch_id:012d}")


def read_latest(spark: SparkSession, root: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """One row per key: the row written by the latest batch that wrote the key."""
    try:
        log = spark.read.parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    cols = [f.name for f in schema.fields]
    payload = [c for c in cols if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col(BATCH_COL)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in payload]).select(*cols)


def _run(query, trigger_once: bool = True):
    writer = query.trigger(availableNow=True) if trigger_once else query
    handle = writer.start()
    handle.awaitTermination()
    if handle.exception():
        raise handle.exception()
    return handle


HOURLY_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("readings", T.LongType()), T.StructField("max_temperature", T.LongType()),
    T.StructField("mean_wind_speed", T.DoubleType()),
])


def hourly_stats_stream(readings: DataFrame, output: str, checkpoint: str):
    """Per incident and clock hour: readings, hottest temperature and mean wind speed.

    No watermark: readings up to days late are still counted in their own hour,
    and the state holds one small row per (incident, hour). Updated hours are
    emitted each batch.
    """
    stats = (readings.where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull())
             .groupBy("event_id", hour_start("event_time").alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("readings"),
                  F.max("sensor_temp_degrees_celsius").alias("max_temperature"),
                  F.avg("wind_speed_m_per_sec").alias("mean_wind_speed")))
    return _run(stats.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(lambda df, batch_id: _write_batch(df, output, batch_id)))


VEHICLE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("vehicle_key", T.StringType()),
    T.StructField("fire_truck_id", T.LongType()), T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("litres_of_water", T.LongType()), T.StructField("litres_of_fuel", T.LongType()),
    T.StructField("reports", T.LongType()),
])


def vehicle_status_stream(trucks: DataFrame, output: str, checkpoint: str):
    """Upserts each vehicle's latest valid report, keyed by (incident, vehicle).

    The state keeps the greatest (time, key) report per vehicle, so an older
    report arriving late never replaces a newer one.
    """
    latest = F.max(F.struct("event_time", "fire_truck_id", "latitude", "longitude",
                            "litres_of_water", "litres_of_fuel"))
    status = (identified_reports(trucks).groupBy("event_id", "vehicle_key")
              .agg(latest.alias("_r"), F.count(F.lit(1)).alias("reports"))
              .select("event_id", "vehicle_key", "_r.fire_truck_id", "_r.event_time", "_r.latitude",
                      "_r.longitude", "_r.litres_of_water", "_r.litres_of_fuel", "reports"))
    return _run(status.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(lambda df, batch_id: _write_batch(df, output, batch_id)))


ALERT_SCHEMA = T.StructType([
    T.StructField("alert_id", T.LongType()), T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampNTZType()), T.StructField("fire_latitude", T.DoubleType()),
    T.StructField("fire_longitude", T.DoubleType()), T.StructField("sensor_temp_degrees_celsius", T.LongType()),
])


def heat_alerts_stream(readings: DataFrame, output: str, checkpoint: str, threshold: int = 800):
    """One alert per distinct hot reading; repeated deliveries of it raise no second one.

    The state holds the least key of each content and the time of the batch that
    brought it. An alert is written in that batch alone, so a further copy writes
    nothing. Only a copy with a lesser key than all before corrects the alert.
    """
    arrived = F.current_timestamp()  # in a stream this is the time of the batch, also when the batch is repeated
    alerts = (readings.where(F.col("sensor_temp_degrees_celsius") >= threshold).withColumn("_arrived", arrived).groupBy(*FIRE_CONTENT)
              .agg(F.min(F.struct("fire_location_id", "_arrived")).alias("_first"))
              .where(F.col("_first._arrived") == arrived)
              .select(*FIRE_CONTENT, F.col("_first.fire_location_id").alias("alert_id")))
    return _run(alerts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(lambda df, batch_id: _write_batch(df, output, batch_id)))


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    content = [f for f in FIRE_EVENTS.fields if f.name in FIRE_CONTENT]
    log = read_latest(spark, output, FIRE_CONTENT, T.StructType([*content, ALERT_SCHEMA["alert_id"]]))
    return log.select(*ALERT_SCHEMA.fieldNames())


def _silence_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Silences that are new, end otherwise than before, or turned out not to be any."""
    key = [*silence.SENSOR, "silent_since"]
    both = (before.withColumnRenamed("heard_again", "_before").withColumn("_was", F.lit(True))
            .join(now.withColumn("_is", F.lit(True)), key, "full"))
    change = (F.when(F.col("_is").isNull(), "withdrawn").when(F.col("_was").isNull(), "raised")
              .when(~F.col("_before").eqNullSafe(F.col("heard_again")), "corrected"))
    return both.select(*key, "heard_again", change.alias("change")).where(F.col("change").isNotNull())


def silence_alerts_stream(readings: DataFrame, root: str, checkpoint: str, limit_minutes: int = 20):
    """Alerts for sensors that send nothing for more than ``limit_minutes``, kept right as readings arrive.

    A batch merges its readings into the runs that the batch before left, however
    late they are, and writes the runs and the alerts that changed. It reads one
    earlier folder and replaces its own, so a replay writes the same rows again.
    Folders of runs older than the last two batches are not read any more.
    """
    def runs_after(spark: SparkSession, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], silence.RUN_SCHEMA)
        return spark.read.schema(silence.RUN_SCHEMA).parquet(f"{root}/runs/{BATCH_COL}={batch_id:012d}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        before = runs_after(batch.sparkSession, batch_id - 1)
        arrived = silence.reading_runs(batch, limit_minutes)
        _write_batch(silence.merge_runs(before.unionByName(arrived), limit_minutes), f"{root}/runs", batch_id)
        now = runs_after(batch.sparkSession, batch_id)
        changes = _silence_changes(silence.silences(before, limit_minutes), silence.silences(now, limit_minutes))
        _write_batch(changes, f"{root}/alerts", batch_id)

    return _run(readings.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply))


def read_silences(spark: SparkSession, root: str) -> DataFrame:
    """The alerts that stand: each with its latest end, without those withdrawn."""
    schema = T.StructType([*silence.SILENCE_SCHEMA.fields, T.StructField("change", T.StringType())])
    log = read_latest(spark, f"{root}/alerts", [*silence.SENSOR, "silent_since"], schema)
    return log.where(F.col("change") != "withdrawn").drop("change")


POSITION_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("suggested_latitude", T.DoubleType()),
    T.StructField("suggested_longitude", T.DoubleType()), T.StructField("readings", T.LongType()),
    T.StructField("first_id", T.LongType()), T.StructField("distance_m", T.DoubleType()),
])
_POSITION = ["event_id", "latitude", "longitude"]
_POINT = ["suggested_latitude", "suggested_longitude"]


def _log(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every batch folder under ``folder`` (none yet gives no rows), with the batch column."""
    try:
        return spark.read.schema(_with_batch(schema)).parquet(folder)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], _with_batch(schema))
        raise


def _latest_positions(log: DataFrame) -> DataFrame:
    """Per truck position, the nearest-point rows of the latest batch that wrote it."""
    latest = log.groupBy(*_POSITION).agg(F.max(BATCH_COL).alias(BATCH_COL))
    return log.join(latest, [*_POSITION, BATCH_COL], "left_semi").drop(BATCH_COL)


def _merge_nearest(before: DataFrame, found: DataFrame) -> DataFrame:
    """Positions whose nearest points change when ``found`` (a search over new safe points only)
    meets ``before`` (their current rows): a strictly nearer point replaces them, an equally
    near one joins them, and reading counts of the same point add up. Unchanged positions drop."""
    both = before.withColumn("_new", F.lit(0)).unionByName(found.withColumn("_new", F.lit(1)))
    at = Window.partitionBy(*_POSITION)
    kept = (both.withColumn("_best", F.min("distance_m").over(at)).where(F.col("distance_m") == F.col("_best"))
            .withColumn("_changed", F.max("_new").over(at)).where(F.col("_changed") == 1))
    return kept.groupBy(*_POSITION, *_POINT, "distance_m").agg(
        F.sum("readings").alias("readings"), F.min("first_id").alias("first_id"))


def nearest_safe_zone_stream(readings: DataFrame, trucks: DataFrame, root: str, checkpoint: str):
    """Keeps the nearest safe point of every valid truck report current as both tables arrive.

    Both streams run as one query, so batches are applied in order. The state is
    kept per distinct truck position: its nearest safe points with their reading
    counts, written as a log of changes. A batch
      * stores the rows it received;
      * searches the positions first seen in it against every safe point received
        so far in their incidents;
      * searches the positions seen before, in incidents that got new readings,
        against the new safe points only, and merges that with their current rows;
      * writes the rows of the positions that are new or changed.
    Work per batch thus grows with the new rows and the positions of the incidents
    they touch, not with everything received. Readers take each position's latest
    rows and join them to every received report (``read_assignments``). The batch
    only reads logs of earlier batches and replaces its own folders, so a replay
    after a restart writes the same rows again.
    """
    both = (readings.select(F.struct("*").alias("reading"))
            .unionByName(trucks.select(F.struct("*").alias("truck")), allowMissingColumns=True))

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        got_r = batch.where("reading is not null").select("reading.*")
        got_t = batch.where("truck is not null").select("truck.*")
        _write_batch(got_r, f"{root}/received_readings", batch_id)
        _write_batch(got_t, f"{root}/received_trucks", batch_id)
        all_r = _log(spark, f"{root}/received_readings", FIRE_EVENTS)
        all_t = _log(spark, f"{root}/received_trucks", FIRE_TRUCKS)
        this = F.col(BATCH_COL) == batch_id
        earlier = F.col(BATCH_COL) < batch_id
        seen = assign.truck_positions(all_t.where(earlier).drop(BATCH_COL)).select(*_POSITION)
        fresh = (assign.truck_positions(all_t.where(this).drop(BATCH_COL)).select(*_POSITION)
                 .join(seen, _POSITION, "left_anti"))
        upto_now = all_r.where(F.col(BATCH_COL) <= batch_id).drop(BATCH_COL)
        first = assign.nearest_of_positions(
            fresh, assign.safe_point_counts(upto_now.join(fresh.select("event_id").distinct(), "event_id", "left_semi")))
        new_points = assign.safe_point_counts(all_r.where(this).drop(BATCH_COL))
        again = seen.join(new_points.select("event_id").distinct(), "event_id", "left_semi")
        found = assign.nearest_of_positions(again, new_points)
        before = (_latest_positions(_log(spark, f"{root}/positions", POSITION_SCHEMA).where(earlier))
                  .join(found.select(*_POSITION).distinct(), _POSITION, "left_semi"))
        cols = [f.name for f in POSITION_SCHEMA.fields]
        changed = _merge_nearest(before.select(*cols), found.select(*cols))
        _write_batch(first.select(*cols).unionByName(changed.select(*cols)), f"{root}/positions", batch_id)

    return _run(both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply))


def read_assignments(spark: SparkSession, root: str, advisories_only: bool = False) -> DataFrame:
    """The current nearest safe points of every received valid report; with ``advisories_only``
    only those far enough to need a move order (``assign.movement_advisories``)."""
    best = _latest_positions(_log(spark, f"{root}/positions", POSITION_SCHEMA))
    trucks = _log(spark, f"{root}/received_trucks", FIRE_TRUCKS).drop(BATCH_COL)
    readings = _log(spark, f"{root}/received_readings", FIRE_EVENTS).drop(BATCH_COL)
    result = assign.one_row_per_reading(assign.reports_with_nearest(trucks, best), readings)
    return assign.movement_advisories(result) if advisories_only else result
