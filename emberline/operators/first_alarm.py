"""The vehicles nearest to a new fire at the moment of its first reading.

A vehicle's position is the one it last reported, so each report holds for the
time until the vehicle's next one. An alarm may use exactly the reports that
hold at its time. To find them without pairing alarms with vehicles, time is
cut into blocks of 1, 2, 4, ... microseconds. The time a report holds is a union
of few such blocks (at most two of each size), and an alarm lies in one block of
each size, so the two share exactly one block if the report holds then. Within
the shared blocks the grid search finds the nearest positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.geo import is_real
from emberline.functions.text import vehicle_key
from emberline.operators import spatial
from emberline.operators.series import with_neighbours
from emberline.session import new_run_dir, written

_BLOCK = ["block_size", "block"]


def _micros(time: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {time})")


def first_alarms(fires: DataFrame) -> DataFrame:
    """The earliest placed reading of each incident: event_id, alarm_id, alarm_time, position."""
    placed = fires.where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull()
                         & is_real("fire_latitude") & is_real("fire_longitude"))
    first = F.min(F.struct("event_time", "fire_location_id", "fire_latitude", "fire_longitude"))
    return placed.groupBy("event_id").agg(first.alias("_f")).select(
        "event_id", F.col("_f.fire_location_id").alias("alarm_id"), F.col("_f.event_time").alias("alarm_time"),
        "_f.fire_latitude", "_f.fire_longitude")


def held_positions(trucks: DataFrame) -> DataFrame:
    """Placed valid reports of named vehicles with the time span they hold, ``since`` to before ``until``
    (NULL: still). A vehicle is the same one in every incident."""
    placed = (trucks.where(F.col("valid") & F.col("event_time").isNotNull() & F.col("fire_truck_name").isNotNull()
                           & is_real("latitude") & is_real("longitude"))
              .select("fire_truck_id", "event_time", "latitude", "longitude",
                      vehicle_key("fire_truck_name").alias("vehicle_key")))
    spans = with_neighbours(placed, ["vehicle_key"], "event_time", "fire_truck_id", [], previous=False)
    return spans.withColumns({"since": _micros("event_time"), "until": _micros("following.event_time")}).drop("following")


def _blocks_of_span(positions: DataFrame, start: int, end: int) -> DataFrame:
    """Each position once for every block of the time it holds, within ``start`` to before ``end``."""
    span = positions.withColumns({
        "_a": F.greatest(F.col("since") - F.lit(start), F.lit(0)),
        "_b": F.least(F.coalesce("until", F.lit(end)), F.lit(end)) - F.lit(start)}).where("_a < _b")
    sizes = span.withColumn("block_size", F.explode(F.sequence(F.lit(0), F.lit((end - start).bit_length() - 1))))
    whole = sizes.withColumns({
        "_a": F.expr("shiftright(_a + shiftleft(1L, block_size) - 1, block_size)"),
        "_b": F.expr("shiftright(_b, block_size)")}).where("_a < _b AND (_a % 2 = 1 OR _b % 2 = 1)")
    odd_ends = F.array_compact(F.array(F.when(F.col("_a") % 2 == 1, F.col("_a")),
                                       F.when(F.col("_b") % 2 == 1, F.col("_b") - 1)))
    return whole.withColumn("block", F.explode(odd_ends)).drop("_a", "_b", "since", "until")


def first_alarm_dispatch(fires: DataFrame, trucks: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vehicles nearest to each incident's first reading, by their last known positions then.

    Distances count in whole millimetres. Equal ones go to the later report, then
    the lesser key. With fewer known vehicles there are fewer rows.
    """
    spark = fires.sparkSession
    alarms = written(first_alarms(fires).withColumn("_at", _micros("alarm_time")),
                     new_run_dir(spark, "first_alarm"), "alarms")
    ends = alarms.agg(F.coalesce(F.min("_at"), F.lit(0)).alias("first"),
                      F.coalesce(F.max("_at"), F.lit(0)).alias("last")).first()
    start, end = ends["first"], ends["last"] + 1
    asked = (alarms.withColumn("block_size", F.explode(F.sequence(F.lit(0), F.lit((end - start).bit_length() - 1))))
             .withColumn("block", F.expr(f"shiftright(_at - {start}L, block_size)")))
    held = (_blocks_of_span(held_positions(trucks), start, end)
            .join(asked.select(*_BLOCK).distinct(), _BLOCK, "left_semi"))
    near = spatial.nearest_points(
        asked, held, _BLOCK, "fire_latitude", "fire_longitude", "latitude", "longitude", k=k, tie_decimals=3,
        point_payload=("vehicle_key", "fire_truck_id", "event_time"), query_payload=("event_id", "alarm_id"))
    order = Window.partitionBy("event_id").orderBy("distance_m", F.desc("event_time"), "fire_truck_id")
    return (near.withColumn("distance_m", F.round("distance_m", 3)).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("event_id", "alarm_id", "rank", "vehicle_key", "fire_truck_id", "event_time", "distance_m"))
