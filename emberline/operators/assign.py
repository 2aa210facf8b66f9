"""Truck to safe-point assignment: distances, nearest safe point, advisories.

Every nearest-point question here runs through ``spatial.nearest_points`` or
``spatial.points_within`` over *distinct* positions: sensors sit still and
trucks share staging positions, so readings are first folded to distinct safe
points with a multiplicity and trucks to distinct positions. The exact answer
for a position is then joined back to every report or reading at it, and the
multiplicity is expanded again, so tied and repeated rows all survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.geo import haversine_m, is_real
from emberline.operators import spatial
from emberline.operators.fires import safe_zones, with_safe_points
from emberline.operators.skew import blockwise_equi_join

ASSIGNMENT_COLUMNS = ["event_id", "fire_truck_id", "litres_of_water", "litres_of_fuel", "fire_truck_name",
                      "latitude", "longitude", "distance_in_meters_to_safe_zone", "suggested_latitude",
                      "suggested_longitude"]

ADVISORY_MIN_M = 50.0
ADVISORY_MAX_M = 1500.0


def valid_trucks(trucks: DataFrame) -> DataFrame:
    """Reports flagged valid; false and NULL both drop."""
    return trucks.where(F.col("valid"))


def _placed(df: DataFrame, lat: str, lon: str) -> DataFrame:
    return df.where(F.col("event_id").isNotNull() & is_real(lat) & is_real(lon))


def safe_point_counts(fires: DataFrame) -> DataFrame:
    """Distinct safe points per incident with the number of readings giving each
    (``readings``) and the least reading key among them (``first_id``)."""
    zones = _placed(safe_zones(fires), "suggested_latitude", "suggested_longitude")
    return (zones.groupBy("event_id", "suggested_latitude", "suggested_longitude")
            .agg(F.count(F.lit(1)).alias("readings"), F.min("fire_location_id").alias("first_id")))


def truck_positions(trucks: DataFrame) -> DataFrame:
    """Distinct positions of valid reports per incident, with the number of reports at each."""
    return (_placed(valid_trucks(trucks), "latitude", "longitude")
            .groupBy("event_id", "latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("reports")))


def _nearest_zone_positions(trucks: DataFrame, fires: DataFrame, k: int = 1, eps: float = 0.0,
                            grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """For each distinct truck position, its nearest distinct safe points."""
    return nearest_of_positions(truck_positions(trucks), safe_point_counts(fires), k=k, eps=eps, grid=grid)


def nearest_of_positions(positions: DataFrame, points: DataFrame, k: int = 1, eps: float = 0.0,
                         grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """Nearest ``safe_point_counts`` rows of each distinct (event_id, latitude, longitude) position."""
    return spatial.nearest_points(
        positions.select("event_id", "latitude", "longitude"), points, ["event_id"],
        "latitude", "longitude", "suggested_latitude", "suggested_longitude", "readings",
        k=k, eps=eps, grid=grid, point_payload=("first_id",))


def reports_with_nearest(trucks: DataFrame, best: DataFrame) -> DataFrame:
    """Valid reports with the nearest safe points of their position, one row per distinct safe point.

    ``readings`` says how many readings give the safe point. Counts over
    assignments weigh by it instead of expanding the ties.
    """
    reports = valid_trucks(trucks).select("event_id", "fire_truck_id", "litres_of_water", "litres_of_fuel",
                                          "fire_truck_name", "latitude", "longitude")
    joined = reports.join(best, ["event_id", "latitude", "longitude"], "inner")
    return joined.select(*[F.col("distance_m").alias(c) if c == "distance_in_meters_to_safe_zone" else F.col(c)
                           for c in ASSIGNMENT_COLUMNS], "readings")


def one_row_per_reading(assignments: DataFrame, fires: DataFrame) -> DataFrame:
    """Assignments of ``reports_with_nearest`` joined to each reading that gives their safe point."""
    point = ["event_id", "suggested_latitude", "suggested_longitude"]
    zones = _placed(safe_zones(fires), *point[1:]).select(*point)
    return assignments.drop("readings").join(zones, point).select(*ASSIGNMENT_COLUMNS)


def nearest_distinct_safe_zones(trucks: DataFrame, fires: DataFrame, grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """Nearest safe points of every valid report, equal ones once with their number of ``readings``."""
    return reports_with_nearest(trucks, _nearest_zone_positions(trucks, fires, grid=grid))


def nearest_safe_zone(trucks: DataFrame, fires: DataFrame,
                      grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """Nearest upwind safe point of every valid truck report, over all incidents.

    Time is ignored and ties all survive: readings with the same safe point give
    identical rows. Reports without any measurable distance have no row.
    """
    return one_row_per_reading(nearest_distinct_safe_zones(trucks, fires, grid), fires)


def movement_advisories(assignments: DataFrame, lo: float = ADVISORY_MIN_M, hi: float = ADVISORY_MAX_M) -> DataFrame:
    """Assignments strictly between ``lo`` and ``hi`` metres: the trucks that should move."""
    d = F.col("distance_in_meters_to_safe_zone")
    return assignments.where((d > F.lit(lo)) & (d < F.lit(hi)))


def truck_zone_distances(trucks: DataFrame, fires: DataFrame, pairs_per_task: int = 2_000_000) -> DataFrame:
    """Every valid report paired with every reading of its incident, with the distance.

    The result is quadratic in each incident by definition. An incident with more
    than ``pairs_per_task`` pairs has its readings and reports cut into parts, so
    no join key holds many more pairs than that and rows are copied seldom.
    """
    zones = safe_zones(fires).where(F.col("event_id").isNotNull())
    reports = (valid_trucks(trucks).where(F.col("event_id").isNotNull())
               .select("event_id", "fire_truck_id", "latitude", "longitude"))
    pairs = blockwise_equi_join(zones, reports, "event_id", pairs_per_task, "fire_location_id", "fire_truck_id")
    return pairs.select(
        "event_id", "fire_truck_id", "fire_location_id",
        haversine_m("latitude", "longitude", "suggested_latitude", "suggested_longitude")
        .alias("distance_in_meters_to_safe_zone"))


def _incident_flags(fires: DataFrame) -> DataFrame:
    zones = safe_zones(fires).where(F.col("event_id").isNotNull())
    has_point = is_real("suggested_latitude") & is_real("suggested_longitude")
    return zones.groupBy("event_id").agg(F.lit(True).alias("has_readings"),
                                         F.max(has_point).alias("has_safe_point"))


def min_distance(trucks: DataFrame, fires: DataFrame, grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """Least safe-point distance of each valid report over all readings of its incident.

    A report whose incident has readings but no measurable distance keeps its row
    with a NULL distance.
    """
    best = (_nearest_zone_positions(trucks, fires, grid=grid)
            .select("event_id", "latitude", "longitude", "distance_m").distinct())
    with_readings = _incident_flags(fires).select("event_id")
    reports = (valid_trucks(trucks).where(F.col("event_id").isNotNull())
               .select("event_id", "fire_truck_id", "latitude", "longitude")
               .join(with_readings, "event_id", "left_semi"))
    return (reports.join(best, ["event_id", "latitude", "longitude"], "left")
            .select("event_id", "fire_truck_id", F.col("distance_m").alias("distance_in_meters_to_safe_zone")))


def assigned_reports(trucks: DataFrame, fires: DataFrame) -> DataFrame:
    """The reports that have a nearest safe point, each once and without the search for it."""
    served = _incident_flags(fires).where("has_safe_point").select("event_id")
    return _placed(valid_trucks(trucks), "latitude", "longitude").join(served, "event_id", "left_semi")


def unassigned_trucks(trucks: DataFrame, fires: DataFrame) -> DataFrame:
    """Every report that gets no safe point, with the first reason that applies."""
    flags = _incident_flags(fires)
    t = trucks.select("fire_truck_id", "event_id", "valid", "latitude", "longitude").join(flags, "event_id", "left")
    reason = (F.when(~F.coalesce(F.col("valid"), F.lit(False)), F.lit("not_valid"))
              .when(F.col("event_id").isNull(), F.lit("no_incident"))
              .when(F.col("has_readings").isNull(), F.lit("no_readings"))
              .when(~(is_real("latitude") & is_real("longitude")), F.lit("no_position"))
              .when(~F.col("has_safe_point"), F.lit("no_safe_point")))
    return t.select("fire_truck_id", "event_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def distance_band_counts(assignments: DataFrame, lo: float = ADVISORY_MIN_M, hi: float = ADVISORY_MAX_M) -> DataFrame:
    """Per incident: assignments already there, to move, and far away, each weighing its ``readings``."""
    d = F.col("distance_in_meters_to_safe_zone")

    def count_if(cond):
        return F.sum(F.when(cond, F.col("readings")).otherwise(0)).cast("long")

    return assignments.groupBy("event_id").agg(
        F.sum("readings").alias("assignments"),
        F.countDistinct("fire_truck_id").alias("distinct_trucks"),
        count_if(d <= F.lit(lo)).alias("at_most_50"),
        count_if((d > F.lit(lo)) & (d < F.lit(hi))).alias("to_move"),
        count_if(d >= F.lit(hi)).alias("at_least_1500"))


def k_nearest_safe_zones(trucks: DataFrame, fires: DataFrame, k: int = 3,
                         grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """The ``k`` nearest readings' safe points of each valid report, ties sharing a rank."""
    best = _nearest_zone_positions(trucks, fires, k=k, grid=grid)
    zones = _placed(safe_zones(fires), "suggested_latitude", "suggested_longitude")
    reports = valid_trucks(trucks).select("event_id", "fire_truck_id", "latitude", "longitude")
    per_report = reports.join(best.select("event_id", "latitude", "longitude", "suggested_latitude",
                                          "suggested_longitude", "distance_m", "rank"),
                              ["event_id", "latitude", "longitude"], "inner")
    rows = per_report.join(zones, ["event_id", "suggested_latitude", "suggested_longitude"], "inner")
    return rows.select("event_id", "fire_truck_id", "fire_location_id",
                       F.col("distance_m").alias("distance_in_meters_to_safe_zone"),
                       "suggested_latitude", "suggested_longitude", "rank")


def approx_nearest_safe_zone(trucks: DataFrame, fires: DataFrame, eps: float = 0.01,
                             grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """One safe point per valid report within ``1 + eps`` of the least distance.

    The search prunes every cell whose lower bound, stretched by ``1 + eps``,
    exceeds the best guarantee found so far, so it measures fewer points than
    the exact search; among ties the least reading key is reported.
    """
    best = _nearest_zone_positions(trucks, fires, eps=eps, grid=grid)
    pick = Window.partitionBy("event_id", "latitude", "longitude").orderBy("first_id")
    one = (best.withColumn("_n", F.row_number().over(pick)).where(F.col("_n") == 1)
           .select("event_id", "latitude", "longitude", "first_id", "suggested_latitude",
                   "suggested_longitude", "distance_m"))
    reports = valid_trucks(trucks).select("event_id", "fire_truck_id", "latitude", "longitude")
    return (reports.join(one, ["event_id", "latitude", "longitude"], "inner")
            .select("event_id", "fire_truck_id", F.col("first_id").alias("fire_location_id"),
                    "suggested_latitude", "suggested_longitude",
                    F.col("distance_m").alias("distance_in_meters_to_safe_zone")))


def nearest_truck_per_safe_zone(trucks: DataFrame, fires: DataFrame,
                                grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """For each reading's safe point, the nearest valid truck report(s) of the incident."""
    points = safe_point_counts(fires).select("event_id", "suggested_latitude", "suggested_longitude")
    best = spatial.nearest_points(points, truck_positions(trucks), ["event_id"],
                                  "suggested_latitude", "suggested_longitude", "latitude", "longitude",
                                  "reports", grid=grid)
    zones = _placed(safe_zones(fires), "suggested_latitude", "suggested_longitude")
    reports = _placed(valid_trucks(trucks), "latitude", "longitude").select(
        "event_id", "fire_truck_id", "latitude", "longitude")
    rows = (zones.join(best.select("event_id", "suggested_latitude", "suggested_longitude", "latitude",
                                   "longitude", "distance_m"),
                       ["event_id", "suggested_latitude", "suggested_longitude"], "inner")
            .join(reports, ["event_id", "latitude", "longitude"], "inner"))
    return rows.select("fire_location_id", "event_id", "fire_truck_id",
                       F.col("distance_m").alias("distance_in_meters_to_safe_zone"))


def _epoch_micros(col: str):
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {col})")


def _window_blocks(lo: str, hi: str, levels: int):
    """Aligned runs of 2**j units that tile the units lo..hi (a dyadic cover).

    A block is used when it lies inside [lo, hi] and its parent does not; at most
    two blocks per level qualify, so a window is covered by O(log) blocks.
    """
    def first(j):
        return f"(-shiftright(-{lo}, {j}))"

    def last(j):
        return f"(shiftright({hi} + 1, {j}) - 1)"

    items = []
    for j in range(levels):
        for k in (f"{first(j)}", f"{first(j)} + 1", f"{last(j)} - 1", f"{last(j)}"):
            inside = f"({k}) >= {first(j)} AND ({k}) <= {last(j)}"
            parent = f"shiftright({k}, 1)"
            parent_inside = (f"({parent}) >= {first(j + 1)} AND ({parent}) <= {last(j + 1)}"
                             if j + 1 < levels else "false")
            items.append(f"IF(({inside}) AND NOT ({parent_inside}), named_struct('lvl', {j}, 'blk', {k}), NULL)")
    return F.expr(f"array_distinct(filter(array({', '.join(items)}), x -> x IS NOT NULL))")


def nearest_safe_zone_as_of(trucks: DataFrame, fires: DataFrame, window_minutes: int = 60,
                            edge_block_s: int = 256, grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """Nearest safe point per valid report among readings of the ``window_minutes`` before it.

    A report at time t may use readings with t - window <= time <= t. Time is
    cut into blocks of ``edge_block_s`` seconds (a power of two). The blocks
    holding the two ends of the window are checked pair by pair with the exact
    time bounds. The blocks strictly between them are tiled by aligned runs of
    1, 2, 4, ... blocks, readings are indexed per (incident, run) at every run
    length, and the exact pruned search runs per run, so no report is paired
    with all the readings of its hour. The least distance over all pieces of a
    report wins, ties kept.
    """
    if edge_block_s <= 0 or edge_block_s & (edge_block_s - 1):
        raise ValueError("edge_block_s must be a power of two")
    width_s = window_minutes * 60
    shift = edge_block_s.bit_length() - 1
    levels = max(1, (width_s // edge_block_s + 1).bit_length())
    micros = "_us"
    zones = (_placed(with_safe_points(fires), "suggested_latitude", "suggested_longitude")
             .where(F.col("event_time").isNotNull())
             .select("event_id", "suggested_latitude", "suggested_longitude",
                     _epoch_micros("event_time").alias(micros))
             .withColumn("_unit", F.expr(f"shiftright(floor({micros} / 1000000), {shift})")))
    reports = (valid_trucks(trucks).where(F.col("event_id").isNotNull() & F.col("event_time").isNotNull()
                                          & is_real("latitude") & is_real("longitude"))
               .select("event_id", "fire_truck_id", "latitude", "longitude", _epoch_micros("event_time").alias(micros))
               .withColumn("_from", F.col(micros) - F.lit(width_s * 1_000_000))
               .withColumn("_first", F.expr(f"shiftright(floor(_from / 1000000), {shift})"))
               .withColumn("_last", F.expr(f"shiftright(floor({micros} / 1000000), {shift})")))
    # Runs of whole blocks strictly between the two end blocks, searched with the spatial index.
    runs = (reports.select("event_id", "fire_truck_id", "latitude", "longitude",
                           F.explode(_window_blocks("(_first + 1)", "(_last - 1)", levels)).alias("_b"))
            .select("event_id", "fire_truck_id", "latitude", "longitude",
                    F.col("_b.lvl").alias("_lvl"), F.col("_b.blk").cast("long").alias("_blk")))
    indexed = (zones.withColumn("_lvl", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
               .withColumn("_blk", F.expr("shiftright(_unit, _lvl)"))
               .groupBy("event_id", "_lvl", "_blk", "suggested_latitude", "suggested_longitude")
               .agg(F.count(F.lit(1)).alias("readings")))
    group = ["event_id", "_lvl", "_blk"]
    best = spatial.nearest_points(runs.select(*group, "latitude", "longitude").distinct(), indexed, group,
                                  "latitude", "longitude", "suggested_latitude", "suggested_longitude", "readings",
                                  grid=grid)
    from_runs = runs.join(best.select(*group, "latitude", "longitude", "suggested_latitude",
                                      "suggested_longitude", "readings", "distance_m"),
                          [*group, "latitude", "longitude"]).drop("_lvl", "_blk")
    # The two end blocks, only partly inside the window: every pair, with the exact bounds.
    ends = reports.select("event_id", "fire_truck_id", "latitude", "longitude", micros, "_from",
                          F.explode(F.array_distinct(F.array("_first", "_last"))).alias("_unit"))
    end_pairs = (ends.join(zones.withColumnRenamed(micros, "_r_us"), ["event_id", "_unit"])
                 .where((F.col("_r_us") >= F.col("_from")) & (F.col("_r_us") <= F.col(micros)))
                 .select("event_id", "fire_truck_id", "latitude", "longitude", "suggested_latitude",
                         "suggested_longitude", F.lit(1).cast("long").alias("readings"),
                         haversine_m("latitude", "longitude", "suggested_latitude", "suggested_longitude")
                         .alias("distance_m")))
    pieces = from_runs.unionByName(end_pairs)
    least = F.min("distance_m").over(Window.partitionBy("fire_truck_id"))
    winners = pieces.withColumn("_best", least).where(F.col("distance_m") == F.col("_best"))
    payload = valid_trucks(trucks).select("fire_truck_id", "litres_of_water", "litres_of_fuel", "fire_truck_name")
    rows = (winners.join(payload, "fire_truck_id")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("readings")))))
    return rows.select(*[F.col("distance_m").alias(c) if c == "distance_in_meters_to_safe_zone" else F.col(c)
                         for c in ASSIGNMENT_COLUMNS])


def trucks_near_fire(trucks: DataFrame, fires: DataFrame, radius_m: float = 500.0,
                     grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """Valid reports within ``radius_m`` of a reading's own position, with the count and nearest."""
    fire_pos = (_placed(fires, "fire_latitude", "fire_longitude")
                .groupBy("event_id", "fire_latitude", "fire_longitude").agg(F.count(F.lit(1)).alias("n")))
    close = spatial.points_within(truck_positions(trucks).select("event_id", "latitude", "longitude"), fire_pos,
                                  ["event_id"], radius_m, "latitude", "longitude", "fire_latitude",
                                  "fire_longitude", "n", grid=grid)
    per_pos = close.groupBy("event_id", "latitude", "longitude").agg(
        F.sum("n").alias("readings_within"), F.min("distance_m").alias("nearest_fire_m"))
    reports = valid_trucks(trucks).select("fire_truck_id", "event_id", "latitude", "longitude")
    return (reports.join(per_pos, ["event_id", "latitude", "longitude"], "inner")
            .select("fire_truck_id", "event_id", "readings_within", "nearest_fire_m"))


def unsafe_safe_points(fires: DataFrame, radius_m: float = 50.0,
                       grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """Safe points within ``radius_m`` of another reading's position in the same incident."""
    zones = _placed(fires.join(safe_zones(fires).select("fire_location_id", "suggested_latitude",
                                                        "suggested_longitude"), "fire_location_id"),
                    "suggested_latitude", "suggested_longitude")
    queries = zones.select("event_id", "suggested_latitude", "suggested_longitude",
                           F.col("fire_latitude").alias("own_lat"), F.col("fire_longitude").alias("own_lon")).distinct()
    fire_pos = (_placed(fires, "fire_latitude", "fire_longitude")
                .groupBy("event_id", "fire_latitude", "fire_longitude").agg(F.count(F.lit(1)).alias("n")))
    close = spatial.points_within(queries, fire_pos, ["event_id"], radius_m, "suggested_latitude",
                                  "suggested_longitude", "fire_latitude", "fire_longitude", "n", grid=grid,
                                  query_payload=("own_lat", "own_lon"))
    other = close.where((F.col("fire_latitude") != F.col("own_lat")) | (F.col("fire_longitude") != F.col("own_lon")))
    per_q = other.groupBy("event_id", "suggested_latitude", "suggested_longitude", "own_lat", "own_lon").agg(
        F.sum("n").alias("readings_near"), F.min("distance_m").alias("nearest_other_m"))
    keyed = zones.select("fire_location_id", "event_id", "suggested_latitude", "suggested_longitude",
                         F.col("fire_latitude").alias("own_lat"), F.col("fire_longitude").alias("own_lon"))
    return (keyed.join(per_q, ["event_id", "suggested_latitude", "suggested_longitude", "own_lat", "own_lon"])
            .select("fire_location_id", "event_id", "readings_near", "nearest_other_m"))


ASSIGNED_REPORTS_SQL = """
WITH waiting AS (
  SELECT * FROM truck_reports WHERE valid)
SELECT event_id, fire_truck_id, litres_of_water, litres_of_fuel, fire_truck_name, latitude, longitude,
       distance_m AS distance_in_meters_to_safe_zone, suggested_latitude, suggested_longitude
FROM waiting
JOIN nearest_points USING (event_id, latitude, longitude)
JOIN safe_points USING (event_id, suggested_latitude, suggested_longitude)
"""


def nearest_safe_zone_sql(spark, trucks: DataFrame, fires: DataFrame) -> DataFrame:
    """The rows of ``nearest_safe_zone`` as a SQL job over named relations.

    ``nearest_points`` holds the outcome of the pruned search for each truck
    position and ``safe_points`` one row per reading, so the query joins on
    positions and never pairs the trucks and readings of an incident.
    """
    relations = {"truck_reports": trucks, "nearest_points": _nearest_zone_positions(trucks, fires),
                 "safe_points": _placed(safe_zones(fires), "suggested_latitude", "suggested_longitude")}
    for name, relation in relations.items():
        relation.createOrReplaceTempView(name)
    return spark.sql(ASSIGNED_REPORTS_SQL)
