"""Exact nearest-point and within-radius search without pairing a whole group.

A plain nearest-point join pairs every query with every point of its group,
which is quadratic in the group and puts a large group on one task.

``nearest_points`` sorts the points of each group along a space-filling curve
and cuts them into tiles of a fixed number of neighbouring points, so tiles get
smaller where points are dense. A query is first compared with the points of
one near tile. Its distance there rules out every tile whose bounding box lies
farther away, and only the few that are left are compared as well. The work for
a query thus depends on the size of a tile, not on the size or density of its
group. Only pairs that can win leave a task. Nothing is cut off at a search
radius, ties are kept, and the result equals a full search.

``points_within`` summarises the points in square cells at several sizes. Each
cell has a centre (fixed by its index) and a radius (the greatest distance from
the centre to a member point), so for a query at distance ``p`` from the centre
every member lies at least ``p - r`` away (the triangle inequality of
great-circle distance). The search walks the levels from coarse to fine as a
fixed chain of joins, and only the points of the finest cells that may reach
into the radius are measured. Joins on coarse cells are salted: a coarse cell
of a large group holds many queries but few child cells, so the child cells are
replicated over a few salt values and the queries spread over them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from emberline.functions.geo import EARTH_RADIUS_M, haversine_m
from emberline.session import new_run_dir, written


@dataclass(frozen=True)
class Grid:
    """Cell hierarchy: finest cell size in degrees, children per axis as a power of two.

    With the defaults the levels are 2.56°, 0.32°, 0.04° and 0.005° squares. ``salts``
    gives, per level, how many ways the joins into that level are salted; the
    last entry salts the join of the finest cells to their points. A level (or
    the point table) with at most ``broadcast_rows`` rows, counted after it is
    written, is broadcast instead: no shuffle, and the queries keep their
    partitioning from one level to the next. The nearest-point search uses only
    ``tile_rows``, the number of points in a tile.
    """

    finest_deg: float = 0.005
    fanout_bits: int = 3
    levels: int = 4
    salts: tuple = field(default=(16, 8, 2, 1, 1))
    slack_m: float = 1.0
    broadcast_rows: int = 500_000
    tile_rows: int = 1024

    def shift(self, level: int) -> int:
        return self.fanout_bits * (self.levels - 1 - level)

    def size(self, level: int) -> float:
        return self.finest_deg * float(1 << self.shift(level))

    def salt(self, level: int) -> int:
        return int(self.salts[min(level, len(self.salts) - 1)])


DEFAULT_GRID = Grid()

_P_LAT, _P_LON, _P_W = "_p_lat", "_p_lon", "_p_w"
_Q_LAT, _Q_LON = "_q_lat", "_q_lon"


def _finest_index(c: Column, grid: Grid) -> Column:
    return F.floor(c / F.lit(grid.finest_deg)).cast("long")


def build_cells(points: DataFrame, group_cols: list[str], grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Cell summaries of all levels in one pass: group, level, ci, cj, centre, radius, weight.

    ``points`` has the group columns, ``_p_lat``, ``_p_lon`` and ``_p_w``.
    """
    top = grid.levels - 1
    base = points.select(*group_cols, _P_LAT, _P_LON, _P_W,
                         _finest_index(F.col(_P_LAT), grid).alias("_fi"),
                         _finest_index(F.col(_P_LON), grid).alias("_fj"))
    per_level = base.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(top))))
    shift = F.lit(grid.fanout_bits) * (F.lit(top) - F.col("level"))
    size = F.lit(grid.finest_deg) * F.pow(F.lit(2.0), shift)
    per_level = (per_level
                 .withColumn("ci", F.expr(f"shiftright(_fi, {grid.fanout_bits} * ({top} - level))"))
                 .withColumn("cj", F.expr(f"shiftright(_fj, {grid.fanout_bits} * ({top} - level))"))
                 .withColumn("c_lat", (F.col("ci").cast("double") + 0.5) * size)
                 .withColumn("c_lon", (F.col("cj").cast("double") + 0.5) * size))
    return (per_level
            .groupBy(*group_cols, "level", "ci", "cj", "c_lat", "c_lon")
            .agg(F.max(haversine_m("c_lat", "c_lon", _P_LAT, _P_LON)).alias("c_r"),
                 F.sum(_P_W).alias("c_w")))


def _salted(left: DataFrame, right: DataFrame, on: list[str], salts: int, small: bool = False) -> DataFrame:
    """Inner join where each left row picks one of ``salts`` copies of the right rows,
    or a broadcast join when the right side is known to be ``small``."""
    if small:
        return left.join(F.broadcast(right), on, "inner")
    if salts <= 1:
        return left.join(right, on, "inner")
    left = left.withColumn("_salt", F.pmod(F.xxhash64(_Q_LAT, _Q_LON), F.lit(salts)).cast("int"))
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return left.join(right, on + ["_salt"], "inner").drop("_salt")


def _descend(queries: DataFrame, cells: DataFrame, group_cols: list[str], query_key: list[str],
             grid: Grid, radius_m: float, level_rows: dict) -> DataFrame:
    """Finest cells that may hold a point within ``radius_m``, per query: query key, ci, cj."""
    cell_cols = ["ci", "cj", "c_lat", "c_lon", "c_r"]
    in_reach = haversine_m(_Q_LAT, _Q_LON, "c_lat", "c_lon") - F.col("c_r") <= F.lit(radius_m + grid.slack_m)

    def small(level: int) -> bool:
        return level_rows.get(level, 0) <= grid.broadcast_rows

    level0 = cells.where(F.col("level") == 0).select(*group_cols, *cell_cols)
    cand = _salted(queries, level0, list(group_cols), grid.salt(0), small(0)).where(in_reach)
    for level in range(1, grid.levels):
        children = (cells.where(F.col("level") == level)
                    .select(*group_cols, *cell_cols)
                    .withColumn("_pi", F.expr(f"shiftright(ci, {grid.fanout_bits})"))
                    .withColumn("_pj", F.expr(f"shiftright(cj, {grid.fanout_bits})")))
        parents = cand.select(*query_key, F.col("ci").alias("_pi"), F.col("cj").alias("_pj"))
        cand = _salted(parents, children, list(group_cols) + ["_pi", "_pj"], grid.salt(level), small(level))
        cand = cand.drop("_pi", "_pj").where(in_reach)
    return cand.select(*query_key, "ci", "cj")


def _prepare(queries: DataFrame, points: DataFrame, group_cols, q_lat, q_lon, p_lat, p_lon, p_weight,
             point_payload, query_payload):
    q = (queries.select(*group_cols, F.col(q_lat).alias(_Q_LAT), F.col(q_lon).alias(_Q_LON), *query_payload)
         .where(F.col(_Q_LAT).isNotNull() & ~F.isnan(_Q_LAT) & F.col(_Q_LON).isNotNull() & ~F.isnan(_Q_LON)))
    weight = F.col(p_weight) if p_weight else F.lit(1).cast("long")
    p = (points.select(*group_cols, F.col(p_lat).alias(_P_LAT), F.col(p_lon).alias(_P_LON),
                       weight.cast("long").alias(_P_W), *point_payload)
         .where(F.col(_P_LAT).isNotNull() & ~F.isnan(_P_LAT) & F.col(_P_LON).isNotNull() & ~F.isnan(_P_LON)))
    for g in group_cols:
        q = q.where(F.col(g).isNotNull())
        p = p.where(F.col(g).isNotNull())
    return q, p


def _stage(points: DataFrame, group_cols: list[str], grid: Grid):
    """Writes the points and their cell summaries once (both are read by several joins)
    and counts their rows, which decides the broadcasts."""
    folder = new_run_dir(points.sparkSession, "grid")
    pts = written(points.withColumn("ci", _finest_index(F.col(_P_LAT), grid))
                  .withColumn("cj", _finest_index(F.col(_P_LON), grid)), folder, "points")
    cells = written(build_cells(pts.drop("ci", "cj"), group_cols, grid), folder, "cells")
    level_rows = {r["level"]: r["n"] for r in cells.groupBy("level").agg(F.count(F.lit(1)).alias("n")).collect()}
    return pts, cells, level_rows, pts.count()


def _measure(kept: DataFrame, pts: DataFrame, group_cols, grid: Grid, point_rows: int) -> DataFrame:
    pairs = _salted(kept, pts, list(group_cols) + ["ci", "cj"], grid.salt(grid.levels),
                    point_rows <= grid.broadcast_rows)
    return pairs.withColumn("distance_m", haversine_m(_Q_LAT, _Q_LON, _P_LAT, _P_LON)).drop("ci", "cj")


def _rename_out(df: DataFrame, q_lat, q_lon, p_lat, p_lon, p_weight) -> DataFrame:
    out = df.withColumnRenamed(_Q_LAT, q_lat).withColumnRenamed(_Q_LON, q_lon)
    out = out.withColumnRenamed(_P_LAT, p_lat).withColumnRenamed(_P_LON, p_lon)
    return out.withColumnRenamed(_P_W, p_weight or "weight")


_AXES = ("_x", "_y", "_z")
_CURVE_BITS = 30
# Squared distances on the unit sphere that differ by less may swap their order by rounding.
_ROUNDING = 1e-14
_WHOLE_SPHERE = 5.0


def _curve_place(lat: pd.Series, lon: pd.Series) -> pd.Series:
    """Place of a position on a Hilbert curve over all latitudes and longitudes."""
    side = 1 << _CURVE_BITS
    x, y = (np.nan_to_num((c.to_numpy() + 180.0) / 360.0 % 1.0 * side).astype(np.int64) for c in (lat, lon))
    place = np.zeros(len(x), np.int64)
    for bit in range(_CURVE_BITS - 1, -1, -1):
        right, upper = (x >> bit) & 1, (y >> bit) & 1
        place = (place << 2) | ((3 * right) ^ upper)
        mirrored = (right == 1) & (upper == 0)
        x, y = np.where(mirrored, side - 1 - x, x), np.where(mirrored, side - 1 - y, y)
        x, y = np.where(upper == 0, y, x), np.where(upper == 0, x, y)
    return pd.Series(place)


def _in_tiles(rows: DataFrame, group_cols: list[str], lat: str, lon: str, tile: str, grid: Grid, path: tuple) -> DataFrame:
    """Writes the rows in curve order with their place on the unit sphere and the number of their ``tile``."""
    phi, lam = F.radians(lat), F.radians(lon)
    order = [*group_cols, "_curve"]
    return written(rows.withColumns({"_x": F.cos(phi) * F.cos(lam), "_y": F.cos(phi) * F.sin(lam), "_z": F.sin(phi),
                                     "_curve": F.pandas_udf(_curve_place, "long")(lat, lon)})
                   .repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn(tile, F.expr(f"monotonically_increasing_id() div {grid.tile_rows}")).drop("_curve"), *path)


def _boxes(tiled: DataFrame, group_cols: list[str], tile: str, prefix: str, *more: Column) -> DataFrame:
    """The bounding box on each axis of every group's part of a tile."""
    ends = [f(a).alias(f"{prefix}{end}{a}") for a in _AXES for f, end in ((F.min, "lo"), (F.max, "hi"))]
    return tiled.groupBy(*group_cols, tile).agg(*ends, *more)


def _square_sum(parts) -> Column:
    x, y, z = (p * p for p in parts)
    return x + y + z


def _gap(lo, hi, other_lo, other_hi) -> Column:
    """Least squared distance between two boxes, each given by functions from an axis to its ends."""
    return _square_sum(F.greatest(other_lo(a) - hi(a), lo(a) - other_hi(a), F.lit(0.0)) for a in _AXES)


def _span(lo, hi, other_lo, other_hi) -> Column:
    """Greatest squared distance between two boxes."""
    return _square_sum(F.greatest(other_hi(a) - lo(a), hi(a) - other_lo(a)) for a in _AXES)


def _tiles_in_reach(queries: DataFrame, points: DataFrame, group_cols: list[str], k: int, margin: float) -> DataFrame:
    """For the queries of each tile, the point tiles that may hold one of their ``k`` nearest, and a bound on the distance.

    The bound is the greatest distance to the fewest tiles that hold ``k`` points together.
    """
    end = {(side, name): (lambda a, s=side, n=name: F.col(f"{s}{n}{a}")) for side in "qp" for name in ("lo", "hi")}
    ends = (end["q", "lo"], end["q", "hi"], end["p", "lo"], end["p", "hi"])
    key = [*group_cols, "_q_tile"]
    nearer = Window.partitionBy(*key).orderBy("_span").rowsBetween(Window.unboundedPreceding, 0)
    pairs = (_boxes(queries, group_cols, "_q_tile", "q")
             .join(_boxes(points, group_cols, "_tile", "p", F.sum(_P_W).alias("_held")), group_cols)
             .withColumns({"_gap": _gap(*ends), "_span": _span(*ends)})
             .withColumn("_held", F.sum("_held").over(nearer))
             .withColumn("_bound", F.min(F.when(F.col("_held") >= k, F.col("_span"))).over(Window.partitionBy(*key)))
             .withColumn("_bound", F.coalesce("_bound", F.lit(_WHOLE_SPHERE)))
             .where(F.sqrt("_gap") <= F.sqrt("_bound") + margin))
    return pairs.select(*key, "_tile", "_bound", *[f"p{e}{a}" for e in ("lo", "hi") for a in _AXES])


def _group_codes(queries: pa.Table, points: pa.Table, group_cols: list[str]):
    """Numbers that are equal exactly for rows of the same group."""
    codes = np.zeros(len(queries) + len(points), np.int64)
    for g in group_cols:
        both = pa.chunked_array([*queries[g].chunks, *points[g].chunks], queries[g].type).combine_chunks()
        values = both.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        codes = np.unique(codes * (len(codes) + 1) + values, return_inverse=True)[1]
    return codes[:len(queries)], codes[len(queries):]


def _with_nearest_tile(queries: DataFrame, reach: DataFrame, group_cols: list[str]) -> DataFrame:
    """Each query with the ``_tile`` in reach whose farthest corner is nearest, and the ``_bound`` of its reach."""
    def route(q: pa.Table, boxes: pa.Table) -> pa.Table:
        q_group, box_group = _group_codes(q, boxes, group_cols)
        ends = [[t.to_numpy() for t in (q[a], boxes[f"plo{a}"], boxes[f"phi{a}"])] for a in _AXES]
        kept, chosen = [], []
        for start in range(0, len(q) if len(boxes) else 0, 256):
            part = slice(start, start + 256)
            span = sum(np.maximum(at[part, None] - lo, hi - at[part, None]) ** 2 for at, lo, hi in ends)
            span[q_group[part, None] != box_group] = np.inf
            served = np.isfinite(span.min(axis=1))
            kept.append(np.nonzero(served)[0] + start)
            chosen.append(span.argmin(axis=1)[served])
        i, j = (pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (kept, chosen))
        return pa.table({c: q[c].take(i) for c in q.column_names} | {c: boxes[c].take(j) for c in ("_tile", "_bound")})

    schema = StructType([*queries.schema, reach.schema["_tile"], reach.schema["_bound"]])
    return queries.groupBy("_q_tile").cogroup(reach.groupBy("_q_tile")).applyInArrow(route, schema)


def _compare(queries: DataFrame, points: DataFrame, group_cols: list[str], k: int, margin: float, grid: Grid) -> DataFrame:
    """Pairs of each query with the points of its ``_tile`` that can be among its ``k`` nearest within ``_bound``.

    ``_bound`` becomes the distance that is known to hold ``k`` points. ``_once``
    marks one row of each query. A tile that many queries visit is copied to several tasks.
    """
    busy = (queries.groupBy("_tile").agg(F.ceil(F.count(F.lit(1)) / (16 * grid.tile_rows)).alias("_copies"))
            .where("_copies > 1"))
    copies = F.coalesce("_copies", F.lit(1))
    left = (queries.join(F.broadcast(busy), "_tile", "left")
            .withColumn("_copy", F.pmod(F.xxhash64(_Q_LAT, _Q_LON), copies)).drop("_copies"))
    right = (points.join(F.broadcast(busy), "_tile", "left")
             .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1))).drop("_copies"))
    asked = [f for f in queries.schema if f.name != "_bound"]
    found = [f for f in points.schema if f.name not in (*group_cols, "_tile", *_AXES)]
    schema = StructType([*asked, *found, StructField("_bound", DoubleType()), StructField("_once", BooleanType())])

    def nearest(q: pa.Table, p: pa.Table) -> pa.Table:
        q_group, p_group = _group_codes(q, p, group_cols)
        q_at, p_at = ([t[a].to_numpy() for a in _AXES] for t in (q, p))
        bound, rows, matches = q["_bound"].to_numpy().copy(), [], []
        for start in range(0, len(q) if len(p) else 0, 256):
            part = slice(start, start + 256)
            apart = sum((a[part, None] - b) ** 2 for a, b in zip(q_at, p_at))
            apart[q_group[part, None] != p_group] = np.inf
            if k <= len(p):
                kth = apart.min(axis=1) if k == 1 else np.partition(apart, k - 1, axis=1)[:, k - 1]
                bound[part] = np.minimum(bound[part], kth)
            i, j = np.nonzero(apart <= ((np.sqrt(bound[part]) + margin) ** 2 + _ROUNDING)[:, None])
            rows.append(i + start)
            matches.append(j)
        i, j = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (rows, matches))
        columns = {f.name: q[f.name].take(pa.array(i)) for f in asked} | {f.name: p[f.name].take(pa.array(j)) for f in found}
        return pa.table(columns | {"_bound": bound[i], "_once": np.diff(i, prepend=-1) != 0})

    return left.groupBy("_tile", "_copy").cogroup(right.groupBy("_tile", "_copy")).applyInArrow(nearest, schema)


def _candidates(queries: DataFrame, points: DataFrame, group_cols: list[str], k: int, eps: float, margin: float,
                grid: Grid) -> DataFrame:
    """Pairs that hold the ``k`` nearest points of every query, and few others."""
    folder = new_run_dir(points.sparkSession, "tiles")
    pts = _in_tiles(points, group_cols, _P_LAT, _P_LON, "_tile", grid, (folder, "points"))
    asked = _in_tiles(queries, group_cols, _Q_LAT, _Q_LON, "_q_tile", grid, (folder, "queries"))
    reach = written(_tiles_in_reach(asked, pts, group_cols, k, margin), folder, "reach")
    first = written(_with_nearest_tile(asked, reach, group_cols), folder, "first")
    near = written(_compare(first, pts, group_cols, k, margin, grid), folder, "near")
    at, lo, hi = F.col, lambda a: F.col(f"plo{a}"), lambda a: F.col(f"phi{a}")
    arc = lambda square: F.asin(F.least(F.sqrt(square) / 2, F.lit(1.0)))
    others = (near.where("_once").select(*asked.columns, "_bound", F.col("_tile").alias("_seen"))
              .join(reach.drop("_bound"), [*group_cols, "_q_tile"])
              .where((F.col("_tile") != F.col("_seen"))
                     & (arc(_gap(at, at, lo, hi)) * (1.0 + eps) <= arc(F.col("_bound")) + margin + _ROUNDING ** 0.5))
              .select(*asked.columns, "_bound", "_tile"))
    return near.unionByName(_compare(others, pts, group_cols, k, margin, grid)).drop("_q_tile", "_tile", "_bound", "_once", *_AXES)


def nearest_points(queries: DataFrame, points: DataFrame, group_cols: list[str],
                   q_lat: str, q_lon: str, p_lat: str, p_lon: str, p_weight: str | None = None,
                   k: int = 1, eps: float = 0.0, grid: Grid = DEFAULT_GRID,
                   point_payload: tuple = (), query_payload: tuple = (), tie_decimals: int | None = None) -> DataFrame:
    """The ``k`` nearest points of each query within its group, ties kept.

    ``queries`` should hold distinct query positions and ``points`` distinct
    point positions with a multiplicity ``p_weight`` (1 when omitted). A point's
    rank is 1 plus the total weight of the query's points that are strictly
    nearer; rows with rank at most ``k`` are returned, with ``distance_m`` and
    ``rank``. With ``eps > 0`` and ``k = 1`` the search may stop at a point at
    most ``1 + eps`` times farther than the nearest, and returns the nearest of
    those it measured. ``tie_decimals`` (at least 0) makes distances that round to
    the same number of metres ties. NULL or NaN positions and NULL groups take no
    part.
    """
    group_cols = list(group_cols)
    q, p = _prepare(queries, points, group_cols, q_lat, q_lon, p_lat, p_lon, p_weight,
                    list(point_payload), list(query_payload))
    query_key = group_cols + [_Q_LAT, _Q_LON] + list(query_payload)
    margin = 0.0 if tie_decimals is None else 10.0 ** -tie_decimals / EARTH_RADIUS_M
    pairs = (_candidates(q, p, group_cols, k, eps, margin, grid)
             .withColumn("distance_m", haversine_m(_Q_LAT, _Q_LON, _P_LAT, _P_LON)))
    measure = (lambda c: F.col(c)) if tie_decimals is None else (lambda c: F.round(c, tie_decimals))
    if k == 1:
        best = F.min("distance_m").over(Window.partitionBy(*query_key))
        ranked = (pairs.withColumn("_best", best)
                  .where(measure("distance_m") == measure("_best"))
                  .drop("_best").withColumn("rank", F.lit(1)))
    else:
        upto = Window.partitionBy(*query_key).orderBy(measure("distance_m")).rangeBetween(Window.unboundedPreceding, 0)
        same = Window.partitionBy(*query_key, measure("distance_m"))
        ranked = (pairs.withColumn("_le", F.sum(_P_W).over(upto))
                  .withColumn("_eq", F.sum(_P_W).over(same))
                  .withColumn("rank", (F.col("_le") - F.col("_eq") + 1).cast("int"))
                  .where(F.col("rank") <= k)
                  .drop("_le", "_eq"))
    return _rename_out(ranked, q_lat, q_lon, p_lat, p_lon, p_weight)


def points_within(queries: DataFrame, points: DataFrame, group_cols: list[str], radius_m: float,
                  q_lat: str, q_lon: str, p_lat: str, p_lon: str, p_weight: str | None = None,
                  grid: Grid = DEFAULT_GRID, point_payload: tuple = (),
                  query_payload: tuple = ()) -> DataFrame:
    """Every (query, point) pair of a group at distance at most ``radius_m``, with ``distance_m``."""
    group_cols = list(group_cols)
    q, p = _prepare(queries, points, group_cols, q_lat, q_lon, p_lat, p_lon, p_weight,
                    list(point_payload), list(query_payload))
    query_key = group_cols + [_Q_LAT, _Q_LON] + list(query_payload)
    pts, cells, level_rows, point_rows = _stage(p, group_cols, grid)
    kept = _descend(q, cells, group_cols, query_key, grid, radius_m, level_rows)
    pairs = _measure(kept, pts, group_cols, grid, point_rows)
    within = pairs.where(F.col("distance_m") <= F.lit(radius_m))
    return _rename_out(within, q_lat, q_lon, p_lat, p_lon, p_weight)
