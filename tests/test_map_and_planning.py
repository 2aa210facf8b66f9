"""Approximate search, map export, staging areas and skewed pair joins on made-up scenes."""

import json

from pyspark.sql import functions as F

from emberline.operators import assign
from emberline.operators.skew import hot_key_salts, salted_equi_join
from emberline.plans import maps, readings
from emberline.sources.tables import read_fires, read_trucks
from tests.builders import trucks
from tests.conftest import data_dir


def test_approximate_search_keeps_every_report(spark):
    f, t = read_fires(spark, data_dir("sf0.01")), read_trucks(spark, data_dir("sf0.01"))
    # Made-up truck thousands of kilometres from its incident's readings.
    t = t.unionByName(trucks(spark, [(10 ** 12, 1, -40.0, 60.0)]))
    best = assign.min_distance(t, f).withColumnRenamed("distance_in_meters_to_safe_zone", "least").where("least is not null")
    got = assign.approx_nearest_safe_zone(t, f).join(best, "fire_truck_id", "full")
    near = F.col("distance_in_meters_to_safe_zone").between(F.col("least") - 1e-6, F.col("least") * 1.01 + 1e-6)
    assert got.where(~F.coalesce(near, F.lit(False))).count() == 0
    assert got.where("fire_truck_id = 1000000000000").count() == 1


def test_map_export_has_one_geometry_per_feature(spark):
    rows = maps.map_features(spark, data_dir("sf0.001")).collect()
    assert len({(r.layer, r.feature_id) for r in rows}) == len(rows)
    assert {r.layer for r in rows} == {"fire", "wind", "truck", "route", "centre"}
    for row in rows:
        shape = json.loads(row.geometry)
        flat = {"Point": [shape["coordinates"]], "LineString": shape["coordinates"], "Polygon": shape["coordinates"][0]}
        points = flat[shape["type"]]
        assert len(points) == {"fire": 1, "centre": 1, "wind": 2, "route": 2, "truck": 5}[row.layer]
        assert all(len(p) == 2 and None not in p for p in points)


def test_pairs_of_a_dominant_incident_are_split(spark):
    big = spark.range(1000).selectExpr("id as fire_location_id", "if(id < 900, 1L, id) as event_id")
    other = spark.range(500).selectExpr("id as fire_truck_id", "if(id < 400, 1L, id + 450) as event_id")
    salts = hot_key_salts(big, other, "event_id", 10_000)
    assert [tuple(r) for r in salts.collect()] == [(1, 36)]
    spread = big.join(salts, "event_id").groupBy(F.pmod(F.xxhash64("fire_location_id"), "_salts")).count()
    assert spread.agg(F.max("count")).first()[0] * 400 < 3 * 10_000
    assert salted_equi_join(big, other, "event_id", salts, "fire_location_id").count() == big.join(other, "event_id").count()


def test_listings_come_in_order(spark):
    timeline = [(r.event_time, r.fire_location_id) for r in readings.fire_timeline(spark, data_dir("sf0.01")).collect()]
    assert timeline == sorted(timeline, key=lambda k: (k[0] is not None, k[0], k[1]))
    keys = [r.fire_location_id for r in readings.list_fires(spark, data_dir("sf0.001")).collect()]
    assert keys == sorted(keys)
