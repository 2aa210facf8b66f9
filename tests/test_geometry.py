"""Safe points, wind arrows, distances and WKT on hand-derived cases."""

import math

import pytest
from pyspark.sql import functions as F

from emberline.functions.geo import haversine_m, point_wkt, wkt_latitude, wkt_longitude
from emberline.operators import fires as fire_ops
from tests.builders import fires

H = 45e-5 * math.cos(math.radians(45))


def test_safe_points_of_every_code(spark):
    rows = [(c, 1, 0.0, 0.0, c) for c in range(1, 9)] + [(10 + i, 1, 0.0, 0.0, c) for i, c in
                                                         enumerate([-1, 0, 9, None])]
    got = {r.fire_location_id: (r.suggested_latitude, r.suggested_longitude)
           for r in fire_ops.safe_zones(fires(spark, rows)).collect()}
    expected = {1: (-45e-5, 0.0), 2: (-H, -H), 3: (0.0, -45e-5), 4: (H, -H), 5: (45e-5, 0.0), 6: (H, H),
                7: (0.0, 45e-5), 8: (-H, H)}
    for code, (la, lo) in expected.items():
        assert got[code][0] == pytest.approx(la, abs=1e-12) and got[code][1] == pytest.approx(lo, abs=1e-12)
    for key in (10, 11, 12, 13):
        assert got[key] == (None, None)


def test_safe_point_with_nan_or_null_coordinate(spark):
    df = fires(spark, [(1, 1, float("nan"), 5.0, 1), (2, 1, 5.0, None, 3)])
    got = {r.fire_location_id: (r.suggested_latitude, r.suggested_longitude) for r in fire_ops.safe_zones(df).collect()}
    assert got[1][0] is None and got[1][1] == pytest.approx(5.0)
    assert got[2][0] == pytest.approx(5.0) and got[2][1] is None


def test_wind_arrow_end_and_unknown_codes(spark):
    df = fires(spark, [(1, 1, 0.0, 0.0, 3, None, 10.0), (2, 1, 0.0, 0.0, 9, None, 10.0),
                       (3, 1, 0.0, 0.0, 1, None, None)])
    got = {r.fire_location_id: r for r in fire_ops.wind_vectors(df).collect()}
    assert got[1].wind_label == "E" and got[1].bearing_deg == 90
    assert round(got[1].end_latitude, 9) == 0.0 and round(got[1].end_longitude, 9) == 0.0005
    assert got[2].wind_label is None and got[2].end_latitude is None
    assert got[3].wind_label == "N" and got[3].end_latitude is None


@pytest.mark.parametrize("p1,p2,metres", [
    ((0, 0), (0, 1), 111194.927),
    ((0, 179.9995), (0, -179.9995), 111.195),
    ((0, 0), (0, 180), 20015086.796),
])
def test_haversine_known_distances(spark, p1, p2, metres):
    row = spark.range(1).select(haversine_m(F.lit(float(p1[0])), F.lit(float(p1[1])), F.lit(float(p2[0])),
                                            F.lit(float(p2[1]))).alias("d")).first()
    assert round(row.d, 3) == pytest.approx(metres, abs=1e-3)


def test_haversine_null_and_nan(spark):
    row = spark.range(1).select(
        haversine_m(F.lit(None).cast("double"), F.lit(0.0), F.lit(0.0), F.lit(0.0)).alias("a"),
        haversine_m(F.lit(float("nan")), F.lit(0.0), F.lit(0.0), F.lit(0.0)).alias("b")).first()
    assert row.a is None and row.b is None


def test_wkt_round_trip_is_exact(spark):
    df = spark.createDataFrame([(0.00045, -120.5), (39.76123, -121.00001), (1e-7, 123.456789012345)],
                               "lat double, lon double")
    out = df.select("lat", "lon", point_wkt("lat", "lon").alias("wkt"))
    out = out.select("lat", "lon", "wkt", wkt_latitude("wkt").alias("la"), wkt_longitude("wkt").alias("lo"))
    for r in out.collect():
        assert r.wkt.startswith("POINT(") and r.la == r.lat and r.lo == r.lon
    assert out.first().wkt.split("(")[1].split(" ")[0] == "-120.5"


def test_wkt_parse_rejects_non_points(spark):
    df = spark.createDataFrame([("POINT( 1.5E1  2 )",), ("LINESTRING(1 2, 3 4)",), ("junk",)], "wkt string")
    got = [(r.la, r.lo) for r in df.select(wkt_latitude("wkt").alias("la"), wkt_longitude("wkt").alias("lo")).collect()]
    assert got == [(2.0, 15.0), (None, None), (None, None)]
