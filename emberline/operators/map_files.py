"""One map file for each incident: a GeoJSON feature collection of its fires, wind arrows, trucks and routes.

A file is written line by line, one feature each, by the task that holds the
incident's sorted rows. No row or variable ever holds more than one feature, so the
size of an incident costs time, not memory. Each run publishes a complete new set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.geo import is_real
from emberline.operators import assign, layers
from emberline.operators import fires as fire_ops
from emberline.sources import publish

HEAD, TAIL = '{"type":"FeatureCollection","features":[', "]}"
FEATURE = ("type string, geometry struct<type: string, coordinates: string>, "
           "properties struct<layer: string, source_id: bigint, label: string>")


def _position(latitude: str, longitude: str) -> Column:
    return F.array(F.col(longitude), F.col(latitude))


def _feature(layer: str, source: str, geometry: str, coordinates: Column, label: str) -> list[Column]:
    """The feature as one line of JSON, and what its place in the file depends on."""
    whole = F.struct(F.lit("Feature").alias("type"),
                     F.struct(F.lit(geometry).alias("type"), coordinates.alias("coordinates")).alias("geometry"),
                     F.struct(F.lit(layer).alias("layer"), F.col(source).alias("source_id"), F.col(label).alias("label")).alias("properties"))
    return [F.col("event_id"), F.lit(layer).alias("layer"), F.col(source).alias("source_id"), F.to_json(whole).alias("feature")]


def incident_features(fires: DataFrame, trucks: DataFrame, assignments: DataFrame) -> DataFrame:
    """event_id, layer, source_id and the GeoJSON feature of everything on the incidents' maps.

    Fires are all readings with a position, arrows those with a known wind as well.
    ``assignments`` has one row for each truck report and distinct safe point: each
    report is drawn once, and each advised route once for every safe point that
    differs in the first nine decimals.
    """
    known = F.col("event_id").isNotNull()
    placed = (fires.where(known & is_real("fire_latitude") & is_real("fire_longitude"))
              .withColumns({f"end_{c}": getattr(fire_ops.compass, f"arrow_end_{c}")(f"fire_{c}", "wind_direction", "wind_speed_m_per_sec")
                            for c in ("latitude", "longitude")})
              .withColumns({"fire_label": fire_ops.text.fire_label("sensor_temp_degrees_celsius"),
                            "end_label": fire_ops.text.end_label("wind_speed_m_per_sec", "wind_direction")}))
    fire = placed.select(*_feature("fire", "fire_location_id", "Point", _position("fire_latitude", "fire_longitude"), "fire_label"))
    arrow = F.array(_position("fire_latitude", "fire_longitude"), _position("end_latitude", "end_longitude"))
    wind = (placed.where(is_real("end_latitude") & is_real("end_longitude"))
            .select(*_feature("wind", "fire_location_id", "LineString", arrow, "end_label")))
    drawn = trucks.join(assignments.where(known).select("fire_truck_id").distinct(), "fire_truck_id", "left_semi")
    rings = layers.truck_footprints(drawn).groupBy("fire_truck_id").agg(
        F.reverse(F.array_sort(F.collect_list(F.struct("vertex_number", "longitude", "latitude")))).alias("ring"))
    ring = F.array(F.transform("ring", lambda v: F.array(v["longitude"], v["latitude"])))
    truck = (drawn.select("fire_truck_id", "event_id").join(rings, "fire_truck_id").join(layers.truck_labels(drawn), "fire_truck_id")
             .select(*_feature("truck", "fire_truck_id", "Polygon", ring, "label")))
    safe_point = ["suggested_latitude", "suggested_longitude"]
    advised = assign.movement_advisories(assignments.where(known)).withColumns({f"near_{c}": F.round(c, 9) for c in safe_point})
    advised = advised.dropDuplicates(["fire_truck_id", *[f"near_{c}" for c in safe_point]])
    key = ["event_id", "fire_truck_id", *safe_point]
    pieces = layers.route_segments(advised).groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(
        "piece_number", _position("from_latitude", "from_longitude").alias("start"),
        _position("to_latitude", "to_longitude").alias("stop")))).alias("pieces"))
    lines = F.transform("pieces", lambda piece: F.array(piece["start"], piece["stop"]))
    route = pieces.join(layers.route_labels(advised), key).select(*_feature("route", "fire_truck_id", "MultiLineString", lines, "label"))
    return fire.unionByName(wind).unionByName(truck).unionByName(route)


def write_incident_maps(features: DataFrame, path: str) -> None:
    """Writes the features below ``path``, in one file in a folder of its own for each ``event_id``.

    The first line of a file also opens the collection and the last one closes it.
    """
    in_file = Window.partitionBy("event_id").orderBy("layer", "source_id", "feature")
    first, last = F.row_number().over(in_file) == 1, F.lead("layer").over(in_file).isNull()
    line = F.concat(F.when(first, f"{HEAD}\n").otherwise(""), "feature", F.when(last, f"\n{TAIL}").otherwise(","))
    (features.where("event_id is not null").select("event_id", line.alias("value"))
     .write.option("maxRecordsPerFile", 0).partitionBy("event_id").text(path))


def publish_incident_maps(features: DataFrame, target: str) -> None:
    """Publishes a new set of map files under ``target`` in place of the last one."""
    spark = features.sparkSession

    def write(path: str) -> int:
        write_incident_maps(features, path)
        return _features(spark, path).count()

    publish.publish_files(spark, target, write)
    publish.drop_replaced(spark, target)


def _features(spark: SparkSession, path: str) -> DataFrame:
    """event_id and value, the lines that hold a feature."""
    return spark.read.schema("value string, event_id bigint").text(path).where(F.col("value").startswith('{"type":"Feature",'))


def read_incident_maps(spark: SparkSession, target: str) -> DataFrame:
    """One row for each feature of the current files, with its number of positions and its bounds."""
    version = publish.current_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no published maps under {target}")
    feature = F.from_json(F.rtrim(F.col("value"), F.lit(",")), FEATURE)
    read = _features(spark, publish.version_path(target, version)).select("event_id", feature.alias("f")).select(
        "event_id", "f.properties.*", F.col("f.geometry.type").alias("geometry_type"),
        F.transform(F.split(F.regexp_replace("f.geometry.coordinates", r"[\[\]\s]", ""), ","), lambda n: n.cast("double")).alias("numbers"))
    longitudes, latitudes = F.filter("numbers", lambda n, at: at % 2 == 0), F.filter("numbers", lambda n, at: at % 2 == 1)
    return read.select("event_id", "layer", "source_id", "geometry_type", "label", (F.size("numbers") / 2).cast("int").alias("vertices"),
                       F.array_min(longitudes).alias("west"), F.array_min(latitudes).alias("south"),
                       F.array_max(longitudes).alias("east"), F.array_max(latitudes).alias("north"))
