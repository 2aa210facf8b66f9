"""Connected components of positions linked by distance: fire clusters and staging areas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.geo import is_real
from emberline.operators import spatial
from emberline.session import new_run_dir, written


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Distinct (src, dst) edges in both directions, without self edges."""
    return (pairs.where(F.col("src") != F.col("dst"))
            .unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("_m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour larger than a node is linked to the node's least neighbour (itself included)."""
    return _both_ways(edges.join(_least_neighbour(edges), "src").where(F.col("dst") > F.col("src"))
                      .select(F.col("dst").alias("src"), F.col("_m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are all linked to the least of them."""
    lower = edges.where(F.col("dst") < F.col("src"))
    least = lower.groupBy("src").agg(F.min("dst").alias("_m"))
    linked = (lower.join(least, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
              .unionByName(least.select("src", F.col("_m").alias("dst"))))
    return _both_ways(linked)


def min_label_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Component label (least node id) of every node of an undirected graph.

    ``edges`` holds (src, dst) pairs, with a self edge for a node that may have
    no other. Rounds alternate large-star and small-star steps: both keep the
    components and move every link towards smaller ids, and together they turn
    each component into a star around its least node in a number of rounds that
    grows with the logarithm of the component size, not with its diameter. Each
    step is written as a table in the shared folder and read back, so plans stay
    short and a lost executor only repeats one step. The loop stops when every
    link joins a node to the least neighbour of both ends, i.e. all are stars.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    nodes = written(edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
                    .distinct(), folder, "nodes")
    links = written(_both_ways(edges), folder, "links-0")
    for round_no in range(1, max_rounds + 1):
        links = written(_large_star(links), folder, f"links-{round_no}-large")
        links = written(_small_star(links), folder, f"links-{round_no}-small")
        m = _least_neighbour(links)
        ends = (links.join(m, "src")
                .join(m.select(F.col("src").alias("dst"), F.col("_m").alias("_m_dst")), "dst"))
        open_links = ends.where((F.col("_m") != F.col("_m_dst")) | (F.least("src", "dst") != F.col("_m")))
        if open_links.limit(1).count() == 0:
            return (nodes.join(m.withColumnRenamed("src", "node"), "node", "left")
                    .select("node", F.coalesce("_m", "node").alias("label")))
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def position_clusters(positions: DataFrame, group_cols: list[str], lat: str, lon: str, link_m: float,
                      grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """Clusters of distinct positions per group, linked through chains of at most ``link_m`` metres.

    ``positions`` holds distinct (group, lat, lon) with a unique long ``node`` id;
    the result adds ``label``, the least node id of the position's cluster.
    """
    pairs = spatial.points_within(positions.select(*group_cols, lat, lon, "node"),
                                  positions.select(*group_cols, F.col(lat).alias("_lat2"),
                                                   F.col(lon).alias("_lon2"), F.col("node").alias("dst")),
                                  group_cols, link_m, lat, lon, "_lat2", "_lon2", grid=grid,
                                  point_payload=("dst",), query_payload=("node",))
    edges = pairs.select(F.col("node").alias("src"), "dst")
    labels = min_label_components(edges)
    return positions.join(labels, "node")


def fire_clusters(fires: DataFrame, link_m: float = 100.0, grid: spatial.Grid = spatial.DEFAULT_GRID) -> DataFrame:
    """Readings of each incident grouped into clusters of positions at most ``link_m`` apart.

    Readings at one position always share a cluster; cluster_id is the least
    reading key in the cluster and cluster_size its number of readings.
    """
    placed = fires.where(F.col("event_id").isNotNull() & is_real("fire_latitude") & is_real("fire_longitude"))
    positions = (placed.groupBy("event_id", "fire_latitude", "fire_longitude")
                 .agg(F.min("fire_location_id").alias("node"), F.count(F.lit(1)).alias("n")))
    clustered = position_clusters(positions, ["event_id"], "fire_latitude", "fire_longitude", link_m, grid)
    sizes = clustered.groupBy("label").agg(F.sum("n").alias("cluster_size"))
    per_position = clustered.join(sizes, "label").select("event_id", "fire_latitude", "fire_longitude",
                                                         F.col("label").alias("cluster_id"), "cluster_size")
    return (placed.select("fire_location_id", "event_id", "fire_latitude", "fire_longitude")
            .join(per_position, ["event_id", "fire_latitude", "fire_longitude"])
            .select("fire_location_id", "event_id", "cluster_id", F.col("cluster_size").cast("long")))
