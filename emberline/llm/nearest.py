"""Approximate nearest neighbours by inner product, along shifted Hilbert curves.

Each ordering turns the vectors at random, keeps a few directions and walks the
resulting cube along a shifted Hilbert curve. Vectors that are close in space
mostly come close together on at least one curve. Spark range-partitions every
ordering; a query is compared with all vectors within a window of its place, and
the finds of all orderings are merged and ranked by the exact inner product.

How wide a window must be depends on the data, so it is measured: a bounded set
of queries is searched in full, and the window is the number of places that
catches the wanted share of their true neighbours. Clustered vectors need narrow
windows. Vectors without any structure need wide ones, a fixed share of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.session import new_run_dir, written

ORDERINGS, DIRECTIONS, BITS = 16, 8, 7
BLOCK = 4096  # places of one ordering compared at once
CHUNK = 16 * BLOCK  # places whose queries are compared at once
MEASURED_QUERIES, RECALL = 200, 0.97


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of integer coordinates (``bits`` bits each, at most 63 in all) on the Hilbert curve.

    The axes are transposed to the curve's own coordinates as in Skilling,
    "Programming the Hilbert curve" (2004), for all rows at once.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        high, low = 1 << bit, (1 << bit) - 1
        for axis in x:
            inverted = (axis & high) != 0
            swap = np.where(inverted, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(inverted, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> bit) & 1, (1 << bit) - 1, 0)
    x ^= turned
    place = np.zeros_like(turned)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit) & 1
    return place


def curve_places(vectors: np.ndarray, ordering: int, directions: int = DIRECTIONS, bits: int = BITS) -> np.ndarray:
    """Places of vectors on the curve of one ordering; its turn and shift follow from the number."""
    random, width = np.random.default_rng(ordering), vectors.shape[1]
    directions = min(directions, width)
    turn = np.linalg.qr(random.normal(size=(width, width)))[0][:, :directions]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    even = 1 / (1 + np.exp(-1.7 * np.sqrt(width) * (unit @ turn)))  # close to uniform for vectors without structure
    return hilbert_index(((even + random.random(directions)) / 2 * (1 << bits)).astype(np.int64), bits)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.to_list(), dtype=np.float64).reshape(len(column), -1)


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, keep: int) -> pd.DataFrame:
    """The ``keep`` largest inner products of each query with ``vectors``, ties to the smaller id."""
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query": [], "id": [], "score": []})
    vectors, found = vectors.sort_values("id"), []
    ids, matrix = vectors["id"].to_numpy(), _matrix(vectors["vector"])
    for first in range(0, len(queries), 256):
        part = queries.iloc[first:first + 256]
        scores = _matrix(part["vector"]) @ matrix.T
        least = np.partition(scores, -keep, axis=1)[:, -keep] if keep < len(ids) else np.full(len(part), -np.inf)
        for query, row, limit in zip(part["id"], scores, least):
            rows = np.flatnonzero(row >= limit)
            rows = rows[np.argsort(-row[rows], kind="stable")][:keep]
            found.append(pd.DataFrame({"query": query, "id": ids[rows], "score": row[rows]}))
    return pd.concat(found)


FOUND = "query long, id long, score double"


def _ranked(found: DataFrame, keep: int) -> DataFrame:
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (found.groupBy("query", "id").agg(F.max("score").alias("score"))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= keep))


def _places(vectors: DataFrame, orderings: int, folder: str) -> DataFrame:
    """id, ordering and place: the rank, from 0, of every vector on every curve.

    Ranks come from the range partitions: a rank within each, plus the sizes of
    those before it.
    """
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = _matrix(batch["vector"])
            for ordering in range(orderings if len(batch) else 0):
                yield pd.DataFrame({"id": batch["id"], "ordering": ordering, "curve": curve_places(matrix, ordering)})

    spark, along = vectors.sparkSession, ["ordering", "curve", "id"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = written(vectors.select("id", "vector").mapInPandas(walk, "id long, ordering int, curve long")
                     .repartitionByRange(parts, *along).withColumn("part", F.spark_partition_id()), folder, "curves")
    before = Window.partitionBy("ordering").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("ordering", "part").agg(F.count(F.lit(1)).alias("n"))
              .select("ordering", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    rank = F.row_number().over(Window.partitionBy("ordering", "part").orderBy("curve", "id")) - 1
    return written(ranged.withColumn("rank", rank).join(starts, ["ordering", "part"])
                   .select("id", "ordering", (F.col("rank") + F.col("start")).alias("place")), folder, "places")


def measured_window(vectors: DataFrame, queries: DataFrame, places: DataFrame, keep: int, recall: float = RECALL,
                    measured: int = MEASURED_QUERIES) -> int:
    """Places to either side that catch a share ``recall`` of the true neighbours of ``measured`` queries."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(measured).toPandas()
    if sample.empty:
        return 0

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _best(sample, batch, keep)

    pairs = _ranked(vectors.mapInPandas(scan, FOUND), keep).select("query", "id")
    ends = places.select(F.col("id").alias("query"), "ordering", F.col("place").alias("at"))
    apart = (pairs.join(places, "id").join(ends, ["query", "ordering"]).groupBy("query", "id")
             .agg(F.min(F.abs(F.col("place") - F.col("at"))).alias("apart")))
    return int(apart.agg(F.percentile("apart", F.lit(recall)).alias("w")).first()["w"]) + 1


def nearest_neighbours(embeddings: DataFrame, is_query, keep: int = 20, orderings: int = ORDERINGS,
                       recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the ``keep`` nearest found for each query row.

    ``embeddings`` has vec_id and embedding; ``is_query`` is a condition on its
    rows. A row is never its own neighbour. Vectors that are null, zero, of
    another length than most, or hold a null or non-finite component take no
    part, nor do rows without an id. Equal vectors are indexed once and stand for
    their ``keep`` + 1 smallest ids, which is all that a result can hold of them.
    """
    spark, folder, more = embeddings.sparkSession, new_run_dir(embeddings.sparkSession, "nearest"), keep + 1
    vector = F.col("embedding").cast("array<double>")
    sound = (F.exists("vector", lambda x: x != 0) & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    rows = embeddings.select(F.col("vec_id").alias("own"), vector.alias("vector"), is_query.alias("asked")).where(
        F.col("own").isNotNull() & F.coalesce(sound, F.lit(False)))
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("vector") == (common["width"] if common else 0))
    vectors = written(rows.groupBy("vector").agg(F.min("own").alias("id"), F.max("asked").alias("asked")), folder, "vectors")
    queries = vectors.where("asked").select("id", "vector")
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("own"))
    members = (rows.distinct().withColumn("copy", copy).where(F.col("copy") <= more)
               .join(vectors.select("vector", "id"), "vector").select("id", "own"))
    places = _places(vectors, orderings, folder)
    window = measured_window(vectors.select("id", "vector"), queries, places, more, recall)

    chunk = CHUNK // BLOCK * block
    span = lambda column, size: F.explode(F.sequence(
        F.floor((F.greatest(column[0] - window, F.lit(0))) / size), F.floor((column[1] + window) / size)))
    start = F.floor(F.col("place") / block) * block
    asked = queries.join(places, "id").select("id", "vector", "ordering", F.floor(F.col("place") / chunk).alias("chunk"),
                                              span((F.col("place"), F.col("place")), block).alias("block"))
    held = vectors.select("id", "vector").join(places, "id").select(
        "id", "vector", "ordering", F.floor(F.col("place") / block).alias("block"),
        span((start, start + block - 1), chunk).alias("chunk"))

    key = ["ordering", "block", "chunk"]
    asked = asked.select(*[F.col(c).alias(c) for c in asked.columns])  # own column identities, since both sides share tables
    found = asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInPandas(
        lambda asking, near: _best(asking, near, more), FOUND)
    best = written(_ranked(found, more).select("query", "id", "score"), folder, "best")
    owned = best.join(members, "id").select("query", "score", "own")
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "own")
    lists = (owned.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= more).groupBy("query")
             .agg(F.array_sort(F.collect_list(F.struct("place", "own", "score"))).alias("near")))
    asking = (rows.where("asked").select("own", "vector").distinct().join(queries, "vector")
              .select(F.col("own").alias("query_id"), F.col("id").alias("query")))
    others = F.slice(F.filter("near", lambda n: n["own"] != F.col("query_id")), 1, keep)
    return asking.join(lists, "query").select("query_id", F.posexplode(others)).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.own").alias("vec_id"), F.col("col.score").alias("score"))
