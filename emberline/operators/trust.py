"""Scoring truck reports for trust, learnt from the valid flag of earlier reports.

Features are report faults computed with Spark expressions (missing or zero
position, position outside the globe, supplies missing, both empty or how far
above capacity, missing or untidy name, name without a unit number, missing
time, distance from the middle of the incident's readings).
A logistic regression (Spark MLlib, fitted on the executors) is trained on the
reports whose flag is known, with a fixed hash split of report keys held out to
measure it; every report then gets a probability of being untrustworthy.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.geo import haversine_m, is_real
from emberline.functions.text import vehicle_key
from emberline.schemas import FUEL_CAPACITY_L, WATER_CAPACITY_L

FEATURES = ["missing_position", "zero_position", "off_globe", "water_missing", "fuel_missing", "water_over",
            "fuel_over", "both_empty", "name_missing", "name_untidy", "name_unnumbered", "time_missing",
            "far_from_readings"]


def report_features(trucks: DataFrame, fires: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    placed = is_real("latitude") & is_real("longitude")
    centre = (fires.where(F.col("event_id").isNotNull() & is_real("fire_latitude") & is_real("fire_longitude"))
              .groupBy("event_id").agg(F.median("fire_latitude").alias("_clat"), F.median("fire_longitude").alias("_clon")))
    over = lambda litres, capacity: F.log(F.greatest(F.coalesce(F.col(litres) / capacity, F.lit(1.0)), F.lit(1.0)))
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return trucks.join(centre, "event_id", "left").select(
        "fire_truck_id", "event_id", "valid",
        flag(~placed).alias("missing_position"),
        flag((lat == 0) & (lon == 0)).alias("zero_position"),
        flag(placed & ((F.abs(lat) > 90) | (F.abs(lon) > 180))).alias("off_globe"),
        flag(F.col("litres_of_water").isNull()).alias("water_missing"),
        flag(F.col("litres_of_fuel").isNull()).alias("fuel_missing"),
        over("litres_of_water", WATER_CAPACITY_L).alias("water_over"),
        over("litres_of_fuel", FUEL_CAPACITY_L).alias("fuel_over"),
        flag((F.col("litres_of_water") == 0) & (F.col("litres_of_fuel") == 0)).alias("both_empty"),
        flag(F.col("fire_truck_name").isNull()).alias("name_missing"),
        flag(F.col("fire_truck_name") != vehicle_key("fire_truck_name")).alias("name_untidy"),
        flag(~F.col("fire_truck_name").rlike("[0-9]")).alias("name_unnumbered"),
        flag(F.col("event_time").isNull()).alias("time_missing"),
        F.coalesce(F.log1p(haversine_m("latitude", "longitude", "_clat", "_clon") / 10_000.0), F.lit(0.0))
        .alias("far_from_readings"))


def _split(df: DataFrame, test_percent: int) -> DataFrame:
    return df.withColumn("split", F.when(F.col("valid").isNull(), F.lit("unlabeled"))
                         .when(F.pmod(F.xxhash64("fire_truck_id"), F.lit(100)) < test_percent, F.lit("test"))
                         .otherwise(F.lit("train")))


def score_reports(trucks: DataFrame, fires: DataFrame, test_percent: int = 20, threshold: float = 0.5) -> DataFrame:
    """Every report with its split, probability of being untrustworthy and flag."""
    data = _split(report_features(trucks, fires), test_percent)
    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(data).withColumn(
        "label", F.when(F.col("valid"), 0.0).when(~F.col("valid"), 1.0))
    train = data.where(F.col("split") == "train")
    share = train.agg(F.avg("label").alias("p")).first()["p"] or 0.5
    weighted = train.withColumn("w", F.when(F.col("label") == 1.0, 0.5 / max(share, 1e-6))
                                .otherwise(0.5 / max(1 - share, 1e-6)))
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", regParam=0.01,
                               maxIter=50).fit(weighted)
    scored = model.transform(data).withColumn("p_untrustworthy", vector_to_array("probability")[1])
    return scored.select("fire_truck_id", "event_id", "valid", "split", "p_untrustworthy",
                         (F.col("p_untrustworthy") >= threshold).alias("flagged"))


def held_out_auc(scored: DataFrame) -> float:
    test = scored.where(F.col("split") == "test").select(
        F.when(F.col("valid"), 0.0).otherwise(1.0).alias("label"), F.col("p_untrustworthy").alias("raw"))
    return BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label").evaluate(test)
