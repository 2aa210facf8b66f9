"""From raw documents to packed training sequences, one written stage at a time.

Each stage reads what the one before kept. The filters drop whole documents, the
mix may repeat one, and the last stage returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import mixing, near_duplicates, packing, quality, toxicity
from emberline.llm.jobs import ranks_path
from emberline.llm.text import word_count
from emberline.session import new_run_dir, written
from emberline.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned lexicon does not call toxic."""
    lexicon = toxicity.learn_lexicon(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(toxicity.toxicity(F.col("text"), lexicon) < toxicity.PREDICT_FROM)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    labelled = docs.join(labels.where("quality is not null"), "doc_id", "left_semi")  # only these need counting to learn
    rules = quality.rules_from_labels(quality.with_statistics(labelled), labels)
    return quality.with_statistics(docs).where(quality.kept(rules)).drop(*quality.STATISTICS)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the least id.

    Rows get a written key of their own, as ids may be null or repeated.
    """
    keyed = written(docs.withColumn("_row", F.monotonically_increasing_id()), new_run_dir(spark, "keyed"), "documents")
    groups = near_duplicates.near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"))
    members = keyed.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row"))["_row"]
    first = members.groupBy("component_id").agg(least.alias("_row")).select("_row")
    return keyed.join(first, "_row", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out until each source has its share of words.

    Rows of a source that share an id, or have none, are taken equally often, so
    one row for each id and source tells the copies of all of them.
    """
    copies = mixing.mix_sources(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = copies.where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return docs.join(taken, same).select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their place in sequences of 1024 tokens."""
    return packing.pack_documents(docs, ranks_path())


STAGES = [("toxicity", drop_toxic), ("quality rules", drop_poor), ("near duplicates", drop_copies),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Result of the last stage; the others are written in the shared folder and read again."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if number < len(STAGES) - 1:
            docs = written(docs, folder, f"stage-{number}")
    return docs
