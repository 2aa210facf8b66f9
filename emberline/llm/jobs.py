"""One job per operator, ``(spark, folder) -> DataFrame``, over the tables under ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm import (archive, collocations, language_model, main_text, mixing, near_duplicates, nearest, packing, quality,
                           set_join, toxicity, url_filter)
from emberline.llm.text import word_count
from emberline.session import new_run_dir, written
from emberline.sources.tables import table_path

URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _part(parts: int):
    """Part of the documents by the CRC-32 of the id's text, to hold some out of training."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def ranks_path() -> str:
    """Rank file of the byte-level vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the url of every page by host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page with its payload stored once, and report what the archive holds."""
    target = new_run_dir(spark, "web-archive")
    archive.write_archive(_table(spark, folder, "pages"), target)
    return archive.describe_records(spark, target)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a quarter of them is held out of learning."""
    documents, held_out = _table(spark, folder, "documents"), _part(4) == 2
    lexicon = toxicity.learn_lexicon(documents, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the learned rules keep it."""
    counted = quality.with_statistics(_table(spark, folder, "documents")).select("doc_id", *quality.STATISTICS)
    statistics = written(counted, new_run_dir(spark, "quality"), "statistics")
    rules = quality.rules_from_labels(statistics, _table(spark, folder, "labels"))
    return statistics.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                             quality.base_failed().alias("base_failed"), quality.kept(rules).alias("kept"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.main_text(_table(spark, folder, "pages"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), ranks_path())


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with set source weights takes."""
    sized = _table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(sized).select("doc_id", "size", "source_size", "target",
                                            (F.col("size") * F.col("copies")).alias("taken"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by SimHash fingerprints at most two bits apart."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a model trained on four fifths of them."""
    held_out = _part(5) == 1
    documents = _table(spark, folder, "documents")
    scores = language_model.language_model_scores(documents, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language over all documents."""
    return collocations.collocations(_table(spark, folder, "documents"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 85 % of their four-word shingles."""
    return set_join.similar_documents(_table(spark, folder, "documents"))
