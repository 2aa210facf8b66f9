"""Stages of the corpus pipeline on documents with null and repeated ids."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, source string"


def _text(word: str) -> str:
    return " ".join(f"{word}{i}" for i in range(60))


def test_one_row_of_each_group_is_kept_whatever_its_id(spark):
    rows = [(None, _text("a"), "s"), (None, _text("b"), "s"), (5, _text("b"), "s"), (7, _text("c"), "s"), (7, _text("c"), "s"),
            (7, _text("d"), "s"), (None, _text("e"), None), (None, _text("e"), None)]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, DOCUMENTS), "")
    assert kept.columns == ["doc_id", "text", "source"]
    assert Counter((r.doc_id, r.text[0]) for r in kept.collect()) == Counter([(None, "a"), (5, "b"), (7, "c"), (7, "d"), (None, "e")])


def test_mix_repeats_each_row_as_often_as_planned(spark):
    rows = [(None, _text("a"), "s"), (None, _text("b"), "s"), (7, _text("c"), "s"), (7, _text("d"), "s"), (7, _text("e"), None)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    planned = corpus_pipeline.mixing.mix_sources(docs.select("doc_id", "source", F.lit(60).alias("size")))
    mixed = corpus_pipeline.mix(spark, docs, "")
    count = lambda frame, n: Counter({(r.doc_id, r.source): r.n for r in frame.groupBy("doc_id", "source").agg(n.alias("n")).collect() if r.n})
    assert count(mixed, F.count(F.lit(1))) == count(planned, F.sum("copies")) and mixed.where("doc_id is null").count()
