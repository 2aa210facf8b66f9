"""Log-likelihood of whole documents under a recurrent language model trained on the corpus.

Spark counts every token of the training documents. The most frequent words get
their own place in the model. All others share a class by their last bytes and
split its probability by their counts, so the model is a proper distribution over
any text. Each task trains a copy of the same start weights on its documents, and
the copies are averaged, weighted by tokens. Scoring adds what only the counts
know about rare words by a join, so the vocabulary may outgrow any one machine.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.llm.recurrent import Reader, lay_out, new_weights
from emberline.session import new_run_dir, written

MODEL_WORDS, RARE_CLASSES = 2048, 64
LOCAL_WORDS = 200_000  # frequent words whose counts every task holds
COUNTED_AT_ONCE = 500_000
START_DOCUMENTS = 3000  # documents that the common start weights are trained on
TRAINERS, MERGED = 1024, 32
STREAMS, RATE = 256, 0.01


def tokens(text: str | None) -> list[bytes]:
    """Words of a text with A-Z as a-z, parted by ASCII white space, then the empty end token."""
    return [*(text or "").encode().lower().split(), b""]


def rare_class(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % RARE_CLASSES


def count_tokens(documents: DataFrame) -> DataFrame:
    """word and n, how often each token occurs in all texts; the end token is the empty word."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(tokens(text))
                if len(counts) > COUNTED_AT_ONCE:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return documents.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lookup(dict):
    """Index of a word: its rank among the local words, or after them the class of a rare word."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + rare_class(word)


@dataclass
class Vocabulary:
    """Counts that every task holds; ``words`` by falling frequency."""

    words: list[bytes]
    counts: np.ndarray
    rare_tokens: np.ndarray
    rare_words: np.ndarray
    total: int
    distinct: int

    def __post_init__(self):
        shared = min(MODEL_WORDS, len(self.words)) if self.words else 0
        self.modelled = shared
        classes = [rare_class(w) for w in self.words[shared:]]
        self.token = np.concatenate([np.arange(shared), np.array(classes, int) + MODEL_WORDS, np.arange(RARE_CLASSES) + MODEL_WORDS]).astype(np.int32)
        self.log_count = np.concatenate([np.log10(self.counts + 0.5), np.zeros(RARE_CLASSES)])
        self.log_class = np.log10(self.rare_tokens + 0.5 * (self.rare_words + 1))

    def start_weights(self) -> dict[str, np.ndarray]:
        counts = np.zeros(MODEL_WORDS)
        counts[:self.modelled] = self.counts[:self.modelled]
        return new_weights(counts, self.rare_tokens)


def gather_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals and the most frequent words, at most ``LOCAL_WORDS``; the rest of the counts stay distributed.

    A coarse histogram of the counts tells from which count on the words fit, so
    no more than those reach the driver.
    """
    step = F.floor(8 * F.log2("n")).alias("step")
    least, fitting = None, 0
    for row in sorted(counts.groupBy(step).agg(F.min("n").alias("from"), F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        fitting += row["words"]
        if fitting > LOCAL_WORDS:
            break
        least = row["from"]
    frequent = counts.where(F.col("n") >= least).collect() if least else []
    by_count = sorted(frequent, key=lambda r: (-r["n"], bytes(r["word"])))
    words, top = [bytes(r["word"]) for r in by_count], by_count[:MODEL_WORDS]
    ending = F.crc32(F.when(F.octet_length("word") > 2, F.substring("word", -2, 2)).otherwise(F.col("word"))) % RARE_CLASSES
    tokens_of, words_of = np.zeros(RARE_CLASSES), np.zeros(RARE_CLASSES)
    for row in counts.groupBy(ending.alias("k")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        tokens_of[row["k"]], words_of[row["k"]] = row["n"], row["v"]
    total, distinct = int(tokens_of.sum()), int(words_of.sum())
    for row in top:
        tokens_of[rare_class(bytes(row["word"]))] -= row["n"]
        words_of[rare_class(bytes(row["word"]))] -= 1
    return Vocabulary(words, np.array([r["n"] for r in by_count], dtype=float), tokens_of, words_of, total, distinct)


def _indexed(lookup: Lookup, texts: pd.Series) -> Iterator[tuple[list[bytes], np.ndarray]]:
    for text in texts:
        words = tokens(text)
        yield words, np.fromiter(map(lookup.__getitem__, words), np.int64, len(words))


def _train(batches, vocabulary, weights) -> tuple[dict[str, np.ndarray], int]:
    lookup, reader, seen = Lookup(zip(vocabulary.words, range(len(vocabulary.words)))), Reader(weights, RATE), 0
    for batch in batches:
        documents = [vocabulary.token[index].astype(np.int32) for _, index in _indexed(lookup, batch["text"])]
        if documents:
            width = min(STREAMS, max(8, len(documents) // 16))  # few documents still give many steps to learn from
            reader.read(lay_out(documents, width), len(documents))
            seen += sum(map(len, documents))
    return reader.w, seen


def train(documents: DataFrame, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Weights learned from every document.

    A bounded set of documents, those with the least hash of their id, trains the
    start weights in one task, so that the later copies stay comparable. At most
    ``TRAINERS`` tasks then read all documents. Their weights are averaged in
    groups first, and only ``MERGED`` sets reach the driver.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    start = vocabulary.start_weights()
    names, shapes = list(start), {k: v.shape for k, v in start.items()}
    flat = lambda weights: np.concatenate([weights[k].ravel() for k in names]).tolist()

    def unflat(values) -> dict[str, np.ndarray]:
        ends = np.cumsum([np.prod(shapes[k], dtype=int) for k in names])
        return {k: part.reshape(shapes[k]).astype(np.float32) for k, part in zip(names, np.split(np.asarray(values), ends[:-1]))}

    def trainer(begin: dict[str, np.ndarray]):
        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            weights, seen = _train(batches, shared.value, begin)
            yield pd.DataFrame({"weights": [flat(weights)], "seen": [seen]})
        return learn

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"weights": [np.average(np.stack(group["weights"]), axis=0, weights=group["seen"]).tolist()],
                             "seen": [group["seen"].sum()]})

    kind = "weights array<float>, seen long"
    first = documents.orderBy(F.xxhash64("doc_id"), "doc_id").limit(START_DOCUMENTS).select("text").coalesce(1)
    begun = [r for r in first.mapInPandas(trainer(start), kind).collect() if r["seen"]]
    if not begun:
        return start
    copies = documents.select("text").coalesce(TRAINERS).mapInPandas(trainer(unflat(begun[0]["weights"])), kind).where("seen > 0")
    merged = copies.groupBy(F.spark_partition_id() % MERGED).applyInPandas(merge, kind).toPandas()
    return unflat(merge(merged)["weights"][0])


def score_documents(documents: DataFrame, vocabulary: Vocabulary, counts: DataFrame, weights: dict[str, np.ndarray],
                    folder: str) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every document.

    ``base_score`` is the smoothed unigram log10 probability and ``score`` that of
    the model. Rows keep a number of their own, so repeated ids are scored apart.
    """
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, weights = shared.value
        lookup, local = Lookup(zip(vocabulary.words, range(len(vocabulary.words)))), len(vocabulary.words)
        reader = Reader(weights)
        for batch in batches:
            rows, documents = [], []
            for words, index in _indexed(lookup, batch["text"]):
                token, away = vocabulary.token[index].astype(np.int32), np.flatnonzero(index >= local)
                by_count, rare = vocabulary.log_count[index], token >= MODEL_WORDS
                rows.append((len(words), len(words) - len(away), by_count.sum(),
                             by_count[rare].sum() - vocabulary.log_class[token[rare] - MODEL_WORDS].sum(), [words[i] for i in away]))
                documents.append(token)
            if rows:
                part = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "within", "away"])
                part["within"] += reader.read(lay_out(documents, 4 * STREAMS), len(documents)) / np.log(10)
                yield part.assign(row=batch["row"].to_numpy(), doc_id=batch["doc_id"].astype("Int64").to_numpy())

    kind = "row long, doc_id long, n_tokens long, n_known long, base double, within double, away array<binary>"
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    parts = written(numbered.mapInPandas(score, kind), folder, "parts")
    away = parts.select("row", F.explode("away").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    found = (away.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more")))
    more, known = F.coalesce("more", F.lit(0.0)), F.coalesce("more_known", F.lit(0))
    share = float(np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1)))
    return parts.drop("away").join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * share).alias("base_score"), (F.col("within") + more).alias("score"))


def language_model_scores(documents: DataFrame, trained_on) -> DataFrame:
    """Trains on the rows where ``trained_on`` holds and scores all of them; see ``score_documents``.

    Null and empty texts are the end token alone. Without training documents every
    token is unseen.
    """
    folder = new_run_dir(documents.sparkSession, "language-model")
    training = documents.where(trained_on).select("doc_id", "text")
    counts = written(count_tokens(training), folder, "counts")
    vocabulary = gather_vocabulary(counts)
    return score_documents(documents, vocabulary, counts, train(training, vocabulary), folder)
