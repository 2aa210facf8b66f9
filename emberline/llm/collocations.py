"""Phrases whose words occur together far more often than their parts would by chance.

Only phrases made of frequent pairs can be frequent. So words and pairs are counted
by hash first, then longer phrases of frequent pairs, and a bit filter keeps what is
frequent. Each shard sorts the phrases that pass it into a minimal acyclic count
transducer, which is cut into prefix ranges. The transducers of one range are
united and their counts summed. To score a phrase, its range asks for the counts of
its parts: the parts needed form a transducer too, which the ranges that hold them
compose with their own.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.llm.automaton import CountAutomaton, Key, union
from emberline.llm.hashes import WordHashes, bit_filter, passes
from emberline.session import new_run_dir, written

LONGEST = 5
MIN_COUNT = 100
KEPT = 2000
BREAK = b"\xff"  # stands between pieces; no UTF-8 text holds this byte
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0A\x0B\x0C\x0D", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)
READ_AT_ONCE = 4 << 20  # bytes of text whose words are held at a time
SHARD_PHRASES = 500_000
MARKS = 32  # keys of a shard that are offered as range bounds
_NEXT = np.uint64(0x9E3779B97F4A7C15)


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bytes, list[bytes]]]:
    """Language and words of a few megabytes of text at a time, with a break between pieces and texts."""
    for batch in batches:
        for lang, texts in batch["text"].groupby(batch["lang"].fillna("und")):
            held, size = [], 0
            for text in texts:
                if text:
                    held.append(text.encode().translate(FOLD))
                    size += len(held[-1])
                if size > READ_AT_ONCE:
                    yield lang.encode(), BREAK.join(held).replace(BREAK, b" \xff ").split()
                    held, size = [], 0
            if held:
                yield lang.encode(), BREAK.join(held).replace(BREAK, b" \xff ").split()


def _hashed(known: WordHashes, lang: bytes, words: list[bytes], longest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length from one, the hash of the phrase that begins at each word, and whether it lies within a piece."""
    one = known.of(words)
    real = one != 0
    one ^= np.uint64(known[BREAK + lang])
    found = [(one, real)]
    for length in range(1, longest):
        hashes, within = found[-1]
        found.append((hashes[:-1] * _NEXT + one[length:], within[:-1] & real[length:]))
    return found


def frequent_hashes(documents: DataFrame, lengths: range, min_count: int, pairs: np.ndarray | None = None) -> DataFrame:
    """``hash`` of the phrases of these lengths that occur ``min_count`` times or more, looking only at phrases
    whose word pairs all pass the filter ``pairs``."""
    shared = documents.sparkSession.sparkContext.broadcast(pairs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes(BREAK)
        for lang, words in _read(batches):
            found = _hashed(known, lang, words, lengths[-1])
            if shared.value is not None:
                common = passes(shared.value, found[1][0])
                for length in lengths:
                    for at in range(length - 1):
                        found[length - 1][1][:] &= common[at:len(common) - length + 2 + at]
            keys, times = np.unique(np.concatenate([found[n - 1][0][found[n - 1][1]] for n in lengths]), return_counts=True)
            yield pd.DataFrame({"hash": keys.view(np.int64), "n": times.astype(np.int64)})

    counted = documents.select("text", "lang").mapInPandas(count, "hash long, n long")
    return counted.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("hash")


def frequent_phrases(documents: DataFrame, longest: int, min_count: int, folder: str) -> np.ndarray:
    """Bit filter of all phrases that occur ``min_count`` times or more.

    Rare phrases that pass it as well are counted exactly later, so they cost work only.
    """
    short = written(frequent_hashes(documents, range(1, 3), min_count), folder, "frequent-pairs")
    if longest < 3:
        return bit_filter(short)
    long = written(frequent_hashes(documents, range(3, longest + 1), min_count, bit_filter(short)), folder, "frequent-phrases")
    return bit_filter(short.unionByName(long))


def count_shards(documents: DataFrame, bits: np.ndarray, longest: int) -> DataFrame:
    """One transducer per shard, from (language, words...) to a count, and some of its keys as marks.

    The language alone is a key as well: it counts all words of the language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def shard(counts: Counter[Key]) -> pd.DataFrame:
        items = sorted(counts.items())
        return pd.DataFrame({"automaton": [CountAutomaton.build(items).to_bytes()],
                             "marks": [[list(key) for key, _ in items[::len(items) // MARKS + 1]]]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, counts = WordHashes(BREAK), Counter()
        for lang, words in _read(batches):
            for length, (hashes, within) in enumerate(_hashed(known, lang, words, longest), 1):
                if length == 1:
                    counts[lang,] += int(within.sum())
                starts = (words[at:] for at in range(length))
                chosen = Counter(compress(zip(*starts), within & passes(shared.value, hashes)))
                for phrase, times in chosen.items():
                    counts[lang, *phrase] += times
            if len(counts) > SHARD_PHRASES:
                yield shard(counts)
                counts = Counter()
        if counts:
            yield shard(counts)

    return documents.select("text", "lang").mapInPandas(count, "automaton binary, marks array<array<binary>>")


def range_bounds(shards: DataFrame, ranges: int) -> list[Key]:
    """First keys of the prefix ranges after the first, spaced evenly over the marks of up to 1000 shards.

    They decide how evenly the work is spread, never the result.
    """
    marks = sorted({tuple(map(bytes, mark)) for row in shards.select("marks").limit(1000).collect() for mark in row["marks"]})
    return marks[len(marks) // ranges::len(marks) // ranges + 1]


def unite_ranges(shards: DataFrame, bounds: list[Key], min_count: int) -> DataFrame:
    """``range`` and the transducer of its keys with their counts over all shards, the rare ones left out."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["automaton"]:
                yield _by_range(CountAutomaton.from_bytes(data).items(), bounds)

    def unite(parts: pd.DataFrame) -> pd.DataFrame:
        summed = union(CountAutomaton.from_bytes(data) for data in parts["automaton"])
        kept = CountAutomaton.build((key, count) for key, count in summed if count >= min_count or len(key) == 1)
        return pd.DataFrame({"range": parts["range"].head(1), "automaton": [kept.to_bytes()]})

    kind = "range int, automaton binary"
    return shards.select("automaton").mapInPandas(cut, kind).groupBy("range").applyInPandas(unite, kind)


def _by_range(items: Iterator[tuple[Key, int]], bounds: list[Key]) -> pd.DataFrame:
    """Sorted items as one transducer for each range that they fall into."""
    parts: dict[int, list] = {}
    for key, count in items:
        parts.setdefault(bisect_right(bounds, key), []).append((key, count))
    return pd.DataFrame({"range": list(parts), "automaton": [CountAutomaton.build(part).to_bytes() for part in parts.values()]})


def _parts(phrase: Key) -> Iterator[tuple[Key, Key]]:
    """The two parts of a phrase for every cut, each with the language in front."""
    return ((phrase[:k], (phrase[0], *phrase[k:])) for k in range(2, len(phrase)))


def score_phrases(ranges: DataFrame, bounds: list[Key]) -> DataFrame:
    """lang, phrase, a, l, r, n and score of every phrase; ``longer`` is the greatest count of a phrase around it."""
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for asking, data in zip(batch["range"], batch["automaton"]):
                phrases = [key for key, _ in CountAutomaton.from_bytes(data).items() if len(key) > 2]
                needed = {part for key in phrases for cut in _parts(key) for part in cut} | {key[:1] for key in phrases}
                yield _by_range(((key, 0) for key in sorted(needed)), bounds).assign(asking=asking)

    def answer(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        own = [CountAutomaton.from_bytes(data) for data in held["automaton"]]
        found = [CountAutomaton.build((key, count) for key, _, count in CountAutomaton.from_bytes(data).compose(own[0])).to_bytes()
                 for data in asked["automaton"]]
        return pd.DataFrame({"range": asked["asking"], "automaton": found})

    def score(held: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        counts = {key: count for data in answers["automaton"] for key, count in CountAutomaton.from_bytes(data).items()}
        rows = []
        for data in held["automaton"]:
            for key, a in CountAutomaton.from_bytes(data).items():
                if len(key) < 3:
                    continue
                n, lang = counts[key[:1]], key[0].decode()
                value, _, l, r = min((1000 * a * n // (counts[left] * counts[right]), k, counts[left], counts[right])
                                     for k, (left, right) in enumerate(_parts(key)))
                rows.append((lang, b" ".join(key[1:]).decode(), a, l, r, n, value, None))
                if len(key) > 3:
                    rows += [(lang, b" ".join(part).decode(), None, None, None, None, None, a) for part in (key[1:-1], key[2:])]
        return pd.DataFrame(rows, columns=["lang", "phrase", "a", "l", "r", "n", "score", "longer"]).astype(
            {name: "Int64" for name in ("a", "l", "r", "n", "score", "longer")})

    asked = ranges.mapInPandas(ask, "range int, automaton binary, asking int")
    answers = ranges.groupBy("range").cogroup(asked.groupBy("range")).applyInPandas(answer, "range int, automaton binary")
    scored = ranges.groupBy("range").cogroup(answers.groupBy("range")).applyInPandas(
        score, "lang string, phrase string, a long, l long, r long, n long, score long, longer long")
    return scored.groupBy("lang", "phrase").agg(*[F.max(name).alias(name) for name in ("a", "l", "r", "n", "score", "longer")])


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, kept: int = KEPT) -> DataFrame:
    """The ``kept`` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n``
    all words of the language; the score is 1000 a n / (l r), rounded down. A phrase
    is left out where a longer one occurs as often. Texts without a language count
    as ``und``; null and empty texts have no words; repeated rows count each time.
    Without a frequent phrase, or without rows, the result is empty.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "collocations")
    bits = frequent_phrases(documents, longest, min_count, folder)
    shards = written(count_shards(documents, bits, longest), folder, "shards")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = range_bounds(shards, parts)
    ranges = written(unite_ranges(shards, bounds, min_count), folder, "ranges")
    phrases = score_phrases(ranges, bounds).where("longer is null or longer < a").drop("longer")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)  # no task ranks a whole language
    best = phrases.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= kept)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= kept).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
