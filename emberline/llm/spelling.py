"""Spelling variants: words one letter apart, each led to its most common near form.

One changed letter leaves one of two disjoint letter pairs of a word intact, with
all that stands on its far side: the word up to the first pair, or from the second
pair on. These pivots are chosen among the word's rarest pairs, by dynamic
programming over what they are expected to match. Other words are listed under
their own rarest pairs, each with the text up to it or from it on, which fixes its
position. Words that meet so are compared in full.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.skew import hot_key_salts, salted_equi_join
from emberline.session import new_run_dir, written

RUN = re.compile("[A-Za-zÀ-ÿ]+")
SHORTEST, RAREST = 5, 3
PREFIX = 4  # rarest letter pairs that a word is listed under; three always hold two disjoint ones
COUNTED_AT_ONCE = 500_000
PAIRS_PER_TASK = 20_000_000


def letter_runs(text: str | None) -> list[str]:
    """Runs of Latin letters in a text, A-Z as a-z."""
    return RUN.findall((text or "").encode().lower().decode())


def count_words(documents: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """word and n, its occurrences in all texts, for words of enough letters and occurrences."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            kept = {word: n for word, n in counts.items() if len(word) >= shortest}
            return pd.DataFrame({"word": pd.Series(list(kept), dtype=object), "n": pd.Series(list(kept.values()), dtype="int64")})

        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(letter_runs(text))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows()
                    counts.clear()
        yield rows()

    return (documents.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= rarest))


class Pivots:
    """Chooses pivots and listed pairs by how many words hold each letter pair, and each letter."""

    def __init__(self, pairs: dict[str, int], letters: dict[str, int]):
        self.rank = {pair: at for at, pair in enumerate(sorted(pairs, key=lambda p: (pairs[p], p)))}
        self.log_pairs = {pair: math.log(n) for pair, n in pairs.items()}
        self.log_letters = {letter: math.log(n) for letter, n in letters.items()}

    def listed(self, word: str) -> tuple[list[int], int]:
        """Places of the word's rarest pairs in order, with all ties of the last, and the rank of that."""
        ranks = [self.rank[word[at:at + 2]] for at in range(len(word) - 1)]
        last = sorted(ranks)[min(PREFIX, len(ranks)) - 1]
        return [at for at, rank in enumerate(ranks) if rank <= last], last

    def choose(self, word: str, places: list[int]) -> tuple[int, int]:
        """Two disjoint places with the fewest words expected to agree up to the first or from the second on.

        A start is as common as its letter pairs chained; so is an end.
        """
        pair = [self.log_pairs[word[at:at + 2]] for at in range(len(word) - 1)]
        letter = [self.log_letters[c] for c in word]
        starts = np.exp(np.cumsum(pair) - np.concatenate([[0], np.cumsum(letter[1:-1])]))
        ends = np.exp(np.cumsum(pair[::-1]) - np.concatenate([[0], np.cumsum(letter[-2:0:-1])]))[::-1]
        best, first, open_places = (math.inf, 0, 0), (math.inf, 0), iter(places)
        waiting = next(open_places)
        for place in places:
            while waiting <= place - 2:
                first, waiting = min(first, (starts[waiting], waiting)), next(open_places)
            best = min(best, (first[0] + ends[place], first[1], place))
        return best[1:]


def letter_marks(word: str) -> int:
    """64 bits that differ in at most two between words one letter apart: whether a letter occurs once, and twice."""
    marks = 0
    for letter, n in Counter(ord(c) % 32 for c in word).items():
        marks |= (1 if n == 1 else 3 if n == 2 else 2 if n == 3 else 0) << 2 * letter
    return marks - (1 << 64) if marks >> 63 else marks


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """word, near and n of near, for all ordered pairs of ``words`` (word, n) one letter apart."""
    held = words.select(F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("word") - 1),
                                                     lambda at: F.substring("word", at, F.lit(2)))).alias("pairs"), "word")
    pairs = dict(held.select(F.explode("pairs").alias("pair")).groupBy("pair").count().collect())
    letters = dict(words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count().collect())
    shared = words.sparkSession.sparkContext.broadcast((pairs, letters))

    def keys(pivots: bool):
        def list_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            chooser = Pivots(*shared.value)
            for batch in batches:
                rows = []
                for word, n in zip(batch["word"], batch["n"]):
                    places, last = chooser.listed(word)
                    marks, size = letter_marks(word), len(word)
                    if pivots:
                        first, second = chooser.choose(word, places)
                        rows += [(f"{size + more}{part}", word, n, marks, last) for more in (-1, 0, 1)
                                 for part in (f"<{word[:first + 2]}", f">{word[second:]}")]
                    else:
                        rows += [(f"{size}{part}", word, n, marks, last) for at in places for part in (f"<{word[:at + 2]}", f">{word[at:]}")]
                yield pd.DataFrame(rows, columns=["key", "word", "n", "marks", "last"])
        return words.mapInPandas(list_keys, "key string, word string, n long, marks long, last int")

    pivots = written(keys(True), folder, "pivots")
    listed = written(keys(False).select("key", *[F.col(c).alias(f"{c}2") for c in ("word", "n", "marks", "last")]), folder, "listed")
    met = salted_equi_join(pivots, listed, "key", hot_key_salts(pivots, listed, "key", PAIRS_PER_TASK), "word")
    near = met.where((F.col("last") <= F.col("last2")) & (F.bit_count(F.col("marks").bitwiseXOR(F.col("marks2"))) <= 2)
                     & (F.levenshtein("word", "word2", 1) == 1))
    both = F.explode(F.array(F.struct("word", F.col("word2").alias("near"), F.col("n2").alias("near_n")),
                             F.struct(F.col("word2").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return near.select(both.alias("pair")).select("pair.*").distinct()


def with_roots(forms: DataFrame, folder: str) -> DataFrame:
    """Adds ``root``, the end of the chain from word to form. Each round doubles the steps that are followed.

    A form is at least twice as common as its word, so chains end, and soon.
    """
    current, number = written(forms.select("word", F.coalesce("form", "word").alias("root")), folder, "roots-0"), 0
    while True:
        number += 1
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = written(current.join(onward, "root").select("word", F.col("further").alias("root"), (F.col("further") != F.col("root")).alias("moved")),
                          folder, f"roots-{number}")
        if further.where("moved").limit(1).count() == 0:
            return forms.join(further.select("word", "root"), "word")
        current = further.select("word", "root")


def spelling_variants(documents: DataFrame, shortest: int = SHORTEST, rarest: int = RAREST) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word with at least ``shortest`` letters and ``rarest`` occurrences.

    ``form`` is the most common word one letter away, the first in code-point order
    among equals, if at least twice as common as the word itself, else null; ``root``
    is where following forms ends. Null and empty texts have no words, repeated rows
    count again, and without words the result is empty.
    """
    folder = new_run_dir(documents.sparkSession, "spelling")
    words = written(count_words(documents, shortest, rarest), folder, "words")
    near = near_words(words, folder).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    leads = -F.col("best.less") >= 2 * F.col("n")
    forms = written(words.join(near, "word", "left").select(
        "word", F.when(leads, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, -F.col("best.less")).alias("form_n")), folder, "forms")
    return with_roots(forms, folder).select("word", "form", "root", "n", "n_near", "form_n")
