"""Toxicity scores from a learned, weighted lexicon matched by Aho-Corasick.

Texts are folded first: letters that look alike become one, digits and signs
that stand in for letters become those letters, everything else is a gap. The
lexicon holds words and word beginnings that labelled toxic documents use far more
often than clean ones, each with its log ratio as weight, and exception phrases: a term
together with a neighbouring word that only clean documents use. One automaton
finds terms and exceptions in a single pass over the text, however long.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.session import new_run_dir, written

# Letters of other scripts, and digits or signs, by the Latin letter they pass for. The letter l is folded into i.
LOOKALIKES = {
    "a": "аαΑА4@", "b": "вβΒВ8", "c": "сϲС", "d": "ԁ", "e": "еεΕЕ3", "g": "ɡ9", "h": "һΗН", "i": "іιΙІlLӏ1",
    "j": "јЈ", "k": "кκΚК", "m": "мΜМ", "n": "ոΝ", "o": "оοΟОσ0", "p": "рρΡР", "q": "ԛ", "s": "ѕЅ5$", "t": "тτΤТ7",
    "u": "υս", "v": "ν", "w": "ԝω", "x": "хχΧХ", "y": "уγУ", "z": "Ζ2",
}
SHORTEST, LONGEST = 4, 8  # letters of a word beginning; shorter and longer words are also terms as a whole
MAX_LABELLED = 20_000
MIN_RATIO = math.log(8)
MIN_EVIDENCE = 20.0  # log-likelihood ratio (G) that chance rarely reaches among a million word beginnings
PREDICT_FROM = 0.3


class _Folding(dict):
    """Translation table for ``str.translate`` that works out each character once."""

    def __init__(self):
        super().__init__({ord(c): latin for latin, like in LOOKALIKES.items() for c in like})

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKC", chr(code)).casefold()
        folded = "".join(self.get(ord(c), c) if c.isalnum() else "" if unicodedata.combining(c) else " " for c in plain)
        if unicodedata.category(chr(code)) in ("Mn", "Cf"):
            folded = ""
        self[code] = folded
        return folded


FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The text in folded letters, words parted by spaces, with a space at both ends; a space for null."""
    return f" {(text or '').translate(FOLDING)} "


def _beginnings(word: str) -> Iterator[str]:
    return (word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))


def _terms(word: str) -> Iterator[str]:
    """What a word may be found by: its beginnings, and the whole word, closed by a space, if they don't say the same."""
    yield from _beginnings(word)
    if 1 < len(word) < SHORTEST or len(word) > LONGEST:
        yield f"{word} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings and of whole words (closed by a space), exception phrases, and the curve of the score."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = -3.0

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(f" {term}", (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        found.make_automaton()
        return found


def hits(folded: str, automaton) -> list[tuple[int, str, float]]:
    """(start, term, weight) for each word that begins with a term, outside exception phrases.

    Where several terms begin one word, the heaviest counts.
    """
    if not len(automaton):
        return []
    found, exempt = {}, []
    for end, (length, weight) in automaton.iter(folded):
        start = end - length + 1
        if weight is None:
            exempt.append((start, end))
        else:
            found[start] = max((weight, folded[start:end + 1]), found.get(start, (0.0, "")))
    return [(at, term, w) for at, (w, term) in found.items() if not any(a <= at < b for a, b in exempt)]


def density(folded: str, automaton) -> float:
    """Weight of the terms found, relative to the logarithm of the text's length in words.

    A term found again and again counts by the logarithm of how often.
    """
    times = Counter((term, weight) for _, term, weight in hits(folded, automaton))
    weight = sum(w * (1 + math.log(n)) for (_, w), n in times.items())
    return weight / math.log(10 + folded.count(" ")) if weight else 0.0


def _tally(labelled: DataFrame, strings) -> DataFrame:
    """key, toxic, clean: in how many labelled texts of each kind ``strings`` finds the key."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else clean).update(set(strings(fold(text))))
            keys = list(toxic.keys() | clean.keys())
            counts = {name: pd.Series([found[k] for k in keys], dtype="int64") for name, found in (("toxic", toxic), ("clean", clean))}
            yield pd.DataFrame({"key": pd.Series(keys, dtype=object), **counts})

    return labelled.mapInPandas(count, "key string, toxic long, clean long").groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _ratio(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))


def _evidence(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    """G statistic of a term's counts against equal use in toxic and clean documents."""
    expected = (toxic + clean) * n_toxic / (n_toxic + n_clean)
    parts = ((toxic, expected), (clean, toxic + clean - expected))
    return 2 * sum(seen * math.log(seen / due) for seen, due in parts if seen)


def _fit_curve(densities: list[tuple[float, int]]) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (density, label), by Newton steps with a little shrinkage."""
    slope, offset, shrink = 0.0, 0.0, 1e-2
    for _ in range(50):
        g0 = g1 = 0.0
        h00 = h11 = shrink
        h01 = 0.0
        for x, y in densities:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, slope * x + offset))))
            w = p * (1 - p)
            g0, g1 = g0 + y - p, g1 + (y - p) * x
            h00, h01, h11 = h00 + w, h01 + w * x, h11 + w * x * x
        g0, g1 = g0 - shrink * offset, g1 - shrink * slope
        det = h00 * h11 - h01 * h01
        step0, step1 = (h11 * g0 - h01 * g1) / det, (h00 * g1 - h01 * g0) / det
        scale = min(1.0, 5 / max(abs(step0), abs(step1), 1e-9))
        offset, slope = offset + scale * step0, slope + scale * step1
        if max(abs(step0), abs(step1)) < 1e-6:
            break
    return max(slope, 0.0), offset


def learn_lexicon(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Lexicon:
    """Learns terms, exceptions and curve from documents labelled in ``labels`` (doc_id, toxic).

    At most ``max_labelled`` labels are used, those with the least hash of their
    doc_id, so no more than their words reach the driver. Labels that are null or
    lack a document are ignored. Without both toxic and clean examples the lexicon
    is empty and every score is low.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    labelled = written(texts, new_run_dir(documents.sparkSession, "toxicity"), "labelled")
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon({})
    often = max(3, n_toxic // 200)
    rows = (_tally(labelled, lambda folded: (term for word in set(folded.split()) for term in _terms(word)))
            .where((F.col("toxic") >= often) & (F.col("toxic") * n_clean >= 8 * F.col("clean") * n_toxic)).collect())
    longer: dict[str, int] = {}
    for row in rows:
        longer[row["key"][:-1]] = max(row["toxic"], longer.get(row["key"][:-1], 0))
    exact = [r for r in rows if longer.get(r["key"], 0) < 0.95 * r["toxic"]]  # else a longer beginning says the same
    terms: dict[str, float] = {}
    for row in sorted(exact, key=lambda r: (len(r["key"]), r["key"])):
        weight = _ratio(row["toxic"], row["clean"], n_toxic, n_clean)
        shorter = max((terms.get(b, 0.0) for b in _beginnings(row["key"])), default=0.0)
        if weight > max(MIN_RATIO, shorter + 0.7) and _evidence(row["toxic"], row["clean"], n_toxic, n_clean) >= MIN_EVIDENCE:
            terms[row["key"]] = weight
    automaton = Lexicon(terms).automaton()

    def phrases(folded: str) -> Iterator[str]:
        for start, _, _ in hits(folded, automaton):
            before, after = folded[max(0, start - 60):start].split(), folded[start:start + 120].split()
            yield from (" ".join(pair) for pair in ((*before[-1:], after[0]), tuple(after[:2])) if len(pair) == 2)

    exempt = tuple(r["key"] for r in _tally(labelled, phrases).where(f"toxic = 0 and clean >= {often}")
                   .orderBy("key").collect())
    lexicon = Lexicon(terms, exempt)
    curve = [(r["density"], r["toxic"]) for r in labelled.select(_density(F.col("text"), lexicon).alias("density"), "toxic").collect()]
    return Lexicon(terms, exempt, *_fit_curve(curve))


def _density(text: Column, lexicon: Lexicon) -> Column:
    automaton = lexicon.automaton()

    @F.pandas_udf("double")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([density(fold(text), automaton) for text in texts], dtype="float64")

    return measure(text)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Score from 0 to 1 of a text. Null and empty texts have no hits and get the lowest score."""
    return 1 / (1 + F.exp(-(F.lit(lexicon.slope) * _density(text, lexicon) + F.lit(lexicon.offset))))


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, score and predicted (1 from a score of 0.3) of every document.

    Only the text is read; repeated rows are scored one by one, and an empty table
    gives an empty result.
    """
    return documents.select("doc_id", toxicity(F.col("text"), lexicon).alias("score")).withColumn(
        "predicted", (F.col("score") >= PREDICT_FROM).cast("int"))
