"""Keep-or-drop rules for documents, learned as a decision list from labelled statistics.

The statistics are native Spark columns. A bounded sample of labelled rows is
read to learn the list by sequential covering: a rule, a conjunction of
thresholds, is grown on two thirds of the rows to cover bad documents and few
good ones, pruned on the last third, and what it covers is set aside before the
next rule. The list is applied as one ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.text import GAP, words

SYMBOLS = "#*$%&|<>"
MAX_LABELLED = 20_000
MAX_RULES, MAX_CONDITIONS, CUTS = 12, 4, 24
MIN_WORDS, MAX_REPEATED_SHARE = 50, 0.5


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(word_list: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more in the text.

    Each window becomes one long: its hash above, its position in the low bits,
    as many as the text needs. Sorted, equal windows are neighbours, and they are
    compared word for word. The marked windows are then put back in order, and
    each adds the words that the next one does not cover. That is one sort of
    longs per text, whatever its length.
    """
    def windows(w: Column, bits: Column) -> Column:
        packed = lambda i: F.call_function("shiftleft", F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), bits).bitwiseOR(i.cast("long"))
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), packed))

    def marked(w: Column, bits: Column, sorted_windows: Column) -> Column:
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        at = lambda x: x.bitwiseAND(low).cast("int")

        def same(x: Column, y: Column) -> Column:
            close = F.call_function("shiftright", x, bits) == F.call_function("shiftright", y, bits)
            return F.coalesce(close & reduce(Column.__and__, [F.get(w, at(x) + k) == F.get(w, at(y) + k) for k in range(3)]), F.lit(False))

        twice = F.filter(sorted_windows, lambda x, j: same(x, F.get(sorted_windows, j + 1)) | same(x, F.get(sorted_windows, j - 1)))
        return F.sort_array(F.transform(twice, at))

    def covered(places: Column) -> Column:
        fresh = F.transform(places, lambda x, j: F.least(F.lit(3), F.get(places, j + 1) - x))
        return F.aggregate(fresh, F.lit(0).cast("long"), lambda total, x: total + x)

    counted = _let(word_list, lambda w: _let(F.length(F.bin(F.size(w).cast("long"))), lambda bits: _let(
        windows(w, bits), lambda s: _let(marked(w, bits, s), covered))))
    return F.when(F.size(word_list) >= 4, counted).otherwise(F.lit(0).cast("long"))


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")


def with_statistics(documents: DataFrame) -> DataFrame:
    """Adds the counts of every text, in place of columns of the same name; all zero for a null or blank one.

    n_words, word_chars (characters in words), n_symbols (any of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (see ``repeated_words``) and n_upper (capital letters).
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    repeats = _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    counts = (F.size("_words"), without(GAP), without(f"[^{SYMBOLS}]+"), repeats, repeated_words(F.col("_words")),
              without(r"\P{Lu}+"))
    split = documents.drop(*STATISTICS).withColumn("_words", words(F.col("text")))
    return split.withColumns({name: count.cast("long") for name, count in zip(STATISTICS, counts)}).drop("_words")


def base_failed() -> Column:
    """Too short, or more than half of its words repeated."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))


def features() -> dict[str, Column]:
    """What rules may test, computed from the columns that ``with_statistics`` adds."""
    return {"words": F.col("n_words").cast("double"), "word_length": _share("word_chars", "n_words"),
            "symbols": _share("n_symbols", "n_words"), "dup_lines": _share("n_dup_lines", "n_words"),
            "repeats": _share("n_repeat_words", "n_words"), "capitals": _share("n_upper", "word_chars")}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool  # true: value > cut; false: value <= cut
    cut: float

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.cut if self.above else value <= self.cut


Rule = tuple[Condition, ...]


def _bits(flags) -> int:
    """Row set as one integer, so that rule coverage is a bitwise and."""
    return int("0" + "".join("1" if flag else "0" for flag in flags), 2)


def _covered(rule: Rule, sets: dict[Condition, int], among: int) -> int:
    return reduce(int.__and__, (sets[c] for c in rule), among)


def _grow(sets: dict[Condition, int], bad: int, rows: int) -> Rule:
    """Adds the condition with the largest information gain until no good row is covered."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and rows & ~bad:
        before = math.log2((rows & bad).bit_count() / rows.bit_count())
        gains = {}
        for condition, members in sets.items():
            kept = rows & members
            if hits := (kept & bad).bit_count():
                gains[condition] = hits * (math.log2(hits / kept.bit_count()) - before)
        best = max(gains, key=gains.get, default=None)
        if best is None or gains[best] <= 0:
            break
        rule, rows = (*rule, best), rows & sets[best]
    return rule


def _worth(rule: Rule, sets: dict[Condition, int], bad: int, rows: int) -> float:
    """Share of bad rows among those covered, pulled to one half where few are."""
    covered = _covered(rule, sets, rows)
    return ((covered & bad).bit_count() + 1) / (covered.bit_count() + 2)


def learn_rules(examples: list[tuple[dict[str, float], bool]], min_precision: float = 0.9) -> list[Rule]:
    """Ordered rules that cover bad examples, given as (features, is bad).

    Every third example is held back to prune with. A rule counts only if at
    least ``min_precision`` of what it covers there is bad; learning stops at the
    first that falls short. Too few examples of either kind give no rules.
    """
    bad = _bits(is_bad for _, is_bad in examples)
    every = (1 << len(examples)) - 1
    held = _bits(i % 3 == 2 for i in range(len(examples)))
    sets: dict[Condition, int] = {}
    for name in features() if examples else ():
        values = [row[name] for row, _ in examples]
        of_bad = [v for v, (_, is_bad) in zip(values, examples) if is_bad]
        ranked = [sorted(set(part)) for part in (values, of_bad)]
        cuts = {part[i * (len(part) - 1) // CUTS] for part in ranked if part for i in range(CUTS + 1)}
        for cut in cuts:
            above = _bits(v > cut for v in values)
            sets[Condition(name, True, cut)], sets[Condition(name, False, cut)] = above, every & ~above
    rules, left = [], every
    while len(rules) < MAX_RULES and left & ~held & bad and left & held & bad:
        rule = _grow(sets, bad, left & ~held)
        while len(rule) > 1 and _worth(rule[:-1], sets, bad, left & held) >= _worth(rule, sets, bad, left & held):
            rule = rule[:-1]
        if not rule or _worth(rule, sets, bad, left & held) < min_precision:
            break
        rules.append(rule)
        left &= ~_covered(rule, sets, every)
    return rules


def kept(rules: list[Rule]) -> Column:
    """The decision list: false for the first rule that fits, true if none does."""
    verdict = F.when(base_failed(), False)
    for rule in rules:
        verdict = verdict.when(reduce(Column.__and__, (c.column() for c in rule)), False)
    return verdict.otherwise(True)


def rules_from_labels(statistics: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learns from statistics whose doc_id has a ``quality`` of 0 (bad) or 1 in ``labels``.

    At most ``max_labelled`` labelled rows are read, those with the least hash of
    their doc_id. Rows that already fail the fixed limits teach nothing.
    """
    labelled = statistics.where(~base_failed()).join(
        labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id")
    rows = (labelled.select("doc_id", "quality", *[c.alias(name) for name, c in features().items()])
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled).collect())
    return learn_rules([(row.asDict(), row["quality"] == 0) for row in rows])
