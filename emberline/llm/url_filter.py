"""Host and path rules for urls, looked up in a cascade of Bloom filters.

A rule is a host and a path prefix with a verdict. It covers the host, all its
subdomains and every path that starts with the prefix; the longest rule wins.
The rules that could cover a url are cut from the url itself, so judging it only
needs to know which of those keys are listed. A Bloom filter answers that with
some false positives. Since the corpus holds every key that will ever be asked,
its false positives can be found and encoded in a second filter, the listed keys
that this one catches by mistake in a third, and so on until no mistake is left.
The answer is then exact for the whole corpus, without a join.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.text import fold_ascii_case
from emberline.session import new_run_dir, written

FALSE_POSITIVE_RATE = 0.01
MAX_LISTED = 4_000_000  # keys in one filter, about 5 MB of bits; longer lists are joined


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a url; both empty for null or a url without ``://``."""
    parts = r"://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return fold_ascii_case(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


@dataclass(frozen=True)
class Bloom:
    """Bits of one filter, as 64-bit words, with the seed and number of its hashes."""

    words: list[int]
    hashes: int
    seed: int

    @staticmethod
    def positions(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
        digest = F.xxhash64(F.lit(seed), key)
        low, high = digest.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(digest, 32)
        return [F.pmod(low + high * i, F.lit(bits)) for i in range(1, hashes + 1)]

    @classmethod
    def build(cls, keys: DataFrame, count: int, seed: int, rate: float) -> Bloom:
        """Filter of ``count`` distinct keys; only its bits come to the driver."""
        hashes = max(1, round(-math.log2(rate)))
        bits = 64 * max(1, math.ceil(count * hashes / math.log(2) / 64))
        at = keys.select(F.explode(F.array(*cls.positions(F.col("key"), bits, hashes, seed))).alias("at"))
        filled = at.groupBy(F.expr("at div 64").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("value"))
        words = [0] * (bits // 64)
        for row in filled.collect():
            words[row["word"]] = row["value"]
        return cls(words, hashes, seed)

    def contains(self, key: Column) -> Column:
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        found = F.lit(True)
        for at in self.positions(key, 64 * len(self.words), self.hashes, self.seed):
            word = F.element_at(words, (F.floor(at / 64) + 1).cast("int"))
            found = found & (F.getbit(word, (at % 64).cast("int")) == 1)
        return found


def cascade(listed: DataFrame, universe: DataFrame, folder: str, rate: float = FALSE_POSITIVE_RATE) -> list[Bloom]:
    """Filters that together tell exactly which keys of ``universe`` are in ``listed``.

    Both have one column ``key``. The universe is scanned once, by the first
    filter; the later levels only see what the level before got wrong.
    """
    encoded = written(listed.select("key").where("key is not null").distinct(), folder, "listed")
    levels = [Bloom.build(encoded, encoded.count(), 0, rate)]
    mistaken = written(universe.select("key").where(levels[0].contains(F.col("key"))).distinct()
                       .join(encoded, "key", "left_anti"), folder, "mistaken-1")
    while count := mistaken.count():
        level = len(levels)
        levels.append(Bloom.build(mistaken, count, level, rate))
        encoded, mistaken = mistaken, written(encoded.where(levels[-1].contains(F.col("key"))), folder,
                                              f"mistaken-{level + 1}")
    return levels


def is_listed(key: Column, levels: list[Bloom]) -> Column:
    """Walks down the cascade: the first filter without the key decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for depth in range(len(levels) - 1, -1, -1):
        answer = F.when(levels[depth].contains(key), answer).otherwise(depth % 2 == 1)
    return answer


def _candidate_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Rule keys that would cover the url, longest first; ``shapes`` are (host labels, path length)."""
    keys = [F.when(F.length(path) >= size, F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, size)))
            for labels, size in shapes]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*keys))),
                        lambda a, b: F.when(F.length(a) != F.length(b), F.length(b) - F.length(a))
                        .when(a < b, -1).when(a > b, 1).otherwise(0))


def judge_urls(pages: DataFrame, rules: DataFrame, max_listed: int = MAX_LISTED) -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    ``rules`` has host, path (starting with ``/``) and verdict (``allow`` or
    ``block``; a rule given both ways blocks). ``rule`` is null where none fits;
    such urls are not listed and therefore allowed. Null urls and urls without
    ``://`` have an empty host and path and match no rule. Repeated pages are
    judged one by one; other columns of ``pages`` are ignored.
    """
    folder = new_run_dir(pages.sparkSession, "url-rules")
    rules = written(rules.where("host is not null and path like '/%'").select(
        F.concat(fold_ascii_case(F.col("host")), "path").alias("key"), "verdict",
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("size")), folder, "rules")
    shapes = [tuple(r) for r in rules.select("labels", "size").distinct().orderBy("labels", "size").collect()]
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not shapes:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    keys = _candidate_keys(F.col("host"), F.col("path"), shapes)
    blocked = rules.where("verdict = 'block'").select("key")
    if rules.count() > max_listed:
        found = (urls.select("host", "path").distinct().select("host", "path", F.explode(keys).alias("rule"))
                 .join(rules.groupBy(F.col("key").alias("rule")).agg(F.max("verdict").alias("verdict")), "rule")
                 .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("_r")))
        return urls.join(found, ["host", "path"], "left").select(
            "page_id", "host", "path", "_r.rule", F.coalesce("_r.verdict", F.lit("allow")).alias("verdict"))
    listed = cascade(rules, urls.select(F.explode(keys).alias("key")), f"{folder}/all")
    blocking = cascade(blocked, rules, f"{folder}/blocked")
    return (urls.withColumn("rule", F.get(F.filter(keys, lambda key: is_listed(key, listed)), F.lit(0)))
            .withColumn("verdict", F.when(F.col("rule").isNotNull() & is_listed(F.col("rule"), blocking), "block")
                        .otherwise("allow")))
