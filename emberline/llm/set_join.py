"""Documents that share most of their word shingles, found through adaptive multi-match prefixes.

If two sets overlap enough, then in any common order of the shingles their first
ones, the prefixes, share at least one. Prefixes that are longer by some shingles
must share as many more. Each document picks the length that it expects to cost
least: a longer prefix meets more documents, but fewer of them often enough to be
compared in full. Rare shingles come first in the order, so most meet nobody.

Only groups are wanted, not all pairs in them. Equal sets are folded to one. Where
many documents share a prefix shingle, each is first compared with a few of them,
and then only documents that are still in different groups are paired. The place of
the shared shingle in both sets bounds their overlap, which spares most of these pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.hashes import WordHashes, bit_filter, passes
from emberline.operators.clusters import min_label_components
from emberline.operators.skew import hot_key_salts, salted_equi_join
from emberline.session import new_run_dir, written

SHINGLE_WORDS = 4
PERCENT = 85  # least share of the union that both sets hold
COUNTERS, PART = 1 << 21, 1 << 15  # counters that estimate how common a shingle is, and how many travel together
MOST_MATCHES = 4
COMPARED = 20.0  # cost of comparing two documents in full, in matches of one shingle
PAIRED = 32  # documents that may share a prefix shingle before groups are used to save pairs
ROUNDS, CHOSEN = 3, 3  # how often documents of a crowd are compared with some of them, and with how many
PAIRS_PER_TASK = 4_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, length: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; of all words where there are fewer, and none without words."""
    words = known.of((text or "").encode().lower().split())
    width = min(length, len(words))
    if not width:
        return words
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for at in range(width):
        mixed = (mixed ^ words[at:at + len(mixed)]) * _STEP
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def least_shared(n, percent: int):
    """How many shingles a set of ``n`` shares at least with any set that it links to."""
    return -(-percent * n // 100)


def shingle_counts(documents: DataFrame, length: int) -> np.ndarray:
    """About how many documents hold a shingle, by the lowest bits of its hash; shingles may share a counter."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, counts = WordHashes(), np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, shingles(text, length, known) % np.uint64(COUNTERS), 1)
        yield packed(counts.reshape(-1, PART), np.arange(COUNTERS // PART))

    def packed(parts: np.ndarray, numbers) -> pd.DataFrame:
        return pd.DataFrame({"part": numbers, "counts": [zlib.compress(part.tobytes(), 1) for part in parts]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(PART, np.int64)
        for data in group["counts"]:
            total += np.frombuffer(zlib.decompress(data), np.int64)
        return packed(total[None], group["part"].head(1))

    kind = "part int, counts binary"
    counted = documents.select("text").mapInPandas(count, kind)
    some = counted.groupBy("part", F.spark_partition_id() % 64).applyInPandas(lambda _, group: add(group), kind)
    counts = np.zeros((COUNTERS // PART, PART), np.int64)
    for row in some.groupBy("part").applyInPandas(add, kind).collect():
        counts[row["part"]] = np.frombuffer(zlib.decompress(row["counts"]), np.int64)
    return counts.ravel()


def choose_prefix(hashes: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a set in order of rising counts, and how many of its shingles a linked set must share."""
    common = counts[hashes % np.uint64(COUNTERS)]
    order = np.lexsort((hashes, common))
    needed = int(least_shared(len(hashes), percent))
    matches = np.arange(1, min(MOST_MATCHES, needed) + 1)
    ends = len(hashes) - needed + matches
    cost = np.cumsum(common[order])[ends - 1] * (1 + COMPARED / matches)
    best = int(np.argmin(cost))
    return hashes[order[:ends[best]]], int(matches[best])


def with_prefixes(documents: DataFrame, counts: np.ndarray, length: int, percent: int) -> DataFrame:
    """Each row's number, doc_id, text, n shingles, digest of the set, prefix and matches; no digest without words."""
    shared = documents.sparkSession.sparkContext.broadcast(counts)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        known = WordHashes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                hashes = shingles(text, length, known)
                prefix, matches = choose_prefix(hashes, shared.value, percent) if len(hashes) else (hashes, 0)
                digest = xxhash.xxh128_digest(hashes.tobytes()) if len(hashes) else None
                rows.append((len(hashes), digest, prefix.view(np.int64), matches))
            yield pd.concat([batch[["row", "doc_id", "text"]].reset_index(drop=True),
                             pd.DataFrame(rows, columns=["n", "digest", "prefix", "matches"])], axis=1).astype({"doc_id": "Int64"})

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return numbered.mapInPandas(read, "row long, doc_id long, text string, n long, digest binary, prefix array<long>, matches int")


def _shared_keys(sets: DataFrame, folder: str) -> DataFrame:
    """hash, node, n and matches of the prefix shingles that several sets have, and ``holders``, how many do.

    ``place`` counts the rarer shingles of the set, ``before`` those of them that other sets may have as well.
    """
    sizes = (sets.select(F.explode("prefix").alias("hash")).groupBy("hash").agg(F.count(F.lit(1)).alias("holders"))
             .where("holders > 1"))
    sizes = written(sizes, folder, "shared-shingles")
    bits = sets.sparkSession.sparkContext.broadcast(bit_filter(sizes))

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prefixes = [np.asarray(prefix) for prefix in batch["prefix"]]
            places = [np.flatnonzero(passes(bits.value, prefix.view(np.uint64))) for prefix in prefixes]
            found = [prefix[at] for prefix, at in zip(prefixes, places)]
            yield batch[["node", "n", "matches"]].loc[batch.index.repeat([len(f) for f in found])].assign(
                hash=np.concatenate([np.empty(0, np.int64), *found]), place=np.concatenate([np.empty(0, np.int64), *places]),
                before=np.concatenate([np.empty(0, np.int64), *[np.arange(len(f)) for f in found]]))

    kept = sets.select("node", "n", "matches", "prefix").mapInPandas(spread, "hash long, node long, n long, matches int, place long, before long")
    return written(kept.join(sizes, "hash"), folder, "keys")


def _alike_in_size(percent: int) -> Column:
    """Whether two sets are near enough in size to link at all."""
    return 100 * F.least("n", "n2") >= percent * F.greatest("n", "n2")


def _may_overlap(percent: int) -> Column:
    """Whether two sets can link if this is the first crowded shingle that they share.

    They share fewer rarer shingles than their prefixes must have in common, or they would
    have been paired by those, and no more from here on than either set has left.
    """
    rarer = F.least("before", "before2", F.col("matches") - 1, F.col("matches2") - 1)
    most = F.least(F.col("n") - F.col("place"), F.col("n2") - F.col("place2")) + rarer
    return (100 + percent) * most >= percent * (F.col("n") + F.col("n2"))


def _second(keys: DataFrame) -> DataFrame:
    return keys.select("hash", *[F.col(c).alias(f"{c}2") for c in keys.columns if c not in ("hash", "holders")])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (src, dst) pairs whose sets overlap enough, counted in full."""
    both = (pairs.join(sets.select(F.col("node").alias("src"), F.col("hashes").alias("a")), "src")
            .join(sets.select(F.col("node").alias("dst"), F.col("hashes").alias("b")), "dst")
            .withColumn("common", F.size(F.array_intersect("a", "b"))))
    return both.where(100 * F.col("common") >= percent * (F.size("a") + F.size("b") - F.col("common"))).select("src", "dst")


def _labels(nodes: DataFrame, links: DataFrame, folder: str, name: str) -> DataFrame:
    """node and the least node of its group, for every node."""
    labels = min_label_components(links)
    return written(nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label")), folder, name)


def _link_crowds(crowds: DataFrame, links: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """``links`` and enough further ones to join all linked documents that share a crowded prefix shingle.

    In each round the documents of a crowd are compared with a few of them, only across
    groups: with one that has the fewest rare shingles, so it is like most, and with others
    each time. Once few pairs are left that lie in different groups, or a round finds no
    link, or after ``ROUNDS``, they are all compared.
    """
    nodes, quiet = crowds.select("node").distinct(), False
    for number in range(ROUNDS + 1):
        placed = written(crowds.join(_labels(nodes, links, folder, f"crowd-labels-{number}"), "node"), folder, f"placed-{number}")
        groups = placed.groupBy("hash", "label").agg(F.count(F.lit(1)).alias("members"))
        crowd = groups.groupBy("hash").agg(F.sum("members").alias("all"), F.max("members").alias("most"),
                                           F.max_by("label", "members").alias("main")).where("most < all")
        left = crowd.agg(F.sum(F.expr("(all - most) * all")).alias("pairs"), F.sum("all").alias("rows")).first()
        if not left["rows"]:
            break
        last = quiet or number == ROUNDS or left["pairs"] <= max(PAIRED * left["rows"], PAIRS_PER_TASK)
        apart = placed.join(crowd.select("hash", "main"), "hash")
        if last:
            others, every = apart.where("label != main"), _second(apart.drop("main"))
            pairs = salted_equi_join(others, every, "hash", hot_key_salts(others, every, "hash", PAIRS_PER_TASK), "node")
        else:
            member = F.struct(*[F.col(c).alias(f"{c}2") for c in ("node", "n", "matches", "place", "before", "label")])
            drawn = [F.xxhash64("node", F.lit(CHOSEN * number + at)) for at in range(CHOSEN)]
            some = F.array(*[F.min_by(member, by) for by in (F.struct("place", drawn[0]), *drawn[1:])])
            chosen = apart.groupBy("hash").agg(some.alias("some")).select("hash", F.explode(F.array_distinct("some")).alias("one"))
            pairs = apart.join(chosen.select("hash", "one.*"), "hash")
        pairs = pairs.where((F.col("label") != F.col("label2")) & _alike_in_size(percent) & _may_overlap(percent))
        pairs = pairs.select(F.least("node", "node2").alias("src"), F.greatest("node", "node2").alias("dst")).distinct()
        found = written(_linked(pairs, sets, percent), folder, f"crowd-links-{number}")
        links, quiet = links.unionByName(found), found.isEmpty()
        if last:
            break
    return links


def similar_documents(documents: DataFrame, length: int = SHINGLE_WORDS, percent: int = PERCENT, paired: int = PAIRED) -> DataFrame:
    """doc_id, n_shingles and component_id, the least doc_id reachable over links, of every row.

    Two documents link if they share ``percent`` of the shingles that either has.
    A-Z count as a-z. Null and blank texts have no shingles and link with nothing.
    Repeated rows stay repeated; a null doc_id is never a group's least unless all
    are null. An empty table gives an empty result.
    """
    folder = new_run_dir(documents.sparkSession, "similar")
    texts = documents.select("doc_id", "text")
    rows = written(with_prefixes(texts, shingle_counts(texts, length), length, percent), folder, "rows")
    sets = written(rows.where("digest is not null").groupBy("digest").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first"), F.min_by(F.struct("n", "matches", "prefix"), "row").alias("set"))
        .select("digest", "node", "first", "set.*"), folder, "sets")
    keys = _shared_keys(sets, folder)
    few, crowds = keys.where(F.col("holders") <= paired), keys.where(F.col("holders") > paired).drop("holders")
    pairs = few.join(_second(few), "hash").where((F.col("node") < F.col("node2")) & _alike_in_size(percent))
    pairs = written(pairs.groupBy(F.col("node").alias("src"), F.col("node2").alias("dst")).agg(
        F.count(F.lit(1)).alias("met"), F.first(F.least("matches", "matches2")).alias("needed")).where("met >= needed"), folder, "pairs")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            hashes = [shingles(text, length, known).view(np.int64) for text in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "hashes": pd.Series(hashes, dtype=object)})

    wanted = pairs.select(F.explode(F.array("src", "dst")).alias("row")).unionByName(crowds.select(F.col("node").alias("row"))).distinct()
    full = written(rows.select("row", "text").join(wanted, "row").select(F.col("row").alias("node"), "text")
                   .mapInPandas(read, "node long, hashes array<long>"), folder, "full-sets")
    links = written(_linked(pairs.select("src", "dst"), full, percent), folder, "links")
    labels = _labels(sets.select("node"), _link_crowds(crowds, links, full, percent, folder), folder, "labels")
    labelled = sets.select("digest", "node", "first").join(labels, "node")
    least = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    members = written(labelled.join(least, "label").select("digest", "component_id"), folder, "members")
    return rows.select("doc_id", "n", "digest").join(members, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
