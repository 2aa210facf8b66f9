"""Near-duplicate documents by SimHash, found through a fuzzy hash built on the Golay code.

Fingerprints of 64 bits link if they differ in at most two. Cut into three
segments, any such pair agrees on one segment and differs in at most one bit on
another. The perfect Golay code maps each 23-bit word to a codeword at most three
bits away. A word at exactly three bits also lies four bits from five others, and
with those as further keys, two words one bit apart always share a codeword. So
the bits of one segment together with the codewords of the next are join keys
that no linked pair can miss; candidates are then checked on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.clusters import min_label_components
from emberline.session import new_run_dir, written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the [23, 12] Golay code
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width; the missing bits of each 23 count as zero
PAIRED = 64  # a bucket up to this size is joined pair by pair


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of a text; 0 without words. A-Z count as a-z."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), 1 << 16):
        votes += np.unpackbits(hashes[first:first + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fp, the fingerprint as a signed long, of every document."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.array([fingerprint(text, shingle) for text in batch["text"]], dtype=np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fp": fps})

    return documents.select("doc_id", "text").mapInPandas(hashed, "doc_id bigint, fp bigint")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words divided by the generator polynomial."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """For each syndrome the error patterns to the nearest codewords: one, or six for words three bits away."""
    table = np.full((2048, 6), -1, dtype=np.int64)
    by_weight = [np.array([sum(1 << b for b in bits) for bits in combinations(range(23), n)], dtype=np.int64) for n in range(5)]
    for patterns in by_weight[:4]:
        table[_syndrome(patterns), 0] = patterns
    far, filled = set(_syndrome(by_weight[3]).tolist()), np.ones(2048, dtype=int)
    for pattern, syndrome in zip(by_weight[4].tolist(), _syndrome(by_weight[4]).tolist()):
        if syndrome in far:
            table[syndrome, filled[syndrome]] = pattern
            filled[syndrome] += 1
    return table


def golay_keys(fps: np.ndarray) -> np.ndarray:
    """Join keys of signed fingerprints, 18 columns, -1 where a word has fewer codewords nearby."""
    bits, keys = fps.view(np.uint64), []
    cut = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    for same, near in ((0, 1), (1, 2), (2, 0)):
        patterns = _errors()[_syndrome(cut[near])]
        codewords = (cut[near][:, None] ^ patterns) >> 11
        keys.append(np.where(patterns < 0, -1, same << 40 | cut[same][:, None] << 12 | codewords))
    return np.hstack(keys)


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fps = batch["fp"].to_numpy()
        keys = golay_keys(fps)
        row, column = np.nonzero(keys >= 0)
        yield pd.DataFrame({"key": keys[row, column], "fp": fps[row]})


def _links(distinct: DataFrame, folder: str, paired: int) -> DataFrame:
    """Links (src, dst) that connect all fingerprints at most two bits apart.

    Keys held by one fingerprint only are dropped. Small buckets are joined pair
    by pair. The fingerprints of larger ones are instead linked through the words
    one bit away: two fingerprints share such a word just when they differ in at
    most two bits, so linking each to the least holder of the word connects the
    same groups with 65 rows for each fingerprint instead of all pairs.
    """
    keyed = distinct.select("fp").mapInPandas(_keyed, "key bigint, fp bigint")
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = written(keyed.join(sizes, "key"), folder, "shared-keys")
    small = shared.where(F.col("n") <= paired).select("key", "fp")
    pairs = (small.withColumnRenamed("fp", "src").join(small.withColumnRenamed("fp", "dst"), "key")
             .where((F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= MAX_BITS)))
    crowded = shared.where(F.col("n") > paired).select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.expr(f"shiftleft(1L, {bit})") for bit in range(64)])
    around = crowded.select("fp", F.explode(flips).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("word"))
    least = around.groupBy("word").agg(F.min("fp").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = around.join(least, "word").where("fp != dst").select(F.col("fp").alias("src"), "dst")
    return pairs.select("src", "dst").unionByName(stars).distinct()


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, paired: int = PAIRED) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the least doc_id linked to the document.

    Equal fingerprints are folded to one before anything is joined, so exact
    copies cost nothing. Null and blank texts have fingerprint zero and link like
    others. Repeated rows stay repeated; a null doc_id is never a component's
    least unless all are null. An empty table gives an empty result.
    """
    folder = new_run_dir(documents.sparkSession, "near-duplicates")
    docs = written(fingerprints(documents, shingle), folder, "fingerprints")
    distinct = written(docs.groupBy("fp").agg(F.min("doc_id").alias("first")), folder, "distinct")
    labels = min_label_components(written(_links(distinct, folder, paired), folder, "links"))
    labelled = distinct.join(labels.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("label", "fp").alias("label"))
    least = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    members = written(labelled.join(least, "label").select("fp", "component_id"), folder, "members")
    return docs.join(members, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
