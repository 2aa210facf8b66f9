"""Hashes of words, and bit filters of bounded size that tell which hashes belong to a large table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK, MOST_BLOCKS = 1 << 16, 1 << 12  # bits in a block, and most blocks: 32 MB at the largest
BITS_EACH = 64  # bits of the filter for each hash, while it is below its largest size
PROBES = (1, 36)  # first bit of the two parts of a hash that are looked up; hashes of phrases are all even, so bit 0 tells nothing
REMEMBERED = 1_000_000


class WordHashes(dict):
    """Hash of each word, worked out once while the word is remembered; never zero, but for ``skipped``."""

    def __init__(self, skipped: bytes | None = None):
        super().__init__()
        self.skipped = skipped

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = 0 if word == self.skipped else xxhash.xxh64_intdigest(word) | 1
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def bit_filter(hashes: DataFrame) -> np.ndarray:
    """Packed bits of the long column ``hash``, two set for each row: a Bloom filter of up to 32 MB.

    A hash of the table always passes, and about one in a thousand others. Beyond
    the largest size more pass, so a caller may use the filter to save work, not to
    decide.
    """
    def pack(slots: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(BLOCK, bool)
        bits[slots["slot"].to_numpy() % BLOCK] = True
        return pd.DataFrame({"block": slots["block"].head(1), "bits": [np.packbits(bits).tobytes()]})

    wanted, blocks = BITS_EACH * hashes.count(), 1
    while blocks < MOST_BLOCKS and blocks * BLOCK < wanted:
        blocks *= 2
    probes = F.array(*[F.pmod(F.shiftrightunsigned("hash", first), F.lit(blocks * BLOCK)) for first in PROBES])
    slots = hashes.select(F.explode(probes).alias("slot")).distinct()
    packed = (slots.withColumn("block", F.floor(F.col("slot") / BLOCK)).groupBy("block")
              .applyInPandas(pack, "block long, bits binary"))
    bits = np.zeros((blocks, BLOCK // 8), np.uint8)
    for row in packed.collect():
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned hash may belong to the table that the filter was made from."""
    found = np.ones(len(hashes), bool)
    for first in PROBES:
        slots = (hashes >> np.uint64(first)) % np.uint64(8 * len(bits))
        found &= (bits[slots >> np.uint64(3)] << (slots & np.uint64(7)).astype(np.uint8) & 128) > 0
    return found
