"""Packs tokenised documents into sequences of fixed length by minimum bin slack.

Which pieces go together depends on their lengths alone, and there are fewer
than ``size`` different lengths. So Spark counts the pieces of each length, the
driver plans on that table of counts, however many pieces it stands for, and
Spark gives every piece its place. The plan fills one sequence at a time: it
takes the longest length left and, by a subset-sum bitset over the other lengths,
the combination that leaves the least slack. That combination is repeated for as
long as its lengths last, which makes the number of plan steps small too.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.session import new_run_dir, written

END_ID = 2
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def byte_encoding(ranks_path: str):
    """Byte-level BPE of a rank file; the end-of-text mark is the one special token."""
    import tiktoken

    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str | None, ranks_path: str) -> bytes:
    """Ids of a text as little-endian unsigned 32-bit words; none for null."""
    return byte_encoding(ranks_path).encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()


def cut_pieces(documents: DataFrame, ranks_path: str, size: int = 1024, end_id: int = END_ID) -> DataFrame:
    """Every document as pieces of at most ``size`` tokens, ``end_id`` included: doc_id, piece,
    start, length and the CRC-32 of its ids.

    Only documents longer than ``size`` are cut. Their first piece takes the
    remainder and the others are full, so each document has one piece to pack. A
    null or empty text is a lone ``end_id``.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(text, ranks_path) + end
                total = len(ids) // 4
                start, stop = 0, (total - 1) % size + 1
                for piece in range(-(-total // size)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop = stop, stop + size
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(cut, PIECES)


def _fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum is the largest possible within ``room``.

    Bit s of ``reach`` is set if some choice of the lengths seen so far sums to s.
    Multiplicities are split into powers of two, so each costs a few shifts.
    """
    mask, reach, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, take = min(counts[length], room // length), 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            left, take = left - take, take * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan_sequences(counts: dict[int, int], size: int = 1024) -> list[tuple[int, dict[int, int]]]:
    """Steps (repeats, {length: pieces per sequence}) that use up ``counts``, the pieces of each length."""
    left, steps = {length: n for length, n in counts.items() if n}, []
    while left:
        longest = max(left)
        others = {length: n - (length == longest) for length, n in left.items() if n > (length == longest)}
        chosen = _fullest(others, size - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(left[length] // n for length, n in chosen.items())
        steps.append((repeats, chosen))
        for length, n in chosen.items():
            left[length] -= repeats * n
            if not left[length]:
                del left[length]
    return steps


def pack_documents(documents: DataFrame, ranks_path: str, size: int = 1024, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents with their ``sequence_id`` and ``offset`` in it.

    Pieces of one length are numbered by a hash bucket and a rank within it; the
    buckets keep a length that very many pieces share spread over many tasks.
    The plan is a table of runs: the pieces of a length whose numbers lie in a
    run go to consecutive sequences at the same offset. It has at most a few
    rows per length, whatever the input. Rows that repeat a doc_id are packed
    as separate documents. An empty table gives an empty result.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "packing")
    pieces = written(cut_pieces(documents, ranks_path, size, end_id), folder, "pieces")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).cast("int"))
    counts = written(pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n")), folder, "counts")
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs, used, sequence = [], dict.fromkeys(lengths, 0), 0
    for repeats, chosen in plan_sequences(lengths, size):
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            for _ in range(n):
                runs.append((length, used[length], used[length] + repeats, sequence, offset))
                used[length], offset = used[length] + repeats, offset + length
        sequence += repeats
    plan = spark.createDataFrame(runs, "_length bigint, first bigint, stop bigint, sequence bigint, offset bigint")
    rank = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1
    numbered = (pieces.withColumn("rank", rank).join(starts, ["length", "bucket"])
                .withColumn("number", F.col("rank") + F.col("before")))
    return numbered.join(F.broadcast(plan), F.expr("length = _length and number >= first and number < stop")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", F.expr("sequence + number - first").alias("sequence_id"), "offset")
