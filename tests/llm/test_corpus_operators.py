"""Packing, mixing, near duplicates, neighbours and the language model against brute force on made-up rows."""

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from emberline.llm import language_model, mixing, near_duplicates, nearest, packing, recurrent
from emberline.llm.jobs import ranks_path


def _documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_packing_is_gapless_and_keeps_every_token(spark):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    rng = random.Random(3)
    texts = [None, "", "a<|endoftext|>b", " \n\n x\x85y", "word " * 3000] + [
        "".join(rng.choice("abc é\n12 .") for _ in range(rng.randrange(900))) for _ in range(120)]
    rows = packing.pack_documents(_documents(spark, [(i, t, "s", "9") for i, t in enumerate(texts)]), ranks_path(), 256).collect()
    ids = [np.array([*encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    for r in rows:
        assert zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) == r.ids_crc32
    assert sum(r.length for r in rows) == sum(map(len, ids))
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and len(filled) <= 1.05 * sum(map(len, ids)) / 256 + 1
    assert packing.pack_documents(_documents(spark, []), ranks_path()).count() == 0


def test_plan_finds_the_fullest_sequence():
    assert packing.plan_sequences({6: 2, 5: 2, 4: 2, 3: 1}, 10)[0] == (2, {6: 1, 4: 1})
    assert packing.plan_sequences({}, 10) == []


def test_mix_meets_capped_targets(spark):
    rng = random.Random(5)
    rows = [(i, s, rng.randrange(60)) for i, s in enumerate(["a"] * 3000 + ["b"] * 900 + ["c"] * 900 + [None] * 500 + ["empty"])]
    rows[-1] = (*rows[-1][:2], None)
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int")
    got, again = (sorted(mixing.mix_sources(d).collect()) for d in (docs, docs.repartition(7)))
    assert got == again and len(got) == len(rows)
    sizes = {s: sum(n or 0 for _, t, n in rows if t == s) for s in ("a", "b", "c", "empty", None)}
    weights, target, total = {"a": 3, "b": 1, "c": 2, "empty": 3, None: 1}, dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    free = set(sizes)
    while True:  # shares by weight, sources that are full taken out one after another
        level = (total - sum(2 * sizes[s] for s in sizes if s not in free)) / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > 2 * sizes[s]}
        if not full:
            break
        free -= full
    target = {s: level * weights[s] if s in free else 2 * sizes[s] for s in sizes}
    for source in sizes:
        mine = [r for r in got if r.source == source]
        assert all(r.target == pytest.approx(target[source]) and 0 <= r.copies <= 2 for r in mine)
        assert abs(sum(r.size * r.copies for r in mine) - target[source]) <= 30
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choices(words, k=300) for _ in range(30)]
    texts = [None, "", "One two", "one TWO", " x "] + [" ".join(b) for b in base]
    for b in base[:20]:
        for _ in range(6):
            copy = list(b)
            copy[rng.randrange(300)] = "changed"
            texts.append(" ".join(copy))

    def simhash(text):
        w = (text or "").lower().split()
        shingles = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    fps, least = [simhash(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        least = [min(least[j] for j in range(len(texts)) if (fps[i] ^ fps[j]).bit_count() <= 2) for i in range(len(texts))]
    docs = _documents(spark, [(i, t, "s", "9") for i, t in enumerate(texts)])
    for paired in (near_duplicates.PAIRED, 1):
        rows = near_duplicates.near_duplicates(docs, paired=paired).collect()
        assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
            i: (f"{fp:016x}", least[i]) for i, fp in enumerate(fps)}
    assert len(set(least)) < len(texts) - 20 and near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_golay_keys_miss_no_close_pair():
    rng = np.random.default_rng(1)
    one = rng.integers(-2**63, 2**63, 3000, dtype=np.int64)
    two = one.copy()
    for _ in range(2):
        two ^= np.left_shift(np.int64(1), rng.integers(0, 64, 3000))
    for a, b in zip(near_duplicates.golay_keys(one), near_duplicates.golay_keys(two)):
        assert set(a[a >= 0]) & set(b[b >= 0])


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 24))
    vectors = (centres[rng.integers(0, 60, 3000)] + 0.4 * rng.normal(size=(3000, 24))).astype(np.float32)
    vectors[100:400] = vectors[100]  # many copies of one vector
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000 + 20 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, keep=10, orderings=8, block=64).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    assert sorted(got) == list(range(0, 3000, 20))
    for query, found in got.items():
        scores = exact[query].copy()
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores.round(9)))[:10]
        assert sorted(found) == list(range(1, 11)) and all(abs(exact[query][v] - s) < 1e-9 for v, s in found.values())
        hits += len({v for v, _ in found.values()} & set(best.tolist()))
    assert hits >= 0.9 * 10 * len(got)


def test_training_learns_from_every_window():
    documents = [np.full(recurrent.WINDOW, word, np.int32) for word in range(4)]
    reader = recurrent.Reader(recurrent.new_weights(np.ones(recurrent.PER_CLASS), np.ones(1)), rate=0.01)
    learnt = reader.read(recurrent.lay_out(documents, 1), len(documents))
    assert reader.step == len(documents) and (learnt < 0).all()


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    rng = random.Random(9)
    tongues = [[f"{t}{i}" for i in range(40)] for t in ("ka", "lo", "mi")]
    texts = [None, "", "UNSEEN words"] + [" ".join(rng.choices(rng.choice(tongues), k=600)) for _ in range(900)]
    docs = _documents(spark, [(i, t, "s", "9") for i, t in enumerate(texts)])
    rows = language_model.language_model_scores(docs, F.col("doc_id") % 5 != 1).collect()
    held = [r for r in rows if r.doc_id % 5 == 1 and r.n_tokens > 10]
    assert len(rows) == len(texts) and sum(r.score for r in held) > sum(r.base_score for r in held) + 5 * len(held)
    assert {r.doc_id: (r.n_tokens, r.n_known) for r in rows if r.doc_id < 3} == {0: (1, 1), 1: (1, 1), 2: (3, 3)}
