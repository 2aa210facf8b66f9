"""Neighbouring rows in time order, split into time blocks, against a plain sort per key."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from emberline.operators.series import with_neighbours

T0 = dt.datetime(2024, 7, 24, 0, 0, 0)


def _brute(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    out = {}
    for key, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(rs):
            prev = rs[i - 1][2] if i > 0 else None
            nxt = rs[i + 1][2] if i + 1 < len(rs) else None
            out[r[2]] = (prev, nxt, rs[i - 1][3] if i > 0 else None)
    return out


@pytest.mark.parametrize("time_type", ["timestamp", "timestamp_ntz"])
def test_neighbours_match_a_sort_per_key_across_blocks(spark, time_type):
    rnd = random.Random(7)
    rows = []
    rid = 0
    # Made-up series: key 1 is hot and spread over many blocks with gaps, key 2 has one row,
    # key 3 has several rows at the same time (ties broken by id), key 4 sits on block edges.
    for _ in range(400):
        rid += 1
        rows.append((1, T0 + dt.timedelta(seconds=rnd.choice(range(0, 40_000, 7))), rid, rnd.randint(0, 900)))
    rows.append((2, T0, 1000, 5))
    for i in range(5):
        rows.append((3, T0 + dt.timedelta(minutes=30), 2000 + (7 * i) % 5, i))
    for s in (0, 599, 600, 601, 1199, 1200, 5400):
        rows.append((4, T0 + dt.timedelta(seconds=s), 3000 + s, s))
    df = spark.createDataFrame(rows, f"k long, t {time_type}, id long, v long")
    want = _brute(rows)
    for block in (600, 3600, 10**7):
        got = (with_neighbours(df, ["k"], "t", "id", ["v"], block_seconds=block)
               .select("id", F.col("previous.id").alias("p"), F.col("following.id").alias("n"),
                       F.col("previous.v").alias("pv")).collect())
        assert len(got) == len(rows)
        assert {r.id: (r.p, r.n, r.pv) for r in got} == want


def test_only_the_asked_side_is_added(spark):
    df = spark.createDataFrame([(1, T0, 1, 1), (1, T0 + dt.timedelta(hours=3), 2, 2)],
                               "k long, t timestamp_ntz, id long, v long")
    prev_only = with_neighbours(df, ["k"], "t", "id", [], following=False)
    assert "following" not in prev_only.columns and "previous" in prev_only.columns
    assert sorted((r.id, r.previous.id if r.previous else None) for r in prev_only.collect()) == [(1, None), (2, 1)]
