"""Fire clusters against a union-find, balanced assignment capacity, forecast on a known trend."""

import datetime as dt
import math

from pyspark.sql import functions as F

from emberline.functions.geo import EARTH_RADIUS_M
from emberline.operators import clusters, forecast
from tests.builders import T0, fires, trucks


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + math.cos(p1) * math.cos(p2) * \
        math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1.0)))


def test_chains_link_and_gaps_split(spark):
    step = 0.0008  # about 89 m of latitude: a chain of links under 100 m
    rows = [(i + 1, 1, 39.0 + i * step, -121.0, 1) for i in range(12)]
    rows += [(100, 1, 39.5, -121.0, 1), (101, 1, 39.5, -121.0, 1), (102, 2, 39.0, -121.0, 1),
             (103, 1, float("nan"), -121.0, 1)]
    got = {r.fire_location_id: (r.cluster_id, r.cluster_size) for r in clusters.fire_clusters(fires(spark, rows)).collect()}
    assert all(got[i + 1] == (1, 12) for i in range(12))
    assert got[100] == got[101] == (100, 2)
    assert got[102] == (102, 1) and 103 not in got
    assert _hav((39.0, -121.0), (39.0 + step, -121.0)) < 100


def test_forecast_follows_a_linear_trend(spark):
    # Made-up sensor heating by 10 degrees per hour, plus a faulty reading that must be ignored.
    rows = [(i + 1, 1, 39.0, -121.0, 1, T0 + dt.timedelta(hours=i), 1.0, 300 + 10 * i) for i in range(6)]
    rows.append((50, 1, 39.0, -121.0, 1, T0 + dt.timedelta(hours=2, minutes=30), 1.0, 9999))
    out = forecast.temperature_forecast(fires(spark, rows)).first()
    assert out.readings == 6 and abs(out.slope_per_hour - 10.0) < 1e-9
    assert abs(out.forecast_temperature - 360.0) < 1e-6
    assert out.forecast_time == T0 + dt.timedelta(hours=6)


def test_trust_scores_learn_a_real_signal(spark):
    from emberline.operators import trust
    # Made-up reports: the invalid ones sit at (0, 0) or carry no name; valid ones are clean.
    rows = []
    for i in range(1, 401):
        bad = i % 4 == 0
        lat, lon = (0.0, 0.0) if bad and i % 8 == 0 else (39.7 + i * 1e-4, -121.7)
        name = None if bad and i % 8 == 4 else f"Engine {i}"
        rows.append((i, 1, lat, lon, not bad, 3000, 2000, name))
    f = fires(spark, [(1, 1, 39.7, -121.7, 1)])
    scored = trust.score_reports(trucks(spark, rows), f, test_percent=30)
    assert trust.held_out_auc(scored) > 0.9


def _union_find(nodes, pairs):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in pairs:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(root(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_a_union_find(spark):
    import random
    rnd = random.Random(11)
    ids = rnd.sample(range(1, 10**6), 700)
    # Made-up graph: a long chain with shuffled ids, a star, random sparse links, a cycle and lone nodes.
    chain, star, rest = ids[:300], ids[300:340], ids[340:]
    pairs = list(zip(chain, chain[1:]))
    pairs += [(star[0], s) for s in star[1:]]
    pairs += [(rnd.choice(rest[:250]), rnd.choice(rest[:250])) for _ in range(180)]
    cycle = rest[250:270]
    pairs += list(zip(cycle, cycle[1:] + cycle[:1]))
    pairs += [(n, n) for n in ids]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    got = {r.node: r.label for r in clusters.min_label_components(edges).collect()}
    assert got == _union_find(ids, pairs)
