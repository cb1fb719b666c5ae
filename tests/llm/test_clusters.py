"""Clusters equal those of a plain loop over the same integers."""

import hashlib
import math
import random

from tokodata.llm.clusters import cluster_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, parts string, cluster string"


def plain_clusters(rows, count, rounds, size):
    kept = [
        (i, [math.floor(1024 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    places = [v for _, v in order[:count]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((away(v, c), k) for k, c in enumerate(places))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        places = [
            [sum(x) // len(groups[k]) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(places)
        ]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = lambda k: sum(d for _, c, d in found if k in (None, c))
    digest = lambda k: hashlib.sha256(",".join(map(str, places[k])).encode()).hexdigest()
    return sorted((i, c, d, total(c), total(None), digest(c)) for i, c, d in found)


def clusters_of(spark, rows, tmp_path, **options):
    df = spark.createDataFrame([(i, v, 1, "x", None) for i, v in rows], SCHEMA)
    return sorted(tuple(r) for r in cluster_vectors(df, str(tmp_path / "run"), **options).collect())


def test_clusters_equal_a_plain_loop(spark, tmp_path):
    rng = random.Random(5)
    middles = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(middles)]) for i in range(300)]
    rows += [(300, None), (301, []), (302, [1.0] * 5), (303, [None] * 6), (304, [math.nan] * 6), (305, [math.inf] + [0.0] * 5)]
    rows += [(306, [0.0] * 6), (307, rows[0][1]), (0, rows[0][1])]  # a zero vector, an equal one and a repeated row
    got = clusters_of(spark, rows, tmp_path, centroids=4, rounds=3, components=6)
    assert got == plain_clusters(rows, 4, 3, 6)


def test_equal_and_few_vectors(spark, tmp_path):
    same = [(i, [0.5, -0.25]) for i in range(20)]
    assert clusters_of(spark, same, tmp_path, centroids=3, components=2) == plain_clusters(same, 3, 10, 2)
    few = [(1, [0.5, -0.0001]), (2, [3.0, 4.0])]
    assert clusters_of(spark, few, tmp_path / "few", components=2) == plain_clusters(few, 8, 10, 2)
    assert clusters_of(spark, [], tmp_path / "none") == []


def test_huge_components_give_a_result(spark, tmp_path):
    rows = [(1, [1e300, -1e300]), (2, [0.0, 0.0])]
    assert [r[:3] for r in clusters_of(spark, rows, tmp_path, centroids=2, components=2)] in ([(1, 0, 0), (2, 1, 0)], [(1, 1, 0), (2, 0, 0)])
