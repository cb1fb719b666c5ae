"""Vector and page operators against brute force on small tables made up for the tests."""

import hashlib

import numpy as np
import pytest

from tokodata.llm import near_vectors, nearest, warc

ODD = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7]


@pytest.fixture(scope="module")
def vectors():
    make = np.random.default_rng(2)
    centres = make.normal(size=(30, 8))
    rows = [(centres[k % 30] + make.normal(size=8) * 0.12 * (k % 3)).tolist() for k in range(600)]
    return dict(enumerate([*rows, *ODD]))


def test_nearest_vectors(spark, vectors, tmp_path):
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest_vectors(df, df.where("vec_id % 20 = 0"), str(tmp_path / "a")).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    v, hits = np.array([vectors[k] for k in range(600)]), 0
    assert got.keys() == set(range(0, 600, 20))
    for q, found in got.items():
        score = v @ v[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(600), -score))[:20]
        assert [x[0] for x in sorted(found)] == list(range(1, 21))
        assert all(s == pytest.approx(score[k]) for _, k, s in found)
        hits += len(set(best.tolist()) & {k for _, k, _ in found})
    assert hits >= 0.9 * 20 * len(got)
    assert nearest.nearest_vectors(df.limit(0), df.limit(0), str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("shard", [nearest.SHARD_VECTORS, 500])
def test_nearest_of_many_copies_are_those_of_the_smallest_ids(spark, monkeypatch, tmp_path, shard):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", shard)
    make = np.random.default_rng(6)
    v = make.normal(size=(2000, 8))
    v[make.permutation(2000)[:1000]] = 3.3 * np.ones(8) / 7
    df = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(v)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest_vectors(df, df.where("vec_id % 20 = 0"), str(tmp_path / "a")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 2000, 20):
        score = np.einsum("nd,nd->n", v, np.broadcast_to(v[q], v.shape))
        score[q] = -np.inf
        assert got[q] == np.lexsort((np.arange(2000), -score))[:20].tolist()


def test_repeated_vector_rows_count_once(spark, tmp_path):
    rows = [(k % 30, [1.0, k % 30 / 10]) for k in range(300)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_vectors(df, df.where("vec_id = 0"), str(tmp_path / "a")).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id) for r in got] == [(k + 1, k + 1) for k in range(20)]


def test_near_vectors(spark, vectors, tmp_path):
    label = {k: None if k % 50 == 7 else k % 2 for k in vectors}
    df = spark.createDataFrame([(k, v, label[k]) for k, v in vectors.items()], "vec_id long, embedding array<double>, label int")
    v = np.array([vectors[k] for k in range(600)])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    kind = np.array([-1 if label[k] is None else label[k] for k in range(600)])
    linked = (v @ v.T >= 0.93) & (kind[:, None] == kind) & (kind >= 0)
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    a, b = np.nonzero(linked)
    for _ in range(600):
        np.minimum.at(group, a, group[b])
    count = [*linked.sum(axis=1).tolist(), *[0] * len(ODD)]
    rows = near_vectors.group_near_vectors(df, str(tmp_path / "a")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in rows} == {k: (count[k], group[k], group[k] == k) for k in vectors}
    assert near_vectors.group_near_vectors(df.limit(0), str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("shard", [near_vectors.SHARD_VECTORS, 30])
def test_dense_groups_with_links_between_them(spark, monkeypatch, tmp_path, shard):
    monkeypatch.setattr(near_vectors, "SHARD_VECTORS", shard)
    make = np.random.default_rng(4)
    centres = np.zeros((2, 8))
    centres[:, 0], centres[1, 1] = 1, np.tan(np.arccos(0.94))
    v = np.concatenate([c + make.normal(size=(60, 8)) * 0.003 for c in centres])
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert links.min() > 60
    df = spark.createDataFrame([(k, x.tolist(), 1) for k, x in enumerate(v)], "vec_id long, embedding array<double>, label int")
    rows = near_vectors.group_near_vectors(df, str(tmp_path / "a")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == {k: (n, 0) for k, n in enumerate(links.tolist())}


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 3000)
    long, short = "<p>é</p>\r\n\r\n" * 200, "<b>hi</b>"
    pages = [(1, "http://a.example/ x\n", long), (2, None, long), (3, "u", short), (4, "u", short), (5, "u", None), (6, "u", long), (7, "u", "z" * 9000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(warc.mark_revisits(df))).collect()}
    assert rows.keys() == {p[0] for p in pages}
    for k, _, html in pages:
        payload, revisit = (html or "").encode(), k in (1, 2)
        assert (rows[k].payload_bytes, rows[k].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (rows[k].record_type, rows[k].refers_to) == (("revisit", 6) if revisit else ("response", None))
        assert rows[k].payload == (None if revisit else payload)
    assert warc.write_archives(warc.mark_revisits(df.limit(0))).count() == 0
