"""Clusters, nearest vectors and repeated words against brute force, with odd rows."""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import clustering, neighbours
from marquee.llm.repeats import collapse_repeats, repeated_in

draw = random.Random(3)
VECTORS = "vec_id long, embedding array<float>, cluster string, node int, query int, score double"


def vectors_of(spark, rows):
    """Vectors beside columns named like the operators' own."""
    return spark.createDataFrame([(i, v, "x", 0, 0, 0.5) for i, v in rows], VECTORS)


def odd_vectors(width):
    """Null, short, zero, endless and repeated vectors among ordinary ones."""
    made = np.random.default_rng(2).standard_normal((300, width)).astype("f4")
    rows = list(enumerate(made.tolist()))
    rows += [(300, None), (301, [1.0]), (302, [None] * width), (303, [float("nan")] * width),
             (304, [float("inf")] + [0.0] * (width - 1)), (305, [0.0] * width)]
    return rows + [(400 + i, rows[7][1]) for i in range(40)]


def test_clusters_match_plain_k_means(spark):
    rows = odd_vectors(8)
    found = {r.vec_id: r for r in clustering.cluster_vectors(
        vectors_of(spark, rows), clusters=12, rounds=3, width=8).collect()}
    kept = [(i, v) for i, v in rows if v and len(v) == 8 and np.isfinite(np.array(v, float)).all()]
    assert found.keys() == {i for i, _ in kept}
    points = np.floor(np.array([v for _, v in kept], float) * 256).astype(int)
    order = sorted(range(len(kept)), key=lambda n: sha256(f"2:{kept[n][0]}".encode()).hexdigest())
    centroids = points[order[:12]]
    for last in (False, False, False, True):
        apart = ((points[:, None] - centroids) ** 2).sum(2)
        own = apart.argmin(1)
        if not last:
            centroids = np.array([points[own == c].sum(0) // (own == c).sum() if (own == c).any()
                                  else centroids[c] for c in range(12)])
    for n, (i, _) in enumerate(kept):
        r = found[i]
        assert (r.cluster, r.distance, r.centroid) == (own[n], apart[n].min(), centroids[own[n]].tolist())
        assert r.cluster_inertia == apart.min(1)[own == own[n]].sum() and r.inertia == apart.min(1).sum()


def test_orchard_search_settles_ties_by_number():
    points = np.array([[0, 0], [4, 0], [4, 0], [0, 4], [2, 2]])
    vectors = np.array([[2, 0], [4, 0], [3, 1], [2, 2], [1, 1], [100, 100]])
    cluster, apart = clustering.Centroids(points).nearest(vectors)
    every = ((vectors[:, None] - points) ** 2).sum(2)
    assert cluster.tolist() == every.argmin(1).tolist() and apart.tolist() == every.min(1).tolist()


@pytest.mark.parametrize("rows", [[], [(0, [1.0] * 64)], [(0, [1.0] * 64), (50, [2.0] * 64), (1, None)]])
def test_few_vectors(spark, rows):
    vectors = vectors_of(spark, rows)
    clusters = clustering.cluster_vectors(vectors).collect()
    assert {r.vec_id for r in clusters} == {i for i, v in rows if v}
    near = neighbours.nearest_vectors(vectors, F.col("vec_id") % 50 == 0).collect()
    assert {(r.query, r["id"], r["rank"]) for r in near} == (
        {(0, 50, 1), (50, 0, 1)} if len(rows) == 3 else set())


def test_nearest_vectors_of_a_small_table_are_exact(spark):
    rows = [r for r in odd_vectors(16) if r[0] != 301]
    near = neighbours.nearest_vectors(vectors_of(spark, rows), F.col("vec_id") % 20 == 0).collect()
    kept = [(i, np.array(v, float)) for i, v in rows
            if v and np.isfinite(np.array(v, float)).all() and any(v)]
    found = {}
    for r in near:
        found.setdefault(r.query, {})[r["rank"]] = (r["id"], r.score)
    assert found.keys() == {i for i, _ in kept if i % 20 == 0}
    for query, own in ((i, v) for i, v in kept if i in found):
        true = sorted((-round(v @ own / np.linalg.norm(v) / np.linalg.norm(own), 12), i)
                      for i, v in kept if i != query)[:5]
        assert [found[query][n][0] for n in range(1, 6)] == [i for _, i in true]
        assert np.allclose([found[query][n][1] for n in range(1, 6)], [-s for s, _ in true], atol=1e-12)


def test_nearest_vectors_of_a_larger_table_are_mostly_found(spark):
    rng = np.random.default_rng(5)
    made = rng.standard_normal((3_000, 24))
    made[:1_000] = made[0] + 0.05 * made[:1_000]                 # a third lies close together
    near = neighbours.nearest_vectors(vectors_of(spark, list(enumerate(made.tolist()))),
                                      F.col("vec_id") % 50 == 0).collect()
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    like = made[::50] @ made.T
    like[np.arange(60), np.arange(0, 3_000, 50)] = -1
    true = np.argsort(-like, axis=1)[:, :5]
    assert len(near) == 300
    assert sum(r["id"] in true[r.query // 50] for r in near) >= 0.9 * 300


def test_nearest_vectors_are_found_in_every_shard(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SMALLEST", 500)             # six graphs
    made = np.random.default_rng(6).standard_normal((3_000, 16))
    made[100:150] = made[0] + 0.01 * made[100:150]               # one tight group over all of them
    near = neighbours.nearest_vectors(vectors_of(spark, list(enumerate(made.tolist()))),
                                      F.col("vec_id") % 50 == 0).collect()
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    like = made[::50] @ made.T
    like[np.arange(60), np.arange(0, 3_000, 50)] = -1
    true = np.argsort(-like, axis=1)[:, :5]
    assert len(near) == 300
    assert sum(r["id"] in true[r.query // 50] for r in near) >= 0.93 * 300
    assert {r["id"] for r in near if r.query == 0} == set(true[0].tolist())


def test_a_walk_compares_few_vectors():
    """A walk over a graph of 20,000 vectors finds the nearest one without looking at most of them."""
    x = np.random.default_rng(7).standard_normal((20_000, 8)).astype("f4")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    sides = np.packbits(x @ np.random.default_rng(1).standard_normal((8, 64)) > 0, axis=1).view("<i8").ravel()
    groups = neighbours.Sides(sides)
    around = neighbours.both_ways(len(x), neighbours.improved(x, neighbours.first_links(x, groups)))

    class Counted(np.ndarray):
        looked_at = 0

        def take(self, places, axis):
            Counted.looked_at += len(places)
            return np.asarray(self).take(places, axis)

    for n in range(0, 2_000, 50):
        query = x[n] + 0.1 * x[n + 1]
        ids, like = neighbours.walk(x.view(Counted), around, query, groups.beside(sides[n + 2]), 100)
        assert ids[like.argmax()] == (x @ query).argmax()
    assert Counted.looked_at < 0.3 * 40 * len(x)


def runs_by_trying(words, least):
    """Every period and place, grown word by word."""
    runs = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, 3 * q):
                runs.setdefault((i, j - i + q), q)
            i = max(i + 1, j)
    runs = sorted((start, length, q) for (start, length), q in runs.items())
    gone = {k for start, length, q in runs for k in range(start + q, start + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), [k not in gone for k in range(len(words))]


def periodic(n):
    words = []
    while len(words) < n:
        part = [str(draw.randint(0, 9)) for _ in range(draw.choice((1, 2, 5, 30, 70)))]
        words += (part * 7)[:draw.randint(1, 7 * len(part))]
    return words


def test_runs_match_trying_every_period():
    texts = [[], ["a"], ["a"] * 90, ["a", "b"] * 40, *[periodic(n) for n in (30, 200, 500) for _ in range(15)],
             *[[str(draw.randint(0, 1)) for _ in range(60)] for _ in range(20)]]
    texts = [[w.encode() for w in t] for t in texts]
    for least in (6, 24):
        for words, (runs, stay) in zip(texts, repeated_in(texts, least)):
            assert ([tuple(r) for r in runs.tolist()], stay.tolist()) == runs_by_trying(words, least)


def test_collapsed_texts(spark):
    line = "one two three  four\n"
    texts = [None, "", " \t ", "a b", line * 20, "x " + line * 20 + "y", " ".join(periodic(5_000))]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(4, texts[4], 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_repeats(docs).collect()]
    assert len(found) == len(rows)
    by_id = dict((i, (runs, text)) for i, runs, text in found)
    assert [by_id[i] for i in (0, 1, 2, 3)] == [([], ""), ([], ""), ([], ""), ([], "a b")]
    assert by_id[4] == ([(0, 60, 3)], "one two three four")
    assert by_id[5] == ([(1, 60, 3)], "x one two three four y") and by_id[None] == ([], "no id")
    assert by_id[6][0] == runs_by_trying(texts[6].split(), 24)[0]
    assert collapse_repeats(docs.limit(0)).count() == 0
