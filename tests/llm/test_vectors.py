"""Clustering and whitening of embeddings against brute force, on vectors made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from kwledger.llm import centroids, whitening

SCHEMA = "embedding array<float>, vec_id long, cluster string"
INF, NAN = float("inf"), float("nan")


def _frame(spark, rows, parts=3):
    return spark.createDataFrame([(v, i, "clashing name") for i, v in rows], SCHEMA).repartition(parts)


def _codes(vector):
    return [math.floor(64 * float(np.float32(x))) for x in vector]


def _plain_clusters(rows, k, rounds):
    kept = [(i, _codes(v)) for i, v in rows]
    order = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), c) for i, c in kept if i is not None)
    centres = [c for _, c in order[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda c: min((apart(c, m), n) for n, m in enumerate(centres))
    for _ in range(rounds):
        found = [nearest(c)[1] for _, c in kept]
        for n in set(found):
            mine = [c for (_, c), f in zip(kept, found) if f == n]
            centres[n] = [sum(column) // len(mine) for column in zip(*mine)]
    return [(i, *reversed(nearest(c))) for i, c in kept], centres


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(5, 16))
    rows = [(i, [float(x) for x in middles[i % 5] + rng.normal(size=16) / 4]) for i in range(200)]
    # Repeated rows, a repeated id, a vector far from all others, and one without an id.
    rows += [rows[3]] * 30 + [(7, rows[8][1]), (900, [30_000.0] * 16), (None, rows[0][1])]
    odd = [(901, None), (902, []), (903, [1.0]), (904, [NAN] * 16), (905, [0.0] * 15 + [INF]), (906, [None] * 16), (907, [3e38] * 16)]
    found = centroids.cluster_vectors(_frame(spark, rows + odd), centroids=9, width=16).collect()
    expected, centres = _plain_clusters(rows, 9, 3)
    assert sorted(((r["vec_id"], r["cluster"], r["distance"]) for r in found), key=repr) == sorted(expected, key=repr)
    for r in found:
        assert r["cluster_inertia"] == sum(d for _, c, d in expected if c == r["cluster"])
        assert r["inertia"] == sum(d for *_, d in expected)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centres[r["cluster"]])).encode()).hexdigest()


def test_fewer_vectors_than_centroids_and_none(spark):
    two = centroids.cluster_vectors(_frame(spark, [(1, [0.5] * 4), (2, [-1.0] * 4)]), width=4).collect()
    assert {r["cluster"] for r in two} == {0, 1} and {r["distance"] for r in two} == {0}
    assert centroids.cluster_vectors(_frame(spark, [(1, None)]), width=4).collect() == []


def test_transform_keeps_distances():
    rows = np.random.default_rng(1).integers(-(2**26), 2**26, (5, 64))
    made = centroids.transform(rows)
    for a, b in zip(rows, rows[1:]):
        i, j = np.flatnonzero((rows == a).all(1))[0], np.flatnonzero((rows == b).all(1))[0]
        assert ((made[i] - made[j]) ** 2).sum() == 64 * sum((int(x) - int(y)) ** 2 for x, y in zip(a, b))


@pytest.mark.parametrize("width, wanted", [(40, 6), (5, 16)])
def test_whitening_matches_a_whole_decomposition(spark, width, wanted):
    rng = np.random.default_rng(3)
    spread = np.linspace(1, 3, width)
    rows = [(i, [float(x) for x in rng.normal(size=width) * spread]) for i in range(400)]
    rows += [rows[0]] * 300 + [(None, rows[1][1]), (5, rows[9][1])]
    odd = [(901, None), (902, []), (903, [1.0] * (width + 1)), (904, [NAN] * width), (905, [INF] * width), (906, [None] * width)]
    found = whitening.whiten(_frame(spark, rows + odd), wanted).collect()
    fit = np.unique([_codes(v) for _, v in rows], axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    shown = min(width, wanted)
    assert len(found) == shown * len(rows)
    by_id = {i: np.array(_codes(v)) for i, v in rows[:400] if i != 5}
    signs = {}
    for r in found:
        if r["vec_id"] not in by_id:
            continue
        k, code = r["component"], by_id[r["vec_id"]]
        plain = (code - fit.mean(0)) @ axes[:, -k] / math.sqrt(values[-k])
        sign = signs.setdefault(k, math.copysign(1, plain * r["whitened"]))
        assert r["whitened"] * sign == pytest.approx(plain, abs=1e-8)
        assert r["explained"] == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        assert r["n"] == len(fit) and r["identity_error"] < 1e-9
        assert r["deviation"] == int(((len(fit) * code - fit.sum(0)) ** 2).sum())


def test_whitening_without_variance(spark):
    found = whitening.whiten(_frame(spark, [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, [0.5, 1.0])])).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in found] == [(1, 0, None, 0.0)] * 6
    line = whitening.whiten(_frame(spark, [(1, [0.5, 1.0]), (2, [1.5, 1.0])])).collect()
    assert sorted((r["component"], r["whitened"] and abs(round(r["whitened"], 9))) for r in line) == [(1, 1), (1, 1), (2, None), (2, None)]
    assert whitening.whiten(_frame(spark, [(1, None)])).collect() == []
