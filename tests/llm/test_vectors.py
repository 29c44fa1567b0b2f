"""Operators on embeddings against all pairs. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linecodex.llm import near_vectors, negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, place int"
ODD = [
    (900, None, 1),
    (901, [], 1),
    (902, [0.0] * 12, None),
    (903, [float("nan")] + [1.0] * 11, 2),
    (904, [float("inf")] * 12, 2),
    (905, [None] + [1.0] * 11, 2),
    (906, [1.0, 2.0], 3),
    (None, [1.0] * 12, 1),
]


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def clusters():
    """Near copies around some centres, exact copies of one vector, and strays."""
    r = np.random.default_rng(5)
    centres = r.normal(size=(12, 12))
    near = centres[r.integers(0, 6, 150)] * r.uniform(0.1, 9, (150, 1)) + r.normal(size=(150, 12)) * 0.35
    all_of = np.vstack([near, np.repeat(centres[6:7], 40, axis=0), r.normal(size=(60, 12)), -centres[:3]]).astype(np.float32)
    return [(int(i), v.tolist(), int(r.integers(0, 3))) for i, v in zip(r.permutation(800), all_of)]


@pytest.mark.parametrize("tile_values", [1 << 20, 12 * 40])
def test_near_vectors_equal_all_pairs(spark, clusters, monkeypatch, tile_values):
    monkeypatch.setattr(near_vectors, "TILE_VALUES", tile_values)
    monkeypatch.setattr(near_vectors, "_BLOCK", 16)
    got = {r[0]: tuple(r[1:]) for r in near_vectors.near_vectors(table(spark, clusters + ODD)).collect()}
    ids = np.array([c[0] for c in clusters])
    v = np.array([c[1] for c in clusters], np.float32).astype(np.float64)
    v /= np.linalg.norm(v, axis=1)[:, None]
    linked = v @ v.T >= 0.95
    group = ids.copy()
    for _ in ids:
        group = np.where(linked, group, 1000).min(axis=1)
    expected = {int(i): (int(n) - 1, int(g), bool(i == g)) for i, n, g in zip(ids, linked.sum(axis=1), group)}
    assert len(set(group)) < 150 and max(n for n, _, _ in expected.values()) >= 39
    assert got == expected | {i: (0, i, True) for i, _, _ in ODD}


def test_near_vectors_of_nothing(spark):
    assert near_vectors.near_vectors(table(spark, [])).count() == 0
    assert [tuple(r) for r in near_vectors.near_vectors(table(spark, ODD[:1])).collect()] == [(900, 0, 900, True)]


@pytest.mark.parametrize("largest", [300, 1 << 40])
@pytest.mark.parametrize("shape", [(1, 1, 1), (65, 64, 70), (130, 67, 33), (64, 200, 129)])
def test_strassen_is_exact(shape, largest):
    r = np.random.default_rng(1)
    n, k, m = shape
    a, b = r.integers(-largest, largest, (n, k)), r.integers(-300, 300, (k, m))
    assert np.array_equal(negatives.strassen(a, b), a @ b)


def plain_negatives(rows, is_anchor):
    rows = [(i, tuple(np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)), y) for i, v, y in rows]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = set()
    for i, v, y in rows:
        if not is_anchor(i):
            continue
        ranked = sorted((-dot(v, w), j, z) for j, w, z in rows if j != i)
        for p, j, _ in [r for r in ranked if r[2] == y][:5]:
            fits = [(-n, k) for n, k, z in ranked if z != y and 50 * -p <= 100 * -n <= 95 * -p]
            found |= {(i, j, rank, k, -p, n) for rank, (n, k) in enumerate(fits[:3], 1)}
    return found


@pytest.mark.parametrize("anchors,rows", [(2048, 16384), (7, 50)])
def test_hard_negatives_equal_all_pairs(spark, clusters, monkeypatch, anchors, rows):
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    monkeypatch.setattr(negatives, "ROWS", rows)
    monkeypatch.setattr(negatives, "SLICE", 16)
    given = table(spark, clusters + ODD + clusters[:20])  # some rows are repeated
    found = negatives.hard_negatives(given, F.col("vec_id") % 10 == 0).collect()
    expected = plain_negatives(clusters, lambda i: i % 10 == 0)
    assert len(found) == len(expected) > 100
    assert {tuple(r) for r in found} == expected


def test_hard_negatives_of_nothing(spark):
    anchor = F.col("vec_id") % 10 == 0
    assert negatives.hard_negatives(table(spark, []), anchor).count() == 0
    assert negatives.hard_negatives(table(spark, [(10, [1.0] * 4, 1), (3, [1.0] * 4, 2)]), anchor).count() == 0
