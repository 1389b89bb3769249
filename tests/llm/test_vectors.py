"""Clustering and hard negatives against brute force, over small made-up vectors."""

import hashlib
import math
import random
from collections import defaultdict

import pytest

from fxledger.llm import centroids, negatives

SCHEMA = "vec_id long, embedding array<float>, label int, distance string, rank string"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in loose groups, with copies, ties, outliers, odd rows and columns whose names clash."""
    r = random.Random(4)
    middles = [[r.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    out = [(i, [x + r.gauss(0, .3) for x in r.choice(middles)], r.randrange(3), "d", "r") for i in range(700)]
    out += [(i, out[i % 3][1], r.randrange(3), "d", "r") for i in range(700, 900)]
    out += [(900, [0.0] * 6, 1, None, None), (901, [500.0] + [0.0] * 5, 1, None, None), (902, None, 1, None, None), (903, [], 1, None, None), (904, [1.0] * 5, 1, None, None),
            (905, [1.0] * 5 + [None], 1, None, None), (906, [math.nan] * 6, 1, None, None), (907, [math.inf] * 6, 1, None, None), (908, [1e30] * 6, 1, None, None),
            (None, [1.0] * 6, 1, None, None), (910, [1.0] * 6, None, None, None)]
    return out


def usable(row):
    return row[0] is not None and row[1] is not None and len(row[1]) == 6 and all(x is not None and abs(x) < 1e6 for x in row[1])


def whole(df, scale):
    """Vectors as stored (single precision), in whole numbers."""
    return {x["vec_id"]: [math.floor(c * scale) for c in x["embedding"]] for x in df.collect() if usable(x)}


def lloyd(vectors, k, rounds, salt):
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"{salt}{i}".encode()).hexdigest())[:k]
    places = [vectors[i] for i in ids]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for nth in range(rounds + 1):
        owner = {i: min(range(len(places)), key=lambda c: (distance(v, places[c]), c)) for i, v in vectors.items()}
        if nth == rounds:
            return {i: (c, distance(vectors[i], places[c])) for i, c in owner.items()}, places
        members = defaultdict(list)
        for i, c in owner.items():
            members[c].append(vectors[i])
        places = [[sum(x) // len(x) for x in zip(*members[c], strict=True)] if members[c] else p for c, p in enumerate(places)]


@pytest.mark.parametrize("k,rounds", [(7, 9), (1, 2), (3, 0)])
def test_clusters_equal_plain_lloyd(spark, rows, k, rounds):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = centroids.cluster_vectors(df, k, rounds, dimensions=6, scale=100, salt="s", block=100).collect()
    want, places = lloyd(whole(df, 100), k, rounds, "s")
    assert {x["vec_id"]: (x["cluster"], x["distance"]) for x in found} == want and len(found) == len(want)
    for x in found:
        assert x["cluster_inertia"] == sum(d for c, d in want.values() if c == x["cluster"])
        assert x["inertia"] == sum(d for _, d in want.values())
        assert x["centroid_sha256"] == hashlib.sha256(",".join(map(str, places[x["cluster"]])).encode()).hexdigest()


def test_few_and_repeated_vectors(spark):
    df = spark.createDataFrame([(1, [0.0]), (1, [0.0]), (1, [4.0]), (2, [9.0])], "vec_id long, embedding array<double>")
    found = centroids.cluster_vectors(df, 8, 3, dimensions=1, scale=1).collect()
    assert sorted((x["vec_id"], x["distance"]) for x in found) == [(1, 0), (1, 0), (1, 0), (2, 0)]
    assert centroids.cluster_vectors(df.limit(0), dimensions=1).count() == 0


def test_bounds_spare_most_vectors():
    """Two far groups: once settled, no gap expires."""
    import numpy as np
    x = np.concatenate([np.arange(100), np.arange(1000, 1100)])[:, None]
    places = np.array([[50], [1050]])
    heap, rows, _, new = centroids.rescan(x, None, places, np.zeros(2))
    assert len(rows) == 200 and (new == (x[:, 0] > 500)).all()
    _, rows, _, _ = centroids.rescan(x, heap, places + 1, np.full(2, 2.0))
    assert len(rows) == 0


def plain_negatives(rows, anchors, positives, negatives_, window):
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1], strict=True))
    out = set()
    for a in anchors:
        ranked = sorted((-score(a, b), b) for b in rows if b != a)
        for s, p in [x for x in ranked if rows[x[1]][0] == rows[a][0]][:positives]:
            fits = [(n, b) for n, b in ranked if rows[b][0] != rows[a][0] and window[0] * -s <= 100 * -n <= window[1] * -s]
            out |= {(a, p, i + 1, b, -s, -n) for i, (n, b) in enumerate(fits[:negatives_])}
    return out


@pytest.mark.parametrize("scale,block", [(50, 64), (50, 2048), (3_000_000, 300)])
def test_negatives_equal_brute_force(spark, rows, scale, block):
    if scale > 50:
        # Products beyond 2**53, where floats are not exact.
        rows = [x for x in rows if not usable(x) or max(map(abs, x[1])) < 20]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    labels = {x[0]: x[2] for x in rows}
    known = {i: (labels[i], v) for i, v in whole(df, scale).items() if labels[i] is not None}
    anchors = df.where("vec_id % 20 = 0")
    found = negatives.mine_negatives(df, anchors, 4, 3, (50, 95), scale, block, lanes=3)
    want = plain_negatives(known, [i for i in known if i % 20 == 0], 4, 3, (50, 95))
    assert found.count() == len(want) > 100 and {tuple(x) for x in found.collect()} == want


def test_negatives_of_few_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [0.75, 1.0], 2), (3, [0.0, 1.0], 2)], "vec_id long, embedding array<double>, label int")
    found = negatives.mine_negatives(df, df, scale=4)
    assert {tuple(x) for x in found.collect()} == {(1, 2, 1, 3, 16, 12), (2, 1, 1, 3, 16, 12)}
    assert negatives.mine_negatives(df.limit(0), df).count() == negatives.mine_negatives(df, df.limit(0)).count() == 0
