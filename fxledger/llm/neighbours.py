"""Approximate nearest neighbours by largest inner product.

Vectors are projected onto a few random normal directions, in which a
distance is spread as chi-square around the true one. Blocks of candidates are
indexed by a kd-tree over the projections; a query visits leaves in the order
of their projected distance, verifies their vectors in full, and stops when the
chi-square test says that whatever is left is unlikely to be nearer.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.llm.tables import map_batches, written

DIRECTIONS = 8


def chi_square(x: np.ndarray, degrees: int) -> np.ndarray:
    """Chi-square distribution function for an even number of degrees."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half ** i / math.factorial(i) for i in range(degrees // 2))


def kd_leaves(points: np.ndarray, size: int) -> list[np.ndarray]:
    """Rows of each leaf: split at the median of the widest direction."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        p = points[rows]
        order = np.argsort(p[:, np.argmax(np.ptp(p, 0))], kind="stable")
        open_ += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


class Nearest:
    """The ``k`` best candidates so far of a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, longest: float, confidence: float):
        self.ids, self.vectors, self.confidence, self.longest = ids, vectors, confidence, longest
        self.best = np.full((len(ids), k), np.iinfo("int64").max)
        self.scores = np.full((len(ids), k), -np.inf)
        self.directions = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, DIRECTIONS))
        self.projected = vectors @ self.directions[:-1]
        self.squares = (vectors ** 2).sum(1)

    def search(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 256) -> None:
        """Look through one block of candidates. A last coordinate gives all
        candidates the same length, so that a larger inner product is a
        smaller distance."""
        rest = np.sqrt(np.maximum(0, self.longest ** 2 - (vectors ** 2).sum(1)))
        points = vectors @ self.directions[:-1] + rest[:, None] * self.directions[-1]
        leaves = kd_leaves(points, leaf)
        low, high = (np.array([f(points[r], 0) for r in leaves]) for f in (np.min, np.max))
        away = np.stack([(np.maximum(0, np.maximum(a - self.projected, self.projected - z)) ** 2).sum(1) for a, z in zip(low, high, strict=True)], 1)
        order = np.argsort(away, axis=1, kind="stable")
        active = np.arange(len(self.ids))
        for nth in range(len(leaves)):
            next_ = order[active, nth]
            distance = self.squares[active] + self.longest ** 2 - 2 * self.scores[active, -1]
            with np.errstate(divide="ignore", invalid="ignore"):
                ratio = np.where(distance > 0, away[active, next_] / distance, np.inf)
            go_on = ~np.isfinite(distance) | (chi_square(np.where(np.isfinite(ratio), ratio, 1e9), DIRECTIONS) < self.confidence)
            active, next_ = active[go_on], next_[go_on]
            if not len(active):
                break
            by_leaf = np.argsort(next_, kind="stable")
            for queries in np.split(active[by_leaf], np.flatnonzero(np.diff(next_[by_leaf])) + 1):
                rows = leaves[order[queries[0], nth]]
                self._verify(queries, ids[rows], vectors[rows])

    def _verify(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        # einsum sums every pair in the same order, so equal vectors tie exactly.
        scores = np.einsum("qd,nd->qn", self.vectors[queries], vectors)
        scores[self.ids[queries][:, None] == ids] = -np.inf
        better = (scores >= self.scores[queries, -1:]).any(1)
        queries, scores = queries[better], scores[better]
        scores = np.concatenate([self.scores[queries], scores], 1)
        ids = np.concatenate([self.best[queries], np.broadcast_to(ids, (len(queries), len(ids)))], 1)
        ids[scores == -np.inf] = np.iinfo("int64").max
        k = self.best.shape[1]
        first = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.best[queries] = np.take_along_axis(ids, first, 1)
        self.scores[queries] = np.take_along_axis(scores, first, 1)


def _packed(vectors: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """Blocks of about ``size`` vectors, one row each: ids and matrix (binary)."""
    count = vectors.count()
    blocks = -(-count // size) or 1
    parts = vectors.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    return parts.groupBy(name).agg(F.collect_list(F.struct("vec_id", "vector")).alias(f"{name}_rows")), blocks


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, confidence: float = 0.98, block: int = 8192, lanes: int = 32) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` by inner product.

    Both hold vec_id and embedding. A candidate with the query's own vec_id is
    left out. Returns query_id, rank (from 1, ties to the smaller vec_id),
    vec_id and score (inner product in double precision); fewer than ``k`` rows
    if there are fewer candidates. Vectors that are null, zero, of another length
    than the longest, or hold nulls, NaN or infinities take no part, rows
    that repeat a vec_id count once, and empty tables give no rows.
    ``confidence``: the chi-square test's, a lower bound for the expected recall.
    """
    def valid(df: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return df.select(F.col("vec_id").cast("long"), v.alias("vector")).where("vec_id is not null").where(fine)

    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows = written(valid(vectors).withColumn("length", length), "vectors")
    size, longest = rows.agg(F.max(F.size("vector")), F.max("length")).first()
    same = F.size("vector") == F.lit(size or 0)
    candidates, _ = _packed(rows.where(same).drop("length").dropDuplicates(["vec_id"]), "candidates", block)
    asked, query_blocks = _packed(valid(queries).where(same).dropDuplicates(["vec_id"]), "queries", block)

    # Each block of queries meets each block of candidates once; a lane keeps the
    # best of its share, so the output grows with the queries alone.
    each = candidates.withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).withColumn("lane", F.pmod("candidates", F.lit(lanes)))
    meetings = each.join(asked, "queries").repartition("queries", "lane").select("queries", "queries_rows", "candidates_rows")

    def matrix(cell) -> tuple[np.ndarray, np.ndarray]:
        items = cell.values
        return items.field("vec_id").to_numpy(), items.field("vector").flatten().to_numpy().reshape(len(items), -1)

    def search(batches):
        open_: dict[int, Nearest] = {}
        for b in batches:
            for number, own, others in zip(b["queries"].to_pylist(), b["queries_rows"], b["candidates_rows"], strict=True):
                if number not in open_:
                    open_[number] = Nearest(*matrix(own), k, longest, confidence)
                open_[number].search(*matrix(others))
        for found in open_.values():
            some = found.scores > -np.inf
            yield {"query_id": np.repeat(found.ids, some.sum(1)), "vec_id": found.best[some], "score": found.scores[some]}

    best = map_batches(meetings, search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
