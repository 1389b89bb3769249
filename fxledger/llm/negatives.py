"""Hard negatives for contrastive training: vectors of another label that come
close to an anchor, but not as close as one of its positives.

Blocks of candidates are indexed by cover trees. A further coordinate gives all
candidates of a block the same length, so that they lie on a sphere and an inner
product only depends on an angle. A node's covering radius then bounds the inner
products below it: nodes outside a query's window of scores, or below what it has
found already, are skipped, the most promising are opened first, and leaves are
checked exactly.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.llm.tables import map_batches, written

NONE = np.iinfo("int64").min
#: Largest component after scaling: inner products of up to 1024 of them fit a long.
LARGEST = 1 << 26
#: Queries that one task holds at a time.
HELD = 1 << 16


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, by the fast float product where it is exact."""
    top = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if top < 1 << 53:
        return (a.astype("float64") @ b.T.astype("float64")).astype("int64")
    return a @ b.T


class CoverTree:
    """Vectors in nested balls, each level's half as wide as the one above."""

    def __init__(self, vectors: np.ndarray, leaf: int = 64):
        squares = (vectors.astype("float64") ** 2).sum(1)
        self.length = float(np.sqrt(squares.max(initial=0))) or 1.0
        rest = np.sqrt(np.maximum(0, self.length ** 2 - squares))
        self.points = np.concatenate([vectors, rest[:, None]], 1) / self.length
        # Of each node: centre, covering angle, rows below it, children (none: a leaf).
        self.centre, self.radius, self.rows, self.children = [], [], [], []
        rows = np.arange(len(vectors))
        angles = self._angles(0, rows)
        self._add(0, angles.max(initial=0), rows)
        level = [(0, float(angles.max(initial=0)))]
        while level:
            below = []
            for node, width in level:
                if len(self.rows[node]) > leaf and self.radius[node] > 1e-6:
                    balls = self._split(self.rows[node], width / 2)
                    self.children[node] = [self._add(*b) for b in balls]
                    below += [(child, width / 2) for child in self.children[node]]
            level = below

    def _angles(self, centre: int, rows: np.ndarray) -> np.ndarray:
        return np.arccos(np.clip(self.points[rows] @ self.points[centre], -1, 1))

    def _add(self, centre: int, radius: float, rows: np.ndarray) -> int:
        self.centre.append(centre)
        self.radius.append(radius)
        self.rows.append(rows)
        self.children.append([])
        return len(self.centre) - 1

    def _split(self, rows: np.ndarray, width: float) -> list[tuple[int, float, np.ndarray]]:
        """Balls of ``width`` that cover ``rows``. Rows too far apart for that
        to pay, as in many dimensions, come as one leaf."""
        balls, left = [], rows
        while len(left):
            angles = self._angles(left[0], left)
            inside = angles <= width
            inside[0] = True
            balls.append((int(left[0]), float(angles[inside].max()), left[inside]))
            left = left[~inside]
            if len(balls) >= 16 and len(rows) - len(left) < 4 * len(balls):
                return balls + [(int(left[0]), float(self._angles(left[0], left).max()), left)] if len(left) else balls
        return balls


class Search:
    """The ``k`` best candidates so far of each query: largest inner product
    within [low, high], ties to the smaller id."""

    def __init__(self, anchors: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray, vectors: np.ndarray, k: int, same_label: bool):
        self.anchors, self.labels, self.high, self.vectors, self.k, self.same = anchors, labels, high, vectors, k, same_label
        self.floor = low.copy()
        self.scores = np.full((len(anchors), k), NONE)
        self.ids = np.full((len(anchors), k), np.iinfo("int64").max)
        self.lengths = np.sqrt((vectors.astype("float64") ** 2).sum(1))
        self.units = vectors / np.maximum(self.lengths, 1)[:, None]

    def look_through(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, at_once: int = 2048) -> None:
        tree = CoverTree(vectors)
        for i in range(0, len(self.anchors), at_once):
            self._descend(tree, ids, labels, vectors, np.arange(i, min(i + at_once, len(self.anchors))))

    def _bounds(self, tree: CoverTree, nodes: list[int], queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Smallest and largest inner product of each query with anything in each node."""
        centres, radii = tree.points[[tree.centre[n] for n in nodes], :-1], np.array([tree.radius[n] for n in nodes])
        angles = np.arccos(np.clip(self.units[queries] @ centres.T, -1, 1))
        scale = (np.maximum(self.lengths[queries], 1) * tree.length)[:, None]
        # Rounding near an angle of zero is worth up to 1e-7 of the scale.
        return (np.cos(np.minimum(np.pi, angles + radii)) - 1e-7) * scale, (np.cos(np.maximum(0, angles - radii)) + 1e-7) * scale

    def _descend(self, tree: CoverTree, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, queries: np.ndarray) -> None:
        order = count()
        open_ = []

        def enter(nodes: list[int], queries: np.ndarray) -> None:
            least, most = self._bounds(tree, nodes, queries)
            for n, node in enumerate(nodes):
                fits = (most[:, n] >= self.floor[queries]) & (least[:, n] <= self.high[queries])
                if fits.any():
                    heapq.heappush(open_, (-most[fits, n].max(), next(order), node, queries[fits], most[fits, n]))

        enter([0], queries)
        while open_:
            *_, node, queries, most = heapq.heappop(open_)
            queries = queries[most >= self.floor[queries]]
            if not len(queries):
                continue
            if tree.children[node]:
                enter(tree.children[node], queries)
            else:
                rows = tree.rows[node]
                self._verify(queries, ids[rows], labels[rows], vectors[rows])

    def _verify(self, queries: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = products(self.vectors[queries], vectors)
        fits = ((self.labels[queries][:, None] == labels) == self.same) & (self.anchors[queries][:, None] != ids) & (scores <= self.high[queries][:, None])
        scores = np.where(fits, scores, NONE)
        floor = self.floor[queries]
        if len(ids) > self.k:
            floor = np.maximum(floor, np.partition(scores, -self.k, axis=1)[:, -self.k])
        at, row = np.nonzero(fits & (scores >= floor[:, None]))
        touched = np.unique(at)
        held = self.scores[queries[touched]] > NONE
        query = np.concatenate([queries[at], np.repeat(queries[touched], held.sum(1))])
        score = np.concatenate([scores[at, row], self.scores[queries[touched]][held]])
        id_ = np.concatenate([ids[row], self.ids[queries[touched]][held]])
        order = np.lexsort((id_, -score, query))
        query, score, id_ = query[order], score[order], id_[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < self.k
        self.scores[query[best], place[best]], self.ids[query[best], place[best]] = score[best], id_[best]
        self.floor[queries] = np.maximum(self.floor[queries], self.scores[queries, -1])


def _packed(df: DataFrame, size: int, name: str) -> DataFrame:
    """Blocks of at most ``size`` rows, each column as binary: whole numbers and the vector."""
    columns = [c for c in df.columns if c != "vector"]

    def pack(batches):
        for b in batches:
            n = len(b["vector"])
            flat = b["vector"].flatten().to_numpy().reshape(n, -1)
            for i in range(0, n, size):
                yield {c: [b[c].to_numpy(zero_copy_only=False)[i:i + size].astype("int64").tobytes()] for c in columns} | {"vector": [flat[i:i + size].astype("int32").tobytes()]}

    packed = map_batches(df, pack, ", ".join(f"{c} binary" for c in df.columns))
    return written(packed.select(F.monotonically_increasing_id().alias("block"), "*"), name)


def _best(queries: DataFrame, blocks: DataFrame, k: int, same_label: bool, dimensions: int, lanes: int) -> DataFrame:
    """(query, id, score) of the ``k`` best candidates in each query's window.

    Every group of queries goes once to each of ``lanes`` tasks and stays there,
    while the candidates of that lane pass by.
    """
    groups = _packed(queries.repartition(queries.count() // HELD + 1), HELD, "query-groups")
    number = [r["block"] for r in groups.select("block").collect()]
    every = F.explode(F.array(*map(F.lit, number)).cast("array<long>"))
    lane = F.pmod(F.xxhash64("block"), F.lit(lanes))
    asked = groups.select(F.col("block").alias("group"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1))).alias("lane"), F.lit(0).alias("kind"),
                          F.struct("query", "anchor", "label", "low", "high", "vector").alias("asked"))
    given = blocks.select(every.alias("group"), lane.alias("lane"), F.lit(1).alias("kind"), F.struct("id", "label", "vector").alias("given"))
    both = asked.unionByName(given, allowMissingColumns=True).repartition("group", "lane").sortWithinPartitions("group", "lane", "kind")

    def numbers(cell) -> dict[str, np.ndarray]:
        found = {f: np.frombuffer(cell[f].as_buffer(), "int32" if f == "vector" else "int64") for f in cell}
        return found | {"vector": found["vector"].reshape(-1, dimensions).astype("int64")}

    def result(query: np.ndarray, search: Search) -> dict:
        some = search.scores > NONE
        return {"query": np.repeat(query, some.sum(1)), "id": search.ids[some], "score": search.scores[some]}

    def search(batches):
        query = current = None
        for b in batches:
            for kind, asked, given in zip(b["kind"].to_pylist(), b["asked"], b["given"], strict=True):
                if kind == 0:
                    if current:
                        yield result(query, current)
                    q = numbers(asked)
                    query, current = q["query"], Search(q["anchor"], q["label"], q["low"], q["high"], q["vector"], k, same_label)
                else:
                    c = numbers(given)
                    current.look_through(c["id"], c["label"], c["vector"])
        if current:
            yield result(query, current)

    found = map_batches(both.select("kind", "asked", "given"), search, "query long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
                   scale: int = 256, block: int = 2048, lanes: int = 32) -> DataFrame:
    """Hard negatives of each of ``anchors`` for each of its nearest positives.

    ``vectors`` holds vec_id, embedding and label; ``anchors`` holds vec_id of some of them.
    Each component x becomes floor(``scale`` * x), and scores are inner products of these;
    larger scores come first, ties by smaller vec_id. An anchor's positives are
    its first ``positives`` other vectors of the same label. For each, the first
    ``negatives`` vectors of other labels are returned whose score is from
    ``window[0]`` to ``window[1]`` percent of the positive's: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without vec_id or label take no part, nor do vectors that are null or empty,
    hold a null, NaN or infinity, exceed 2**26 after scaling or differ in length from most.
    Of rows that repeat a vec_id, the one with the largest label, then vector, counts.
    An anchor without positives, a positive without negatives and an empty table give no rows.
    """
    v = F.col("embedding").cast("array<double>")
    fine = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) * scale <= LARGEST))
    rows = (vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long"), v.alias("v")).where("id is not null and label is not null and size(v) > 0").where(fine)
            .select("id", F.struct("label", F.transform("v", lambda x: F.floor(x * scale)).alias("vector")).alias("row")).groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*"))
    rows = written(rows, "labelled-vectors")
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    dimensions = usual["n"] if usual else 1
    rows = rows.where(F.size("vector") == dimensions)
    blocks = _packed(rows, block, "candidates")

    own = written(rows.join(anchors.select(F.col("vec_id").cast("long").alias("id")).distinct(), "id", "left_semi"), "anchors")
    everything = [F.lit(NONE + 1).alias("low"), F.lit(-(NONE + 1)).alias("high")]
    near = written(_best(own.select(F.col("id").alias("query"), F.col("id").alias("anchor"), "label", *everything, "vector"), blocks, positives, True, dimensions, lanes)
                   .select(F.monotonically_increasing_id().alias("pair"), F.col("query").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Whole-number bounds of the window: the first division rounds up, the second down.
    score = F.col("positive_score").cast("decimal(20,0)")
    asked = near.join(own, F.col("anchor_id") == F.col("id")).select(
        F.col("pair").alias("query"), F.col("anchor_id").alias("anchor"), "label", F.ceil(score * window[0] / 100).cast("long").alias("low"),
        F.floor(score * window[1] / 100).cast("long").alias("high"), "vector").where("low <= high")
    found = _best(asked, blocks, negatives, False, dimensions, lanes)
    return found.join(near, F.col("query") == F.col("pair")).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
