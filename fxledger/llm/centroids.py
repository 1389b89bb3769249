"""Exact k-means over a large table of vectors, with heap-ordered bounds.

How far a vector is from changing its cluster is the gap between its distance
to the second-nearest centroid and that to its own. Centroids that move eat
into the gaps of a whole cluster alike, so each cluster keeps one running sum
of that drift, and a heap of the gaps, each raised by the sum at its entry. A round
takes from the heap what the sum has reached and measures only those vectors.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.tables import map_batches, written
from fxledger.session import Reused

#: Largest component, after scaling: squared distances of up to 500 of them fit a long.
LARGEST = 1 << 26
HEAPS = "block long, owner binary, row binary, gap binary, changed binary, sums binary"


def measure(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (ties: smaller number) and the gap to the second-nearest, rounded down."""
    squares = ((vectors ** 2).sum(1)[:, None] - 2 * (vectors @ centroids.T)) + (centroids ** 2).sum(1)
    own = squares.argmin(1)
    near = np.sqrt(np.take_along_axis(squares, own[:, None], 1)[:, 0])
    if len(centroids) == 1:
        return own, np.full(len(own), np.inf)
    second = np.sqrt(np.partition(squares, 1, axis=1)[:, 1])
    return own, (second - near) - 1e-12 * (second + near)


def rescan(vectors: np.ndarray, heap: tuple[np.ndarray, ...] | None, centroids: np.ndarray, drift: np.ndarray):
    """Measure the vectors whose gap has expired.

    ``heap``: owner, row and gap of each vector, in this order: an ascending
    stretch for each cluster, which is a heap whose expired part lies in front.
    Returns the new heap and, of the vectors measured, rows, old and new owners.
    """
    if heap is None:
        rows = np.arange(len(vectors))
        old, kept = np.full(len(rows), -1), (rows[:0], rows[:0], np.empty(0))
    else:
        owner, row, gap = heap
        ends = np.searchsorted(owner, np.arange(len(centroids) + 1))
        expired = [a + np.arange(np.searchsorted(gap[a:z], d, "right")) for a, z, d in zip(ends[:-1], ends[1:], drift, strict=True)]
        popped = np.concatenate(expired)
        rows, old, kept = row[popped], owner[popped], tuple(np.delete(x, popped) for x in heap)
    new, gap = measure(vectors[rows], centroids)
    owner, row, gap = (np.concatenate(x) for x in zip(kept, (new, rows, gap + drift[new]), strict=True))
    order = np.lexsort((gap, owner))
    return (owner[order], row[order], gap[order]), rows, old, new


def _pack(vectors: DataFrame, block: int) -> DataFrame:
    """Blocks of at most ``block`` vectors: their ids and components as binary."""
    def pack(batches):
        for b in batches:
            ids, flat = b["vec_id"].to_numpy(zero_copy_only=False), b["vector"].flatten().to_numpy().astype("int32").reshape(len(b["vec_id"]), -1)
            for i in range(0, len(ids), block):
                yield {"ids": [ids[i:i + block].tobytes()], "vectors": [flat[i:i + block].tobytes()]}

    packed = map_batches(vectors.select("vec_id", "vector"), pack, "ids binary, vectors binary")
    return written(packed.select(F.monotonically_increasing_id().alias("block"), "*"), "vector-blocks")


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024,
                    salt: str = "3:", block: int = 4096) -> DataFrame:
    """Cluster of every vector after ``rounds`` of Lloyd's algorithm in whole numbers.

    ``vectors`` holds vec_id and embedding; each component x becomes
    floor(``scale`` * x). The first centroids are the ``k`` vectors with the
    smallest SHA-256 of ``salt`` and vec_id. Each round assigns all vectors to the
    nearest centroid (ties: smaller number) and moves centroids to the floor of
    their vectors' mean; one without vectors stays. Then all are assigned once more.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and
    centroid_sha256. Vectors that are null, have another length than
    ``dimensions``, hold a null, NaN or infinity, or exceed 2**26 after scaling
    take no part, nor do rows without vec_id. Rows that repeat a vec_id count
    each; with fewer vectors than ``k`` there are fewer clusters; an empty table
    gives no rows. Other columns are ignored.
    """
    v = F.col("embedding").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) * scale <= LARGEST))
    whole = vectors.select(F.col("vec_id").cast("long"), v.alias("embedding")).where("vec_id is not null").where(
        F.size("embedding") == dimensions).where(fine).select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("vector"))
    first = whole.orderBy(F.sha2(F.concat(F.lit(salt), F.col("vec_id").cast("string")), 256), "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], "int64").reshape(len(first), dimensions)
    k = len(first)
    sums, drift = np.zeros((k, dimensions + 1), object), np.zeros(k)

    with Reused() as reused:
        # Blocks are dealt to tasks once and stay there; only heaps move.
        blocks = reused.keep(_pack(whole, block).repartition("block"))
        heaps = None
        for nth in range(rounds + 1 if k else 0):
            heaps = written(_settled(blocks, heaps, centroids, drift), "heaps")
            if nth == rounds:
                break
            for place, total in _totals(heaps, sums.shape).collect():
                sums[divmod(place, dimensions + 1)] += int(total)
            counts = sums[:, -1:]
            moved = np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids).astype("int64")
            steps = np.sqrt(((moved - centroids) ** 2).sum(1).astype("float64"))
            others = np.array([np.delete(steps, c).max(initial=0) for c in range(k)])
            centroids, drift = moved, drift + (steps + others) * (1 + 1e-12)
        found = written(_distances(blocks, heaps, centroids), "clusters")

    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = found.agg(F.sum("distance").alias("inertia"))
    hashes = [(c, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for c, x in enumerate(centroids.tolist())]
    per_cluster = inertia.join(found.sparkSession.createDataFrame(hashes, "cluster int, centroid_sha256 string"), "cluster").join(F.broadcast(total))
    return found.join(F.broadcast(per_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _with_heaps(blocks: DataFrame, heaps: DataFrame | None) -> DataFrame:
    if heaps is None:
        empty = F.lit(None).cast("binary")
        return blocks.select("*", empty.alias("owner"), empty.alias("row"), empty.alias("gap"))
    return blocks.join(heaps.select("block", "owner", "row", "gap").hint("shuffle_hash"), "block")


def _vectors(binary, dimensions: int) -> np.ndarray:
    return np.frombuffer(binary.as_buffer(), "int32").reshape(-1, dimensions).astype("int64")


def _heap(owner, row, gap) -> tuple[np.ndarray, ...] | None:
    if not owner.is_valid:
        return None
    return tuple(np.frombuffer(x.as_buffer(), kind).astype(wide) for x, kind, wide in ((owner, "int32", "int64"), (row, "int32", "int64"), (gap, "float64", "float64")))


def _settled(blocks: DataFrame, heaps: DataFrame | None, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """The heaps after a round, and what the vectors that changed their cluster
    add to and take from each cluster's sum (last column: their number)."""
    k, dimensions = centroids.shape

    def settle(batches):
        for b in batches:
            for block, packed, *parts in zip(b["block"].to_pylist(), b["vectors"], b["owner"], b["row"], b["gap"], strict=True):
                x = _vectors(packed, dimensions)
                heap, rows, old, new = rescan(x, _heap(*parts), centroids, drift)
                moved = old != new
                one = np.concatenate([x[rows[moved]], np.ones((moved.sum(), 1), "int64")], 1)
                sums = np.zeros((k, dimensions + 1), "int64")
                np.add.at(sums, new[moved], one)
                left = old[moved] >= 0
                np.subtract.at(sums, old[moved][left], one[left])
                changed = np.flatnonzero(sums.any(1))
                yield {"block": [block], "owner": [heap[0].astype("int32").tobytes()], "row": [heap[1].astype("int32").tobytes()],
                       "gap": [heap[2].tobytes()], "changed": [changed.astype("int32").tobytes()], "sums": [sums[changed].tobytes()]}

    return map_batches(_with_heaps(blocks, heaps), settle, HEAPS)


def _totals(heaps: DataFrame, shape: tuple[int, int]) -> DataFrame:
    """Changes of all blocks added up: place in the table of sums, and total."""
    def add(batches):
        sums = np.zeros(shape, "int64")
        for b in batches:
            for changed, part in zip(b["changed"], b["sums"], strict=True):
                sums[np.frombuffer(changed.as_buffer(), "int32")] += np.frombuffer(part.as_buffer(), "int64").reshape(-1, shape[1])
        places = np.flatnonzero(sums)
        yield {"place": places, "total": sums.ravel()[places]}

    return map_batches(heaps.select("changed", "sums"), add, "place long, total long").groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")))


def _distances(blocks: DataFrame, heaps: DataFrame | None, centroids: np.ndarray) -> DataFrame:
    dimensions = centroids.shape[1]

    def measured(batches):
        for b in batches:
            for ids, packed, *parts in zip(b["ids"], b["vectors"], b["owner"], b["row"], b["gap"], strict=True):
                owner, row, _ = _heap(*parts)
                x = _vectors(packed, dimensions)[row]
                yield {"vec_id": np.frombuffer(ids.as_buffer(), "int64")[row], "cluster": owner, "distance": ((x - centroids[owner]) ** 2).sum(1)}

    return map_batches(_with_heaps(blocks, heaps), measured, "vec_id long, cluster int, distance long")
