"""Best-fit packing: documents cut into pieces and packed into as few
fixed-length training sequences as can be found.

Only the number of pieces of each length matters to the packing, and there are
at most ``capacity`` lengths, so the bins are planned on that histogram: bin
completion fills a bin around the largest open piece, tries undominated
fillings first, and repeats each filling as often as the counts allow. Pieces
then find their place by their rank within their length, which is computed
block by block, so no length is ever gathered in one task.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.llm.tables import map_batches, written
from fxledger.llm.tokens import encoder

Filling = tuple[tuple[int, int], ...]  # (length, how often) in one bin


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, Filling]]:
    """Best-fit decreasing over a histogram: (bins alike, their filling)."""
    open_bins: dict[int, list[list]] = {}  # room left -> [bins alike, filling]
    room_left = 0  # bit r is set if a bin with room r is open
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            fits = room_left >> size
            if not fits:
                each = min(left, capacity // size)
                groups = [[left // each, ()]]
                room, take = capacity, each
            else:
                room = size + ((fits & -fits).bit_length() - 1)
                groups = open_bins.pop(room)
                room_left &= ~(1 << room)
                take = room // size
            kept = []
            for bins, filling in groups:
                full = min(bins, left // take)
                parts = [(full, take)]
                if full < bins and 0 < left - full * take < take:
                    parts.append((1, left - full * take))
                for n, k in parts:
                    if n:
                        left -= n * k
                        bins -= n
                        open_bins.setdefault(room - k * size, []).append([n, (*filling, (size, k))])
                        room_left |= 1 << (room - k * size)
                if bins and fits:
                    kept.append([bins, filling])
            if kept:
                open_bins.setdefault(room, []).extend(kept)
                room_left |= 1 << room
    return [(n, filling) for groups in open_bins.values() for n, filling in groups]


def _fillings(counts: dict[int, int], room: int, capacity: int, most: int) -> list[tuple[int, ...]]:
    """Undominated fillings of ``room``, least waste first, up to ``most``.

    A single piece as large as the room dominates all else. Otherwise pairs
    that fill it, then triples, then the single piece and the pair that come
    closest; a smaller piece never replaces a larger one that fits as well.
    """
    if counts.get(room):
        return [(room,)]
    sizes = mirrored = 0
    for s in counts:
        sizes |= 1 << s
        mirrored |= 1 << (capacity - s)

    def pair(total: int) -> tuple[int, int] | None:
        both = sizes & (mirrored >> (capacity - total)) & ((1 << (total + 1)) - 1)
        while both:
            a = both.bit_length() - 1
            if a != total - a or counts[a] > 1:
                return a, total - a
            both ^= 1 << a
        return None

    found: list[tuple[int, ...]] = []
    for waste in range(room):
        total = room - waste
        if waste and counts.get(total):
            found.append((total,))
            break  # it dominates every filling that wastes more
        if two := pair(total):
            found.append(two)
        for a in sorted((s for s in counts if s < total), reverse=True)[:most]:
            if len(found) < most and (two := pair(total - a)) and all(counts[x] >= n for x, n in Counter((a, *two)).items()):
                found.append((a, *two))
        if len(found) >= most:
            break
    return found[:most] or [()]


def complete_bins(counts: dict[int, int], capacity: int, nodes: int = 100, branches: int = 3) -> list[tuple[int, Filling]]:
    """Bin completion by branch and bound: (bins alike, their filling).

    ``counts``: pieces of each length from 1 to ``capacity``. Each node fills
    bins around the largest open piece. The best-fit packing of what is left
    gives the incumbent; a node whose bins so far and waste bound for the rest
    can't beat it is cut. The search ends when the incumbent meets the bound or
    after ``nodes`` nodes, so every piece always has a place.
    """
    counts = {s: n for s, n in counts.items() if n}
    least = lambda c: max(-(-sum(s * n for s, n in c.items()) // capacity), sum(n for s, n in c.items() if 2 * s > capacity))
    used = lambda plan: sum(n for n, _ in plan)
    best, goal = best_fit(counts, capacity), least(counts)
    stack = [(counts, [])]
    while stack and nodes and used(best) > goal:
        nodes -= 1
        left, done = stack.pop()
        if used(done) + least(left) >= used(best):
            continue
        if used(plan := done + best_fit(left, capacity)) < used(best):
            best = plan
        if not left:
            continue
        size = max(left)
        rest = left | {size: left[size] - 1}
        rest = {s: n for s, n in rest.items() if n}
        for extra in reversed(_fillings(rest, capacity - size, capacity, branches)):
            filling = Counter((size, *extra))
            times = min(left[s] // k for s, k in filling.items())
            after = {s: m for s, n in left.items() if (m := n - times * filling.get(s, 0))}
            stack.append((after, [*done, (times, tuple(filling.items()))]))
    return best


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``capacity``.

    A null text counts as empty and gives one piece holding ``end_id``.
    Columns: doc_id, piece, start, length, ids_crc32 and, if asked for, ids
    (little-endian unsigned 32-bit).
    """
    end, width = int(end_id).to_bytes(4, "little"), 4 * capacity

    def cut(batches):
        encode = encoder(tokenizer).encode
        for b in batches:
            out = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
            for doc, text in zip(b["doc_id"].to_pylist(), b["text"], strict=True):
                ids = encode(text.as_py()) + end
                for i in range(0, len(ids), width):
                    part = ids[i:i + width]
                    for k, v in zip(out, (doc, i // width, i // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else b""), strict=True):
                        out[k].append(v)
            yield out

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns the pieces of ``tokenized_pieces`` with sequence_id and offset, the
    place of the piece in its sequence. Documents no longer than ``capacity``
    stay whole. Repeated rows are packed as often as they occur, null and
    empty texts as a single end id; an empty table gives no rows. Further
    columns of ``docs`` are ignored.
    """
    pieces = written(tokenized_pieces(docs, tokenizer, capacity, end_id, keep_ids).withColumn("block", F.spark_partition_id()), "pieces")
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    runs, first_bin, taken = [], 0, Counter()
    for bins, filling in complete_bins(histogram, capacity):
        offset = 0
        for size, k in filling:
            runs.append((size, taken[size], k, first_bin, offset))
            taken[size] += k * bins
            offset += k * size
        first_bin += bins
    size, rank, each, bin_, offset = np.array(sorted(runs), "int64").reshape(-1, 5).T
    starts = size << 48 | rank  # ranks stay far below 2**48

    def place(batches):
        for b in batches:
            length, at = b["length"].to_numpy(zero_copy_only=False), b["rank"].to_numpy(zero_copy_only=False)
            run = np.searchsorted(starts, length << 48 | at, "right") - 1
            nth = at - rank[run]
            yield b | {"sequence_id": bin_[run] + nth // each[run], "offset": offset[run] + nth % each[run] * length}

    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts_at = counts.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    nth = F.row_number().over(Window.partitionBy("length", "block").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("nth", nth).join(starts_at, ["length", "block"]).withColumn("rank", F.col("first") + F.col("nth") - 1)
    columns = [c for c in pieces.columns if c != "block"]
    kinds = ", ".join(f"{c} {t}" for c, t in pieces.dtypes if c != "block")
    return map_batches(ranked.select(*columns, "rank"), place, f"{kinds}, sequence_id long, offset long")
