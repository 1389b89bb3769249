"""Class-based n-gram language model: words fall into classes, and a text's
probability is that of its class sequence times that of each word in its class.

Words are put into classes by exchange clustering. The most frequent ones give
the start: each in turn moves to the class that makes the corpus most likely,
and all others are dealt to further classes by their hash. Then come
distributed sweeps over the whole vocabulary: from its counts of preceding and
following classes, every word moves to the class with the largest gain in
likelihood, for as long as the corpus gets more likely. Counts cover all
training documents.

Texts are read once and stored as blocks: the distinct words of a block (by
64-bit hash) and each token's number among them. The vocabulary is dealt to
groups by hash. A block and a group exchange classes and counts as arrays, so
that a sweep moves a row for each group and block, not one for each word.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable

import numpy as np
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.tables import map_batches, shuffles_dropped, written
from fxledger.session import run_dir
from fxledger.sources import files

END = xxhash.xxh3_64_intdigest(b"\n") - (1 << 63)  # no word holds white space


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept from training: a seventh of them, by CRC-32 of the id."""
    return zlib.crc32(str(doc_id).encode()) % 7 == 2


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers of tokens with their rarely used upper halves apart, compressed."""
    return zstandard.compress(numbers.astype("<i4").view("<u2").reshape(-1, 2).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    halves = np.frombuffer(zstandard.decompress(data), "<u2").reshape(2, -1)
    return np.ascontiguousarray(halves.T).view("<i4").ravel()


def _blocks(docs: DataFrame, block_chars: int) -> DataFrame:
    """One row for each ``block_chars`` or so of text: doc_ids, held (bytes),
    words (hashes, int64), tokens (their numbers, packed) and ends (int64)."""
    def encode(batches):
        numbers, tokens, docs_in, held, ends, size = {}, [], [], [], [], 0

        def row():
            words = np.fromiter((xxhash.xxh3_64_intdigest(w) - (1 << 63) for w in numbers), "int64", len(numbers))
            return {"block": [uuid.uuid4().int >> 65], "doc_ids": [docs_in], "held": [bytes(held)], "words": [words.tobytes()],
                    "tokens": [_packed(np.concatenate(tokens))], "ends": [np.cumsum(ends).tobytes()]}

        for b in batches:
            for doc, text in zip(b["doc_id"].to_pylist(), b["text"], strict=True):
                found = [*(text.as_py() or "").encode().lower().split(), b"\n"]
                for w in found:
                    if w not in numbers:
                        numbers[w] = len(numbers)
                tokens.append(np.fromiter(map(numbers.__getitem__, found), "int32", len(found)))
                docs_in.append(doc)
                held.append(held_out(doc))
                ends.append(len(found))
                size += 6 * len(found)
                if size >= block_chars:
                    yield row()
                    numbers, tokens, docs_in, held, ends, size = {}, [], [], [], [], 0
        if docs_in:
            yield row()

    return map_batches(docs, encode, "block long, doc_ids array<long>, held binary, words binary, tokens binary, ends binary")


class _Block:
    def __init__(self, b: dict, i: int):
        get = lambda c, kind: np.frombuffer(b[c][i].as_py(), kind)
        self.words, self.tokens, self.ends = get("words", "int64"), _unpacked(b["tokens"][i].as_py()), get("ends", "int64")
        self.held = get("held", "uint8").astype(bool)
        self.sizes = np.diff(self.ends, prepend=0)
        self.trains = np.repeat(~self.held, self.sizes)  # by token
        self.first = np.zeros(len(self.tokens), bool)
        self.first[self.ends[:-1]] = True
        self.first[:1] = True

    def before(self, of_word: np.ndarray, start: int) -> np.ndarray:
        """``of_word`` of each token's predecessor; ``start`` at a text's begin."""
        out = np.concatenate([[start], of_word[self.tokens[:-1]]])
        out[self.first] = start
        return out


def _each(batches):
    for b in batches:
        for i in range(len(b["block"])):
            yield b["block"][i].as_py(), _Block(b, i), b, i


def exchange(pairs: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """Exchange clustering: the class of each word, from counts of word pairs.

    ``pairs``: square, first by second word. Maximises the likelihood of the
    second word's class given the first's; stops when a sweep moves few words.
    """
    f = lambda x: x * np.log(np.maximum(x, 1))
    n = len(pairs)
    order = np.argsort(-pairs.sum(1), kind="stable")
    of = np.empty(n, int)
    of[order] = np.arange(n) % classes
    member = np.eye(classes)[of]
    counts = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for w in order.tolist():
            own = pairs[w, w]
            after = np.bincount(of, pairs[w], classes)
            before = np.bincount(of, pairs[:, w], classes)
            a = of[w]
            after[a] -= own
            before[a] -= own
            counts[a] -= after
            counts[:, a] -= before
            counts[a, a] -= own
            diagonal = counts.diagonal()
            gain = (f(counts + after) - f(counts)).sum(1) + (f(counts + before[:, None]) - f(counts)).sum(0)
            gain += f(diagonal + after + before + own) + f(diagonal) - f(diagonal + after) - f(diagonal + before)
            rows, cols = counts.sum(1), counts.sum(0)
            gain -= f(rows + after.sum() + own) - f(rows) + f(cols + before.sum() + own) - f(cols)
            # Row and column sums of the other classes grow alike wherever w goes.
            b = int(np.argmax(gain))
            counts[b] += after
            counts[:, b] += before
            counts[b, b] += own
            moved += b != a
            of[w] = b
        if moved <= n // 200:
            break
    return of


def _frequent_pairs(blocks: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """Counts of neighbouring words in training texts; all other words and the
    text's begin count as one more word."""
    k = len(frequent)

    def count(batches):
        for _, t, *_ in _each(batches):
            number = _number(frequent, t.words)
            pairs = t.before(number, k)[t.trains] * (k + 1) + number[t.tokens][t.trains]
            n = np.bincount(pairs, minlength=1)
            yield {"pair": np.flatnonzero(n), "n": n[n > 0]}

    cells = map_batches(blocks, count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()  # (k + 1)^2 rows at most
    out = np.zeros((k + 1) ** 2)
    out[cells["pair"].to_numpy()] = cells["n"].to_numpy()
    return out.reshape(k + 1, k + 1)


def _number(frequent: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted ``frequent``; their number for others."""
    if not len(frequent):
        return np.zeros(len(words), "int64")
    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
    return np.where(frequent[at] == words, at, len(frequent))


def _group(words: np.ndarray, groups: int) -> np.ndarray:
    """The vocabulary group of each word, by its hash."""
    return (words >> 8) % groups


def _vocabulary(words: DataFrame, groups: int) -> DataFrame:
    """One row for each group of ``words`` (word, n, class): arrays of its words, in order, of their counts and classes."""
    listed = words.groupBy(F.pmod(F.shiftright("word", 8), F.lit(groups)).cast("int").alias("group")).agg(
        F.sort_array(F.collect_list(F.struct("word", "n", "class"))).alias("words"))  # words are dealt evenly, by hash

    def arrays(batches):
        for b in batches:
            get = lambda x, c, kind: x.values.field(c).to_numpy().astype(kind).tobytes()
            yield {"group": b["group"], "words": [get(x, "word", "<i8") for x in b["words"]],
                   "n": [get(x, "n", "<i8") for x in b["words"]], "class": [get(x, "class", "<i2") for x in b["words"]]}

    return written(map_batches(listed, arrays, "group int, words binary, n binary, class binary"), "lm-words")


def _asked(asks: DataFrame, known: DataFrame, shares: int, answer: Callable[[bytes, bytes], bytes]) -> DataFrame:
    """``asks`` (group, share, block, at) with ``data``: ``answer`` to ``at`` from the group's row in ``known`` (group, data).

    A group's row comes before what is asked of it, so that a task holds one
    row of ``known`` at a time; large groups are asked in ``shares`` tasks.
    """
    copies = known.select("group", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.lit(-1).cast("long").alias("block"), F.col("data").alias("at"))
    rows = asks.select("group", "share", "block", "at").union(copies).repartition("group", "share").sortWithinPartitions("group", "share", "block")

    def run(batches):
        last, data = None, b""
        for b in batches:
            out = []
            for group, share, block, at in zip(*(b[c].to_pylist() for c in ("group", "share", "block", "at")), strict=True):
                if (group, share) != last:
                    last, data = (group, share), b""
                if block < 0:
                    data = at
                else:
                    out.append((group, share, block, at, answer(data, at)))
            yield dict(zip(("group", "share", "block", "at", "data"), zip(*out, strict=True) if out else [()] * 5, strict=True))

    return map_batches(rows, run, "group int, share int, block long, at binary, data binary")


class _Vocabulary:
    """Places of all blocks' words in the vocabulary, which is dealt to groups.

    What a block asks of a group, and what it is told, is one row of arrays.
    """

    asked_of_task = 4_000_000  # words, of all blocks, that one task looks up in a group

    def __init__(self, blocks: DataFrame, size: int, group_words: int):
        self.blocks, self.groups = blocks, max(1, -(-size // group_words))
        asked = blocks.agg(F.sum(F.length("words")) / 8).first()[0] or 0
        self.shares = int(asked // (self.groups * self.asked_of_task)) + 1

    def place(self, words: DataFrame) -> None:
        """Look up once where ``words``, one row for each group, has each block's words (-1: nowhere)."""
        groups, shares = self.groups, self.shares

        def ask(batches):
            for b in batches:
                for block, data in zip(b["block"].to_pylist(), b["words"].to_pylist(), strict=True):
                    found = np.frombuffer(data, "int64")
                    group = _group(found, groups)
                    order = np.argsort(group, kind="stable")
                    names, starts = np.unique(group[order], return_index=True)
                    yield {"group": names, "share": np.full(len(names), block % shares), "block": np.full(len(names), block),
                           "at": [x.tobytes() for x in np.split(found[order], starts[1:])]}

        def places(data, at):
            known, found = np.frombuffer(data, "<i8"), np.frombuffer(at, "int64")
            number = _number(known, found)
            return np.where(number < len(known), number, -1).astype("<i4").tobytes()

        asks = map_batches(self.blocks.select("block", "words"), ask, "group int, share int, block long, at binary")
        placed = _asked(asks, words.select("group", F.col("words").alias("data")), shares, places)
        self.asks = written(placed.select("group", "share", "block", F.col("data").alias("at")), "lm-places")

    def told(self, words: DataFrame, column: str, kind: str, unknown: int) -> DataFrame:
        """(block, told): for each block, its words' places and values of ``column`` by group."""
        def take(data, at):
            return np.append(np.frombuffer(data, kind), np.array([unknown], kind))[np.frombuffer(at, "<i4")].tobytes()

        rows = _asked(self.asks, words.select("group", F.col(column).alias("data")), self.shares, take)
        return rows.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("group", "at", "data"))).alias(column))


def _told(t: _Block, b: dict, i: int, column: str, kind: str, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a block was told of ``column``: its words by group, their places, and the value of each word."""
    order = np.argsort(_group(t.words, groups), kind="stable")
    parts = b[column][i].values
    get = lambda c, kind: np.frombuffer(b"".join(parts.field(c).to_pylist()), kind)
    values = np.empty(len(order), kind)
    values[order] = get("data", kind)
    return order, get("at", "<i4"), values


def _neighbours(vocabulary: _Vocabulary, words: DataFrame, kinds: int, path: str) -> DataFrame:
    """``words`` with ``cells`` and ``times``: how often each class stands before
    a word (cell ``kinds``: a text's begin) and after it (from cell ``kinds + 1``
    on). A cell's number is the word's place times ``2 * kinds + 1``, plus the cell. Written to ``path``."""
    width, groups, shares = 2 * kinds + 1, vocabulary.groups, vocabulary.shares

    def count(batches):
        for block, t, b, i in _each(batches):
            order, at, of = _told(t, b, i, "class", "<i2", groups)
            kind = "int32" if len(order) * width < 2**31 else "int64"
            rank = np.empty(len(order), kind)
            rank[order] = np.arange(len(order), dtype=kind) * width
            if not t.trains.any():
                continue
            follows = np.flatnonzero(t.trains & ~t.first)
            tokens = rank[t.tokens]
            cells = np.concatenate([(tokens + t.before(of, kinds).astype(kind))[t.trains], tokens[follows - 1] + (of[t.tokens[follows]] + kinds + 1).astype(kind)])
            cells, times = np.unique(cells, return_counts=True)
            ranks = cells // width
            group = _group(t.words, groups)[order][ranks]
            names, starts = np.unique(group, return_index=True)
            cells = at[ranks].astype("int64") * width + cells % width
            yield {"group": names, "share": np.full(len(names), block % shares),
                   "cells": [_packed(x) for x in np.split(cells, starts[1:])], "times": [_counts(x) for x in np.split(times, starts[1:])]}

    def add(batches):
        last, total = None, np.zeros(0, "int64")
        row = lambda: {"group": [last[0]], "share": [last[1]], "cells": [_packed(np.flatnonzero(total))], "times": [_counts(total[total > 0])]}
        for b in batches:
            for group, share, cells, times in zip(*(b[c].to_pylist() for c in ("group", "share", "cells", "times")), strict=True):
                if (group, share) != last:
                    if last:
                        yield row()
                    last, total = (group, share), np.zeros(0, "int64")
                at = _unpacked(cells)
                if len(at) and at.max() >= len(total):
                    total = np.append(total, np.zeros(at.max() + 1 - len(total), "int64"))
                total[at] += np.frombuffer(zstandard.decompress(times), "<i8")
        if last:
            yield row()

    schema = "group int, share int, cells binary, times binary"
    found = map_batches(vocabulary.blocks.join(vocabulary.told(words, "class", "<i2", -1), "block"), count, schema)
    while True:  # add up a group's blocks in steps, so that no task gets too many
        found = map_batches(found.repartition("group", "share").sortWithinPartitions("group", "share"), add, schema)
        if shares == 1:
            return written(words.join(found.drop("share"), "group"), path=path)
        shares = -(-shares // 64)
        found = found.withColumn("share", (F.col("share") % shares).cast("int"))


def _counts(times: np.ndarray) -> bytes:
    return zstandard.compress(times.astype("<i8").tobytes(), 1)


def _cells(b: dict, i: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, cell and count of all cells of a vocabulary group, by word."""
    cells = _unpacked(b["cells"][i].as_py())
    return cells // width, cells % width, np.frombuffer(zstandard.decompress(b["times"][i].as_py()), "<i8")


def _class_pairs(neighbours: DataFrame, kinds: int) -> np.ndarray:
    """Counts of neighbouring classes, first by second (the last first: a text's
    begin): those of all words, and those whose second word occurs once."""
    size = (kinds + 1) * kinds

    def count(batches):
        total = np.zeros(2 * size)
        for b in batches:
            for i in range(len(b["group"])):
                word, cell, times = _cells(b, i, 2 * kinds + 1)
                at, before = cell * kinds + np.frombuffer(b["class"][i].as_py(), "<i2")[word], cell <= kinds
                once = before & (np.frombuffer(b["n"][i].as_py(), "<i8")[word] == 1)
                total += np.bincount(np.append(at[before], size + at[once]), np.append(times[before], times[once]), 2 * size)
        yield {"pair": np.flatnonzero(total), "n": total[total > 0]}

    cells = map_batches(neighbours, count, "pair long, n double").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(2 * size)
    out[cells["pair"].to_numpy()] = cells["n"].to_numpy()
    return out.reshape(2, kinds + 1, kinds)


def _likelihood(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


class Gains:
    """What the corpus gains from more neighbours of two classes, with ``pairs``
    of classes counted. Most words have few neighbours of a class: the gains of
    up to ``most`` more are looked up, not computed for each word anew."""

    def __init__(self, pairs: np.ndarray, most: int = 16):
        self.pairs, self.most, kinds = pairs, most, pairs.shape[1]
        self.beside = np.vstack([pairs, pairs[:kinds].T])
        self.few = np.concatenate([_likelihood(self.beside + n) - _likelihood(self.beside) for n in range(1, most + 1)])

    def of(self, own: np.ndarray, cell: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The gain in each class from ``times`` more neighbours ``cell``, once they have left the class ``own``."""
        out = self.few[(np.minimum(times, self.most).astype("int64") - 1) * len(self.beside) + cell]
        many = np.flatnonzero(times > self.most)
        counts = self.beside[cell[many]]
        out[many] = _likelihood(counts + times[many, None]) - _likelihood(counts)
        counts = self.beside[cell, own]
        out[np.arange(len(own)), own] = _likelihood(counts) - _likelihood(counts - times)
        return out


def best_classes(own: np.ndarray, row: np.ndarray, cell: np.ndarray, times: np.ndarray, gains: Gains) -> np.ndarray:
    """The class of each word that makes the corpus most likely while all other
    words stay. ``own``: their classes now; ``row``, ``cell``, ``times``: their
    neighbours' classes, by row."""
    pairs, words = gains.pairs, np.arange(len(own))
    kinds = pairs.shape[1]
    out = np.add.reduceat(gains.of(own[row], cell, times), np.searchsorted(row, words))
    for side, sums in ((cell <= kinds, pairs.sum(0)), (cell > kinds, pairs[:kinds].sum(1))):
        n, left = np.bincount(row[side], times[side], len(own)), np.tile(sums, (len(own), 1))
        left[words, own] -= n
        out -= _likelihood(left + n[:, None]) - _likelihood(left)
    out[:, pairs.sum(0) == 0] = -np.inf  # any word gains most alone, so all would run to an empty class
    best = out.argmax(1)
    return np.where(out[words, best] > out[words, own] + 1e-9, best, own)


def exchange_all(vocabulary: _Vocabulary, words: DataFrame, kinds: int, sweeps: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Move every word of ``words``, one row for each group, to its best class, in up to
    ``sweeps`` sweeps; the first that makes the corpus less likely is undone.
    Words that move at once don't see each other move, and may all run to one
    class; so each sweep moves one half of them, by their hash, in turn.

    Also returns the counts of neighbouring classes whose second word occurs once.
    """
    f = lambda x: _likelihood(x).sum()
    spark, kept, once, most = words.sparkSession, words, None, -np.inf
    for sweep in range(sweeps + 1):
        path = run_dir(spark, "lm-neighbours")
        neighbours = _neighbours(vocabulary, words, kinds, path)
        pairs, rare = _class_pairs(neighbours, kinds)
        likely = f(pairs) - f(pairs.sum(0)) - f(pairs.sum(1))
        better = likely > most
        if better:
            kept, once, most = words, rare, likely

        def move(batches, pairs=pairs, half=sweep % 2):
            gains = Gains(pairs)
            for b in batches:
                moved = []
                for i in range(len(b["group"])):
                    of = np.frombuffer(b["class"][i].as_py(), "<i2").copy()
                    turn = np.flatnonzero(np.frombuffer(b["words"][i].as_py(), "<i8") % 2 == half)
                    word, cell, times = _cells(b, i, 2 * kinds + 1)
                    number = np.full(len(of), -1)
                    number[turn] = np.arange(len(turn))
                    row = number[word]
                    row, cell, times = row[row >= 0], cell[row >= 0], times[row >= 0]
                    cuts = np.searchsorted(row, np.arange(0, len(turn) + 500, 500))
                    for k, (a, z) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        some = turn[500 * k:500 * k + 500]
                        if len(some):
                            of[some] = best_classes(of[some], row[a:z] - 500 * k, cell[a:z], times[a:z], gains)
                    moved.append(of.tobytes())
                yield {c: b[c] for c in ("group", "words", "n")} | {"class": moved}

        if better and sweep < sweeps:
            words = written(map_batches(neighbours, move, "group int, words binary, n binary, class binary"), "lm-words")
        files.remove(spark, path)
        if not better:
            break
    return kept, once


def score_texts(docs: DataFrame, classes: int = 48, groups: int = 8, clustered: int = 1000, block_chars: int = 8_000_000,
                group_words: int = 65_536) -> DataFrame:
    """Score every text with a model learnt from the documents not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (log10
    probability by add-one word counts) and score (log10 probability by the
    class model; perplexity is ``10 ** (-score / n_tokens)``). Tokens are
    words between ASCII white space, A-Z lower-cased, and one end per text, so
    null and empty texts are one end. All words are clustered into ``classes +
    groups`` classes; at the start, the ``clustered`` most frequent words fill the
    first ``classes`` and the others the rest. A task clusters ``group_words`` words or so at a time.
    Repeated rows count and score as often as they occur; without training
    texts every word is unknown; an empty table gives no rows.
    """
    with shuffles_dropped(docs.sparkSession):
        return _score_texts(docs, classes, groups, clustered, block_chars, group_words)


def _score_texts(docs: DataFrame, classes: int, groups: int, clustered: int, block_chars: int, group_words: int) -> DataFrame:
    blocks = written(_blocks(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), block_chars), "lm-blocks")

    # Every word's count, and the start of the classes.
    def often(batches):
        for _, t, *_ in _each(batches):
            n = np.bincount(t.tokens[t.trains], minlength=len(t.words))
            yield {"word": t.words[n > 0], "n": n[n > 0]}

    counted = written(map_batches(blocks, often, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "lm-counts")
    frequent = np.sort(counted.orderBy(F.desc("n"), "word").limit(clustered).toArrow()["word"].to_numpy())
    fine = exchange(_frequent_pairs(blocks, frequent), classes)
    own_class = {int(w): int(c) for w, c in zip(frequent, fine, strict=False)}
    listed = docs.sparkSession.createDataFrame(list(own_class.items()), "word long, own int")
    dealt = (F.pmod(F.shiftright("word", 8), F.lit(groups)) + classes).cast("int")
    words = counted.join(F.broadcast(listed), "word", "left").select("word", "n", F.coalesce("own", dealt).alias("class"))
    kinds = classes + groups
    vocabulary = _Vocabulary(blocks, counted.count(), group_words)
    words = _vocabulary(words, vocabulary.groups)
    vocabulary.place(words)
    words, once = exchange_all(vocabulary, words, kinds)

    def sizes(batches):
        total = np.zeros((2, kinds), "int64")
        for b in batches:
            for n, of in zip(b["n"].to_pylist(), b["class"].to_pylist(), strict=True):
                np.add.at(total, (0, np.frombuffer(of, "<i2")), np.frombuffer(n, "<i8"))
                total[1] += np.bincount(np.frombuffer(of, "<i2"), minlength=kinds)
        yield {"class": np.arange(kinds), "n": total[0], "v": total[1]}

    in_class = map_batches(words, sizes, "class int, n long, v long").groupBy("class").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    totals = {r["class"]: (r["n"], r["v"]) for r in in_class.collect()}

    class_of_new = once.argmax(1)  # after each class, and at a text's begin
    n_all, v_all = (sum(t[i] for t in totals.values()) for i in (0, 1))
    room = np.array([sum(totals.get(c, (0, 0))) + 1 for c in range(kinds)], float)

    vocabulary_groups = vocabulary.groups

    def sums(batches):
        for _, t, b, i in _each(batches):
            n = _told(t, b, i, "n", "<i8", vocabulary_groups)[2]
            of = _told(t, b, i, "class", "<i2", vocabulary_groups)[2].astype("int64")
            before, now = t.before(of, kinds), of[t.tokens]
            new = now < 0  # an unknown word is taken to be of the class that words seen once most often have there
            now = np.where(new, class_of_new[before], now)
            before = np.where(before < 0, kinds + 1, before)
            c = n[t.tokens]
            starts = t.ends - t.sizes
            add = lambda x: np.add.reduceat(x, starts)
            counted = add(np.log10((c + 1) / (n_all + v_all + 1))), add(np.log10((c + 1) / room[now])), add((c > 0).astype("int64"))
            cells = before * kinds + now
            del c, before, now, new
            cells += np.repeat(np.arange(len(t.ends)) * ((kinds + 2) * kinds), t.sizes)
            cells, times = np.unique(cells, return_counts=True)
            cuts = np.searchsorted(cells, np.arange(1, len(t.ends)) * (kinds + 2) * kinds)
            yield {"doc_id": b["doc_ids"][i].values, "held_out": t.held, "n_tokens": t.sizes, "n_known": counted[2], "base_score": counted[0], "words_score": counted[1],
                   "steps": [x.astype("int32").tobytes() for x in np.split(cells % ((kinds + 2) * kinds), cuts)],
                   "times": [x.astype("int32").tobytes() for x in np.split(times, cuts)]}

    told = blocks.join(vocabulary.told(words, "n", "<i8", 0), "block").join(vocabulary.told(words, "class", "<i2", -1), "block")
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, words_score double"
    texts = written(map_batches(told, sums, f"{schema}, steps binary, times binary"), "lm-texts")

    def transitions(batches):
        total = np.zeros((kinds + 2) * kinds)
        for b in batches:
            for steps, times in zip(b["steps"].to_pylist(), b["times"].to_pylist(), strict=True):
                total[np.frombuffer(steps, "int32")] += np.frombuffer(times, "int32")
        yield {"step": np.flatnonzero(total), "n": total[total > 0]}

    cells = map_batches(texts.where("not held_out").select("steps", "times"), transitions, "step long, n double").groupBy("step").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((kinds + 2) * kinds)
    counts[cells["step"].to_numpy()] = cells["n"].to_numpy()
    counts = counts.reshape(-1, kinds)
    # A step is smoothed with how frequent its class is after any other.
    usual = (counts.sum(0) + 1) / (counts.sum() + kinds)
    step = np.log10((counts + 10 * usual) / (counts.sum(1, keepdims=True) + 10)).ravel()

    def score(batches):
        for b in batches:
            classes_score = [float(step[np.frombuffer(s, "int32")] @ np.frombuffer(n, "int32")) for s, n in zip(b["steps"].to_pylist(), b["times"].to_pylist(), strict=True)]
            yield b | {"score": np.array(classes_score) + b["words_score"].to_numpy()}

    scored = map_batches(texts, score, f"{schema}, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(n_all)).cast("long").alias("train_tokens"), "base_score", "score")
