"""Quality classifier by co-training: one classifier sees a document's text,
the other its metadata. Over a few rounds, each labels those of all unlabelled
documents that it is sure about, and the other learns from them; then both are
calibrated and combined to score every document.

Only the sample of labelled documents comes to the driver. Pseudo-labels stay
on the cluster: a classifier gets them as counts of good and bad documents for
each term, which say how far its weights should lean.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.tables import map_batches, written

_START = re.compile(r"\b[^\W\d_]{1,5}")
_UPPER = bytes(range(65, 91))
_MARKS = b"!\"#$%&()*+/:;<=>?@[\\]^_`{|}~"  # without those that any prose has


def text_terms(text: str | None) -> set[str]:
    """What a text shows: the first four and five letters of its words, and how much of
    it is capitals, marks and repeated words, in steps."""
    text = text or ""
    raw, words = text.encode(), text.split()
    share = lambda n, of, steps: int(steps * n / max(1, of))
    starts = set(_START.findall(text.lower()))
    return {*starts, *(w[:4] for w in starts),
            f"capitals {share(len(raw) - len(raw.translate(None, _UPPER)), len(raw), 8)}",
            f"marks {share(len(raw) - len(raw.translate(None, _MARKS)), len(raw), 16)}",
            f"repeats {share(sum(map(eq, words, words[1:])), len(words), 8)}"}


def metadata_terms(source: str | None, lang: str | None, chars: int | None) -> set[str]:
    """Where a document comes from, its language, and its length by powers of two."""
    return {f"source {source}", f"lang {lang}", f"length {int(chars or 0).bit_length()}"}


class Logistic:
    """Logistic regression on sets of terms, fitted by gradient descent."""

    def __init__(self, rows: list[Collection[str]], good: np.ndarray, leaning: dict[str, float], terms: int = 2000, steps: int = 300):
        """Uses the ``terms`` terms whose share differs most between good and
        bad rows, for its size. ``leaning``: log-odds of terms, known from
        elsewhere; the rows tell how much to add of them to the weights."""
        seen, in_good = Counter(), Counter()
        for row, g in zip(rows, good, strict=True):
            seen.update(row)
            if g:
                in_good.update(row)
        share = good.mean()
        differs = lambda t: abs(in_good[t] - seen[t] * share) / (seen[t] * share * (1 - share) + 1) ** 0.5
        used = sorted((t for t in seen if seen[t] >= 3), key=lambda t: (-differs(t), t))[:terms]
        number = {t: i for i, t in enumerate(used)}
        at = [np.fromiter((number[t] for t in row if t in number), "int64") for row in rows]
        row_of, term = np.repeat(np.arange(len(rows)), [len(a) for a in at]), np.concatenate(at)
        del at
        leans = np.array([sum(leaning.get(t, 0.0) for t in row) for row in rows])
        scale = leans.std() + 1e-9
        whole = np.column_stack([np.ones(len(rows)), (leans - leans.mean()) / scale])  # what each row has once: a constant and its leaning
        w, memory, v, v_memory = np.zeros(len(used)), np.full(len(used), 1e-6), np.zeros(2), np.full(2, 1e-6)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(whole @ v + np.bincount(row_of, w[term], len(rows)), -30, 30)))
            error = (p - good) / len(rows)
            slope = np.bincount(term, error[row_of], len(used)) + 1e-4 * w
            memory += slope ** 2
            w -= 0.3 * slope / np.sqrt(memory)
            slope = error @ whole + [0, 1e-3 * v[1]]
            v_memory += slope ** 2
            v -= 0.3 * slope / np.sqrt(v_memory)
        lean = max(0.0, v[1]) / scale if leaning else 0.0
        self.used, self.bias = used, float(v[0] - lean * leans.mean())
        self.weights = {t: lean * x for t, x in leaning.items()}
        for t, x in zip(used, w.tolist(), strict=True):
            self.weights[t] = self.weights.get(t, 0.0) + x

    def score(self, row: Collection[str]) -> float:
        return self.bias + sum(self.weights[t] for t in self.weights.keys() & row)


def _combined(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Calibration: weights of both views' scores and a constant, from documents
    that neither view was fitted on."""
    spread = np.append(scores.std(0) + 1e-9, 1.0)
    x, w, memory = np.column_stack([scores, np.ones(len(scores))]) / spread, np.zeros(3), np.full(3, 1e-6)
    for _ in range(500):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - good) / len(good) + 1e-3 * w
        memory += slope ** 2
        w -= 0.3 * slope / np.sqrt(memory)
    return w / spread


class CoTrained:
    """Text and metadata classifiers and the weights that combine them."""

    def __init__(self, views: list[Logistic], held: list[tuple[Collection[str], Collection[str], int]]):
        """``held``: text terms, metadata terms and label of rows that the views weren't fitted on."""
        self.views = views
        self.weights = _combined(np.array([[view.score(r[v]) for v, view in enumerate(views)] for r in held]), np.array([r[2] for r in held], float))

    def probability(self, text: set[str], metadata: set[str]) -> float:
        x = self.weights @ [self.views[0].score(text), self.views[1].score(metadata), 1.0]
        return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def _with_terms(docs: DataFrame) -> DataFrame:
    def terms(batches):
        for b in batches:
            columns = (b[c].to_pylist() for c in ("source", "lang", "n_chars"))
            yield {"doc_id": b["doc_id"], "text_terms": [sorted(text_terms(t.as_py())) for t in b["text"]],
                   "metadata_terms": [sorted(metadata_terms(*m)) for m in zip(*columns, strict=True)]}

    return map_batches(_columns(docs), terms, "doc_id long, text_terms array<string>, metadata_terms array<string>")


def _columns(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("source").cast("string"),
                       F.col("lang").cast("string"), F.length("text").alias("n_chars"))


def _shown(docs: DataFrame, known: DataFrame, used: list[str]) -> DataFrame:
    """What both views see of every document that isn't in ``known``, written once: the
    numbers of its terms in ``used`` (65,536 at most), and its metadata terms."""
    number = {t: i for i, t in enumerate(used)}

    def see(batches):
        for b in batches:
            columns = (b[c].to_pylist() for c in ("source", "lang", "n_chars"))
            yield {"doc_id": b["doc_id"], "text_terms": [np.array([number[t] for t in number.keys() & text_terms(t.as_py())], "<u2").tobytes() for t in b["text"]],
                   "metadata_terms": [sorted(metadata_terms(*m)) for m in zip(*columns, strict=True)]}

    shown = map_batches(_columns(docs), see, "doc_id long, text_terms binary, metadata_terms array<string>")
    return written(shown.join(known, "doc_id", "left_anti"), "quality-terms")


def _leanings(shown: DataFrame, views: list[Logistic], sure: float, terms: int = 2000) -> list[dict[str, float]]:
    """For each view, the log-odds of terms among all documents of ``shown``
    that the other view is ``sure`` about. Of metadata, the ``terms`` most frequent terms."""
    def count(batches):
        weights = np.array([views[0].weights[t] for t in views[0].used])
        limit, text, metadata = np.log(sure / (1 - sure)), np.zeros((2, len(weights) + 1), "int64"), {}
        for b in batches:
            for data, seen in zip(b["text_terms"].to_pylist(), b["metadata_terms"].to_pylist(), strict=True):
                at = np.frombuffer(data, "<u2")
                by_text, by_metadata = views[0].bias + weights[at].sum(), views[1].score(set(seen))
                if abs(by_metadata) >= limit:
                    text[int(by_metadata > 0), at] += 1
                    text[int(by_metadata > 0), -1] += 1
                if abs(by_text) >= limit:
                    for t in (*seen, ""):
                        metadata.setdefault(t, [0, 0])[int(by_text > 0)] += 1
        yield {"view": [0] * text.shape[1] + [1] * len(metadata), "term": [*views[0].used, "", *metadata],
               "bad": [*text[0].tolist(), *(x[0] for x in metadata.values())], "good": [*text[1].tolist(), *(x[1] for x in metadata.values())]}

    counts = map_batches(shown, count, "view int, term string, bad long, good long").groupBy("view", "term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    found: list[dict[str, tuple[int, int]]] = [{}, {}]
    for r in counts.orderBy("view", F.desc(F.col("bad") + F.col("good")), "term").limit(len(views[0].used) + terms + 2).collect():
        found[r["view"]][r["term"]] = r["bad"], r["good"]
    out = []
    for view in found:
        bad, good = view.pop("", (0, 0))
        share = (good + 1) / (good + bad + 2)
        # Terms seen in few documents lean little.
        out.append({t: float(np.log((g + 5 * share) / (b + 5 * (1 - share)) * (1 - share) / share)) for t, (b, g) in view.items()} if bad and good else {})
    return out


def train(docs: DataFrame, labels: DataFrame, labelled: int = 6000, rounds: int = 3, sure: float = 0.97) -> CoTrained | None:
    """Co-train on at most ``labelled`` labelled documents, chosen by a hash of
    their ids, and on all documents without a label. A document is good if its
    quality is 1 and it isn't toxic; labels with nulls aren't used. None if
    the labels don't show both kinds."""
    good = labels.where("doc_id is not null and quality is not null and toxic is not null").groupBy("doc_id").agg(
        F.min(F.expr("int(quality = 1 and toxic = 0)")).alias("good"))
    chosen = good.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    found = _with_terms(docs.join(F.broadcast(chosen), "doc_id", "left_semi")).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    known: dict[str, str] = {}  # documents share most terms: keep each once
    terms = lambda row: tuple(known.setdefault(t, t) for t in row)
    rows = [(terms(r["text_terms"]), terms(r["metadata_terms"]), r["good"]) for r in found.orderBy("doc_id").toLocalIterator()]
    fit, held = [r for i, r in enumerate(rows) if i % 4], rows[::4]
    if {r[2] for r in fit} != {0, 1}:
        return None
    leanings: list[dict[str, float]] = [{}, {}]
    unlabelled = None
    for turn in range(rounds):
        if turn:
            if unlabelled is None:
                unlabelled = _shown(docs, good, views[0].used)
            leanings = _leanings(unlabelled, views, sure)
        views = [Logistic([r[v] for r in fit], np.array([r[2] for r in fit], float), leanings[v]) for v in (0, 1)]
    return CoTrained(views, held)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, labelled: int = 6000) -> DataFrame:
    """``docs`` with quality_score, the probability that a document is good
    prose without abuse, and keep (score at least ``threshold``).

    Null and empty texts are scored by what an empty text shows; missing
    metadata is a value of its own; repeated rows score alike. Columns named
    quality_score or keep are replaced. An empty table gives no rows. Where the
    labels don't show both good and bad documents, there is nothing to learn:
    scores are null and every document is kept.
    """
    docs = docs.drop("quality_score", "keep")
    schema = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes) + ", quality_score double, keep boolean"
    if docs.isEmpty():
        return docs.selectExpr("*", "0D quality_score", "false keep")
    model = train(docs, labels, labelled)
    if model is None:
        return docs.selectExpr("*", "cast(null as double) quality_score", "true keep")

    def score(batches):
        for b in batches:
            metadata = zip(b["source"].to_pylist(), b["lang"].to_pylist(), b["text"], strict=True)
            p = [model.probability(text_terms(t.as_py()), metadata_terms(s, lang, len(t.as_py() or ""))) for s, lang, t in metadata]
            yield b | {"quality_score": p, "keep": [x >= threshold for x in p]}

    return map_batches(docs, score, schema)
