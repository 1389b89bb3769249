"""Learnt operators against brute force and held-out accuracy, over small made-up rows."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from fxledger.llm import class_lm, neighbours, quality


def test_text_scores(spark):
    """Two made-up languages: the class model has to notice which one a text is in."""
    r = random.Random(3)
    vocabulary = [[f"{c}{i}" for i in range(40)] for c in "xy"]
    texts = [" ".join(r.choice(vocabulary[i % 2]) for _ in range(r.randint(5, 60))).title() for i in range(400)] + [None, "", "never seen Words", "x1\t\n x2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {x["doc_id"]: x for x in class_lm.score_texts(docs, classes=6, groups=3, clustered=50, block_chars=5000).collect()}
    tokens = {i: [*(t or "").lower().split(), "\n"] for i, t in enumerate(texts)}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    counts = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    n, v = sum(counts.values()), len(counts)
    for i, t in tokens.items():
        x = rows[i]
        assert (x["held_out"], x["n_tokens"], x["n_known"], x["train_tokens"]) == (held[i], len(t), sum(w in counts for w in t), n)
        assert math.isclose(x["base_score"], sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in t), rel_tol=1e-9)
    assert sum(rows[i]["score"] for i in held if held[i]) > 0.95 * sum(rows[i]["base_score"] for i in held if held[i])


def test_exchange_finds_the_classes():
    of = np.arange(30) % 3
    pairs = np.where((of[:, None] + 1) % 3 == of, 50, 1)
    found = class_lm.exchange(pairs, 3)
    assert len({(a, b) for a, b in zip(of.tolist(), found.tolist(), strict=True)}) == 3


def test_words_beyond_the_most_frequent_are_clustered(spark):
    """Made-up texts on one of two subjects, each with a few frequent words and many rare ones."""
    r = random.Random(7)
    word = lambda s: f"{s}{r.randrange(5)}" if r.random() < 0.3 else f"{s}{r.randrange(5, 150)}"
    texts = [" ".join(word("xy"[i % 2]) for _ in range(40)) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    held = class_lm.score_texts(docs, classes=4, groups=2, clustered=10, block_chars=20_000).where("held_out").collect()
    assert sum(x["score"] for x in held) > 0.9 * sum(x["base_score"] for x in held)


def test_scores_do_not_depend_on_how_the_vocabulary_is_dealt(spark, monkeypatch):
    r = random.Random(5)
    texts = [" ".join(f"{'xy'[i % 2]}{int(r.expovariate(0.02))}" for _ in range(40)) for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)

    def scores(group_words):
        found = class_lm.score_texts(docs, classes=4, groups=2, clustered=10, block_chars=600, group_words=group_words)
        return {x["doc_id"]: x["score"] for x in found.collect()}

    whole = scores(10_000)
    monkeypatch.setattr(class_lm._Vocabulary, "asked_of_task", 20)  # more tasks than are added up in one step
    dealt = scores(150)
    assert dealt.keys() == whole.keys() and all(math.isclose(dealt[i], whole[i], rel_tol=1e-9) for i in whole)


def test_empty_corpus(spark):
    assert class_lm.score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("scale", [0.0, 1.0])
def test_nearest_neighbours(spark, scale):
    r = np.random.default_rng(1)
    centres = r.standard_normal((12, 16))
    vectors = centres[r.integers(0, 12, 1500)] + 0.4 * r.standard_normal((1500, 16))
    vectors *= np.exp(scale * r.standard_normal((1500, 1)) / 3)  # lengths that differ
    vectors[700:760] = vectors[700]  # ties
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [None] * 16), (9003, [float("nan")] * 16), (9004, [float("inf")] + [1.0] * 15), (9005, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, *rows[:5], *odd], "vec_id long, embedding array<double>")
    asked = table.where("vec_id % 20 = 0")
    got = {}
    for x in neighbours.nearest(table, asked, k=10, block=400).collect():
        got.setdefault(x["query_id"], {})[x["rank"]] = (x["vec_id"], x["score"])
    assert sorted(got) == list(range(0, 1500, 20))
    right = 0
    for q, found in got.items():
        scores = np.einsum("d,nd->n", vectors[q], vectors)
        want = sorted((i for i in range(1500) if i != q), key=lambda i: (-round(scores[i], 12), i))[:10]
        assert list(sorted(found)) == list(range(1, 11))
        assert all(math.isclose(s, scores[i], rel_tol=1e-9) for i, s in found.values())
        right += len({i for i, _ in found.values()} & set(want))
    assert right >= 0.95 * 10 * len(got)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(x["rank"], x["vec_id"]) for x in neighbours.nearest(table, table.where("vec_id = 1")).orderBy("rank").collect()] == [(1, 2), (2, 3)]
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_quality_on_held_out_documents(spark):
    """Made-up documents: bad ones shout, repeat themselves or hold a made-up term of abuse."""
    r = random.Random(8)
    word = lambda: "".join(r.choice("aeioulmnrst") for _ in range(r.randint(2, 8)))
    rows, labels = [], []
    for i in range(900):
        words, kind = [word() for _ in range(r.randint(20, 80))], i % 6
        if kind == 0:
            words = [w.upper() + "!!" for w in words]
        elif kind == 1:
            words[r.randrange(20)] = r.choice(["grobbel", "Zwickul,"])
        rows.append((i, " ".join(words), "en", r.choice("ab" if kind > 1 else "bc"), 1, "clash"))
        if i % 3 or i < 600:
            labels.append((i, int(kind != 0), int(kind == 1)))
    rows += [(1000, None, None, None, None, None), (1001, "", "", "", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, good string")
    table = spark.createDataFrame([x for x in labels if x[0] < 600] + [(5000, None, 1), (None, 1, 0)], "doc_id long, quality int, toxic int")
    scored = quality.score_quality(docs, table).collect()
    assert len(scored) == len(rows) and scored[0]["good"] is not None
    held = [x for x in scored if 600 <= x["doc_id"] < 1000]
    assert sum(x["keep"] == (x["doc_id"] % 6 > 1) for x in held) >= 0.95 * len(held)
    assert quality.score_quality(docs.limit(0), table).count() == 0


def test_all_unlabelled_documents_teach_the_other_view(spark):
    """Made-up documents: no label names the source 'new', but the text view sees that its documents are bad."""
    rows = []
    for i in range(4000):
        bad = i % 2 == 1
        source = "new" if bad and i >= 400 and i % 4 == 1 else "b" if bad != (i % 10 == 0) else "a"
        rows.append((i, "STOP SHOUTING!! NOW!!" if bad else "a calm and quiet sentence", "en", source))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 2 == 0), 0) for i in range(400)], "doc_id long, quality int, toxic int")
    metadata = quality.train(docs, labels).views[1]
    assert metadata.weights["source new"] < 0 < metadata.weights["source a"]
    assert "source new" not in quality.train(docs, labels, rounds=1).views[1].weights


def test_labels_of_one_kind_reject_nothing(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en", "a", 6) for i in range(5)], "doc_id long, text string, lang string, source string, n_chars long")
    good = spark.createDataFrame([(i, 1, 0) for i in range(3)], "doc_id long, quality int, toxic int")
    for labels in (good, good.limit(0)):
        assert {(x["quality_score"], x["keep"]) for x in quality.score_quality(docs, labels).collect()} == {(None, True)}


def test_looked_up_gains_equal_computed_ones():
    r = np.random.default_rng(4)
    kinds, f = 5, lambda x: x * np.log(np.maximum(x, 1))
    gains = class_lm.Gains(r.integers(60, 90, (kinds + 1, kinds)).astype(float))
    own, cell, times = r.integers(0, kinds, 400), r.integers(0, 2 * kinds + 1, 400), r.integers(1, 40, 400)
    for o, c, n, got in zip(own, cell, times, gains.of(own, cell, times), strict=True):
        left = gains.beside[c] - n * (np.arange(kinds) == o)
        assert np.allclose(got, f(left + n) - f(left))


def test_labelled_documents_are_left_out_of_the_stored_terms(spark):
    docs = spark.createDataFrame([(i, "plain words", "web", "en") for i in range(6)] + [(None, "odd", "web", "en")], "doc_id long, text string, source string, lang string")
    shown = quality._shown(docs, docs.where("doc_id < 4").select("doc_id"), ["plai", "plain", "absent", "odd"]).collect()
    assert {(r["doc_id"], tuple(sorted(np.frombuffer(r["text_terms"], "<u2")))) for r in shown} == {(4, (0, 1)), (5, (0, 1)), (None, (3,))}
