"""Operators on documents against plain versions, over small made-up texts."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fxledger.llm import decontamination, lines, packing, repeats, sharding, simhash, token_store
from fxledger.llm.tokens import TextEncoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies long, length string, n_words string"


def frame(spark, texts, ids=None):
    """Documents with further columns whose names clash with the operators' own."""
    ids = ids if ids is not None else range(len(texts))
    rows = [(i, t, "en", "s", len(t or ""), 7, "x", "y") for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with copies, near copies, shared lines and passages, odd white space, nulls and blanks."""
    r = random.Random(5)
    words = ["".join(r.choice("abcdeéßñ日") for _ in range(r.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(r.choice(words).capitalize() if r.random() < .1 else r.choice(words) for _ in range(n))
    shared = [text(60) for _ in range(4)]
    line = ["  Shared line number one, LONG enough ", "\tanother Shared line of some length", "short line"]
    out = [None, "", " ", "\n", "a", "!!", "x" * 900, "ab" * 300, "one\ttwo\r\nthree  four\x0b five six", None, ""]
    for _ in range(90):
        parts = [text(r.randint(1, 120))]
        for _ in range(r.randint(0, 3)):
            parts.append(r.choice([r.choice(shared), r.choice(line), text(r.randint(1, 40))]))
        r.shuffle(parts)
        out.append(r.choice(["\n", " "]).join(parts))
    base = out[20:26]
    for t in base:
        out += [t] * 3
        for _ in range(4):
            w = t.split(" ")
            w[r.randrange(len(w))] = "changed"
            out.append(" ".join(w))
    return out


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_encoding_equals_whole_encoding(name, texts):
    r = random.Random(1)
    bits = ["a", " ", "\n", "\t", "  ", "It's", "'s", "é", "é", "J̌", "12", "3.5", ".", "!!", "…", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "ΑΣ", "İ", "½", "　", "Y", "|", "\r\n", "日本", "_", "'", "\x1c", "\x00"]
    some = [t or "" for t in texts] + ["".join(r.choice(bits) for _ in range(r.randint(0, 12))) for _ in range(4000)]
    encoder, whole = TextEncoder(tokenizer_file(name), remembered=2000), Tokenizer.from_file(tokenizer_file(name))
    for t in some:
        assert encoder.encode(t) == b"".join(x.to_bytes(4, "little") for x in whole.encode(t, add_special_tokens=False).ids), repr(t)


def test_encoder_remembers_words_not_pairs():
    """Words on both sides of a line break are remembered one by one."""
    encoder = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    words = [a + b for a in "abcde" for b in "vwxyz"]
    for a in words:
        for b in words:
            assert encoder.encode(f"so {a}\n{b} on") == encoder._whole(f"so {a}\n{b} on")
    assert len(encoder) <= 2 * len(words) + 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_remembers_each_word_once(name):
    encoder = TextEncoder(tokenizer_file(name))
    words = [a + b for a in "abcdefghij" for b in "vwxyz"]
    text = "so " + " ".join(words) + " " + ". ".join(words) + "."
    assert encoder.encode(text) == encoder._whole(text)
    remembered = [encoder, *(v for v in vars(encoder).values() if isinstance(v, dict))]
    assert sum(map(len, remembered)) <= 2 * len(words) + 2  # with and without a mark, the mark, and "so"


def test_best_fit_packing(spark, texts):
    docs, path, capacity = frame(spark, texts), tokenizer_file("word_bpe_49k.json"), 64
    rows = packing.pack_documents(docs, path, capacity, keep_ids=True).collect()
    whole = Tokenizer.from_file(path)
    by_doc, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(r["ids"]) and r["start"] == r["piece"] * capacity and len(r["ids"]) == 4 * r["length"]
        by_doc[r["doc_id"]][r["piece"]] = bytes(r["ids"])
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        ids = b"".join(x.to_bytes(4, "little") for x in [*whole.encode(t or "", add_special_tokens=False).ids, 0])
        assert b"".join(by_doc[i][p] for p in range(len(by_doc[i]))) == ids
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(places) <= -(-sum(r["length"] for r in rows) // capacity) * 1.05 + 1


def test_bin_completion_beats_best_fit_and_places_everything():
    r = random.Random(2)
    for capacity, low, high, n in ((100, 20, 70, 300), (60, 1, 60, 200), (30, 11, 14, 50), (10, 10, 10, 4)):
        counts = Counter(r.randint(low, high) for _ in range(n))
        plan = packing.complete_bins(dict(counts), capacity)
        placed = Counter()
        for bins, filling in plan:
            assert sum(s * k for s, k in filling) <= capacity
            placed.update({s: k * bins for s, k in filling})
        assert placed == counts
        assert sum(b for b, _ in plan) <= sum(b for b, _ in packing.best_fit(dict(counts), capacity))
    assert packing.complete_bins({6: 2, 4: 2, 5: 4, 3: 2, 2: 2}, 10) and packing.complete_bins({}, 10) == []


def test_token_store_round_trip(spark, texts, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    token_store.write_tokens(frame(spark, texts), str(tmp_path / "store"), path, segment_bytes=3000)
    rows = {r["doc_id"]: r for r in token_store.read_tokens(spark, str(tmp_path / "store")).collect()}
    whole, start = Tokenizer.from_file(path), 0
    for i, t in enumerate(texts):
        ids = b"".join(x.to_bytes(4, "little") for x in [*whole.encode(t or "", add_special_tokens=False).ids, 2])
        assert (rows[i]["start"], rows[i]["n_tokens"], bytes(rows[i]["ids"])) == (start, len(ids) // 4, ids)
        start += len(ids) // 4
    few = {r["doc_id"]: bytes(r["ids"]) for r in token_store.read_documents(spark, str(tmp_path / "store"), [0, 7, 50]).collect()}
    assert few == {i: bytes(rows[i]["ids"]) for i in (0, 7, 50)}


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(label[a], label[b])
            if label[a] != least or label[b] != least:
                label[a] = label[b] = least
                changed = True
    return label


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, texts):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    linked = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    want = components(range(len(texts)), linked)
    assert {i: (f"{p:016x}", want[i]) for i, p in enumerate(prints)} == {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()}


def test_one_document_of_each_group_stays(spark):
    """Copies go, repeated rows become one, rows without an id stay."""
    texts = ["some words of the first text here", "some words of the first text here", "quite another one, with its own words", "quite another one, with its own words",
             "some words of the first text here", "a third text that nothing else is like"]
    docs = frame(spark, texts, [3, 1, 5, 5, None, None])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(1, texts[1]), (5, texts[2]), (0, texts[4]), (0, texts[5])])


@pytest.mark.parametrize("most", [4, 1024])
def test_close_links_find_every_neighbour(spark, most):
    r = random.Random(9)
    values = set()
    for _ in range(60):
        base = r.getrandbits(64)
        values |= {base} | {base ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 6))) for _ in range(r.choice([1, 5, 20]))}
    signed = {v: v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash.close_links(spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long"), 3, most).collect()
    all_ = list(values)
    near = [(signed[a], signed[b]) for i, a in enumerate(all_) for b in all_[:i] if (a ^ b).bit_count() <= 3]
    assert components(signed.values(), near) == components(signed.values(), [(x["a"], x["b"]) for x in links])


def test_decontamination(spark, texts):
    items = [("b", " ".join(texts[30].split(" ")[3:20])), ("a", texts[40][:120]), ("a2", "A"), (None, "a b"), ("n", None), ("e", "?!")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    windows = {(i, tuple(w[k:k + 10])) for i, t in items if i and t and (w := words(t)) for k in range(max(1, len(w) - 9))}
    want = {}
    for doc, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for i, window in windows:
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(i)
        want[doc] = (len(w), len(hit), sorted(found))
    for block in (32 << 20, 100):
        found = decontamination.find_passages(frame(spark, texts).drop("n_words"), benchmark, block_bytes=block).collect()
        assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == want
    docs = frame(spark, texts)
    assert {r["doc_id"] for r in decontamination.decontaminate(docs, benchmark).collect()} == {d for d, w in want.items() if not w[1]}
    cut = decontamination.decontaminate(docs, benchmark, remove="spans")
    assert cut.columns == docs.columns and {r["doc_id"]: len(words(r["text"])) for r in cut.collect()} == {d: w[0] - w[1] for d, w in want.items()}


def test_repeated_strings(spark, texts):
    width, starts = 60, Counter()
    raw = [(t or "").encode() for t in texts]
    for t in raw:
        starts.update(t[i:i + width] for i in range(len(t) - width + 1))
    for most in (8 << 20, 300):
        found = repeats.find_repeats(frame(spark, texts).select("doc_id", F.coalesce("text", F.lit("")).alias("text")), width, block_bytes=2000, most=most)
        got = {r["doc_id"]: {s["first"] + i for s in r["starts"] for i in range(s["number"])} for r in found.collect()}
        assert got == {d: s for d, t in enumerate(raw) if (s := {i for i in range(len(t) - width + 1) if starts[t[i:i + width]] > 1})}
    for r in repeats.remove_repeats(frame(spark, texts), width).collect():
        t = raw[r["doc_id"]]
        gone = {j for i in range(len(t) - width + 1) if starts[t[i:i + width]] > 1 for j in range(i, i + width)}
        kept = bytes(c for i, c in enumerate(t) if i not in gone)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]), r["kept_sha256"]) == (
            len(t), len(gone), sum(i - 1 not in gone for i in gone), kept, hashlib.sha256(kept).hexdigest())


def test_repeats_in_rows_without_or_with_the_same_doc_id(spark):
    """A made-up passage stands in rows without doc_id, in rows that share one, and twice in one row."""
    r = random.Random(6)
    text = lambda n: "".join(r.choice("abcdefgh") for _ in range(n))
    passage = text(300)
    rows = [(i, text(100) + passage + text(50)) for i in (None, None, 7, 7, 8)] + [(7, passage + "-" + passage), (7, text(400)), (None, text(10))]
    found = repeats.remove_repeats(frame(spark, [t for _, t in rows], [i for i, _ in rows])).collect()
    gone = sorted((str(x["doc_id"]), x["n_bytes"] - x["n_removed"]) for x in found)
    # A byte around a passage that happens to continue it in two places goes too.
    assert len(gone) == len(rows) and sorted(str(i) for i, _ in rows) == [i for i, _ in gone]
    assert sum(x["n_removed"] >= 300 for x in found) == 6 and sum(x["n_removed"] == 0 for x in found) == 2


def test_suffix_order():
    r = random.Random(4)
    for alphabet in (b"ab", b"abcdefg", b"a", b"\x00\xff"):
        for n in (0, 1, 2, 50, 300):
            data = bytes(r.choice(alphabet) for _ in range(n))
            assert repeats.suffix_order(data, 400).tolist() == sorted(range(n), key=lambda i: data[i:])


def test_shared_lines(spark, texts):
    docs = defaultdict(set)
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            docs[key(line)].add(i)
    drop = {k: max(d) for k, d in docs.items() if len(k) >= 20 and len(d) >= 3}
    assert drop
    given = frame(spark, texts)
    for r in lines.dedupe_lines(given).collect():
        all_ = (texts[r["doc_id"]] or "").split("\n")
        kept = [line for line in all_ if drop.get(key(line), r["doc_id"]) == r["doc_id"]]
        assert (r["text"] or "", r["n_lines"], r["n_dropped"], r["copies"]) == ("\n".join(kept), len(all_), len(all_) - len(kept), 7)


def test_one_shared_line_among_many_others(spark, monkeypatch):
    """Made-up documents of lines that occur once, and one line in all: no group looks up much more than its share."""
    monkeypatch.setattr(lines, "PROBES", 500)
    texts = ["the same line in every document"] * 300
    texts = [t + "".join(f"\nline {j} of document {i} and no other" for j in range(20)) for i, t in enumerate(texts)]
    found = lines.dedupe_lines(frame(spark, texts).select("doc_id", "text").withColumn("drop", F.lit("mine"))).collect()
    assert {x["n_dropped"] for x in found if x["doc_id"] < 299} == {1} and {x["drop"] for x in found} == {"mine"}


def test_repeated_rows_share_lines_as_one_document(spark):
    line = "a line that is long enough to count"
    for ids, dropped in (([1, 1, 2], [0, 0, 0]), ([1, 1, 2, 3], [1, 1, 1, 0])):
        rows = lines.dedupe_lines(frame(spark, [line] * len(ids), ids)).orderBy("doc_id").collect()
        assert [r["n_dropped"] for r in rows] == dropped


def test_sharding(spark, texts):
    docs = frame(spark, texts)
    rows = sharding.shard_documents(docs, shards=4).collect()
    size, slots, shard_of = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        raw = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(raw) + 1, zlib.crc32(raw))
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        shard_of[raw].add(r["shard"])
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values()) and set(size) == set(range(4))
    assert max(size.values()) - min(size.values()) < 0.02 * sum(size.values())
    limited = sharding.shard_documents(docs, capacity=8000).groupBy("shard").agg(F.sum("size").alias("s")).collect()
    assert all(r["s"] <= 8000 for r in limited) and len(limited) <= sum(size.values()) / 8000 * 1.15 + 1


def test_best_fit_decreasing_fills_the_tightest_shard():
    assert sharding.best_fit_decreasing([7, 6, 4, 3], 10) == [0, 1, 1, 0]
    r = random.Random(6)
    sizes, rooms, want = sorted((r.randint(1, 50) for _ in range(500)), reverse=True), [], []
    for s in sizes:
        fits = [(room, i) for i, room in enumerate(rooms) if room >= s]
        i = min(fits)[1] if fits else len(rooms)
        if not fits:
            rooms.append(60)
        rooms[i] -= s
        want.append(i)
    assert sharding.best_fit_decreasing(sizes, 60) == want


def test_empty_tables(spark, tmp_path):
    docs = frame(spark, [])
    benchmark = spark.createDataFrame([], "item_id string, text string")
    words, bytes_ = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.json")
    assert packing.pack_documents(docs, words).count() == 0
    token_store.write_tokens(docs, str(tmp_path / "empty"), bytes_)
    assert token_store.read_tokens(spark, str(tmp_path / "empty")).count() == 0
    for f in (simhash.near_duplicates, repeats.remove_repeats, lines.dedupe_lines, sharding.shard_documents):
        assert f(docs).count() == 0
    assert decontamination.find_passages(docs, benchmark).count() == 0
    assert decontamination.find_passages(frame(spark, ["a b"]), benchmark).first()["n_hit"] == 0
