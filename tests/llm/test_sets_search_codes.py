"""SetSketch groups, ranked search and vector codes against brute force on small made-up rows."""

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from topup_pulse.llm import lexical, part_codes, queries, setsketch, texts

WORDS = [f"w{n}" for n in range(400)] + ["Größe", "日本", "ÉTÉ"]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _set(text, words):
    parts = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    if len(parts) < words:
        return {tuple(parts)} if parts else set()
    return {tuple(parts[i : i + words]) for i in range(len(parts) - words + 1)}


def _copies(draw, base, count, edits):
    """``count`` copies of ``base`` with up to ``edits`` words changed in each."""
    for _ in range(count):
        words = list(base)
        for place in draw.sample(range(len(words)), draw.randint(0, edits)):
            words[place] = f"x{draw.random()}"
        yield " ".join(words)


def _classes(sets, percent):
    low = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]):
            x, y = sorted((low[a], low[b]))
            low = {i: x if c == y else c for i, c in low.items()}
    return low


@pytest.mark.parametrize("crowd, block", [(50, 128), (5, 16)])
def test_similar_sets_equal_brute_force(spark, monkeypatch, crowd, block):
    monkeypatch.setattr(setsketch, "CROWD", crowd)
    monkeypatch.setattr(setsketch, "BLOCK", block)
    draw = random.Random(crowd)
    rows = [None, "", " \t\n", "one", "One", "one two", "two one", "\x1cone", "a b c", "A b\x0bc"]
    for length, count, edits in ((60, 40, 4), (150, 60, 9), (30, 10, 2), (700, 5, 30)):
        rows += _copies(draw, draw.choices(WORDS, k=length), count, edits)
    rows += [" ".join(draw.choices(WORDS, k=80)) for _ in range(20)]
    rows += rows[20:40]
    ids = draw.sample(range(-50, 1000), len(rows))
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, rows)] + [(None, "one", 0)], "doc_id long, text string, size int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in setsketch.near_duplicate_sets(docs, words=3, percent=85).collect()}
    sets = {i: _set(t, 3) for i, t in zip(ids, rows)}
    classes = _classes(sets, 85)
    assert found == {i: (len(sets[i]), classes[i]) for i in ids}
    assert setsketch.near_duplicate_sets(docs.limit(0)).count() == 0


def test_sketches_merge_and_tell_similar_sets_from_others():
    draw = np.random.default_rng(5)
    a, b = draw.integers(0, 1 << 63, (2, 90_000), dtype=np.uint64)
    both = np.maximum(setsketch.registers(a), setsketch.registers(b))
    assert (setsketch.registers(np.concatenate([a, b])) == both).all()
    pairs = [(a[:1000], a[shift : 1000 + shift]) for shift in (0, 40, 80, 300)]
    sketches = np.array([[setsketch.registers(s) for s in pair] for pair in pairs])
    sizes = np.full(len(pairs), 1000)
    assert setsketch.may_be_similar(sketches[:, 0], sketches[:, 1], sizes, sizes, 0.85).tolist() == [True, True, True, False]


@pytest.mark.parametrize("size", [1, 3, 7, 1 << 20])
def test_words_are_never_cut(size):
    text = "Ab,c  dEf é9\t longerword ".encode()
    assert [w for part in texts.word_lists(text, size=size) for w in part] == texts.plain_words(text)
    assert [w for part in texts.word_lists(text, texts.SPACED_BYTES, size) for w in part] == text.lower().split()


def _ranked(documents, items, most):
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _lower(text)))
    counts = {i: terms(t) for i, t in documents}
    known, total = sum(1 for c in counts.values() if c), sum(c.total() for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 50 + 50 * c.total() * known // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * known + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms(text) if c[t])
            scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1) if score < 0]
    return sorted(rows)


@pytest.mark.parametrize("shard, stride", [(1 << 14, 64), (40, 1)])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, shard, stride):
    monkeypatch.setattr(lexical, "SHARD_ROWS", shard)
    monkeypatch.setattr(lexical, "STRIDE", stride)
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 700)
    draw = random.Random(8)
    skewed = lambda k: ", ".join(draw.choices(WORDS, [1 / (n + 1) for n in range(len(WORDS))], k=k))
    documents = [(i, skewed(draw.randint(1, 90))) for i in range(200)] + [(300 + i, "w7 W7-w8") for i in range(9)]
    documents += [(400, None), (401, ""), (402, "?!"), (403, skewed(5000))]
    items = [(i, skewed(draw.randint(1, 12))) for i in range(30)] + [(50, None), (51, "unheard of"), (52, "w7 w7 W8"), (53, "日本")]
    docs = spark.createDataFrame([(*d, "x") for d in documents] + [(None, "w7", "x")], "doc_id long, text string, n string")
    found = lexical.search_text(docs, spark.createDataFrame(items, "item_id long, text string"), most=12)
    assert sorted(map(tuple, found.collect())) == _ranked(documents, items, 12)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert lexical.search_text(docs.limit(0), asked).count() == lexical.search_text(docs, asked.limit(0)).count() == 0


def test_search_stops_before_the_lists_end():
    documents = 20_000
    impact = np.concatenate([np.arange(documents, 0, -1), np.arange(documents, 0, -1)])
    owner = np.tile(np.arange(documents), 2)
    index = lexical.ImpactLists(owner, np.repeat([0, 1], documents), impact, 2, documents)
    looked_up = []
    places = index._places_of
    index._places_of = lambda new: looked_up.append(len(new)) or places(new)
    best, scores = index.best(np.array([0, 1]), 5, np.arange(documents))
    assert best.tolist() == [0, 1, 2, 3, 4] and scores[0] == 2 * documents
    assert sum(looked_up) <= 2 * lexical.STRIDE


def _codes(rows, entries, rounds, parts=4):
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(parts)]
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (far(cut(v, p), books[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            mine = {}
            for _, v in kept:
                mine.setdefault(nearest(v, p), []).append(cut(v, p))
            books[p] = [[sum(c) // len(c) for c in zip(*mine[e])] if e in mine else entry for e, entry in enumerate(books[p])]
    codes = {i: [nearest(v, p) for p in range(parts)] for i, v in kept}
    errors = {i: sum(far(cut(v, p), books[p][codes[i][p]]) for p in range(parts)) for i, v in kept}
    return codes, errors, books


@pytest.mark.parametrize("leaves", [512, 5])
def test_vector_codes_equal_brute_force(spark, monkeypatch, leaves, tmp_path):
    monkeypatch.setattr(part_codes, "LEAVES", leaves)
    draw = random.Random(leaves)
    coarse = lambda: [draw.choice([-0.5, 0.0, 0.001, 0.25]) if draw.random() < 0.7 else draw.uniform(-1, 1) for _ in range(12)]
    rows = [(i, coarse()) for i in range(120)]
    rows += [(200 + i, rows[i % 3][1]) for i in range(30)]
    rows += [(300, None), (301, [None] * 12), (302, [math.nan] * 12), (303, [math.inf] + [0.0] * 11), (-5, [0.0] * 12), (304, [])]
    labelled = [(i, v, None if i % 4 == 0 else i % 3) for i, v in rows]
    vectors = spark.createDataFrame(labelled, "vec_id long, embedding array<double>, label int")
    coded, books = part_codes.compress(vectors, entries=20, rounds=3)
    codes, errors, want = _codes(rows, 20, 3)
    assert books.tolist() == want
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == {i: (codes[i], errors[i]) for i in codes}
    assert part_codes.compress(vectors.limit(0))[0].count() == 0

    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, books = _codes(rows, 256, 4)
    totals = Counter()
    for i, _, label in labelled:
        totals[label] += errors.get(i, 0)
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    want = {(i, bytes(codes[i]).hex(), errors[i], totals[label], digest) for i, _, label in labelled if i in codes}
    assert set(map(tuple, queries.vector_codes(spark, str(tmp_path)).collect())) == want
