"""The jobs over whole tables against plain Python, on small tables with odd rows."""

import hashlib
import re
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash

from topup_pulse.llm import queries

PLAIN_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SPACED_WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def documents(data_root):
    return _table(f"{data_root}/odd", "documents")


def _words(pattern, text):
    return pattern.findall((text or "").translate(LOWER))


def test_contaminated_documents(spark, odd, documents):
    windows = defaultdict(set)
    for item in _table(odd, "benchmark"):
        words = _words(PLAIN_WORD, item["text"])
        size = min(13, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[at : at + size])].add(str(item["item_id"]))
    found = {r.doc_id: r for r in queries.contaminated_documents(spark, odd).collect()}
    assert len(found) == len(documents)
    for doc in documents:
        words, hit, ids = _words(PLAIN_WORD, doc["text"]), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if items := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    ids |= items
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        expected = (doc["doc_id"], len(words), len(hit), len(ids), digest, len(hit) > 0 and 20 * len(hit) >= len(words))
        assert tuple(found[doc["doc_id"]]) == expected


def _simhash(text):
    words = _words(SPACED_WORD, text)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark, odd, documents):
    prints = {d["doc_id"]: _simhash(d["text"]) for d in documents}
    distinct, group = sorted(set(prints.values())), {}
    for start in distinct:
        if start not in group:
            group[start], waiting = start, [start]
            while waiting:
                here = waiting.pop()
                near = [p for p in distinct if p not in group and (p ^ here).bit_count() <= 4]
                group |= dict.fromkeys(near, start)
                waiting += near
    first = {}
    for doc_id in sorted(prints):
        first.setdefault(group[prints[doc_id]], doc_id)
    found = sorted(map(tuple, queries.near_duplicate_documents(spark, odd).collect()))
    assert found == [(i, f"{p:016x}", first[group[p]]) for i, p in sorted(prints.items())]


def test_document_licenses(spark, odd, documents):
    found = {r.doc_id: r for r in queries.document_licenses(spark, odd).collect()}
    assert len(found) == len(documents)
    for doc in documents:
        words, places = _words(PLAIN_WORD, doc["text"]), []
        for phrase, label in queries.LICENSE_PHRASES.items():
            size = len(phrase.split())
            places += [(at, label) for at in range(len(words)) if words[at : at + size] == phrase.split()]
        row, starts = found[doc["doc_id"]], [at for at, _ in places]
        base = {label for _, label in places}
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(base)) and base <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_source_mix(spark, odd, documents):
    sizes = defaultdict(int)
    for doc in documents:
        sizes[doc["source"]] += len(_words(SPACED_WORD, doc["text"]))
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {source: (5, 2, 1)[place % 3] for place, source in enumerate(ordered)}
    target, rest, open_sources = {}, 1.5 * sum(sizes.values()), set(ordered)
    while open_sources:
        share = rest / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * share > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] if full else weights[s] * share for s in full or open_sources}
        rest -= sum(target[s] for s in full)
        open_sources -= full or set(open_sources)
    source, taken = {d["doc_id"]: d["source"] for d in documents}, defaultdict(int)
    rows = queries.source_mix(spark, odd).collect()
    assert len(rows) == len(documents)
    for row in rows:
        of = source[row.doc_id]
        taken[of] += row.taken
        assert row.source_size == sizes[of] and row.target == pytest.approx(target[of]) and row.taken <= 2 * row.size
    longest = max(r.size for r in rows)
    assert all(abs(taken[s] - target[s]) <= longest for s in ordered)


def test_page_archives(spark, odd):
    pages, first, expected = sorted(_table(odd, "pages"), key=lambda p: p["page_id"]), {}, []
    for page in pages:
        payload = (page["html"] or "").encode()
        response = first.setdefault(payload, page["page_id"]) if len(payload) >= 100 else page["page_id"]
        revisit = response != page["page_id"]
        expected.append((page["page_id"], len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", response if revisit else None))
    assert sorted(map(tuple, queries.page_archives(spark, odd).collect())) == expected


@pytest.mark.parametrize("job, threshold", [(queries.document_toxicity, 0.3), (queries.document_quality, 0.7)])
def test_scores_of_all_documents(spark, odd, documents, job, threshold):
    rows = job(spark, odd).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d["doc_id"] for d in documents)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= threshold)
