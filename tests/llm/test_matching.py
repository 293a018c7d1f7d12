"""Near duplicates, decontamination, licences and URLs against brute force on small made-up rows."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from topup_pulse.llm import components, decontamination, licenses, simhash, url_filter

VOCABULARY = [f"w{n}" for n in range(300)]


def _components(nodes, linked):
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in itertools.combinations(nodes, 2):
            if linked(a, b):
                low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_chains_stars_and_pairs(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 130)]
    links = spark.createDataFrame(chain + star + [(7, 7), (2, 1), (None, 3), (200, 199)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {199: 199, 200: 199}
    assert components.connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [1000, 0])
def test_near_fingerprints_equal_brute_force(spark, crowd):
    draw = random.Random(crowd)
    bits = {0}
    for _ in range(12):
        centre = draw.getrandbits(64)
        bits |= {centre} | {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 7))) for _ in range(12)}
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(sorted(bits))]
    of = {i: b % (1 << 64) for i, b in rows}
    for most in (2, 4):
        links = simhash.near_links(spark.createDataFrame(rows, "node long, bits long"), most, crowd)
        found = {r.node: r.component for r in components.connected_components(links).collect()}
        want = _components(list(of), lambda a, b: (of[a] ^ of[b]).bit_count() <= most)
        assert {n: found.get(n, n) for n in of} == want


def test_near_duplicates_with_odd_rows(spark):
    text = " ".join(random.Random(4).choices(VOCABULARY, k=400))
    other = " ".join(random.Random(5).choices(VOCABULARY, k=400))
    rows = [(9, text, 1), (3, text.upper(), 1), (5, text.replace(" ", "\n\t"), 1), (4, other, 1), (4, other, 1), (7, None, 1), (6, "", 1), (8, " \t ", 1), (None, text, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits int")
    found = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(3, 3), (4, 4), (4, 4), (5, 3), (6, 6), (7, 6), (8, 6), (9, 3)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_unrelated_texts_with_one_id_both_stay(spark):
    text, other = (" ".join(random.Random(seed).choices(VOCABULARY, k=400)) for seed in (4, 5))
    rows = [(5, text), (5, other), (5, text), (9, text.upper()), (None, text)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame([rows[0], rows[1], rows[4]], "doc_id long, text string").collect()))


WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_found_items_equal_brute_force(spark):
    draw = random.Random(6)
    items = [(i, " ".join(draw.choices(VOCABULARY, k=size))) for i, size in enumerate([5, 12, 13, 14, 20, 27, 60, 1])]
    items += [(20, items[4][1]), (21, ""), (22, None), (23, "?!"), (24, " ".join(["again"] * 20)), (25, "Übung macht den Meister")]
    texts = [None, "", "...", " ".join(["again"] * 50), "x ÜBUNG übung Übung, macht... DEN\nmeister x"]
    for _ in range(60):
        parts = draw.choices(VOCABULARY, k=draw.randint(0, 30))
        for _ in range(draw.randint(1, 3)):
            words = draw.choice([t for _, t in items if t]).split()
            start = draw.randint(0, len(words) - 1)
            parts += words[start : start + draw.randint(1, 40)] + draw.choices(VOCABULARY, k=draw.randint(0, 3))
        texts.append(draw.choice([" ", ", ", "\n"]).join(parts))
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    found = {r.doc_id: r for r in decontamination.find_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for number, text in enumerate(texts):
        words, hit, ids = _words(text), set(), set()
        for item, content in items:
            wanted = _words(content)
            size = min(13, len(wanted))
            for at, start in itertools.product(range(len(wanted) - size + 1), range(len(words) - size + 1)):
                if size and words[start : start + size] == wanted[at : at + size]:
                    hit.update(range(start, start + size))
                    ids.add(str(item))
        row = found[number]
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(ids))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
        spans = [w for run in row.runs for w in _words(text[run.start : run.end])]
        assert spans == [words[i] for i in sorted(hit)]


def test_large_item_sets_are_scanned_one_block_at_a_time(spark, monkeypatch):
    draw = random.Random(8)
    items = [(i, " ".join(draw.choices(VOCABULARY, k=20))) for i in range(12)]
    docs = [(i, f"Before {items[i][1]} between {items[(i + 5) % 12][1]} after") for i in range(12)] + [(3, "clean"), (None, None), (4, items[0][1]), (5, items[0][1])]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole = decontamination.find_items(docs, items)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    parts = decontamination.find_items(docs, items)
    rows = lambda found: sorted(str(r.asDict(recursive=True) | {"runs": sorted(map(tuple, r.runs))}) for r in found.collect())
    assert rows(parts) == rows(whole)
    assert parts._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert len(set(re.findall(r"scan\(text#\d+\)#\d+", parts._jdf.queryExecution().optimizedPlan().toString()))) <= 1


def test_no_items_or_documents(spark):
    docs, items = spark.createDataFrame([(1, "some text")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in decontamination.find_items(docs, items).collect()] == [False]
    assert decontamination.find_items(docs.limit(0), items).count() == 0


def test_licences_and_fixed_phrases(spark):
    filler = " ".join(VOCABULARY)
    texts = {
        1: f"{filler} Released under the MIT License. {filler}",
        2: "MIT-License, mit license; general public LICENSE",
        3: f"{filler}\nThis work is licensed\n * under the GNU General Public License (version 3)",
        4: "Licensed under CC BY-NC 4.0.",
        5: "the license of the general public under version 3",
        6: None,
        7: "",
        8: f"Permission is hereby granted, free of charge, to any person obtaining a copy of this software. {filler} Licensed under the Apache License, Version 2.0",
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(i, filler, 0) for i in range(20, 60)], "doc_id long, text string, places int")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs, {"mit license": "mit", "general public license": "gpl"}).collect()}
    assert [(p.word, p.label) for p in found[2].places] == [(0, "mit"), (2, "mit"), (4, "gpl")]
    labels = {i: [n.label for n in r.notices] for i, r in found.items()}
    assert labels[1] == ["mit"] and labels[3] == ["gpl"] and labels[4] == ["cc-by-nc"] and labels[8] == ["apache", "mit"]
    assert not any(labels[i] for i in (5, 6, 7, 20)) and found[6].n_words == 0
    assert all(0 < n.score <= 1 for r in found.values() for n in r.notices)
    assert licenses.scan_licenses(docs.limit(0), {}).count() == 0


def test_listed_urls_equal_exact_comparison(spark):
    listed = [(f"http://site{n}.example.org/a?x={n}",) for n in range(0, 3000, 3)] + [(None,), ("no host",)]
    urls = [f"https://www.site{n}.example.org:443/a/?x={n}#top" for n in range(3000)] + [None, "", "no host", "http://site0.example.org/a?x=0"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, listed string")
    found = {r.page_id: r.listed for r in url_filter.mark_listed(pages, spark.createDataFrame(listed, "url string")).collect()}
    assert found == {i: (i < 3000 and i % 3 == 0) or i == 3003 for i in range(len(urls))}
    assert not any(r.listed for r in url_filter.mark_listed(pages, spark.createDataFrame([], "url string")).collect())


def test_the_longest_rule_decides(spark):
    rules = (("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block"))
    urls = ["http://A.Example.ORG/es/1", "http://example.org/en", "http://notexample.org/es/", "http://x.com/de/?q", "http://x.com/de", "http://org", "x", None]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame([("http://x.com/de",)], "url string"), rules)
    found = {r.page_id: (r.rule, r.verdict) for r in judged.collect()}
    assert found == {
        0: ("example.org/es/", "block"), 1: ("org/", "allow"), 2: ("org/", "allow"), 3: ("com/de/", "block"),
        4: (None, "block"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"),
    }


def test_long_texts_of_matches_are_scanned_once(monkeypatch):
    """A match at every word: places stay right over a whole long text."""
    scanner = decontamination.Scanner([("one", b"the"), ("two", b"the the end")], 13)
    found = scanner.scan(b"The, " * 200_000 + b"end")
    assert (found["n_words"], found["items"]) == (200_001, ["one", "two"])
    assert [(r["first"], r["last"], r["end"]) for r in found["runs"]] == [(0, 200_001, 1_000_003)]

    notice = b"Licensed under the Apache License, Version 2.0. "
    index = licenses.LicenseIndex(licenses.TEMPLATES, {w: 1.0 for _, t, _ in licenses.TEMPLATES for w in licenses.plain_words(t.encode())}, {"apache license": "apache"})
    far = index.scan(b"word " * 40_000 + notice * 2_000)
    assert [p["word"] for p in far["places"]] == [40_003 + 8 * n for n in range(2_000)]
    monkeypatch.setattr(licenses, "STRETCH", 100)
    assert index.scan(b"word " * 40_000 + notice * 2_000) == far
    notice = far["notices"][0]
    assert (notice["label"], notice["score"]) == ("apache", 1.0) and abs(notice["word"] - 40_000) <= licenses.SLACK
