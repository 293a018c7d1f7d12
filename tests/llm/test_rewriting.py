"""Surrogates, archives, mixing and vector search on small made-up rows."""

import hashlib
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from topup_pulse.llm import ann, mixing, pii, warc

DOCS = "doc_id long, text string, source string"


def test_surrogates_keep_kind_form_and_identity(spark):
    # All persons, numbers and keys are made up for the test.
    rows = [
        (1, "Write to jo.smith7@mail.example.net or +1 (743) 555-3824. Anna Keller knows."),
        (2, "JO.SMITH7@MAIL.EXAMPLE.NET, card 4785 3805 9239 1139, host 10.20.30.40."),
        (3, "Card 4785380592391139 and 4785380592391138; call +1 743 555 3824"),
        (4, 'token = "0123456789abcdef0123456789abcdef01234567" for Иван Петров'),
        (5, "Nothing here in 2024, version 4.0."),
        (6, None),
        (7, ""),
        (1, "Write to jo.smith7@mail.example.net or +1 (743) 555-3824. Anna Keller knows."),
    ]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, replaced string")
    out = pii.replace_personal_data(docs, "test key").collect()
    assert len(out) == 8
    text = {r.doc_id: r.text for r in out}
    count = {r.doc_id: r.replaced for r in out}
    assert count == {1: 3, 2: 3, 3: 3, 4: 2, 5: 0, 6: 0, 7: 0}
    assert text[5] == rows[4][1] and text[6] is None and text[7] == ""
    form = re.fullmatch(r"Write to ([a-z]{2}\.[a-z]{5}\d@example\.net) or (\+\d \(\d{3}\) \d{3}-\d{4})\. (\w+) \w+ knows\.", text[1])
    assert form and form[3] in pii.GIVEN_NAMES["latin", "f"]
    assert form[1].upper() in text[2]
    digits = lambda s: re.sub(r"\D", "", s)
    card, again, other = (digits(x) for x in (re.search(r"card ([\d ]+),", text[2])[1], *re.findall(r"\d{16}", text[3])))
    assert card == again != other and digits(form[2]) in digits(text[3])
    given = re.search(r"for (\w+) \w+$", text[4])[1]
    assert given in pii.GIVEN_NAMES["cyrillic", "m"]
    for secret in ("smith7", "3824", "Keller", "1139", "10.20.30.40", "0123456789abcdef", "Петров"):
        assert not any(secret in (t or "") for t in text.values())
    assert pii.replace_personal_data(docs.limit(0), "test key").count() == 0


def test_persons_are_found_by_any_common_name_and_surname(spark):
    # All persons are made up for the test.
    names = ["Mary Jones", "Anna McDonald", "Anna O'Brien", "Anna Smith-Jones", "Anna Maria Keller", "John F. Weaver", "Jean-Pierre Dupont",
             "Greta van der Berg", "Luis Ortega Márquez", "PETER WAGNER", "Ксения Орлова", "Фёдор Ильич Белов"]
    docs = spark.createDataFrame([(i, f"Then {name} said so.") for i, name in enumerate(names)], "doc_id long, text string")
    for r in pii.replace_personal_data(docs, "test key").collect():
        assert r.replaced == 1 and re.fullmatch(r"Then \w+ \w+ said so\.", r.text), r
        assert not any(word in r.text for word in re.split("[ -]", names[r.doc_id])[1:]), r


def test_later_mentions_follow_the_person(spark):
    # All persons are made up for the test.
    text = "Keller's friend Anna Keller met Peter Brandt. Later Keller called, Brandt left, and Anna stayed in the Kellerei."
    docs = spark.createDataFrame([(1, text), (2, "Keller is a cellar.")], "doc_id long, text string")
    out = {r.doc_id: r for r in pii.replace_personal_data(docs, "test key").collect()}
    form = re.fullmatch(r"(\w+)'s friend (\w+) \1 met \w+ (\w+)\. Later \1 called, \3 left, and \2 stayed in the Kellerei\.", out[1].text)
    assert form and form[1] != "Keller" and form[3] != "Brandt" and out[1].replaced == 6
    assert out[2].text == "Keller is a cellar."


def test_common_key_formats_are_replaced(spark):
    # All keys are made up for the test; they are put together here so that no scanner takes them for real ones.
    body = "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dE3fG5h"
    secrets = ["AKIA" + "QWERTYUIOPASDFGH", "ghp_" + body[:36], "AIza" + body[:35], "xoxb-" + "123456789012-" + body[:20], "sk_live_" + body[:24],
               "sk-" + body, "eyJ" + body[:20] + ".eyJ" + body[:22] + "." + body[3:30]]
    texts = [f"Use {s} here." for s in secrets] + ['password = "hunter2-hunter2"', "API_KEY=" + body[:20], f"-----BEGIN PRIVATE KEY-----\n{body}\n{body}\n-----END PRIVATE KEY-----"]
    out = {r.doc_id: r for r in pii.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "test key").collect()}
    for i, text in enumerate(texts):
        assert out[i].replaced == 1 and len(out[i].text) == len(text), out[i]
        assert not any(part in out[i].text for part in (body[3:20], "hunter2", "QWERTY")), out[i]
    assert out[0].text.startswith("Use AKIA") and out[1].text.startswith("Use ghp_")


def _replaced(spark, texts):
    rows = pii.replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key")
    return [r.text for r in rows.orderBy("doc_id").collect()]


def test_nothing_but_personal_data_changes(spark):
    """Random texts of made-up fragments: what stands between the data found is kept to the letter."""
    draw = random.Random(3)
    begin, end = "-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"
    private = ["Anna Keller", "Peter Novak", "ann@site.org", "+49 30 5551234", "10.20.30.40", "AKIA" + "ABCDEFGH12345678", "0" * 31 + "a1"]
    plain = [" wrote this. ", begin, end, " ask the administrator for it, and wait until they answer ", "\n", " 12 ", " @ ", "$1 \\1 ", "über ", " sk- ", " password= "]
    texts = [f"Anna Keller wrote this first. {begin} ask the administrator for the key that was sent {end} and this sentence comes last."]
    texts += ["".join(draw.choice(private if draw.random() < 0.3 else plain) for _ in range(draw.randint(1, 12))) for _ in range(200)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    pieces = docs.select("text", pii.personal_data(F.col("text")).alias("found"), pii.between_personal_data(F.col("text")).alias("between")).collect()
    for row in pieces:
        assert "".join(a + b for a, b in zip(row.between, [*row.found, ""], strict=True)) == row.text
    new = _replaced(spark, texts)
    assert new[0].endswith(" and this sentence comes last.") and "Keller" not in new[0]
    for row, text in zip(pieces, new):
        at = 0
        for piece in row.between:
            # Later mentions of a person are replaced between the data.
            if not re.search("Anna|Keller|Peter|Novak", piece):
                at = text.index(piece, at) + len(piece)


def test_numbers_keep_country_form_and_check_digits(spark):
    """All numbers are made up or published examples."""
    made_up = ["743-555-3824", "030 5551234", "+49 30 5551234", "+1 743 555 3824", "2001:db8:85a3:8d3:1319:8a2e:370:7348", "2001:db8::ff00:42", "4111 1111 1111 1111", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"]
    new = [text.removeprefix("It is ").removesuffix(", he said.") for text in _replaced(spark, [f"It is {value}, he said." for value in made_up])]
    for old, value in zip(made_up, new):
        assert value != old and len(value) == len(old) and re.sub(r"\w", "x", value) == re.sub(r"\w", "x", old)
    assert new[1][0] == "0" and new[2].startswith("+49 ") and new[3].startswith("+1 ")
    digits = [int(d) for d in new[6].replace(" ", "")][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    for iban in (value.replace(" ", "") for value in new[7:]):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert new[7][:2] == "DE" and new[8][:2] == "GB"
    clean = ["Call std::abs or add::bad at 12:30:45 on 2024-05-06, page 030, version 1.2.3.", "ISBN 978-3-16-148410-0 costs 030 12 EUR"]
    assert _replaced(spark, clean) == clean


def test_crowded_values_stay_distinct(spark):
    values = spark.range(900).select(F.lit("number").alias("kind"), F.format_string("%013d", F.col("id")).alias("value"))
    short = spark.range(200).select(F.lit("email").alias("kind"), F.concat(F.chr(F.lit(97) + F.col("id") % 20), F.lit("@m"), F.col("id").cast("string"), F.lit(".org")).alias("value"))
    given = pii.assign_surrogates(values.unionAll(short), "test key").collect()
    assert len(given) == 1100 == len({(r.kind, r.surrogate) for r in given})
    assert not {r.surrogate for r in given} & {r.value for r in given}


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "PART_BYTES", 2000)
    large = np.random.default_rng(0).bytes(3 * warc.CHUNK_BYTES + 17)
    payloads = {1: b"short", 2: b"short", 3: b"x" * 99, 4: b"x" * 99, 9: b"y" * 100, 7: b"y" * 100, 8: b"y" * 100, 5: large, 6: large, 10: b"", 11: None, 12: b"WARC/1.1\r\n\r\n" * 30}
    rows = [(i, f"http://a.example/\r\n{i}" if i % 2 else None, None if p is None else bytearray(p)) for i, p in payloads.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary").withColumn("payload", F.coalesce("payload", F.lit(b"")))
    folder = "file://" + tempfile.mkdtemp(prefix="warc-test-")
    parts = warc.write_archives(warc.mark_revisits(pages), folder, "2024-01-01T00:00:00Z")
    chunks = warc.read_chunks(parts, folder).orderBy("record_id", "chunk_no").collect()
    got = {}
    for row in chunks:
        got.setdefault(int(row.record_id.split(":")[-1]), []).append(row)
    for page, payload in payloads.items():
        records, payload = got.pop(page), payload or b""
        first = min(i for i, p in payloads.items() if (p or b"") == payload) if len(payload) >= 100 else page
        assert [r.chunk_no for r in records] == list(range(len(records))) and [r.last for r in records] == [False] * (len(records) - 1) + [True]
        assert records[-1].digest == hashlib.sha256(payload).hexdigest() and records[-1].payload_bytes == len(payload)
        if first == page:
            assert b"".join(r.data for r in records) == payload and records[0].record_type == "response"
            assert records[0].digest == hashlib.sha256(payload[: warc.CHUNK_BYTES]).hexdigest()
        else:
            assert (records[0].record_type, records[0].refers_to, records[0].data) == ("revisit", f"urn:page:{first}", None)
    assert not got
    none = warc.write_archives(warc.mark_revisits(pages.limit(0)), folder, "2024-01-01T00:00:00Z")
    assert warc.read_chunks(none, folder).count() == 0


def test_targets_by_weight_with_limits(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 1000, 1.0), ("d", 50, 5.0), ("e", 0, 1.0), ("f", 30, 0.0)], "s string, source_size long, weight double")
    found = {r.s: r.target for r in mixing.source_targets(sources, 1.5, 2.0).collect()}
    # 1,785 words: a, b and d are full at 20, 200 and 100, e has none, and c takes the rest.
    assert found == pytest.approx({"a": 20, "b": 200, "c": 1465, "d": 100, "e": 0, "f": 0})


def test_mix_follows_the_schedules(spark):
    rows = [(i, "word " * (i % 7 + 1), "early" if i % 3 else "late") for i in range(600)]
    rows += [(1000, "alone " * 40, None), (1001, None, "early"), (1002, "", None), (1003, "unplanned", "other"), (5, rows[5][1], "early")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], f"{DOCS}, taken int")
    plans = spark.createDataFrame([("early", [3.0, 0.0]), ("late", [0.0, 3.0]), (None, [1.0, 1.0])], "source string, weights array<double>")
    mixed = mixing.mix_sources(docs, plans, share=1.2, most=2.0)
    found = mixed.collect()
    assert len(found) == len(rows)
    taken, position = {}, {}
    for r in found:
        assert 0 <= r.taken <= 2 * r["size"] and (r.taken > 0) == (len(r.positions) > 0)
        taken[r.source] = taken.get(r.source, 0) + r.taken
        position.setdefault(r.source, []).extend(r.positions)
        if r.source != "other":
            target = r.target
            assert target <= 2 * r.source_size + 1e-6
    targets = {r.source: r.target for r in found}
    assert all(abs(taken[s] - targets[s]) <= 1 for s in targets) and taken["other"] == 0
    assert np.mean(position["early"]) == pytest.approx(1 / 3, abs=0.03) and np.mean(position["late"]) == pytest.approx(2 / 3, abs=0.03)
    again = mixing.mix_sources(docs.repartition(7), plans, share=1.2, most=2.0)
    key = lambda r: (r.doc_id, r.taken, r.positions)
    assert sorted(map(key, again.collect())) == sorted(map(key, found))
    order = [r.position for r in mixing.in_training_order(mixed).collect()]
    assert order == sorted(order) and len(order) == sum(map(len, position.values()))
    assert mixing.mix_sources(docs.limit(0), plans, share=1.2, most=2.0).count() == 0


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ann, "BLOCK_ROWS", 300)
    monkeypatch.setattr(ann, "BLOCK_QUERIES", 20)
    x = np.random.default_rng(1).standard_normal((1000, 24))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[500:520] = x[500]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] + [1.0] * 23), (2080, []), (2100, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in ann.search(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1000, 20))
    recall = []
    for query, near in found.items():
        score = x @ x[query]
        score[query] = -np.inf
        want = np.lexsort((np.arange(1000), -score.round(12)))[:20]
        recall.append(len({i for i, _ in near} & set(want.tolist())) / 20)
        assert len(near) == 20 and all(abs(s - score[i]) < 1e-12 for i, s in near)
    assert np.mean(recall) >= 0.9
    assert [i for i, _ in found[500]][:19] == list(range(501, 520))
    few = ann.search(vectors.where("vec_id < 3"), vectors.where("vec_id = 0")).collect()
    assert len(few) == 2
    assert ann.search(vectors.limit(0), vectors).count() == 0


def test_vectors_that_stand_apart_get_all_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(ann, "BLOCK_ROWS", 500)
    draw = np.random.default_rng(2)
    centres = np.repeat(draw.standard_normal((39, 24)), 40, axis=0)
    x = np.vstack([centres + 0.01 * draw.standard_normal(centres.shape), draw.standard_normal((10, 24))])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in ann.search(vectors, vectors.where("vec_id >= 1560 or vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert {q: len(near) for q, near in found.items()} == {q: 20 for q in (*range(0, 1560, 100), *range(1560, 1570))}
    for query in range(1560, 1570):
        score = x @ x[query]
        score[query] = -np.inf
        assert len(set(found[query]) & set(np.argsort(-score)[:20].tolist())) >= 18


def test_small_tables_return_all_candidates(spark):
    x = np.random.default_rng(3).standard_normal((10, 24))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    pairs = {(r.query_id, r.vec_id) for r in ann.search(vectors, vectors).collect()}
    assert pairs == {(a, b) for a in range(10) for b in range(10) if a != b}


def test_equal_vectors_tie(spark):
    """Copies of a vector have one score, so the smaller ids come first."""
    draw = np.random.default_rng(9)
    some = draw.standard_normal((40, 37))
    rows = [(i, some[i % 40].tolist()) for i in range(1200)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = ann.search(vectors, vectors.where("vec_id < 40"), neighbours=20).collect()
    for query in range(40):
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [i for _, i, _ in mine] == [query + 40 * n for n in range(1, 21)] and len({s for *_, s in mine}) == 1
