"""Each stage of the corpus pipeline on made-up rows, odd ones among them."""

import random

import pytest

import corpus_pipeline as corpus

# All texts, names and insults here are made up for the tests.
WORDS = "river stone lantern garden winter letter morning copper window harbour basket meadow thunder candle orchard".split()
SCHEMA = "doc_id long, text string, source string, score double, component_id long, items string, position string"


def _text(draw, size):
    return " ".join(draw.choices(WORDS, k=size))


def _docs(spark, texts):
    rows = [(i, t, "web" if (i or 0) % 3 else None, 0.5, 7, "kept", "kept") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Labelled documents, a quarter of them toxic, and one benchmark item."""
    draw, folder = random.Random(8), str(tmp_path_factory.mktemp("tables"))
    texts = [(i, _text(draw, 30) + (" blorfhead" if i % 4 == 0 else "")) for i in range(400)]
    _docs(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(WORDS))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_toxic_documents_go(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").unionAll(_docs(spark, [(900, None), (901, ""), (902, "a quiet garden"), (902, "a quiet garden")]))
    kept = corpus.drop_toxic(spark, docs, tables)
    assert kept.columns == docs.columns
    assert _ids(kept) == [i for i in range(400) if i % 4] + [900, 901, 902, 902]


def test_one_of_each_group_stays(spark, tables):
    draw = random.Random(9)
    texts = [_text(draw, 60) for _ in range(4)]
    docs = _docs(spark, [(5, texts[0]), (3, texts[0]), (3, texts[0]), (4, texts[1]), (4, texts[2]), (None, texts[3]), (8, None), (9, "")])
    kept = corpus.drop_near_duplicates(spark, docs, tables)
    assert kept.columns == docs.columns and _ids(kept) == [3, 4, 4, 8, None]


def test_contaminated_documents_go(spark, tables):
    item = " ".join(WORDS)
    docs = _docs(spark, [(1, f"Question: {item.upper()}?"), (2, " ".join(WORDS[:12])), (3, None), (4, "x " * 400 + item), (None, "y")])
    kept = corpus.drop_contaminated(spark, docs, tables)
    assert kept.columns == docs.columns and _ids(kept) == [2, 3, 4, None]


def test_private_data_is_replaced(spark, tables):
    docs = _docs(spark, [(1, "Write to anna.keller@mail.test today"), (2, "nothing here"), (3, None), (None, "Call +49 30 5551 2345")])
    out = {r.doc_id: r for r in corpus.replace_private(spark, docs, tables).collect()}
    assert len(out) == 4 and out[2].text == "nothing here" and out[3].text is None and out[1].items == "kept"
    assert "keller" not in out[1].text and out[1].text.startswith("Write to ") and out[1].text.endswith(" today")
    assert "5551 2345" not in out[None].text and out[None].text.startswith("Call +49 ")


def test_the_mix_holds_half_as_much_again(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert 570 <= corpus.mix(spark, docs, tables).count() <= 630


@pytest.mark.parametrize("name, stage", corpus.STAGES)
def test_stages_take_empty_tables(spark, tables, name, stage):
    assert stage(spark, _docs(spark, []), tables).count() == 0
