"""Classifiers on small made-up texts: held-out accuracy and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from topup_pulse.llm import quality, toxicity

# All texts and insults here are made up for the tests.
WORDS = "river stone lantern garden winter letter morning copper window harbour basket meadow thunder candle orchard".split()
INSULTS = ["blorfhead", "grumbazole", "snivelwort"]


def _text(draw, size, insult=None):
    words = [draw.choice(WORDS) for _ in range(size)]
    if insult:
        words[draw.randrange(size)] = insult
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def toxic_rows():
    draw = random.Random(1)
    return [(_text(draw, draw.randint(5, 60), draw.choice(INSULTS) if i % 4 == 0 else None), int(i % 4 == 0)) for i in range(400)]


def test_toxicity_finds_inflected_insults(spark, toxic_rows):
    model = toxicity.fit(spark.createDataFrame(toxic_rows[:300], "text string, label int"))
    held = model.scores([t.encode() for t, _ in toxic_rows[300:]])
    assert ((held >= 0.3) == np.array([label == 1 for _, label in toxic_rows[300:]])).mean() > 0.97
    new, clean = model.scores([b"What a pair of BLORFHEADS in the garden", b"What a pair of candles in the garden"])
    assert new > 0.5 > clean


def test_toxicity_scores_odd_rows(spark, toxic_rows):
    model = toxicity.fit(spark.createDataFrame(toxic_rows, "text string, label int"))
    long = "river stone " * 200_000
    rows = [(1, None, "x"), (2, "", "x"), (3, "  \n", "x"), (4, long, "x"), (5, long + "blorfhead", "x"), (5, long + "blorfhead", "x")]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score string"), model)
    assert scored.columns == ["doc_id", "text", "score"]
    found = {r.doc_id: r.score for r in scored.select("doc_id", "score").collect()}
    assert scored.count() == 6 and all(0 <= s <= 1 for s in found.values())
    assert found[1] == found[2] and found[5] > 0.3 > found[4]


def test_toxicity_without_training_rows_or_documents(spark):
    nothing = toxicity.fit(spark.createDataFrame([], "text string, label int"))
    assert nothing.scores([b"anything"])[0] == 0.5
    one_label = toxicity.fit(spark.createDataFrame([("fine", 0), ("good", 0)], "text string, label int"))
    assert one_label.scores([b"anything"])[0] < 0.5
    assert toxicity.score_toxicity(spark.createDataFrame([], "text string"), nothing).count() == 0


def test_quality_learns_without_bad_labels(spark):
    draw = random.Random(2)
    good = [(_text(draw, draw.randint(20, 90)),) for _ in range(600)]
    junk = [(" ".join(w.upper() + "!!" for w in _text(draw, 40).split()),) for _ in range(100)]
    mix = good[300:] + junk
    model = quality.fit(spark.createDataFrame(good[:300], "text string"), spark.createDataFrame(mix, "text string"))
    assert 0.6 < model.prior < 0.9
    rows = [(i, t) for i, (t,) in enumerate(mix)] + [(-1, None), (-2, "")]
    scored = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string"), model)
    found = {r.doc_id: r.score for r in scored.collect()}
    assert np.mean([found[i] >= 0.7 for i in range(300)]) > 0.95
    assert np.mean([found[i] >= 0.7 for i in range(300, 400)]) < 0.05
    assert found[-1] == found[-2] and 0 <= found[-1] <= 1


def test_quality_without_samples_is_undecided(spark):
    empty = spark.createDataFrame([], "text string")
    assert quality.fit(empty, empty).scores([b"anything"])[0] == 0.5


def test_prior_is_the_share_of_positives():
    draw = np.random.default_rng(3)
    positive, negative = draw.normal(3, 1, 4000), draw.normal(-3, 1, 4000)
    assert abs(quality.estimate_prior(positive, np.concatenate([positive[:2800], negative[:1200]])) - 0.7) < 0.05
