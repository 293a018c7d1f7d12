"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A word list misses inflected, compounded and disguised insults.  Character n-grams catch their
stems.  Each n-gram's presence counts by the log ratio of how often toxic and clean texts hold it;
logistic regression then weighs the scaled n-grams against each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_pulse.llm import ngrams
from topup_pulse.llm.optimise import minimise, sigmoid
from topup_pulse.llm.samples import stored
from topup_pulse.llm.texts import text_bytes

#: Features are counted and added up in blocks of this many.
BLOCK = 4096
#: Tasks that count n-grams of the (bounded) training rows.
COUNT_TASKS = 16
#: Training rows that one task fits.
SHARE_ROWS = 2500
#: Steps of the optimiser, and the width of the first.
STEPS, RATE = 100, 0.06


@dataclass(frozen=True)
class ToxicityModel:
    """The chosen n-gram features, each with its weight times its log-count ratio, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic; a text without known n-grams gets the intercept's."""
        place = np.full(1 << ngrams.BITS, -1, np.int32)
        place[self.features] = np.arange(len(self.features), dtype=np.int32)
        present = ngrams.Presence(place, len(self.features))
        return sigmoid(self.bias + np.array([self.weights[present.of(text)].sum() for text in texts]))


def _block_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << ngrams.BITS), np.int32)
    for batch in batches:
        counts += ngrams.count_texts_with(text_bytes(batch["text"]), batch["label"].to_numpy())
    blocks = range(0, 1 << ngrams.BITS, BLOCK)
    columns = [[c[b : b + BLOCK].tobytes() for b in blocks] for c in counts]
    yield pa.RecordBatch.from_pydict({"block": pa.array(blocks, pa.int32()), "clean": columns[0], "toxic": columns[1]})


def log_ratios(clean: np.ndarray, toxic: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature's log-count ratio, with one added to every count, and that ratio over its standard error."""
    ratio = np.log((toxic + 1.0) / (totals[1] + 2.0)) - np.log((clean + 1.0) / (totals[0] + 2.0))
    return ratio, ratio / np.sqrt(1.0 / (toxic + 1.0) + 1.0 / (clean + 1.0))


def fit_share(texts: list[bytes], label: np.ndarray, place: np.ndarray, ratio: np.ndarray, bias: float, l2: float) -> np.ndarray:
    """Logistic regression over the scaled n-grams of some texts: a weight for each feature, and the intercept.

    ``place`` maps an n-gram to its feature or to -1, and ``ratio`` scales the features.
    """
    present = ngrams.Presence(place, len(ratio))
    found = [present.of(text) for text in texts]
    column = np.concatenate(found)
    lengths = np.array([len(f) for f in found])
    # One more entry, of no weight, so that each text's sum may start anywhere up to the end.
    padded, starts = np.append(column, len(ratio)), np.cumsum(lengths) - lengths

    def gradient(at: np.ndarray) -> np.ndarray:
        scaled = np.append(ratio * at[:-1], 0.0)
        sums = np.where(lengths > 0, np.add.reduceat(scaled[padded], starts), 0.0)
        error = sigmoid(at[-1] + sums) - label
        slopes = ratio * np.bincount(column, np.repeat(error, lengths), minlength=len(ratio)) / len(label)
        return np.append(slopes + l2 * at[:-1], error.mean())

    return minimise(gradient, np.append(np.zeros(len(ratio)), bias), steps=STEPS, rate=RATE)


def fit(labelled: DataFrame, *, least_z: float = 3.0, l2: float = 1e-3) -> ToxicityModel:
    """Fit the classifier on ``labelled``, a bounded sample with ``text`` and ``label`` (1: toxic).

    N-grams are counted in tasks.  All those whose log-count ratio is ``least_z`` standard errors or
    more from zero are features.  The rows are dealt into shares of about ``SHARE_ROWS``; a task fits each share,
    and the model is the mean of theirs, so that the driver never holds the rows' features.  With no
    rows, or rows of one label only, the model gives every text the smoothed share of toxic rows.  A
    null text counts as empty.
    """
    rows = stored(labelled.repartition(COUNT_TASKS), "toxicity-sample")
    by_label = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    totals = np.array([by_label.get(0, 0), by_label.get(1, 0)], np.float64)
    bias = float(np.log((totals[1] + 0.5) / (totals[0] + 0.5)))
    if not totals.all():
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), bias)

    def surest(table: pa.Table) -> pa.Table:
        clean, toxic = (sum(np.frombuffer(x, np.int32) for x in table[c].to_pylist()) for c in ("clean", "toxic"))
        ratio, z = log_ratios(clean, toxic, totals)
        at = np.flatnonzero(np.abs(z) >= least_z)
        return pa.table({"feature": at + table["block"][0].as_py(), "ratio": ratio[at]})

    counted = rows.mapInArrow(_block_counts, "block int, clean binary, toxic binary")
    chosen = counted.groupBy("block").applyInArrow(surest, "feature long, ratio double").orderBy("feature").toArrow()
    feature, ratio = chosen["feature"].to_numpy(), chosen["ratio"].to_numpy()
    place = np.full(1 << ngrams.BITS, -1, np.int32)
    place[feature] = np.arange(len(feature), dtype=np.int32)

    def fit_one(table: pa.Table) -> pa.Table:
        at = fit_share(text_bytes(table["text"]), table["label"].to_numpy().astype(np.float64), place, ratio, bias, l2)
        return pa.table({"at": np.arange(len(at)), "weight": at})

    shares = max(1, round(totals.sum() / SHARE_ROWS))
    dealt = rows.withColumn("share", F.pmod(F.xxhash64("text"), F.lit(shares)))
    fitted = dealt.groupBy("share").applyInArrow(fit_one, "at long, weight double").groupBy("at").agg(F.avg("weight").alias("weight"))
    at = fitted.orderBy("at").toArrow()["weight"].to_numpy()
    return ToxicityModel(feature, at[:-1] * ratio, float(at[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, output: str = "score") -> DataFrame:
    """``documents`` with the probability that the whole ``text`` is toxic in column ``output``.

    Null and empty texts get the probability of a text without known n-grams.  A column that
    already has the name ``output`` is replaced; all others stay.
    """

    @F.arrow_udf("double")
    def probability(text: pa.Array) -> pa.Array:
        return pa.array(model.scores(text_bytes(text)), pa.float64())

    return documents.withColumn(output, probability("text"))
