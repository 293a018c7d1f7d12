"""Quality: positive-unlabelled learning over the form of a text.

Trusted good texts are known; bad ones are not.  Unlabelled web text is a mix of both.  The share
of good text in that mix is estimated first, and a linear classifier then minimises the
non-negative unbiased risk, which needs no negative labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_pulse.llm.optimise import minimise, sigmoid
from topup_pulse.llm.texts import text_bytes

#: Kinds of bytes: space, line end, lower-case letter, capital, digit, stop or comma, other sign, non-ASCII.
KINDS = 8


def _kinds() -> bytes:
    table = bytearray([6] * 128 + [7] * 128)
    for kind, members in enumerate((b" \t", b"\n\r\x0b\x0c", bytes(range(97, 123)), bytes(range(65, 91)), b"0123456789", b".,")):
        for byte in members:
            table[byte] = kind
    return bytes(table)


_KIND_OF = _kinds()
#: Shares of kind pairs, share of distinct words, of words repeated at once, mean word length, length.
FORM_FEATURES = KINDS * KINDS + 4


def form(text: bytes) -> np.ndarray:
    """The features of a text's form; an empty text has zeros."""
    features = np.zeros(FORM_FEATURES)
    words = text.split()
    if words:
        kinds = np.frombuffer(text.translate(_KIND_OF), np.uint8)
        pairs = np.bincount(kinds[:-1] * np.uint8(KINDS) + kinds[1:], minlength=KINDS * KINDS)
        features[: KINDS * KINDS] = np.sqrt(pairs / len(text))
        count = len(words)
        again = sum(map(eq, words, words[1:])) / count
        features[KINDS * KINDS :] = len(set(words)) / count, np.sqrt(again), np.log(len(text) / count), np.log(count)
    return features


def _forms(texts: list[bytes]) -> np.ndarray:
    return np.array([form(t) for t in texts]).reshape(-1, FORM_FEATURES)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over standardised form features, and the estimated share of good text."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is of good quality."""
        return sigmoid(_scaled(_forms(texts), self.centre, self.scale) @ self.weights)


def _scaled(x: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardised features, held within eight deviations, with a constant one for the intercept."""
    z = np.clip((x - centre) / scale, -8, 8)
    return np.hstack([z, np.ones((len(z), 1))])


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The largest share of positives that the unlabelled scores allow.

    Above any threshold, unlabelled rows are at least ``prior`` times as frequent as positives.
    The smallest ratio of the two, each with its sampling error, bounds the prior from above.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.9, 91))
    of_positive = 1 - np.searchsorted(np.sort(positive), cuts) / len(positive)
    of_unlabelled = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    error = 1.36 / np.sqrt(len(positive)) + 1.36 / np.sqrt(len(unlabelled))  # holds for all cuts at once, 19 times in 20
    best = np.argmin((of_unlabelled + error) / of_positive)
    return float(np.clip(of_unlabelled[best] / of_positive[best], 0.01, 0.99))


def fit_forms(positive: np.ndarray, unlabelled: np.ndarray, steps: int = 400) -> QualityModel:
    """Fit on form features of trusted positives and of unlabelled texts."""
    centre, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    l2 = 1.0 / len(positive)
    p, u = _scaled(positive, centre, scale), _scaled(unlabelled, centre, scale)

    def separator(p: np.ndarray, u: np.ndarray) -> np.ndarray:
        def apart(at: np.ndarray) -> np.ndarray:
            return p.T @ (sigmoid(p @ at) - 1) / len(p) + u.T @ sigmoid(u @ at) / len(u) + l2 * at

        return minimise(apart, np.zeros(p.shape[1]), steps, 0.05)

    separate, halved = separator(p, u), separator(p[::2], u[::2])
    # The prior comes from rows that its separator has not seen; else a small sample looks too separable.
    prior = estimate_prior(p[1::2] @ halved, u[1::2] @ halved)

    def risk(at: np.ndarray) -> np.ndarray:
        on_p, on_u = sigmoid(p @ at), sigmoid(u @ at)
        negative = np.logaddexp(0, u @ at).mean() - prior * np.logaddexp(0, p @ at).mean()
        unbiased = u.T @ on_u / len(u) - prior * p.T @ on_p / len(p)
        if negative < 0:
            return -unbiased
        return prior * p.T @ (on_p - 1) / len(p) + unbiased + l2 * at

    return QualityModel(centre, scale, minimise(risk, separate, steps, 0.05), prior)


def fit(positives: DataFrame, unlabelled: DataFrame) -> QualityModel:
    """Fit on two bounded samples with a ``text`` column: trusted good texts, and any texts.

    Tasks reduce each text to its form features; only those reach the driver.  With fewer than two
    rows in either sample, every text scores one half.
    """

    def forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"form": [x.tobytes() for x in _forms(text_bytes(batch["text"]))]})

    p, u = (
        np.frombuffer(b"".join(df.select("text").mapInArrow(forms, "form binary").toArrow()["form"].to_pylist())).reshape(-1, FORM_FEATURES)
        for df in (positives, unlabelled)
    )
    if len(p) < 2 or len(u) < 2:
        return QualityModel(np.zeros(FORM_FEATURES), np.ones(FORM_FEATURES), np.zeros(FORM_FEATURES + 1), 0.5)
    return fit_forms(p, u)


def score_quality(documents: DataFrame, model: QualityModel, output: str = "score") -> DataFrame:
    """``documents`` with the probability of good quality of the whole ``text`` in column ``output``.

    Null and empty texts score as a text of no length.  A column that already has the name
    ``output`` is replaced; all others stay.
    """

    @F.arrow_udf("double")
    def probability(text: pa.Array) -> pa.Array:
        return pa.array(model.scores(text_bytes(text)), pa.float64())

    return documents.withColumn(output, probability("text"))
