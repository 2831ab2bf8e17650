"""A text-quality classifier learned from trusted good texts and unlabelled text.

The learner sees positives and an unlabelled mixture, never negatives. It
minimises the non-negative unbiased risk: positives weighted by the class
prior, plus the unlabelled texts' loss as negatives less the part that the
positives among them cause, held at zero or above. With the logistic loss
the result is the probability that a text is good.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerhouse.llm.common import may_be_drawn

# At most so many good texts, and as many unlabelled ones, are used to fit the model.
TRAINING_TEXTS = 20_000
THRESHOLD = 0.3

# Byte classes: lower case, upper case, digits, spaces, line ends, sentence marks, other ASCII, non-ASCII.
_CLASSES = 8
_CLASS_OF = np.full(256, 6, np.uint8)
for _members, _class in (
    (range(ord("a"), ord("z") + 1), 0), (range(ord("A"), ord("Z") + 1), 1), (range(ord("0"), ord("9") + 1), 2),
    (b" \t", 3), (b"\n\r", 4), (b".,;:?'-", 5), (range(128, 256), 7),
):
    _CLASS_OF[list(_members)] = _class
N_FEATURES = _CLASSES * _CLASSES + 3
_BLOCK = 1 << 20


def text_features(data: bytes | None) -> np.ndarray:
    """Class transitions between neighbouring bytes, repeated words, word length and text length of a whole text."""
    data = data or b""
    pairs = np.zeros(_CLASSES * _CLASSES)
    words = repeats = letters = 0
    for start in range(0, len(data), _BLOCK):
        block = data[start : start + _BLOCK]
        classes = _CLASS_OF[np.frombuffer(block, np.uint8)]
        pairs += np.bincount(classes[:-1] * _CLASSES + classes[1:], minlength=len(pairs))
        found = block.split()
        words += len(found)
        letters += len(block)
        repeats += sum(map(eq, found, found[1:]))
    return np.r_[
        np.sqrt(pairs / max(pairs.sum(), 1)), repeats / max(words, 1), min(letters / max(words, 1), 50) / 50,
        np.log1p(len(data)) / 20,
    ]


def _features_of(texts: pa.Array) -> np.ndarray:
    found = [text_features(t) for t in texts.cast(pa.large_binary()).to_pylist()]
    return np.array(found).reshape(-1, N_FEATURES)


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised text features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_forward(self._inputs(features), self.hidden, self.out)[1], -30, 30)))

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return np.c_[np.clip((features - self.mean) / self.scale, -8, 8), np.ones(len(features))]

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that each text is good; a null text counts as an empty one."""

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            return pa.array(self.probability(_features_of(texts)))

        return probability(text)


def _forward(inputs, hidden, out):
    active = np.tanh(inputs @ hidden)
    return active, active @ out[:-1] + out[-1]


def fit_quality_model(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden_units: int = 16, steps: int = 600,
    rate: float = 0.02, decay: float = 1e-4,
) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk by gradient descent with Adam.

    When the estimated risk of the negatives falls below zero, the step goes
    against it instead, which keeps the network from memorising the unlabelled texts.
    """
    every = np.r_[positive, unlabelled]
    every = every if len(every) else np.zeros((1, N_FEATURES))
    rng = np.random.default_rng(7)
    model = QualityModel(
        every.mean(axis=0), every.std(axis=0) + 1e-3,
        rng.normal(0, N_FEATURES**-0.5, (N_FEATURES + 1, hidden_units)), rng.normal(0, 0.1, hidden_units + 1), prior,
    )
    inputs = np.r_[model._inputs(positive), model._inputs(unlabelled)]
    good = np.arange(len(inputs)) < len(positive)
    share = np.where(good, prior / max(len(positive), 1), 1 / max(len(unlabelled), 1))
    weights = [model.hidden, model.out]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        active, value = _forward(inputs, *weights)
        chance = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
        loss_as_negative = np.logaddexp(0, value)
        negative_risk = np.sum(np.where(good, -share, share) * loss_as_negative)
        negative_slope = np.where(good, -share, share) * chance
        positive_slope = np.where(good, share * (chance - 1), 0)
        slope = positive_slope + negative_slope if negative_risk >= 0 else -negative_slope
        slope_hidden = inputs.T @ (slope[:, None] * weights[1][:-1] * (1 - active**2))
        slopes = [slope_hidden, np.r_[active.T @ slope, slope.sum()]]
        for w, g, m, v in zip(weights, slopes, first, second):
            g = g + decay * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def learn_quality(
    docs: DataFrame, labels: DataFrame, in_training: Column | None = None, sample: int = TRAINING_TEXTS
) -> QualityModel:
    """Fit the classifier on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality).

    ``in_training`` is a condition on doc_id that names the rows to learn
    from (default: all). Up to ``sample`` texts labelled 1 are the trusted
    positives; up to ``sample`` texts, drawn without regard to labels, are
    the unlabelled mixture. The share of 1 among the labels estimates the class
    prior. Rows without doc_id or label are not learned from. Without any
    positive text the model gives every text the same score.
    """
    in_training = F.lit(True) if in_training is None else in_training
    ids = docs.select("doc_id").where(in_training & F.col("doc_id").isNotNull())
    known = labels.select("doc_id", "quality").where(in_training & F.col("quality").isNotNull())
    prior, n_good = known.agg(F.avg("quality"), F.count_if(F.col("quality") == 1)).first()
    prior = min(max(0.5 if prior is None else float(prior), 0.01), 0.99)

    def drawn(rows, total, trusted):
        first = rows.where(may_be_drawn("doc_id", sample, total)).orderBy(F.xxhash64("doc_id")).limit(sample)
        return first.select("doc_id", F.lit(trusted).alias("trusted")).distinct()

    good = known.where("quality = 1").select("doc_id")
    chosen = drawn(good, n_good, True).unionByName(drawn(ids, ids.count(), False))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_features_of(texts)), pa.list_(pa.float64()))

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = rows.select("doc_id", "trusted", features("text").alias("features")).toPandas().sort_values(
        ["trusted", "doc_id"]
    )
    parts = [np.array(list(found.features[found.trusted == t])).reshape(-1, N_FEATURES) for t in (True, False)]
    return fit_quality_model(*parts, prior, steps=600 if len(parts[0]) else 0)
