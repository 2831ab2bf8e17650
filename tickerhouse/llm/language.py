"""Language identification by a convolutional network over bytes.

Filters of several widths slide over a window of bytes, each keeps its
strongest response, and a softmax layer turns these into languages. A long
text is read in windows of fixed length; its languages' log-probabilities are added up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerhouse.llm.common import may_be_drawn

WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 24
EMBEDDING = 8
# At most so many texts of each language, and windows of each text, are used to fit the model.
TRAINING_TEXTS = 400
TRAINING_WINDOWS = 4
UNKNOWN = "und"


def byte_windows(data: bytes) -> np.ndarray:
    """A whole text in windows of fixed length. The last one is moved back to end with the text; a short text is filled with spaces."""
    if len(data) <= WINDOW_BYTES:
        return np.frombuffer(data.ljust(WINDOW_BYTES), np.uint8)[None]
    codes = np.frombuffer(data, np.uint8)
    full = len(codes) // WINDOW_BYTES
    windows = codes[: full * WINDOW_BYTES].reshape(full, WINDOW_BYTES)
    return windows if full * WINDOW_BYTES == len(codes) else np.concatenate([windows, codes[None, -WINDOW_BYTES:]])


@dataclass
class LanguageModel:
    """The network's weights and the languages it knows."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    out: np.ndarray

    def features(self, windows: np.ndarray, keep: bool = False):
        """Each filter's strongest response in each window, cut off at zero."""
        vectors = self.embedding[windows]
        found, places = [], []
        for width, weights in zip(WIDTHS, self.filters):
            length = windows.shape[1] - width + 1
            spans = np.concatenate([vectors[:, i : i + length] for i in range(width)], axis=2)
            response = spans @ weights[:-1]
            if keep:
                place = response.argmax(axis=1)
                places.append((spans, place))
                top = np.take_along_axis(response, place[:, None], 1)[:, 0]
            else:
                top = response.max(axis=1)
            found.append(np.maximum(top + weights[-1], 0))
        pooled = np.concatenate([*found, np.ones((len(windows), 1), np.float32)], axis=1)
        return (pooled, places) if keep else pooled

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        value = self.features(windows) @ self.out
        value -= value.max(axis=1, keepdims=True)
        return value - np.log(np.exp(value).sum(axis=1, keepdims=True))

    def predict_text(self, data: bytes) -> tuple[str, float]:
        """The likeliest language of a text with letters, and its share of the windows' mean evidence."""
        windows = byte_windows(data)
        total = sum(self.log_probabilities(windows[i : i + 64]).sum(axis=0) for i in range(0, len(windows), 64))
        chance = np.exp(total / len(windows) - (total / len(windows)).max())
        best = int(chance.argmax())
        return self.languages[best], float(chance[best] / chance.sum())

    def predict(self, text: Column) -> Column:
        """A struct of ``lang_pred`` and ``score`` (0 to 1) for each whole text.

        Texts that are null or have no letter, and all texts if no language was learned, are "und" with score 0.
        """

        @F.arrow_udf("struct<lang_pred:string, score:double>")
        def predicted(texts: pa.Array) -> pa.Array:
            found = [
                self.predict_text(t.encode()) if t and self.languages and any(map(str.isalpha, t)) else (UNKNOWN, 0.0)
                for t in texts.to_pylist()
            ]
            names, scores = zip(*found) if found else ((), ())
            return pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"]
            )

        return predicted(text)


def fit_language_model(
    windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.003
) -> LanguageModel:
    """Train on windows of bytes and the index of each one's language, with Adam."""
    rng = np.random.default_rng(11)

    def normal(*shape, scale):
        return rng.normal(0, scale, shape).astype(np.float32)

    filters = [np.r_[normal(w * EMBEDDING, FILTERS, scale=(w * EMBEDDING) ** -0.5), normal(1, FILTERS, scale=0.01)]
               for w in WIDTHS]
    model = LanguageModel(
        languages, normal(256, EMBEDDING, scale=1.0), filters,
        normal(len(WIDTHS) * FILTERS + 1, max(len(languages), 1), scale=0.05),
    )
    weights = [model.embedding, *model.filters, model.out]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        shuffled = rng.permutation(len(windows))
        for at in range(0, len(shuffled), batch):
            some = shuffled[at : at + batch]
            pooled, places = model.features(windows[some], keep=True)
            value = pooled @ model.out
            chance = np.exp(value - value.max(axis=1, keepdims=True))
            chance /= chance.sum(axis=1, keepdims=True)
            chance[np.arange(len(some)), labels[some]] -= 1
            chance /= len(some)
            slopes = [np.zeros_like(model.embedding)]
            back = (chance @ model.out.T) * (pooled > 0)
            for i, (width, filter_weights, (spans, place)) in enumerate(zip(WIDTHS, model.filters, places)):
                slope = back[:, i * FILTERS : (i + 1) * FILTERS]
                rows = np.arange(len(some))[:, None]
                chosen = spans[rows, place]  # text, filter, span
                slopes.append(np.r_[np.einsum("nf,nfs->sf", slope, chosen), slope.sum(axis=0, keepdims=True)])
                span_slope = slope[:, :, None] * filter_weights[:-1].T
                for offset in range(width):
                    part = span_slope[:, :, offset * EMBEDDING : (offset + 1) * EMBEDDING]
                    np.add.at(slopes[0], windows[some][rows, place + offset], part)
            slopes.append(pooled.T @ chance)
            step += 1
            for w, g, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def learn_languages(docs: DataFrame, in_training: Column, sample: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit the network on ``docs`` (doc_id, text, lang) that meet ``in_training``, a condition on doc_id.

    Up to ``sample`` texts of each language are used, and up to ``TRAINING_WINDOWS`` windows
    of each, spread over the text. Rows without an id, text or language are not learned from.
    """
    usable = docs.where(in_training & F.col("doc_id").isNotNull() & F.col("lang").isNotNull() & (F.length("text") > 0))
    # One row for each language, which the model holds as well.
    sizes = usable.groupBy("lang").agg(F.count("*").alias("texts"))
    at = (F.length("text") - WINDOW_BYTES) / max(TRAINING_WINDOWS - 1, 1)
    parts = F.array(*[
        F.substring("text", F.greatest(F.lit(1), F.floor(at * i).cast("int") + 1), F.lit(WINDOW_BYTES))
        for i in range(TRAINING_WINDOWS)
    ])
    drawn = usable.select("doc_id", "lang", "text").join(F.broadcast(sizes), "lang").where(
        may_be_drawn("doc_id", sample, F.col("texts"))
    ).select("doc_id", "lang", parts.alias("parts"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "parts")
    rows = drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample).toPandas()
    rows = rows.sort_values(["doc_id", "lang", "place"])
    languages = sorted(set(rows.lang))
    windows, labels = [], []
    for lang, texts in zip(rows.lang, rows.parts):
        for text in sorted(set(texts)):
            windows.append(byte_windows(text.encode())[0])
            labels.append(languages.index(lang))
    return fit_language_model(
        np.array(windows, np.uint8).reshape(-1, WINDOW_BYTES), np.array(labels, np.int64), languages
    )
