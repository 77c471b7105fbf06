"""Language identification with a byte convolutional network in numpy.

Texts are cut into windows of a fixed number of bytes. Each byte has a small vector; filters
of several widths slide over them, each filter's highest response in the window is kept, and
a softmax over those gives the languages' probabilities. A text's prediction is the mean
over all its windows, weighted by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .words import slices, utf8

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
VECTOR = 8
#: Training takes one passage from at most so many texts of each language.
SAMPLE_PER_LANGUAGE = 1_000
PASSAGE_CHARACTERS = 1_000
UNDETERMINED = "und"

LETTER = "\\p{L}"
_BATCH = 256


@dataclass
class ByteNetwork:
    """Weights: byte vectors, filters over the widest width, and the output layer."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Highest response of each filter, where it was, and the vectors under each position."""
        width = max(WIDTHS)
        padded = np.pad(windows, ((0, 0), (0, width - 1)))
        x = self.vectors[padded].reshape(len(windows), -1)
        under = np.lib.stride_tricks.as_strided(
            x, (len(windows), windows.shape[1], width * VECTOR), (x.strides[0], VECTOR * x.itemsize, x.itemsize))
        responses = np.ascontiguousarray(under).reshape(-1, width * VECTOR) @ self.filters
        responses = responses.reshape(len(windows), windows.shape[1], -1)
        return responses.max(1) + self.filter_bias, responses, under

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        high = np.maximum(self.pooled(windows)[0], 0)
        return _softmax(high @ self.output + self.output_bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, length and row of each window; an empty text has none."""
    n = -(-np.diff(offsets) // WINDOW)
    row = np.repeat(np.arange(len(n)), n)
    first = offsets[:-1][row] + (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * WINDOW
    return first, np.minimum(WINDOW, offsets[1:][row] - first), row


def _cut(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    at = np.arange(WINDOW)
    return np.where(at < length[:, None], data[np.minimum(first[:, None] + at, len(data) - 1)], 0)


def fit_network(texts: list[str], labels: list[str], epochs: int = 8, seed: int = 1) -> ByteNetwork:
    """Train on labelled texts with Adam; languages are weighted alike. Needs one text at least."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    data, offsets = utf8(pa.array([t.lower() for t in texts], pa.string()))
    first, length, row = _windows(data, offsets)
    windows = _cut(data, first, length)
    target = np.array([languages.index(x) for x in labels])[row]
    weight = 1 / np.maximum(np.bincount(target, minlength=len(languages)), 1)[target]
    weight = (weight / weight.mean()).astype(np.float32)
    width, n = max(WIDTHS), len(WIDTHS) * FILTERS
    reach = np.repeat([np.arange(width * VECTOR) < w * VECTOR for w in WIDTHS], FILTERS, 0).T
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    net = ByteNetwork(languages, rng.normal(0, 0.5, (256, VECTOR)).astype(np.float32), draw(width * VECTOR, n) * reach,
                      np.zeros(n, np.float32), draw(n, len(languages)), np.zeros(len(languages), np.float32))
    weights = [net.vectors, net.filters, net.filter_bias, net.output, net.output_bias]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), 64):
            some = order[at:at + 64]
            high, responses, under = net.pooled(windows[some])
            active = np.maximum(high, 0)
            error = _softmax(active @ net.output + net.output_bias)
            error[np.arange(len(some)), target[some]] -= 1
            error *= weight[some, None] / len(some)
            back = (error @ net.output.T) * (high > 0)
            where = responses.argmax(1)
            seen = under[np.arange(len(some))[:, None], where]
            byte = np.pad(windows[some], ((0, 0), (0, width - 1)))
            to_vectors = np.zeros_like(net.vectors)
            through = (back[:, :, None] * net.filters.T).reshape(len(some), n, width, VECTOR)
            for k in range(width):
                np.add.at(to_vectors, byte[np.arange(len(some))[:, None], where + k], through[:, :, k])
            gradients = [to_vectors, np.einsum("bf,bfk->kf", back, seen) * reach, back.sum(0),
                         active.T @ error, error.sum(0)]
            step += 1
            for w, g, m, s in zip(weights, gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return net


def _sample_passages(labelled: DataFrame, most: int, characters: int) -> DataFrame:
    """``passage`` and ``label`` of ``most`` different texts of each label, or of all if there are fewer.

    A text is picked by its hash. The number of texts gives the range of hashes that holds a few
    times ``most`` of them, so that only those few are ranked.
    """
    pick = F.xxhash64("text")
    counts = labelled.groupBy("label").agg(F.approx_count_distinct(pick).alias("texts"))
    start = F.pmod(pick, F.greatest(F.length("text") - characters, F.lit(1))).cast("int") + 1
    some = labelled.join(F.broadcast(counts), "label").where(  # a row per language
        F.shiftrightunsigned(pick, 32) / float(1 << 32) < F.lit(4.0 * most) / F.col("texts"))
    once = some.groupBy("label", pick.alias("pick")).agg(F.min(F.substring(F.col("text"), start, F.lit(characters))).alias("passage"))
    ranked = once.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("pick")))
    return ranked.where(F.col("rank") <= most).select("passage", "label")


def learn_languages(docs: DataFrame, learn: Column, text: str = "text", label: str = "lang",
                    sample_per_language: int = SAMPLE_PER_LANGUAGE,
                    passage_characters: int = PASSAGE_CHARACTERS) -> ByteNetwork | None:
    """Train on rows where ``learn`` holds and the label isn't null; None if there are none.

    The sample is one passage of ``passage_characters`` from at most ``sample_per_language``
    different texts of each language, picked by a hash of the text.
    """
    labelled = docs.where(learn & F.col(label).isNotNull() & F.col(text).rlike(LETTER)).select(
        F.col(label).alias("label"), F.col(text).alias("text"))
    rows = _sample_passages(labelled, sample_per_language, passage_characters).orderBy("label", "passage").collect()
    return fit_network([r[0] for r in rows], [r[1] for r in rows]) if rows else None


def predict_languages(docs: DataFrame, network: ByteNetwork | None, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with ``lang_pred`` and ``score``, its mean probability.

    Null texts, texts without a letter and all texts without a network give ``und`` and 0.
    Equal texts get equal predictions. Columns of those two names are replaced.
    """
    keep = [c for c in docs.columns if c not in (text, "lang_pred", "score")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep)).to_pylist()
            known = np.array([t is not None for t in texts], bool)
            names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if network is not None and known.any():
                data, offsets = utf8(pa.array([t.lower() if k else "" for t, k in zip(texts, known)], pa.string()))
                total = np.zeros((len(texts), len(network.languages)))
                for a, b in slices(offsets):
                    first, length, row = _windows(data, offsets[a:b + 1])
                    for at in range(0, len(row), _BATCH):
                        part = slice(at, at + _BATCH)
                        found = network.probabilities(_cut(data, first[part], length[part]))
                        np.add.at(total, a + row[part], found * length[part, None])
                total /= np.maximum(np.diff(offsets), 1)[:, None]
                names[known] = np.array(network.languages, object)[total.argmax(1)[known]]
                scores[known] = np.clip(total.max(1)[known], 0, 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(names, pa.string()), pa.array(scores)],
                [*keep, "lang_pred", "score"])

    fields = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    lettered = F.when(F.col(text).rlike(LETTER), F.col(text))
    return docs.select(*keep, lettered.alias("_text")).mapInArrow(predict, fields)
