"""Score document quality with a linear-chain conditional random field over lines.

The chain labels every line good or bad from features of the line and its neighbours.
A document's score is the length-weighted mean of its lines' marginal probabilities,
calibrated on labelled documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowbridge.llm.learning import fit_logistic, fold, labelled_sample, sigmoid
from rowbridge.llm.texts import LOWER, NON_SPACE_BYTES, VALUE, Rolling, annotate, counts_between, fresh_name, slices, word_spans
from rowbridge.sources.tables import load

# Labelled documents that the chain and its calibration are fitted on at most.
MAX_DOCUMENTS = 1 << 13
# For fitting only, a longer document counts as several sequences of lines.
FIT_LINES = 64
STEPS = 80


def _class(text: str) -> np.ndarray:
    marks = np.zeros(256, np.uint8)
    marks[list(text.encode())] = 1
    return marks


UPPER = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LETTER = _class("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
LETTER[0x80:] = 1
DIGIT = _class("0123456789")
STOP = _class(".,;:")
SYMBOL = _class("!\"#$%&'()*+-/<=>?@[\\]^_`{|}~")
N_FEATURES = 9


class QualityModel(NamedTuple):
    weights: np.ndarray  # of a line's features, its neighbours' and a constant
    moves: np.ndarray  # from state to state, 0 bad, 1 good
    scale: np.ndarray  # logistic weights of the mean marginal's log-odds


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and byte length of every line, and each text's first line (one more at the end).

    A text has one line more than line feeds, so that an empty text has one empty line.
    """
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    texts = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    edges = np.append(starts, len(data))
    word_starts, word_ends, _ = word_spans(data, offsets, NON_SPACE_BYTES)
    words = np.searchsorted(word_starts, edges)
    hashes = Rolling(VALUE[LOWER[data]])(word_starts, word_ends)
    again = np.zeros(len(hashes), np.uint8)
    again[1:] |= hashes[1:] == hashes[:-1]
    again[2:] |= hashes[2:] == hashes[:-2]
    size = np.diff(edges)
    n_words, letters = np.maximum(np.diff(words), 1), np.maximum(counts_between(LETTER[data], edges), 1)
    symbols = SYMBOL[data]
    features = np.column_stack([
        counts_between(UPPER[data], edges) / letters,
        counts_between(symbols, edges) / np.maximum(size, 1) * 4,
        counts_between(symbols[word_ends - 1] if len(word_ends) else symbols[:0], words) / n_words,
        counts_between(DIGIT[data], edges) / np.maximum(size, 1) * 4,
        counts_between(STOP[data], edges) / n_words,
        counts_between(again, words) / n_words,
        counts_between(UPPER[data[word_starts]], words) / n_words,
        np.minimum(letters / n_words / 10, 2),
        np.log1p(np.diff(words)) / 5,
    ])
    return features, size, texts


def with_neighbours(features: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after in the same text."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[texts[:-1]] = 0
    after[texts[1:] - 1] = 0
    return np.column_stack([features, before, after, np.ones(len(features))])


def forward_backward(odds: np.ndarray, edges: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of state 1 for each line with all lines before it, and with all after it.

    All sequences advance together, the longest one deciding the number of steps.
    """
    counts = np.diff(edges)
    order = np.argsort(-counts, kind="stable")
    # Sequences that have a line at each step after the first.
    active = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=1)), "left")
    ahead, back = odds.copy(), odds.copy()
    first, last = edges[:-1][order], edges[1:][order] - 1
    for step, n in enumerate(active, 1):
        at = first[:n] + step
        x = ahead[at - 1]
        ahead[at] += np.logaddexp(x + moves[1, 1], moves[0, 1]) - np.logaddexp(x + moves[1, 0], moves[0, 0])
        at = last[:n] - step
        x = back[at + 1]
        back[at] += np.logaddexp(x + moves[1, 1], moves[1, 0]) - np.logaddexp(x + moves[0, 1], moves[0, 0])
    return ahead, back


def fit_chain(x: np.ndarray, labels: np.ndarray, edges: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights and moves, by gradient steps from a logistic start."""
    weights, moves = fit_logistic(x[:, :-1], labels, ridge=ridge), np.zeros((2, 2))
    joined = np.ones(len(x), bool)
    joined[edges[1:] - 1] = False  # lines that a next one follows
    joined = np.flatnonzero(joined)
    theta, mean, square = np.append(weights, moves), 0.0, 0.0
    for step in range(1, STEPS + 1):
        weights, moves = theta[:-4], theta[-4:].reshape(2, 2)
        odds = x @ weights
        ahead, back = forward_backward(odds, edges, moves)
        a, b = ahead[joined], back[joined + 1]
        pair = np.stack([np.full(len(a), moves[0, 0]), moves[0, 1] + b, moves[1, 0] + a, moves[1, 1] + a + b])
        pair = np.exp(pair - pair.max(0, initial=-1e9))
        pair /= pair.sum(0)
        seen = np.bincount((2 * labels[joined] + labels[joined + 1]).astype(int), minlength=4)
        slope = np.append(x.T @ (labels - sigmoid(ahead + back - odds)), seen - pair.sum(1)) - ridge * theta
        slope /= len(edges)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:-4], theta[-4:].reshape(2, 2)


def _mean_marginals(features, size, texts, weights, moves) -> np.ndarray:
    odds = with_neighbours(features, texts) @ weights
    ahead, back = forward_backward(odds, texts, moves)
    sums = np.add.reduceat(sigmoid(ahead + back - odds) * (size + 1), texts[:-1])
    return sums / np.add.reduceat(size + 1, texts[:-1])


def _odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-3, 1 - 1e-3)
    return np.log(share / (1 - share))


def fit_quality(docs: DataFrame, sample: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Fit the chain on three quarters of the labelled sample and calibrate on the rest.

    Every line takes its document's label.  ``sample`` is small enough to broadcast and,
    as line features, for the driver (see ``labelled_sample``).
    """
    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample.select(F.col(id_col).alias("doc_id"), "label")), "doc_id")

    def examine(column: pa.Array) -> list:
        lines = []
        for _, data, offsets in slices(column):
            features, size, texts = line_features(data, offsets)
            both = np.column_stack([features, size]).astype(np.float32)
            lines += [both[a:b].tobytes() for a, b in zip(texts[:-1], texts[1:])]
        return [lines]

    rows = annotate(chosen, "text", [T.StructField("lines", T.BinaryType())], examine).select("doc_id", "label", "lines").toPandas()
    rows = rows.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
    label = rows["label"].to_numpy(float)
    if len(set(label)) < 2:
        return QualityModel(np.zeros(3 * N_FEATURES + 1), np.zeros((2, 2)), np.array([1.0, label.mean() * 8 - 4 if len(label) else 4.0]))
    lines = [np.frombuffer(x, np.float32).reshape(-1, N_FEATURES + 1).astype(float) for x in rows["lines"]]
    fits = np.arange(len(rows)) % 4 != 0

    def stacked(which):
        part = [lines[i] for i in np.flatnonzero(which)]
        both = np.concatenate(part)
        return both[:, :-1], both[:, -1], np.concatenate([[0], np.cumsum([len(x) for x in part])])

    features, _, texts = stacked(fits)
    edges = np.unique(np.concatenate([np.append(np.arange(a, b, FIT_LINES), b) for a, b in zip(texts[:-1], texts[1:])]))
    weights, moves = fit_chain(with_neighbours(features, texts), np.repeat(label[fits], np.diff(texts)), edges)
    features, size, texts = stacked(~fits)
    means = _odds(_mean_marginals(features, size, texts, weights, moves))
    return QualityModel(weights, moves, fit_logistic(means[:, None], label[~fits], ridge=0.1))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a quality score from 0 to 1 in a new column, whose name is returned too.

    Null and empty texts are scored as one empty line.  No document is shuffled.
    """
    name = fresh_name(docs, "quality")

    def compute(column: pa.Array) -> list:
        scores = [_mean_marginals(*line_features(data, offsets), model.weights, model.moves) for _, data, offsets in slices(column)]
        return [sigmoid(_odds(np.concatenate(scores)) * model.scale[0] + model.scale[1]) if scores else []]

    return annotate(docs, text_col, [T.StructField(name, T.DoubleType())], compute), name


def _model(docs: DataFrame, labels: DataFrame, max_documents: int) -> QualityModel:
    return fit_quality(docs, labelled_sample(labels, "quality", fold("doc_id", 3) == 1, max_documents))


def keep_good_documents(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """``docs`` without those whose quality score is under one half."""
    scored, score = score_quality(docs, _model(docs, labels, max_documents))
    return scored.where(F.col(score) >= 0.5).drop(score)


def document_quality(spark: SparkSession, data_dir: str, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out third."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    scored, score = score_quality(docs, _model(docs, load(spark, data_dir, "labels"), max_documents))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col(score).alias("score"), (F.col(score) >= 0.5).cast("int").alias("predicted"))
