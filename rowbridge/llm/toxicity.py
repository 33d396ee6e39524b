"""Find toxic passages, and score documents by them.

Every word has a log-odds score: how much more often toxic documents use it than
others, with a Dirichlet prior from the documents of the whole corpus.  One linear
scan finds all maximal segments of high total score.  A segment's score is judged by
the extreme-value distribution that segments of clean texts of that length follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowbridge.llm.graph import stage
from rowbridge.llm.learning import MAX_LABELLED, fit_logistic, fold, labelled_sample, sigmoid
from rowbridge.llm.texts import LOWER, WORD_BYTES, VALUE, Rolling, annotate, fresh_name, slices, word_spans
from rowbridge.sources.tables import load

STEM_BYTES = 5
# Cost of every word in a segment, so that a few words without a lean end it.
WORD_COST = 1.0
# Documents that hold a word besides those counted, over both classes: for any word, and as
# often as the corpus holds it.
PRIOR, CORPUS_PRIOR = 1.0, 20.0
# Standard errors that a word's log-odds must stand above zero.
CAUTION = 1.96
# Standing beyond this says no more.
MOST = 30.0

SEGMENT = T.ArrayType(T.StructType([T.StructField("word", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("score", T.DoubleType())]))


class ToxicityModel(NamedTuple):
    words: np.ndarray  # rising hashes of the words and word beginnings that lean to a side
    scores: np.ndarray  # of these; all others score 0
    chance: float  # log of the expected number of clean segments per word above score 0
    scale: np.ndarray  # logistic weights of the score above chance


def _hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word and of its beginning, and each text's first word."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, WORD_BYTES)
    rolling = Rolling(VALUE[data])
    # Other constants keep a short word apart from a longer word's beginning.
    stems = rolling(starts, np.minimum(starts + STEM_BYTES, ends)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
    return rolling(starts, ends).view(np.int64), stems.view(np.int64), first


def _count_words(docs: DataFrame) -> DataFrame:
    """By hash ``word``: ``toxic`` documents, ``clean`` documents, and documents ``n`` of the corpus that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).fill_null(-1).to_numpy(zero_copy_only=False)
            for row, data, offsets in slices(batch.column(0)):
                words, stems, first = _hashes(data, offsets)
                keys, at = np.unique(np.concatenate([words, stems]), return_inverse=True)
                if not len(keys):
                    continue
                label = np.tile(np.repeat(labels[row : row + len(first) - 1], np.diff(first)), 2)
                doc = np.tile(np.repeat(np.arange(len(first) - 1), np.diff(first)), 2)
                sums = [np.bincount(np.unique(doc[of] * len(keys) + at[of]) % len(keys), minlength=len(keys)) for of in (label == 1, label == 0, slice(None))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, *sums)], names=["word", "toxic", "clean", "n"])

    rows = docs.mapInArrow(count, "word long, toxic long, clean long, n long")
    return rows.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("toxic", "clean", "n")])


def word_scores(counts: np.ndarray, n_docs: int, n_toxic: int, n_clean: int) -> np.ndarray:
    """Cautious log-odds of each word: the estimate less its sampling error.

    The prior is dealt to the classes by their size, so a word that no labelled document holds
    leans to neither, however rare one class is.
    """
    toxic, clean, corpus = counts.astype(float)
    prior = (PRIOR + CORPUS_PRIOR * corpus / max(n_docs, 1)) / (n_toxic + n_clean + 2)
    a, b = toxic + prior * (n_toxic + 1), clean + prior * (n_clean + 1)
    odds = np.log(a / (n_toxic + 1)) - np.log(b / (n_clean + 1))
    error = CAUTION * np.sqrt(1 / a + 1 / b)
    return np.sign(odds) * np.maximum(np.abs(odds) - error, 0)


def _leaning_words(docs: DataFrame, n_toxic: int, n_clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Rising hashes and scores of all words whose score is not 0."""
    counts = stage(_count_words(docs))
    n_docs = docs.count()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = word_scores(np.array([batch.column(i).to_numpy() for i in (1, 2, 3)]), n_docs, n_toxic, n_clean)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["word", "score"]).filter(pa.array(scores != 0))

    found = counts.mapInArrow(score, "word long, score double").toPandas().sort_values("word")
    return found["word"].to_numpy(np.int64), found["score"].to_numpy(float)


def _look_up(words: np.ndarray, scores: np.ndarray, sought: np.ndarray) -> np.ndarray:
    if not len(words):
        return np.zeros(len(sought))
    at = np.minimum(np.searchsorted(words, sought), len(words) - 1)
    return np.where(words[at] == sought, scores[at], 0.0)


def maximal_segments(places: list, before: list, after: list) -> list[tuple[int, int, float]]:
    """All maximal scoring segments: first place, last place, total.

    The lists hold the rising places with positive scores and the running total of all scores
    before and after each.  Every place is pushed once and linked to the nearest segment that
    starts lower, so the scan is linear.
    """
    stack: list[tuple] = []  # first place, last place, total before, total after, link
    for place, low, high in zip(places, before, after):
        first = place
        while True:
            link = len(stack) - 1
            while link >= 0 and stack[link][2] >= low:
                link = stack[link][4]
            if link < 0 or stack[link][3] >= high:
                stack.append((first, place, low, high, link))
                break
            first, low = stack[link][0], stack[link][2]
            del stack[link:]
    return [(a, b, high - low) for a, b, low, high, _ in stack]


def _scan(leaning: np.ndarray, scores: np.ndarray, column: pa.Array) -> Iterator[tuple[int, list]]:
    """Word count and maximal segments of every text; every word's score counts in the totals."""
    for _, data, offsets in slices(column):
        words, stems, first = _hashes(data, offsets)
        gain = _look_up(leaning, scores, words) + _look_up(leaning, scores, stems) - WORD_COST
        high = np.flatnonzero(gain > 0)
        edges = np.searchsorted(high, first)
        after = np.cumsum(gain)
        for doc in range(len(first) - 1):
            at = high[edges[doc] : edges[doc + 1]]
            yield int(first[doc + 1] - first[doc]), maximal_segments((at - first[doc]).tolist(), (after[at] - gain[at]).tolist(), after[at].tolist()) if len(at) else []


def _above_chance(n_words: int, totals: list[float], chance: float) -> float:
    """Sum of what each segment stands above the best one of a clean text of this length.

    Without any such segment, the (negative) distance of the best one.
    """
    above = np.array(totals or [0.0]) - chance - np.log(n_words + 1)
    return float(above[above > 0].sum() or above.max())


def fit_toxicity(docs: DataFrame, sample: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn word scores on three quarters of the labelled sample, the calibration on the rest.

    Word counts of the prior cover all documents.  ``sample`` has few enough rows to
    broadcast (see ``labelled_sample``).
    """
    sample = sample.withColumn("fits", F.xxhash64(F.lit("part"), id_col) % 4 != 0)
    joined = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(
        F.broadcast(sample.select(F.col(id_col).alias("doc_id"), "label", "fits")), "doc_id", "left")
    sizes = dict(sample.where("fits").groupBy("label").count().collect())
    words, scores = _leaning_words(joined.select("text", F.when(F.col("fits"), F.col("label")).alias("label")), sizes.get(1, 0), sizes.get(0, 0))

    def examine(column: pa.Array) -> list:
        found = list(_scan(words, scores, column))
        return [[n for n, _ in found], [[t for *_, t in s] for _, s in found]]

    added = [T.StructField("n", T.LongType()), T.StructField("totals", T.ArrayType(T.DoubleType()))]
    aside = annotate(joined.where(~F.col("fits")).select("text", "label"), "text", added, examine).select("label", "n", "totals").toPandas()
    n, label = aside["n"].to_numpy(float), aside["label"].to_numpy(float)
    if len(set(label)) < 2:
        return ToxicityModel(words, scores, 0.0, np.array([1.0, -6.0]))
    clean = label == 0
    # Maximum likelihood for P(top < s) = exp(-K n e**-s), the law of log-likelihood segments.
    top = np.array([max(t, default=0.0) for t in aside["totals"]])
    chance = float(np.log(clean.sum() / ((n[clean] + 1) * np.exp(-top[clean])).sum()))
    x = np.array([_above_chance(k, list(t), chance) for k, t in zip(n, aside["totals"])])
    return ToxicityModel(words, scores, chance, fit_logistic(np.clip(x, -MOST, MOST)[:, None], label, ridge=0.1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> tuple[DataFrame, str, str]:
    """``docs`` with a toxicity score from 0 to 1 and the toxic passages.

    Returns the DataFrame and the names of both columns (``toxicity``, ``passages``;
    other names if ``docs`` has these).  Null and empty texts have no passage and get the
    lowest score of a text of their length.
    """
    names = fresh_name(docs, "toxicity"), fresh_name(docs, "passages")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))  # words that lean to a side

    def compute(column: pa.Array) -> list:
        m = ToxicityModel(*shared.value)
        found = list(_scan(m.words, m.scores, column))
        x = np.clip([_above_chance(n, [t for *_, t in s], m.chance) for n, s in found], -MOST, MOST)
        keep = [[{"word": a, "n_words": b - a + 1, "score": t} for a, b, t in s if t > m.chance + np.log(n + 1)] for n, s in found]
        return [sigmoid(x * m.scale[0] + m.scale[1]), keep]

    return annotate(docs, text_col, [T.StructField(names[0], T.DoubleType()), T.StructField(names[1], SEGMENT)], compute), *names


def toxic_documents(spark: SparkSession, data_dir: str, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fifth."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    model = fit_toxicity(docs, labelled_sample(load(spark, data_dir, "labels"), "toxic", held_out, max_labelled))
    scored, score, passages = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col(score).alias("score"), (F.col(score) >= 0.5).cast("int").alias("predicted"),
                         F.size(passages).cast("long").alias("n_passages"))
