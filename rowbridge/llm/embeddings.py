"""Near-duplicate vectors by sorted projection passes.

Vectors are taken relative to the mean of their label, as random hyperplanes tell vectors apart
only where these point in different directions.  Each pass gives every vector a key of random
hyperplane bits and sorts by it; similar vectors tend to share the first bits and so stand close.
Neighbours in a window are compared exactly.  Passes use other hyperplanes, and their pairs are
united.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowbridge.llm.graph import connected_components, stage
from rowbridge.sources.tables import load

MIN_COSINE = 0.98
WINDOW = 1 << 12
KEY_BITS = 62
# Vectors that share a key's first bits and are sorted in one task, on average.
GROUP_ROWS = 1 << 13
# Part of the pairs at the lowest similarity that the passes may miss by estimate.
MISSED = 1e-3
MOST_PASSES = 1 << 8
# Labels whose means are sent to every task; with more of them vectors are joined to the means.
MOST_SENT = 1 << 12
SEED = 11


def passes_needed(rows: np.ndarray, closeness: np.ndarray, min_cosine: float, window: int = WINDOW, missed: float = MISSED) -> np.ndarray:
    """Passes after which a pair at ``min_cosine`` has stood in one window, but for ``missed``.

    ``closeness`` is the mean cosine of two vectors of the label.  What remains of a pair's
    similarity beyond it decides how many bits the pair shares; it must agree in those that
    tell ``rows`` from a window's size.
    """
    beyond = np.clip((min_cosine - closeness) / np.maximum(1 - closeness, 1e-9), 0.3, 1)
    together = (1 - np.arccos(beyond) / np.pi) ** np.maximum(0, np.log2(np.maximum(rows, 1) / window))
    return np.clip(np.ceil(np.log(missed) / np.log(np.maximum(1 - together, 1e-300))), 1, MOST_PASSES).astype(int)


def window_pairs(vectors: np.ndarray, min_cosine: float, window: int = WINDOW) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of similar unit vectors that stand within a window of each other.

    While the last ``window`` neighbours still hold a similar one, the next ``window`` are
    compared, so that large groups of near copies are found whole.
    """
    for begin in range(0, len(vectors), 1 << 10):
        end = min(begin + (1 << 10), len(vectors))
        at, stop, hit = begin, end + window, True
        while hit and at < len(vectors):
            a, b = np.nonzero(vectors[begin:end] @ vectors[at:stop].T >= min_cosine)
            a, b = a + begin, b + at
            hit = bool((b >= max(end, stop - window)).any())
            if (later := a < b).any():
                yield a[later], b[later]
            at, stop = stop, stop + window


def label_means(vectors: DataFrame) -> DataFrame:
    """Mean unit vector ``mean`` and number of vectors ``n`` of each label and vector length ``size``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            for size in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == size))
                x = rows.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
                labels, at, n = np.unique(rows.column(0).to_numpy(), return_inverse=True, return_counts=True)
                sums = np.zeros((len(labels), size))
                np.add.at(sums, at, x / np.linalg.norm(x, axis=1)[:, None])
                yield pa.RecordBatch.from_arrays([pa.array(labels), pa.array(np.full(len(n), size, np.int32)), pa.array(n), pa.array(list(sums), pa.list_(pa.float64()))], names=["label", "size", "n", "sums"])

    parts = vectors.select(F.col("label").cast("long").alias("label"), "vector").mapInArrow(add, "label long, size int, n long, sums array<double>")
    means = parts.select("label", "size", "n", F.posexplode("sums")).groupBy("label", "size", "pos").agg(F.sum("n").alias("n"), (F.sum("col") / F.sum("n")).alias("m"))
    return means.groupBy("label", "size").agg(F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct("pos", "m"))).alias("mean")).select("label", "size", "n", F.col("mean.m").alias("mean"))


def similar_pairs(vectors: DataFrame, min_cosine: float = MIN_COSINE, window: int = WINDOW) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) of similar vectors with equal labels.

    ``vectors`` has ``id``, ``label`` and ``vector``, an array of finite numbers, not all zero.
    A label of up to ``window`` vectors is compared whole.
    """
    means = stage(label_means(vectors))
    if means.count() <= MOST_SENT:
        means = F.broadcast(means)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(3).to_numpy()
            for size in np.unique(lengths):  # vectors of other lengths never meet
                rows = batch.filter(pa.array(lengths == size))
                x, mean = (rows.column(i).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size) for i in (2, 5))
                x, n = x / np.linalg.norm(x, axis=1)[:, None] - mean, rows.column(4).to_numpy()
                passes = passes_needed(n, (mean * mean).sum(1), min_cosine, window)
                prefix = np.maximum(0, np.ceil(np.log2(n / GROUP_ROWS))).astype(np.int64)
                for k in range(passes.max()):
                    planes = np.random.default_rng([SEED, k, int(size)]).standard_normal((size, KEY_BITS))
                    keys = (x @ planes > 0) @ (np.int64(1) << np.arange(KEY_BITS - 1, -1, -1))
                    group = (keys >> (KEY_BITS - prefix)) * MOST_PASSES + k
                    columns = [rows.column(0), rows.column(1), rows.column(2), rows.column(3), pa.array(group), pa.array(keys)]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "vector", "size", "group", "key"]).filter(pa.array(passes > k))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(ids: list, parts: list) -> Iterator[pa.RecordBatch]:
            x = np.concatenate(parts)
            x /= np.linalg.norm(x, axis=1)[:, None]
            own = np.concatenate(ids)
            for a, b in window_pairs(x, min_cosine, window):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(own[a], own[b])), pa.array(np.maximum(own[a], own[b]))], names=["a", "b"])

        held, ids, parts = None, [], []
        for batch in batches:
            marks = [batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 3, 4)]
            cuts = np.flatnonzero(np.any([np.diff(m) != 0 for m in marks], axis=0)) + 1
            for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if begin == end:
                    continue
                now = tuple(m[begin] for m in marks)
                if now != held and parts:
                    yield from pairs(ids, parts)
                    ids, parts = [], []
                held = now
                ids.append(batch.column(0).slice(begin, end - begin).to_numpy())
                parts.append(batch.column(2).slice(begin, end - begin).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, now[1]))
        if parts:
            yield from pairs(ids, parts)

    kind = vectors.schema["vector"].dataType.simpleString()
    sized = vectors.select("id", F.col("label").cast("long").alias("label"), "vector", F.size("vector").alias("size")).join(means, ["label", "size"])
    keyed = sized.select("id", "label", "vector", "size", "n", "mean").mapInArrow(project, f"id long, label long, vector {kind}, size int, group long, key long")
    sorted_ = keyed.repartition("label", "size", "group").sortWithinPartitions("label", "size", "group", "key", "id")
    return sorted_.mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of ``vec_id``, ``embedding``, ``label``: its links, component and whether it is kept.

    Rows with a null label, and vectors that are null, zero or hold null or non-finite
    numbers, link with nothing.  Equal vectors of a label are linked with each other and
    compared with others once.
    """
    x = F.col("embedding")
    usable = F.col("label").isNotNull() & F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", F.when(usable, x).alias("vector"))
    classes = stage(rows.where("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("n")))
    pairs = stage(similar_pairs(classes, min_cosine))
    both = pairs.union(pairs.select("b", "a"))
    others = both.join(classes.select(F.col("id").alias("b"), "n"), "b").groupBy("a").agg(F.sum("n").alias("others"))
    roots = connected_components(pairs)
    found = classes.join(others, F.col("id") == F.col("a"), "left").join(roots, F.col("id") == F.col("node"), "left").select(
        "label", "vector", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(found, ["label", "vector"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return near_duplicate_vectors(load(spark, data_dir, "embeddings"))
