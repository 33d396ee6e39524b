"""Bounded samples of labelled rows, and logistic fits on the driver."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows that a model is fitted on at most; further rows change little.
MAX_LABELLED = 1 << 16


def fold(id_column: str, n: int) -> Column:
    """Fold 0 to n - 1 of a row, from the CRC-32 of its id written as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % n


def labelled_sample(labels: DataFrame, label: str, held_out: Column, max_rows: int, id_column: str = "doc_id") -> DataFrame:
    """At most ``max_rows`` ids with their label, in a fixed pseudorandom choice.

    Rows without id or label and held-out rows never appear.  An id labelled more than
    once gets the more frequent label, ties count as 1.  The bound makes the result safe
    to broadcast.
    """
    usable = labels.where(F.col(id_column).isNotNull() & F.col(label).isNotNull() & ~held_out)
    one = usable.groupBy(id_column).agg((F.avg(label) >= 0.5).cast("int").alias("label"))
    return one.orderBy(F.xxhash64(id_column), id_column).limit(max_rows)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * np.asarray(x, dtype=float))


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression (the last one is the intercept, not shrunk)."""
    x = np.column_stack([features, np.ones(len(features))]).astype(float)
    w = np.ones(len(x)) if weights is None else weights
    shrink = np.full(x.shape[1], ridge)
    shrink[-1] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ beta)
        hessian = (x * (w * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(shrink)
        step = np.linalg.solve(hessian, x.T @ (w * (labels - p)) - shrink * beta)
        beta += step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta
