"""Top-k search against brute force and against its SQL."""

import os

import numpy as np

from oracle import assert_same, duck
from rowbridge.llm import nearest

SCHEMA = "id long, vector array<float>, query boolean, score string, Cell int"


def brute_force(rows, k):
    whole = {i: [int(np.floor(1024 * float(np.float32(v)))) for v in x] for i, (_, x, *_) in enumerate(rows) if x is not None and all(v is not None and np.isfinite(v) for v in x)}
    out = []
    for i, q in whole.items():
        if rows[i][2]:
            scores = sorted((-sum(a * b for a, b in zip(q, x)), rows[j][0]) for j, x in whole.items() if j != i)[:k]
            out += [(rows[i][0], rank + 1, j, min(-s, 2**63 - 1)) for rank, (s, j) in enumerate(scores)]
    return sorted(out)


def test_matches_equal_brute_force(spark, monkeypatch):
    for name, value in (("LEAF", 8), ("FAN", 4), ("QUERY_ROWS", 16), ("DATA_ROWS", 64), ("CELLS", 9), ("SAMPLE", 40)):
        monkeypatch.setattr(nearest, name, value)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 6)) * 3
    x = np.concatenate([centres[i % 8] + rng.normal(size=(1, 6)) * 0.1 for i in range(300)] + [np.repeat(centres[:1], 60, 0)]).astype(np.float32)
    rows = [(i, v.tolist(), i % 5 == 0) for i, v in enumerate(x)]
    rows += [rows[0], (900, None, True), (901, [float("nan")] * 6, True), (902, [None] * 6, True), (903, [1.0, 2.0], True), (904, [], True), (905, [0.0] * 6, None), (906, [float("inf")] + [0.0] * 5, False)]
    vectors = spark.createDataFrame([(*r, "kept", 1) for r in rows], SCHEMA).repartition(3)
    got = sorted(tuple(r) for r in nearest.top_matches(vectors, 7).collect())
    assert got == brute_force(rows, 7)


def test_few_rows_and_scores_beyond_a_long(spark):
    assert nearest.top_matches(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, [1e30, 2.0], True), (2, [1e30, 1.0], False), (3, [1.0, 1.0], False), (4, [-3.0, 0.0], True)]
    got = sorted(tuple(r) for r in nearest.top_matches(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA)).collect())
    assert [r[:3] for r in got] == [r[:3] for r in brute_force(rows, 10)] and got[0][3] == 2**63 - 1


def test_registered_search_equals_its_sql(spark, data_root):
    for folder in ("sf0.01", "sf0.1"):
        data_dir = os.path.join(data_root, folder)
        assert_same(nearest.nearest_embeddings(spark, data_dir), duck(data_dir), nearest.NEAREST_EMBEDDINGS_SQL)
