"""Interval joins and sessions against brute force."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from oracle import  rows_of_spark
from rowbridge.operators.intervals import aggregate_at, overlap_join

BEGIN = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def moments(rng, n):
    return [BEGIN + dt.timedelta(hours=rng.randrange(400)) for _ in range(n)]


def spans(rng, n):
    starts = moments(rng, n)
    return [(i, s, s + dt.timedelta(hours=rng.choice([-3, 0, 1, 5, 24, 200]))) for i, s in enumerate(starts)] + [(n, None, starts[0]), (n + 1, starts[0], None)]


def test_overlaps_equal_brute_force_without_comparing_all_rows(spark):
    rng = random.Random(1)
    left, right = spans(rng, 80), spans(rng, 60)
    joined = overlap_join(spark.createDataFrame(left, "a int, s timestamp, e timestamp"), spark.createDataFrame(right, "b int, t timestamp, f timestamp"), ("s", "e"), ("t", "f"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    whole = [[x for x in side if x[1] and x[2] and x[1] < x[2]] for side in (left, right)]
    assert sorted((r.a, r.b) for r in joined.collect()) == sorted((a, b) for a, s, e in whole[0] for b, t, f in whole[1] if s < f and t < e)


def test_aggregates_at_instants_equal_brute_force(spark):
    rng = random.Random(2)
    rows, at = spans(rng, 200), moments(rng, 30) + [BEGIN + dt.timedelta(days=900)]
    intervals = spark.createDataFrame(rows, "v int, s timestamp, e timestamp")
    got = aggregate_at(spark.createDataFrame([(t,) for t in at + at[:5]] + [(None,)], "at timestamp"), "at", intervals, ("s", "e"),
                       {"n": ("sum", F.lit(1)), "total": ("sum", F.col("v")), "first": ("min", F.col("v"))})
    assert "NestedLoop" not in got._jdf.queryExecution().executedPlan().toString()
    want = {}
    for t in at:
        held = [v for v, s, e in rows if s and e and s <= t < e]
        want[t.replace(tzinfo=None)] = (len(held), sum(held), min(held)) if held else (None, None, None)
    assert {r[0]: r[1:] for r in rows_of_spark(got)} == want
