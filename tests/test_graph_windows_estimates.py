"""Lineage graphs against a Python search, chunked windows against plain windows, estimates against exact counts."""

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from rowbridge.operators.windows import asof_join, next_in_key, running_totals
from rowbridge.plans import estimates


def _events(spark):
    base = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    # One hot key spread over many chunks, ties on time, and a quiet key.
    for i in range(300):
        rows.append((i, 1, base + dt.timedelta(minutes=7 * (i // 2)), (i % 13) - 6))
    for i in range(300, 310):
        rows.append((i, 2, base + dt.timedelta(hours=i - 300), 1))
    # Odd rows: a missing key and a missing time.
    rows.append((400, None, base, 5))
    rows.append((401, None, base + dt.timedelta(hours=1), 6))
    rows.append((402, 2, None, 7))
    return spark.createDataFrame(rows, "id long, k long, t timestamp, v long")


def test_chunked_windows_equal_plain_windows(spark):
    df = _events(spark)
    w = Window.partitionBy("k").orderBy("t", "id")
    plain = df.select("id", F.row_number().over(w).alias("seq"),
                      F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
                      F.lead("t").over(w).alias("next_time"))
    chunked = running_totals(df, "k", "t", "id", "v", chunk_micros=30 * 60 * 1_000_000)
    nxt = next_in_key(df, "k", "t", "id", chunk_micros=30 * 60 * 1_000_000)
    got = chunked.join(nxt.select("id", "next_time"), "id").select("id", "seq", "running_total", "next_time")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))


def test_asof_join_equals_brute_force(spark):
    df = _events(spark)
    left = df.select("id", "k", "t")
    right = df.where("id % 5 = 0").select("k", F.col("t").alias("ct"), F.col("id").alias("cid"),
                                           F.col("v").alias("cv"))
    got = asof_join(left, right, "k", "t", "ct", ["cid"], ["cid", "cv"], chunk_micros=45 * 60 * 1_000_000)
    rs = right.collect()
    want = []
    for r in left.collect():
        cands = [c for c in rs if r.k is not None and c.k == r.k and c.ct is not None and r.t is not None
                 and c.ct <= r.t]
        best = max(cands, key=lambda c: (c.ct, c.cid)) if cands else None
        want.append((r.id, best.cid if best else None, best.cv if best else None))
    assert sorted(map(tuple, got.select("id", "cid", "cv").collect())) == sorted(want)


def test_estimates_within_bounds(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    changes = spark.read.parquet(os.path.join(data_dir, "account_updates.parquet"))
    exact = {r.batch_no: (r.n, r.d) for r in changes.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("account_id").alias("d")).collect()}
    for r in estimates.approx_distinct_accounts_per_batch(spark, data_dir).collect():
        n, d = exact[r.batch_no]
        assert r.n_rows == n
        assert (r.approx_accounts == d) if d <= 100 else abs(r.approx_accounts - d) <= 0.05 * d
    ledger = spark.read.parquet(os.path.join(data_dir, "ledger_entries.parquet"))
    ids = sorted(r.entry_id for r in ledger.select("entry_id").collect())
    n = len(ids)
    for r in estimates.approx_entry_id_split_points(spark, data_dir).collect():
        rank = ids.index(r.split_point)
        assert abs(rank - r.q * n) <= 0.01 * n + 1
        assert (r.min_id, r.max_id) == (ids[0], ids[-1])
    by_branch = defaultdict(list)
    for row in ledger.select("branch_id", "amount").collect():
        by_branch[row.branch_id].append(row.amount)
    for r in estimates.approx_amount_quantiles_per_branch(spark, data_dir).collect():
        vals = sorted(by_branch[r.branch_id])
        assert r.n_entries == len(vals)
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            lo, hi = vals.index(v), len(vals) - 1 - vals[::-1].index(v)
            assert lo - 0.01 * len(vals) - 1 <= q * len(vals) <= hi + 0.01 * len(vals) + 1


def test_distinct_estimate_within_five_percent_for_large_groups(spark):
    from rowbridge.operators.sketches import distinct_estimate

    sizes = {0: 50, 1: 1_000, 2: 30_000, 3: 200_000}
    frames = [spark.range(n).select(F.lit(g).alias("g"), (F.col("id") * 7919 + g).alias("k")) for g, n in sizes.items()]
    df = frames[0]
    for f in frames[1:]:
        df = df.unionByName(f)
    # Repeat every row so copies must not count twice.
    df = df.unionByName(df)
    for r in df.groupBy("g").agg(distinct_estimate("k").alias("e")).collect():
        n = sizes[r.g]
        assert (r.e == n) if n <= 100 else abs(r.e - n) <= 0.05 * n
