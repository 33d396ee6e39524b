"""Properties of the upsert: it equals a dictionary model, is idempotent, and does not
depend on partitioning; incremental loads resume from the committed mark."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowbridge import WriterSpec, write_table
from rowbridge.operators import merge
from rowbridge.plans.sync_jobs import incremental_load
from rowbridge.sinks import read_target
from rowbridge.sinks.filetable import FileTable

keys = st.integers(min_value=0, max_value=6)
vals = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
target_rows = st.lists(st.tuples(keys, vals, st.sampled_from(["x", "y", None])), max_size=8)
change_rows = st.lists(st.tuples(st.one_of(st.none(), keys), vals, st.integers(min_value=0, max_value=4)),
                       max_size=10)


def model(target, changes):
    latest = {}
    for pos, (k, v, t) in enumerate(changes):
        if k is None:
            continue
        best = latest.get(k)
        if best is None or (t, pos) > (best[1], best[2]):
            latest[k] = (v, t, pos)
    out = [(k, latest[k][0] if k in latest else v, note) for k, v, note in target]
    present = {k for k, _, _ in target}
    out += [(k, v, None) for k, (v, _, _) in latest.items() if k not in present]
    return sorted(out, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(target=target_rows, changes=change_rows, parts=st.integers(min_value=1, max_value=4))
def test_upsert_matches_model(spark, target, changes, parts):
    tdf = spark.createDataFrame(target, "k long, v long, note string")
    cdf = spark.createDataFrame([(k, v, t, i) for i, (k, v, t) in enumerate(changes)],
                                "k long, v long, t long, pos long").repartition(parts)
    latest = merge.latest_per_key(merge.reject_null_keys(cdf, "k"), "k", ["t", "pos"]).select("k", "v")
    once = merge.upsert_frame(tdf, latest, "k")
    got = sorted((tuple(r) for r in once.collect()), key=repr)
    assert got == model(target, changes)
    twice = sorted((tuple(r) for r in merge.upsert_frame(once, latest, "k").collect()), key=repr)
    assert twice == got


def test_incremental_load_resumes_after_stop(spark, tmp_path):
    base = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    rows = [(i, base + dt.timedelta(days=i)) for i in range(-3, 40)]
    src = spark.createDataFrame(rows, "id long, recorded_at timestamp")
    table = FileTable(str(tmp_path / "copy"))
    incremental_load(spark, src, table, "recorded_at", "2025-07-01T00:00:00+00:00", "2025-07-15T00:00:00+00:00")
    # A stopped run: its rows fail part-way, nothing is committed and the mark stays.
    failing = src.withColumn("id", F.when(F.col("id") == 30, F.raise_error(F.lit("stop"))).otherwise(F.col("id")))
    try:
        incremental_load(spark, failing, table, "recorded_at", "2025-07-01T00:00:00+00:00",
                         "2025-08-15T00:00:00+00:00")
    except Exception:
        pass
    assert table.current(spark)["mark"] == "2025-07-15T00:00:00+00:00"
    for _ in range(2):
        incremental_load(spark, src, table, "recorded_at", "2025-07-01T00:00:00+00:00",
                         "2025-08-15T00:00:00+00:00")
    ids = sorted(r.id for r in table.read(spark).collect())
    assert ids == list(range(1, 40))


def test_failed_write_reports_counts(spark, tmp_path):
    path = str(tmp_path / "t")
    FileTable(path).replace(spark, spark.createDataFrame([(1, 1)], "k long, v long"))
    df = spark.createDataFrame([(1, 2), (2, 3)], "k long, v long")
    try:
        write_table(spark, df, WriterSpec(path=path, save_mode="errorifexists"))
        raise AssertionError("expected an error")
    except Exception as exc:
        assert exc.write_result.succeeded is False and "exists" in exc.write_result.error
    assert sorted(tuple(r) for r in read_target(spark, WriterSpec(path=path)).collect()) == [(1, 1)]
