"""Plans that must hold for large tables, and upserts that run at the same time."""

import os

from pyspark.sql import functions as F

from rowbridge.operators.versioned import upsert_together, with_version_columns
from rowbridge.plans import ledger_reports, sync_jobs
from rowbridge.sinks.filetable import FileTable
from rowbridge.sources import read_in_ranges, stride_points


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_balance_reads_the_ledger_twice_at_most(spark, data_root):
    plan = _plan(ledger_reports.running_balance(spark, os.path.join(data_root, "sf0.001")))
    assert 1 <= plan.count("FileScan parquet") <= 2


def test_incremental_bounds_reach_the_scan(spark, data_root, tmp_path, monkeypatch):
    # Plans cut long lists of filters short by default.
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    batches = []
    append = FileTable.append
    monkeypatch.setattr(FileTable, "append", lambda self, s, df, **kw: batches.append(_plan(df)) or append(self, s, df, **kw))
    sync_jobs.incremental_ledger_sync(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert len(batches) == 3
    for plan in batches:
        assert "GreaterThan(recorded_at" in plan and "LessThanOrEqual(recorded_at" in plan


def test_files_are_read_in_parallel_ranges_that_keep_every_row(spark, tmp_path):
    ids = [-5, 0, 24, 25, 50, 50, 99, 500, None]
    spark.createDataFrame([(i,) for i in ids], "id bigint").coalesce(1).write.parquet(str(tmp_path / "t"))
    df = read_in_ranges(spark.read.parquet(str(tmp_path / "t")), "id", stride_points(0, 100, 4))
    assert df.rdd.getNumPartitions() == 4
    assert "GreaterThanOrEqual(id,25), LessThan(id,50)" in _plan(df)
    expected = [(i, 0 if i is None else min(max(i // 25, 0), 3)) for i in ids]
    assert sorted(map(tuple, df.collect()), key=str) == sorted(expected, key=str)


def test_clock_values_do_not_depend_on_the_session(spark, tmp_path):
    # 02:30 was skipped in New York on that day.
    clock = F.when(F.col("id") > 0, F.lit("2025-03-09 02:30:00.123456").cast("timestamp_ntz"))
    accounts = spark.range(2).select(F.col("id").alias("account_id"), clock.alias("updated_local"), F.timestamp_seconds(F.lit(1741505400)).alias("updated_at"))
    accounts.write.parquet(str(tmp_path / "accounts.parquet"))

    def rows():
        df = sync_jobs.scan_wall_clock_timestamps(spark, str(tmp_path))
        assert dict(df.dtypes)["updated_local"] == "timestamp_ntz"
        return df.select("account_id", F.col("updated_local").cast("string"), F.unix_micros("updated_at")).orderBy("account_id").collect()

    expected = rows()
    assert [r.updated_local for r in expected] == [None, "2025-03-09 02:30:00.123456"]
    settings = {"spark.sql.session.timeZone": "America/New_York", "spark.sql.parquet.inferTimestampNTZ.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert rows() == expected
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_upserts_at_the_same_time_equal_one(spark, tmp_path):
    table = FileTable(str(tmp_path / "m"))
    table.replace(spark, with_version_columns(spark.range(4).select("id", F.lit("old").alias("v"))))
    changes = spark.createDataFrame(
        [(i % 6, f"v{i}", i, i % 3) for i in range(30)] + [(None, "x", 99, 0)], "id bigint, v string, change_id bigint, part int"
    ).withColumn("changed_at", F.timestamp_seconds(F.col("change_id") % 7))
    runs = [changes.where(F.col("part") == p).drop("part") for p in (0, 1, 2, 0)]
    assert upsert_together(spark, runs, table, "id") > 0
    best = {}
    for r in changes.where("id is not null").collect():
        best[r.id] = max(best.get(r.id, (r.changed_at, -1, "")), (r.changed_at, r.change_id, r.v))
    assert {r.id: r.v for r in table.read(spark).collect()} == {k: b[2] for k, b in best.items()}
    assert table.read(spark).count() == 6
