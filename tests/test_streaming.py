"""Streaming jobs: exactly-once output across restarts and micro-batching."""

import os
import shutil

from pyspark.sql import functions as F

from rowbridge.sinks.filetable import FileTable
from rowbridge.streaming import archive_stream, dedupe_stream, read_stream


def test_archive_and_dedupe_survive_restarts(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001", "account_updates.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    rows = spark.read.parquet(src)
    schema = rows.schema
    # Split the extract into three files that land one after another.
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=7)
    archive, dedupe = FileTable(str(tmp_path / "archive")), FileTable(str(tmp_path / "dedupe"))
    for i, part in enumerate(parts):
        out = tmp_path / f"part{i}"
        part.coalesce(1).write.parquet(str(out))
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                shutil.copy(out / f, landing / f"extract{i}.parquet")
        for _ in range(2):
            stream = read_stream(spark, str(landing), schema, max_files_per_trigger=1)
            archive_stream(stream, archive, str(tmp_path / "ck_archive"))
            dedupe_stream(read_stream(spark, str(landing), schema), "change_id", dedupe, str(tmp_path / "ck_dedupe"))
    assert archive.read(spark).count() == rows.count()
    assert archive.read(spark).exceptAll(rows).count() == 0
    got = dedupe.read(spark)
    assert got.count() == rows.select("change_id").distinct().count()
    assert got.select("change_id").distinct().count() == got.count()


def test_streamed_upsert_never_lets_an_older_change_win(spark, tmp_path):
    import datetime as dt

    from rowbridge.streaming import upsert_stream, with_version_columns

    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    schema = "account_id long, holder_name string, changed_at timestamp, change_id long"
    landing = tmp_path / "landing"
    landing.mkdir()
    target = FileTable(str(tmp_path / "mirror"))
    mirror = spark.createDataFrame([(1, "old", "keep"), (2, "two", None)], "account_id long, holder_name string, note string")
    target.replace(spark, with_version_columns(mirror.withColumn("last_update", F.current_timestamp())))
    batches = [
        [(1, "newest", t0 + dt.timedelta(hours=5), 10), (3, "three", t0, 11), (None, "no key", t0, 12)],
        [(1, "late", t0 + dt.timedelta(hours=1), 13), (2, None, t0 + dt.timedelta(hours=2), 14)],
    ]
    for i, rows in enumerate(batches):
        out = tmp_path / f"b{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(out))
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                shutil.copy(out / f, landing / f"changes{i}.parquet")
        for _ in range(2):
            stream = read_stream(spark, str(landing), spark.createDataFrame([], schema).schema)
            upsert_stream(stream, target, "account_id", str(tmp_path / "ck"), stamp_column="last_update")
    got = {r.account_id: (r.holder_name, r.note) for r in target.read(spark).collect()}
    assert got == {1: ("newest", "keep"), 2: (None, None), 3: ("three", None)}


def test_hourly_totals_equal_batch_totals_for_closed_hours(spark, data_root, tmp_path):
    from rowbridge.streaming import hourly_branch_totals

    data_dir = os.path.join(data_root, "sf0.001")
    ledger = spark.read.parquet(os.path.join(data_dir, "ledger_entries.parquet"))
    stream = read_stream(spark, data_dir, ledger.schema, pattern="ledger_entries.parquet")
    out = str(tmp_path / "hourly")
    hourly_branch_totals(stream, out, str(tmp_path / "ck"), lateness="2 hours")
    got = {(r.hour_start, r.branch_id): (r.n_entries, r.amount) for r in spark.read.parquet(out).collect()}
    # One micro-batch holds every row, so none is late; hours ending at or before
    # the watermark (latest posting minus the lateness) are emitted, exactly.
    watermark = ledger.agg(F.max("posted_at")).first()[0].timestamp() - 2 * 3600
    batch = (ledger.groupBy(F.window("posted_at", "1 hour").alias("w"), "branch_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(24,2)").alias("a"))
             .collect())
    want = {(r.w.start, r.branch_id): (r.n, r.a) for r in batch if r.w.end.timestamp() <= watermark}
    assert got == want
