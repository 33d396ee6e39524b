"""Writers that overlap, streams that share a table, and failures that must show."""

import pytest
from pyspark.sql import functions as F

from rowbridge.operators.sketches import heavy_hitters
from rowbridge.plans.sync_jobs import incremental_load
from rowbridge.session import publish_text
from rowbridge.sinks import jdbc, write_table
from rowbridge.sinks.filetable import CommitConflict, FileTable
from rowbridge.spec import WriterSpec
from rowbridge.streaming import archive_stream, table_stream


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_a_rewrite_of_an_older_version_is_refused(spark, tmp_path):
    table = FileTable(str(tmp_path / "t"))
    table.append(spark, spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string"))
    read = table.current(spark)
    stale = table.read_version(spark, read)
    table.append(spark, spark.createDataFrame([(3, "c")], "id long, v string"))
    with pytest.raises(CommitConflict):
        table.rewrite(spark, stale, table.files(spark, read), base=read)
    with pytest.raises(CommitConflict):
        table.replace(spark, stale, base=read)
    assert rows(table.read(spark)) == [(1, "a"), (2, "b"), (3, "c")]


def test_overlapping_upserts_conflict_instead_of_doubling_rows(spark, tmp_path, monkeypatch):
    """A second upsert commits while the first one has read the table but not yet written."""
    path = str(tmp_path / "t")
    table = FileTable(path)
    table.append(spark, spark.createDataFrame([(1, "old"), (2, "old")], "id long, v string"))
    upsert = WriterSpec(path=path, save_mode="update", update_unique_key="id")
    first = FileTable.rewrite

    def late(self, *args, **kwargs):
        monkeypatch.setattr(FileTable, "rewrite", first)
        write_table(spark, spark.createDataFrame([(1, "second"), (2, "second")], "id long, v string"), upsert)
        return first(self, *args, **kwargs)

    monkeypatch.setattr(FileTable, "rewrite", late)
    with pytest.raises(CommitConflict) as failed:
        write_table(spark, spark.createDataFrame([(1, "first"), (None, "x")], "id long, v string"), upsert)
    assert rows(table.read(spark)) == [(1, "second"), (2, "second")]
    report = failed.value.write_result
    assert (report.rows_in, report.rows_rejected, report.keys_kept, report.succeeded) == (2, 1, 1, False)


def test_a_version_is_published_once(spark, tmp_path):
    assert publish_text(spark, str(tmp_path / "log" / "1.json"), "first")
    assert not publish_text(spark, str(tmp_path / "log" / "1.json"), "second")
    assert (tmp_path / "log" / "1.json").read_text() == "first"


def test_streams_with_own_checkpoints_share_a_table_of_part_files(spark, tmp_path):
    df = spark.range(10).withColumn("v", F.col("id") * 2)
    df.repartition(3).write.parquet(str(tmp_path / "many.parquet"))
    archive = FileTable(str(tmp_path / "archive"))
    for checkpoint in ("one", "two", "two"):
        archive_stream(table_stream(spark, str(tmp_path), "many"), archive, str(tmp_path / checkpoint))
    assert rows(archive.read(spark)) == sorted(rows(df) * 2)


def test_heavy_hitters_refuses_shares_it_cannot_find(spark):
    with pytest.raises(ValueError):
        heavy_hitters(spark.range(5), "id", 1e-5)


def test_incremental_bounds_reach_the_scan(spark, tmp_path, monkeypatch):
    spark.sql("SELECT timestamp_micros(id * 1000000) AS t, id FROM range(100)").write.parquet(str(tmp_path / "s"))
    plans = []
    append = FileTable.append

    def watch(self, spark_, df, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return append(self, spark_, df, **kwargs)

    monkeypatch.setattr(FileTable, "append", watch)
    target = FileTable(str(tmp_path / "t"))
    incremental_load(spark, spark.read.parquet(str(tmp_path / "s")), target, "t", "1970-01-01T00:00:10", "1970-01-01T00:00:20")
    incremental_load(spark, spark.read.parquet(str(tmp_path / "s")), target, "t", "1970-01-01T00:00:10", "1970-01-01T00:00:25")
    assert sorted(r.id for r in target.read(spark).collect()) == list(range(11, 26))
    assert all("GreaterThan(t," in p and "LessThanOrEqual(t," in p for p in plans)


def test_staging_statements_of_every_database():
    text = {t: jdbc.staging_statement(t, "S", "T", ["id"]) for t in ("mysql", "postgresql", "oracle", "dm", "sqlserver")}
    assert text.pop("sqlserver") == 'SELECT "id" INTO S FROM T WHERE 1 = 0'
    assert text["mysql"] == "CREATE TABLE S AS SELECT `id` FROM T WHERE 1 = 0"
    assert {text[t] for t in ("postgresql", "oracle", "dm")} == {'CREATE TABLE S AS SELECT "id" FROM T WHERE 1 = 0'}
    assert jdbc.index_statement("sqlserver", "S", "id", True) is None
    assert jdbc.index_statement("mysql", "S", "id", True) == "CREATE INDEX S_K ON S (`id`(64))"
    assert jdbc.index_statement("oracle", "X.S", "id", False) == 'CREATE INDEX S_K ON X.S ("id")'


def test_only_a_missing_table_counts_as_absent():
    assert jdbc.is_missing_table("mysql", "42S02", 1146) and jdbc.is_missing_table("oracle", "42000", 942)
    assert not jdbc.is_missing_table("oracle", "72000", 1017) and not jdbc.is_missing_table("postgresql", "28P01", 0)
