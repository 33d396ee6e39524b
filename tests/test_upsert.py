"""Upsert semantics on small built tables, for DataFrame and warehouse-table targets."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from rowbridge import JobSpec, ReaderSpec, TransformSpec, WriterSpec, run_job, write_table
from rowbridge.operators import merge
from rowbridge.sinks import read_target
from rowbridge.sinks.filetable import FileTable

TARGET = "id bigint, name string, amount decimal(12,2), note string"
INPUT = "id bigint, name string, amount decimal(12,2), pos int"


def d(x):
    return Decimal(x)


def target_rows():
    return [(1, "a", d("10.00"), "keep1"), (2, "b", d("20.00"), "keep2"), (3, "c", d("30.00"), "keep3")]


def input_rows():
    return [(2, None, d("25.00"), 1), (3, "c1", d("30.50"), 2), (3, "c2", d("31.00"), 3), (4, "d", d("40.00"), 4)]


def expected():
    return sorted([(1, "a", d("10.00"), "keep1"), (2, None, d("25.00"), "keep2"),
                   (3, "c2", d("31.00"), "keep3"), (4, "d", d("40.00"), None)], key=lambda r: r[0])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r[0], str(r)))


def test_latest_per_key_ignores_partitioning(spark):
    df = spark.createDataFrame(input_rows(), INPUT)
    for parts in (1, 3, 7):
        got = merge.latest_per_key(df.repartition(parts), "id", ["pos"])
        assert rows(got.select("id", "name")) == [(2, None), (3, "c2"), (4, "d")]


def test_upsert_frame_rules(spark):
    target = spark.createDataFrame(target_rows(), TARGET)
    latest = merge.latest_per_key(spark.createDataFrame(input_rows(), INPUT), "id", ["pos"]).drop("pos")
    got = merge.upsert_frame(target, latest, "id")
    assert rows(got) == expected()
    # Applying the same input again changes nothing.
    assert rows(merge.upsert_frame(got, latest, "id")) == expected()


def test_repeated_target_key_updates_every_repeat(spark):
    target = spark.createDataFrame(target_rows() + [(2, "b2", d("21.00"), "dup")], TARGET)
    latest = spark.createDataFrame([(2, "new", d("1.00"))], "id bigint, name string, amount decimal(12,2)")
    got = rows(merge.upsert_frame(target, latest, "id").where("id = 2"))
    assert got == [(2, "new", d("1.00"), "dup"), (2, "new", d("1.00"), "keep2")] or \
        got == [(2, "new", d("1.00"), "keep2"), (2, "new", d("1.00"), "dup")]


def test_align_columns_by_name_and_rejects_unknown(spark):
    target = spark.createDataFrame(target_rows(), TARGET)
    df = spark.createDataFrame([(d("5.00"), 9)], "AMOUNT decimal(12,2), ID bigint")
    aligned = merge.align_columns(df, target.schema)
    assert aligned.columns == ["id", "amount"]
    with pytest.raises(ValueError, match="bogus"):
        merge.align_columns(df.withColumn("bogus", F.lit(1)), target.schema)


def test_key_cast_that_changes_value_fails(spark):
    df = spark.createDataFrame([(d("1.505"), "x")], "id decimal(10,3), name string")
    with pytest.raises(Exception, match="changes value"):
        merge.check_key_cast(df, "id", DecimalType(12, 2)).collect()
    ok = spark.createDataFrame([(d("1.500"), "x")], "id decimal(10,3), name string")
    cast = merge.check_key_cast(ok, "id", DecimalType(12, 2))
    assert cast.first()[0] == d("1.50")


def test_unwritable_types_are_named(spark):
    df = spark.createDataFrame([(1, {"a": 1}, [1])], "id bigint, m map<string,int>, arr array<int>")
    assert merge.unwritable_columns(df.schema) == ["m map<string,int>", "arr array<int>"]
    assert merge.unwritable_columns(df.schema, arrays_supported=True) == ["m map<string,int>"]


def _seed(spark, tmp_path, rows_=None):
    path = str(tmp_path / "target")
    FileTable(path).replace(spark, spark.createDataFrame(rows_ or target_rows(), TARGET))
    return path


def test_table_upsert_counts_and_nulls(spark, tmp_path):
    path = _seed(spark, tmp_path)
    # A NULL key is made up for the test: it must be rejected, not written.
    df = spark.createDataFrame(input_rows() + [(None, "z", d("1.00"), 5)], INPUT)
    w = WriterSpec(path=path, save_mode="update", update_unique_key="ID", order_by=["pos"])
    result = write_table(spark, df, w)
    assert rows(read_target(spark, w)) == expected()
    assert (result.rows_in, result.rows_rejected, result.keys_kept) == (5, 1, 3)
    assert (result.keys_updated, result.keys_inserted, result.target_rows_updated) == (2, 1, 2)
    again = write_table(spark, df, w)
    assert again.succeeded and rows(read_target(spark, w)) == expected()


def test_empty_input_changes_nothing(spark, tmp_path):
    path = _seed(spark, tmp_path)
    w = WriterSpec(path=path, save_mode="update", update_unique_key="id", order_by=["pos"])
    write_table(spark, spark.createDataFrame([], INPUT), w)
    assert rows(read_target(spark, w)) == sorted(target_rows())


def test_missing_target_is_created_deduplicated(spark, tmp_path):
    w = WriterSpec(path=str(tmp_path / "new"), save_mode="update", update_unique_key="id", order_by=["pos"])
    write_table(spark, spark.createDataFrame(input_rows(), INPUT), w)
    assert rows(read_target(spark, w).select("id", "name")) == [(2, None), (3, "c2"), (4, "d")]


def test_stopped_write_leaves_target_unchanged(spark, tmp_path):
    path = _seed(spark, tmp_path)
    w = WriterSpec(path=path, save_mode="update", update_unique_key="id", order_by=["pos"])
    failing = spark.createDataFrame(input_rows(), INPUT).withColumn(
        "name", F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("name")))
    with pytest.raises(Exception):
        write_table(spark, failing, w)
    assert rows(read_target(spark, w)) == sorted(target_rows())
    write_table(spark, spark.createDataFrame(input_rows(), INPUT), w)
    assert rows(read_target(spark, w)) == expected()


def test_save_modes_on_tables(spark, tmp_path):
    path = _seed(spark, tmp_path)
    new = spark.createDataFrame([(9, "n")], "id bigint, name string")
    w = WriterSpec(path=path, save_mode="ignore")
    assert write_table(spark, new, w).rows_written == 0
    with pytest.raises(Exception, match="exists"):
        write_table(spark, new, WriterSpec(path=path, save_mode="errorifexists"))
    write_table(spark, new, WriterSpec(path=path, save_mode="append"))
    assert read_target(spark, w).count() == 4
    write_table(spark, new, WriterSpec(path=path, save_mode="overwrite", truncate=True))
    kept = read_target(spark, w)
    assert kept.columns == ["id", "name", "amount", "note"] and rows(kept) == [(9, "n", None, None)]
    write_table(spark, new, WriterSpec(path=path, save_mode="overwrite"))
    assert read_target(spark, w).columns == ["id", "name"]


def test_job_with_sql_and_stamp(spark, tmp_path):
    src = str(tmp_path / "src.parquet")
    spark.createDataFrame(input_rows(), INPUT).write.parquet(src)
    path = _seed(spark, tmp_path, [(1, "a", d("10.00"), "keep1")])
    spec = JobSpec.from_dict({
        "readJdbcConfigs": [{"path": src, "name": "changes"}],
        "dataEtlConfig": {"sql": "SELECT id, name, pos FROM changes", "useUpdateCol": True, "explain": False},
        "writeJdbcConfig": {"path": path, "saveMode": "append"},
    })
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    with pytest.raises(ValueError, match="LAST_UPDATE|pos"):
        run_job(spark, spec, at=at)
    spec.transform = TransformSpec(sql="SELECT id, name FROM changes", use_update_col=False, explain=False)
    result = run_job(spark, spec)
    assert result.rows_written == 4 and read_target(spark, spec.writer).count() == 5


def test_view_name_repeated_later_wins(spark, tmp_path):
    a, b = str(tmp_path / "a.parquet"), str(tmp_path / "b.parquet")
    spark.range(3).write.parquet(a)
    spark.range(5).write.parquet(b)
    from rowbridge import register_sources

    register_sources(spark, [ReaderSpec(path=a, name="v_same"), ReaderSpec(path=b, name="v_same")])
    assert spark.sql("SELECT COUNT(*) FROM v_same").first()[0] == 5


def test_declared_schema_must_match_every_file(spark, tmp_path):
    from rowbridge.sources import SchemaMismatch, read_files

    folder = tmp_path / "extract"
    spark.createDataFrame([(1, "a")], "id bigint, v string").write.parquet(str(folder / "part=1"))
    assert read_files(spark, str(folder / "part=1"), "parquet", "id bigint, v string").count() == 1
    with pytest.raises(SchemaMismatch):
        read_files(spark, str(folder / "part=1"), "parquet", "id bigint, v decimal(10,2)")
    # A second file stores v as a number: the folder contradicts the declared string column.
    spark.createDataFrame([(2, 5)], "id bigint, v bigint").write.parquet(str(folder / "part=2"))
    for f in (folder / "part=2").iterdir():
        if f.suffix == ".parquet":
            (folder / "part=1" / ("other-" + f.name)).write_bytes(f.read_bytes())
    with pytest.raises(SchemaMismatch):
        read_files(spark, str(folder / "part=1"), "parquet", "id bigint, v string")


def test_upsert_rewrites_only_files_with_matched_keys(spark, tmp_path):
    path = str(tmp_path / "wide")
    table = FileTable(path)
    base = spark.range(0, 400).select(F.col("id"), (F.col("id") * 10).alias("v"))
    table.replace(spark, base.repartitionByRange(4, "id"))
    before = table.files(spark, table.current(spark))
    assert len(before) == 4
    changes = spark.createDataFrame([(5, -1), (7, -2), (1000, -3)], "id bigint, v bigint")
    result = write_table(spark, changes, WriterSpec(path=path, save_mode="update", update_unique_key="id"))
    after = table.files(spark, table.current(spark))
    assert result.extra["files_rewritten"] == 1
    assert len(set(before) & set(after)) == 3
    got = {r.id: r.v for r in table.read(spark).collect()}
    want = {i: i * 10 for i in range(400)}
    want.update({5: -1, 7: -2, 1000: -3})
    assert got == want
    assert (result.keys_updated, result.keys_inserted, result.target_rows_updated) == (2, 1, 2)


def test_empty_input_into_missing_targets(spark, tmp_path):
    import uuid

    empty = spark.createDataFrame([], INPUT)
    w = WriterSpec(path=str(tmp_path / "absent"), save_mode="update", update_unique_key="id", order_by=["pos"])
    result = write_table(spark, empty, w)
    assert (result.rows_in, result.keys_kept, result.rows_written) == (0, 0, 0)
    assert read_target(spark, w).count() == 0
    url = f"jdbc:derby:memory:e_{uuid.uuid4().hex[:8]};create=true"
    wj = WriterSpec(url=url, user="app", password="app", db_table="EMPTY_T", save_mode="update",
                    update_unique_key="id", order_by=["pos"])
    result = write_table(spark, empty, wj)
    assert (result.rows_in, result.keys_kept, result.rows_written) == (0, 0, 0)


def test_compact_keeps_rows_mark_and_stream_progress(spark, tmp_path):
    table = FileTable(str(tmp_path / "small"))
    for i in range(5):
        extra = {"mark": f"2025-0{i + 1}-01T00:00:00+00:00", "stream_query": "q", "stream_batch": i}
        table.append(spark, spark.createDataFrame([(i, f"r{i}")], "id bigint, v string").coalesce(1), extra=extra)
    assert len(table.files(spark, table.current(spark))) == 5
    table.compact(spark, 1)
    entry = table.current(spark)
    assert len(table.files(spark, entry)) == 1
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [(i, f"r{i}") for i in range(5)]
    assert entry["mark"] == "2025-05-01T00:00:00+00:00" and table.last_stream_batch(spark, "q") == 4


def test_missing_folder_is_not_a_schema_mismatch(spark, tmp_path):
    from pyspark.errors import AnalysisException

    from rowbridge.sources import read_files

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_files(spark, str(tmp_path / "none"), "parquet", "a int")
