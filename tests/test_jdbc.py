"""JDBC sources and targets against an in-memory Derby database in this process."""

import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowbridge import ReaderSpec, WriterSpec, read_source, write_table
from rowbridge.operators import merge
from rowbridge.sinks import jdbc, read_target


def _url():
    return f"jdbc:derby:memory:t_{uuid.uuid4().hex[:8]};create=true"


def _w(url, table, **kw):
    return WriterSpec(url=url, user="app", password="app", db_table=table, **kw)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_round_trip_and_modes(spark):
    url = _url()
    df = spark.createDataFrame([(1, "a", Decimal("1.50")), (2, None, None)], "id bigint, s string, x decimal(12,2)")
    w = _w(url, "T1", save_mode="append")
    assert write_table(spark, df, w).rows_written == 2
    assert _rows(read_target(spark, w)) == [(1, "a", Decimal("1.50")), (2, None, None)]
    assert write_table(spark, df, _w(url, "T1", save_mode="ignore")).rows_written == 0
    with pytest.raises(Exception, match="exists"):
        write_table(spark, df, _w(url, "T1", save_mode="errorifexists"))
    assert read_target(spark, w).count() == 2
    write_table(spark, df.select("x", "ID"), _w(url, "T1", save_mode="append"))
    assert read_target(spark, w).count() == 4
    write_table(spark, df.limit(1), _w(url, "T1", save_mode="overwrite", truncate=True))
    assert read_target(spark, w).count() == 1


def test_unwritable_column_rejected_before_writing(spark):
    url = _url()
    df = spark.createDataFrame([(1, [1, 2])], "id bigint, tags array<int>")
    with pytest.raises(TypeError, match="tags"):
        write_table(spark, df, _w(url, "T2", save_mode="append"))
    assert not jdbc.table_exists(spark, _w(url, "T2"))


def test_staged_upsert_equals_frame_upsert(spark):
    url = _url()
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (2, "b2", 21), (3, "c", 30)],
                                   "id bigint, name string, v int")
    write_table(spark, target, _w(url, "TGT", save_mode="append"))
    changes = spark.createDataFrame([(2, None, 25, 1), (3, "c1", 31, 2), (3, "c2", 32, 3), (4, "d", 40, 4),
                                     (None, "z", 0, 5)], "id bigint, name string, v int, pos int")
    w = _w(url, "TGT", save_mode="update", update_unique_key="ID", order_by=["pos"])
    result = write_table(spark, changes, w)
    expected = merge.upsert_frame(target, merge.latest_per_key(changes.where("id is not null"), "id", ["pos"])
                                  .drop("pos"), "id")
    assert _rows(read_target(spark, w)) == _rows(expected)
    assert (result.rows_rejected, result.keys_updated, result.keys_inserted, result.target_rows_updated) == (1, 2, 1, 3)
    write_table(spark, changes, w)
    assert _rows(read_target(spark, w)) == _rows(expected)


def test_partitioned_read_keeps_out_of_bound_rows(spark):
    url = _url()
    ids = [-5, 0, 24, 25, 50, 99, 500, None]
    write_table(spark, spark.createDataFrame([(i,) for i in ids], "id bigint"), _w(url, "P", save_mode="append"))
    r = ReaderSpec(url=url, user="app", password="app", db_table="P", partition_column="id", lower_bound="0",
                   upper_bound="100", num_partitions=4)
    df = read_source(spark, r)
    assert df.rdd.getNumPartitions() == 4
    per_part = sorted((p, n) for p, n in df.groupBy(F.spark_partition_id()).count().collect())
    assert [n for _, n in per_part] == [4, 1, 1, 2]
    assert df.count() == 8


def test_clock_values_without_a_zone_stay_so(spark):
    url = _url()
    write_table(spark, spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:30:00.123456' AS t"), _w(url, "CLOCK", save_mode="append"))
    for wall_clock, kind in ((True, "timestamp_ntz"), (False, "timestamp")):
        df = read_source(spark, ReaderSpec(url=url, user="app", password="app", db_table="CLOCK", prefer_timestamp_ntz=wall_clock))
        assert df.dtypes == [("t", kind)]
        assert df.select(df.t.cast("string")).first()[0] == "2025-03-09 02:30:00.123456"


def test_chosen_types_hold_for_databases_and_files(spark, tmp_path):
    url, path = _url(), str(tmp_path / "t")
    rows = spark.sql("SELECT 1 AS id, CAST(2.50 AS DECIMAL(14,2)) AS balance, 3 AS n")
    write_table(spark, rows, _w(url, "TYPES", save_mode="append"))
    rows.write.parquet(path)
    types = "BALANCE DECIMAL(20,4), n BIGINT, gone STRING"
    for source in ({"url": url, "user": "app", "password": "app", "db_table": "TYPES"}, {"path": path}):
        df = read_source(spark, ReaderSpec(**source, custom_schema=types))
        assert [t for _, t in df.dtypes] == ["int", "decimal(20,4)", "bigint"]
        assert _rows(df) == [(1, Decimal("2.5000"), 3)]


def test_filter_reaches_the_database(spark):
    url = _url()
    df = spark.createDataFrame([(1, 5), (2, 50)], "id bigint, v int")
    write_table(spark, df, _w(url, "F", save_mode="append"))
    for push in (True, False):
        r = ReaderSpec(url=url, user="app", password="app", db_table="F", push_down_predicate=push)
        q = read_source(spark, r).where(F.col("v") > 10)
        plan = q._jdf.queryExecution().executedPlan().toString()
        if push:
            assert "PushedFilters: [v IS NOT NULL, v > 10]" in plan
        assert _rows(q) == [(2, 50)]


def test_query_wins_over_table_and_blank_query_is_unset(spark):
    url = _url()
    write_table(spark, spark.createDataFrame([(1,), (2,)], "id bigint"), _w(url, "Q", save_mode="append"))
    both = ReaderSpec.from_dict({"url": url, "user": "app", "password": "app", "dbTable": "Q",
                                 "query": 'SELECT "id" FROM Q WHERE "id" = 2'})
    assert _rows(read_source(spark, both)) == [(2,)]
    blank = ReaderSpec.from_dict({"url": url, "user": "app", "password": "app", "dbTable": "Q", "query": "  "})
    assert read_source(spark, blank).count() == 2


def test_merge_statements_per_database():
    sql = jdbc.merge_statements("mysql", "T", "S", "id", ["id", "v"])
    assert len(sql) == 2 and sql[0].startswith("UPDATE T t JOIN S s")
    (merge_sql,) = jdbc.merge_statements("oracle", "T", "S", "id", ["id", "v"])
    assert merge_sql.startswith('MERGE INTO T t USING S s ON (t."id" = s."id")')
    assert jdbc.merge_statements("sqlserver", "T", "S", "id", ["id"])[0].endswith(";")


def test_failed_staged_upsert_leaves_target_and_no_staging(spark):
    url = _url()
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    write_table(spark, target, _w(url, "TGT2", save_mode="append"))
    # 2.5 cannot become a bigint key without changing value, so the run must stop before merging.
    bad = spark.createDataFrame([(Decimal("1.0"), "x"), (Decimal("2.5"), "y")], "id decimal(10,1), name string")
    w = _w(url, "TGT2", save_mode="update", update_unique_key="id")
    with pytest.raises(Exception) as info:
        write_table(spark, bad, w)
    assert info.value.write_result.succeeded is False
    assert _rows(read_target(spark, w)) == [(1, "a"), (2, "b")]
    with jdbc.connect(spark, w) as conn:
        rs = conn.getMetaData().getTables(None, None, "%STG%", None)
        assert not rs.next()


def test_read_split_at_given_points(spark):
    url = _url()
    ids = [-5, 0, 1, 2, 3, 4, 1000, None]
    write_table(spark, spark.createDataFrame([(i,) for i in ids], "id bigint"), _w(url, "SP", save_mode="append"))
    r = ReaderSpec.from_dict({"url": url, "user": "app", "password": "app", "dbTable": "SP",
                              "partitionColumn": '"id"', "splitPoints": [1, 3]})
    df = read_source(spark, r)
    assert df.rdd.getNumPartitions() == 3
    per_part = sorted((p, n) for p, n in df.groupBy(F.spark_partition_id()).count().collect())
    assert [n for _, n in per_part] == [3, 2, 3]
    assert sorted((x[0] is None, x[0]) for x in df.collect()) == sorted((i is None, i) for i in ids)


def test_staged_upsert_on_a_text_key(spark):
    url = _url()
    w0 = _w(url, "TXT", save_mode="append", create_table_column_types="code VARCHAR(20)")
    write_table(spark, spark.createDataFrame([("A1", 1), ("B2", 2)], "code string, v int"), w0)
    changes = spark.createDataFrame([("B2", 20), ("C3", 30), (" B2", 40)], "code string, v int")
    w = _w(url, "TXT", save_mode="update", update_unique_key="code")
    result = write_table(spark, changes, w)
    assert _rows(read_target(spark, w)) == [(" B2", 40), ("A1", 1), ("B2", 20), ("C3", 30)]
    assert (result.keys_updated, result.keys_inserted, result.target_rows_updated) == (1, 2, 1)


def test_staged_upsert_keeps_values_when_types_differ(spark):
    url = _url()
    rows = [(i, i % 5, f"n{i}") for i in range(50)]
    write_table(spark, spark.createDataFrame(rows, "id bigint, status tinyint, name string"),
                _w(url, "TY", save_mode="append"))
    changes = spark.createDataFrame([(i, (i + 1) % 5, f"m{i}") for i in range(0, 60, 2)],
                                    "id bigint, status tinyint, name string")
    w = _w(url, "TY", save_mode="update", update_unique_key="id")
    write_table(spark, changes, w)
    want = {i: ((i + 1) % 5, f"m{i}") if i % 2 == 0 else (i % 5, f"n{i}") for i in range(50)}
    want.update({i: ((i + 1) % 5, f"m{i}") for i in range(50, 60, 2)})
    assert {r.id: (r.status, r.name) for r in read_target(spark, w).collect()} == want


def test_overwrite_of_the_table_being_read(spark):
    from rowbridge import JobSpec, TransformSpec, run_job

    url = _url()
    write_table(spark, spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "id bigint, v int"),
                _w(url, "SELF", save_mode="append"))
    spec = JobSpec(readers=[ReaderSpec(url=url, user="app", password="app", db_table="SELF", name="self_t")],
                   transform=TransformSpec(sql="SELECT id, v * 2 AS v FROM self_t WHERE id > 1", explain=False),
                   writer=_w(url, "SELF", save_mode="overwrite"))
    # Overwrite drops the table before writing, so the input must be read in full first.
    run_job(spark, spec)
    assert _rows(read_target(spark, spec.writer)) == [(2, 40), (3, 60)]


def test_retry_copies_are_removed_per_database():
    pg = jdbc.retry_copy_statements("postgresql", "S", "id")
    assert pg == ['DELETE FROM S a USING S b WHERE a."id" = b."id" AND a.ctid > b.ctid']
    assert "ROWID" in jdbc.retry_copy_statements("oracle", "S", "id")[0]
    assert jdbc.retry_copy_statements("sqlserver", "S", "id")[0].startswith("WITH d AS")
    assert jdbc.retry_copy_statements("derby", "S", "id") == []
    assert "SELECT DISTINCT" in jdbc.merge_statements("mysql", "T", "S", "id", ["id", "v"])[1]


def test_staged_upsert_does_not_depend_on_batch_size_or_partitions(spark):
    results = []
    for batch, parts in ((1, 1), (7, 3), (1000, 8)):
        url = _url()
        write_table(spark, spark.createDataFrame([(i, i) for i in range(40)], "id bigint, v int"),
                    _w(url, "B", save_mode="append"))
        changes = spark.createDataFrame([(i, -i, i % 3) for i in range(20, 60)] * 2,
                                        "id bigint, v int, pos int").repartition(parts)
        w = _w(url, "B", save_mode="update", update_unique_key="id", order_by=["pos"], batch_size=batch,
               num_partitions=parts)
        write_table(spark, changes, w)
        results.append(_rows(read_target(spark, w)))
    assert results[0] == results[1] == results[2]
    assert results[0] == sorted([(i, i) for i in range(20)] + [(i, -i) for i in range(20, 60)])


def test_statement_texts_reach_the_database(spark):
    url = _url()
    write_table(spark, spark.createDataFrame([(i,) for i in range(8)], "id bigint"), _w(url, "SRC", save_mode="append"))
    good = ReaderSpec(url=url, user="app", password="app", query='SELECT "id" FROM SRC', prepare_query="/* remark */")
    assert read_source(spark, good).count() == 8
    good.prepare_query = "NOT SQL"
    with pytest.raises(Exception, match="NOT"):
        read_source(spark, good).count()
    clause = _w(url, "DDL", save_mode="append", create_table_options="NO SUCH CLAUSE")
    with pytest.raises(Exception, match="NO"):
        write_table(spark, spark.range(2).toDF("id"), clause)
    assert not jdbc.table_exists(spark, clause)


def test_setup_statement_runs_on_every_reading_connection(spark):
    url = _url()
    write_table(spark, spark.createDataFrame([(i,) for i in range(8)], "id bigint"), _w(url, "SRC", save_mode="append"))
    starts = _w(url, "STARTS", save_mode="append")
    write_table(spark, spark.createDataFrame([], "at timestamp"), starts)
    r = ReaderSpec(url=url, user="app", password="app", db_table="SRC", partition_column="id", lower_bound="0",
                   upper_bound="8", num_partitions=4, session_init_statement="INSERT INTO STARTS VALUES (CURRENT_TIMESTAMP)")
    assert len(read_source(spark, r).collect()) == 8
    assert read_target(spark, starts).count() == 4


def test_target_is_read_back_in_parallel(spark):
    w = _w(_url(), "BIG", save_mode="append")
    write_table(spark, spark.range(100).toDF("id"), w)
    df = read_target(spark, w, partition_column="id", num_partitions=4)
    assert df.rdd.getNumPartitions() == 4 and df.count() == 100


def test_login_by_keytab_reaches_every_connection():
    block = {"url": "jdbc:sqlserver://db.test", "dbTable": "T", "keytab": "/k.keytab", "principal": "etl@TEST",
             "connectionProvider": "own", "refreshKrb5Config": "true"}
    for spec in (ReaderSpec.from_dict(block), WriterSpec.from_dict(block)):
        opts = jdbc.connection_options(spec)
        assert (opts["connectionProvider"], opts["keytab"], opts["refreshKrb5Config"]) == ("own", "/k.keytab", "true")
        spec.url = "jdbc:postgresql://db.test/x"
        assert jdbc.connection_options(spec)["connectionProvider"] == "postgres"


def test_failed_upsert_reports_what_it_read(spark, tmp_path, monkeypatch):
    from rowbridge.sinks.filetable import FileTable

    path = str(tmp_path / "t")
    FileTable(path).replace(spark, spark.createDataFrame([(1, 1)], "k long, v long"))

    def stop(*args, **kwargs):
        raise InterruptedError("stopped")

    monkeypatch.setattr(FileTable, "commit", stop)
    changes = spark.createDataFrame([(1, 2), (2, 3), (None, 4)], "k long, v long")
    with pytest.raises(InterruptedError) as info:
        write_table(spark, changes, WriterSpec(path=path, save_mode="update", update_unique_key="k"))
    result = info.value.write_result
    assert (result.succeeded, result.rows_in, result.rows_rejected, result.keys_kept) == (False, 3, 1, 2)
