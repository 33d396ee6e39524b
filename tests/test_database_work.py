"""What source databases compute themselves, and appends that survive repeated tasks."""

import uuid
from unittest import mock

import pytest
from pyspark.sql import functions as F

from rowbridge import read_source, write_table
from rowbridge.plans import sync_jobs
from rowbridge.sinks import jdbc, read_target
from rowbridge.sources.database import covering, key_ranges, read_page, rows_of_keys
from rowbridge.spec import ReaderSpec, WriterSpec


@pytest.fixture(scope="module")
def source(spark):
    url = f"jdbc:derby:memory:work_{uuid.uuid4().hex[:8]};create=true"
    rows = spark.range(500).select(F.col("id") * 3 + 100, F.col("id") % 7).toDF("id", "g")
    rows.write.format("jdbc").options(url=url, dbtable="T").save()
    return lambda **switches: ReaderSpec(url=url, user="app", password="app", db_table="T", **switches)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregates_are_pushed_and_equal_those_of_spark(spark, source):
    results = []
    for push in (True, False):
        df = read_source(spark, source(push_down_aggregate=push)).groupBy("g").agg(F.count("*"), F.max("id"))
        assert ("PushedAggregates: [COUNT(*), MAX(id)]" in plan(df)) == push
        results.append(sorted(df.collect()))
    assert results[0] == results[1] and len(results[0]) == 7


def test_limits_stay_right_where_the_database_has_no_clause_for_them(spark, source):
    df = read_source(spark, source()).orderBy(F.desc("id")).limit(10).offset(5)
    assert [r.id for r in df.collect()] == [1597 - 3 * i for i in range(5, 10)]


def test_pages_cover_the_table_once(spark, source):
    for switches in ({}, {"push_down_limit": False}):
        pages = [[tuple(r) for r in read_page(spark, source(**switches), ["id", "g"], [("g", True), ("id", False)], p, 170).collect()] for p in (1, 2, 3, 4)]
        rows = sorted(((100 + 3 * i, i % 7) for i in range(500)), key=lambda r: (-r[1], r[0]))
        assert [r for p in pages for r in sorted(p)] == [(i + 1, *r) for i, r in enumerate(rows)] and not pages[3]


def test_key_ranges_count_every_row(spark, source):
    for push in (True, False):
        got = sorted(key_ranges(spark, source(push_down_aggregate=push), "id", 7).collect(), key=lambda r: r.range_no)
        assert [r.n_rows for r in got] == [sum((3 * i) * 7 // 1498 == p for i in range(500)) for p in range(7)]
        assert {(r.lower_bound, r.upper_bound) for r in got} == {(100, 1597)}


def test_only_rows_near_the_keys_leave_the_database(spark, source):
    keys = spark.createDataFrame([(100,), (103,), (1000,), (1001,), (100,), (None,)], "id bigint")
    got = rows_of_keys(read_source(spark, source()), keys, "id")
    assert sorted(r.id for r in got.collect()) == [100, 103, 1000]
    assert read_source(spark, source()).where(covering(keys, "id")).count() <= 4
    assert "PushedFilters: [id IN (" in plan(got) or "PushedFilters: [(" in plan(got)
    assert rows_of_keys(read_source(spark, source()), keys.limit(0), "id").count() == 0


def test_new_accounts_bring_their_ledger_from_files(spark, tmp_path):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    save("mirror_accounts", [(1,), (2,), (2,)], "account_id bigint")
    save("account_updates", [(1,), (3,), (3,), (None,), (9,), (40,)], "account_id bigint")
    save("ledger_entries", [(i, i % 10) for i in range(50)], "entry_id bigint, account_id bigint")
    with mock.patch.object(sync_jobs, "write_table", wraps=write_table) as write:
        got = sync_jobs.backfill_ledger_of_new_accounts(spark, str(tmp_path), f"{tmp_path}/warehouse")
    assert sorted(r.entry_id for r in got.collect()) == [i for i in range(50) if i % 10 in (3, 9)]
    assert "PushedFilters: [Or(" in plan(write.call_args.args[1]) or "PushedFilters: [In(account_id" in plan(write.call_args.args[1])


def test_tasks_that_run_again_after_their_commit_leave_no_copies(spark):
    w = WriterSpec(url=f"jdbc:derby:memory:once_{uuid.uuid4().hex[:8]};create=true", user="app", password="app", db_table="T", exactly_once=True)
    rows = spark.createDataFrame([(i // 2, None if i % 5 else "x") for i in range(100)], "id bigint, s string").repartition(5)

    def twice(df, options, write=jdbc.stage_rows):
        write(df, options)
        write(df.where(F.col(jdbc.PART) % 2 == 0), options)

    with mock.patch.object(jdbc, "stage_rows", twice):
        assert write_table(spark, rows, w).rows_written == 100
    assert sorted(map(str, read_target(spark, w).collect())) == sorted(map(str, rows.collect()))
    with mock.patch.object(jdbc, "append_statement", return_value="INSERT INTO NOWHERE VALUES 1"), pytest.raises(Exception):
        write_table(spark, rows, w)
    assert read_target(spark, w).count() == 100
    with jdbc.connect(spark, w) as conn:
        tables = conn.getMetaData().getTables(None, "APP", None, None)
        names = []
        while tables.next():
            names.append(tables.getString("TABLE_NAME"))
    assert names == ["T"]


def test_mysql_upsert_of_only_a_key_updates_nothing():
    assert [s.split()[0] for s in jdbc.merge_statements("mysql", "t", "s", "id", ["id"])] == ["INSERT"]
