"""The command line, key types, authentication options and cached sources."""

import json

import pytest
from pyspark.sql import functions as F

from rowbridge import ReaderSpec, WriterSpec, register_sources, write_table
from rowbridge.__main__ import main
from rowbridge.sinks import jdbc, read_target
from rowbridge.sinks.filetable import FileTable
from rowbridge.spec import validate_document


def test_command_line_runs_a_document(spark, tmp_path, capsys):
    src = str(tmp_path / "src.parquet")
    spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string").write.parquet(src)
    target = str(tmp_path / "target")
    doc = {"readJdbcConfigs": [{"path": src, "name": "s"}],
           "dataEtlConfig": {"sql": "SELECT id, upper(v) AS v FROM s", "explain": False},
           "writeJdbcConfig": {"path": target, "saveMode": "Append"}}
    job = tmp_path / "job.json"
    job.write_text(json.dumps(doc))
    assert main(["T0000001", str(job)]) == 0
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["job_id"] == "T0000001" and report["succeeded"] and report["rows_written"] == 2
    assert sorted(tuple(r) for r in FileTable(target).read(spark).collect()) == [(1, "A"), (2, "B")]
    # The same document again with ErrorIfExists fails with a non-zero status.
    doc["writeJdbcConfig"]["saveMode"] = "errorifexists"
    job.write_text(json.dumps(doc))
    assert main(["T0000001", str(job)]) == 1
    bad = tmp_path / "bad.json"
    bad.write_text('{"readJdbcConfigs": [], "writeJdbcConfig": {"path": "x", "saveMode": "Merge"}}')
    assert main(["T0000002", str(bad)]) == 2
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["problems"] == [
        "readers_empty", "writer.mode_not_supported"]


@pytest.mark.parametrize("key_type", ["tinyint", "smallint", "int", "string", "decimal(10,0)"])
def test_upsert_on_small_and_text_keys(spark, tmp_path, key_type):
    path = str(tmp_path / "t")
    FileTable(path).replace(spark, spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
                            .select(F.col("k").cast(key_type).alias("k"), "v"))
    changes = spark.createDataFrame([(2, "B"), (3, "c")], "K bigint, V string")
    write_table(spark, changes, WriterSpec(path=path, save_mode="update", update_unique_key="k"))
    got = sorted((str(r.k), r.v) for r in read_target(spark, WriterSpec(path=path)).collect())
    assert got == [("1", "a"), ("2", "B"), ("3", "c")]


def test_kerberos_options_forwarded_and_password_waived():
    # Made-up principal and keytab path, for the test only.
    r = ReaderSpec.from_dict({"url": "jdbc:postgresql://h/db", "dbTable": "T", "keytab": "/k/etl.keytab",
                              "principal": "etl@EXAMPLE.ORG"})
    opts = jdbc.connection_options(r)
    assert opts["keytab"] == "/k/etl.keytab" and opts["principal"] == "etl@EXAMPLE.ORG"
    assert opts["connectionProvider"] == "postgres" and "password" not in opts
    doc = {"readJdbcConfigs": [{"url": "jdbc:oracle:thin:@h", "dbTable": "T", "keytab": "k", "principal": "p"}],
           "writeJdbcConfig": {"url": "jdbc:oracle:thin:@h", "dbTable": "U", "keytab": "k", "principal": "p"}}
    assert validate_document(doc) == []
    assert jdbc.driver_for("jdbc:mysql://h/db", "my.Driver") == "my.Driver"


def test_cached_source_is_read_once(spark, tmp_path):
    src = str(tmp_path / "ledger.parquet")
    spark.createDataFrame([(1, None), (2, 1)], "entry_id bigint, reversal_of bigint").write.parquet(src)
    (df,) = register_sources(spark, [ReaderSpec(path=src, name="cached_ledger", cache=True)])
    pairs = spark.sql("SELECT r.entry_id FROM cached_ledger r JOIN cached_ledger o ON o.entry_id = r.reversal_of")
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    # Both sides of the self-join scan the cache; the file scan appears only inside the cached plan.
    assert plan.count("InMemoryTableScan") == 2
    assert pairs.count() == 1
    df.unpersist()


def test_run_log_feeds_the_run_reports(spark, tmp_path, capsys):
    from rowbridge.plans import run_reports

    src = str(tmp_path / "src.parquet")
    spark.createDataFrame([(1, "a")], "id bigint, v string").write.parquet(src)
    doc = {"readJdbcConfigs": [{"path": src, "name": "s"}],
           "writeJdbcConfig": {"path": str(tmp_path / "t"), "saveMode": "ErrorIfExists"}}
    job = tmp_path / "job.json"
    job.write_text(json.dumps(doc))
    log = str(tmp_path / "runs")
    assert main(["T0000009", str(job), "--run-log", log]) == 0
    assert main(["T0000009", str(job), "--run-log", log]) == 1
    runs = FileTable(log).read(spark)
    assert sorted(r.status for r in runs.collect()) == ["FAILED", "SUCCESS"]
    # The log has the run-log reports' shape: point them at its folder.
    folder = tmp_path / "logdir"
    runs.write.parquet(str(folder / "job_runs.parquet"))
    restart = run_reports.failed_jobs_to_restart(spark, str(folder)).collect()
    assert [r.job_id for r in restart] == ["T0000009"]
