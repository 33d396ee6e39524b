"""Reruns of stored job documents over copies of the tables that they read."""

import json

from rowbridge import read_source
from rowbridge.plans.reruns import rerun_counts, spec_job_run_reconciliation
from rowbridge.session import settings
from rowbridge.spec import ReaderSpec

# No such database exists and its login is made up for the test; only copies of its tables are read.
BANK = "jdbc:postgresql://absent/bank"
LOGIN = {"url": BANK, "user": "nobody", "password": "none"}


def test_queries_run_over_copies_of_the_tables(spark):
    copies = {"accounts": spark.createDataFrame([(i, i % 3, "{x}") for i in range(9)], "account_id long, status int, note string")}
    for ansi in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi}):
            def rows(**kw):
                return sorted(tuple(r) for r in read_source(spark, ReaderSpec(url=BANK, db_table="ACCOUNTS", **kw), copies).collect())

            assert len(rows()) == 9
            assert rows(query='select "account_id" from ACCOUNTS where "status" = 1 and "note" = \'{x}\' -- active') == [(1,), (4,), (7,)]
            assert rows(prepare_query="WITH a AS (SELECT * FROM Accounts WHERE status = 2)", query="SELECT COUNT(*) FROM a") == [(3,)]
            assert spark.conf.get("spark.sql.ansi.enabled") == ansi


def document(readers, sql=None):
    return json.dumps({"readJdbcConfigs": [LOGIN | r for r in readers], "writeJdbcConfig": LOGIN | {"dbTable": "T", "saveMode": "Append"}}
                      | ({"dataEtlConfig": {"sql": sql}} if sql else {}))


def test_runs_are_compared_with_a_rerun_of_the_newest_document(spark, tmp_path):
    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    save("accounts", [(i, i % 2) for i in range(10)], "account_id long, status int")
    save("branches", [(i,) for i in range(4)], "branch_id long")
    save("ledger_entries", [(i, i % 5) for i in range(30)], "entry_id long, account_id long")
    ledger = {"name": "v_l", "dbTable": "LEDGER_ENTRIES", "partitionColumn": "entry_id", "numPartitions": 4, "lowerBound": "0", "upperBound": "9"}
    odd = {"name": "v_a", "dbTable": "ACCOUNTS", "query": 'select "account_id" from ACCOUNTS where "status" = 1'}
    joined = document([ledger, odd], "select l.entry_id from v_l l join v_a a on a.account_id = l.account_id")
    save("live_specs", [("A", 1, 1, document([odd])), ("A", 2, 2, joined), ("B", 3, 1, document([{"name": "v_b", "dbTable": "BRANCHES", "query": " "}]))],
         "job_id string, spec_id long, version int, spec_json string")
    save("live_runs", [(1, "A", " success", 1, 35, 12), (2, "A", "SUCCESS", 2, None, 12), (3, "A", "FAILED", 3, 35, 12)],
         "run_id long, job_id string, status string, started_at int, rows_read long, rows_written long")
    got = sorted(tuple(r) for r in spec_job_run_reconciliation(spark, str(tmp_path)).collect())
    assert got == [("A", 2, 35, 12, 2, 1, None, 12), ("B", 3, 4, 4, 0, 0, None, None)]
    assert rerun_counts(spark, joined, {n: spark.read.parquet(f"{tmp_path}/{n}.parquet") for n in ("accounts", "ledger_entries")}) == (35, 12)
