"""Job document validation, flattening and redaction."""

import json
import os
from rowbridge.spec import JobSpec, SpecError, database_kind, validate_document

# Documents below are made up for the test; hosts and passwords are placeholders.
GOOD = {
    "readJdbcConfigs": [{"url": "jdbc:oracle:thin:@h:1521/x", "user": "u", "password": "p", "dbTable": "A.B",
                         "fetchSize": "500"}],
    "dataEtlConfig": {"sql": "select * from v"},
    "writeJdbcConfig": {"url": "jdbc:mysql://h/db", "user": "u", "password": "p", "dbTable": "C.D",
                        "saveMode": "UPDATE", "updateUniqueKey": "ID", "batchSize": "1000"},
}


def test_valid_document_builds_spec():
    spec = JobSpec.from_dict(GOOD)
    assert spec.writer.save_mode == "update" and spec.writer.batch_size == 1000
    assert spec.readers[0].fetch_size == 500
    assert "password" not in repr(spec)


def test_all_problems_reported_in_order():
    doc = {
        "readJdbcConfigs": [{"url": "jdbc:db2://h/x", "user": " ", "dbTable": "",
                             "partitionColumn": "ID", "lowerBound": "1"},
                            {"url": "", "user": "u", "password": "p", "query": "select 1"}],
        "dataEtlConfig": {"sql": "  "},
        "writeJdbcConfig": {"url": "jdbc:postgresql://h/x", "user": "u", "password": "p", "dbTable": "T",
                            "saveMode": "Merge"},
    }
    assert validate_document(doc) == [
        "reader[0].database_not_supported", "reader[0].user_empty", "reader[0].password_empty",
        "reader[0].table_and_query_empty", "reader[0].bounds_empty", "reader[1].url_empty",
        "sql_empty", "writer.mode_not_supported",
    ]
    assert validate_document({"readJdbcConfigs": []}) == ["readers_empty", "writer_missing"]
    update_without_key = dict(GOOD, writeJdbcConfig=dict(GOOD["writeJdbcConfig"], updateUniqueKey=""))
    assert validate_document(update_without_key) == ["writer.key_empty"]
    try:
        JobSpec.from_json('{"readJdbcConfigs": [')
    except SpecError as exc:
        assert exc.problems == ["unparseable"]


def test_database_kind():
    assert database_kind("jdbc:SQLServer://h") == "sqlserver"
    assert database_kind("mysql://h") is None and database_kind(None) is None


def _python_problems(text):
    try:
        doc = json.loads(text) if text is not None else None
    except ValueError:
        return ["unparseable"]
    return validate_document(doc, databases_only=True)


def _docs(spark, data_dir):
    out = []
    for r in spark.read.parquet(os.path.join(data_dir, "job_specs.parquet")).collect():
        try:
            doc = json.loads(r.spec_json) if r.spec_json is not None else None
        except ValueError:
            doc = None
        out.append((r, doc if isinstance(doc, dict) else None))
    return out


def _table(v):
    return None if v is None or str(v).strip() == "" else str(v).strip().upper()


def test_specs_built_in_code_are_validated(spark):
    from rowbridge import ReaderSpec, WriterSpec, run_job
    from rowbridge.spec import JobSpec as Spec

    spec = Spec(readers=[ReaderSpec(path="/nowhere.parquet", name="x")],
                writer=WriterSpec(path="/nowhere-target", save_mode="update"))
    try:
        run_job(spark, spec)
        raise AssertionError("expected a validation error")
    except SpecError as exc:
        assert exc.problems == ["writer.key_empty"]
    spec.writer.save_mode = "merge"
    assert validate_document(spec.to_document(), allow_embedded=True) == ["writer.mode_not_supported"]


def test_partition_column_without_a_count_is_refused_before_reading():
    reader = dict(GOOD["readJdbcConfigs"][0], partitionColumn="ID", lowerBound="0", upperBound="9")
    doc = dict(GOOD, readJdbcConfigs=[reader])
    assert validate_document(doc) == []
    for count in (None, "", 0, "0"):
        try:
            JobSpec.from_dict(dict(GOOD, readJdbcConfigs=[dict(reader, numPartitions=count)]))
            raise AssertionError("expected a validation error")
        except SpecError as exc:
            assert exc.problems == ["reader[0].partitions_empty"]
    JobSpec.from_dict(dict(GOOD, readJdbcConfigs=[dict(reader, numPartitions="4")]))
