"""Targets that are tables of the session's catalog: modes, defaults and key collations."""

from unittest import mock

import pytest
from pyspark.sql import types as T

from rowbridge import write_table
from rowbridge.sinks import TargetExists, catalog, read_target
from rowbridge.spec import WriterSpec

ROWS = "k string, v int, n int"


def table(spark, tmp_path, rows, collation="UTF8_BINARY", **defaults):
    """A new table (k, v, note) holding ``rows``."""
    w = WriterSpec(**catalog.new_table(spark, "t", str(tmp_path)), save_mode="update", update_unique_key="k", order_by=["n"])
    fields = [("k", T.StringType(collation)), ("v", T.IntegerType()), ("note", T.StringType())]
    declared = [T.StructField(n, t, True, {"CURRENT_DEFAULT": defaults[n], "EXISTS_DEFAULT": defaults[n]} if n in defaults else {}) for n, t in fields]
    catalog.create(spark, spark.createDataFrame(rows, "k string, v int, note string"), w, T.StructType(declared))
    return w


def content(spark, w):
    return sorted(map(tuple, read_target(spark, w).collect()), key=str)


def test_keys_are_compared_as_the_target_does(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, 1), ("A", 2, 2), ("B", 3, 1), ("É", 4, 1), ("é", 5, 2), (" a", 6, 1)], ROWS)
    w = table(spark, tmp_path / "i", [("A", 0, "x"), ("a", 0, "y"), ("c", 0, "z")], "UTF8_LCASE")
    got = write_table(spark, rows, w)
    assert (got.rows_in, got.keys_kept, got.keys_updated, got.keys_inserted, got.target_rows_updated) == (6, 4, 1, 3, 2)
    assert content(spark, w) == [(" a", 6, None), ("A", 2, "x"), ("A", 2, "y"), ("B", 3, None), ("c", 0, "z"), ("é", 5, None)]
    exact = table(spark, tmp_path / "e", [("A", 0, "x"), ("c", 0, "z")])
    got = write_table(spark, rows, exact)
    assert (got.keys_kept, got.keys_updated, got.keys_inserted) == (6, 1, 5)
    assert ("a", 1, None) in content(spark, exact) and ("A", 2, "x") in content(spark, exact)


def test_new_rows_take_declared_defaults(spark, tmp_path):
    w = table(spark, tmp_path, [("a", 1, None)], v="7", note="'new'")
    write_table(spark, spark.createDataFrame([("a", 1), ("b", 1)], "k string, n int"), w)
    assert content(spark, w) == [("a", 1, None), ("b", 7, "new")]
    write_table(spark, spark.createDataFrame([("c", None)], "k string, v int"), WriterSpec(db_table=w.db_table, path=w.path))
    assert content(spark, w)[2] == ("c", None, "new")
    # Replacing rows keeps the declaration.
    reload = WriterSpec(db_table=w.db_table, path=w.path, save_mode="overwrite", truncate=True)
    write_table(spark, spark.createDataFrame([("d",)], "k string"), reload)
    assert content(spark, w) == [("d", 7, "new")]


def test_modes(spark, tmp_path):
    w = WriterSpec(**catalog.new_table(spark, "modes", str(tmp_path)))
    rows = spark.createDataFrame([(1, "a")], "id int, x string")
    assert write_table(spark, rows, w).rows_written == 1
    assert write_table(spark, rows.select("X", "ID"), w).rows_written == 1 and read_target(spark, w).count() == 2
    w.save_mode = "ignore"
    assert write_table(spark, rows, w).rows_written == 0
    w.save_mode = "errorifexists"
    with pytest.raises(TargetExists):
        write_table(spark, rows, w)
    w.save_mode = "overwrite"
    write_table(spark, rows.selectExpr("id AS other"), w)
    assert read_target(spark, w).columns == ["other"]


def test_a_stopped_upsert_leaves_the_table(spark, tmp_path):
    w = table(spark, tmp_path, [("a", 1, None)])
    rows = spark.createDataFrame([("a", 2, 1), ("b", 2, 1)], ROWS)
    with mock.patch.object(catalog, "publish", side_effect=InterruptedError), pytest.raises(InterruptedError):
        write_table(spark, rows, w)
    assert content(spark, w) == [("a", 1, None)]
    for _ in range(2):
        write_table(spark, rows, w)
        assert content(spark, w) == [("a", 2, None), ("b", 2, None)]


def test_a_missing_table_takes_declared_types_and_clause(spark, tmp_path):
    w = WriterSpec(**catalog.new_table(spark, "declared", str(tmp_path)), create_table_column_types="CODE VARCHAR(4)", create_table_options="OPTIONS (compression 'zstd') COMMENT 'copy'")
    rows = spark.createDataFrame([(1, " a  "), (2, None)], "id int, code string")
    for mode in ("errorifexists", "overwrite"):
        w.save_mode = mode
        assert write_table(spark, rows, w).rows_written == 2
        assert content(spark, w) == [(1, " a  "), (2, None)]
        assert [(c.col_name, c.data_type) for c in spark.sql(f"DESCRIBE TABLE {w.db_table}").collect()] == [("id", "int"), ("code", "varchar(4)")]
        assert spark.catalog.getTable(w.db_table).description == "copy"
        assert all(".zstd." in name for name in read_target(spark, w).inputFiles())


def test_a_refused_load_leaves_no_declared_table(spark, tmp_path):
    w = WriterSpec(**catalog.new_table(spark, "refused", str(tmp_path)), create_table_column_types="code VARCHAR(4)")
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        write_table(spark, spark.createDataFrame([("abcde",)], "code string"), w)
    w.create_table_options = "PARTITIONED BY (code)"
    with pytest.raises(ValueError, match="partitions"):
        write_table(spark, spark.createDataFrame([("abcd", 1)], "code string, id int"), w)
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith(w.db_table)]
