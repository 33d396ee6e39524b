"""Warehouse targets that are ordinary Parquet (or other) tables of the session's catalog.

The catalog holds a table's columns with their defaults and collations, and where its files
lie.  Appends are Spark's own inserts.  Whatever replaces rows writes a new folder first and
then points the table at it, so readers find the rows of before or after, and a run that stops
in between leaves the table as it was.  Folders of earlier contents stay, since others may still
read them.  Of two runs that replace rows at once the later one wins; targets that several jobs
change together belong in a table format with transactions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rowbridge.operators import merge
from rowbridge.session import run_dir
from rowbridge.spec import WriterSpec


def is_catalog_table(w: WriterSpec) -> bool:
    """Whether a writer names a table of the catalog (``path`` then says where its files go)."""
    return bool(w.db_table) and not w.url


def new_table(spark: SparkSession, name: str, folder: str | None = None) -> dict[str, str]:
    """Writer settings for a table that does not exist yet: ``name`` made unique, and its folder."""
    return {"db_table": f"{name}_{uuid.uuid4().hex[:12]}", "path": folder or run_dir(spark, name)}


def _new_folder(spark: SparkSession, w: WriterSpec) -> str:
    return f"{(w.path or run_dir(spark, 'tables')).rstrip('/')}/{uuid.uuid4().hex}"


def _write_folder(spark: SparkSession, df: DataFrame, w: WriterSpec) -> str:
    folder = _new_folder(spark, w)
    df.write.format(w.format).save(folder)
    return folder


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_declared(w: WriterSpec) -> bool:
    return bool(w.create_table_column_types or w.create_table_options)


def _load_declared(spark: SparkSession, df: DataFrame, w: WriterSpec) -> str:
    """Create a table with the writer's column types and trailing clause, and load ``df`` into it.

    Returns the table's provisional name, so that the target appears only when it is complete.
    Columns without a declared type take that of ``df``.  The clause may set anything but
    partitions and buckets, which later replacements of the rows would not keep.  Declared
    lengths are checked here and by appends, not by such replacements.
    """
    declared = T.StructType.fromDDL(w.create_table_column_types) if w.create_table_column_types else []
    kinds = {merge.resolve(df.columns, f.name): f.dataType for f in declared}
    columns = T.StructType([T.StructField(f.name, kinds.get(f.name, f.dataType)) for f in df.schema]).toDDL()
    name = f"{w.db_table}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {w.format} LOCATION {_quoted(_new_folder(spark, w))} {w.create_table_options or ''}")
    try:
        if any(c.isPartition or c.isBucket for c in spark.catalog.listColumns(name)):
            raise ValueError("createTableOptions of a catalog table cannot set partitions or buckets")
        df.write.insertInto(name)
    except Exception:
        spark.sql(f"DROP TABLE {name}")
        raise
    return name


def create(spark: SparkSession, df: DataFrame, w: WriterSpec, schema: T.StructType | None = None) -> None:
    """A new table with the rows of ``df``; ``schema`` may declare defaults and collations."""
    if _is_declared(w):
        spark.sql(f"ALTER TABLE {_load_declared(spark, df, w)} RENAME TO {w.db_table}")
        return
    folder = _write_folder(spark, df, w)
    spark.catalog.createTable(w.db_table, folder, w.format, schema or df.schema)


def publish(spark: SparkSession, table: str, folder: str) -> None:
    """Point the table at another folder of files."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder.replace(chr(39), chr(92) + chr(39))}'")


def replace_rows(spark: SparkSession, df: DataFrame, w: WriterSpec) -> None:
    """Make ``df`` the content of an existing table, whose definition stays."""
    publish(spark, w.db_table, _write_folder(spark, df, w))


def recreate(spark: SparkSession, df: DataFrame, w: WriterSpec) -> None:
    """Make ``df`` the content and the definition of an existing table."""
    if _is_declared(w):
        loaded = _load_declared(spark, df, w)
        spark.sql(f"DROP TABLE {w.db_table}")
        spark.sql(f"ALTER TABLE {loaded} RENAME TO {w.db_table}")
        return
    folder = _write_folder(spark, df, w)
    spark.sql(f"DROP TABLE {w.db_table}")
    spark.catalog.createTable(w.db_table, folder, w.format, df.schema)
