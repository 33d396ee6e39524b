"""Job sources: JDBC tables or queries, and folders of files with a declared schema.

``read_source`` turns one reader spec into a lazy DataFrame; ``register_sources``
binds every reader of a job under its view name for the job's SQL (a repeated
name replaces the earlier view).  All options map onto Spark's own JDBC and file
readers, so filters and column pruning reach the database or the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowbridge.session import settings
from rowbridge.sinks.jdbc import connection_options
from rowbridge.sources.database import catalog_table
from rowbridge.spec import ReaderSpec


class SchemaMismatch(ValueError):
    """A file's column types contradict the declared schema."""


def jdbc_read_options(r: ReaderSpec) -> dict[str, str]:
    """Options for ``spark.read.format("jdbc")`` from a reader spec.

    ``query`` wins over ``dbTable``.  A partitioned read of a query wraps it as a
    ``dbtable`` subquery, since Spark partitions only table reads.
    """
    opts = connection_options(r)
    opts["fetchsize"] = str(r.fetch_size)
    if r.partition_column and r.split_points:
        opts["dbtable"] = r.db_table if not r.query else f"({r.query}) q"
    elif r.partition_column:
        source = r.db_table if not r.query else f"({r.query}) q"
        opts["dbtable"] = source
        opts["partitionColumn"] = r.partition_column
        opts["lowerBound"] = str(r.lower_bound)
        opts["upperBound"] = str(r.upper_bound)
        if not r.num_partitions:
            raise ValueError("a partitioned read needs numPartitions")
        opts["numPartitions"] = str(r.num_partitions)
    elif r.query:
        opts["query"] = r.query
        if r.num_partitions:
            opts["numPartitions"] = str(r.num_partitions)
    else:
        opts["dbtable"] = r.db_table
        if r.num_partitions:
            opts["numPartitions"] = str(r.num_partitions)
    if r.prepare_query:
        opts["prepareQuery"] = r.prepare_query
    if r.session_init_statement:
        opts["sessionInitStatement"] = r.session_init_statement
    if r.custom_schema:
        opts["customSchema"] = r.custom_schema
    opts["pushDownPredicate"] = str(r.push_down_predicate).lower()
    opts["pushDownAggregate"] = str(r.push_down_aggregate).lower()
    opts["pushDownLimit"] = str(r.push_down_limit).lower()
    opts["pushDownOffset"] = str(r.push_down_offset).lower()
    opts["pushDownTableSample"] = str(r.push_down_table_sample).lower()
    opts["preferTimestampNTZ"] = str(r.prefer_timestamp_ntz).lower()
    return opts


def read_files(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | T.StructType | None = None,
               *, strict: bool = True) -> DataFrame:
    """Read a folder (or file) of extract files, optionally with a declared schema.

    With ``strict`` a declared schema must agree with every file's own column
    types; a contradiction raises ``SchemaMismatch`` instead of silently casting.
    The check merges the footers of all files (a distributed job that reads no
    data pages).
    """
    if schema is None:
        return spark.read.format(fmt).load(path)
    declared = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    if strict and fmt == "parquet":
        try:
            stored = spark.read.option("mergeSchema", "true").format(fmt).load(path).schema
        except Py4JJavaError as exc:
            if "CANNOT_MERGE_SCHEMAS" not in exc.java_exception.toString():
                raise
            raise SchemaMismatch(f"extract files disagree on column types: {exc}") from exc
        by_name = {f.name.lower(): f.dataType for f in stored.fields}
        wrong = [
            f"{f.name}: declared {f.dataType.simpleString()}, stored {by_name[f.name.lower()].simpleString()}"
            for f in declared.fields
            if f.name.lower() in by_name and not _compatible(f.dataType, by_name[f.name.lower()])
        ]
        if wrong:
            raise SchemaMismatch("extract files contradict the declared schema: " + "; ".join(wrong))
    return spark.read.format(fmt).schema(declared).load(path)


def with_types(df: DataFrame, types: str) -> DataFrame:
    """``df`` with the types that a DDL list gives to some columns, named in any case; unknown names are ignored."""
    given = {f.name.lower(): f.dataType for f in T._parse_datatype_string(types).fields}
    return df.withColumns({c: F.col(f"`{c}`").cast(given[c.lower()]) for c in df.columns if c.lower() in given})


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    # Timestamps with and without zone share Parquet's physical type; the
    # declared one decides how the values are read.
    stamps = (T.TimestampType, T.TimestampNTZType)
    if isinstance(declared, stamps) and isinstance(stored, stamps):
        return True
    return declared == stored


def split_predicates(column: str, points: list[str]) -> list[str]:
    """WHERE clauses covering every row once: below the first point (and NULLs),
    between consecutive points, and from the last point up."""
    if not points:
        return ["1 = 1"]
    preds = [f"{column} < {points[0]} OR {column} IS NULL"]
    preds += [f"{column} >= {lo} AND {column} < {hi}" for lo, hi in zip(points, points[1:])]
    preds.append(f"{column} >= {points[-1]}")
    return preds


def stride_points(low: int, high: int, ranges: int) -> list[str]:
    """Where to cut the span from ``low`` to ``high`` for ``ranges`` ranges of equal width."""
    return [str(low + (high - low) * i // ranges) for i in range(1, ranges)]


def read_in_ranges(df: DataFrame, column: str, points: list[str], range_col: str = "range_no") -> DataFrame:
    """The files behind ``df``, one scan per range between the points; ``range_col`` numbers the ranges from 0.

    The points only divide the rows, as in a partitioned database read.  Each scan's condition
    reaches the files, so those sorted by ``column`` are read about once, and several tasks share
    a range that holds most of the rows.
    """
    scans = [df.where(p).withColumn(range_col, F.lit(i)) for i, p in enumerate(split_predicates(column, points))]
    return reduce(DataFrame.union, scans)


def plain_table(r: ReaderSpec) -> bool:
    """Whether the reader names a table and sets nothing that only the plain JDBC reader knows."""
    special = (r.query, r.partition_column, r.num_partitions, r.custom_schema, r.prepare_query, r.session_init_statement, r.prefer_timestamp_ntz)
    return not any(special) and re.fullmatch(r"[\w$#]+(\.[\w$#]+)*", r.db_table or "") is not None


def read_copies(spark: SparkSession, r: ReaderSpec, copies: Mapping[str, DataFrame]) -> DataFrame:
    """What the reader's table or query returns over copies of its database's tables.

    The SQL names the tables as ``copies`` does, in any case, and no schema.  It runs as Spark SQL
    with names in double quotes.  Settings of the connection and of parallel reads do not matter here.
    """
    sql = f"{r.prepare_query or ''} {r.query}" if r.query else f"SELECT * FROM {r.db_table}"
    tables = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in copies)
    sql = sql.replace("{", "{{").replace("}", "}}")
    with settings(spark, {"spark.sql.ansi.enabled": "true", "spark.sql.ansi.doubleQuotedIdentifiers": "true"}):
        return spark.sql(f"WITH {tables} SELECT * FROM ({sql}\n)", **copies)


def read_source(spark: SparkSession, r: ReaderSpec, copies: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """One reader spec as a lazy DataFrame, cached when the spec asks for it.

    With ``split_points`` a JDBC read runs one task per range between the points
    instead of Spark's equal-width stride, so skewed key ranges stay balanced.  A whole table
    read without further settings goes through a JDBC catalog, which lets the database do
    aggregates, limits and samples, too.  With ``copies`` of the database's tables no connection is made.
    """
    if r.path or copies is not None:
        df = read_files(spark, r.path, r.format, r.schema) if r.path else read_copies(spark, r, copies)
        if r.custom_schema:
            df = with_types(df, r.custom_schema)
    elif r.split_points and r.partition_column:
        opts = jdbc_read_options(r)
        table = opts.pop("dbtable")
        for k in ("partitionColumn", "lowerBound", "upperBound", "numPartitions"):
            opts.pop(k, None)
        url = opts.pop("url")
        df = spark.read.options(**opts).jdbc(url, table,
                                             predicates=split_predicates(r.partition_column, r.split_points))
    elif plain_table(r):
        df = catalog_table(spark, r)
    else:
        df = spark.read.format("jdbc").options(**jdbc_read_options(r)).load()
    if r.cache:
        df = df.cache()
    return df


def register_sources(spark: SparkSession, readers: list[ReaderSpec], prefix: str = "",
                     copies: Mapping[str, DataFrame] | None = None) -> list[DataFrame]:
    """Read every source and register it under ``prefix + name``; returns the frames."""
    frames = []
    for r in readers:
        df = read_source(spark, r, copies)
        if r.name:
            df.createOrReplaceTempView(prefix + r.name)
        frames.append(df)
    return frames
