"""Work that the source database does itself: aggregates, pages, range counts and reads of few keys.

Spark's ``format("jdbc")`` reads hand over filters only.  Through a JDBC catalog it also hands
over aggregates, sorted limits, offsets and samples, where the database's dialect has them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowbridge.sinks.jdbc import connection_options, database_of, quote
from rowbridge.spec import ReaderSpec

CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
# Spark takes a limit as done by these databases although its dialect writes no clause for it.
NO_LIMIT_CLAUSE = ("derby",)
# Ranges that a set of keys is described by at most when it is sent to a database.
KEY_RANGES = 256
# The same for files, where Spark itself checks each row and is slow at long conditions.
FILE_KEY_RANGES = 32


def catalog_table(spark: SparkSession, r: ReaderSpec) -> DataFrame:
    """The reader's table, with its ``pushDown...`` switches in effect for everything Spark can hand over.

    The connection becomes a catalog of the session, named after its settings.
    """
    limits = database_of(r.url) not in NO_LIMIT_CLAUSE
    options = connection_options(r) | {"fetchsize": str(r.fetch_size), "pushDownPredicate": str(r.push_down_predicate).lower(), "pushDownAggregate": str(r.push_down_aggregate).lower(),
                                       "pushDownLimit": str(r.push_down_limit and limits).lower(), "pushDownOffset": str(r.push_down_offset and limits).lower(),
                                       "pushDownTableSample": str(r.push_down_table_sample).lower()}
    name = "db_" + hashlib.sha256(repr(sorted(options.items())).encode()).hexdigest()[:16]
    spark.conf.set(f"spark.sql.catalog.{name}", CATALOG)
    for key, value in options.items():
        spark.conf.set(f"spark.sql.catalog.{name}.{key}", value)
    return spark.table(".".join([name, *[f"`{part}`" for part in r.db_table.split(".")]]))


def _query(spark: SparkSession, r: ReaderSpec, sql: str) -> DataFrame:
    return spark.read.format("jdbc").options(**connection_options(r), fetchsize=str(r.fetch_size), query=sql).load()


def read_page(spark: SparkSession, r: ReaderSpec, columns: Sequence[str], order: Sequence[tuple[str, bool]], page: int, size: int) -> DataFrame:
    """One page of a table in the given order, with each row's ``position`` in it from 1.

    ``order`` lists columns, none with nulls and together unique, and whether each descends.  The
    database sorts and cuts the page, unless the reader switches off offsets or limits: then
    Spark reads the table and does the same.
    """
    skip, by = (page - 1) * size, [F.desc(c) if down else F.asc(c) for c, down in order]
    if r.push_down_limit and r.push_down_offset:
        token = database_of(r.url)
        cut = f"LIMIT {size} OFFSET {skip}" if token == "mysql" else f"OFFSET {skip} ROWS FETCH NEXT {size} ROWS ONLY"
        names, keys = (", ".join(x) for x in ([quote(token, c) for c in columns], [quote(token, c) + (" DESC" if down else "") for c, down in order]))
        rows = _query(spark, r, f"SELECT {names} FROM {r.db_table} ORDER BY {keys} {cut}")
    else:
        rows = catalog_table(spark, r).select(*columns).orderBy(*by).limit(skip + size).offset(skip)
    # A page is small enough for one task to number its rows.
    return rows.select((F.row_number().over(Window.orderBy(*by)) + skip).cast("long").alias("position"), *columns)


def key_ranges(spark: SparkSession, r: ReaderSpec, key: str, ranges: int = 16) -> DataFrame:
    """How many rows of the table each of ``ranges`` equal parts of an integer key's span holds.

    The database computes bounds and counts, so one row per range leaves it; with
    ``push_down_aggregate`` off Spark reads the key column instead.  Rows without a key are in no range.
    """
    table = catalog_table(spark, r)
    low, high = table.agg(F.min(key).cast("long"), F.max(key).cast("long")).first()
    numbers = spark.range(ranges).select(F.lit(low).cast("long").alias("lower_bound"), F.lit(high).cast("long").alias("upper_bound"), F.col("id").cast("int").alias("range_no"))
    if low is None:
        return numbers.withColumn("n_rows", F.lit(0).cast("long"))
    width = high - low + 1
    if r.push_down_aggregate:
        k = quote(database_of(r.url), key)
        part = f"SELECT FLOOR(({k} - {low}) * {ranges} / {width}) AS part FROM {r.db_table} WHERE {k} IS NOT NULL"
        counts = _query(spark, r, f"SELECT part, COUNT(*) AS n FROM ({part}) p GROUP BY part").toDF("part", "n")
    else:
        counts = table.where(F.col(key).isNotNull()).groupBy(F.expr(f"(CAST(`{key}` AS DECIMAL(38,0)) - {low}) * {ranges} div {width}").alias("part")).agg(F.count("*").alias("n"))
    counts = counts.select(F.col("part").cast("int").alias("range_no"), "n")
    return numbers.join(counts, "range_no", "left").select("lower_bound", "upper_bound", "range_no", F.coalesce("n", F.lit(0)).cast("long").alias("n_rows"))


def covering(keys: DataFrame, key: str, ranges: int = KEY_RANGES) -> Column | None:
    """A condition on ``key`` that holds for all of ``keys`` and for few others; None without keys.

    The span of the keys is cut into equal parts, each narrowed to the keys in it, so the
    condition stays short for any number of keys and is exact for a few.
    """
    low, high = keys.agg(F.min(key).cast("long"), F.max(key).cast("long")).first()
    if low is None:
        return None
    part = F.expr(f"(CAST(`{key}` AS DECIMAL(38,0)) - {low}) * {ranges} div {high - low + 1}")
    parts = keys.where(F.col(key).isNotNull()).groupBy(part.alias("part")).agg(F.min(key).alias("low"), F.max(key).alias("high")).collect()
    return reduce(Column.__or__, [F.col(key) == p.low if p.low == p.high else F.col(key).between(p.low, p.high) for p in parts])


def rows_of_keys(rows: DataFrame, keys: DataFrame, key: str, ranges: int = KEY_RANGES) -> DataFrame:
    """The rows of a source whose integer ``key`` is among ``keys``.

    A short condition that covers the keys goes to the database or to the scan of the files, so
    most other rows stay there; a join removes the rest.
    """
    condition = covering(keys, key, ranges)
    return rows.limit(0) if condition is None else rows.where(condition).join(keys.select(key).distinct(), key, "left_semi").select(*rows.columns)
