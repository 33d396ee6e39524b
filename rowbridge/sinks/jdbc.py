"""JDBC targets: options for Spark's JDBC writer, and the staged upsert.

Append, overwrite, truncate, error-if-exists and ignore are Spark's own JDBC
writer modes.  The upsert has no JDBC counterpart in Spark, so it is staged: the
deduplicated input is written in parallel by Spark to a uniquely named staging
table, then one set-based statement (``MERGE``, or ``UPDATE ... JOIN`` plus
``INSERT ... WHERE NOT EXISTS`` on MySQL) applies it in a single transaction, and
the staging table is dropped.  The target never sees a partial upsert, and no
unique constraint is needed on it.

The statement runs on a driver-side JDBC connection opened through Spark's JVM,
which is the one place this module talks to a database outside Spark's tasks.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

import pandas as pd
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowbridge.spec import EMBEDDED_DATABASES, KERBEROS_PROVIDERS, SUPPORTED_DATABASES, WriterSpec, supported_database


def database_of(url: str) -> str:
    token = supported_database(url, allow_embedded=True)
    if token is None:
        raise ValueError("unsupported JDBC URL")
    return token


def driver_for(url: str, driver: str | None) -> str:
    """An explicit driver wins; otherwise the one known for the URL's database."""
    if driver:
        return driver
    token = database_of(url)
    return {**SUPPORTED_DATABASES, **EMBEDDED_DATABASES}[token]


def connection_options(block) -> dict[str, str]:
    """URL, credentials, driver and authentication options shared by readers and writers."""
    opts = {"url": block.url, "driver": driver_for(block.url, block.driver)}
    if block.user:
        opts["user"] = block.user
    if block.password:
        opts["password"] = block.password
    if block.keytab and block.principal:
        opts["keytab"] = block.keytab
        opts["principal"] = block.principal
        provider = KERBEROS_PROVIDERS.get(database_of(block.url), block.connection_provider)
        if provider:
            opts["connectionProvider"] = provider
        if block.refresh_krb5_config:
            opts["refreshKrb5Config"] = "true"
    else:
        opts["connectionProvider"] = "basic"
    if block.query_timeout:
        opts["queryTimeout"] = str(block.query_timeout)
    return opts


def write_options(w: WriterSpec) -> dict[str, str]:
    """Options for ``df.write.format("jdbc")`` from a writer spec."""
    opts = connection_options(w)
    opts["dbtable"] = w.db_table
    opts["batchsize"] = str(w.batch_size)
    opts["isolationLevel"] = w.isolation_level
    if w.num_partitions:
        opts["numPartitions"] = str(w.num_partitions)
    if w.truncate:
        opts["truncate"] = "true"
    if w.cascade_truncate:
        opts["cascadeTruncate"] = "true"
    if w.create_table_options:
        opts["createTableOptions"] = w.create_table_options
    if w.create_table_column_types:
        opts["createTableColumnTypes"] = w.create_table_column_types
    return opts


@contextmanager
def connect(spark: SparkSession, block):
    """A driver-side JDBC connection for DDL and the merge statement.

    Spark opens it from the options its readers and writers get, so a login by
    keytab works here as it does in tasks.
    """
    jvm = spark.sparkContext._jvm
    settings = {**connection_options(block), "dbtable": block.db_table or "none"}
    options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(jvm.PythonUtils.toScalaMap(settings))
    conn = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(block.url).createConnectionFactory(options).apply(-1)
    try:
        yield conn
    finally:
        conn.close()


# How databases report a table or schema that does not exist: SQL states, and vendor codes
# of those that use a general state.
MISSING_STATES = ("42S02", "42P01", "3F000", "42X05", "42Y07")
MISSING_CODES = {"oracle": (942,), "dm": (-2106,)}


def is_missing_table(token: str, state: str | None, code: int) -> bool:
    return state in MISSING_STATES or code in MISSING_CODES.get(token, ())


def table_exists(spark: SparkSession, w: WriterSpec) -> bool:
    """Whether the target exists; any other failure of the check is raised."""
    with connect(spark, w) as conn:
        stmt = conn.createStatement()
        try:
            stmt.executeQuery(f"SELECT 1 FROM {w.db_table} WHERE 1 = 0").close()
            return True
        except Py4JJavaError as exc:
            cause = exc.java_exception
            if is_missing_table(database_of(w.url), cause.getSQLState(), cause.getErrorCode()):
                return False
            raise
        finally:
            stmt.close()


def read_table(spark: SparkSession, w: WriterSpec, partition_column: str | None = None,
               num_partitions: int = 8) -> DataFrame:
    """The target table as a DataFrame (lazy; columns are pruned at the database).

    With ``partition_column`` the database is asked for its range first, and the rows are
    read through ``num_partitions`` connections.
    """
    reader = spark.read.format("jdbc").options(**connection_options(w), dbtable=w.db_table)
    if partition_column is None:
        return reader.load()
    low, high = reader.load().agg(F.min(partition_column).cast("string"), F.max(partition_column).cast("string")).first()
    if low is None or low == high:
        return reader.load()
    return reader.options(partitionColumn=partition_column, lowerBound=low, upperBound=high,
                          numPartitions=str(num_partitions)).load()


def quote(token: str, name: str) -> str:
    if token == "mysql":
        return f"`{name}`"
    return f'"{name}"'


def _column_types(conn, table: str) -> dict[str, str]:
    """Target column name -> its declared SQL type (with length, precision and scale)."""
    schema, _, name = table.rpartition(".")
    meta = conn.getMetaData()
    out = {}
    for tname in {name, name.upper(), name.lower()}:
        rs = meta.getColumns(None, (schema or None) and schema.upper(), tname, None)
        while rs.next():
            kind = rs.getString("TYPE_NAME").upper()
            size, digits = rs.getInt("COLUMN_SIZE"), rs.getInt("DECIMAL_DIGITS")
            if kind in ("CHAR", "VARCHAR"):
                kind = f"{kind}({size})"
            elif kind in ("DECIMAL", "NUMERIC"):
                kind = f"{kind}({size},{digits})"
            out[rs.getString("COLUMN_NAME")] = kind
        rs.close()
        if out:
            break
    return out


def merge_statements(token: str, target: str, staging: str, key: str, columns: list[str],
                     casts: dict[str, str] | None = None, key_cast: str | None = None) -> list[str]:
    """Set-based statements applying a deduplicated staging table to the target.

    ``casts`` wrap staged values assigned to target columns; ``key_cast`` wraps
    the staged key where it is compared (only needed when it cannot be compared
    as staged, which keeps an index on the staged key usable otherwise).
    """
    casts = casts or {}

    def q(c: str) -> str:
        return quote(token, c)

    def src(c: str) -> str:
        return casts.get(c, f"s.{q(c)}")

    values = [c for c in columns if c != key]
    if token == "mysql":
        sets = ", ".join(f"t.{q(c)} = s.{q(c)}" for c in values)
        cols = ", ".join(q(c) for c in columns)
        update = [f"UPDATE {target} t JOIN {staging} s ON t.{q(key)} = s.{q(key)} SET {sets}"] if values else []
        return [
            *update,
            f"INSERT INTO {target} ({cols}) SELECT DISTINCT {', '.join('s.' + q(c) for c in columns)} "
            f"FROM {staging} s WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{q(key)} = s.{q(key)})",
        ]
    sets = ", ".join(f"{q(c)} = {src(c)}" for c in values)
    cols = ", ".join(q(c) for c in columns)
    vals = ", ".join(src(c) for c in columns)
    on = f"(t.{q(key)} = {key_cast or 's.' + q(key)})"
    matched = f" WHEN MATCHED THEN UPDATE SET {sets}" if values else ""
    stmt = (f"MERGE INTO {target} t USING {staging} s ON {on}{matched}"
            f" WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")
    if token == "sqlserver":
        stmt += ";"
    return [stmt]


def count_statements(token: str, target: str, staging: str, key: str,
                     key_cast: str | None = None) -> tuple[str, str]:
    """Queries counting target rows the staged keys will update, and staged keys to insert."""
    k = quote(token, key)
    staged_key = key_cast or f"s.{k}"
    matched = f"SELECT 1 FROM {staging} s WHERE {staged_key} = t.{k}"
    updated = f"SELECT COUNT(*) FROM {target} t WHERE EXISTS ({matched})"
    inserted = (f"SELECT COUNT(*) FROM {staging} s "
                f"WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{k} = {staged_key})")
    return updated, inserted


def retry_copy_statements(token: str, staging: str, key: str) -> list[str]:
    """Statements removing rows a retried staging task wrote twice (same key, same values).

    Spark's JDBC writer commits per task, so a task retried after an executor was
    lost can stage its rows again.  Databases with a physical row id keep one row
    per key; MySQL keeps them and de-duplicates in the merge instead.  Derby has
    no row id, so a copy there makes the merge fail and roll back.
    """
    k = quote(token, key)
    if token == "postgresql":
        return [f"DELETE FROM {staging} a USING {staging} b WHERE a.{k} = b.{k} AND a.ctid > b.ctid"]
    if token in ("oracle", "dm"):
        return [f"DELETE FROM {staging} a WHERE a.ROWID > (SELECT MIN(b.ROWID) FROM {staging} b WHERE b.{k} = a.{k})"]
    if token == "sqlserver":
        return [f"WITH d AS (SELECT ROW_NUMBER() OVER (PARTITION BY {k} ORDER BY (SELECT 0)) AS rn FROM {staging}) "
                f"DELETE FROM d WHERE rn > 1;"]
    return []


def staging_statement(token: str, staging: str, target: str, columns: list[str]) -> str:
    """Create an empty staging table with the target's column types."""
    cols = ", ".join(quote(token, c) for c in columns)
    if token == "sqlserver":
        return f"SELECT {cols} INTO {staging} FROM {target} WHERE 1 = 0"
    return f"CREATE TABLE {staging} AS SELECT {cols} FROM {target} WHERE 1 = 0"


def index_statement(token: str, staging: str, key: str, text_key: bool) -> str | None:
    """Index the staged key, or None where its type allows no index.

    Tables that Spark created hold text as LONGTEXT in MySQL, which needs a prefix length,
    and as NVARCHAR(MAX) in SQL Server, which cannot be indexed.
    """
    if text_key and token == "sqlserver":
        return None
    column = quote(token, key) + ("(64)" if text_key and token == "mysql" else "")
    return f"CREATE INDEX {staging.rsplit('.', 1)[-1]}_K ON {staging} ({column})"


def _index_staging_key(conn, token: str, staging: str, key: str, key_cast: str | None, text_key: bool) -> None:
    """Index the staging table's key, so the counts and the merge look keys up
    instead of scanning.  Skipped where the staged key must be cast to compare
    (Derby stages strings as CLOB, which cannot be indexed)."""
    sql = index_statement(token, staging, key, text_key)
    if key_cast is not None or sql is None:
        return
    stmt = conn.createStatement()
    try:
        stmt.executeUpdate(sql)
    finally:
        stmt.close()


def _scalar(conn, sql: str) -> int:
    stmt = conn.createStatement()
    try:
        rs = stmt.executeQuery(sql)
        rs.next()
        return int(rs.getLong(1))
    finally:
        stmt.close()


def derby_casts(conn, table: str, columns: list[str]) -> dict[str, str]:
    """Staged values of a Derby table as the target's declared types, where these differ or might."""
    return {name: f'CAST(s."{name}" AS {kind})' for name, kind in _column_types(conn, table).items()
            if name in columns and kind not in ("CLOB", "BLOB", "LONG VARCHAR")}


# Columns of staged rows that say which task, and which attempt at it, wrote them.
PART, ATTEMPT = "RB_PART", "RB_ATTEMPT"


def with_attempt(df: DataFrame) -> DataFrame:
    """``df`` with the number of each row's partition and of the task attempt that writes it."""

    def attempt(part: pd.Series) -> pd.Series:
        return pd.Series(TaskContext.get().taskAttemptId(), index=part.index)

    return df.withColumn(PART, F.spark_partition_id()).withColumn(ATTEMPT, F.pandas_udf(attempt, "long")(PART))


def stage_rows(df: DataFrame, options: dict[str, str]) -> None:
    df.write.format("jdbc").options(**options).mode("append").save()


def append_statement(token: str, target: str, staging: str, columns: list[str], casts: dict[str, str]) -> str:
    """Move staged rows to the target, of each partition those of one attempt."""
    part, attempt = quote(token, PART), quote(token, ATTEMPT)
    first = f"SELECT {part} AS p, MIN({attempt}) AS a FROM {staging} GROUP BY {part}"
    return (f"INSERT INTO {target} ({', '.join(quote(token, c) for c in columns)}) "
            f"SELECT {', '.join(casts.get(c, 's.' + quote(token, c)) for c in columns)} FROM {staging} s "
            f"JOIN ({first}) f ON s.{part} = f.p AND s.{attempt} = f.a")


def append_once(spark: SparkSession, df: DataFrame, w: WriterSpec) -> None:
    """Append every row exactly once to an existing table, whatever tasks are lost and run again.

    A task commits its rows by itself, so one that is lost after its commit writes them twice.
    Rows therefore go to a staging table first, marked with their task's attempt.  One statement
    then moves one attempt of every partition to the target: other connections see all rows or
    none.  A task's attempt is whole or absent, as it writes in one transaction.
    """
    token, staging = database_of(w.url), f"{w.db_table}_STG_{uuid.uuid4().hex[:8].upper()}"
    options = write_options(w) | {"dbtable": staging}
    for name in ("truncate", "createTableOptions"):
        options.pop(name, None)
    with connect(spark, w) as conn:
        stmt = conn.createStatement()
        try:
            if token != "derby":
                marks = ", ".join(f"CAST(0 AS DECIMAL(19)) AS {quote(token, c)}" for c in (PART, ATTEMPT))
                columns = ", ".join(quote(token, c) for c in df.columns)
                into = f" INTO {staging}" if token == "sqlserver" else ""
                query = f"SELECT {columns}, {marks}{into} FROM {w.db_table} WHERE 1 = 0"
                stmt.executeUpdate(query if into else f"CREATE TABLE {staging} AS {query}")
            stage_rows(with_attempt(df), options)
            casts = derby_casts(conn, w.db_table, df.columns) if token == "derby" else {}
            conn.setAutoCommit(False)
            try:
                stmt.executeUpdate(append_statement(token, w.db_table, staging, df.columns, casts))
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                conn.setAutoCommit(True)
        finally:
            try:
                stmt.executeUpdate(f"DROP TABLE {staging}")
            except Py4JJavaError as exc:
                if not is_missing_table(token, exc.java_exception.getSQLState(), exc.java_exception.getErrorCode()):
                    raise
            stmt.close()


def staged_upsert(spark: SparkSession, latest: DataFrame, w: WriterSpec, key: str) -> dict[str, int]:
    """Apply ``latest`` (one row per key, target column names) to a JDBC target.

    The staging table is written by Spark's tasks in parallel, then counted and
    merged in one transaction on the driver's connection, and dropped whether or
    not the merge succeeded.  The counts are taken by the database against the
    staging table, so no key column of the target ever travels to Spark.
    Returns ``target_rows_updated`` and ``keys_inserted``.
    """
    token = database_of(w.url)
    staging = f"{w.db_table}_STG_{uuid.uuid4().hex[:8].upper()}"
    stage_opts = write_options(w)
    stage_opts["dbtable"] = staging
    stage_opts.pop("truncate", None)
    stage_opts.pop("createTableOptions", None)
    with connect(spark, w) as conn:
        # The staging name is unique to this run, so whatever exists under it is ours to drop.
        try:
            if token != "derby":
                # Same column types as the target, so no value changes on the way.
                stmt = conn.createStatement()
                stmt.executeUpdate(staging_statement(token, staging, w.db_table, latest.columns))
                stmt.close()
            latest.write.format("jdbc").options(**stage_opts).mode("append").save()
            casts, key_cast = {}, None
            if token == "derby":
                # Spark stages Derby strings as CLOB and may widen small integers; Derby's
                # MERGE mis-assigns values whose type differs from the target column's,
                # so every staged value is cast to the target's declared type.  A string
                # key staged as CLOB is also cast where it is compared.
                for name, kind in _column_types(conn, w.db_table).items():
                    if name in latest.columns and kind not in ("CLOB", "BLOB", "LONG VARCHAR"):
                        casts[name] = f'CAST(s."{name}" AS {kind})'
                        if name == key and kind.startswith(("CHAR", "VARCHAR")):
                            key_cast = casts[name]
            _index_staging_key(conn, token, staging, key, key_cast, latest.schema[key].dataType.typeName() in ("string", "varchar", "char"))
            conn.setAutoCommit(False)
            try:
                cleanup = retry_copy_statements(token, staging, key)
                k = quote(token, key)
                if cleanup and _scalar(conn, f"SELECT COUNT(*) - COUNT(DISTINCT {k}) FROM {staging}") > 0:
                    stmt = conn.createStatement()
                    for sql in cleanup:
                        stmt.executeUpdate(sql)
                    stmt.close()
                updated_sql, inserted_sql = count_statements(token, w.db_table, staging, key, key_cast)
                counts = {"target_rows_updated": _scalar(conn, updated_sql),
                          "keys_inserted": _scalar(conn, inserted_sql)}
                stmt = conn.createStatement()
                for sql in merge_statements(token, w.db_table, staging, key, list(latest.columns), casts, key_cast):
                    stmt.executeUpdate(sql)
                stmt.close()
                conn.commit()
                return counts
            except Exception:
                conn.rollback()
                raise
            finally:
                conn.setAutoCommit(True)
        finally:
            stmt = conn.createStatement()
            try:
                stmt.executeUpdate(f"DROP TABLE {staging}")
            except Exception:
                pass
            stmt.close()
