"""Job specification: readers, an optional SQL step and one writer.

A job document is JSON with three blocks::

    {"readJdbcConfigs": [...], "dataEtlConfig": {...}, "writeJdbcConfig": {...}}

Readers and the writer name a JDBC database by ``url`` and a table by ``dbTable``
(readers may give a ``query`` instead).  Two additions let a job run against file
storage as well: a reader or writer may give ``path`` (and ``format``, default
Parquet) instead of a JDBC URL, and a reader may declare a ``schema`` in DDL form.
The writer may give ``orderBy`` to define which input row is "last" for an upsert.

Documents are accepted as submitted: numbers may be strings, a blank ``query``
counts as unset, and mode names ignore case.  ``validate_document`` reports all
problems of a document together, in a fixed order, before any data is read.
Passwords never appear in ``repr`` or error messages.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Any

# Databases a job may read from or write to, by the token after "jdbc:" in the URL,
# with the JDBC driver class used when the document names none.
SUPPORTED_DATABASES = {
    "mysql": "com.mysql.cj.jdbc.Driver",
    "oracle": "oracle.jdbc.OracleDriver",
    "dm": "dm.jdbc.driver.DmDriver",
    "postgresql": "org.postgresql.Driver",
    "sqlserver": "com.microsoft.sqlserver.jdbc.SQLServerDriver",
}
# Embedded database bundled with Spark; accepted for local runs and tests.
EMBEDDED_DATABASES = {"derby": "org.apache.derby.jdbc.EmbeddedDriver"}

# Spark's connection providers for a login by keytab; other databases use the one a job names.
KERBEROS_PROVIDERS = {"oracle": "oracle", "postgresql": "postgres"}

SAVE_MODES = ("append", "overwrite", "errorifexists", "ignore", "update")

# Default read fetch size and write batch size, in rows.
DEFAULT_FETCH_SIZE = 1000
DEFAULT_BATCH_SIZE = 1000
DEFAULT_ISOLATION_LEVEL = "READ_UNCOMMITTED"


class SpecError(ValueError):
    """A job document that cannot run; ``problems`` lists every reason."""

    def __init__(self, problems: list[str]):
        self.problems = list(problems)
        super().__init__("invalid job specification: " + "; ".join(self.problems))


def is_blank(value: Any) -> bool:
    """Missing, null, or text of only white space."""
    return value is None or (isinstance(value, str) and value.strip() == "")


def _text(value: Any) -> str | None:
    if is_blank(value):
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value).strip() if isinstance(value, str) else str(value)


def _int(value: Any, default: int | None = None) -> int | None:
    text = _text(value)
    return default if text is None else int(float(text))


def _bool(value: Any, default: bool = False) -> bool:
    text = _text(value)
    return default if text is None else text.lower() in ("true", "1", "yes")


def database_kind(url: str | None) -> str | None:
    """The lower-cased token between ``jdbc:`` and the next ``:``, or None."""
    if url is None or not url.startswith("jdbc:"):
        return None
    rest = url[len("jdbc:"):]
    if ":" not in rest:
        return None
    return rest.split(":", 1)[0].lower()


def supported_database(url: str | None, allow_embedded: bool = False) -> str | None:
    """The database token when ``url`` starts with ``jdbc:<token>:`` for a known token."""
    if url is None:
        return None
    known = dict(SUPPORTED_DATABASES)
    if allow_embedded:
        known.update(EMBEDDED_DATABASES)
    for token in known:
        if url.startswith(f"jdbc:{token}:"):
            return token
    return None


@dataclass
class ReaderSpec:
    url: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    db_table: str | None = None
    query: str | None = None
    name: str | None = None
    driver: str | None = None
    prepare_query: str | None = None
    num_partitions: int | None = None
    query_timeout: int = 0
    partition_column: str | None = None
    lower_bound: str | None = None
    upper_bound: str | None = None
    fetch_size: int = DEFAULT_FETCH_SIZE
    session_init_statement: str | None = None
    custom_schema: str | None = None
    push_down_predicate: bool = True
    push_down_aggregate: bool = True
    push_down_limit: bool = True
    push_down_offset: bool = True
    push_down_table_sample: bool = True
    prefer_timestamp_ntz: bool = False
    cache: bool = False
    keytab: str | None = None
    principal: str | None = None
    refresh_krb5_config: bool = False
    connection_provider: str | None = None
    path: str | None = None
    format: str = "parquet"
    schema: str | None = None
    # Ascending values of ``partitionColumn`` at which to split a parallel read,
    # for example estimated quantiles; ranges then hold similar row counts.
    split_points: list[str] = field(default_factory=list)

    @classmethod
    def from_dict(cls, d: dict) -> "ReaderSpec":
        return cls(
            url=_text(d.get("url")),
            user=_text(d.get("user")),
            password=_text(d.get("password")),
            db_table=_text(d.get("dbTable")),
            query=_text(d.get("query")),
            name=_text(d.get("name")),
            driver=_text(d.get("driver")),
            prepare_query=_text(d.get("prepareQuery")),
            num_partitions=_int(d.get("numPartitions")),
            query_timeout=_int(d.get("queryTimeout"), 0),
            partition_column=_text(d.get("partitionColumn")),
            lower_bound=_text(d.get("lowerBound")),
            upper_bound=_text(d.get("upperBound")),
            fetch_size=_int(d.get("fetchSize"), DEFAULT_FETCH_SIZE),
            session_init_statement=_text(d.get("sessionInitStatement")),
            custom_schema=_text(d.get("customSchema")),
            push_down_predicate=_bool(d.get("pushDownPredicate"), True),
            push_down_aggregate=_bool(d.get("pushDownAggregate"), True),
            push_down_limit=_bool(d.get("pushDownLimit"), True),
            push_down_offset=_bool(d.get("pushDownOffset"), True),
            push_down_table_sample=_bool(d.get("pushDownTableSample"), True),
            prefer_timestamp_ntz=_bool(d.get("preferTimestampNTZ"), False),
            cache=_bool(d.get("cache"), False),
            keytab=_text(d.get("keytab")),
            principal=_text(d.get("principal")),
            refresh_krb5_config=_bool(d.get("refreshKrb5Config"), False),
            connection_provider=_text(d.get("connectionProvider")),
            path=_text(d.get("path")),
            format=_text(d.get("format")) or "parquet",
            schema=_text(d.get("schema")),
            split_points=[str(p) for p in (d.get("splitPoints") or [])],
        )


@dataclass
class TransformSpec:
    sql: str | None = None
    use_update_col: bool = False
    explain: bool = True

    @classmethod
    def from_dict(cls, d: dict) -> "TransformSpec":
        return cls(
            sql=_text(d.get("sql")),
            use_update_col=_bool(d.get("useUpdateCol"), False),
            explain=_bool(d.get("explain"), True),
        )


@dataclass
class WriterSpec:
    url: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    db_table: str | None = None
    driver: str | None = None
    save_mode: str = "append"
    update_unique_key: str | None = None
    order_by: list[str] = field(default_factory=list)
    batch_size: int = DEFAULT_BATCH_SIZE
    isolation_level: str = DEFAULT_ISOLATION_LEVEL
    num_partitions: int | None = None
    query_timeout: int = 0
    truncate: bool = False
    cascade_truncate: bool = False
    create_table_options: str | None = None
    create_table_column_types: str | None = None
    keytab: str | None = None
    principal: str | None = None
    refresh_krb5_config: bool = False
    connection_provider: str | None = None
    path: str | None = None
    format: str = "parquet"
    # Whether the target database stores array columns (PostgreSQL does).
    arrays_supported: bool | None = None
    # How the target database compares text keys, as a Spark collation: UTF8_LCASE ignores
    # case.  A table of the session's catalog declares it itself.
    key_collation: str | None = None
    # Appends to a database go through a staging table, so that a task that is run again after
    # its commit leaves no copies.
    exactly_once: bool = False

    @classmethod
    def from_dict(cls, d: dict) -> "WriterSpec":
        order = d.get("orderBy")
        if isinstance(order, str):
            order = [c.strip() for c in order.split(",") if c.strip()]
        mode = _text(d.get("saveMode"))
        return cls(
            url=_text(d.get("url")),
            user=_text(d.get("user")),
            password=_text(d.get("password")),
            db_table=_text(d.get("dbTable")),
            driver=_text(d.get("driver")),
            save_mode=(mode or "append").lower(),
            update_unique_key=_text(d.get("updateUniqueKey")),
            order_by=list(order or []),
            batch_size=_int(d.get("batchSize"), DEFAULT_BATCH_SIZE),
            isolation_level=(_text(d.get("isolationLevel")) or DEFAULT_ISOLATION_LEVEL).upper(),
            num_partitions=_int(d.get("numPartitions")),
            query_timeout=_int(d.get("queryTimeout"), 0),
            truncate=_bool(d.get("truncate"), False),
            cascade_truncate=_bool(d.get("cascadeTruncate"), False),
            create_table_options=_text(d.get("createTableOptions")),
            create_table_column_types=_text(d.get("createTableColumnTypes")),
            keytab=_text(d.get("keytab")),
            principal=_text(d.get("principal")),
            refresh_krb5_config=_bool(d.get("refreshKrb5Config"), False),
            connection_provider=_text(d.get("connectionProvider")),
            path=_text(d.get("path")),
            format=_text(d.get("format")) or "parquet",
            arrays_supported=None if d.get("arraysSupported") is None else _bool(d.get("arraysSupported")),
            key_collation=_text(d.get("keyCollation")),
            exactly_once=_bool(d.get("exactlyOnce"), False),
        )


def _document(obj, names: dict[str, str]) -> dict:
    out = {}
    for attr, key in names.items():
        value = getattr(obj, attr)
        if value is not None and value != []:
            out[key] = value
    return out


_READER_KEYS = {"url": "url", "user": "user", "password": "password", "db_table": "dbTable", "query": "query",
                "name": "name", "partition_column": "partitionColumn", "lower_bound": "lowerBound",
                "upper_bound": "upperBound", "num_partitions": "numPartitions", "split_points": "splitPoints",
                "keytab": "keytab", "principal": "principal", "path": "path"}
_WRITER_KEYS = {"url": "url", "user": "user", "password": "password", "db_table": "dbTable",
                "save_mode": "saveMode", "update_unique_key": "updateUniqueKey", "keytab": "keytab",
                "principal": "principal", "path": "path"}


@dataclass
class JobSpec:
    readers: list[ReaderSpec]
    writer: WriterSpec
    transform: TransformSpec | None = None
    job_id: str | None = None
    job_type: str | None = None

    @classmethod
    def from_dict(cls, doc: dict, *, allow_embedded: bool = True) -> "JobSpec":
        """Validate a parsed document and build the spec; raises ``SpecError``."""
        problems = run_problems(doc, allow_embedded=allow_embedded)
        if problems:
            raise SpecError(problems)
        etl = doc.get("dataEtlConfig")
        return cls(
            readers=[ReaderSpec.from_dict(r) for r in doc["readJdbcConfigs"]],
            writer=WriterSpec.from_dict(doc["writeJdbcConfig"]),
            transform=TransformSpec.from_dict(etl) if isinstance(etl, dict) else None,
            job_id=_text(doc.get("jobId")),
            job_type=_text(doc.get("jobType")),
        )

    def to_document(self) -> dict:
        """The fields the validation rules look at, in document form."""
        doc = {"readJdbcConfigs": [_document(r, _READER_KEYS) for r in self.readers],
               "writeJdbcConfig": _document(self.writer, _WRITER_KEYS)}
        if self.transform is not None:
            doc["dataEtlConfig"] = {"sql": self.transform.sql}
        return doc

    def validate(self, *, allow_embedded: bool = True) -> None:
        """Apply the document rules to a spec built in code; raises ``SpecError``."""
        problems = run_problems(self.to_document(), allow_embedded=allow_embedded)
        if problems:
            raise SpecError(problems)

    @classmethod
    def from_json(cls, text: str, *, allow_embedded: bool = True) -> "JobSpec":
        try:
            doc = json.loads(text) if text is not None else None
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            raise SpecError(["unparseable"])
        return cls.from_dict(doc, allow_embedded=allow_embedded)


def _kerberos(block: dict) -> bool:
    return not is_blank(block.get("keytab")) and not is_blank(block.get("principal"))


def _connection_problems(block: dict, prefix: str, allow_embedded: bool, databases_only: bool) -> list[str]:
    problems = []
    if not databases_only and not is_blank(block.get("path")):
        return problems
    keytab = not databases_only and _kerberos(block)
    url = block.get("url")
    if is_blank(url):
        problems.append(f"{prefix}.url_empty")
    elif supported_database(url if isinstance(url, str) else str(url), allow_embedded) is None:
        problems.append(f"{prefix}.database_not_supported")
    if is_blank(block.get("user")) and not keytab:
        problems.append(f"{prefix}.user_empty")
    if is_blank(block.get("password")) and not keytab:
        problems.append(f"{prefix}.password_empty")
    return problems


def run_problems(doc: Any, *, allow_embedded: bool = False) -> list[str]:
    """Everything that keeps a document from running: its problems, and partitioned
    database reads without a partition count."""
    problems = validate_document(doc, allow_embedded=allow_embedded)
    for i, r in enumerate(doc.get("readJdbcConfigs") or [] if isinstance(doc, dict) else []):
        if (isinstance(r, dict) and is_blank(r.get("path")) and not is_blank(r.get("partitionColumn"))
                and not r.get("splitPoints") and not _int(r.get("numPartitions"), 0)):
            problems.append(f"reader[{i}].partitions_empty")
    return problems


def validate_document(doc: Any, *, allow_embedded: bool = False, databases_only: bool = False) -> list[str]:
    """Every problem of a parsed job document, in a fixed order; empty when valid.

    A block with ``path`` reads or writes files and needs no connection fields.
    A partitioned reader needs both bounds unless it lists ``splitPoints``.
    A user and password may be omitted when both ``keytab`` and ``principal`` are set.
    ``databases_only`` grants none of these exceptions: every block must name a
    database, a user, a password and a table, and a partitioned reader its bounds.
    """
    if not isinstance(doc, dict):
        return ["unparseable"]
    problems: list[str] = []
    readers = doc.get("readJdbcConfigs")
    if not isinstance(readers, list) or not readers:
        problems.append("readers_empty")
        readers = []
    for i, reader in enumerate(readers):
        prefix = f"reader[{i}]"
        if not isinstance(reader, dict):
            reader = {}
        problems += _connection_problems(reader, prefix, allow_embedded, databases_only)
        if is_blank(reader.get("dbTable")) and is_blank(reader.get("query")) and (
                databases_only or is_blank(reader.get("path"))):
            problems.append(f"{prefix}.table_and_query_empty")
        if not is_blank(reader.get("partitionColumn")) and (databases_only or not reader.get("splitPoints")) and (
            is_blank(reader.get("lowerBound")) or is_blank(reader.get("upperBound"))
        ):
            problems.append(f"{prefix}.bounds_empty")
    etl = doc.get("dataEtlConfig")
    if isinstance(etl, dict) and is_blank(etl.get("sql")):
        problems.append("sql_empty")
    writer = doc.get("writeJdbcConfig")
    if not isinstance(writer, dict):
        problems.append("writer_missing")
        return problems
    problems += _connection_problems(writer, "writer", allow_embedded, databases_only)
    if is_blank(writer.get("dbTable")) and (databases_only or is_blank(writer.get("path"))):
        problems.append("writer.table_empty")
    mode = writer.get("saveMode")
    mode = "append" if is_blank(mode) else str(mode).strip().lower()
    if mode not in SAVE_MODES:
        problems.append("writer.mode_not_supported")
    if mode == "update" and is_blank(writer.get("updateUniqueKey")):
        problems.append("writer.key_empty")
    return problems
