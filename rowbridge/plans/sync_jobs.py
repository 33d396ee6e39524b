"""Sync jobs over the source tables of a data folder, written to warehouse tables.

Each function builds a job specification (sources as named views, an optional
SQL step, one writer), runs it with ``run_job`` and returns the target read back,
so what is returned is exactly what was committed.  Targets are new warehouse
tables under ``work_dir`` (by default a fresh folder in the shared checkpoint
folder).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowbridge.functions.timeutil import utc_instant, utc_micros
from rowbridge.operators.merge import align_columns
from rowbridge.plans.job import apply_transform, run_job
from rowbridge.session import run_dir
from rowbridge.sinks import read_target, write_table
from rowbridge.sinks.catalog import new_table
from rowbridge.sinks.filetable import FileTable
from rowbridge.sources import read_files, read_in_ranges, read_source, register_sources, stride_points
from rowbridge.sources.database import FILE_KEY_RANGES, rows_of_keys
from rowbridge.sources.tables import load, table_path
from rowbridge.spec import JobSpec, ReaderSpec, TransformSpec, WriterSpec


def parquet_reader(data_dir: str, table: str, name: str | None = None, **kw) -> ReaderSpec:
    return ReaderSpec(path=table_path(data_dir, table), name=name or table, **kw)


def copy_accounts_table(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Copy accounts unchanged into a new target created from the source's schema.

    The job names a second source (branches); with no SQL step only the first
    source is written.
    """
    target = new_table(spark, "accounts_copy", work_dir)
    spec = JobSpec(readers=[parquet_reader(data_dir, "accounts"), parquet_reader(data_dir, "branches")],
                   writer=WriterSpec(**target, save_mode="append"))
    run_job(spark, spec)
    return read_target(spark, spec.writer)


COPY_ACCOUNTS_TABLE_SQL = "SELECT * FROM accounts"


def stamp_last_update(spark: SparkSession, data_dir: str,
                      at: dt.datetime = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The SQL step's result over the mirror with one load timestamp ``LAST_UPDATE`` on every row."""
    frames = register_sources(spark, [parquet_reader(data_dir, "mirror_accounts")])
    transform = TransformSpec(sql="SELECT * FROM mirror_accounts", use_update_col=True, explain=False)
    return apply_transform(spark, frames, transform, F.timestamp_micros(F.lit(utc_micros(at.isoformat()))))


STAMP_LAST_UPDATE_SQL = """
SELECT account_id, account_no, holder_name, balance, status, note,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS LAST_UPDATE FROM mirror_accounts
"""

# Ledger entries with the region of their branch, totalled per region and UTC month.
FEDERATED_REGION_TOTALS_SQL = """
SELECT b.region,
       trunc(date_from_unix_date(CAST(floor(unix_micros(l.posted_at) / 86400000000) AS INT)), 'MM') AS month,
       COUNT(*) AS n_entries,
       CAST(SUM(l.amount) AS DECIMAL(24,2)) AS amount,
       COUNT(DISTINCT l.account_id) AS n_accounts
FROM ledger_entries l LEFT JOIN branches b ON b.branch_id = l.branch_id
GROUP BY 1, 2
"""


def federated_region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger and branches, read as views from two sources, aggregated in one SQL statement."""
    readers = [parquet_reader(data_dir, "ledger_entries"), parquet_reader(data_dir, "branches")]
    frames = register_sources(spark, readers)
    return apply_transform(spark, frames, TransformSpec(sql=FEDERATED_REGION_TOTALS_SQL, explain=False))


FEDERATED_REGION_TOTALS_ORACLE_SQL = """
SELECT b.region, CAST(date_trunc('month', l.posted_at AT TIME ZONE 'UTC') AS DATE) AS month,
       COUNT(*) AS n_entries, CAST(SUM(l.amount) AS DECIMAL(24,2)) AS amount,
       COUNT(DISTINCT l.account_id) AS n_accounts
FROM ledger_entries l LEFT JOIN branches b ON b.branch_id = l.branch_id GROUP BY 1, 2
"""

# Declared schema of change extract files.
CHANGE_EXTRACT_SCHEMA = (
    "change_id bigint, account_id bigint, account_no string, holder_name string, balance decimal(14,2), "
    "status tinyint, changed_at timestamp, batch_no int, source_db string"
)


def load_parquet_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change extract files read with the declared schema, every stored row kept."""
    return read_files(spark, table_path(data_dir, "account_updates"), "parquet", CHANGE_EXTRACT_SCHEMA)


LOAD_PARQUET_EXTRACT_SQL = "SELECT * FROM account_updates"


def scan_partitioned_ledger(spark: SparkSession, data_dir: str, low: int = 500000000000, high: int = 500002000000,
                            ranges: int = 8) -> DataFrame:
    """The ledger read in parallel ranges of ``entry_id``; entries outside the bounds are kept."""
    ledger = read_source(spark, parquet_reader(data_dir, "ledger_entries"))
    return read_in_ranges(ledger, "entry_id", stride_points(low, high, ranges)).select("entry_id", "range_no")


SCAN_PARTITIONED_LEDGER_SQL = """
SELECT entry_id,
       CAST(LEAST(GREATEST(FLOOR((entry_id - 500000000000) / 250000), 0), 7) AS INTEGER) AS range_no
FROM ledger_entries
"""


def scan_custom_schema_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with wider types for two columns; ``legacy_code`` is no column and is ignored."""
    r = parquet_reader(data_dir, "accounts", custom_schema="balance DECIMAL(20,4), branch_id BIGINT, legacy_code STRING")
    return read_source(spark, r).select("account_id", "account_no", "branch_id", "holder_name", "balance", "status", "updated_at")


SCAN_CUSTOM_SCHEMA_ACCOUNTS_SQL = """
SELECT account_id, account_no, CAST(branch_id AS BIGINT) AS branch_id, holder_name,
       CAST(balance AS DECIMAL(20,4)) AS balance, status, updated_at FROM accounts
"""


def scan_wall_clock_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local clock values of accounts, declared without a zone, so that no session setting turns them into instants."""
    schema = "account_id bigint, updated_local timestamp_ntz, updated_at timestamp"
    return read_source(spark, parquet_reader(data_dir, "accounts", schema=schema))


SCAN_WALL_CLOCK_TIMESTAMPS_SQL = "SELECT account_id, updated_local, updated_at FROM accounts"

# Each reversal paired with the entry it reverses; the ledger view is used twice.
REVERSAL_PAIRS_SQL = """
SELECT r.entry_id AS reversal_id, o.entry_id AS original_id, r.account_id, r.amount,
       o.amount AS original_amount,
       (r.amount + o.amount = 0 AND r.account_id = o.account_id) AS nets_to_zero
FROM ledger_entries r JOIN ledger_entries o ON o.entry_id = r.reversal_of
WHERE r.entry_type = 'REVERSAL'
"""


# The ledger columns that the pairs need; no other column is read or cached.
REVERSAL_PAIRS_COLUMNS = "entry_id bigint, account_id bigint, amount decimal(14,2), entry_type string, reversal_of bigint"


def scan_cached_reversal_pairs(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Pair reversals with their originals from one cached read of the ledger.

    The cache is released when the job ends, so the pairs are committed to a
    target first and read back from there.
    """
    target = new_table(spark, "reversal_pairs", work_dir)
    spec = JobSpec(readers=[parquet_reader(data_dir, "ledger_entries", cache=True, schema=REVERSAL_PAIRS_COLUMNS)],
                   transform=TransformSpec(sql=REVERSAL_PAIRS_SQL, explain=False),
                   writer=WriterSpec(**target, save_mode="errorifexists"))
    run_job(spark, spec)
    return read_target(spark, spec.writer)


SCAN_CACHED_REVERSAL_PAIRS_SQL = REVERSAL_PAIRS_SQL


def incremental_load(spark: SparkSession, source: DataFrame, target: FileTable, column: str,
                     start_mark: str, cutoff: str) -> int:
    """Append source rows with ``start < column <= cutoff`` and commit ``cutoff`` as the new mark.

    The mark is stored in the same log entry that publishes the rows, so it
    advances exactly when the load commits; a stopped run leaves both unchanged
    and a rerun resumes from the committed mark.  Returns the new table version.
    """
    entry = target.current(spark)
    mark = entry.get("mark") if entry is not None else None
    low = utc_micros(mark or start_mark)
    high = utc_micros(cutoff)
    if low >= high:
        return -1 if entry is None else entry["version"]
    # Plain comparisons with literals reach the Parquet scan.
    batch = source.where((F.col(column) > utc_instant(mark or start_mark)) & (F.col(column) <= utc_instant(cutoff)))
    if entry is not None:
        batch = align_columns(batch, target.schema(spark), fill_missing=True)
    return target.append(spark, batch, extra={"mark": cutoff}, base=entry)


def latest_cutoff(source: DataFrame, column: str) -> str:
    """A cutoff just after every value of ``column`` in ``source`` (UTC, ISO text)."""
    top = source.agg(F.max(F.unix_micros(column)).alias("m")).first().m
    micros = (top if top is not None else 0) + 1
    stamp = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    return stamp.isoformat()


def incremental_ledger_sync(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            cutoffs: tuple[str | None, ...] = ("2025-10-01T00:00:00+00:00",
                                                               "2026-01-01T00:00:00+00:00", None),
                            start_mark: str = "2025-07-01T00:00:00+00:00") -> DataFrame:
    """Load ledger entries recorded after the committed mark, run by run, and read the copy back.

    A cutoff of None means "now": just after the latest ``recorded_at`` present.
    """
    target = FileTable(f"{work_dir or run_dir(spark, 'incremental')}/ledger_copy")
    source = spark.read.parquet(table_path(data_dir, "ledger_entries"))
    for cutoff in cutoffs:
        cutoff = cutoff or latest_cutoff(source, "recorded_at")
        incremental_load(spark, source, target, "recorded_at", start_mark, cutoff)
    return target.read(spark)


INCREMENTAL_LEDGER_SYNC_SQL = "SELECT * FROM ledger_entries WHERE recorded_at > TIMESTAMPTZ '2025-07-01 00:00:00+00'"


def backfill_ledger_of_new_accounts(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load the ledger history of accounts that the mirror lacks into the warehouse's ledger."""
    known = load(spark, data_dir, "mirror_accounts").select("account_id")
    new = load(spark, data_dir, "account_updates").where("account_id is not null").select("account_id").distinct().join(known, "account_id", "left_anti")
    ledger = read_source(spark, parquet_reader(data_dir, "ledger_entries"))
    w = WriterSpec(**new_table(spark, "warehouse_ledger", work_dir), save_mode="append")
    write_table(spark, rows_of_keys(ledger, new, "account_id", FILE_KEY_RANGES), w)
    return read_target(spark, w)


BACKFILL_LEDGER_OF_NEW_ACCOUNTS_SQL = """
SELECT * FROM ledger_entries WHERE account_id IN (SELECT account_id FROM account_updates) AND account_id NOT IN (SELECT account_id FROM mirror_accounts)
"""
