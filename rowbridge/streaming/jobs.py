"""Streaming jobs over a data folder's ledger and change extract files.

Each job runs until every file present has been processed (an ``availableNow``
trigger), then returns its output table read back.  Run again with the same
work folder, a job resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowbridge.session import run_dir
from rowbridge.streaming import archive_stream, dedupe_stream, hourly_branch_totals, table_stream
from rowbridge.sinks.filetable import FileTable


def stream_ledger_archive(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Append the ledger, read as a stream, to an archive exactly once per entry."""
    work = work_dir or run_dir(spark, "ledger-archive")
    archive = FileTable(f"{work}/archive")
    archive_stream(table_stream(spark, data_dir, "ledger_entries"), archive, f"{work}/_checkpoint", name="ledger")
    return archive.read(spark)


def stream_feed_dedupe(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The change extract, read as a stream, with redelivered change_ids passed on once."""
    work = work_dir or run_dir(spark, "feed-dedupe")
    out = FileTable(f"{work}/changes")
    dedupe_stream(table_stream(spark, data_dir, "account_updates"), "change_id", out, f"{work}/_checkpoint",
                  name="feed")
    return out.read(spark)


def stream_hourly_branch_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                lateness: str = "2 hours") -> DataFrame:
    """Hourly ledger totals per branch from the ledger read as a stream, late entries dropped."""
    work = work_dir or run_dir(spark, "hourly-totals")
    out = f"{work}/hourly"
    hourly_branch_totals(table_stream(spark, data_dir, "ledger_entries"), out, f"{work}/_checkpoint",
                         lateness=lateness)
    return spark.read.parquet(out)


STREAM_LEDGER_ARCHIVE_SQL = "SELECT * FROM ledger_entries"

STREAM_FEED_DEDUPE_SQL = "SELECT DISTINCT * FROM account_updates"
