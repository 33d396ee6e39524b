"""A run log of jobs: one row per run, written whether the run succeeded or failed.

The log has the columns the run-log reports read (``job_run_summary``,
``failed_jobs_to_restart``, ``run_duration_outliers``, ``partial_write_runs``),
so a team can point them at the log this library keeps.  Each row is appended
as its own commit of a warehouse table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

from rowbridge.sinks import WriteResult
from rowbridge.sinks.filetable import FileTable

RUN_LOG_SCHEMA = (
    "run_id bigint, spec_id bigint, job_id string, attempt int, started_at timestamp, ended_at timestamp, "
    "status string, rows_read bigint, rows_written bigint, exit_code int, message string"
)


def new_run_id() -> int:
    """A run id that increases with start time (microseconds) and is unique per process."""
    now = dt.datetime.now(dt.timezone.utc)
    micros = int(now.timestamp() * 1_000_000)
    return micros * 1000 + uuid.uuid4().int % 1000


def record_run(spark: SparkSession, log_path: str, *, job_id: str, result: WriteResult | None,
               started_at: dt.datetime, ended_at: dt.datetime, spec_id: int | None = None, attempt: int = 1,
               run_id: int | None = None, error: str | None = None) -> int:
    """Append one run to the log at ``log_path``; returns its run id."""
    succeeded = result is not None and result.succeeded and error is None
    message = None if succeeded else (error or (result.error if result is not None else None))
    row = (run_id or new_run_id(), spec_id, job_id, attempt, started_at, ended_at,
           "SUCCESS" if succeeded else "FAILED",
           None if result is None else result.rows_in,
           None if result is None else result.rows_written,
           0 if succeeded else 1, message)
    FileTable(log_path).append(spark, spark.createDataFrame([row], RUN_LOG_SCHEMA), operation="run")
    return row[0]
