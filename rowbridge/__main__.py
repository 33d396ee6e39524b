"""Command line: run one job document with Spark.

    spark-submit --py-files rowbridge.zip -m rowbridge JOB_ID JOB_FILE
    python -m rowbridge JOB_ID JOB_FILE [--run-log TABLE_PATH]

``JOB_FILE`` may be any path Spark can read (local, HDFS, object storage).  The
document is validated before Spark reads any data; every problem is printed
together.  The run's report is printed as one JSON line without passwords, and
the exit status is non-zero when the document is invalid or the job fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from rowbridge.plans.job import run_job
from rowbridge.plans.runlog import record_run
from rowbridge.spec import JobSpec, SpecError


def read_document(spark: SparkSession, path: str) -> str:
    """The whole text of the job file, read through Spark's file systems."""
    rows = spark.sparkContext.wholeTextFiles(path, 1).collect()
    if not rows:
        raise FileNotFoundError(path)
    return rows[0][1]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rowbridge", description="Run one job document.")
    parser.add_argument("job_id", help="identifier recorded with the run")
    parser.add_argument("job_file", help="path of the JSON job document")
    parser.add_argument("--run-log", help="warehouse table to append this run to")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"rowbridge-{args.job_id}").getOrCreate()
    try:
        spec = JobSpec.from_json(read_document(spark, args.job_file))
    except SpecError as exc:
        print(json.dumps({"job_id": args.job_id, "succeeded": False, "problems": exc.problems}))
        return 2
    spec.job_id = args.job_id
    started = dt.datetime.now(dt.timezone.utc)
    try:
        result = run_job(spark, spec)
    except Exception as exc:
        report = getattr(exc, "write_result", None)
        if args.run_log:
            record_run(spark, args.run_log, job_id=args.job_id, result=report, started_at=started,
                       ended_at=dt.datetime.now(dt.timezone.utc), error=f"{type(exc).__name__}: {exc}")
        row = report.as_row() if report is not None else {"succeeded": False, "error": type(exc).__name__}
        print(json.dumps({"job_id": args.job_id, **row}, default=str))
        return 1
    if args.run_log:
        record_run(spark, args.run_log, job_id=args.job_id, result=result, started_at=started,
                   ended_at=dt.datetime.now(dt.timezone.utc))
    print(json.dumps({"job_id": args.job_id, **result.as_row()}, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
