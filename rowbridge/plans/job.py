"""Run a job: sources -> named views -> optional SQL step -> one target.

``run_job(spark, spec)`` is the whole job as one Spark application step:

1. the spec is validated (every problem reported together) before any source is read;
2. every reader is bound lazily under its view name;
3. the SQL step, if any, is evaluated by Spark over those views (its plans are
   printed when ``explain`` is on), and ``LAST_UPDATE`` is stamped when asked;
4. without an SQL step the first source is written unchanged;
5. the writer loads the result in its save mode and reports counts;
6. cached sources are released, whether the job succeeded or not.

The result is a ``WriteResult``; a failed job raises after recording its counts.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowbridge.sinks import WriteResult, write_table
from rowbridge.sources import register_sources
from rowbridge.spec import JobSpec, TransformSpec

LAST_UPDATE = "LAST_UPDATE"


def stamp_last_update(df: DataFrame, at: dt.datetime | Column | None = None) -> DataFrame:
    """Add ``LAST_UPDATE`` (one timestamp for all rows), replacing any column of that name.

    Names compare without regard to case, so an existing ``last_update`` is replaced
    rather than duplicated.  ``at`` fixes the value; by default it is the query's
    current timestamp, which Spark evaluates once per query.
    """
    value = F.current_timestamp() if at is None else (at if isinstance(at, Column) else F.lit(at))
    keep = [c for c in df.columns if c.lower() != LAST_UPDATE.lower()]
    return df.select(*keep, value.cast("timestamp").alias(LAST_UPDATE))


def apply_transform(spark: SparkSession, frames: list[DataFrame], transform: TransformSpec | None,
                    at: dt.datetime | Column | None = None) -> DataFrame:
    """The job's result: the SQL step over the registered views, or the first source."""
    if transform is None:
        return frames[0]
    df = spark.sql(transform.sql)
    if transform.use_update_col:
        df = stamp_last_update(df, at)
    if transform.explain:
        df.explain(True)
    return df


def _same_table(spec: JobSpec) -> bool:
    w = spec.writer
    for r in spec.readers:
        if w.path and r.path and r.path.rstrip("/") == w.path.rstrip("/"):
            return True
        if w.url and r.url == w.url and r.db_table and w.db_table and r.db_table.upper() == w.db_table.upper():
            return True
        if w.db_table and r.query and re.search(rf"(?<![\w.]){re.escape(w.db_table)}(?![\w])", r.query, re.I):
            return True
    return False


def run_job(spark: SparkSession, spec: JobSpec, *, at: dt.datetime | Column | None = None,
            stamp_column: str | None = None, extra_commit: dict | None = None) -> WriteResult:
    """Run a validated job from its sources to its target and return what it wrote.

    ``at`` fixes the load timestamp (``LAST_UPDATE`` and ``stamp_column``) for
    repeatable runs.  ``stamp_column`` names a target column set on every row an
    upsert touches.
    """
    spec.validate()
    frames = register_sources(spark, spec.readers)
    try:
        result_df = apply_transform(spark, frames, spec.transform, at)
        stamp = None
        if stamp_column is not None:
            stamp = F.current_timestamp() if at is None else (at if isinstance(at, Column) else F.lit(at))
            stamp = stamp.cast("timestamp")
        return write_table(spark, result_df, spec.writer, stamp=stamp, stamp_column=stamp_column,
                           materialize_input=_same_table(spec), extra_commit=extra_commit)
    finally:
        for r, df in zip(spec.readers, frames):
            if r.cache:
                df.unpersist()


def run_job_document(spark: SparkSession, text: str, job_id: str | None = None, **kwargs) -> WriteResult:
    """Parse, validate and run one JSON job document as submitted with ``job_id``."""
    spec = JobSpec.from_json(text)
    if job_id is not None:
        spec.job_id = job_id
    return run_job(spark, spec, **kwargs)
