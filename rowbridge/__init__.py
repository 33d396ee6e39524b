"""rowbridge: move and reshape tables between databases and warehouse storage on Spark.

A job names one or more sources, an optional Spark SQL step across them, and one
target loaded by append, overwrite, truncate-and-reload, fail-if-present,
skip-if-present or a distributed upsert by key.  Every step is also a plain
DataFrame function; planning and execution are left to Spark.
"""

from rowbridge.plans.job import apply_transform, run_job, run_job_document, stamp_last_update
from rowbridge.sinks import WriteResult, read_target, write_table
from rowbridge.sources import read_source, register_sources
from rowbridge.spec import JobSpec, ReaderSpec, SpecError, TransformSpec, WriterSpec, validate_document

__all__ = [
    "JobSpec", "ReaderSpec", "SpecError", "TransformSpec", "WriteResult", "WriterSpec",
    "apply_transform", "read_source", "read_target", "register_sources", "run_job",
    "run_job_document", "stamp_last_update", "validate_document", "write_table",
]
