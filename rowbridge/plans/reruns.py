"""Compare what logged runs moved with what a rerun of each job's current document would move."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowbridge.functions.text import status_name
from rowbridge.plans.job import apply_transform
from rowbridge.sources import register_sources
from rowbridge.sources.tables import load
from rowbridge.spec import JobSpec


def rerun_counts(spark: SparkSession, text: str, copies: Mapping[str, DataFrame] | None = None) -> tuple[int, int]:
    """Rows that a document's readers return, and rows it would hand to its target; nothing is written.

    With ``copies`` of the source tables, by name, the readers use these instead of their databases.
    """
    spec = JobSpec.from_json(text)
    frames = register_sources(spark, spec.readers, copies=copies)
    try:
        return sum(df.count() for df in frames), apply_transform(spark, frames, spec.transform).count()
    finally:
        for reader, df in zip(spec.readers, frames):
            if reader.cache:
                df.unpersist()


def run_reconciliation(spark: SparkSession, specs: DataFrame, runs: DataFrame,
                       copies: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Per job: the counts of a rerun, how many successful runs logged the same, and the last one's.

    ``specs`` holds one document a job, few enough to be submitted one by one from here, as
    a scheduler would; ``runs`` may be a log of any length.
    """
    counts = [(s.job_id, s.spec_id, *rerun_counts(spark, s.spec_json, copies)) for s in specs.toLocalIterator()]
    reruns = spark.createDataFrame(counts, "job_id string, spec_id bigint, rerun_read bigint, rerun_written bigint")
    done = runs.where(status_name(F.col("status")) == "SUCCESS").join(reruns, on="job_id")
    equal = (F.col("rows_read") == F.col("rerun_read")) & (F.col("rows_written") == F.col("rerun_written"))
    logged = done.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if(equal).alias("n_equal"),
        F.max(F.struct("started_at", "run_id", "rows_read", "rows_written")).alias("last"))
    none = F.lit(0).cast("long")
    return reruns.join(logged, on="job_id", how="left").select(
        "job_id", "spec_id", "rerun_read", "rerun_written", F.coalesce("n_runs", none).alias("n_runs"),
        F.coalesce("n_equal", none).alias("n_equal"), F.col("last.rows_read").alias("last_read"),
        F.col("last.rows_written").alias("last_written"))


def spec_job_run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged runs of each job against a rerun of its current document over the folder's tables."""
    newest = F.max_by(F.struct("spec_id", "spec_json"), F.struct("version", "spec_id")).alias("s")
    specs = load(spark, data_dir, "live_specs").groupBy("job_id").agg(newest).select("job_id", "s.*")
    copies = {name: load(spark, data_dir, name) for name in ("accounts", "branches", "ledger_entries")}
    return run_reconciliation(spark, specs, load(spark, data_dir, "live_runs"), copies)
