"""Reports over the scheduler's run log of sync jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowbridge.functions.text import status_name
from rowbridge.functions.timeutil import seconds_between
from rowbridge.operators.sketches import exact_median
from rowbridge.sources.tables import load


def job_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: runs, successes, the latest run's status and the mean duration of ended runs."""
    runs = load(spark, data_dir, "job_runs")
    status = status_name(F.col("status"))
    duration = F.when(F.col("ended_at").isNotNull(), seconds_between(F.col("started_at"), F.col("ended_at")))
    return runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum((status == "SUCCESS").cast("long")).alias("n_success"),
        F.max(F.struct("started_at", "run_id", status.alias("s"))).getField("s").alias("last_status"),
        F.avg(duration).alias("mean_duration_s"),
    )


JOB_RUN_SUMMARY_SQL = """
SELECT job_id, COUNT(*) AS n_runs,
       SUM(CASE WHEN UPPER(TRIM(status, E' \\t\\n\\r\\f\\v')) = 'SUCCESS' THEN 1 ELSE 0 END) AS n_success,
       UPPER(TRIM(arg_max(status, (started_at, run_id)), E' \\t\\n\\r\\f\\v')) AS last_status,
       AVG((epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0) AS mean_duration_s
FROM job_runs GROUP BY job_id
"""


def failed_jobs_to_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs whose latest run (greatest start, then run id) failed or was killed."""
    runs = load(spark, data_dir, "job_runs")
    latest = runs.groupBy("job_id").agg(
        F.max(F.struct("started_at", "run_id", "spec_id", "attempt", "status")).alias("r"))
    return (latest.where(status_name(F.col("r.status")).isin("FAILED", "KILLED"))
            .select("job_id", F.col("r.run_id").alias("run_id"), F.col("r.spec_id").alias("spec_id"),
                    F.col("r.attempt").alias("attempt"), F.col("r.started_at").alias("started_at")))


FAILED_JOBS_TO_RESTART_SQL = """
SELECT job_id, run_id, spec_id, attempt, started_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY started_at DESC, run_id DESC) AS rn FROM job_runs)
WHERE rn = 1 AND UPPER(TRIM(status, E' \\t\\n\\r\\f\\v')) IN ('FAILED', 'KILLED')
"""


def run_duration_outliers(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """Ended runs that took more than ``factor`` times their job's median duration."""
    runs = load(spark, data_dir, "job_runs").where(F.col("ended_at").isNotNull()).select(
        "run_id", "job_id", seconds_between(F.col("started_at"), F.col("ended_at")).alias("duration_s"))
    medians = exact_median(runs, ["job_id"], "duration_s", "job_median_s")
    return (runs.join(medians, on="job_id")
            .where(F.col("duration_s") > F.lit(factor) * F.col("job_median_s"))
            .select("run_id", "job_id", "duration_s", "job_median_s"))


RUN_DURATION_OUTLIERS_SQL = """
WITH r AS (SELECT run_id, job_id, (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS duration_s
           FROM job_runs WHERE ended_at IS NOT NULL),
m AS (SELECT job_id, MEDIAN(duration_s) AS job_median_s FROM r GROUP BY job_id)
SELECT r.run_id, r.job_id, r.duration_s, m.job_median_s FROM r JOIN m USING (job_id)
WHERE r.duration_s > 3 * m.job_median_s
"""
