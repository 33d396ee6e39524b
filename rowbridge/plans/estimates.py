"""Cheap estimates used to plan loads: distinct keys, split points, hot keys, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowbridge.operators.sketches import QUANTILE_ACCURACY, distinct_estimate, heavy_hitters
from rowbridge.sources.tables import load

SPLIT_QUANTILES = [i / 8 for i in range(1, 8)]


def approx_distinct_accounts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extraction batch: exact row count and an estimate of distinct non-null accounts."""
    changes = load(spark, data_dir, "account_updates")
    return changes.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_rows"),
        distinct_estimate("account_id").alias("approx_accounts"),
    )


def approx_entry_id_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven eighth-quantiles of entry_id, with exact min and max, for balanced range reads."""
    ledger = load(spark, data_dir, "ledger_entries")
    row = ledger.agg(
        F.percentile_approx("entry_id", SPLIT_QUANTILES, QUANTILE_ACCURACY).alias("points"),
        F.min("entry_id").alias("min_id"), F.max("entry_id").alias("max_id"))
    qs = F.array(*[F.lit(q) for q in SPLIT_QUANTILES])
    return row.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("points").alias("split_point"))).alias("z"),
                      "min_id", "max_id").select(
        F.col("z.q").cast("double").alias("q"), F.col("z.split_point").cast("long").alias("split_point"),
        "min_id", "max_id")


def hot_key_detection(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of the ledger's rows."""
    ledger = load(spark, data_dir, "ledger_entries").select("account_id")
    return heavy_hitters(ledger, "account_id", min_share)


HOT_KEY_DETECTION_SQL = """
SELECT account_id, COUNT(*) AS est_rows, COUNT(*) / (SELECT COUNT(*) FROM ledger_entries) AS share
FROM ledger_entries GROUP BY account_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM ledger_entries)
"""


def approx_amount_quantiles_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch (NULL included): exact entry count, approximate median and 99th percentile amount."""
    ledger = load(spark, data_dir, "ledger_entries")
    return ledger.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.percentile_approx("amount", [0.5, 0.99], QUANTILE_ACCURACY).alias("p"),
    ).select("branch_id", "n_entries", F.col("p")[0].cast("decimal(14,2)").alias("p50"),
             F.col("p")[1].cast("decimal(14,2)").alias("p99"))
