"""Monthly ledger tables: closing totals per account, and published totals revised by late entries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowbridge.functions.timeutil import utc_instant, utc_micros, utc_month
from rowbridge.sinks.catalog import create, new_table, replace_rows
from rowbridge.sources.tables import load
from rowbridge.spec import WriterSpec

TOTAL = "decimal(24,2)"


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's closing total for each UTC month since its first entry, quiet months included.

    Entries are reduced to one row per account and month before anything is ordered, so an
    account's window holds as many rows as it has active months.
    """
    ledger = load(spark, data_dir, "ledger_entries").select("account_id", utc_month(F.col("posted_at")).alias("month"), "amount")
    last = ledger.agg(F.max("month")).first()[0]
    months = ledger.groupBy("account_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    by_month = Window.partitionBy("account_id").orderBy("month")
    upto = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last).cast("date"))
    spans = months.select("account_id", "month", "n", F.sum("s").over(upto).cast(TOTAL).alias("closing_total"),
                          until.alias("until"))
    filled = spans.withColumn("m", F.explode(F.expr("sequence(month, until, interval 1 month)")))
    return filled.select("account_id", F.last_day("m").alias("month_end"),
                         F.when(F.col("m") == F.col("month"), F.col("n")).otherwise(F.lit(0)).alias("n_entries"),
                         "closing_total")


MONTH_END_BALANCES_SQL = """
WITH m AS (SELECT account_id, CAST(date_trunc('month', posted_at AT TIME ZONE 'UTC') AS DATE) AS month,
                  COUNT(*) AS n, SUM(amount) AS s FROM ledger_entries GROUP BY 1, 2),
a AS (SELECT account_id, MIN(month) AS f FROM m GROUP BY 1),
g AS (SELECT account_id, CAST(UNNEST(generate_series(f, (SELECT MAX(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM a)
SELECT g.account_id, last_day(g.month) AS month_end, COALESCE(m.n, 0) AS n_entries,
       CAST(SUM(COALESCE(m.s, 0)) OVER (PARTITION BY g.account_id ORDER BY g.month) AS DECIMAL(24,2)) AS closing_total
FROM g LEFT JOIN m ON m.account_id IS NOT DISTINCT FROM g.account_id AND m.month = g.month
"""


def next_month(at: dt.datetime) -> dt.datetime:
    """Midnight UTC on the first day of the month after ``at``."""
    return dt.datetime(at.year + at.month // 12, at.month % 12 + 1, 1, tzinfo=dt.timezone.utc)


def publish_month(spark: SparkSession, ledger: DataFrame, published: WriterSpec, run_at: dt.datetime) -> None:
    """Add entries recorded before ``run_at`` that no earlier run took to the published totals.

    Every row says when the totals were published last (``published_at``), so a stopped run
    leaves totals and instant as they were, and one started again finds nothing to take.
    """
    before = spark.table(published.db_table) if spark.catalog.tableExists(published.db_table) else None
    mark = before.agg(F.max(F.unix_micros("published_at"))).first()[0] if before is not None else None
    new = ledger.where(F.col("recorded_at") < utc_instant(run_at.isoformat()))
    if mark is not None:
        if mark >= utc_micros(run_at.isoformat()):
            return
        new = new.where(F.col("recorded_at") >= F.timestamp_micros(F.lit(mark)))
    rows = new.groupBy("branch_id", utc_month(F.col("posted_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n_entries"), F.sum("amount").cast(TOTAL).alias("total"),
        utc_instant(run_at.isoformat()).alias("first_published"), F.lit(0).cast("long").alias("n_revisions"))
    if before is not None:
        # A row in both is revised once more: one run each, less the first.
        rows = rows.unionByName(before.drop("published_at")).groupBy("branch_id", "month").agg(
            F.sum("n_entries").alias("n_entries"), F.sum("total").cast(TOTAL).alias("total"),
            F.min("first_published").alias("first_published"),
            (F.sum(F.col("n_revisions") + 1) - 1).alias("n_revisions"))
    rows = rows.withColumn("published_at", utc_instant(run_at.isoformat()))
    (create if before is None else replace_rows)(spark, rows, published)


def restated_monthly_totals(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Branch totals per UTC month, published monthly and revised as late entries arrive."""
    ledger = load(spark, data_dir, "ledger_entries").select("branch_id", "posted_at", "recorded_at", "amount")
    published = WriterSpec(**new_table(spark, "monthly_totals", work_dir))
    low, high = (None if m is None else dt.datetime.fromtimestamp(m // 1_000_000, dt.timezone.utc) for m in ledger.agg(
        F.min(F.unix_micros("recorded_at")), F.max(F.unix_micros("recorded_at"))).first())
    run_at = next_month(low or dt.datetime(1970, 1, 1))
    publish_month(spark, ledger, published, run_at)
    while high is not None and run_at <= high:
        run_at = next_month(run_at)
        publish_month(spark, ledger, published, run_at)
    return spark.table(published.db_table).drop("published_at")


RESTATED_MONTHLY_TOTALS_SQL = """
WITH e AS (SELECT branch_id, CAST(date_trunc('month', posted_at AT TIME ZONE 'UTC') AS DATE) AS month, amount,
                  date_trunc('month', recorded_at AT TIME ZONE 'UTC') + INTERVAL 1 MONTH AS run FROM ledger_entries)
SELECT branch_id, month, COUNT(*) AS n_entries, CAST(SUM(amount) AS DECIMAL(24,2)) AS total,
       MIN(run) AT TIME ZONE 'UTC' AS first_published, COUNT(DISTINCT run) - 1 AS n_revisions
FROM e GROUP BY 1, 2
"""
