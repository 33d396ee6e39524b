"""Reports over the ledger: the typical transforms a sync job loads into a warehouse.

Each function takes the session and the folder holding the source tables and
returns a lazy DataFrame.  Sums of money stay exact decimals.  Hot accounts
(one account may hold a large share of the ledger) are handled by partial
aggregation before every shuffle, and by chunked windows where rows must be
ordered per account.  The ``*_SQL`` constants state the same results in plain
SQL over tables of the same names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowbridge.functions.text import currency_code
from rowbridge.functions.timeutil import (
    MICROS_PER_DAY, utc_day, utc_instant, utc_micros, utc_month, whole_seconds_between,
)
from rowbridge.operators.windows import running_totals
from rowbridge.sources.tables import load

MONEY = "decimal(24,2)"


def daily_account_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and value date: entry count, debits, credits and net, exactly."""
    ledger = load(spark, data_dir, "ledger_entries")
    amount = F.col("amount")
    zero = F.lit(0).cast(MONEY)
    return ledger.groupBy("account_id", "value_date").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), zero).cast(MONEY).alias("debits"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), zero).cast(MONEY).alias("credits"),
        F.sum(amount).cast(MONEY).alias("net"),
    )


DAILY_ACCOUNT_MOVEMENTS_SQL = """
SELECT account_id, value_date, COUNT(*) AS n_entries,
       CAST(COALESCE(SUM(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(24,2)) AS debits,
       CAST(COALESCE(SUM(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(24,2)) AS credits,
       CAST(SUM(amount) AS DECIMAL(24,2)) AS net
FROM ledger_entries GROUP BY account_id, value_date
"""


def region_branch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger totals by (region, branch), by region and overall, as grouping sets.

    ``level`` tells the sets apart, so a NULL region or branch at levels 0 and 1 is
    a real group and not a subtotal.
    """
    ledger = load(spark, data_dir, "ledger_entries").select("branch_id", "amount")
    branches = load(spark, data_dir, "branches").select("branch_id", "region")
    joined = ledger.join(branches, on="branch_id", how="left")
    region, branch = F.col("region"), F.col("branch_id")
    rolled = joined.groupingSets([[region, branch], [region], []], region, branch).agg(
        F.grouping_id(region, branch).alias("_rb_gid"),
        F.count(F.lit(1)).alias("n_entries"),
        F.sum("amount").cast(MONEY).alias("amount"),
    )
    level = F.when(F.col("_rb_gid") == 0, 0).when(F.col("_rb_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "region", "branch_id", "n_entries", "amount")


REGION_BRANCH_ROLLUP_SQL = """
SELECT CAST(CASE GROUPING(region, l.branch_id) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       region, l.branch_id AS branch_id, COUNT(*) AS n_entries, CAST(SUM(amount) AS DECIMAL(24,2)) AS amount
FROM ledger_entries l LEFT JOIN branches b ON l.branch_id = b.branch_id
GROUP BY GROUPING SETS ((region, l.branch_id), (region), ())
"""


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's position and running total within its account, in posting order."""
    ledger = load(spark, data_dir, "ledger_entries").select("entry_id", "account_id", "posted_at", "amount")
    out = running_totals(ledger, "account_id", "posted_at", "entry_id", "amount")
    return out.select("entry_id", "account_id", "seq", F.col("running_total").cast(MONEY))


RUNNING_BALANCE_SQL = """
SELECT entry_id, account_id,
       ROW_NUMBER() OVER w AS seq,
       CAST(SUM(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2)) AS running_total
FROM ledger_entries
WINDOW w AS (PARTITION BY account_id ORDER BY posted_at, entry_id)
"""


def top_accounts_by_turnover(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per region, the ``k`` accounts with the largest sum of absolute amounts.

    Turnover is aggregated per account before any join, and the top-k filter on
    ``row_number`` lets Spark keep only k rows per region in each task before the
    final shuffle, so no region is ever sorted whole in one task.
    """
    ledger = load(spark, data_dir, "ledger_entries")
    turnover = ledger.groupBy("account_id").agg(F.sum(F.abs("amount")).cast(MONEY).alias("turnover"))
    accounts = load(spark, data_dir, "accounts").select("account_id", "branch_id")
    branches = load(spark, data_dir, "branches").select("branch_id", "region")
    located = accounts.join(branches, on="branch_id", how="inner").select("account_id", "region")
    ranked = turnover.join(located, on="account_id", how="inner")
    w = Window.partitionBy("region").orderBy(F.col("turnover").desc(), F.col("account_id").asc())
    return (ranked.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("region", F.col("rank").cast("int"), "account_id", "turnover"))


TOP_ACCOUNTS_BY_TURNOVER_SQL = """
WITH t AS (
  SELECT account_id, CAST(SUM(ABS(amount)) AS DECIMAL(24,2)) AS turnover FROM ledger_entries GROUP BY account_id
), r AS (
  SELECT b.region, t.account_id, t.turnover,
         ROW_NUMBER() OVER (PARTITION BY b.region ORDER BY t.turnover DESC, t.account_id) AS rank
  FROM t JOIN accounts a ON a.account_id = t.account_id JOIN branches b ON b.branch_id = a.branch_id
)
SELECT region, CAST(rank AS INTEGER) AS rank, account_id, turnover FROM r WHERE rank <= 10
"""


def unmatched_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reversals that do not cleanly cancel their original, and entries reversed twice."""
    ledger = load(spark, data_dir, "ledger_entries")
    reversals = ledger.where(F.col("entry_type") == "REVERSAL").select(
        "entry_id", "account_id", "amount", "reversal_of")
    originals = ledger.select(F.col("entry_id").alias("reversal_of"),
                              F.col("account_id").alias("o_account_id"),
                              F.col("amount").alias("o_amount"),
                              F.lit(True).alias("o_found"))
    paired = reversals.join(originals, on="reversal_of", how="left")
    problem = (F.when(F.col("o_found").isNull(), "missing_original")
               .when(F.col("o_account_id") != F.col("account_id"), "wrong_account")
               .when(F.col("amount") + F.col("o_amount") != 0, "wrong_amount"))
    bad = paired.select("entry_id", problem.alias("problem")).where(F.col("problem").isNotNull())
    twice = (reversals.where(F.col("reversal_of").isNotNull())
             .groupBy("reversal_of").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
             .join(ledger.select(F.col("entry_id").alias("reversal_of")), on="reversal_of", how="left_semi")
             .select(F.col("reversal_of").alias("entry_id"), F.lit("reversed_twice").alias("problem")))
    return bad.unionByName(twice)


UNMATCHED_REVERSALS_SQL = """
WITH r AS (SELECT * FROM ledger_entries WHERE entry_type = 'REVERSAL')
SELECT r.entry_id,
       CASE WHEN o.entry_id IS NULL THEN 'missing_original'
            WHEN o.account_id <> r.account_id THEN 'wrong_account'
            WHEN r.amount + o.amount <> 0 THEN 'wrong_amount' END AS problem
FROM r LEFT JOIN ledger_entries o ON o.entry_id = r.reversal_of
WHERE o.entry_id IS NULL OR o.account_id <> r.account_id OR r.amount + o.amount <> 0
UNION ALL
SELECT reversal_of AS entry_id, 'reversed_twice' AS problem FROM r
WHERE reversal_of IN (SELECT entry_id FROM ledger_entries)
GROUP BY reversal_of HAVING COUNT(*) > 1
"""


def currency_totals_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry count and exact total per cleaned currency code and UTC month of posting."""
    ledger = load(spark, data_dir, "ledger_entries")
    return (ledger.groupBy(currency_code(F.col("currency")).alias("currency_code"),
                           utc_month(F.col("posted_at")).alias("month"))
            .agg(F.count(F.lit(1)).alias("n_entries"), F.sum("amount").cast(MONEY).alias("amount")))


CURRENCY_TOTALS_NORMALIZED_SQL = """
SELECT COALESCE(UPPER(TRIM(currency, E' \\t\\n\\r\\f\\v')), 'UNKNOWN') AS currency_code,
       CAST(date_trunc('month', posted_at AT TIME ZONE 'UTC') AS DATE) AS month,
       COUNT(*) AS n_entries, CAST(SUM(amount) AS DECIMAL(24,2)) AS amount
FROM ledger_entries GROUP BY 1, 2
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC posting day: entries, entries landing over 24 hours late, and the largest lag."""
    ledger = load(spark, data_dir, "ledger_entries")
    lag_micros = F.unix_micros("recorded_at") - F.unix_micros("posted_at")
    return ledger.groupBy(utc_day(F.col("posted_at")).alias("posted_day")).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.sum((lag_micros > MICROS_PER_DAY).cast("long")).alias("n_late"),
        F.max(whole_seconds_between(F.col("posted_at"), F.col("recorded_at"))).alias("max_lag_seconds"),
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(posted_at AT TIME ZONE 'UTC' AS DATE) AS posted_day,
       COUNT(*) AS n_entries,
       SUM(CASE WHEN epoch_us(recorded_at) - epoch_us(posted_at) > 86400000000 THEN 1 ELSE 0 END) AS n_late,
       MAX(CAST(FLOOR((epoch_us(recorded_at) - epoch_us(posted_at)) / 1000000.0) AS BIGINT)) AS max_lag_seconds
FROM ledger_entries GROUP BY 1
"""


def dormant_accounts(spark: SparkSession, data_dir: str, reference: str = "2026-07-01",
                     days: int = 90) -> DataFrame:
    """Open accounts (status 1) without entries in the ``days`` before ``reference`` (UTC)."""
    ref = utc_micros(reference)
    start = ref - days * MICROS_PER_DAY
    ledger = load(spark, data_dir, "ledger_entries").select("account_id", "posted_at")
    before = ledger.where(F.col("posted_at") < utc_instant(reference))
    last = before.groupBy("account_id").agg(
        F.max("posted_at").alias("last_posted_at"),
        F.max((F.unix_micros("posted_at") >= start).cast("int")).alias("_rb_recent"),
    )
    accounts = load(spark, data_dir, "accounts").where(F.col("status") == 1).select("account_id")
    joined = accounts.join(last, on="account_id", how="left")
    return (joined.where(F.coalesce(F.col("_rb_recent"), F.lit(0)) == 0)
            .select("account_id", "last_posted_at"))


DORMANT_ACCOUNTS_SQL = """
SELECT a.account_id, MAX(l.posted_at) AS last_posted_at
FROM accounts a LEFT JOIN ledger_entries l
  ON l.account_id = a.account_id AND l.posted_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
WHERE a.status = 1
GROUP BY a.account_id
HAVING COALESCE(MAX(CASE WHEN l.posted_at >= TIMESTAMPTZ '2026-04-02 00:00:00+00' THEN 1 ELSE 0 END), 0) = 0
"""


def orphan_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries naming an account or branch that the accounts or branches table lacks."""
    ledger = load(spark, data_dir, "ledger_entries").select("entry_id", "account_id", "branch_id")
    accounts = load(spark, data_dir, "accounts").select("account_id", F.lit(True).alias("_rb_acc"))
    branches = load(spark, data_dir, "branches").select("branch_id", F.lit(True).alias("_rb_br"))
    joined = ledger.join(accounts, on="account_id", how="left").join(branches, on="branch_id", how="left")
    missing_account = F.col("_rb_acc").isNull()
    missing_branch = F.col("branch_id").isNotNull() & F.col("_rb_br").isNull()
    return (joined.where(missing_account | missing_branch)
            .select("entry_id", "account_id", "branch_id",
                    missing_account.alias("missing_account"), missing_branch.alias("missing_branch")))


ORPHAN_LEDGER_ENTRIES_SQL = """
SELECT l.entry_id, l.account_id, l.branch_id,
       a.account_id IS NULL AS missing_account,
       (l.branch_id IS NOT NULL AND b.branch_id IS NULL) AS missing_branch
FROM ledger_entries l
LEFT JOIN accounts a ON a.account_id = l.account_id
LEFT JOIN branches b ON b.branch_id = l.branch_id
WHERE a.account_id IS NULL OR (l.branch_id IS NOT NULL AND b.branch_id IS NULL)
"""
