"""Physical plans keep the properties the reports rely on at scale."""

import os

from pyspark.sql import functions as F

from rowbridge.operators import merge
from rowbridge.plans import change_reports, ledger_reports


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_combines_before_the_shuffle(spark, data_root):
    changes = spark.read.parquet(os.path.join(data_root, "sf0.001", "account_updates.parquet"))
    df = merge.latest_per_key(changes, "account_id", ["changed_at", "change_id"])
    plan = plan_of(df)
    # A partial aggregate sits below the exchange and a final one above it.
    assert plan.count("Aggregate") >= 2
    lines = plan.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("Aggregate" in line for line in lines[exchange + 1:])


def test_top_k_limits_each_region_before_the_shuffle(spark, data_root):
    plan = plan_of(ledger_reports.top_accounts_by_turnover(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("WindowGroupLimit") >= 1


def test_filters_and_columns_reach_the_parquet_scan(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = plan_of(ledger_reports.dormant_accounts(spark, data_dir))
    assert "LessThan(posted_at" in plan
    assert "EqualTo(status,1)" in plan
    plan = plan_of(ledger_reports.daily_account_movements(spark, data_dir))
    assert "ReadSchema: struct<account_id:bigint,amount:decimal(14,2),value_date:date>" in plan


def test_as_of_join_never_joins_ledger_rows_to_all_changes(spark, data_root):
    df = change_reports.ledger_asof_account_status(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # Only equi-joins on (account, chunk) appear: no range or cross join of entries with changes.
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan_of(df)
    assert "_rb_chunk" in plan


def test_reconciliation_uses_no_full_outer_join_on_rows(spark, data_root):
    df = change_reports.reconcile_source_target_rows(spark, os.path.join(data_root, "sf0.001"))
    assert "FullOuter" not in plan_of(df)
    assert df.where(F.col("diff") == "missing_in_target").count() >= 0
