"""Reports compared with their reference SQL, run by DuckDB over the same tables.

Runs at the smallest scale and on the small table copy with nulls, repeated rows
and repeated keys.
"""

import os

import pytest

from oracle import assert_same, duck
from rowbridge.plans import change_reports as cr
from rowbridge.plans import ledger_reports as lr
from rowbridge.plans import sync_jobs as sj


ZONE_FREE = [
    (lr.currency_totals_normalized, lr.CURRENCY_TOTALS_NORMALIZED_SQL),
    (lr.late_arrival_report, lr.LATE_ARRIVAL_REPORT_SQL),
    (sj.federated_region_totals, sj.FEDERATED_REGION_TOTALS_ORACLE_SQL),
    (cr.point_in_time_accounts, "SELECT account_id, change_id FROM (" + cr.POINT_IN_TIME_ACCOUNTS_SQL + ")"),
]


@pytest.mark.parametrize("fn,sql", ZONE_FREE, ids=[c[0].__name__ for c in ZONE_FREE])
def test_results_do_not_depend_on_session_time_zone(spark, data_root, fn, sql):
    data_dir = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = fn(spark, data_dir)
        if fn is cr.point_in_time_accounts:
            df = df.select("account_id", "change_id")
        assert_same(df, duck(data_dir), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
