"""Waiting stream jobs: outcomes across restarts, exact limits, and state that empties again."""

import datetime as dt
from decimal import Decimal

import pytest

from rowbridge.streaming import read_stream
from rowbridge.streaming.watches import GROUPS, match_reversals, watch_overdrafts

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def day(n, micros=0):
    return T0 + dt.timedelta(days=n, microseconds=micros)


def run_in_steps(spark, folder, job, schema, steps):
    """Run the job after each step's rows arrive, and once more without new rows."""
    for rows in steps:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        for _ in range(2):
            query = job(read_stream(spark, f"{folder}/feed", spark.createDataFrame([], schema).schema), f"{folder}/out", f"{folder}/checkpoint")
            held = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
            yield spark.read.parquet(f"{folder}/out").collect(), held


def test_reversals_meet_their_entries_in_either_order_across_restarts(spark, tmp_path):
    schema = "entry_id long, entry_type string, reversal_of long, recorded_at timestamp"
    steps = [
        [(1, "DEBIT", None, day(0)), (2, "REVERSAL", 9, day(0)), (3, "REVERSAL", None, day(1)), (4, "REVERSAL", 8, day(1)), (5, "REVERSAL", 5, day(2))],
        [(6, "REVERSAL", 1, day(30)), (9, "DEBIT", None, day(30)), (7, "REVERSAL", 1, day(30, 1))],
        [(8, "DEBIT", None, day(31, 1)), (10, "reversal", 8, day(32))],
        [(None, None, None, day(100))],
    ]
    *_, (_, held), (rows, _) = run_in_steps(spark, tmp_path, match_reversals, schema, steps)
    assert sorted(tuple(r) for r in rows if r.original_id) == [
        (2, 9, day(30).replace(tzinfo=None)), (5, 5, day(2).replace(tzinfo=None)), (6, 1, day(30).replace(tzinfo=None))]
    assert sorted((r.reversal_id, r.known_at) for r in rows if r.original_id is None) == [
        (3, day(31).replace(tzinfo=None)), (4, day(31).replace(tzinfo=None)), (7, day(60, 1).replace(tzinfo=None))]
    # Only the heartbeat itself may still wait, on both sides and with its row counts.
    assert max(held) > 4 >= held[-1]


def test_quiet_overdrawn_account_is_reported_once_and_on_time(spark, tmp_path):
    schema = "account_id long, posted_at timestamp, amount decimal(14,2)"
    ten = Decimal("10.00")
    steps = [
        # 1 stays quiet, 2 recovers a microsecond early, 3 exactly on time, 4 never falls below zero at the end of an instant.
        [(1, day(0), -ten), (2, day(0), -ten), (3, day(0), -ten), (4, day(0), -ten), (4, day(0), ten)],
        [(2, day(30, -1), ten), (3, day(29), -ten), (3, day(30), 2 * ten)],
        [(None, day(31), None)],
        # 1 recovers and falls again; 3 stays at zero.
        [(1, day(40), ten), (1, day(41), -3 * ten)],
        [(None, day(80), None)],
    ]
    seen = [sorted(tuple(r) for r in rows) for rows, _ in run_in_steps(spark, tmp_path, watch_overdrafts, schema, steps)]
    naive = [d.replace(tzinfo=None) for d in (day(0), day(30), day(41), day(71))]
    first = [(1, naive[0], naive[1], -ten), (3, naive[0], naive[1], -2 * ten)]
    assert seen[5] == first
    assert seen[-1] == sorted([*first, (1, naive[2], naive[3], -3 * ten)])


def test_many_accounts_share_few_states(spark, tmp_path):
    schema = "account_id long, posted_at timestamp, amount decimal(14,2)"
    most, cent = Decimal("999999999999.99"), Decimal("0.01")
    # Every third account ends a cent below zero, after amounts of the greatest size.
    steps = [
        [row for i in range(3000) for row in ((i, day(0), most), (i, day(1), -most), (i, day(2), -cent if i % 3 == 0 else cent))],
        [(i, day(3), -most) for i in range(0, 3000, 3)],
        [(None, day(40), None)],
    ]
    seen = list(run_in_steps(spark, tmp_path, watch_overdrafts, schema, steps))
    start, end = (d.replace(tzinfo=None) for d in (day(2), day(32)))
    assert sorted(tuple(r) for r in seen[-1][0]) == [(i, start, end, -most - cent) for i in range(0, 3000, 3)]
    assert 0 < max(n for _, held in seen for n in held) <= GROUPS + 1


@pytest.mark.parametrize("job,schema", [
    (match_reversals, "entry_id long, entry_type string, reversal_of long, recorded_at timestamp"),
    (watch_overdrafts, "account_id long, posted_at timestamp, amount decimal(14,2)")])
def test_empty_feed_gives_no_rows(spark, tmp_path, job, schema):
    *_, (rows, _) = run_in_steps(spark, tmp_path, job, schema, [[]])
    assert rows == []
