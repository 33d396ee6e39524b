"""Jobs that wait: they hold a ledger stream's rows until time shows what became of them.

Both jobs go by event time.  Rows may arrive in any order as long as none is more than
``lateness`` behind the newest one seen; later ones are ignored.  Waiting rows live in the
checkpoint's state store (RocksDB, so outside the executors' heap), and results go to a file
sink that lists its own batches, so a stop loses nothing and a restart repeats nothing.

A quiet ledger does not move time on.  A heartbeat does: a row whose only value is the time.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

DAYS_30 = 30 * 86_400_000_000
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
GROUPS = 1024
# Amounts are whole numbers of cents, high * UNIT + low, so that sums of any length stay exact.
UNIT = 10**9
ROW = np.dtype([("account_id", "i8"), ("at", "i8"), ("high", "i8"), ("low", "i8"), ("since", "i8"), ("reported", "?")])
NEVER = np.iinfo("i8").min


def _run_to_end(spark: SparkSession, results: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Process all files present; a query copies the session's settings when it starts.

    Every batch saves each state partition in files of its own, so there are no more of them
    than keep all cores busy.
    """
    before = {name: spark.conf.get(name) for name in (PROVIDER, PARTITIONS)}
    spark.conf.set(PROVIDER, ROCKSDB)
    spark.conf.set(PARTITIONS, min(int(before[PARTITIONS]), 2 * max(4, spark.sparkContext.defaultParallelism)))
    try:
        query = (results.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
                 .option("path", out_path).trigger(availableNow=True).start())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    query.awaitTermination()
    return query


def match_reversals(entries: DataFrame, out_path: str, checkpoint: str, *, within: int = DAYS_30, lateness: str = "1 hour") -> StreamingQuery:
    """Write each reversal once: with the entry it cancels, or without when none turns up in time.

    The two may arrive in either order, at most ``within`` microseconds apart by ``recorded_at``.
    Both sides are forgotten once nothing can match them any more.  ``known_at`` is when the
    outcome was certain.
    """
    limit = F.expr(f"INTERVAL '{within / 1_000_000:.6f}' SECOND")
    beat = F.col("entry_id").isNull()
    reversals = entries.withWatermark("recorded_at", lateness).where((F.col("entry_type") == "REVERSAL") | beat).select(
        F.col("entry_id").alias("reversal_id"), "reversal_of", F.col("recorded_at").alias("reversed_at"))
    originals = entries.withWatermark("recorded_at", lateness).select(F.col("entry_id").alias("original_id"), "recorded_at")
    # A plain equality would let the optimizer drop heartbeats before they move the watermark.
    same = F.col("original_id").eqNullSafe(F.col("reversal_of")) & F.col("reversal_of").isNotNull()
    near = (F.col("recorded_at") >= F.col("reversed_at") - limit) & (F.col("recorded_at") <= F.col("reversed_at") + limit)
    matched = reversals.join(originals, same & near, "left_outer").where(F.coalesce("reversal_id", "original_id").isNotNull())
    known = F.when(F.col("original_id").isNull(), F.col("reversed_at") + limit).otherwise(F.greatest("reversed_at", "recorded_at"))
    return _run_to_end(entries.sparkSession, matched.select("reversal_id", "original_id", known.alias("known_at")), out_path, checkpoint)


def overdraft_watch(limit: int):
    """The function that keeps the accounts of one group: their totals, since when each is below zero, and the entries that time has not passed yet.

    All of them are rows of ``ROW``.  An account's row has the time ``NEVER``, so it comes before the account's entries.
    """
    def settle(rows: np.ndarray, now: int) -> tuple[np.ndarray, np.ndarray]:
        """The accounts' rows at ``now``, and those that had been below zero for ``limit`` by then, each once.

        ``rows`` are in order of account and time.
        """
        if not len(rows):
            return rows, rows
        account, at = rows["account_id"], rows["at"]
        opens = np.append(True, account[1:] != account[:-1])
        ends = np.append(opens[1:], True)
        # Sums since each account's first row; entries of one instant count together.
        first = np.flatnonzero(opens)[np.cumsum(opens) - 1]
        sums = {name: np.cumsum(rows[name]) for name in ("high", "low")}
        high, low = (sums[name] - sums[name][first] + rows[name][first] for name in ("high", "low"))
        instant = ends | np.append(at[1:] != at[:-1], True)
        carried = np.maximum.reduceat(rows["since"], np.flatnonzero(np.append(True, instant[:-1])))
        rows, opens, ends, at = rows[instant].copy(), np.append(True, ends[instant][:-1]), ends[instant], at[instant]
        rows["high"], rows["low"] = high[instant] + low[instant] // UNIT, low[instant] % UNIT

        below = rows["high"] < 0
        starts = below & (opens | ~np.append(False, below[:-1]))
        since = np.where(carried != NEVER, carried, at)[np.maximum.accumulate(np.where(starts, np.arange(len(rows)), 0))]
        until = np.where(ends, now, np.append(at[1:], now))
        over = below & (since + limit <= until)
        known = np.where(starts, rows["reported"], np.append(False, over[:-1]))
        rows["since"], rows["reported"] = np.where(below, since, NEVER), over
        reports = rows[over & ~known]
        rows = rows[ends]
        rows["at"] = NEVER
        return rows, reports

    def advance(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if pd.isna(key[0]):
            return
        now = state.getCurrentWatermarkMs() * 1000
        parts = [np.frombuffer(state.get[0], ROW)] if state.exists else []
        # A timeout comes with an empty frame.
        for frame in arrived:
            part = np.zeros(len(frame), ROW)
            part["since"] = NEVER
            for name in ("account_id", "at", "high", "low"):
                part[name] = frame[name]
            parts.append(part)
        rows = np.concatenate(parts)
        waiting, rows = rows[rows["at"] > now], rows[rows["at"] <= now]
        settled, reports = settle(rows[np.lexsort((rows["at"], rows["account_id"]))], now)
        state.update((np.concatenate([settled, waiting]).tobytes(),))
        open_since = settled["since"][(settled["since"] != NEVER) & ~settled["reported"]]
        wakes = np.concatenate([waiting["at"], open_since + limit])
        if len(wakes):
            state.setTimeoutTimestamp(-(-int(wakes.min()) // 1000))
        if len(reports):
            totals = [Decimal(int(r["high"]) * UNIT + int(r["low"])).scaleb(-2) for r in reports]
            yield pd.DataFrame({"account_id": reports["account_id"], "since": reports["since"], "total": totals})

    return advance


def watch_overdrafts(entries: DataFrame, out_path: str, checkpoint: str, *, limit: int = DAYS_30, lateness: str = "1 hour") -> StreamingQuery:
    """Write each overdraft once, when it has lasted ``limit`` microseconds.

    An account's total is the sum of its amounts by ``posted_at``; entries of one instant count
    together.  A timeout reports an account that stays quiet.  ``total`` is what the account held
    just before ``reported_at``.  Accounts are watched in ``GROUPS`` groups, since a call for each
    account would cost far more than its few entries; one task works through a group's new entries.
    """
    cents = F.coalesce("amount", F.lit(0)).cast("decimal(24,2)") * 100
    amounts = entries.withWatermark("posted_at", lateness).select(
        F.when(F.col("account_id").isNotNull(), F.pmod(F.xxhash64("account_id"), F.lit(GROUPS))).alias("part"),
        "account_id", "posted_at", F.unix_micros("posted_at").alias("at"), cents.cast("decimal(26,0)").alias("cents"))
    split = amounts.select("part", "account_id", "posted_at", "at", F.expr(f"cents div {UNIT}").alias("high"), F.expr(f"cast(cents % {UNIT} as long)").alias("low"))
    found = split.groupBy("part").applyInPandasWithState(
        overdraft_watch(limit), "account_id long, since long, total decimal(24,2)", "held binary", "append", GroupStateTimeout.EventTimeTimeout)
    reports = found.select("account_id", F.timestamp_micros("since").alias("overdrawn_since"),
                           F.timestamp_micros(F.col("since") + limit).alias("reported_at"), "total")
    return _run_to_end(entries.sparkSession, reports, out_path, checkpoint)
