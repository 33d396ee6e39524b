"""Per-key ordered computations that stay parallel when one key is huge.

A window partitioned by key puts all rows of a key in one task; when a single
account holds a tenth (or a third) of the rows, that task dominates the job.
These operators cut each key's timeline into fixed time chunks instead:

1. a small per-(key, chunk) summary (counts, sums, first or latest element) is
   aggregated with map-side combine;
2. a window over that summary carries values across chunk boundaries (one row
   per chunk, so even a hot key is a few thousand rows);
3. the carried values are joined back on (key, chunk), and the final window runs
   per (key, chunk).  The join already hash-partitions the rows by
   (key, chunk), so the window needs no further shuffle.

The result equals a plain per-key window exactly; only the work is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowbridge.functions.timeutil import MICROS_PER_HOUR, floor_div

CHUNK = "_rb_chunk"
# The key inside a struct: rows without a key are then equal to each other, so they form one
# ordinary group that joins and windows split like any other.
GROUP = "_rb_group"
# Wide enough that most chunks gather many rows, so the summary is small; narrow enough that a
# chunk of a hot key is a small part of it.
CHUNK_MICROS = 7 * 24 * MICROS_PER_HOUR


# Chunk of rows whose time is NULL: below every real chunk, as NULLs sort first.
_NULL_CHUNK = -(2 ** 63)


def _chunk(ts_col: str, chunk_micros: int):
    return F.coalesce(floor_div(F.unix_micros(F.col(ts_col)), chunk_micros), F.lit(_NULL_CHUNK))


def _group(key: str):
    return F.struct(F.col(key).alias("k"))


def _join_back(rows: DataFrame, summary: DataFrame, how: str) -> DataFrame:
    """Join a per-(key, chunk) summary back to the rows on plain equality.

    A plain equi-join hash-partitions its output by (key, chunk), which is what
    the final window needs, so that window adds no shuffle of its own.
    """
    return rows.join(summary, on=[GROUP, CHUNK], how=how)


def running_totals(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_col: str,
    value_col: str,
    *,
    seq_name: str = "seq",
    total_name: str = "running_total",
    chunk_micros: int = CHUNK_MICROS,
) -> DataFrame:
    """Add the 1-based position and running sum of ``value_col`` within each key.

    Rows are ordered by ``time_col`` then ``tie_col``.  The running sum keeps the
    value's exact type widened as Spark's ``sum`` widens it.
    """
    total_type = df.select(F.sum(value_col)).schema[0].dataType
    base = df.withColumn(GROUP, _group(key)).withColumn(CHUNK, _chunk(time_col, chunk_micros))
    totals = base.groupBy(GROUP, CHUNK).agg(F.count(F.lit(1)).alias("_rb_n"), F.sum(value_col).alias("_rb_s"))
    before = Window.partitionBy(GROUP).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        GROUP, CHUNK,
        F.coalesce(F.sum("_rb_n").over(before), F.lit(0)).alias("_rb_n0"),
        F.coalesce(F.sum("_rb_s").over(before), F.lit(0)).cast(total_type).alias("_rb_s0"),
    )
    joined = _join_back(base, offsets, "inner")
    local = Window.partitionBy(GROUP, CHUNK).orderBy(time_col, tie_col)
    running = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        *df.columns,
        (F.row_number().over(local) + F.col("_rb_n0")).cast("long").alias(seq_name),
        (F.sum(value_col).over(running) + F.col("_rb_s0")).cast(total_type).alias(total_name),
    )


def next_in_key(
    df: DataFrame,
    key: str,
    time_col: str,
    tie_col: str,
    *,
    next_name: str = "next_time",
    chunk_micros: int = CHUNK_MICROS,
    drop_copies: bool = False,
) -> DataFrame:
    """Add ``next_name``: ``time_col`` of the following row of the same key (NULL for the last).

    With ``drop_copies``, rows repeating the previous row's (``time_col``, ``tie_col``)
    are dropped first; copies sort next to each other, so this needs no shuffle of
    its own.
    """
    base = df.withColumn(GROUP, _group(key)).withColumn(CHUNK, _chunk(time_col, chunk_micros))
    firsts = base.groupBy(GROUP, CHUNK).agg(F.min(F.struct(time_col, tie_col)).alias("_rb_first"))
    after = Window.partitionBy(GROUP).orderBy(CHUNK)
    nxt = firsts.select(GROUP, CHUNK, F.lead("_rb_first").over(after)[time_col].alias("_rb_next_chunk"))
    joined = _join_back(base, nxt, "inner")
    local = Window.partitionBy(GROUP, CHUNK).orderBy(time_col, tie_col)
    if drop_copies:
        same = (F.lag(tie_col).over(local).eqNullSafe(F.col(tie_col))
                & F.lag(time_col).over(local).eqNullSafe(F.col(time_col)))
        joined = (joined.withColumn("_rb_copy", F.coalesce(same, F.lit(False)))
                  .where(~F.col("_rb_copy")).drop("_rb_copy"))
    return joined.select(
        *df.columns,
        F.coalesce(F.lead(time_col).over(local), F.col("_rb_next_chunk")).alias(next_name),
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    right_order: Sequence[str],
    right_values: Sequence[str],
    *,
    chunk_micros: int = CHUNK_MICROS,
) -> DataFrame:
    """Attach to each left row the latest right row of the same key at or before its time.

    "Latest" is the greatest (``right_time``, *``right_order``) tuple with
    ``right_time <= left_time``.  ``right_values`` come back as columns of the same
    names, NULL when no right row qualifies.  Right rows with a NULL key never
    match.  Left rows are never dropped or repeated.
    """
    order = [right_time, *right_order]
    best = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in right_values if c not in order])
    rights = (right.where(F.col(key).isNotNull())
              .select(_group(key).alias(GROUP), F.col(right_time).alias("_rb_t"), best.alias("_rb_best"),
                      F.lit(0).alias("_rb_kind"))
              .withColumn(CHUNK, _chunk("_rb_t", chunk_micros)))
    best_type = rights.schema["_rb_best"].dataType
    lefts = (left.select(F.struct(*[F.col(c) for c in left.columns]).alias("_rb_left"),
                         _group(key).alias(GROUP), F.col(left_time).alias("_rb_t"))
             .withColumn("_rb_best", F.lit(None).cast(best_type))
             .withColumn("_rb_kind", F.lit(1))
             .withColumn(CHUNK, _chunk("_rb_t", chunk_micros)))
    rights = rights.withColumn("_rb_left", F.lit(None).cast(lefts.schema["_rb_left"].dataType))
    events = lefts.unionByName(rights)
    # Latest right row in any earlier chunk of the same key, per chunk that has left rows.
    summary = (rights.groupBy(GROUP, CHUNK).agg(F.max("_rb_best").alias("_rb_best"))
               .withColumn("_rb_kind", F.lit(0))
               .unionByName(lefts.select(GROUP, CHUNK).distinct()
                            .withColumn("_rb_best", F.lit(None).cast(best_type))
                            .withColumn("_rb_kind", F.lit(1))))
    # Chunk markers sort before the same chunk's changes, so only earlier chunks are carried.
    earlier = (Window.partitionBy(GROUP).orderBy(CHUNK, F.col("_rb_kind").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = (summary.select(GROUP, CHUNK, "_rb_kind", F.max("_rb_best").over(earlier).alias("_rb_carry"))
             .where(F.col("_rb_kind") == 1).drop("_rb_kind"))
    joined = _join_back(events, carry, "left")
    so_far = (Window.partitionBy(GROUP, CHUNK).orderBy("_rb_t", "_rb_kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = F.greatest(F.max("_rb_best").over(so_far), F.col("_rb_carry"))
    matched = joined.select("_rb_kind", "_rb_left", found.alias("_rb_found")).where(F.col("_rb_kind") == 1)
    return matched.select(
        *[F.col(f"_rb_left.{c}").alias(c) for c in left.columns],
        *[F.col(f"_rb_found.{c}").alias(c) for c in right_values],
    )
