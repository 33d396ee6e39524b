"""Running totals over any number of rows without one task for a group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one group that one task orders on average.
ROWS_PER_PART = 1 << 12


def running_total(df: DataFrame, group: str, order: list[str], amount: str, name: str, tie: str | None = None) -> DataFrame:
    """``df`` with the total ``amount`` of all rows before each row in its ``group``.

    Rows are ordered by a hash part of the ``order`` columns, then by these columns and ``tie``.
    Each part is summed by itself and starts at the total of the parts before it, so a
    group that holds most rows is still spread over many tasks.  ``df`` is read twice.
    """
    parts = max(1, -(-df.count() // ROWS_PER_PART))
    df = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sums = df.groupBy(group, "_part").agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col(group).alias("_group"), F.col("_part").alias("_at"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, "_part").orderBy(*order, *([tie] if tie else [])).rowsBetween(Window.unboundedPreceding, -1)
    own = df.withColumn("_before", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    joined = own.join(starts, own[group].eqNullSafe(starts["_group"]) & (own["_part"] == starts["_at"]))
    return joined.withColumn(name, F.col("_start") + F.col("_before")).drop("_part", "_before", "_start", "_group", "_at")
