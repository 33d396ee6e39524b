"""Mergeable summaries: quantiles, distinct counts, heavy hitters, exact medians.

Everything here aggregates partially on each task and merges small summaries,
so a group holding a third of all rows never has its rows gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative rank accuracy of quantile summaries (rank error at most n / accuracy).
QUANTILE_ACCURACY = 100_000
# Tasks over which an exact median spreads one group's rows.
GROUP_PARTS = 32
# Register width of distinct-count sketches (2^14 registers, about 0.8% error).
HLL_LG_K = 14


def distinct_estimate(column: str, lg_k: int = HLL_LG_K):
    """An aggregate estimating the distinct non-NULL values of ``column``.

    A mergeable HyperLogLog sketch: each task keeps 2^lg_k registers, so the
    estimate costs the same for a hot group as for a small one, and small
    counts are exact.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)), F.lit(0)).cast("long")


def exact_median(df: DataFrame, groups: Sequence[str], value: str, name: str = "median",
                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """The exact median of ``value`` per group: the middle value, or the mean of the two middle values.

    A quantile summary first brackets the middle ranks of each group; then only
    the counts of distinct values inside that narrow bracket (plus a count of
    values below it) are gathered, so the memory per group is bounded by the
    summary's accuracy rather than by the group's size.  NULL values and NULL
    group keys are left out.
    """
    groups = list(groups)
    eps = 2.0 / accuracy
    present = F.col(value).isNotNull()
    for g in groups:
        present = present & F.col(g).isNotNull()
    data = df.where(present)
    stats = data.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_rb_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_rb_b"),
    ).select(*groups, "_rb_n", F.col("_rb_b")[0].alias("_rb_lo"), F.col("_rb_b")[1].alias("_rb_hi"))
    # Rows are dealt out by value within a group, so a large group is joined by many tasks
    # and every total below is combined before it is shuffled.
    part = F.pmod(F.xxhash64(value), F.lit(GROUP_PARTS)).cast("int")
    spread = stats.withColumn("_rb_part", F.explode(F.sequence(F.lit(0), F.lit(GROUP_PARTS - 1))))
    joined = data.withColumn("_rb_part", part).join(spread, on=[*groups, "_rb_part"])
    v = F.col(value)
    below = joined.groupBy(*groups).agg(F.sum((v < F.col("_rb_lo")).cast("long")).alias("_rb_below"))
    inside = (joined.where((v >= F.col("_rb_lo")) & (v <= F.col("_rb_hi")))
              .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_rb_c")))
    upto = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (inside.join(below, on=groups).join(stats.select(*groups, "_rb_n"), on=groups)
           .withColumn("_rb_cum", F.col("_rb_below") + F.sum("_rb_c").over(upto)))
    k1 = F.floor((F.col("_rb_n") - 1) / 2)
    k2 = F.floor(F.col("_rb_n") / 2)
    mids = cum.groupBy(*groups).agg(
        F.min(F.when(F.col("_rb_cum") > k1, v)).alias("_rb_v1"),
        F.min(F.when(F.col("_rb_cum") > k2, v)).alias("_rb_v2"),
    )
    return mids.select(*groups, ((F.col("_rb_v1") + F.col("_rb_v2")) / 2).alias(name))


# Smallest share of rows that heavy_hitters finds.
MIN_SHARE = 2e-4


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with exact counts and shares.

    Candidates come from Spark's frequent-items summary (each task keeps at most
    about 1 / support counters and the summaries are merged in a tree), which
    returns every key at or above the support plus some false positives; only
    those few candidates are then counted exactly.
    """
    if min_share < MIN_SHARE:
        raise ValueError(f"min_share must be {MIN_SHARE} or more; smaller shares need more counters than a task should keep")
    support = min_share / 2.0
    candidates = df.select(key).stat.freqItems([key], support).first()[0]
    candidates = [c for c in candidates if c is not None]
    # One pass counts every candidate and, in the NULL group, all other rows, so
    # the total comes from the same scan.
    bucket = F.when(F.col(key).isin(candidates), F.col(key)).alias(key)
    counted = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("est_rows"))
    total = F.sum("est_rows").over(Window.partitionBy())
    return (counted.withColumn("_rb_total", total)
            .where(F.col(key).isNotNull() & (F.col("est_rows") >= F.lit(min_share) * F.col("_rb_total")))
            .select(key, "est_rows", (F.col("est_rows") / F.col("_rb_total")).alias("share")))
