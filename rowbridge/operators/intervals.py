"""Joins on time intervals without comparing every row with every other.

Time is cut into bins of equal width.  Each row stands in the bins that its interval touches, so
an overlap becomes a plain equality of bins, checked exactly afterwards.  Intervals include their
start and exclude their end; those that are empty or have a null bound match nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowbridge.functions.timeutil import floor_div

DAY = 86_400_000_000
BIN = "_rb_bin"


def _binned(df: DataFrame, start: Column, end: Column, width: int) -> DataFrame:
    first, last = (floor_div(F.unix_micros(start), width), floor_div(F.unix_micros(end) - 1, width))
    return df.where(start < end).withColumn(BIN, F.explode(F.sequence(first, last)))


def overlap_join(left: DataFrame, right: DataFrame, left_span: tuple[str, str], right_span: tuple[str, str], width: int = DAY) -> DataFrame:
    """All pairs of rows whose intervals overlap, each once.

    The column names of both sides must differ.  ``width`` (microseconds) should be near the
    usual length of the longer intervals: a pair meets in every bin that both touch and is kept
    in the one where the later of the two starts.
    """
    (a, b), (c, d) = (tuple(map(F.col, span)) for span in (left_span, right_span))
    pairs = _binned(left, a, b, width).join(_binned(right, c, d, width), BIN)
    return pairs.where((a < d) & (c < b) & (F.col(BIN) == floor_div(F.unix_micros(F.greatest(a, c)), width))).drop(BIN)


def aggregate_at(points: DataFrame, at: str, intervals: DataFrame, span: tuple[str, str], values: dict[str, tuple[str, Column]], width: int = DAY) -> DataFrame:
    """Aggregates over the intervals that hold each distinct instant ``at`` of ``points``.

    ``values`` names each result with its function (``sum``, ``min`` or ``max``) and what it runs
    over.  Intervals that cover a whole bin are aggregated once for all instants in it, so only
    their ends are compared with single instants, however long they are.
    """
    def combined(columns: dict[str, Column]) -> list[Column]:
        return [getattr(F, values[name][0])(c).alias(name) for name, c in columns.items()]

    again = {name: F.col(name) for name in values}
    (start, end), instant = map(F.col, span), F.col(at)
    instants = points.select(at).where(instant.isNotNull()).distinct().withColumn(BIN, floor_div(F.unix_micros(instant), width))
    rows = intervals.select(start.alias("_rb_start"), end.alias("_rb_end"), *[c.alias(name) for name, (_, c) in values.items()])
    start, end = F.col("_rb_start"), F.col("_rb_end")
    binned = _binned(rows, start, end, width)
    whole = (F.unix_micros(start) <= F.col(BIN) * width) & (F.unix_micros(end) >= (F.col(BIN) + 1) * width)
    through = binned.where(whole).groupBy(BIN).agg(*combined(again)).join(instants, BIN)
    ends = binned.where(~whole).join(instants, BIN).where((start <= instant) & (instant < end))
    nothing = instants.select(at, *[F.lit(None).alias(name) for name in values])
    parts = [df.select(at, *values) for df in (through, ends)]
    return reduce(DataFrame.unionByName, [*parts, nothing]).groupBy(at).agg(*combined(again))
