"""Grouped statistics, rates, shares, rolling frames, grids and top-k.

Each operator is a thin composition of native aggregates and windows. Group
outputs of the reports are small (types x categories x months), so windows
without a partition key only ever run over such aggregates, never over the
event rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.rounding import percent_1, round_half_up_1


def grouped_stats(df: DataFrame, keys: Sequence[str], value: str, *, count_name: str,
                  mean_name: str | None = None, min_name: str | None = None,
                  max_name: str | None = None, min_count: int | None = None,
                  stat_type: str | None = None) -> DataFrame:
    """COUNT(*), a rounded mean (halves away from zero), MIN and MAX per group.

    Groups smaller than ``min_count`` are removed. ``stat_type`` casts MIN
    and MAX (e.g. to ``double``).
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias(count_name)]
    if mean_name:
        aggs.append(round_half_up_1(F.avg(value)).alias(mean_name))
    if min_name:
        m = F.min(value)
        aggs.append((m.cast(stat_type) if stat_type else m).alias(min_name))
    if max_name:
        m = F.max(value)
        aggs.append((m.cast(stat_type) if stat_type else m).alias(max_name))
    out = df.groupBy(*keys).agg(*aggs)
    if min_count is not None:
        out = out.where(F.col(count_name) >= min_count)
    return out


def conditional_rate(df: DataFrame, keys: Sequence[str], condition: Column, *,
                     total_name: str, hits_name: str, rate_name: str) -> DataFrame:
    """Rows, rows meeting ``condition`` and their percentage per group."""
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(total_name),
        F.count_if(F.coalesce(condition, F.lit(False))).alias(hits_name),
    )
    return out.withColumn(rate_name, percent_1(hits_name, total_name))


def share_of_group(df: DataFrame, value: str, group: Sequence[str], name: str) -> DataFrame:
    """100 x value / (sum of value over its group), to one decimal."""
    total = F.sum(value).over(Window.partitionBy(*group))
    return df.withColumn(name, percent_1(F.col(value), total))


def trailing_rows(df: DataFrame, value: str, partition: Sequence[str], order: Sequence[str],
                  name: str, rows: int = 3, agg: str = "sum") -> DataFrame:
    """Aggregate of ``value`` over the row and up to ``rows - 1`` rows before it."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(-(rows - 1), 0)
    fn = {"sum": F.sum, "avg": F.avg, "mean": F.avg, "min": F.min, "max": F.max}[agg]
    return df.withColumn(name, fn(value).over(w))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under a total order (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def last_k(df: DataFrame, order_col: str, k: int) -> DataFrame:
    """The last ``k`` rows by ``order_col``, kept in ascending order."""
    return df.orderBy(F.desc(order_col)).limit(k).orderBy(order_col)


def pivot_fill(df: DataFrame, index: str, column: str, value: str, values: Sequence[str]) -> DataFrame:
    """Pivot with fixed column values, averaging ``value``, empty cells 0."""
    out = df.groupBy(index).pivot(column, list(values)).agg(F.avg(value))
    return out.na.fill(0.0, subset=list(values))
