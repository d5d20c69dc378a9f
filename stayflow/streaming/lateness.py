"""Exact per-record lateness over a stream read in landing order.

A record is late when its event time lies more than the allowed lateness
before the greatest valid event time among records landed before it
(smaller ``source_seq``). Spark's watermark is only advanced between
micro-batches, so this rule is evaluated explicitly: within a batch the
running maximum is a prefix maximum over ``source_seq``, carried across
batches as one timestamp of state.

The prefix maximum is computed as a parallel scan: rows are cut into at
most ``buckets`` contiguous ``source_seq`` ranges, each range's maximum is
taken by an aggregate, the (small, bounded) table of range maxima gets its
own prefix maximum, and each row combines that with the maximum of the
earlier rows of its own range, found by a window partitioned by range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.times import whole_days_between

DEFAULT_LATENESS = dt.timedelta(days=30)
MAX_BUCKETS = 4096


def prior_maximum(rows: DataFrame, seq: str, ts: str, carried: int | None,
                  buckets: int = MAX_BUCKETS) -> DataFrame:
    """Add ``max_before``: the greatest ``ts`` among rows with a smaller ``seq``.

    ``carried`` is the greatest time of earlier batches, in epoch
    microseconds. Rows must be unique in ``seq``.
    """
    bounds = rows.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi")).first()
    carried_col = (F.timestamp_micros(F.lit(carried)) if carried is not None
                   else F.lit(None).cast("timestamp"))
    if bounds is None or bounds.lo is None:
        return rows.withColumn("max_before", carried_col)
    width = max(1, -(-(int(bounds.hi) - int(bounds.lo) + 1) // buckets))
    bucketed = rows.withColumn("__bucket", F.floor((F.col(seq) - F.lit(int(bounds.lo))) / F.lit(width)))
    range_max = bucketed.groupBy("__bucket").agg(F.max(ts).alias("__range_max"))
    before_range = range_max.select(
        "__bucket",
        F.max("__range_max").over(
            Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("__before_range"),
    )
    # At most ``buckets`` rows: a bounded broadcast.
    joined = bucketed.join(F.broadcast(before_range), "__bucket", "left")
    in_range = F.max(ts).over(
        Window.partitionBy("__bucket").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1))
    out = joined.withColumn("__before_in_range", in_range)
    return out.withColumn(
        "max_before", F.greatest(carried_col, F.col("__before_range"), F.col("__before_in_range"))
    ).drop("__bucket", "__before_range", "__before_in_range")


def is_late(ts: str, max_before: str = "max_before",
            lateness: dt.timedelta = DEFAULT_LATENESS) -> Column:
    seconds = int(lateness.total_seconds())
    limit = F.col(max_before) - F.make_interval(secs=F.lit(seconds))
    return F.coalesce(F.col(ts).isNotNull() & (F.col(ts) < limit), F.lit(False))


def lag_days(ts: str, max_before: str = "max_before") -> Column:
    return whole_days_between(ts, max_before)


def batch_maximum(rows: DataFrame, ts: str, carried: int | None) -> int | None:
    """Greatest time (epoch microseconds) of the carried value and the batch."""
    row = rows.agg(F.max(F.unix_micros(F.col(ts))).alias("m")).first()
    values = [v for v in (carried, row.m if row else None) if v is not None]
    return int(max(values)) if values else None
