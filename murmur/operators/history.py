"""Running totals over time buckets, with empty buckets filled.

A running count as a sequence of snapshots is recomputed from stored rows:
aggregate per (key, bucket), lay every key over every bucket of the observed
range, and take a cumulative sum per key.  The bucket range comes from two
scalar subqueries (first and last bucket), and ``sequence`` generates the
buckets per key, so there is no cross join.  The cumulative window is
partitioned by key; each partition holds one row per bucket, which is bounded
by the time range rather than by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def filled_running_totals(
    counts: DataFrame,
    keys: list[str],
    bucket: str,
    value: str,
    first: Column,
    last: Column,
    step: Column,
    total: str = "total",
) -> DataFrame:
    """Every key of ``counts`` over every bucket from ``first`` to ``last``.

    ``counts`` holds (keys..., bucket, value) with one row per key and
    bucket; ``first``/``last`` are scalar columns bounding the range and
    ``step`` is the bucket width.  Missing buckets get value 0; ``total`` is
    the cumulative sum of ``value`` per key in bucket order.
    """
    grid = (
        counts.select(*keys)
        .distinct()
        .withColumn(bucket, F.explode(F.sequence(first, last, step)))
    )
    filled = grid.join(counts, keys + [bucket], "left").withColumn(
        value, F.coalesce(F.col(value), F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn(total, F.sum(value).over(w).cast("bigint"))
