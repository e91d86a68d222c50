"""Mergeable frequency summaries.

``heavy_hitters`` finds every key holding at least a given share of all
occurrences without a full per-key aggregation.  Each partition reduces its
keys to a Misra-Gries summary of at most ``k`` counters (count exactly,
then subtract the (k+1)-th largest count and drop what falls to zero);
summaries are summed per key across partitions and pruned once more
(Agarwal et al., "Mergeable Summaries", PODS 2012).  Every estimate is at
most the true count and at least the true count minus T/(k+1), T being the
number of occurrences, and only k counters per partition are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _partition_summary(k: int, key: str):
    """The per-partition step.  It refers to nothing but pandas, so it is
    shipped to the Python workers by value."""

    def summarise(batches):
        import pandas as pd

        def prune(counts):
            if len(counts) <= k:
                return counts
            cut = counts.nlargest(k + 1).iloc[-1]
            return counts[counts > cut] - cut

        total = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[key].value_counts()
            total = total.add(counts, fill_value=0) if len(total) else counts
            if len(total) > 4 * k:
                total = prune(total)
        total = prune(total)
        yield pd.DataFrame({key: total.index.astype(str), "n": total.to_numpy(dtype="int64")})

    return summarise


def heavy_hitters(df: DataFrame, key: str, share: float, slack: float) -> DataFrame:
    """Keys of ``df[key]`` that may hold ``share`` of all rows, with estimates.

    Reports every key whose true count is at least ``share * T`` and none
    below ``(share - slack) * T``; estimates are within ``slack * T``.
    Columns: key, n_est."""
    k = math.ceil(1.0 / slack)
    keys = df.select(F.col(key).cast("string").alias(key)).where(F.col(key).isNotNull())
    total = keys.count()
    summaries = keys.mapInPandas(_partition_summary(k, key), schema=f"{key} string, n long")
    # Summed summaries under-count each key by at most T/(k+1) < slack * T.
    merged = summaries.groupBy(key).agg(F.sum("n").alias("n"))
    floor = (share - slack) * total
    return merged.where(F.col("n") >= F.lit(floor)).select(key, F.col("n").cast("double").alias("n_est"))
