"""Top-k reports.

``top_k`` plans as ``TakeOrderedAndProject``: each task keeps its own k best
rows and only those reach the final merge.  ``top_k_per_group`` filters a
``row_number`` window at k, which Spark turns into a partial
``WindowGroupLimit`` before the shuffle, so a large group ships at most k
rows per task instead of all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column first."""
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """Up to ``k`` rows per group by ``order``, numbered from 1 in ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    numbered = df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)
    return numbered.select(*group, rank, *[c for c in df.columns if c not in group])
