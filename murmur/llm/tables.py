"""Intermediate tables and column names shared by the corpus operators."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.session import scratch_root

# A longest run of characters other than space, \t, \n, \v, \f and \r.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    What follows starts from the files, so it neither repeats the work nor
    loses it with an executor."""
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted column names, each altered until ``df`` has no such column."""
    taken, names = {c.lower() for c in df.columns}, []
    for name in wanted:
        free = next(n for k in itertools.count() if (n := f"{name}_{k}" if k else name).lower() not in taken)
        taken.add(free.lower())
        names.append(free)
    return names


def in_fold(id_column: str, folds: int) -> Column:
    """Whether the checksum of the id's text falls into the held-out fold 0; a null id never does."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == 0, F.lit(False))
