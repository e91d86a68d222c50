"""Sentiment lexicons from tab-separated files.

Published lexicons come as one line per word: the word, its mean valence and
further statistics.  A line without a usable valence is set aside with its
reason instead of ending the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the file or folder as (value, token, valence, reason).

    The first field is the token, taken as it stands; the second its valence;
    others are ignored.  ``reason`` is null for good lines, else
    ``missing_valence`` or ``not_a_number`` (infinite values included)."""
    fields = F.split("value", "\t")
    number = F.get(fields, F.lit(1))
    valence = F.when(number.rlike(_NUMBER), F.expr("try_cast(split(value, '\t')[1] AS double)"))
    valence = F.when(F.abs(valence) < float("inf"), valence)
    reason = F.when(F.size(fields) < 2, "missing_valence").when(valence.isNull(), "not_a_number")
    lines = spark.read.text(path)
    return lines.select("value", F.get(fields, F.lit(0)).alias("token"), valence.alias("valence"), reason.alias("reason"))


def load_lexicon(spark: SparkSession, path: str, table_path: str, rejected_path: str) -> DataFrame:
    """Load a lexicon file into the table at ``table_path``, and its bad lines into the one at ``rejected_path``.

    Returns the stored (token, valence) rows, one per good line."""
    lines = read_lexicon_file(spark, path)
    lines.where(F.col("reason").isNotNull()).select("value", "reason").write.parquet(rejected_path)
    lines.where(F.col("reason").isNull()).select("token", "valence").write.parquet(table_path)
    return spark.read.schema("token string, valence double").parquet(table_path)
