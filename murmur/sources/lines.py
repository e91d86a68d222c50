"""Line sources: the text stream the counting jobs read.

Every source yields one string column ``line``.  A socket source serves live
demos but cannot replay after a failure; text and Parquet folders are
replayable and scale out with the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines written to a TCP socket, as a stream (not replayable)."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.col("value").alias("line"))


def text_lines(spark: SparkSession, path: str, streaming: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files in a folder, as a stream or a batch table."""
    if not streaming:
        return spark.read.text(path).select(F.col("value").alias("line"))
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(F.col("value").alias("line"))
