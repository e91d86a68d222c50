"""Replaying a stored table as a stream in arrival order.

The file source reads the oldest files first.  ``stage_by_arrival`` writes a
table as ``FILES`` files per arrival bucket (a day, an hour, a tick) and gives
them modification times in bucket order, so a stream that takes that many files
at a time sees one bucket per micro-batch, in order, and every file of it in a
task of its own.  A row without content in each file keeps their number the same
in small buckets; ``read_staged`` leaves it out.  The staging is one distributed
write; only file metadata is touched on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "arrival_bucket"
PART = "arrival_part"
FILLER = "arrival_filler"
FILES = 16
# Modification time of the first bucket's file (ms since the epoch); later
# buckets follow one second apart.
BASE_MTIME_MS = 1_000_000_000_000


def stage_by_arrival(df: DataFrame, time_col: str, path: str, bucket_seconds: int = 86400) -> int:
    """Write ``df`` under ``path``, ``FILES`` files per arrival bucket; returns the
    number of buckets."""
    bucket = (F.unix_seconds(F.col(time_col)) / F.lit(bucket_seconds)).cast("long")
    part = F.pmod(F.xxhash64(*df.columns), F.lit(FILES)).cast("int")
    rows = df.withColumn(BUCKET, bucket).withColumn(PART, part).withColumn(FILLER, F.lit(False))
    parts = F.explode(F.sequence(F.lit(0), F.lit(FILES - 1))).alias(PART)
    fillers = df.select(bucket.alias(BUCKET)).distinct().select(BUCKET, parts, F.lit(True).alias(FILLER))
    staged = rows.unionByName(fillers, allowMissingColumns=True)
    staged.repartition(BUCKET, PART).write.partitionBy(BUCKET, PART).parquet(path)
    return _order_files(df.sparkSession, path)


def _order_files(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    buckets = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(BUCKET + "="):
            buckets.append((int(name.split("=", 1)[1]), status.getPath()))
    buckets.sort()
    for i, (_, folder) in enumerate(buckets):
        for part in fs.listStatus(folder):
            for f in fs.listStatus(part.getPath()):
                if f.getPath().getName().endswith(".parquet"):
                    fs.setTimes(f.getPath(), BASE_MTIME_MS + i * 1000, -1)
    return len(buckets)


def read_staged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stream a staged table one bucket per micro-batch."""
    added = [T.StructField(FILLER, T.BooleanType()), T.StructField(BUCKET, T.LongType()), T.StructField(PART, T.IntegerType())]
    files = spark.readStream.schema(T.StructType(list(schema.fields) + added)).option("maxFilesPerTrigger", FILES).parquet(path)
    return files.where(~F.col(FILLER)).drop(FILLER, PART)
