"""Schemas and readers for the stored tables.

Tables live as ``<base>/<name>.parquet``.  Batch readers let Parquet supply
the schema (so column pruning and filter pushdown reach the scan); streaming
readers always declare it, as file streams must.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACE = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]
)

STATUSES = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("full_text", T.StringType()),
        T.StructField("retweet_of", T.LongType()),
        T.StructField("reply_to", T.LongType()),
        T.StructField("place", PLACE),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

FEED_RAW = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

RELAY_LINES = T.StructType(
    [
        T.StructField("tick", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

COUNT_SNAPSHOTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("label", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)

WATCH_TAGS = T.StructType([T.StructField("tag", T.StringType())])

TOPIC_TERMS = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("term", T.StringType()),
    ]
)

LEXICON = T.StructType(
    [T.StructField("token", T.StringType()), T.StructField("valence", T.DoubleType())]
)

MODIFIERS = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

SCHEMAS = {
    "statuses": STATUSES,
    "feed_raw": FEED_RAW,
    "relay_lines": RELAY_LINES,
    "count_snapshots": COUNT_SNAPSHOTS,
    "watch_tags": WATCH_TAGS,
    "topic_terms": TOPIC_TERMS,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` split across every core when its scan yields fewer partitions.

    Large tables come as many file splits and pass through unchanged; a
    table stored as a single row group is read by one task, so heavy per-row
    text work on it is spread first.  Rows are hash-partitioned on all
    columns, which is deterministic when a task is retried."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not df.isStreaming and df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *[F.col(c) for c in df.columns])


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of one stored table with its declared schema.

    A table stored as a folder is watched for new files.  A table stored as
    a single file is streamed through a glob that matches exactly that file,
    since the file source only accepts folders and patterns."""
    path = table_path(base_dir, name)
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
