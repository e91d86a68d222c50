"""Both counting jobs live from one feed, and what a dashboard reads of them.

The feed is taken in once: a single query parses every message, turns it into text
lines, or sets it aside with its reason, and appends both to one table.  The
counting jobs stream the lines from there, each with its own state, so either can
stop, fall behind or restart without the other.  After every batch a job publishes
its whole report, which replaces the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.functions.sentiment import Lexicon
from murmur.functions.text import split_lines
from murmur.functions.topics import TopicDictionary
from murmur.sources import feed as fd
from murmur.streaming.batches import read_newest_batch
from murmur.streaming.jobs import LIVE, start_topic_sentiment, start_trends
from murmur.streaming.sinks import table_publisher

JOBS = ("trends", "sentiment")
LINE, REJECTED = "line", "rejected"
INTAKE = "received_at timestamp, line string, value string, reason string, kind string"
PUBLISHED = "labels string, data string"


def taken_in(feed: DataFrame) -> DataFrame:
    """Every line of accepted messages and every rejected message with its reason, told apart by ``kind``."""
    text = F.variant_get(F.col("__v"), "$.text", "string")
    nothing = F.lit(None).cast("string")
    row = lambda kind, line, value, reason: F.struct(
        line.alias("line"), value.alias("value"), reason.alias("reason"), F.lit(kind).alias("kind")
    )
    lines = F.transform(split_lines(text), lambda line: row(LINE, line, nothing, nothing))
    aside = F.array(row(REJECTED, nothing, F.col("value"), F.col("reason")))
    return fd.classify(feed).select("received_at", F.inline(F.when(F.col("reason") == fd.ACCEPTED, lines).otherwise(aside)))


def start_intake(feed: DataFrame, path: str, checkpoint: str, trigger: dict = LIVE) -> StreamingQuery:
    """Append each message of the feed once to the table at ``path``, partitioned by ``kind``."""
    writer = taken_in(feed).writeStream.format("parquet").partitionBy("kind").option("path", path)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _make_folder(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def start_dashboard(
    feed: DataFrame,
    watch: DataFrame,
    dictionary: TopicDictionary,
    lex: Lexicon,
    root: str,
    trigger: dict = LIVE,
    console: bool = True,
    files_per_trigger: int = 1000,
) -> list[StreamingQuery]:
    """Start the intake and both counting jobs under ``root``, in this order; starting again there resumes all three.

    ``files_per_trigger`` bounds what a counting job takes at a time after it fell behind."""
    spark = feed.sparkSession
    _make_folder(spark, root + "/intake")
    intake = start_intake(feed, root + "/intake", root + "/checkpoint/intake", trigger)

    def lines() -> DataFrame:
        stored = spark.readStream.schema(INTAKE).option("maxFilesPerTrigger", files_per_trigger).parquet(root + "/intake")
        return stored.where(F.col("kind") == LINE).select("line")

    places = {job: (f"{root}/snapshots/{job}", f"{root}/checkpoint/{job}") for job in JOBS}
    options = lambda job: {"trigger": trigger, "console": console, "publisher": table_publisher(spark, f"{root}/published/{job}")}
    trends = start_trends(lines(), watch, *places["trends"], **options("trends"))
    sentiment = start_topic_sentiment(lines(), dictionary, lex, *places["sentiment"], by_count=True, **options("sentiment"))
    return [intake, trends, sentiment]


def read_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The last report that each job published: (job, labels, data); two empty lists before the first."""
    found = None
    for job in JOBS:
        newest = read_newest_batch(spark, f"{root}/published/{job}", PUBLISHED)
        lists = newest.select(
            F.from_json("labels", "array<string>").alias("labels"), F.from_json("data", "array<bigint>").alias("data")
        )
        # One row even where nothing was published yet.
        row = lists.agg(F.first("labels").alias("labels"), F.first("data").alias("data")).select(
            F.lit(job).alias("job"),
            F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
            F.coalesce("data", F.array().cast("array<bigint>")).alias("data"),
        )
        found = row if found is None else found.unionByName(row)
    return found
