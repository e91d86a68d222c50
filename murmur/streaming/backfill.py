"""Hashtag trends that start from the stored posts and go on live from the feed.

The first start counts the stored posts once and keeps, beside the counts, the ids of
the posts behind them.  Every later batch of the feed adds the posts that are not
among these ids.  A restart finds the stored counts and does not make them again, even
if the post table has grown meanwhile: its new posts have come through the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from murmur.functions.config import MAX_LITERAL_ROWS, fits_literal
from murmur.functions.text import tokens
from murmur.operators.mentions import Watchlist, explode_watch_mentions
from murmur.operators.ranking import top_k
from murmur.streaming.batches import complete_attempts, read_newest_batch, write_batch_attempt
from murmur.streaming.jobs import LIVE, run_id_for
from murmur.streaming.post_state import live_mention_changes, read_daily_counts, store_daily_counts

# Number of the report on the stored posts alone; those after the feed's batches count from 0.
BEFORE_FEED = -1
REPORT = "rank int, tag string, stored bigint, live bigint, mentions bigint"


def _keep_history(posts: DataFrame, watch: DataFrame, path: str, language: str) -> None:
    """Store ids and mention counts of the stored posts, unless an earlier start did."""
    spark = posts.sparkSession
    if not complete_attempts(spark, path + "/stored_ids"):
        write_batch_attempt(posts.select("post_id").distinct(), path + "/stored_ids", 0)
    if not complete_attempts(spark, path + "/stored_counts"):
        # Count the very posts whose ids are kept, should the table have grown since.
        known = posts.join(read_newest_batch(spark, path + "/stored_ids").select("post_id"), "post_id", "left_semi")
        spoken = known.where((F.col("lang") == language) & F.col("text").isNotNull()).select("text")
        counts = explode_watch_mentions(spoken, "text", watch).groupBy("tag").agg(F.count(F.lit(1)).alias("stored"))
        write_batch_attempt(counts, path + "/stored_counts", 0)


def start_backfilled_trends(
    feed: DataFrame,
    posts: DataFrame,
    watch: DataFrame,
    path: str,
    checkpoint: str,
    k: int = 10,
    language: str = "en",
    trigger: dict = LIVE,
) -> StreamingQuery:
    """Count watchlist mentions of ``posts`` (one row per post id) and then of the streamed ``feed``, each post once.

    At the first start and after every batch the top ``k`` is written under ``path``; read it with ``read_backfilled_trends``."""
    spark = posts.sparkSession
    _keep_history(posts, watch, path, language)
    stored = read_newest_batch(spark, path + "/stored_counts").select("tag", "stored")
    ids = read_newest_batch(spark, path + "/stored_ids").select("post_id")
    wanted = watch.select(F.lower("tag").alias("tag")).distinct()
    if fits_literal(wanted, MAX_LITERAL_ROWS):
        tags_of = Watchlist.from_table(wanted).matching
    else:  # every token is counted, and the report picks those on the list
        tags_of = lambda text: F.transform(tokens(text), F.lower)
    add = store_daily_counts(path + "/live")

    def report(batch_id: int) -> None:
        live = read_daily_counts(spark, path + "/live").join(wanted, "tag", "left_semi")
        counts = stored.join(live.select("tag", F.col("mentions").alias("live")), "tag", "full").na.fill(0, ["stored", "live"])
        counts = counts.select("tag", "stored", "live", (F.col("stored") + F.col("live")).alias("mentions"))
        write_batch_attempt(top_k(counts, k, [F.desc("mentions"), F.asc("tag")]), path + "/reports", batch_id)

    def sink(changes: DataFrame, batch_id: int) -> None:
        add(changes, batch_id)
        report(batch_id)

    if not complete_attempts(spark, path + "/reports"):
        report(BEFORE_FEED)
    return (
        live_mention_changes(feed, ids, tags_of, language)
        .writeStream.queryName(f"backfilled_trends_{run_id_for(checkpoint)}")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(sink)
        .start()
    )


def read_backfilled_trends(spark: SparkSession, path: str) -> DataFrame:
    """The newest report: (rank, tag, stored, live, mentions)."""
    return read_newest_batch(spark, path + "/reports", REPORT).drop("batch_id")
