"""Approximate reports for cheap dashboards at scale.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg`` per hashtag,
``approx_count_distinct`` per day), quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``, and heavy hitters the
mergeable Misra-Gries summaries of ``murmur.operators.sketches``.  Each keeps
per-partition state of fixed size, so the shuffle does not grow with the
number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.text import hashtags
from murmur.functions.timeparts import utc_date
from murmur.operators.sketches import heavy_hitters
from murmur.plans.inputs import current_posts
from murmur.plans.sentiment import english_topic_lines

# Size of a hashtag's distinct-count sketch, as the logarithm of its registers: the
# estimate must stay within 5%, which is over five standard deviations at 14.  Such a
# sketch grows with the accounts it has seen, so the many rare hashtags take little memory.
TAG_SKETCH_BITS = 14
# Relative standard deviation asked of the daily sketches, which must stay within 2% (four deviations).
DAILY_RSD = 0.005
# Accuracy of percentile_approx: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def _hashtag_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    return posts.select("user_id", F.explode(hashtags(F.col("text"))).alias("tag"))


def tag_reach_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hashtag: exact mentions and an estimate of distinct accounts."""
    rows = _hashtag_rows(spark, base_dir)
    return rows.groupBy("tag").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", TAG_SKETCH_BITS)).cast("double").alias("users_est"),
    )


def heavy_hitter_tags_approx(spark: SparkSession, base_dir: str, share: float = 0.001, slack: float = 0.0005) -> DataFrame:
    """Hashtags that may hold ``share`` of all hashtag occurrences."""
    rows = _hashtag_rows(spark, base_dir).select("tag")
    found = heavy_hitters(rows, "tag", share, slack)
    return found.select("tag", F.col("n_est").alias("mentions_est"))


def sentiment_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic: exact line count and approximate 10th/50th/90th percentile score."""
    lines = english_topic_lines(spark, base_dir)
    q = F.percentile_approx("compound", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    out = lines.groupBy("topic").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return out.select("topic", "lines", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90"))


def daily_distinct_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of posting: exact posts and an estimate of distinct accounts."""
    posts = current_posts(spark, base_dir).where(F.col("created_at").isNotNull())
    return posts.groupBy(utc_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("user_id", DAILY_RSD).cast("double").alias("users_est"),
    )
