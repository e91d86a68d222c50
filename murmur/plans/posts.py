"""Account, language, place and repost jobs over current stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.text import clean_text
from murmur.functions.timeparts import utc_date, utc_hour
from murmur.operators.ranking import top_k
from murmur.operators.sessions import gap_sessions
from murmur.plans.inputs import CLEAN_SQL, CURRENT_POSTS_CTE, current_posts
from murmur.sources.tables import read_table

# Default box of posts_in_bounding_box: longitude and latitude ranges.
DEFAULT_BOX = (-130.0, 100.0, -20.0, 50.0)


def current_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current copy per post id."""
    return current_posts(spark, base_dir)


def posts_in_bounding_box(
    spark: SparkSession,
    base_dir: str,
    lon_min: float = DEFAULT_BOX[0],
    lon_max: float = DEFAULT_BOX[1],
    lat_min: float = DEFAULT_BOX[2],
    lat_max: float = DEFAULT_BOX[3],
) -> DataFrame:
    posts = current_posts(spark, base_dir)
    inside = posts.where(
        F.col("place").isNotNull()
        & F.col("place.lon").between(lon_min, lon_max)
        & F.col("place.lat").between(lat_min, lat_max)
    )
    return inside.select("post_id", "place.lon", "place.lat", "place.country_code")


def top_posting_accounts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with most current posts and their share of all posts."""
    posts = current_posts(spark, base_dir)
    per_user = posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.max(F.struct("created_at", "post_id", "screen_name")).alias("latest"),
    )
    total = posts.select(F.count(F.lit(1))).scalar()
    best = top_k(per_user, k, [F.desc("posts"), F.asc("user_id")])
    return best.select(
        "rank", "user_id", F.col("latest.screen_name").alias("screen_name"), "posts", (F.col("posts") / total).alias("share")
    )


def most_retweeted_posts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` originals with most reposts, and whether the original is stored."""
    posts = current_posts(spark, base_dir)
    counts = (
        posts.where(F.col("retweet_of").isNotNull())
        .groupBy("retweet_of")
        .agg(F.count(F.lit(1)).alias("retweets"))
    )
    best = top_k(counts, k, [F.desc("retweets"), F.asc("retweet_of")])
    # Only k originals survive the ranking (k is the size bound), so they are
    # broadcast to probe the stored ids, and the flag is attached.
    stored = read_table(spark, base_dir, "statuses").select(F.col("post_id").alias("retweet_of"))
    found = stored.join(F.broadcast(best.select("retweet_of")), "retweet_of", "left_semi").distinct()
    flagged = best.join(F.broadcast(found.withColumn("found", F.lit(True))), "retweet_of", "left")
    return flagged.select(
        "rank", "retweet_of", "retweets", F.coalesce("found", F.lit(False)).alias("original_present")
    ).orderBy("rank")


def duplicate_text_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned texts posted by two or more accounts."""
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    cleaned = posts.select("post_id", "user_id", clean_text(F.col("text")).alias("clean")).where(F.col("clean") != "")
    # Two-level aggregation keeps a hot text (an automated account) from
    # carrying a distinct set: per (clean, user) first, then per clean.
    per_user = cleaned.groupBy("clean", "user_id").agg(F.count(F.lit(1)).alias("posts"))
    out = per_user.groupBy("clean").agg(F.sum("posts").cast("bigint").alias("posts"), F.count(F.lit(1)).alias("users"))
    return out.where(F.col("users") >= 2)


def user_posting_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each account: posts separated by under ``gap_minutes``."""
    posts = current_posts(spark, base_dir).where(F.col("created_at").isNotNull()).select("user_id", "created_at")
    sessions = gap_sessions(posts, "user_id", "created_at", gap_minutes * 60)
    return sessions.select("user_id", "session_start", "session_end", F.col("rows").alias("posts"))


def hourly_active_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = current_posts(spark, base_dir).where(F.col("created_at").isNotNull())
    per_user = posts.groupBy(utc_hour("created_at").alias("hour"), "user_id").agg(F.count(F.lit(1)).alias("posts"))
    return per_user.groupBy("hour").agg(F.sum("posts").cast("bigint").alias("posts"), F.count(F.lit(1)).alias("users"))


def screen_name_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts seen under two or more handles, handles in order of first use."""
    posts = current_posts(spark, base_dir).where(F.col("created_at").isNotNull())
    firsts = posts.groupBy("user_id", "screen_name").agg(F.min("created_at").alias("first_used"))
    per_user = firsts.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("first_used", "screen_name"))).alias("uses")
    )
    multi = per_user.where(F.size("uses") >= 2)
    return multi.select(
        "user_id",
        F.transform("uses", lambda u: u["screen_name"]).alias("names"),
        F.col("uses")[1]["first_used"].alias("first_change"),
    )


def posts_per_language_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = current_posts(spark, base_dir).where(F.col("created_at").isNotNull())
    per = posts.groupBy(utc_date("created_at").alias("day"), "lang").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("day")
    return per.withColumn("share", F.col("posts") / F.sum("posts").over(w))


# -- SQL statements of the same results, for checking against DuckDB --------

CURRENT_STATUSES_SQL = "WITH " + CURRENT_POSTS_CTE + "\nSELECT * FROM cur"

POSTS_IN_BOX_SQL = "WITH " + CURRENT_POSTS_CTE + """
SELECT post_id, place.lon AS lon, place.lat AS lat, place.country_code AS country_code FROM cur
WHERE place IS NOT NULL AND place.lon BETWEEN -130 AND 100 AND place.lat BETWEEN -20 AND 50"""

TOP_POSTING_ACCOUNTS_SQL = "WITH " + CURRENT_POSTS_CTE + """,
per AS (SELECT user_id, count(*) AS posts, arg_max(screen_name, (created_at, post_id)) AS screen_name FROM cur GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank, user_id, screen_name, posts,
       posts / (SELECT count(*) FROM cur) AS share
FROM per ORDER BY rank LIMIT 10"""

MOST_REPOSTED_ORIGINALS_SQL = "WITH " + CURRENT_POSTS_CTE + """,
per AS (SELECT retweet_of, count(DISTINCT post_id) AS retweets FROM cur WHERE retweet_of IS NOT NULL GROUP BY retweet_of)
SELECT CAST(row_number() OVER (ORDER BY retweets DESC, retweet_of) AS INTEGER) AS rank, retweet_of, retweets,
       retweet_of IN (SELECT post_id FROM statuses) AS original_present
FROM per ORDER BY rank LIMIT 10"""

SHARED_CLEAN_TEXTS_SQL = "WITH " + CURRENT_POSTS_CTE + """,
c AS (SELECT post_id, user_id, """ + CLEAN_SQL.format(x="text") + """ AS clean FROM cur WHERE text IS NOT NULL)
SELECT clean, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS users FROM c
WHERE clean <> '' GROUP BY clean HAVING count(DISTINCT user_id) >= 2"""

POSTING_SESSIONS_SQL = "WITH " + CURRENT_POSTS_CTE + """,
g AS (SELECT user_id, created_at,
             CASE WHEN lag(created_at) OVER w IS NULL OR created_at - lag(created_at) OVER w >= INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS new
      FROM cur WHERE created_at IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY created_at)),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS posts
FROM s GROUP BY user_id, sid"""

HOURLY_ACTIVE_ACCOUNTS_SQL = "WITH " + CURRENT_POSTS_CTE + """
SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour, count(DISTINCT post_id) AS posts,
       count(DISTINCT user_id) AS users
FROM cur WHERE created_at IS NOT NULL GROUP BY 1"""

HANDLE_CHANGES_SQL = "WITH " + CURRENT_POSTS_CTE + """,
firsts AS (SELECT user_id, screen_name, min(created_at) AS first_used FROM cur WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT user_id, list(screen_name ORDER BY first_used, screen_name) AS names,
       list(first_used ORDER BY first_used, screen_name)[2] AS first_change
FROM firsts GROUP BY user_id HAVING count(*) >= 2"""

DAILY_LANGUAGE_SHARE_SQL = "WITH " + CURRENT_POSTS_CTE + """,
per AS (SELECT CAST(to_timestamp(floor(epoch(created_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
               lang, count(*) AS posts
        FROM cur WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT day, lang, posts, posts / sum(posts) OVER (PARTITION BY day) AS share FROM per"""
