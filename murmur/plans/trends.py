"""Hashtag trend jobs over stored posts and the relay line stream.

All of them share one counting rule: tokens are the space-separated pieces
of a line, punctuation attached, and every occurrence counts.  Watchlist jobs
compare lower-cased tokens with the lower-cased watch tags; hashtag jobs take
tokens starting with ``#`` (``hashtags``) or containing ``#``
(``hash_tokens``).  Aggregations run on the exploded tag rows with map-side
partial aggregation, so a hot tag or a prolific account is collapsed before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.text import hash_tokens, hashtags, is_hashtag, mention_handles, tokens
from murmur.functions.timeparts import utc_date, utc_hour
from murmur.operators.history import filled_running_totals
from murmur.operators.mentions import explode_watch_mentions
from murmur.operators.ranking import top_k, top_k_per_group
from murmur.plans.inputs import CURRENT_TOKENS_CTE, current_posts, english_posts, topic_dictionary, watch_tags
from murmur.sources.tables import read_table, spread

def by_mentions() -> list:
    """Report order: most mentions first, ties by tag."""
    return [F.desc("mentions"), F.asc("tag")]


def hashtag_trends_batch(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` watchlist hashtags by mentions in current English posts."""
    posts = english_posts(spark, base_dir).select("text")
    mentions = explode_watch_mentions(posts, "text", watch_tags(spark, base_dir))
    counts = mentions.groupBy("tag").agg(F.count(F.lit(1)).alias("mentions"))
    return top_k(counts, k, by_mentions())


def hashtag_trends_by_language(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` watchlist hashtags within each post language (null is a group)."""
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull()).select("lang", "text")
    mentions = explode_watch_mentions(posts, "text", watch_tags(spark, base_dir))
    counts = mentions.groupBy("lang", "tag").agg(F.count(F.lit(1)).alias("mentions"))
    return top_k_per_group(counts, ["lang"], k, by_mentions())


def country_tag_trends(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` watchlist hashtags per country of the tagged place."""
    posts = (
        current_posts(spark, base_dir)
        .where(F.col("text").isNotNull() & F.col("place.country_code").isNotNull())
        .select(F.col("place.country_code").alias("country_code"), "text")
    )
    mentions = explode_watch_mentions(posts, "text", watch_tags(spark, base_dir))
    counts = mentions.groupBy("country_code", "tag").agg(F.count(F.lit(1)).alias("mentions"))
    return top_k_per_group(counts, ["country_code"], k, by_mentions())


def _watch_mentions_by_post(spark: SparkSession, base_dir: str, english: bool) -> DataFrame:
    """(tag, post_id, user_id, retweet_of, mentions) per post with watch mentions."""
    posts = english_posts(spark, base_dir) if english else current_posts(spark, base_dir).where(F.col("text").isNotNull())
    posts = posts.select("post_id", "user_id", "retweet_of", "text")
    mentions = explode_watch_mentions(posts, "text", watch_tags(spark, base_dir))
    return mentions.groupBy("tag", "post_id", "user_id", "retweet_of").agg(F.count(F.lit(1)).alias("mentions"))


def tag_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions, posts and distinct accounts per watchlist hashtag."""
    per_post = _watch_mentions_by_post(spark, base_dir, english=False)
    per_user = per_post.groupBy("tag", "user_id").agg(
        F.sum("mentions").alias("mentions"), F.count(F.lit(1)).alias("posts")
    )
    return per_user.groupBy("tag").agg(
        F.sum("mentions").cast("bigint").alias("mentions"),
        F.sum("posts").cast("bigint").alias("posts"),
        F.count("user_id").cast("bigint").alias("users"),
    )


def retweet_share_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each watchlist hashtag's English mentions that sit in retweets."""
    per_post = _watch_mentions_by_post(spark, base_dir, english=True)
    out = per_post.groupBy("tag").agg(
        F.sum("mentions").cast("bigint").alias("mentions"),
        F.sum(F.when(F.col("retweet_of").isNotNull(), F.col("mentions")).otherwise(0)).cast("bigint").alias("in_retweets"),
    )
    return out.withColumn("share", F.col("in_retweets") / F.col("mentions"))


def tag_top_posters(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Per watchlist hashtag, the ``k`` accounts mentioning it most."""
    per_post = _watch_mentions_by_post(spark, base_dir, english=False)
    per_user = per_post.groupBy("tag", "user_id").agg(F.sum("mentions").cast("bigint").alias("mentions"))
    totals = per_user.groupBy("tag").agg(F.sum("mentions").alias("tag_mentions"))
    best = top_k_per_group(per_user, ["tag"], k, [F.desc("mentions"), F.asc("user_id")])
    # One row per watch tag; adaptive execution broadcasts it once the
    # aggregate's measured size is known.
    joined = best.join(totals, "tag")
    return joined.select("tag", "rank", "user_id", "mentions", (F.col("mentions") / F.col("tag_mentions")).alias("share"))


def hourly_watch_counts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(tag, hour, mentions) for English posts, and the first and last hour
    of those posts (mentions or not)."""
    posts = english_posts(spark, base_dir).where(F.col("created_at").isNotNull())
    posts = posts.select(utc_hour("created_at").alias("hour"), "text")
    mentions = explode_watch_mentions(posts, "text", watch_tags(spark, base_dir))
    counts = mentions.groupBy("tag", "hour").agg(F.count(F.lit(1)).alias("mentions"))
    hours = posts.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    return counts, hours


def hashtag_count_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly running totals per watch tag, every hour of the range present."""
    counts, hours = hourly_watch_counts(spark, base_dir)
    first = hours.select("first").scalar()
    last = hours.select("last").scalar()
    out = filled_running_totals(counts, ["tag"], "hour", "mentions", first, last, F.expr("INTERVAL 1 HOUR"))
    return out.select("tag", "hour", "mentions", "total")


def tag_burst_scores(spark: SparkSession, base_dir: str, lookback: int = 24) -> DataFrame:
    """z-score of each hour's mentions against the previous ``lookback`` hours."""
    hist = hashtag_count_history(spark, base_dir)
    w = Window.partitionBy("tag").orderBy("hour").rowsBetween(-lookback, -1)
    scored = (
        hist.withColumn("n_prev", F.count(F.lit(1)).over(w))
        .withColumn("baseline", F.avg("mentions").over(w))
        .withColumn("sd", F.stddev_pop("mentions").over(w))
    )
    kept = scored.where((F.col("n_prev") == lookback) & (F.col("sd") != 0))
    return kept.select("tag", "hour", "mentions", "baseline", ((F.col("mentions") - F.col("baseline")) / F.col("sd")).alias("z"))


def sliding_watch_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Watchlist mentions in one-hour windows sliding every 15 minutes."""
    posts = english_posts(spark, base_dir).where(F.col("created_at").isNotNull()).select("created_at", "text")
    mentions = explode_watch_mentions(posts, "text", watch_tags(spark, base_dir))
    # Count per quarter hour first, then spread each quarter over its four windows.
    quarters = mentions.groupBy(F.window("created_at", "15 minutes").start.alias("q"), "tag").agg(
        F.count(F.lit(1)).alias("n")
    )
    windows = quarters.select(
        "tag", "n", F.explode(F.sequence(F.col("q") - F.expr("INTERVAL 45 MINUTES"), F.col("q"), F.expr("INTERVAL 15 MINUTES"))).alias("window_start")
    )
    return windows.groupBy("window_start", "tag").agg(F.sum("n").cast("bigint").alias("mentions"))


def top_hashtags_all(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` tokens containing ``#`` over every relay line, lower-cased."""
    lines = spread(read_table(spark, base_dir, "relay_lines")).select("line")
    tags = lines.select(F.explode(hash_tokens(F.col("line"))).alias("tag"))
    counts = tags.groupBy("tag").agg(F.count(F.lit(1)).alias("mentions"))
    return top_k(counts, k, by_mentions())


def _hashtag_rows(spark: SparkSession, base_dir: str, need_time: bool, cols: list[str]) -> DataFrame:
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    if need_time:
        posts = posts.where(F.col("created_at").isNotNull())
    return posts.select(*cols, F.explode(hashtags(F.col("text"))).alias("tag"))


def hourly_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _hashtag_rows(spark, base_dir, True, ["created_at"])
    return rows.groupBy(utc_hour("created_at").alias("hour"), "tag").agg(F.count(F.lit(1)).alias("mentions"))


def daily_top_tags(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    rows = _hashtag_rows(spark, base_dir, True, ["created_at"])
    counts = rows.groupBy(utc_date("created_at").alias("day"), "tag").agg(F.count(F.lit(1)).alias("mentions"))
    return top_k_per_group(counts, ["day"], k, by_mentions())


def tag_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _hashtag_rows(spark, base_dir, True, ["post_id", "created_at"])
    per_post = rows.groupBy("tag", "post_id", "created_at").agg(F.count(F.lit(1)).alias("mentions"))
    out = per_post.groupBy("tag").agg(
        F.min(F.struct("created_at", "post_id")).alias("first"),
        F.sum("mentions").cast("bigint").alias("mentions"),
        F.count(F.lit(1)).alias("posts"),
    )
    return out.select(
        "tag", F.col("first.created_at").alias("first_seen"), F.col("first.post_id").alias("first_post_id"), "mentions", "posts"
    )


def tag_cooccurrence_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per unordered pair of different hashtags appearing together.

    Each of a post's sorted distinct tags is paired with those after it, one
    row at a time, so no self-join is needed and no task holds all pairs of a
    post."""
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    tagsets = posts.select(F.array_sort(F.array_distinct(hashtags(F.col("text")))).alias("tags")).where(
        F.size("tags") >= 2
    )
    firsts = tagsets.select("tags", F.posexplode("tags").alias("at", "tag_a"))
    pairs = firsts.select("tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def tag_case_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtags written in two or more case spellings, with the usual one."""
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    spellings = posts.select(F.explode(F.filter(tokens(F.col("text")), is_hashtag)).alias("spelling"))
    per_spelling = spellings.groupBy(F.lower("spelling").alias("tag"), "spelling").agg(F.count(F.lit(1)).alias("n"))
    out = per_spelling.groupBy("tag").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").cast("bigint").alias("mentions"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("spelling"))).alias("top"),
    )
    return out.where(F.col("variants") >= 2).select("tag", "variants", "mentions", F.col("top.spelling").alias("top_spelling"))


def unmatched_hashtags(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most used hashtags that contain no topic term."""
    rows = _hashtag_rows(spark, base_dir, False, [])
    counts = rows.groupBy("tag").agg(F.count(F.lit(1)).alias("mentions"))
    dictionary = topic_dictionary(spark, base_dir)
    unmatched = counts.where(dictionary.priority_of(F.col("tag")).isNull())
    return top_k(unmatched, k, by_mentions())


def top_mentioned_accounts(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    handles = posts.select(F.explode(mention_handles(F.col("text"))).alias("handle"))
    counts = handles.groupBy("handle").agg(F.count(F.lit(1)).alias("mentions"))
    return top_k(counts, k, [F.desc("mentions"), F.asc("handle")])


# -- SQL statements of the same results, for checking against DuckDB --------

_WATCH_MENTIONS = CURRENT_TOKENS_CTE + """,
wm AS (SELECT t.*, lower(t.tok) AS tag FROM cur_tokens t WHERE lower(t.tok) IN (SELECT tag FROM watch))"""

_HASHTAGS = CURRENT_TOKENS_CTE + """,
ht AS (SELECT t.*, lower(t.tok) AS tag FROM cur_tokens t WHERE t.tok LIKE '#_%')"""

WATCHLIST_TOP_TAGS_ENGLISH_SQL = "WITH " + _WATCH_MENTIONS + """
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, tag) AS INTEGER) AS rank, tag, mentions
FROM (SELECT tag, count(*) AS mentions FROM wm WHERE lang = 'en' GROUP BY tag)
ORDER BY rank LIMIT 10"""

WATCHLIST_TOP_TAGS_PER_LANGUAGE_SQL = "WITH " + _WATCH_MENTIONS + """
SELECT lang, rank, tag, mentions FROM (
  SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY mentions DESC, tag) AS INTEGER) AS rank, tag, mentions
  FROM (SELECT lang, tag, count(*) AS mentions FROM wm GROUP BY lang, tag))
WHERE rank <= 10"""

WATCHLIST_TOP_TAGS_PER_COUNTRY_SQL = "WITH " + _WATCH_MENTIONS + """
SELECT country_code, rank, tag, mentions FROM (
  SELECT country_code, CAST(row_number() OVER (PARTITION BY country_code ORDER BY mentions DESC, tag) AS INTEGER) AS rank,
         tag, mentions
  FROM (SELECT place.country_code AS country_code, tag, count(*) AS mentions FROM wm
        WHERE place.country_code IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 5"""

WATCHLIST_TAG_REACH_SQL = "WITH " + _WATCH_MENTIONS + """
SELECT tag, count(*) AS mentions, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS users
FROM wm GROUP BY tag"""

WATCHLIST_RETWEET_SHARE_SQL = "WITH " + _WATCH_MENTIONS + """
SELECT tag, count(*) AS mentions, count(*) FILTER (WHERE retweet_of IS NOT NULL) AS in_retweets,
       count(*) FILTER (WHERE retweet_of IS NOT NULL) / count(*) AS share
FROM wm WHERE lang = 'en' GROUP BY tag"""

WATCHLIST_TOP_POSTERS_SQL = "WITH " + _WATCH_MENTIONS + """,
per AS (SELECT tag, user_id, count(*) AS mentions FROM wm GROUP BY tag, user_id)
SELECT tag, rank, user_id, mentions, share FROM (
  SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY mentions DESC, user_id) AS INTEGER) AS rank,
         user_id, mentions, mentions / sum(mentions) OVER (PARTITION BY tag) AS share
  FROM per)
WHERE rank <= 5"""

_HOURLY_WATCH = CURRENT_TOKENS_CTE + """,
en AS (SELECT * FROM cur WHERE lang = 'en' AND text IS NOT NULL AND created_at IS NOT NULL),
bounds AS (SELECT to_timestamp(floor(epoch(min(created_at)) / 3600) * 3600) AS lo,
                  to_timestamp(floor(epoch(max(created_at)) / 3600) * 3600) AS hi FROM en),
wm AS (SELECT to_timestamp(floor(epoch(t.created_at) / 3600) * 3600) AS hour, lower(t.tok) AS tag
       FROM cur_tokens t WHERE t.lang = 'en' AND t.created_at IS NOT NULL
         AND lower(t.tok) IN (SELECT tag FROM watch)),
counts AS (SELECT tag, hour, count(*) AS mentions FROM wm GROUP BY tag, hour),
tag_hours AS (SELECT tag, unnest(generate_series((SELECT lo FROM bounds), (SELECT hi FROM bounds), INTERVAL 1 HOUR)) AS hour
              FROM (SELECT DISTINCT tag FROM counts)),
grid AS (SELECT g.tag, g.hour, coalesce(c.mentions, 0) AS mentions
         FROM tag_hours g LEFT JOIN counts c ON c.tag = g.tag AND c.hour = g.hour),
hist AS (SELECT tag, hour, mentions,
                sum(mentions) OVER (PARTITION BY tag ORDER BY hour ROWS UNBOUNDED PRECEDING) AS total FROM grid)"""

WATCHLIST_HOURLY_RUNNING_TOTALS_SQL = "WITH " + _HOURLY_WATCH + """
SELECT tag, hour, mentions, CAST(total AS BIGINT) AS total FROM hist"""

WATCHLIST_HOURLY_BURST_SCORES_SQL = "WITH " + _HOURLY_WATCH + """,
scored AS (
  SELECT tag, hour, mentions,
         count(*) OVER w AS n_prev, avg(mentions) OVER w AS baseline, stddev_pop(mentions) OVER w AS sd
  FROM hist WINDOW w AS (PARTITION BY tag ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT tag, hour, mentions, baseline, (mentions - baseline) / sd AS z FROM scored
WHERE n_prev = 24 AND sd <> 0"""

WATCHLIST_SLIDING_HOUR_COUNTS_SQL = "WITH " + CURRENT_TOKENS_CTE + """,
wm2 AS (SELECT to_timestamp(floor(epoch(t.created_at) / 900) * 900) AS q, lower(t.tok) AS tag
        FROM cur_tokens t WHERE t.lang = 'en' AND t.created_at IS NOT NULL AND lower(t.tok) IN (SELECT tag FROM watch))
SELECT window_start, tag, count(*) AS mentions FROM (
  SELECT unnest([q - INTERVAL 45 MINUTE, q - INTERVAL 30 MINUTE, q - INTERVAL 15 MINUTE, q]) AS window_start, tag FROM wm2)
GROUP BY window_start, tag"""

RELAY_TOP_HASH_TOKENS_SQL = """
WITH toks AS (SELECT lower(unnest(string_split_regex(line, '[ \\r\\n]'))) AS tag FROM relay_lines)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, tag) AS INTEGER) AS rank, tag, mentions
FROM (SELECT tag, count(*) AS mentions FROM toks WHERE contains(tag, '#') GROUP BY tag)
ORDER BY rank LIMIT 10"""

HOURLY_HASHTAG_COUNTS_SQL = "WITH " + _HASHTAGS + """
SELECT to_timestamp(floor(epoch(created_at) / 3600) * 3600) AS hour, tag, count(*) AS mentions
FROM ht WHERE created_at IS NOT NULL GROUP BY 1, 2"""

DAILY_TOP_HASHTAGS_SQL = "WITH " + _HASHTAGS + """
SELECT day, rank, tag, mentions FROM (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY mentions DESC, tag) AS INTEGER) AS rank, tag, mentions
  FROM (SELECT CAST(to_timestamp(floor(epoch(created_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
               tag, count(*) AS mentions
        FROM ht WHERE created_at IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3"""

HASHTAG_FIRST_USE_SQL = "WITH " + _HASHTAGS + """
SELECT tag, min(created_at) AS first_seen, arg_min(post_id, (created_at, post_id)) AS first_post_id,
       count(*) AS mentions, count(DISTINCT post_id) AS posts
FROM ht WHERE created_at IS NOT NULL GROUP BY tag"""

HASHTAG_PAIR_POSTS_SQL = "WITH " + _HASHTAGS + """,
per_post AS (SELECT DISTINCT post_id, tag FROM ht)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM per_post a JOIN per_post b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY 1, 2"""

HASHTAG_CASE_SPELLINGS_SQL = "WITH " + _HASHTAGS + """,
per AS (SELECT tag, tok AS spelling, count(*) AS n FROM ht GROUP BY 1, 2)
SELECT tag, count(*) AS variants, sum(n)::BIGINT AS mentions, arg_min(spelling, (-n, spelling)) AS top_spelling
FROM per GROUP BY tag HAVING count(*) >= 2"""

UNMATCHED_TOP_HASHTAGS_SQL = "WITH " + _HASHTAGS + """,
counts AS (SELECT tag, count(*) AS mentions FROM ht GROUP BY tag),
unmatched AS (SELECT * FROM counts c
              WHERE NOT EXISTS (SELECT 1 FROM topic_terms t WHERE contains(c.tag, lower(t.term))))
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, tag) AS INTEGER) AS rank, tag, mentions
FROM unmatched ORDER BY rank LIMIT 20"""

TOP_MENTIONED_HANDLES_SQL = "WITH " + CURRENT_TOKENS_CTE + """,
h AS (SELECT lower(regexp_extract(tok, '^@([A-Za-z0-9_]*)', 1)) AS handle FROM cur_tokens WHERE tok LIKE '@%')
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, handle) AS INTEGER) AS rank, handle, mentions
FROM (SELECT handle, count(*) AS mentions FROM h WHERE handle <> '' GROUP BY handle)
ORDER BY rank LIMIT 10"""
