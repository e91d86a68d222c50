"""Shared inputs of the jobs: current posts, their lines, and configuration.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds the tables as
``<name>.parquet``.  Posts are always the current copy per post id
(``current_statuses``); filters that depend on the chosen copy, such as the
language, run after de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.sentiment import Lexicon
from murmur.functions.text import split_lines
from murmur.functions.topics import TopicDictionary
from murmur.operators.dedup import current_statuses
from murmur.operators.lexicon_join import JoinedLexicon, read_lexicon
from murmur.sources.tables import read_table

ENGLISH = "en"


def current_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_statuses(read_table(spark, base_dir, "statuses"))


def language_filter(posts: DataFrame, languages: tuple[str, ...] = (ENGLISH,)) -> DataFrame:
    """Posts whose ``lang`` is exactly one of ``languages``."""
    return posts.where(F.col("lang").isin(*languages))


def english_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current posts whose language is exactly ``en`` and whose text is set."""
    return language_filter(current_posts(spark, base_dir)).where(F.col("text").isNotNull())


def lines_of(posts: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per line of each post: ``keep`` columns, ``line_no`` from 1, ``line``."""
    keep = keep if keep is not None else ["post_id"]
    return posts.where(F.col(text).isNotNull()).select(
        *keep, F.posexplode(split_lines(F.col(text))).alias("line_no", "line")
    ).withColumn("line_no", (F.col("line_no") + 1).cast("int"))


def watch_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "watch_tags")


def topic_dictionary(spark: SparkSession, base_dir: str) -> TopicDictionary:
    return TopicDictionary.from_table(read_table(spark, base_dir, "topic_terms"))


def lexicon(spark: SparkSession, base_dir: str) -> Lexicon | JoinedLexicon:
    return read_lexicon(read_table(spark, base_dir, "lexicon"), read_table(spark, base_dir, "modifiers"))


# SQL of the shared inputs, used by the DuckDB statements that state what
# the jobs compute.  Each fragment is a list of CTEs to place after WITH.

# current_statuses: per post id the copy with the latest ingested_at, ties to
# the greatest text, full_text, then the other columns in table order.
CURRENT_POSTS_CTE = """
cur AS (
  SELECT post_id, created_at, user_id, screen_name, lang, text, full_text,
         retweet_of, reply_to, place, source, ingested_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY post_id
      ORDER BY ingested_at DESC NULLS LAST, text DESC NULLS LAST, full_text DESC NULLS LAST,
               created_at DESC NULLS LAST, user_id DESC NULLS LAST, screen_name DESC NULLS LAST,
               lang DESC NULLS LAST, retweet_of DESC NULLS LAST, reply_to DESC NULLS LAST,
               place DESC NULLS LAST, source DESC NULLS LAST) AS rn
    FROM statuses)
  WHERE rn = 1)"""

# Lines of current posts with text, numbered from 1.
CURRENT_LINES_CTE = CURRENT_POSTS_CTE + """,
cur_lines AS (
  SELECT post_id, user_id, lang, created_at, retweet_of,
         unnest(ls) AS line, CAST(generate_subscripts(ls, 1) AS INTEGER) AS line_no
  FROM (SELECT *, string_split_regex(text, '\\r\\n|\\r|\\n') AS ls FROM cur WHERE text IS NOT NULL))"""

# Tokens (space-separated, non-empty) of current posts with text.
CURRENT_TOKENS_CTE = CURRENT_POSTS_CTE + """,
cur_tokens AS (
  SELECT * FROM (
    SELECT post_id, user_id, lang, created_at, retweet_of, place,
           unnest(string_split_regex(text, '[ \\r\\n]')) AS tok
    FROM cur WHERE text IS NOT NULL)
  WHERE tok <> ''),
watch AS (SELECT DISTINCT lower(tag) AS tag FROM watch_tags)"""

# The cleaning pattern, as in murmur.functions.text.
CLEAN_SQL = (
    "trim(regexp_replace(regexp_replace(lower({x}), '(@[A-Za-z0-9]+)|([^0-9A-Za-z \\t])|(\\w+://[^\\s\\p{{Z}}\\x{{1C}}-\\x{{1F}}\\x{{85}}]+)', ' ', 'g'),"
    " '[ \\t]+', ' ', 'g'))"
)

# Topic of a line: smallest (priority, topic) with a lower-cased term inside
# the lower-cased line.  Expects a CTE ``src(id..., line)``; gives ``topics``.
LINE_TOPIC_CTE = """
terms AS (SELECT DISTINCT priority, topic, lower(term) AS term FROM topic_terms),
topic_hits AS (
  SELECT s.*, t.priority, t.topic
  FROM src s JOIN terms t ON contains(lower(s.line), t.term)),
topics AS (
  SELECT * EXCLUDE (priority, topic, rk), topic FROM (
    SELECT *, row_number() OVER (PARTITION BY __id ORDER BY priority, topic) AS rk FROM topic_hits)
  WHERE rk = 1)"""

# Compound score and polarity of every line of ``src(__id, ..., line)``;
# gives ``scored`` with all src columns plus compound and polarity.
LINE_SCORE_CTE = """
cleaned AS (
  SELECT __id, list_filter(string_split(""" + CLEAN_SQL.format(x="line") + """, ' '), lambda x: length(x) > 1) AS ws FROM src),
words AS (
  SELECT __id, unnest(ws) AS word, generate_subscripts(ws, 1) AS pos FROM cleaned),
info AS (
  SELECT w.__id, w.word, w.pos, l.valence AS v, m.kind AS k, m.weight AS mw
  FROM words w LEFT JOIN lexicon l ON l.token = w.word LEFT JOIN modifiers m ON m.token = w.word),
lagged AS (
  SELECT *,
    lag(word, 1) OVER w AS t1, lag(v, 1) OVER w AS v1, lag(k, 1) OVER w AS k1, lag(mw, 1) OVER w AS w1,
    lag(word, 2) OVER w AS t2, lag(v, 2) OVER w AS v2, lag(k, 2) OVER w AS k2, lag(mw, 2) OVER w AS w2,
    lag(word, 3) OVER w AS t3, lag(v, 3) OVER w AS v3, lag(k, 3) OVER w AS k3, lag(mw, 3) OVER w AS w3,
    min(CASE WHEN word = 'but' THEN pos END) OVER (PARTITION BY __id) AS fb
  FROM info WINDOW w AS (PARTITION BY __id ORDER BY pos)),
step1 AS (
  SELECT *, CASE WHEN v IS NULL THEN NULL
    WHEN t1 IS NOT NULL AND v1 IS NULL AND k1 = 'booster' THEN v + sign(v) * w1 * 1.0
    WHEN t1 IS NOT NULL AND v1 IS NULL AND k1 = 'negator' THEN v * w1 ELSE v END AS a1 FROM lagged),
step2 AS (
  SELECT *, CASE WHEN a1 IS NULL THEN NULL
    WHEN t2 IS NOT NULL AND v2 IS NULL AND k2 = 'booster' THEN a1 + sign(a1) * w2 * 0.95
    WHEN t2 IS NOT NULL AND v2 IS NULL AND k2 = 'negator' THEN a1 * w2 ELSE a1 END AS a2 FROM step1),
step3 AS (
  SELECT *, CASE WHEN a2 IS NULL THEN 0.0
    WHEN t3 IS NOT NULL AND v3 IS NULL AND k3 = 'booster' THEN a2 + sign(a2) * w3 * 0.9
    WHEN t3 IS NOT NULL AND v3 IS NULL AND k3 = 'negator' THEN a2 * w3 ELSE a2 END AS a3 FROM step2),
sums AS (
  SELECT __id, list_sum(list(a3 * CASE WHEN fb IS NULL THEN 1.0 WHEN pos < fb THEN 0.5
                                       WHEN pos > fb THEN 1.5 ELSE 1.0 END ORDER BY pos)) AS s
  FROM step3 GROUP BY __id),
scored AS (
  SELECT src.*, round(coalesce(s, 0.0) / sqrt(coalesce(s, 0.0) * coalesce(s, 0.0) + 15), 4) AS compound
  FROM src LEFT JOIN sums USING (__id)),
polar AS (
  SELECT *, CASE WHEN compound > 0.2 THEN 'positive' WHEN compound < -0.2 THEN 'negative'
                 ELSE 'neutral' END AS polarity FROM scored)"""
