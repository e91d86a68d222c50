"""Topic and sentiment jobs over the lines of stored posts.

The counted unit is the line: a post with line breaks is matched and scored
line by line.  A line's topic is the first dictionary topic with a term
occurring anywhere in the lower-cased line; its polarity comes from the
lexicon score of the cleaned line.  Topic matching and scoring are per-row
expressions, so each job has a single aggregation (plus the de-duplication
of stored posts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.sentiment import Lexicon, polarity
from murmur.functions.term_search import TermSearch
from murmur.functions.text import clean_text, join_lines, words
from murmur.functions.timeparts import utc_date
from murmur.functions.topics import TopicDictionary
from murmur.operators.history import filled_running_totals
from murmur.operators.lexicon_join import JoinedLexicon
from murmur.operators.ranking import top_k, top_k_per_group
from murmur.plans.inputs import (
    CLEAN_SQL,
    CURRENT_LINES_CTE,
    CURRENT_POSTS_CTE,
    LINE_SCORE_CTE,
    LINE_TOPIC_CTE,
    current_posts,
    english_posts,
    lexicon,
    lines_of,
    topic_dictionary,
)
from murmur.sources.tables import read_table

POLARITIES = ("positive", "neutral", "negative")


def classify_lines(lines: DataFrame, dictionary: TopicDictionary, lex: Lexicon, line: str = "line") -> DataFrame:
    """Keep lines with a topic and add ``topic``, ``compound`` and ``polarity``.

    The topic test runs first, so only matching lines are cleaned and scored."""
    topical = dictionary.with_topic(lines, line).where(F.col("topic").isNotNull())
    scored = lex.with_compound(topical, line)
    return scored.withColumn("polarity", polarity(F.col("compound")))


def count_topic_polarity(classified: DataFrame) -> DataFrame:
    return classified.groupBy("topic", "polarity").agg(F.count(F.lit(1)).alias("n"))


def english_topic_lines(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    posts = english_posts(spark, base_dir)
    lines = lines_of(posts, keep=keep or ["post_id"])
    return classify_lines(lines, topic_dictionary(spark, base_dir), lexicon(spark, base_dir))


def line_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compound score and polarity of every line of every current post."""
    lines = lines_of(current_posts(spark, base_dir))
    scored = lexicon(spark, base_dir).with_compound(lines, "line")
    return scored.select("post_id", "line_no", "compound", polarity(F.col("compound")).alias("polarity"))


def clean_post_text(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = current_posts(spark, base_dir)
    return posts.select("post_id", clean_text(F.col("text")).alias("clean"))


def line_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = lines_of(current_posts(spark, base_dir))
    dictionary = topic_dictionary(spark, base_dir)
    out = dictionary.with_topic(lines, "line").select("post_id", "line_no", "topic")
    return out.where(F.col("topic").isNotNull())


def track_filter_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts mentioning a dictionary term as a whole term (non-word boundaries),
    with the lowest priority among the matching terms."""
    priority = topic_dictionary(spark, base_dir).whole_term_priority(F.col("text"))
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    return posts.select("post_id", priority.alias("priority")).where(F.col("priority").isNotNull())


def topic_sentiment_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per (topic, polarity) over current English posts."""
    return count_topic_polarity(english_topic_lines(spark, base_dir))


def topic_sentiment_by_post(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job B counting posts: line breaks become spaces, one line per post."""
    posts = english_posts(spark, base_dir).select(join_lines(F.col("text")).alias("line"))
    classified = classify_lines(posts, topic_dictionary(spark, base_dir), lexicon(spark, base_dir))
    return count_topic_polarity(classified)


def topic_sentiment_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which lexicon words raise or lower the sentiment of each topic's English lines, and by how much."""
    lines = lines_of(english_posts(spark, base_dir), keep=[])
    topical = topic_dictionary(spark, base_dir).with_topic(lines, "line").where(F.col("topic").isNotNull())
    words = JoinedLexicon(read_table(spark, base_dir, "lexicon"), read_table(spark, base_dir, "modifiers"))
    return words.word_effects(topical, "line", "topic")


def sentiment_labelling_sample(spark: SparkSession, base_dir: str, size: int = 20) -> DataFrame:
    """Up to ``size`` lines per topic and polarity for people to label, so that scores can be checked.

    Lines that are equal once cleaned are one candidate.  The digests of the cleaned lines
    decide, so the draw repeats, and a larger one contains the smaller."""
    lines = english_topic_lines(spark, base_dir).withColumn("digest", F.sha2(clean_text(F.col("line")), 256))
    first = F.min(F.struct("post_id", "line_no", "line")).alias("first")
    candidates = lines.groupBy("topic", "polarity", "digest").agg(first)
    drawn = top_k_per_group(candidates, ["topic", "polarity"], size, [F.asc("digest")])
    return drawn.select("topic", "polarity", "first.*")


def topic_net_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = topic_sentiment_batch(spark, base_dir)
    wide = counts.groupBy("topic").agg(
        *[F.sum(F.when(F.col("polarity") == p, F.col("n")).otherwise(0)).cast("bigint").alias(p) for p in POLARITIES]
    )
    return wide.select(
        "topic",
        "positive",
        "neutral",
        "negative",
        (F.col("positive") - F.col("negative")).alias("net"),
        (F.col("positive") + F.col("neutral") + F.col("negative")).alias("lines"),
    )


def topic_sentiment_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Job B per post language: lines of current posts per language, topic and polarity."""
    lines = lines_of(current_posts(spark, base_dir), keep=["lang"])
    classified = classify_lines(lines, topic_dictionary(spark, base_dir), lexicon(spark, base_dir))
    return classified.groupBy("lang", "topic", "polarity").agg(F.count(F.lit(1)).alias("n"))


def polarity_threshold_sweep(
    spark: SparkSession, base_dir: str, thresholds: tuple[str, ...] = ("0.05", "0.20", "0.50")
) -> DataFrame:
    """Lines per topic and polarity if a score had to lie beyond each of ``thresholds`` to count as positive or negative."""
    lines = english_topic_lines(spark, base_dir).groupBy("topic", "compound").agg(F.count(F.lit(1)).alias("n"))
    limits = F.array(*[F.lit(t).cast("decimal(3,2)") for t in thresholds])
    at = lines.select("topic", "compound", "n", F.explode(limits).alias("threshold"))
    limit = F.col("threshold").cast("double")
    above, below = F.col("compound") > limit, F.col("compound") < -limit
    count = lambda where: F.sum(F.when(where, F.col("n")).otherwise(0))
    return at.groupBy("threshold", "topic").agg(
        count(above).alias("positive"), count(~above & ~below).alias("neutral"), count(below).alias("negative")
    )


def topic_sentiment_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily running line counts per (topic, polarity), empty days filled."""
    posts = english_posts(spark, base_dir).where(F.col("created_at").isNotNull())
    dated = posts.select(utc_date("created_at").alias("day"), "text")
    lines = lines_of(dated, keep=["day"])
    classified = classify_lines(lines, topic_dictionary(spark, base_dir), lexicon(spark, base_dir))
    counts = classified.groupBy("topic", "polarity", "day").agg(F.count(F.lit(1)).alias("n"))
    days = dated.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    first = days.select("first").scalar()
    last = days.select("last").scalar()
    out = filled_running_totals(counts, ["topic", "polarity"], "day", "n", first, last, F.expr("INTERVAL 1 DAY"))
    return out.select("topic", "polarity", "day", "n", "total")


def topic_share_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each day's English lines taken by each topic."""
    posts = english_posts(spark, base_dir).where(F.col("created_at").isNotNull())
    dated = posts.select(utc_date("created_at").alias("day"), "text")
    lines = lines_of(dated, keep=["day"])
    dictionary = topic_dictionary(spark, base_dir)
    per = dictionary.with_topic(lines, "line").groupBy("day", "topic").agg(F.count(F.lit(1)).alias("lines"))
    totals = per.groupBy("day").agg(F.sum("lines").cast("bigint").alias("all_lines"))
    # One row per day: bounded by the calendar span of the data.
    out = per.where(F.col("topic").isNotNull()).join(totals, "day")
    return out.select("day", "topic", "lines", "all_lines", (F.col("lines") / F.col("all_lines")).alias("share"))


def user_sentiment_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = english_posts(spark, base_dir)
    lines = lines_of(posts, keep=["user_id"])
    scored = lexicon(spark, base_dir).with_compound(lines, "line")
    scored = scored.withColumn("polarity", polarity(F.col("compound")))
    return scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("compound").alias("mean_compound"),
        F.count(F.when(F.col("polarity") == "positive", 1)).alias("positive"),
        F.count(F.when(F.col("polarity") == "negative", 1)).alias("negative"),
    )


def competing_topic_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines whose terms also match topics other than the one they got."""
    lines = lines_of(current_posts(spark, base_dir))
    dictionary = topic_dictionary(spark, base_dir)
    matched = lines.select(dictionary.all_topics_of(F.col("line")).alias("ts")).where(F.size("ts") >= 2)
    rivals = matched.select(F.col("ts")[0].alias("topic"), F.explode(F.slice("ts", 2, F.size("ts"))).alias("competitor"))
    return rivals.groupBy("topic", "competitor").agg(F.count(F.lit(1)).alias("lines"))


def lexicon_coverage_by_lang(spark: SparkSession, base_dir: str) -> DataFrame:
    posts = current_posts(spark, base_dir).where(F.col("text").isNotNull())
    toks = posts.select("lang", F.explode(words(clean_text(F.col("text")))).alias("token"))
    lex = read_table(spark, base_dir, "lexicon").select("token", F.lit(True).alias("known")).distinct()
    # Counted per word first, so that common words reach the join as a few rows.
    counted = toks.groupBy("lang", "token").agg(F.count(F.lit(1)).alias("n"))
    flagged = counted.join(lex, "token", "left")
    out = flagged.groupBy("lang").agg(
        F.sum("n").alias("tokens"), F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("known")
    )
    return out.withColumn("coverage", F.col("known") / F.col("tokens"))


def top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    posts = english_posts(spark, base_dir)
    ws = posts.select(F.explode(words(clean_text(F.col("text")))).alias("word"))
    counts = ws.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    return top_k(counts, k, [F.desc("occurrences"), F.asc("word")])


def topic_dictionary_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated, fused and shadowing terms of the topic dictionary."""
    terms = read_table(spark, base_dir, "topic_terms").select("priority", "topic", "term")
    low = terms.withColumn("low", F.lower("term"))
    repeated = (
        low.groupBy("low").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= 2).select("low")
    )
    rep = low.join(repeated, "low", "left_semi").select("priority", "topic", "term", F.lit("repeated").alias("issue"))
    fused = low.where(F.instr(F.expr("substring(term, 2)"), "#") > 0).select(
        "priority", "topic", "term", F.lit("fused").alias("issue")
    )
    # A shadowed term holds another one's text besides its own.
    distinct_terms = low.where(F.col("low").isNotNull()).select("low").distinct().toArrow()["low"].to_pylist()
    found = TermSearch({term: [number] for number, term in enumerate(distinct_terms)}).labels_in(F.col("low"))
    shadow = low.where(F.size(found) > 1).select("priority", "topic", "term", F.lit("shadowed").alias("issue"))
    return rep.unionByName(fused).unionByName(shadow)


# -- SQL statements of the same results, for checking against DuckDB --------

_ENGLISH_TOPIC_LINES = CURRENT_LINES_CTE + """,
src AS (SELECT row_number() OVER () AS __id, * FROM cur_lines WHERE lang = 'en'),""" + LINE_TOPIC_CTE + "," + LINE_SCORE_CTE.replace(
    "FROM src),", "FROM topics),", 1
).replace("FROM src LEFT JOIN sums", "FROM topics src LEFT JOIN sums")

ENGLISH_LINES_PER_TOPIC_POLARITY_SQL = "WITH " + _ENGLISH_TOPIC_LINES + """
SELECT topic, polarity, count(*) AS n FROM polar GROUP BY topic, polarity"""

ENGLISH_POSTS_PER_TOPIC_POLARITY_SQL = "WITH " + CURRENT_POSTS_CTE + """,
src AS (SELECT row_number() OVER () AS __id, post_id, regexp_replace(text, '\\r\\n|\\r|\\n', ' ', 'g') AS line
        FROM cur WHERE lang = 'en' AND text IS NOT NULL),""" + LINE_TOPIC_CTE + "," + LINE_SCORE_CTE.replace(
    "FROM src),", "FROM topics),", 1
).replace("FROM src LEFT JOIN sums", "FROM topics src LEFT JOIN sums") + """
SELECT topic, polarity, count(*) AS n FROM polar GROUP BY topic, polarity"""

_TOPIC_LINES = _ENGLISH_TOPIC_LINES.replace("WHERE lang = 'en'", "")

LINES_PER_LANGUAGE_TOPIC_POLARITY_SQL = "WITH " + _TOPIC_LINES + """
SELECT lang, topic, polarity, count(*) AS n FROM polar GROUP BY lang, topic, polarity"""

TOPIC_POLARITY_PER_THRESHOLD_SQL = "WITH " + _ENGLISH_TOPIC_LINES + """,
limits AS (SELECT unnest([0.05, 0.20, 0.50])::DECIMAL(3, 2) AS threshold)
SELECT threshold, topic, count(*) FILTER (WHERE compound > threshold::DOUBLE) AS positive,
       count(*) FILTER (WHERE abs(compound) <= threshold::DOUBLE) AS neutral,
       count(*) FILTER (WHERE compound < -threshold::DOUBLE) AS negative
FROM polar CROSS JOIN limits GROUP BY threshold, topic"""

TOPIC_WORD_EFFECTS_SQL = "WITH " + _ENGLISH_TOPIC_LINES + """,
effects AS (
  SELECT __id, word, a3 * CASE WHEN fb IS NULL OR pos = fb THEN 1.0 WHEN pos < fb THEN 0.5 ELSE 1.5 END AS effect
  FROM step3 WHERE v IS NOT NULL)
SELECT topic, word, count(*) AS occurrences, sum(greatest(effect, 0.0)) AS raised, sum(least(effect, 0.0)) AS lowered
FROM effects JOIN topics USING (__id) GROUP BY topic, word"""

LINES_TO_LABEL_SQL = "WITH " + _ENGLISH_TOPIC_LINES + """,
keyed AS (SELECT *, sha256(""" + CLEAN_SQL.format(x="line") + """) AS digest FROM polar),
candidates AS (
  SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY topic, polarity, digest ORDER BY post_id, line_no) = 1)
SELECT topic, polarity, post_id, line_no, line FROM candidates
QUALIFY row_number() OVER (PARTITION BY topic, polarity ORDER BY digest) <= 20"""

TOPIC_NET_SENTIMENT_SQL = "WITH " + _ENGLISH_TOPIC_LINES + """
SELECT topic, count(*) FILTER (WHERE polarity = 'positive') AS positive,
       count(*) FILTER (WHERE polarity = 'neutral') AS neutral,
       count(*) FILTER (WHERE polarity = 'negative') AS negative,
       count(*) FILTER (WHERE polarity = 'positive') - count(*) FILTER (WHERE polarity = 'negative') AS net,
       count(*) AS lines
FROM polar GROUP BY topic"""

TOPIC_POLARITY_DAILY_RUNNING_TOTALS_SQL = "WITH " + _ENGLISH_TOPIC_LINES + """,
dated AS (SELECT *, CAST(to_timestamp(floor(epoch(created_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day
          FROM polar WHERE created_at IS NOT NULL),
bounds AS (SELECT min(CAST(to_timestamp(floor(epoch(created_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE)) AS lo,
                  max(CAST(to_timestamp(floor(epoch(created_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE)) AS hi
           FROM cur WHERE lang = 'en' AND text IS NOT NULL AND created_at IS NOT NULL),
counts AS (SELECT topic, polarity, day, count(*) AS n FROM dated GROUP BY 1, 2, 3),
key_days AS (SELECT topic, polarity,
                    CAST(unnest(generate_series((SELECT lo FROM bounds), (SELECT hi FROM bounds), INTERVAL 1 DAY)) AS DATE) AS day
             FROM (SELECT DISTINCT topic, polarity FROM counts)),
grid AS (SELECT k.topic, k.polarity, k.day, coalesce(c.n, 0) AS n
         FROM key_days k LEFT JOIN counts c ON c.topic = k.topic AND c.polarity = k.polarity AND c.day = k.day)
SELECT topic, polarity, day, n,
       CAST(sum(n) OVER (PARTITION BY topic, polarity ORDER BY day ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM grid"""

LINE_SCORES_SQL = "WITH " + CURRENT_LINES_CTE + """,
src AS (SELECT row_number() OVER () AS __id, post_id, line_no, line FROM cur_lines),""" + LINE_SCORE_CTE + """
SELECT post_id, line_no, compound, polarity FROM polar"""

USER_SENTIMENT_PROFILE_SQL = "WITH " + CURRENT_LINES_CTE + """,
src AS (SELECT row_number() OVER () AS __id, user_id, line FROM cur_lines WHERE lang = 'en'),""" + LINE_SCORE_CTE + """
SELECT user_id, count(*) AS lines, avg(compound) AS mean_compound,
       count(*) FILTER (WHERE polarity = 'positive') AS positive,
       count(*) FILTER (WHERE polarity = 'negative') AS negative
FROM polar GROUP BY user_id"""

CLEAN_POST_TEXT_SQL = "WITH " + CURRENT_POSTS_CTE + """
SELECT post_id, """ + CLEAN_SQL.format(x="text") + """ AS clean FROM cur"""

LINE_TOPICS_SQL = "WITH " + CURRENT_LINES_CTE + """,
src AS (SELECT row_number() OVER () AS __id, post_id, line_no, line FROM cur_lines),""" + LINE_TOPIC_CTE + """
SELECT post_id, line_no, topic FROM topics"""

WHOLE_TERM_POSTS_SQL = "WITH " + CURRENT_POSTS_CTE + """,
terms AS (SELECT DISTINCT priority, lower(term) AS term FROM topic_terms)
SELECT c.post_id, CAST(min(t.priority) AS INTEGER) AS priority
FROM cur c JOIN terms t
  ON regexp_matches(lower(c.text), '(^|[^A-Za-z0-9_])' || regexp_escape(t.term) || '($|[^A-Za-z0-9_])')
WHERE c.text IS NOT NULL GROUP BY c.post_id"""

TOPIC_COMPETITORS_SQL = "WITH " + CURRENT_LINES_CTE + """,
src AS (SELECT row_number() OVER () AS __id, post_id, line_no, line FROM cur_lines),""" + LINE_TOPIC_CTE + """,
all_hits AS (SELECT DISTINCT __id, topic AS competitor FROM topic_hits)
SELECT t.topic, a.competitor, count(*) AS lines
FROM topics t JOIN all_hits a ON a.__id = t.__id AND a.competitor <> t.topic
GROUP BY 1, 2"""

TOPIC_SHARE_DAILY_SQL = "WITH " + CURRENT_LINES_CTE + """,
src AS (SELECT row_number() OVER () AS __id, line,
               CAST(to_timestamp(floor(epoch(created_at) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day
        FROM cur_lines WHERE lang = 'en' AND created_at IS NOT NULL),""" + LINE_TOPIC_CTE + """,
totals AS (SELECT day, count(*) AS all_lines FROM src GROUP BY day)
SELECT t.day, t.topic, count(*) AS lines, any_value(a.all_lines) AS all_lines, count(*) / any_value(a.all_lines) AS share
FROM topics t JOIN totals a USING (day) GROUP BY t.day, t.topic"""

LEXICON_COVERAGE_SQL = "WITH " + CURRENT_POSTS_CTE + """,
toks AS (SELECT lang, unnest(list_filter(string_split(""" + CLEAN_SQL.format(x="text") + """, ' '), lambda x: length(x) > 1)) AS token
         FROM cur WHERE text IS NOT NULL)
SELECT lang, count(*) AS tokens, count(*) FILTER (WHERE token IN (SELECT token FROM lexicon)) AS known,
       count(*) FILTER (WHERE token IN (SELECT token FROM lexicon)) / count(*) AS coverage
FROM toks GROUP BY lang"""

TOP_CLEAN_WORDS_SQL = "WITH " + CURRENT_POSTS_CTE + """,
toks AS (SELECT unnest(list_filter(string_split(""" + CLEAN_SQL.format(x="text") + """, ' '), lambda x: length(x) > 1)) AS word
         FROM cur WHERE lang = 'en' AND text IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM (SELECT word, count(*) AS occurrences FROM toks GROUP BY word) ORDER BY rank LIMIT 100"""

TOPIC_DICTIONARY_ISSUES_SQL = """
WITH t AS (SELECT priority, topic, term, lower(term) AS low FROM topic_terms)
SELECT priority, topic, term, 'repeated' AS issue FROM t
WHERE (SELECT count(*) FROM t t2 WHERE t2.low = t.low) >= 2
UNION ALL
SELECT priority, topic, term, 'fused' FROM t WHERE contains(substr(term, 2), '#')
UNION ALL
SELECT priority, topic, term, 'shadowed' FROM t
WHERE EXISTS (SELECT 1 FROM t t2 WHERE t2.low <> t.low AND contains(t.low, t2.low))"""
