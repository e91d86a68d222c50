"""Decoding raw feed messages.

Each ``feed_raw.value`` is parsed once into a VARIANT with
``try_parse_json``; fields are read with their JSON type checked, so a
number where a string belongs gives null instead of being coerced the way
``from_json`` would.  A message is *accepted* when it is a JSON object whose
top-level ``text`` is a string (the empty string included); otherwise it is
rejected as ``malformed`` (not a JSON object), ``no_text`` (an object without
``text``, such as delete and rate notices) or ``text_not_string``.

An object that repeats a key is still an object; the key's last value counts.

Everything here is a per-row expression, so the same functions serve batch
reads and Structured Streaming.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.text import split_lines

ACCEPTED = "accepted"
MALFORMED = "malformed"
NO_TEXT = "no_text"
TEXT_NOT_STRING = "text_not_string"

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_TYPES = INTEGER_TYPES + ("FLOAT", "DOUBLE")

# Day names and the rest of the feed's time format ('Sun Mar 01 12:00:00 +0000 2026').
DAY_NAME = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Expressions that are added to a DataFrame meanwhile parse objects with repeated keys, the last value counting.

    Spark fixes this setting when an expression joins a plan, so the session gets its own value back."""
    before = spark.conf.get(REPEATED_KEYS)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(REPEATED_KEYS, before)


def parsed(value: Column) -> Column:
    """The message as a VARIANT when it is a JSON object; null when it is not
    valid JSON, not an object, or carries text after the closing brace."""
    ends_clean = F.regexp_like(value, F.lit(r"\}[ \t\r\n]*$"))
    # The parser stops after the first value, so the message is read as the first
    # of two: anything left behind it breaks the pair or makes it longer.
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"end"]')))
    two = lambda v: (json_type(v, "$[1]") == "STRING") & json_type(v, "$[2]").isNull()
    alone = lambda v: F.when(two(v), F.variant_get(v, "$[0]", "variant"))
    return F.when(ends_clean, F.get(F.transform(F.array(pair), alone), F.lit(0)))


def json_type(v: Column, path: str) -> Column:
    """Variant type name at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``,
    ``VOID`` for JSON null); null when the path is absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def is_object(v: Column, path: str = "$") -> Column:
    return F.coalesce(json_type(v, path).startswith("OBJECT<"), F.lit(False))


def string_at(v: Column, path: str) -> Column:
    return F.when(json_type(v, path) == "STRING", F.variant_get(v, path, "string"))


def long_at(v: Column, path: str) -> Column:
    return F.when(json_type(v, path).isin(*INTEGER_TYPES), F.variant_get(v, path, "bigint"))


def double_at(v: Column, path: str) -> Column:
    t = json_type(v, path)
    return F.when(t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL"), F.try_variant_get(v, path, "double"))


def reason(v: Column) -> Column:
    """Why a message is rejected, or ``accepted``."""
    return (
        F.when(~is_object(v), F.lit(MALFORMED))
        .when(F.variant_get(v, "$.text", "variant").isNull(), F.lit(NO_TEXT))
        .when(json_type(v, "$.text") != "STRING", F.lit(TEXT_NOT_STRING))
        .otherwise(F.lit(ACCEPTED))
    )


def classify(feed: DataFrame) -> DataFrame:
    """Add ``__v`` (the parsed message) and ``reason`` to feed rows.

    The message is parsed exactly once per row: the parse and the reason are
    computed inside a one-element generator, so later filters on ``reason``
    (or on fields read from ``__v``) cannot be pushed below it, which would
    copy the parse into every predicate."""
    once = F.transform(
        F.array(parsed(F.col("value"))), lambda v: F.struct(v.alias("__v"), reason(v).alias("reason"))
    )
    with repeated_keys_allowed(feed.sparkSession):
        return feed.select("*", F.inline(once))


def rejected(feed: DataFrame) -> DataFrame:
    """Rows that cannot yield post text, with the reason; repeats kept."""
    return classify(feed).where(F.col("reason") != ACCEPTED).select("value", "received_at", "reason")


def accepted(feed: DataFrame) -> DataFrame:
    """Accepted rows with ``__v``, ``text`` and the integer ``post_id`` (or null)."""
    ok = classify(feed).where(F.col("reason") == ACCEPTED)
    return ok.withColumn("text", F.variant_get(F.col("__v"), "$.text", "string")).withColumn(
        "post_id", long_at(F.col("__v"), "$.id")
    )


def feed_lines(feed: DataFrame) -> DataFrame:
    """Every line of every accepted message: received_at, post_id, line_no, line."""
    ok = accepted(feed)
    lines = ok.select("received_at", "post_id", F.posexplode(split_lines(F.col("text"))).alias("line_no", "line"))
    return lines.withColumn("line_no", (F.col("line_no") + 1).cast("int"))


def first_arrivals(feed: DataFrame) -> DataFrame:
    """Accepted messages with an integer id, one per id: the earliest
    ``received_at``, ties to the smallest ``value``.  Columns: post_id,
    received_at, value."""
    ok = accepted(feed).where(F.col("post_id").isNotNull())
    first = ok.groupBy("post_id").agg(F.min(F.struct("received_at", "value")).alias("__first"))
    return first.select("post_id", "__first.received_at", "__first.value")


def feed_created_at(v: Column) -> Column:
    raw = string_at(v, "$.created_at")
    return F.when(raw.rlike(DAY_NAME), F.try_to_timestamp(F.substring(raw, 5, 1 << 16), F.lit(TIME_FORMAT)))


def post_fields(v: Column, received_at: Column) -> list[Column]:
    """The stored-post columns decoded from a parsed message."""
    place = F.when(
        is_object(v, "$.place"),
        F.struct(
            string_at(v, "$.place.country_code").alias("country_code"),
            double_at(v, "$.coordinates.coordinates[0]").alias("lon"),
            double_at(v, "$.coordinates.coordinates[1]").alias("lat"),
        ),
    )
    return [
        long_at(v, "$.id").alias("post_id"),
        feed_created_at(v).alias("created_at"),
        long_at(v, "$.user.id").alias("user_id"),
        string_at(v, "$.user.screen_name").alias("screen_name"),
        string_at(v, "$.lang").alias("lang"),
        string_at(v, "$.text").alias("text"),
        string_at(v, "$.extended_tweet.full_text").alias("full_text"),
        long_at(v, "$.retweeted_status.id").alias("retweet_of"),
        long_at(v, "$.in_reply_to_status_id").alias("reply_to"),
        place.alias("place"),
        string_at(v, "$.source").alias("source"),
        received_at.alias("ingested_at"),
    ]


def _parsed_first_arrivals(feed: DataFrame) -> DataFrame:
    with repeated_keys_allowed(feed.sparkSession):
        return first_arrivals(feed).withColumn("__v", F.try_parse_json(F.col("value")))


def parse_posts(feed: DataFrame) -> DataFrame:
    """One decoded post per id, from its first accepted arrival."""
    first = _parsed_first_arrivals(feed)
    return first.select(*post_fields(F.col("__v"), F.col("received_at")))


def full_texts(feed: DataFrame) -> DataFrame:
    """post_id, is_retweet and the untruncated text of each first arrival."""
    first = _parsed_first_arrivals(feed)
    v = F.col("__v")
    is_rt = is_object(v, "$.retweeted_status")
    chosen = F.when(
        is_rt,
        F.coalesce(string_at(v, "$.retweeted_status.extended_tweet.full_text"), string_at(v, "$.retweeted_status.text")),
    ).otherwise(F.coalesce(string_at(v, "$.extended_tweet.full_text"), string_at(v, "$.text")))
    return first.select("post_id", is_rt.alias("is_retweet"), chosen.alias("full_text"))


def deleted_ids(feed: DataFrame) -> DataFrame:
    """Distinct post ids named by delete notices."""
    once = F.transform(
        F.array(parsed(F.col("value"))), lambda v: F.struct(long_at(v, "$.delete.status.id").alias("post_id"))
    )
    with repeated_keys_allowed(feed.sparkSession):
        notices = feed.select(F.inline(once))
    return notices.where(F.col("post_id").isNotNull()).distinct()
