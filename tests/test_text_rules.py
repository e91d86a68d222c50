"""Unit cases for tokens, hashtags, cleaning, topics, scoring and JSON checks.

All inputs are small rows built here; the posts, lexicon values and topic
terms are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmur.functions.sentiment import Lexicon, polarity
from murmur.functions.text import clean_text, hashtags, mention_handles, split_lines, tokens
from murmur.functions.topics import TopicDictionary
from murmur.functions.config import MAX_LITERAL_ROWS
from murmur.operators.mentions import Watchlist, explode_watch_mentions
from murmur.sources import feed as fd

WATCH = Watchlist.of(["#Hoop", "#hoopPlayoffs", "#Bets", "#hoop"])
TOPICS = TopicDictionary.from_rows(
    [
        (1, "Ball", "#Hoop"),
        (1, "Ball", "#Nets"),
        (2, "Tech", "#Chip"),
        (2, "Tech", "#Orbit#Volt"),
        (3, "Kick", "#Kick"),
        (4, "News", "#Desk"),
        (4, "News", "#desk"),
        (5, "Beats", "#Rap"),
    ]
)
LEX = Lexicon(
    {"great": 3.0, "love": 3.0, "win": 2.5, "good": 2.0, "fine": 0.8, "okay": 0.7, "meh": -0.8, "terrible": -2.0, "awful": -2.0, "bad": -2.5},
    {"very": ("booster", 0.293), "slightly": ("booster", -0.293), "not": ("negator", -0.74), "never": ("negator", -0.74)},
)


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "x string")
    return df.select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("#Hoop and #hoop", ["#hoop", "#hoop"]),
        ("go #hoop, go", []),
        ("#hoop\t#bets", []),
        ("#HoopPlayoffs tonight", ["#hoopplayoffs"]),
        ("a#hoop #hoop#bets", []),
        ("#Bets\n#hoop\r\n#HOOP", ["#bets", "#hoop", "#hoop"]),
        ("  #hoop  ", ["#hoop"]),
        ("", []),
    ],
)
def test_watch_matching(spark, text, expected):
    assert one(spark, text, WATCH.matching) == expected


def test_watchlist_case_duplicates_count_once():
    assert WATCH.tags == ("#bets", "#hoop", "#hoopplayoffs")


@pytest.mark.parametrize(
    "text, lines",
    [("a\nb", ["a", "b"]), ("a\r\nb", ["a", "b"]), ("a\rb\n\nc", ["a", "b", "", "c"]), ("", [""]), ("x\n", ["x", ""])],
)
def test_split_lines(spark, text, lines):
    assert one(spark, text, split_lines) == lines


def test_tokens_and_hashtags(spark):
    assert one(spark, "RT @ab_1: #A,b  x#y #\tz", tokens) == ["RT", "@ab_1:", "#A,b", "x#y", "#\tz"]
    assert one(spark, "RT @ab_1: #A,b  x#y # #Q", hashtags) == ["#a,b", "#q"]
    assert one(spark, "RT @Ab_1: hi @@x @ @z-y", mention_handles) == ["ab_1", "z"]


@pytest.mark.parametrize(
    "text, clean",
    [
        ("RT @fan_7: I LOVE it!!! #Hoop https://example.com/a?b=1", "rt 7 i love it hoop"),
        ("I don't like it :( #desk", "i don t like it desk"),
        ("café 😀 #Beats", "caf beats"),
        ("mail bob@example.com #chip", "mail bob com chip"),
        ("Q&amp;A\t#bbc", "q amp a bbc"),
        ("@only", ""),
        ("line one\r\nline two", "line one line two"),
    ],
)
def test_clean_text(spark, text, clean):
    assert one(spark, text, clean_text) == clean


def test_clean_text_null(spark):
    df = spark.createDataFrame([(None,)], "x string")
    assert df.select(clean_text(F.col("x"))).first()[0] is None


@pytest.mark.parametrize(
    "line, topic",
    [
        ("#Hoop and #hoop", "Ball"),
        ("go #hoop, go", "Ball"),
        ("#HoopPlayoffs tonight", "Ball"),
        ("#Rapids", "Beats"),
        ("#Orbit #Volt", None),
        ("#orbit#volt", "Tech"),
        ("#Beats then #Nets", "Ball"),
        ("see https://x.example/a#desk", "News"),
        ("nothing", None),
    ],
)
def test_topic_of(spark, line, topic):
    assert one(spark, line, TOPICS.topic_of) == topic


def test_dictionary_dedups_case():
    news = [t for t in TOPICS.topics if t[1] == "News"][0]
    assert news[2] == ("#desk",)


@pytest.mark.parametrize(
    "line, compound, label",
    [
        ("what a great win", 0.8176, "positive"),
        ("this is terrible", -0.4588, "negative"),
        ("schedule posted today", 0.0, "neutral"),
        ("not good at all", -0.357, "negative"),
        ("not very good", -0.4013, "negative"),
        ("very bad day", -0.5849, "negative"),
        ("slightly good", 0.4033, "positive"),
        ("good start but awful finish", -0.4588, "negative"),
        ("I LOVE it!!!", 0.6124, "positive"),
        ("I don't love it", 0.6124, "positive"),
        ("fine", 0.2023, "positive"),
        ("okay", 0.1779, "neutral"),
        ("meh", -0.2023, "negative"),
        ("", 0.0, "neutral"),
        ("very not good", -0.4134, "negative"),
        ("good good but", 0.4588, "positive"),
    ],
)
def test_scores(spark, line, compound, label):
    df = spark.createDataFrame([(line,)], "line string")
    row = LEX.with_compound(df, "line").select("compound", polarity(F.col("compound")).alias("p")).first()
    assert row["compound"] == pytest.approx(compound, abs=1e-9)
    assert row["p"] == label


def test_polarity_bounds(spark):
    df = spark.createDataFrame([(0.2,), (-0.2,), (0.2001,), (None,)], "c double")
    assert [r[0] for r in df.select(polarity(F.col("c"))).collect()] == ["neutral", "neutral", "positive", None]


def test_large_lexicon_uses_buckets(spark):
    big = Lexicon({f"w{i}": float(i % 7 - 3) for i in range(500)} | {"great": 3.0}, {"very": ("booster", 0.293)})
    df = spark.createDataFrame([("very great",), ("w10 w11",)], "line string")
    got = [r[0] for r in big.with_compound(df, "line").select("compound").collect()]
    assert got == pytest.approx([0.6478, 0.25], abs=1e-9)


@pytest.mark.parametrize(
    "value, reason",
    [
        ('{"text":"a"}', "accepted"),
        ('{"text":""}', "accepted"),
        ('{"limit":{"track":3}}', "no_text"),
        ('{"delete":{"status":{"id":5}}}', "no_text"),
        ('{"text":null}', "text_not_string"),
        ('{"text":5}', "text_not_string"),
        ('{"text":true}', "text_not_string"),
        ('{"text":["a"]}', "text_not_string"),
        ("{oops", "malformed"),
        ("", "malformed"),
        ("\n", "malformed"),
        ("[1,2]", "malformed"),
        ('"text"', "malformed"),
        ('{"text":"a"} trailing', "malformed"),
        ('{"text":"cut', "malformed"),
    ],
)
def test_feed_reasons(spark, value, reason):
    df = spark.createDataFrame([(value, None)], "value string, received_at timestamp")
    assert fd.classify(df).select("reason").first()[0] == reason


def test_feed_fields_typed(spark):
    # A made-up feed message with mistyped fields.
    msg = (
        '{"id": 7, "created_at": "Sun Mar 01 12:00:00 +0000 2026", "text": "hi", "user": {"id": "9", "screen_name": 3},'
        ' "lang": "en", "place": {"country_code": "FR"}, "coordinates": {"coordinates": [2.5, 48]},'
        ' "retweeted_status": {"id": 3}, "in_reply_to_status_id": null, "source": "web"}'
    )
    df = spark.createDataFrame([(msg, None)], "value string, received_at timestamp")
    row = fd.parse_posts(df).first()
    assert row["post_id"] == 7 and row["user_id"] is None and row["screen_name"] is None
    assert row["created_at"].isoformat() == "2026-03-01T12:00:00"
    assert row["retweet_of"] == 3 and row["reply_to"] is None
    assert tuple(row["place"]) == ("FR", 2.5, 48.0)


def test_bad_day_name_gives_null_time(spark):
    msg = '{"id": 1, "created_at": "Xyz Mar 01 12:00:00 +0000 2026", "text": "hi"}'
    df = spark.createDataFrame([(msg, None)], "value string, received_at timestamp")
    assert fd.parse_posts(df).first()["created_at"] is None


def test_large_watchlist_uses_join_and_agrees(spark):
    # Made-up posts; the watchlist is padded past the literal bound.
    posts = spark.createDataFrame(
        [("#Hoop and #hoop",), ("#bets, #Bets",), ("none",), (None,), ("#t5 #T5",)], "text string"
    )
    small = spark.createDataFrame([("#Hoop",), ("#BETS",), ("#t5",)], "tag string")
    big = small.unionByName(spark.createDataFrame([(f"#pad{i}",) for i in range(MAX_LITERAL_ROWS + 10)], "tag string"))

    def counts(watch):
        rows = explode_watch_mentions(posts, "text", watch).groupBy("tag").count().collect()
        return sorted(map(tuple, rows))

    assert counts(big) == counts(small) == [("#bets", 1), ("#hoop", 2), ("#t5", 2)]
