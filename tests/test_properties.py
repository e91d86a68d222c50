"""Properties over generated text, and plan checks of the two counting jobs."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from murmur.functions.text import clean_text
from murmur.plans import inputs, sentiment, trends

# Made-up post text: words, tags in mixed case, mentions, links, symbols,
# accents, emoji and every kind of line break.
PIECES = st.sampled_from(
    ["#Hoop", "#hoop,", "#a#b", "@fan_7", "https://x.example/a#b", "café", "😀", "don't", "\t", "\r\n", "\n", "\r", " ", "  ", "Good", "BAD", "x"]
)
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=30)


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_cleaning_is_idempotent_and_plain(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(clean_text(F.col("t")).alias("c")).select("c", clean_text(F.col("c")).alias("cc")).collect()
    for r in rows:
        assert r["c"] == r["cc"]
        assert re.fullmatch(r"([a-z0-9]+( [a-z0-9]+)*)?", r["c"])


def test_topic_counts_sum_to_keyword_lines(spark, small_dir):
    counts = sentiment.topic_sentiment_batch(spark, small_dir)
    lines = inputs.lines_of(inputs.english_posts(spark, small_dir))
    dictionary = inputs.topic_dictionary(spark, small_dir)
    matched = lines.where(dictionary.mentions_any(F.col("line"))).count()
    assert counts.select(F.sum("n")).first()[0] == matched > 0


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_plans_stay_in_the_jvm(spark, small_dir):
    for df in (trends.hashtag_trends_batch(spark, small_dir), sentiment.topic_sentiment_batch(spark, small_dir)):
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "Exchange" in plan
