"""Dictionaries and lexicons of full size give the same results as their small core."""

from __future__ import annotations

from pyspark.sql import functions as F

from murmur.functions.sentiment import Lexicon
from murmur.functions.topics import TopicDictionary
from murmur.plans import trends

# Made-up rows that match nothing.
PADDING = 10_000


def test_ten_thousand_terms_and_words(spark):
    core = [(2, "Sky", "#sky"), (1, "Car", "#car")]
    small = TopicDictionary.from_rows(core)
    large = TopicDictionary.from_rows(core + [(1, "Car", f"#zz{i}") for i in range(PADDING)])
    valences = {"good": 1.9, "bad": -2.5}
    words = Lexicon(valences), Lexicon(valences | {f"zz{i}": 1.0 for i in range(PADDING)})
    lines = spark.createDataFrame([("Good #SKY day",), ("bad #car #sky",), ("nothing",), ("",), (None,)], "line string")
    line = F.col("line")
    for d, lexicon in zip((small, large), words, strict=True):
        got = lines.select(d.topic_of(line), d.mentions_any(line), d.all_topics_of(line), d.without_terms(line), lexicon.score(line))
        rows = [tuple(r) for r in got.collect()]
        assert [r[0] for r in rows] == ["Sky", "Car", None, None, None]
        assert [r[3] for r in rows] == ["good day", "bad", "nothing", "", None]
        if d is small:
            want = rows
    assert rows == want


def test_post_with_thousands_of_tags(spark, tmp_path, small_dir):
    post = spark.read.parquet(f"{small_dir}/statuses.parquet").where("text is not null").limit(1)
    text = " ".join(f"#t{i}" for i in range(3000))
    post.withColumn("text", F.lit(text)).write.parquet(str(tmp_path / "statuses.parquet"))
    assert trends.tag_cooccurrence_pairs(spark, str(tmp_path)).count() == 3000 * 2999 // 2
