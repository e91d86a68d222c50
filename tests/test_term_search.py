"""Dictionaries of any size: the automaton against one test per term."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from murmur.functions import topics
from murmur.functions.term_search import TermSearch
from murmur.functions.topics import TopicDictionary
from murmur.operators.term_counts import count_term_lines, matched_terms
from murmur.plans import graphs, inputs, sentiment, trends
from murmur.sources.tables import read_table

# Made-up texts: overlapping terms, fused tags, odd boundaries, characters beyond ASCII, nulls.
TEXTS = ["x#A b", "b", "", None, "#longterm!", "#lo", "a_#rap #rapids", "naïve é#a", "日本#rap語", "#a#b\t#a", "b#A" * 3000]
TERMS = ["#a", "b", "#longterm", "#rap", "rap", "#a#b", "é", "語", "never"]


def test_labels_and_terms(spark):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, text string")
    search = TermSearch({term: [n, 100] for n, term in enumerate(TERMS)})
    low = F.lower("text")
    got = texts.select(
        "i", search.labels_in(low), search.labels_in(low, whole=True), search.terms_in(low), search.without_matching_tokens(low)
    )
    rows = {r[0]: tuple(r[1:]) for r in got.collect()}
    for i, text in enumerate(TEXTS):
        if text is None:
            assert rows[i] == (None, None, None, None)
            continue
        text = text.lower()
        inside = [n for n, t in enumerate(TERMS) if t in text]
        alone = [n for n, t in enumerate(TERMS) if re.search(rf"(?<![A-Za-z0-9_]){re.escape(t)}(?![A-Za-z0-9_])", text)]
        free = " ".join(w for w in text.split() if not any(t in w for t in TERMS))
        assert rows[i] == (inside + [100] * bool(inside), alone + [100] * bool(alone), sorted(TERMS[n] for n in inside), free)


def test_empty_dictionaries_and_terms(spark):
    texts = spark.createDataFrame([("a b",), ("a_b",), (None,)], "text string")
    text = F.col("text")
    none, empty = TermSearch({}), TermSearch({"": [7]})
    got = texts.select(none.labels_in(text), none.terms_in(text), none.without_matching_tokens(text), empty.labels_in(text)).collect()
    assert [tuple(r) for r in got] == [([], [], "a b", [7]), ([], [], "a_b", [7]), (None,) * 4]


def test_searched_equals_chained(spark, small_dir, odd_dir, monkeypatch):
    for base in (small_dir, odd_dir):
        lines = inputs.lines_of(inputs.current_posts(spark, base)).select("post_id", "line_no", "line")
        line, results = F.col("line"), []
        for most in (100, 0):
            monkeypatch.setattr(topics, "CHAINED_TERMS", most)
            d = TopicDictionary.from_table(read_table(spark, base, "topic_terms"))
            columns = [d.priority_of(line), d.all_topics_of(line), d.mentions_any(line), d.whole_term_priority(line)]
            rows = d.with_topic(lines, "line").select("post_id", "line_no", "topic", *columns).collect()
            results.append(sorted(map(tuple, rows), key=repr))
        assert results[0] == results[1] and results[0]


@pytest.fixture(scope="module")
def padded_dir(spark, small_dir, tmp_path_factory):
    """The small tables with 200,000 made-up terms that occur in no post."""
    base = str(tmp_path_factory.mktemp("padded"))
    for name in ("statuses", "relay_lines", "lexicon", "modifiers"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(base, f"{name}.parquet"))
    pad = spark.range(200_000).select(
        F.lit(0).alias("priority"), F.lit("Pad").alias("topic"), F.format_string("#zzpad%07d", "id").alias("term")
    )
    real = read_table(spark, small_dir, "topic_terms").select("priority", "topic", "term")
    real.unionByName(pad).write.parquet(os.path.join(base, "topic_terms.parquet"))
    return base


@pytest.mark.parametrize(
    "job",
    [
        sentiment.topic_sentiment_batch,
        sentiment.line_topics,
        sentiment.track_filter_posts,
        sentiment.competing_topic_lines,
        sentiment.topic_dictionary_audit,
        sentiment.topic_share_daily,
        trends.unmatched_hashtags,
        graphs.topic_propagation,
    ],
)
def test_two_hundred_thousand_terms(spark, small_dir, padded_dir, job):
    got, want = (sorted(map(repr, job(spark, base).collect())) for base in (padded_dir, small_dir))
    assert got == want and got


def test_term_lines(spark, tmp_path):
    lines = spark.createDataFrame([(t,) for t in [*TEXTS, TEXTS[0]]], "line string")
    terms = spark.createDataFrame([(t,) for t in [*TERMS, "#A", "", None, "B"]], "term string")
    want = {t: sum(t in (x or "").lower() for x in [*TEXTS, TEXTS[0]] if x is not None) for t in [*TERMS, ""]}
    for size in (250_000, 2):
        got = count_term_lines(lines, terms, block_terms=size).collect()
        assert {r.term: r.lines for r in got} == want and len(got) == len(want)
    # The same dictionary on a stream.
    lines.repartition(3).write.parquet(str(tmp_path / "lines"))
    stream = spark.readStream.schema("line string").option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "lines"))
    counts = matched_terms(stream, terms, block_terms=5).groupBy("term").count()
    query = counts.writeStream.format("memory").queryName("term_lines").outputMode("complete").trigger(availableNow=True).start()
    query.awaitTermination()
    got = {r["term"]: r["count"] for r in spark.table("term_lines").collect()}
    assert got == {t: n for t, n in want.items() if n and t}
