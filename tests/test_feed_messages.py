"""Which feed messages count as one JSON object, and how report lines are padded."""

from __future__ import annotations

from datetime import datetime

from murmur.functions.text import clean_text
from murmur.operators.snapshots import console_report
from murmur.sources.feed import classify, parse_posts


def test_only_single_objects_are_accepted(spark):
    """The broken messages are made up for the test."""
    messages = {
        '{"text":"a"}': "accepted",
        ' {"text":"a"} \n': "accepted",
        '{"text":"a"} x}': "malformed",
        '{"text":"a"},{"text":"b"}': "malformed",
        '{"text":"a"}{"text":"b"}': "malformed",
        '[{"text":"a"}]': "malformed",
        '{"text":"a"},"x",{}': "malformed",
        '{"text":"a"},{}': "malformed",
        '{"text":5,"text":"a","user":{"id":1,"id":2}}': "accepted",
        '{"text":"a","text":5}': "text_not_string",
        "": "malformed",
    }
    rows = classify(spark.createDataFrame([(m,) for m in messages], "value string")).collect()
    assert {r["value"]: r["reason"] for r in rows} == messages


def test_last_value_of_a_repeated_key_counts(spark):
    """The message is made up for the test."""
    message = '{"id":1,"id":7,"text":"a","text":"b","user":{"id":1,"id":2}}'
    feed = spark.createDataFrame([(message, datetime(2026, 3, 1))], "value string, received_at timestamp")
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    row = parse_posts(feed).first()
    assert (row["post_id"], row["text"], row["user_id"]) == (7, "b", 2)
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == before


def test_links_end_at_any_white_space(spark):
    texts = {"see http://a.b/c\u3000next word": "see next word", "x://y\u00a0z": "z", "http://a\u0085b": "b", "http://é.b c": "c"}
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", clean_text("text").alias("clean")).collect()
    assert {r["text"]: r["clean"] for r in got} == texts


def test_report_pads_by_characters(spark):
    rows = [(1, 0, datetime(2026, 3, 1), "#go\U0001F680", 7), (1, 0, datetime(2026, 3, 1), "#" + "x" * 44, 5)]
    report = console_report(spark.createDataFrame(rows, "run_id long, batch_id long, emitted_at timestamp, label string, n long"))
    lines = [r["text"] for r in report.orderBy("line_no").collect()][1:]
    assert lines == ["#go\U0001F680" + " " * 36 + " 7", "#" + "x" * 44 + " 5"]
