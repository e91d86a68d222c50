"""Both jobs from one feed, stopped and started again, and watchlists of any size on streams.  The messages are made up."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from murmur.functions.sentiment import Lexicon
from murmur.functions.topics import TopicDictionary
from murmur.sources.tables import FEED_RAW
from murmur.streaming.dashboard import read_dashboard, start_dashboard
from tests.test_streaming import  write_file

NOON = dt.datetime(2026, 3, 1, 12)
TOPICS = TopicDictionary.from_rows([(1, "Sky", "#sky"), (2, "Car", "#car")])
WORDS = Lexicon({"good": 1.9, "bad": -2.5})
FEED = [
    ["good #Sky\nbad #sky #Car", "#car", 5],
    ["#car #CAR", "good #car", None],
    ["nothing"],
    ["#sky good #sky"],
]


@pytest.fixture(scope="module")
def watch(spark):
    return spark.createDataFrame([("#SKY",), ("#car",)], "tag string")


def run(spark, watch, src, root, steps):
    """Start all jobs and stop them once the first ``steps`` have taken in what is there."""
    feed = spark.readStream.schema(FEED_RAW).option("maxFilesPerTrigger", 1).parquet(src)
    queries = start_dashboard(feed, watch, TOPICS, WORDS, root, console=True)
    for query in queries[:steps]:
        query.processAllAvailable()
    for query in queries:
        query.stop()


def test_stopped_and_started_again(spark, watch, tmp_path, capsys):
    src, root = str(tmp_path / "in"), str(tmp_path / "job")
    os.makedirs(src)
    run(spark, watch, src, root, 3)
    assert {r["job"]: (r["labels"], r["data"]) for r in read_dashboard(spark, root).collect()} == {"trends": ([], []), "sentiment": ([], [])}
    # The second stop comes when only the intake, the third when only one job has caught up.
    for order, (texts, steps) in enumerate(zip(FEED, (3, 1, 2, 3), strict=True)):
        rows = [(json.dumps({"id": i, "text": text}), NOON) for i, text in enumerate(texts)]
        write_file(spark, rows, FEED_RAW, src, f"f{order}", order)
        run(spark, watch, src, root, steps)
    rows = {r["job"]: (r["labels"], r["data"]) for r in read_dashboard(spark, root).collect()}
    assert rows["trends"] == (["#car", "#sky"], [5, 4])
    assert rows["sentiment"] == (["Car-neutral", "Sky-positive", "Car-positive", "Sky-negative"], [2, 2, 1, 1])
    rejected = spark.read.parquet(root + "/intake").where("kind = 'rejected'")
    assert sorted(r["reason"] for r in rejected.collect()) == ["text_not_string", "text_not_string"]
    assert "#car".ljust(40) + " 5" in capsys.readouterr().out.splitlines()
