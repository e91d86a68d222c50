"""Event-time counts with a watermark, and topic propagation over hashtags.

Feed messages, posts and hashtags here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from murmur.plans import graphs
from murmur.sources.tables import FEED_RAW, STATUSES
from murmur.streaming.replay import read_staged, stage_by_arrival

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def msg(post_id, created, text):
    return json.dumps({"id": post_id, "created_at": created.strftime("%a %b %d %H:%M:%S +0000 %Y"), "text": text})


def test_topic_propagation_rounds(spark, scratch_dir):
    base = os.path.join(scratch_dir, "tables")
    t = dt.datetime(2026, 3, 1)

    def post(pid, text):
        return (pid, t, pid, "u", "en", text, None, None, None, None, "web", t)

    posts = [
        post(1, "#Hoop #fresh"),
        post(2, "#hoop #fresh #far"),
        post(3, "#fresh #kickoff #far"),
        post(4, "#kick #kickoff"),
        post(5, "#far #next"),
        post(6, "#alone"),
    ]
    spark.createDataFrame(posts, STATUSES).write.parquet(os.path.join(base, "statuses.parquet"))
    spark.createDataFrame([(1, "Ball", "#hoop"), (2, "Kick", "#kick")], "priority int, topic string, term string").write.parquet(
        os.path.join(base, "topic_terms.parquet")
    )
    got = {r["tag"]: (r["topic"], r["round"], r["support"]) for r in graphs.topic_propagation(spark, base).collect()}
    assert got["#hoop"] == ("Ball", 0, None)
    assert got["#kick"] == ("Kick", 0, None)
    assert got["#kickoff"] == ("Kick", 0, None)  # contains the term '#kick'
    assert got["#fresh"] == ("Ball", 1, 2)  # two posts with #hoop beat one with #kickoff
    assert got["#far"][:2] == ("Ball", 1)  # tie 1:1 between Ball and Kick goes to the earlier topic
    assert got["#next"] == ("Ball", 2, 1)
    assert "#alone" not in got


def test_replayed_bucket_comes_from_many_files(spark, scratch_dir):
    rows = [(f"m{i}", T0 + dt.timedelta(days=i % 2)) for i in range(400)] + [("alone", T0 + dt.timedelta(days=5))]
    staged = os.path.join(scratch_dir, "staged")
    assert stage_by_arrival(spark.createDataFrame(rows, FEED_RAW), "received_at", staged) == 3
    files = [len([f for f in names if f.endswith(".parquet")]) for _, _, names in os.walk(staged)]
    assert sum(files) > 3 and max(files) == 1
    batches = []
    query = read_staged(spark, staged, FEED_RAW).writeStream.trigger(availableNow=True).option(
        "checkpointLocation", os.path.join(scratch_dir, "c")
    ).foreachBatch(lambda df, _: batches.append(sorted(r["value"] for r in df.collect()))).start()
    query.awaitTermination()
    days = [sorted(f"m{i}" for i in range(400) if i % 2 == day) for day in (0, 1)]
    assert batches == [*days, ["alone"]]
