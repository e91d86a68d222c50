"""Streaming jobs: batch equivalence, restarts and idempotent sinks.

Input files are small tables written here, one file per micro-batch, with
increasing modification times so the file source reads them in order.  The
post texts and feed messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from murmur.operators.mentions import Watchlist
from murmur.streaming.sinks import SnapshotSink, read_snapshots

WATCH = Watchlist.of(["#Hoop", "#Bets", "#hoop"])


def write_file(spark, rows, schema, folder, name, order):
    """One parquet file holding ``rows``, stamped as the ``order``-th file."""
    tmp = os.path.join(folder, f"_tmp_{name}")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = os.path.join(folder, f"{name}.parquet")
    os.replace(os.path.join(tmp, part), target)
    os.utime(target, (1_000_000 + order, 1_000_000 + order))
    return target


def relay_rows(tick, *lines):
    return [(tick, None, line) for line in lines]


def snapshot_table(spark, path):
    rows = read_snapshots(spark, path).select("batch_id", "label", "n").collect()
    out: dict[int, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["batch_id"], {})[r["label"]] = r["n"]
    return out


def test_snapshot_sink_overwrites_replayed_batch(spark, scratch_dir):
    path = os.path.join(scratch_dir, "snaps")
    sink = SnapshotSink(path, "trends", 1, F.col("tag"), F.col("mentions"), [F.desc("mentions")], limit=10)
    state = spark.createDataFrame([("#a", 2), ("#b", 1)], "tag string, mentions long")
    sink(state, 0)
    sink(state, 1)
    sink(state.where("tag = '#a'"), 1)
    snaps = snapshot_table(spark, path)
    assert snaps == {0: {"#a": 2, "#b": 1}, 1: {"#a": 2}}


def test_published_series(spark, scratch_dir):
    got = []
    sink = SnapshotSink(
        os.path.join(scratch_dir, "snaps"), "trends", 1, F.col("tag"), F.col("mentions"),
        [F.desc("mentions"), F.asc("tag")], limit=10, publisher=lambda b, labels, data: got.append((b, labels, data)),
    )
    sink(spark.createDataFrame([("#b", 1), ("#a", 2), ("#c", 1)], "tag string, mentions long"), 4)
    assert got == [(4, json.dumps(["#a", "#b", "#c"]), json.dumps([2, 1, 1]))]


def feed_msg(post_id, text, user=1):
    return json.dumps({"id": post_id, "text": text, "user": {"id": user}})
