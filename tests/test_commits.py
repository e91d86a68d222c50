"""Single-commit table replacement: merge and compaction writers."""

from __future__ import annotations

import os

from murmur.operators.snapshots import compact
from murmur.plans import snapshots
from murmur.sources.commits import committed_versions, read_committed, write_committed
from tests.compare import normalise


def test_newest_commit_wins_and_partial_writes_stay_hidden(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    write_committed(spark.createDataFrame([(1,)], "x int"), root)
    v2 = write_committed(spark.createDataFrame([(2,), (3,)], "x int"), root)
    # A version folder without a marker, as a failed writer would leave it.
    spark.createDataFrame([(9,)], "x int").write.parquet(os.path.join(root, "v=999999999999999-unfinished"))
    assert committed_versions(spark, root)[-1] == v2
    assert sorted(r.x for r in read_committed(spark, root).collect()) == [2, 3]


def test_compaction_commit_is_idempotent(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "snaps")
    snapshots.snapshot_table_compaction(spark, small_dir, root)
    first = read_committed(spark, root)
    again = compact(first)
    assert normalise(map(tuple, again.collect())) == normalise(map(tuple, first.collect()))
