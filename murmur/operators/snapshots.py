"""Operators over stored count snapshots.

The snapshot table has one row per (run_id, job, batch_id, label) written by
a counting run, holding the running total ``n`` at that batch.  Replayed
batches write their rows again (later ``emitted_at``), and rows can be stored
out of order; every operator here reduces such copies to the last write
before using them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.timeparts import utc_text

SNAPSHOT_COLUMNS = ["run_id", "job", "batch_id", "emitted_at", "label", "n"]
LABEL_WIDTH = 40


def compact(snapshots: DataFrame) -> DataFrame:
    """One row per (run_id, job, batch_id, label): the last write, ties to the larger n."""
    best = snapshots.groupBy("run_id", "job", "batch_id", "label").agg(
        F.max(F.struct("emitted_at", "n")).alias("__last")
    )
    return best.select("run_id", "job", "batch_id", F.col("__last.emitted_at").alias("emitted_at"), "label", F.col("__last.n").alias("n"))


def latest_per_label(snapshots: DataFrame) -> DataFrame:
    """Per (run_id, job, label): the greatest batch and the n last written there."""
    best = snapshots.groupBy("run_id", "job", "label").agg(F.max(F.struct("batch_id", "emitted_at", "n")).alias("__b"))
    return best.select("run_id", "job", "label", F.col("__b.batch_id").alias("batch_id"), F.col("__b.n").alias("n"))


def deltas(snapshots: DataFrame) -> DataFrame:
    """Per-batch increments of each label's running total within its run."""
    rows = compact(snapshots)
    w = Window.partitionBy("run_id", "job", "label").orderBy("batch_id")
    prev = F.lag("n").over(w)
    return rows.select(
        "run_id", "job", "label", "batch_id", "n", F.when(prev.isNull(), F.col("n")).otherwise(F.col("n") - prev).alias("delta")
    )


def newest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Per job, the compacted rows of its newest snapshot and that snapshot's
    latest emitted_at (``snap_emitted_at``)."""
    per_snap = snapshots.groupBy("job", "run_id", "batch_id").agg(F.max("emitted_at").alias("snap_emitted_at"))
    newest = per_snap.groupBy("job").agg(F.max(F.struct("snap_emitted_at", "run_id", "batch_id")).alias("__n")).select(
        "job", "__n.snap_emitted_at", "__n.run_id", "__n.batch_id"
    )
    # One row per job value; adaptive execution broadcasts it from its
    # measured size, so the snapshot rows are not shuffled for the filter.
    wanted = snapshots.join(newest, ["job", "run_id", "batch_id"], "left_semi")
    return compact(wanted).join(newest, ["job", "run_id", "batch_id"])


def chart_series(rows: DataFrame, group: list[str], label: Column, value: Column) -> DataFrame:
    """Aligned ``labels``/``data`` arrays per group, ordered by value
    descending then label ascending; the arrays hold one snapshot's labels."""
    entries = F.sort_array(F.collect_list(F.struct((-value).alias("neg"), label.alias("label"), value.alias("n"))))
    agg = rows.groupBy(*group).agg(entries.alias("__e"))
    return agg.select(
        *group,
        F.transform("__e", lambda e: e["label"]).alias("labels"),
        F.transform("__e", lambda e: e["n"]).alias("data"),
    )


def console_report(snapshots: DataFrame) -> DataFrame:
    """Console lines of every snapshot: a time banner (line 0), then one
    ``label`` padded to 40 columns plus the count per label (lines 1..)."""
    per_label = snapshots.groupBy("run_id", "batch_id", "label").agg(F.max(F.struct("emitted_at", "n")).alias("__l"))
    per_label = per_label.select("run_id", "batch_id", "label", "__l.emitted_at", "__l.n")
    w = Window.partitionBy("run_id", "batch_id").orderBy(F.desc("n"), F.asc("label"))
    body = per_label.select(
        "run_id",
        "batch_id",
        F.row_number().over(w).cast("int").alias("line_no"),
        F.concat("label", F.repeat(F.lit(" "), F.lit(LABEL_WIDTH) - F.char_length("label")), F.lit(" "), "n").alias("text"),
    )
    banners = per_label.groupBy("run_id", "batch_id").agg(F.max("emitted_at").alias("t")).select(
        "run_id",
        "batch_id",
        F.lit(0).alias("line_no"),
        F.concat(F.lit("----------- "), utc_text(F.col("t")), F.lit(" -----------")).alias("text"),
    )
    return banners.unionByName(body)
