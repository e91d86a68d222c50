"""Sinks of the counting jobs.

``SnapshotSink`` is the ``foreachBatch`` function of job A and job B.  Each
micro-batch hands it the whole running state (complete output mode); it
keeps the report rows (top k, or every key) and writes them to the snapshot
table in the stored snapshot layout
``(run_id, job, batch_id, emitted_at, label, n)``, where a replayed batch
replaces its rows (see ``murmur.streaming.batches``).  Optionally it prints the console
report and hands aligned label/count lists to a publisher callback.  Only
the bounded report (at most ``limit`` rows) ever reaches the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.timeparts import utc_text
from murmur.operators.snapshots import LABEL_WIDTH
from murmur.streaming.batches import read_batches, write_batch_attempt

Publisher = Callable[[int, str, str], None]


@dataclass
class SnapshotSink:
    """foreachBatch target writing one snapshot per micro-batch."""

    path: str
    job: str
    run_id: int
    label: Column
    value: Column
    order: list[Column]
    limit: int | None = None
    console: bool = False
    publisher: Publisher | None = None

    def report(self, state: DataFrame) -> DataFrame:
        rows = state.orderBy(*self.order)
        if self.limit is not None:
            rows = rows.limit(self.limit)
        return rows.select(self.label.alias("label"), self.value.cast("bigint").alias("n"))

    def __call__(self, state: DataFrame, batch_id: int) -> None:
        # Kept, so that the state behind it is computed once for all outputs.
        report = self.report(state).persist()
        snapshot = report.select(
            F.lit(self.run_id).cast("bigint").alias("run_id"),
            F.lit(self.job).alias("job"),
            F.current_timestamp().alias("emitted_at"),
            "label",
            "n",
        )
        try:
            write_batch_attempt(snapshot, self.path, batch_id)
            if self.console or self.publisher is not None:
                # The report is bounded by ``limit``; it is the only data collected.
                rows = report.collect()
                if self.console:
                    print(console_text(rows, state.sparkSession))
                if self.publisher is not None:
                    self.publisher(batch_id, json.dumps([r["label"] for r in rows]), json.dumps([r["n"] for r in rows]))
        finally:
            report.unpersist()


def table_publisher(spark: SparkSession, path: str) -> Publisher:
    """A publisher that appends each snapshot's lists to a table of (batch_id, labels, data).

    Read it with ``read_batches``; a replayed batch replaces its row."""

    def publish(batch_id: int, labels: str, data: str) -> None:
        write_batch_attempt(spark.createDataFrame([(labels, data)], "labels string, data string"), path, batch_id)

    return publish


def console_text(rows, spark) -> str:
    """The console report of one snapshot: time banner, then padded lines."""
    now = spark.range(1).select(utc_text(F.current_timestamp())).first()[0]
    lines = [f"----------- {now} -----------"]
    lines += [f"{r['label']:<{LABEL_WIDTH}} {r['n']}" for r in rows]
    return "\n".join(lines)


def read_snapshots(spark, path: str) -> DataFrame:
    """The snapshot table written by ``SnapshotSink``, in the stored layout."""
    return read_batches(spark, path).select("run_id", "job", "batch_id", "emitted_at", "label", "n")
