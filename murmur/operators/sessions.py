"""Gap-based sessions that stay distributed when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(ts)`` puts every row of a key in
one task; an automated account writing a tenth of all posts would make that
task a tenth of the job.  Instead the time axis is cut into chunks:

1. Within each (key, chunk) a window numbers local sessions.  A hot key is
   spread over as many tasks as it has chunks.
2. Local sessions are aggregated to (start, end, rows); from them each
   (key, chunk) gets a summary row: first start, last end, local count.
3. A window over the chunk summaries of each key (one row per non-empty
   chunk, bounded by the time span, not by the data) decides whether a
   chunk's first session continues the previous chunk's last one, and how
   many sessions started before the chunk.
4. Local sessions get global numbers and are merged per (key, session).

Only aggregated rows (local sessions and chunk summaries) take part in the
join and the per-key window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_sessions(
    df: DataFrame, key: str, ts: str, gap_seconds: int, chunk_seconds: int = 600
) -> DataFrame:
    """One row per session: ``key``, ``session_start``, ``session_end``, ``rows``.

    A new session starts when the time since the key's previous row is at
    least ``gap_seconds``; equal times fall in the same session."""
    gap_us = gap_seconds * 1_000_000
    rows = df.select(key, F.col(ts).alias("__ts"), (F.unix_seconds(F.col(ts)) / chunk_seconds).cast("long").alias("__chunk"))

    local_w = Window.partitionBy(key, "__chunk").orderBy("__ts")
    step = F.unix_micros("__ts") - F.unix_micros(F.lag("__ts").over(local_w))
    local = rows.withColumn("__new", F.when(step.isNull() | (step >= gap_us), 1).otherwise(0)).withColumn(
        "__local", F.sum("__new").over(local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    sessions = local.groupBy(key, "__chunk", "__local").agg(
        F.min("__ts").alias("__start"), F.max("__ts").alias("__end"), F.count(F.lit(1)).alias("__rows")
    )

    chunks = sessions.groupBy(key, "__chunk").agg(
        F.min("__start").alias("__first"), F.max("__end").alias("__last"), F.max("__local").alias("__n")
    )
    chunk_w = Window.partitionBy(key).orderBy("__chunk")
    prev_last = F.lag("__last").over(chunk_w)
    continues = prev_last.isNotNull() & ((F.unix_micros("__first") - F.unix_micros(prev_last)) < gap_us)
    chunks = chunks.withColumn("__cont", F.when(continues, 1).otherwise(0))
    chunks = chunks.withColumn(
        "__before",
        F.coalesce(
            F.sum(F.col("__n") - F.col("__cont")).over(chunk_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select(key, "__chunk", "__cont", "__before")

    numbered = sessions.join(chunks, [key, "__chunk"]).withColumn(
        "__session", F.col("__before") + F.col("__local") - F.col("__cont")
    )
    return numbered.groupBy(key, "__session").agg(
        F.min("__start").alias("session_start"),
        F.max("__end").alias("session_end"),
        F.sum("__rows").cast("bigint").alias("rows"),
    ).drop("__session")
