"""Jobs over the stored count snapshots written by streaming runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators import snapshots as snap
from murmur.session import scratch_root
from murmur.sources.commits import read_committed, write_committed
from murmur.sources.tables import read_table


def _snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "count_snapshots")


def snapshot_table_compaction(spark: SparkSession, base_dir: str, target_root: str | None = None) -> DataFrame:
    """Compact the snapshot table, commit the result as its new version at ``target_root``
    (see ``murmur.sources.commits``) and return that table."""
    root = target_root or scratch_root(spark, "count-snapshots")
    write_committed(snap.compact(_snapshots(spark, base_dir)), root)
    return read_committed(spark, root)


def latest_count_per_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.latest_per_label(_snapshots(spark, base_dir))


def snapshot_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.deltas(_snapshots(spark, base_dir))


def snapshot_console_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.console_report(_snapshots(spark, base_dir))


def dashboard_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest snapshot of each job as aligned label and count lists."""
    newest = snap.newest_snapshots(_snapshots(spark, base_dir))
    series = snap.chart_series(newest, ["job", "run_id", "batch_id", "snap_emitted_at"], F.col("label"), F.col("n"))
    return series.select("job", "run_id", "batch_id", F.col("snap_emitted_at").alias("emitted_at"), "labels", "data")


# -- SQL statements of the same results, for checking against DuckDB --------

COMPACTED_SNAPSHOTS_SQL = """
SELECT run_id, job, batch_id, max(emitted_at) AS emitted_at, label, arg_max(n, (emitted_at, n)) AS n
FROM count_snapshots GROUP BY run_id, job, batch_id, label"""

LATEST_TOTAL_PER_LABEL_SQL = """
SELECT run_id, job, label, max(batch_id) AS batch_id, arg_max(n, (batch_id, emitted_at, n)) AS n
FROM count_snapshots GROUP BY run_id, job, label"""

SNAPSHOT_INCREMENTS_SQL = "WITH c AS (" + COMPACTED_SNAPSHOTS_SQL + """)
SELECT run_id, job, label, batch_id, n,
       n - coalesce(lag(n) OVER (PARTITION BY run_id, job, label ORDER BY batch_id), 0) AS delta
FROM c"""

CONSOLE_LINES_SQL = """
WITH per AS (SELECT run_id, batch_id, label, max(emitted_at) AS emitted_at, arg_max(n, (emitted_at, n)) AS n
             FROM count_snapshots GROUP BY run_id, batch_id, label)
SELECT run_id, batch_id, 0 AS line_no,
       '----------- ' || strftime(max(emitted_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ' -----------' AS text
FROM per GROUP BY run_id, batch_id
UNION ALL
SELECT run_id, batch_id,
       CAST(row_number() OVER (PARTITION BY run_id, batch_id ORDER BY n DESC, label) AS INTEGER) AS line_no,
       rpad(label, CAST(greatest(40, length(label)) AS INTEGER), ' ') || ' ' || CAST(n AS VARCHAR) AS text
FROM per"""

NEWEST_SNAPSHOT_SERIES_SQL = """
WITH snaps AS (SELECT job, run_id, batch_id, max(emitted_at) AS e FROM count_snapshots GROUP BY 1, 2, 3),
newest AS (SELECT job, arg_max(run_id, (e, run_id, batch_id)) AS run_id, arg_max(batch_id, (e, run_id, batch_id)) AS batch_id,
                  max(e) AS emitted_at FROM snaps GROUP BY job),
rows AS (SELECT s.job, s.label, arg_max(s.n, (s.emitted_at, s.n)) AS n
         FROM count_snapshots s JOIN newest USING (job, run_id, batch_id) GROUP BY s.job, s.label)
SELECT n.job, n.run_id, n.batch_id, n.emitted_at,
       list(r.label ORDER BY r.n DESC, r.label) AS labels, list(r.n ORDER BY r.n DESC, r.label) AS data
FROM newest n JOIN rows r USING (job) GROUP BY n.job, n.run_id, n.batch_id, n.emitted_at"""
