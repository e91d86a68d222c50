"""Replacing a stored table in a single commit.

A committed table lives under one root folder:

    <root>/v=<version>/...        one folder per written version
    <root>/_commits/<version>     an empty marker per committed version

A writer puts the new version in its own folder and then creates its marker;
creating one file is the commit.  Readers take the greatest committed
version, so they see either the old table or the new one, never a partial
write, and a writer that fails before the marker leaves nothing visible.
Nothing is renamed or deleted; retention of old versions is left to the
operator.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed versions of the table at ``root``, oldest first."""
    p, fs = _fs(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def write_committed(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it.
    Returns the version."""
    spark = df.sparkSession
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
    base = root.rstrip("/")
    df.write.parquet(f"{base}/v={version}")
    marker, fs = _fs(spark, f"{base}/{COMMITS}/{version}")
    fs.create(marker, False).close()
    return version


def read_committed(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed version of the table at ``root``."""
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/v={versions[-1]}")
