"""Session settings and the shared scratch location.

Jobs that write intermediate tables or streaming checkpoints put them under
the folder named by ``spark.checkpoint.dir``.  On a cluster that folder is the
shared, durable location the cluster is configured with; the library never
invents a machine-local folder there.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew
# handling, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true",
}

# Streaming state in RocksDB instead of executor heap, checkpointed as change
# logs.  Worth it for large key sets (the seen post ids of the feed
# de-duplication, trend counts over every tag); the counting jobs over a
# watchlist or a topic dictionary keep a few dozen keys and start faster on
# the default store.  Pass as ``build_session(conf=LARGE_STATE_CONF)``; the
# provider of a checkpoint cannot change after its first run.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "murmur",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(input_bytes: int, partition_bytes: int = 256 << 20, max_partitions: int = 100_000) -> dict[str, str]:
    """Shuffle and scan sizes for batch jobs over ``input_bytes`` of Parquet.

    Shuffles start with about one partition per ``partition_bytes`` of input
    (text decompresses and explodes into lines and tokens, so this leaves
    room), and adaptive execution coalesces small ones back towards the
    advisory size.  Scans split files at the same size.  Pass the result to
    ``build_session(conf=...)``.  Streaming jobs keep the shuffle partition
    count of their first run as their state partition count (one state store
    each), so start them with a fixed, modest count (hundreds) instead."""
    parts = max(200, min(max_partitions, math.ceil(input_bytes / partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for the cluster.

    Read from ``spark.checkpoint.dir``.  On a cluster an unset value is an
    error, because stateful jobs must not fall back to a folder that lives
    on one machine.  A single-machine ``local`` session with no setting gets
    a fresh folder of its own, recorded as the context's checkpoint folder.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        value = tempfile.mkdtemp(prefix="murmur-checkpoints-")
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example an object-store or HDFS path) before running "
        "stateful or lineage-cutting jobs"
    )


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint location for one run."""
    return f"{checkpoint_dir(spark)}/murmur-{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_lineage_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the configured folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))
