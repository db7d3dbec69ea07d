"""Session and scratch-space helpers.

Library operators never create or configure the session they are given; these helpers
are for command-line runs and tests, and for jobs that need a shared folder to write
intermediate tables or streaming progress into.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are designed for: adaptive execution re-plans joins from run-time
#: sizes, coalesces small shuffle partitions and splits skewed ones (one customer, one
#: route and one city each hold a large share of the rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


#: Settings for a large cluster (hundreds of executors, tens of terabytes). Shuffles start
#: with many partitions and adaptive execution merges them to about 256 MB each, so a
#: stage neither spills from oversized partitions nor drowns in tiny tasks; scans read
#: 256 MB splits; a partition more than 5x the median and over 512 MB counts as skewed
#: and is split; broadcasts stay behind Spark's measured-size threshold (32 MB here).
#: Stream state (one row per shipment or order) lives in RocksDB, off the JVM heap.
CLUSTER_CONF = {
    **RECOMMENDED_CONF,
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(64 << 20),
    "spark.sql.files.maxPartitionBytes": str(256 << 20),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 << 20),
    "spark.sql.autoBroadcastJoinThreshold": str(32 << 20),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "haulage") -> SparkSession:
    """A session for local runs and tests, with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach; it is
    read from the session and used as is, and a cluster session without it is refused.
    Only a local session without it (local runs, tests) gets a fresh local folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach "
                               "(checkpoints and job scratch data are written there)")
        configured = tempfile.mkdtemp(prefix="haulage-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder for one run."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


class Scratch:
    """Intermediate tables of one run, in a new folder under the shared checkpoint folder.

    ``written`` cuts the lineage: a lost executor costs the step at hand, not the steps before
    it. The shuffle files of a step go when its table is complete, and a table that no later
    step reads can be dropped, so that a long run holds two or three steps on disk, not all.
    """

    _CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = scratch_path(spark, purpose)
        self._names: set[str] = set()

    def written(self, frame: DataFrame, name: str) -> DataFrame:
        """The frame as a stored table; each name can be used once."""
        before = self.spark.conf.get(self._CLEANUP, "false")
        self.spark.conf.set(self._CLEANUP, "true")
        try:
            frame.write.parquet(os.path.join(self.folder, name))
        finally:
            self.spark.conf.set(self._CLEANUP, before)
        self._names.add(name)
        return self.spark.read.parquet(os.path.join(self.folder, name))

    def drop(self, *names: str) -> None:
        """Remove tables that this run has written and does not read again."""
        for name in names:
            self._names.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
