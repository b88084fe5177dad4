"""Session settings the jobs are designed for, and the shared work folder.

Every job writes its reusable snapshots and streaming checkpoints below the
folder that the cluster names in ``spark.checkpoint.dir``.  That folder must be
visible to every executor (HDFS, object store or a shared mount): a snapshot
written there survives the loss of any executor, unlike cached blocks.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the plans rely on at scale.  Adaptive execution re-plans joins from
# runtime sizes, coalesces small shuffle partitions and splits skewed ones (a
# walk-in client or a best-selling product can hold a large share of rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "vitrina", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    Values in ``conf`` override the defaults.  ``master`` is left to the
    launcher (spark-submit) when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for snapshots and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    On a cluster there is deliberately no fallback to a machine-local folder:
    such a folder is invisible to other executors and lost with them.  Only a
    local-mode session, whose executors all live in one process, gets a fresh
    scratch folder when none is configured.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        # Local mode runs every executor in this one process, so a scratch
        # folder of this machine is shared by all of them.
        folder = tempfile.mkdtemp(prefix="vitrina-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all "
            "executors (for example hdfs:///tmp/vitrina) before running the jobs")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")
