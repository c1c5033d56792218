"""Spark session defaults and the shared working folder of a job."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Session settings the jobs are written for: ANSI arithmetic (overflow raises
# instead of wrapping), UTC dates, adaptive execution with skew splitting and
# runtime broadcast of small join sides.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Of a key repeated in one JSON object, the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Parsing payloads costs far more CPU per byte than shuffling them, so
    # post-shuffle partitions are not merged below this size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.ui.enabled": "false",
    # Checkpoints written by a job are removed once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "fxspark",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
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


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints only below this folder, so
    lost executors can be replaced without losing work. On a cluster it must
    be set. A local-mode session, whose executors all share one machine, gets
    a fresh temporary folder when it is unset.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir()
    if not directory:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and sc.master.startswith("local"):
            configured = tempfile.mkdtemp(prefix="fxspark-")
            log.warning("spark.checkpoint.dir is unset; using %s for this local session", configured)
        if configured:
            sc.setCheckpointDir(configured)
            directory = sc.getCheckpointDir()
    if not directory:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return directory.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
