"""Session construction and the shared folder that jobs write into.

Jobs that store tables, checkpoints or stream state need a folder that every
executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; weft reads it from the session and never invents a
machine-local folder there. Only a local-mode session with no setting gets a
fresh temporary folder, which is then also used for RDD checkpoints.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "weft", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings weft's jobs expect.

    AQE stays on so that shuffle widths, skewed joins and broadcast choices are
    re-planned from runtime sizes. Times are UTC. The web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job output, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="weft-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "weft needs a shared folder: set spark.checkpoint.dir to a location "
        "that every executor can read and write")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder, unique to this call, under the shared folder."""
    return f"{shared_dir(spark)}/weft-runs/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure reliable ``DataFrame.checkpoint`` has a folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/weft-checkpoints")


def write_freeing_shuffles(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet and let its shuffle files go at once. Otherwise
    they stay on the executors' disks until the driver collects its garbage, and
    those of many steps add up."""
    setting, conf = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", df.sparkSession.conf
    before = conf.get(setting, None)
    conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(setting) if before is None else conf.set(setting, before)
