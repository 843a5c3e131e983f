"""Spark session settings and the shared work folder used by the jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC instants, adaptive execution (runtime broadcast
# decisions, partition coalescing, skew-join splitting) and Arrow for pandas hand-off.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "rankwatch", extra: dict | None = None,
                  driver_memory: str | None = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    In local mode the driver JVM runs every task, so it gets a larger heap than Spark's 1 GB
    default (only effective when this call starts the JVM).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if master and master.startswith("local") and driver_memory:
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode (tests, a laptop), a fresh
    private folder is created and registered. On a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        # spark.checkpoint.dir cannot change in a running session; the context's folder can.
        base = tempfile.mkdtemp(prefix="rankwatch-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for models, run records, logs and stream state.

    ``spark.rankwatch.workDir`` overrides the default ``<spark.checkpoint.dir>/rankwatch``.
    """
    base = spark.conf.get("spark.rankwatch.workDir", None)
    if not base:
        base = checkpoint_dir(spark) + "/rankwatch"
    return "/".join([base.rstrip("/"), *parts])
