"""Spark session settings and the shared work folder of a cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for. AQE re-plans joins and partition counts at
# run time from real sizes, splits skewed join partitions and coalesces small
# shuffle outputs toward the advisory size; the broadcast threshold is the
# size check behind every broadcast join AQE chooses. Scan splits and shuffle
# partitions of 256 MB keep a task's input well inside executor memory while
# a 100 TB scan still has about 400,000 tasks to spread.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "shelfwise",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings.

    On a cluster pass ``master=None`` and let spark-submit decide. Size
    ``shuffle_partitions`` so one partition holds roughly 128-256 MB of
    shuffle data at the expected input size; AQE coalesces what is left over.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and published versions go below it, so
    they survive the loss of any executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/shelfwise/{purpose}/{uuid.uuid4().hex}"
