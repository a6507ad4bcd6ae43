"""Publishing tables as immutable versions, so readers never see a half write.

A published table is a folder of versions ``<root>/v<stamp>-<id>``. Spark's
commit protocol writes ``_SUCCESS`` into a version only after every task's
output is committed, so the current version is the newest one holding
``_SUCCESS``. A failed or empty run leaves no committed version behind and
readers keep the previous one. Jobs that read and rewrite the same table
(upserts, updates) read one version and write the next, which never deletes
their own input.

A table that is partitioned by day can also be brought up to date for some days
only: ``publish_days`` writes these as ``<root>/d<stamp>-<id>``, and
``read_current`` takes each day from the newest folder that has it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def folders(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Names of the folders under ``root`` that start with ``prefix``, sorted."""
    fs, path = _fs(spark, root)
    if not fs.exists(path):
        return []
    names = [entry.getPath().getName() for entry in fs.listStatus(path) if entry.isDirectory()]
    return sorted(name for name in names if name.startswith(prefix))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether the Spark job that wrote ``path`` ended well."""
    fs, success = _fs(spark, f"{path}/{_SUCCESS}")
    return fs.exists(success)


def committed_versions(spark: SparkSession, root: str, prefix: str = "v") -> list[str]:
    """Names of the committed versions under ``root``, oldest first."""
    return [name for name in folders(spark, root, prefix) if is_committed(spark, f"{root}/{name}")]


def current_version(spark: SparkSession, root: str) -> str | None:
    root = root.rstrip("/")
    newest_first = (f"{root}/{name}" for name in reversed(folders(spark, root, "v")))
    return next((path for path in newest_first if is_committed(spark, path)), None)


def newer_days(spark: SparkSession, version: str) -> list[str]:
    """Committed folders with days that are newer than ``version``, oldest first."""
    root, _, name = version.rpartition("/")
    newer = (f"{root}/{days}" for days in folders(spark, root, "d") if days[1:] > name[1:])
    return [path for path in newer if is_committed(spark, path)]


def read_current(
    spark: SparkSession, root: str, schema: StructType | None = None
) -> DataFrame | None:
    """The newest committed version of a published table, or None if there is none.

    With a declared ``schema`` the columns come back in its order, also when
    the version is partitioned (Spark lists partition columns last).
    """
    path = current_version(spark, root)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    table, taken = None, set()
    if days := newer_days(spark, path):
        for version in [*reversed(days), path]:
            wanted = [day for day in folders(spark, version) if day not in taken]
            if wanted:
                part = reader.option("basePath", version).parquet(*(f"{version}/{day}" for day in wanted))
                table = part if table is None else table.unionByName(part)
                taken.update(wanted)
    table = reader.parquet(path) if table is None else table
    return table if schema is None else table.select(*schema.names)


def new_version_name(tag: str | None = None, prefix: str = "v") -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{prefix}{stamp}-{tag or uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None, prefix: str = "v") -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path.

    The write is one Spark job; the version becomes current when the job
    commits. Older versions stay readable.
    """
    path = f"{root.rstrip('/')}/{new_version_name(prefix=prefix)}"
    if partition_by:
        # Rows of a partition meet in few tasks, large ones in several: few files, none too large.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish_days(df: DataFrame, root: str, changed: DataFrame, whole_after: int = 20) -> str:
    """Publish the days of ``df`` whose ``date`` is in ``changed``; other days stay as they are.

    The first time, and when ``whole_after`` such writes have followed a whole
    version, all of ``df`` is published. A changed day must not lose all its rows.
    """
    version = current_version(df.sparkSession, root)
    if version is None or len(newer_days(df.sparkSession, version)) >= whole_after:
        return publish(df, root, ["date"])
    days = [row["date"] for row in changed.select("date").distinct().collect()]  # calendar days, so few
    return publish(df.where(F.col("date").isin(days)), root, ["date"], prefix="d") if days else version
