"""Spark session defaults and the shared work folder for stored outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "ludex",
                shuffle_partitions: int | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    On a cluster ``master`` stays None so spark-submit decides; tests pass
    ``local[N]`` and a small shuffle-partition count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster names it; only where it is unset (local runs and tests) a
    fresh folder is made and registered, so ``DataFrame.checkpoint()`` and
    stored job outputs land in one place that every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            # a folder on one machine is invisible to the other executors
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="ludex-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_once(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept under the shared checkpoint folder.

    For frames that several steps of a job read. Unlike a cache it belongs to
    this frame alone: a later job over the same files reads them anew.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and cached rows that nothing refers to any more.

    It learns of them when the JVM collects garbage, which a driver with much
    memory may not do for a whole job.
    """
    spark.sparkContext._jvm.System.gc()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/ludex/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's FileSystem (any URI)."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(hadoop_conf)
    return bool(fs.exists(jpath))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``, as the file system counts them."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(jpath).getLength()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(jpath)
    return [status.getPath().getName() for status in found]


def delete_path(spark: SparkSession, path: str) -> bool:
    """Recursively delete ``path`` through Hadoop's FileSystem."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(hadoop_conf)
    return bool(fs.delete(jpath, True))


def make_dirs(spark: SparkSession, path: str) -> bool:
    """Create ``path`` (and parents) through Hadoop's FileSystem."""
    jvm = spark.sparkContext._jvm
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(hadoop_conf).mkdirs(jpath))


def is_local_uri(path: str) -> bool:
    """True for plain paths and ``file:`` URIs, false for remote stores."""
    return "://" not in path or path.startswith("file:")


__all__ = ["get_session", "checkpoint_root", "new_work_dir", "store_once", "free_shuffles", "path_exists",
           "folder_bytes", "folder_names", "delete_path", "make_dirs", "local_path", "is_local_uri"]
