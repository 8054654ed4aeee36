"""Small file-system helpers over Hadoop's FileSystem API, so paths work the
same on a local disk, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder.  Only for what the calling job itself made in this run."""
    fs, p = _fs(spark, path)
    if not fs.delete(p, True):
        raise FileNotFoundError(path)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared work folder: the session's ``spark.checkpoint.dir``.

    When the session names none, a local master takes a fresh temporary folder
    and sets it as the checkpoint folder.  On a cluster that would be another
    disk on each machine, so there the job stops.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        import tempfile
        root = tempfile.mkdtemp(prefix="eventforge-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/eventforge/{job}/run-{uuid.uuid4().hex[:12]}"
