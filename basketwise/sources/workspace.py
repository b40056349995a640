"""Where jobs write: folders under the cluster's shared checkpoint folder.

Jobs that write tables (clean tables, target orders, submissions, feature
revisions, stream state) put them under the folder the session names in
``spark.checkpoint.dir`` -- a shared file system every executor can reach.
Each run takes a new, uniquely named folder, so nothing a job writes ever
replaces or removes earlier output.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

PACKAGE_FOLDER = "basketwise"


def workspace_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS, object store "
            "or a file system mounted on every node) for the jobs' output"
        )
    return root.rstrip("/")


def run_stamp() -> str:
    """A sortable, unique name for one run: UTC time plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared workspace."""
    return f"{workspace_root(spark)}/{PACKAGE_FOLDER}/{job}/{run_stamp()}"


def shared_dir(spark: SparkSession, name: str) -> str:
    """A stable folder under the workspace, for data kept across runs (feature store)."""
    return f"{workspace_root(spark)}/{PACKAGE_FOLDER}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))
