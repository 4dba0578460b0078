"""Where jobs write: shared checkpoint and table folders, and whole-table replacement.

Written tables are snapshots. Each write goes to a new version folder under
``<root>/<name>/`` and is visible only once Spark's commit has left its
``_SUCCESS`` marker there; readers take the newest committed version. A job
stopped part way leaves an uncommitted folder that no reader sees, and a rerun
simply commits a newer version, so a table never mixes rows of two runs.
Nothing here deletes: old versions stay until an operator chooses to remove
them.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (a laptop or a
    test), a fresh folder is created and used. On a cluster an absent setting
    is an error: a machine-local folder would not survive losing an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="emporium-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def _is_default_warehouse(spark: SparkSession, warehouse: str) -> bool:
    started_in = spark.sparkContext._jvm.java.lang.System.getProperty("user.dir")
    return os.path.normpath(local_path(warehouse)).lstrip("/") == os.path.join(started_in, "spark-warehouse").lstrip("/")


def tables_root(spark: SparkSession) -> str:
    """Folder for written tables: this library's area of Spark's warehouse folder.

    Where that folder isn't set, Spark's default lies in the folder that the
    driver was started in, which executors may not share or write to. Tables then
    go beside the checkpoints, if ``spark.checkpoint.dir`` names a folder for them.
    Without either setting, a job on a cluster is refused.
    """
    warehouse = spark.conf.get(WAREHOUSE_CONF)
    if _is_default_warehouse(spark, warehouse):
        if spark.conf.get(CHECKPOINT_CONF, None):
            return _join(checkpoint_root(spark), "emporium", "tables")
        if not _is_local(spark):
            raise RuntimeError(f"set {WAREHOUSE_CONF} or {CHECKPOINT_CONF} to a shared folder before running this job")
    return _join(warehouse, "emporium")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the checkpoint root for one run of ``job``."""
    return _join(checkpoint_root(spark), "emporium", job, _version())


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and return the written table.

    This cuts the lineage, fixes what a rerun could draw differently, and lets
    joins know the table's size.
    """
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def new_version() -> str:
    """A new, sortable, unique folder name for one version of an output."""
    return _version()


def _version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def write_snapshot(
    df: DataFrame,
    root: str,
    name: str,
    *,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` as a new committed version of table ``name``; returns its folder."""
    path = _join(root, name, _version())
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def latest_snapshot(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest committed version of ``name``, or None."""
    base = _join(root, name)
    for version in reversed(list_dirs(spark, base)):
        candidate = _join(base, version)
        if path_exists(spark, _join(candidate, SUCCESS_MARKER)):
            return candidate
    return None


def read_snapshot(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    path = latest_snapshot(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no committed version of table {name!r} under {root}")
    return spark.read.format(fmt).load(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python's own file functions can use the path."""
    return path[len("file:") :] if path.startswith("file:") else path
