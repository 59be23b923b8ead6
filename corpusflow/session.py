"""Where jobs keep what they write: landed tables, models, stream checkpoints.

Everything lives under the session's ``spark.checkpoint.dir``, which on a
cluster names a shared folder that survives executor loss. The library only
reads that setting; callers (and tests) set it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session has none, rather than falling
    back to a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return str(path).rstrip("/")


def run_folder(spark: SparkSession) -> str:
    """The library's folder under :func:`storage_root`, the same for every application.

    Jobs find here what earlier runs left, also after a restart. That needs
    ``spark.checkpoint.dir``: a folder set with ``setCheckpointDir`` is new for
    every session.
    """
    return f"{storage_root(spark)}/corpusflow"


def _fs_signature(spark: SparkSession, path: str) -> str:
    """Total size and file count under ``path`` and its own modification time, through Hadoop's file system.

    One content-summary call (a single name-node request on HDFS) rather than
    a listing of every file.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return "missing"
    summary = fs.getContentSummary(p)
    return f"{summary.getLength()}:{summary.getFileCount()}:{fs.getFileStatus(p).getModificationTime()}"


def source_key(spark: SparkSession, *paths: str) -> str:
    """A short stable key for a set of input paths, including their size and modification time.

    Outputs derived from inputs are stored under this key, so a changed input
    never reuses a stale derived table.
    """
    h = hashlib.sha256()
    for p in paths:
        h.update(p.encode())
        h.update(_fs_signature(spark, p).encode())
    return h.hexdigest()[:16]


def derived_path(spark: SparkSession, name: str, *sources: str) -> str:
    """Location of the derived table ``name`` built from ``sources`` in this application."""
    return f"{run_folder(spark)}/{name}/{source_key(spark, *sources)}"


def resumable_path(spark: SparkSession, name: str, *sources: str) -> str:
    """Location of state that must survive changes to ``sources`` (stream checkpoints, incremental targets).

    Keyed by the source paths only, so a rerun after new data arrives finds
    the same checkpoint or ledger and resumes instead of starting over.
    """
    key = hashlib.sha256("\n".join(sources).encode()).hexdigest()[:16]
    return f"{run_folder(spark)}/{name}/{key}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system so remote stores work."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than a file or nothing."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when ``path`` is missing)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def materialize(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back.

    This cuts lineage with a written table in the shared folder, so a lost
    executor costs a re-read rather than a recomputation.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
