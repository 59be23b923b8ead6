"""Tables that a job writes between its steps.

A step that is read more than once is written as Parquet under the session's
shared folder and read back. That cuts lineage (a lost executor costs a
re-read, not a recomputation), gives Spark the true size for its join choice,
and leaves the tables where every executor can see them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from corpusflow import session

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """The intermediate tables of one run, in a folder of their own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{session.storage_root(spark)}/corpusflow/work/{name}-{uuid.uuid4().hex}"
        self._made: list[tuple[str, str]] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it read back; its shuffle files go once it is written."""
        path = f"{self.root}/{uuid.uuid4().hex[:8]}-{name}"
        before = self.spark.conf.get(CLEAN_SHUFFLES, "false")
        self.spark.conf.set(CLEAN_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(CLEAN_SHUFFLES, before)
        self._made.append((name, path))
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_only(self, *names: str) -> None:
        """Delete the tables that this run wrote under other names; nothing may read them any more."""
        context = self.spark.sparkContext
        for name, written in self._made:
            if name not in names:
                path = context._jvm.org.apache.hadoop.fs.Path(written)
                path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        self._made = [(name, path) for name, path in self._made if name in names]
