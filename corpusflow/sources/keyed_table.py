"""A keyed table that takes upserts as append-only batches.

Plain Parquet has no MERGE, so upserts are logged: each batch writes only
its changed rows to ``<path>/updates/batch=<id>`` (overwriting that one
folder, so replaying a batch is harmless), and a read keeps, per key, the row
with the greatest ordering value (then the greatest batch id). Nothing is
rewritten in place; a reader sees whole batches only, because each batch
folder appears through Spark's output committer.

Every ``compact_every`` batches the resolved state is written once to
``<path>/snapshots/upto=<id>``, keeping each row's batch id, so a read
combines the newest snapshot with the few batches after it instead of the
whole history (the batch folders after the snapshot are found by partition
pruning).

Resolving is one aggregate with ``max_by`` over a struct, which combines
partially in every task, so a hot key does not gather its history in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow import session


class KeyedTable:
    """Upserts keyed by ``key_cols``; the row with the greatest ``order_cols`` (then batch) wins."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_cols: Sequence[str],
        order_cols: Sequence[str] = (),
        *,
        compact_every: int = 32,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key_cols = list(key_cols)
        self.order_cols = list(order_cols)
        self.compact_every = compact_every

    def _ids(self, folder: str, prefix: str) -> list[int]:
        names = session.list_dirs(self.spark, f"{self.path}/{folder}")
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(prefix))

    def batch_ids(self, after: int = -1) -> list[int]:
        """Batches later than ``after`` that were written completely."""
        return [b for b in self._ids("updates", "batch=") if b > after and session.path_exists(
            self.spark, f"{self.path}/updates/batch={b}/_SUCCESS"
        )]

    def snapshot_ids(self) -> list[int]:
        return [s for s in self._ids("snapshots", "upto=") if session.path_exists(
            self.spark, f"{self.path}/snapshots/upto={s}/_SUCCESS"
        )]

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as batch ``batch_id`` (a replay of the same id replaces it); compact when due."""
        rows.write.mode("overwrite").parquet(f"{self.path}/updates/batch={int(batch_id)}")
        snaps = self.snapshot_ids()
        last = snaps[-1] if snaps else -1
        pending = self.batch_ids(after=last)
        if self.compact_every and len(pending) >= self.compact_every:
            self.compact(max(pending))

    def compact(self, upto: int) -> None:
        """Write the resolved state of batches up to ``upto`` as a snapshot."""
        resolved = self._resolved(before=upto + 1)
        if resolved is not None:
            resolved.write.mode("overwrite").parquet(f"{self.path}/snapshots/upto={int(upto)}")

    def _resolved(self, before: int | None) -> DataFrame | None:
        snaps = [s for s in self.snapshot_ids() if before is None or s < before]
        base = snaps[-1] if snaps else None
        parts = []
        if base is not None:
            parts.append(self.spark.read.parquet(f"{self.path}/snapshots/upto={base}"))
        later = [b for b in self.batch_ids(after=-1 if base is None else base) if before is None or b < before]
        if later:
            folders = [f"{self.path}/updates/batch={b}" for b in later]
            updates = self.spark.read.option("basePath", f"{self.path}/updates").parquet(*folders)
            updates = updates.withColumnRenamed("batch", "_batch")
            updates = updates.withColumn("_batch", F.col("_batch").cast("long"))
            if parts:
                updates = updates.select(*parts[0].columns)
            parts.append(updates)
        if not parts:
            return None
        data = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        value_cols = [c for c in data.columns if c not in self.key_cols and c != "_batch"]
        order = F.struct(*[F.col(c) for c in self.order_cols], F.col("_batch"))
        latest = data.groupBy(*self.key_cols).agg(
            F.max_by(F.struct(*value_cols, F.col("_batch")), order).alias("_row")
        )
        return latest.select(*self.key_cols, *[F.col(f"_row.{c}").alias(c) for c in value_cols + ["_batch"]])

    def read(self, *, before: int | None = None, schema: str | None = None) -> DataFrame:
        """The current rows (only batches with id < ``before`` when given)."""
        resolved = self._resolved(before)
        if resolved is None:
            if schema is None:
                raise ValueError("empty keyed table and no schema given")
            return self.spark.createDataFrame([], schema)
        return resolved.drop("_batch")
