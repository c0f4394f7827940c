"""Micro-batch sinks that keep a keyed result table, exactly once per batch id.

Structured Streaming may run a micro-batch again after a failure, with the
same batch id and the same rows.  Both sinks write each batch's output once
through :func:`visitlens.sources.storage.write_once`.  A replayed batch finds
its output committed and keeps it, but still runs, without writing anything:
the stream's state is only saved by running the batch.

* :class:`SnapshotSink` keeps a *small* keyed table (one row per month, week
  or landing page) and writes its full new version per batch, either
  replacing the rows of keys the batch updated or adding the batch's signed
  deltas to them.  Its size is bounded by the number of keys, not by the
  data volume.
* :class:`ChangeLogSink` keeps a *large* keyed table (one row per session)
  as an append-only log of changed rows; the current table is the latest
  row of each key.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.sources import storage

_BATCH = re.compile(r"(?:snapshot|batch)-(\d+)$")


def _committed_batches(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    """(batch id, data folder) of every committed batch folder under ``root``."""
    fs, p = storage._fs(spark, f"{root}/{prefix}-*/{storage.MARKER}")
    found = fs.globStatus(p) or []
    out = []
    for status in found:
        folder = str(status.getPath().getParent().toString())
        m = _BATCH.search(folder)
        if m:
            out.append((int(m.group(1)), storage.committed(spark, folder)))
    return sorted(out)


def _already_written(batch: DataFrame, target: str) -> bool:
    """Whether an earlier run committed this batch; if so, run it for its state alone."""
    if storage.committed(batch.sparkSession, target) is None:
        return False
    batch.write.format("noop").mode("overwrite").save()
    return True


class SnapshotSink:
    """Small keyed table rewritten per micro-batch.

    ``mode="replace"``: batch rows carry the new full value of their key.
    ``mode="add"``: batch rows carry signed deltas of the ``values`` columns,
    summed into the table.  Keys compare NULL-safely, so NULL is a key.
    """

    def __init__(self, root: str, keys: Sequence[str], *, mode: str = "replace", values: Sequence[str] = ()):
        if mode not in ("replace", "add"):
            raise ValueError(mode)
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.mode = mode
        self.values = list(values)

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        batches = [b for b in _committed_batches(spark, self.root, "snapshot") if before is None or b[0] < before]
        return spark.read.parquet(batches[-1][1]) if batches else None

    def _combine(self, prev: DataFrame | None, batch: DataFrame) -> DataFrame:
        if prev is None:
            if self.mode == "add":
                return batch.groupBy(*self.keys).agg(*[F.sum(v).cast("long").alias(v) for v in self.values])
            return batch
        if self.mode == "add":
            both = prev.unionByName(batch.select(*prev.columns))
            return both.groupBy(*self.keys).agg(*[F.sum(v).cast("long").alias(v) for v in self.values])
        values = [c for c in prev.columns if c not in self.keys]
        both = prev.withColumn("_new", F.lit(0)).unionByName(batch.select(*prev.columns).withColumn("_new", F.lit(1)))
        latest = both.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("_new")).alias("_row"))
        return latest.select(*[c if c in self.keys else F.col("_row")[c].alias(c) for c in prev.columns])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{self.root}/snapshot-{batch_id:012d}"
        if _already_written(batch, target):
            return
        new = self._combine(self.latest(spark, before=batch_id), batch)
        storage.write_once(new, target)

    def read(self, spark: SparkSession) -> DataFrame | None:
        return self.latest(spark)


class ChangeLogSink:
    """Large keyed table kept as an append-only log of changed rows."""

    def __init__(self, root: str, keys: Sequence[str]):
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.root}/batch-{batch_id:012d}"
        if not _already_written(batch, target):
            storage.write_once(batch.withColumn("_batch_id", F.lit(batch_id).cast("long")), target)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """Latest row of every key (the row written by the highest batch id)."""
        batches = _committed_batches(spark, self.root, "batch")
        if not batches:
            return None
        log = spark.read.parquet(*[path for _, path in batches])
        values = [c for c in log.columns if c not in self.keys and c != "_batch_id"]
        # max_by aggregates partially before the shuffle, so no key's log is sorted in one task.
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("_batch_id")).alias("_row"))
        return latest.select(*self.keys, *[F.col("_row").getField(c).alias(c) for c in values]).select(
            *[c for c in log.columns if c != "_batch_id"]
        )
