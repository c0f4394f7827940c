"""Merge batches of raw rows into a clean table keyed by id; safe to rerun.

A :class:`KeyedStore` is the clean table of one traffic table, built by
applying raw batches in order.  Each applied batch leaves, under
``<root>/batch-<seq>-<batch fingerprint>/``:

* ``rows``: new rows, each with the number of versions its key has in this batch
  and the store; those with one version are appended,
* ``conflicts``: keys found with two different versions in this batch or
  against a stored row,
* ``quarantine``: this batch's rejected rows, with a reason, plus stored rows
  withdrawn because their key turned out to conflict,
* ``_APPLIED``: the marker written last.

The clean table is every appended row minus every conflicted key.  After any
sequence of batches it equals :func:`visitlens.sources.load.clean_table`
over all of them together: exact repeats (within a batch or of stored rows)
change nothing, and a key seen with two versions is rejected everywhere.

Applying a batch whose id was applied before does nothing; a batch whose
application stopped half way is applied anew, after all batches that were
applied meanwhile (the parts of the stopped attempt are never read).  Nothing is deleted.  Each batch reads the stored keys it
touches (a semi join on the batch's keys) and writes only its own rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.sources import storage
from visitlens.sources.load import CONFLICT, check_rows, conflicting_rows
from visitlens.sources.tables import KEYS, SCHEMAS

APPLIED = "_APPLIED"
_FOLDER = re.compile(r"batch-(\d+)-([0-9a-f]+)$")


class KeyedStore:
    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.key = KEYS[name]
        self.names = [f.name for f in SCHEMAS[name].fields]

    # ------------------------------------------------------------ layout

    def _folders(self) -> list[tuple[int, str, str, bool]]:
        """(seq, fingerprint, folder, applied) of every batch folder, by seq."""
        fs, p = storage._fs(self.spark, f"{self.root}/batch-*")
        out = []
        for status in fs.globStatus(p) or []:
            folder = str(status.getPath().toString())
            m = _FOLDER.search(folder)
            if m:
                applied = storage.exists(self.spark, f"{folder}/{APPLIED}")
                out.append((int(m.group(1)), m.group(2), folder, applied))
        return sorted(out)

    def _applied(self, before: int | None = None) -> list[str]:
        return [f for seq, _, f, ok in self._folders() if ok and (before is None or seq < before)]

    def _read(self, folders: list[str], part: str, schema: str) -> DataFrame:
        paths = [storage.committed(self.spark, f"{f}/{part}") for f in folders]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*paths)

    def _schema(self) -> str:
        return SCHEMAS[self.name].simpleString()[len("struct<") : -1].replace(":", " ")

    # ------------------------------------------------------------ reads

    def conflicted(self, before: int | None = None) -> DataFrame:
        return self._read(self._applied(before), "conflicts", f"{self.key} bigint").distinct()

    def clean(self, before: int | None = None) -> DataFrame:
        """The clean table after all applied batches (or those before ``before``)."""
        folders = self._applied(before)
        rows = self._read(folders, "rows", f"{self._schema()}, _versions bigint").where("_versions = 1")
        bad = self._read(folders, "conflicts", f"{self.key} bigint")
        return rows.join(bad, self.key, "left_anti").select(*self.names)

    def quarantine(self) -> DataFrame:
        return self._read(self._applied(), "quarantine", "reason string, raw string, source_file string")

    def applied_ids(self) -> int:
        return len(self._applied())

    # ------------------------------------------------------------ merge

    def apply(self, batch_id: str, raw: DataFrame) -> bool:
        """Merge one raw batch; False if a batch with this id was already applied."""
        fp = storage.fingerprint(batch_id)
        folders = self._folders()
        if any(f == fp and ok for _, f, _, ok in folders):
            return False
        seq = max([s for s, _, _, _ in folders], default=0) + 1
        folder = f"{self.root}/batch-{seq:08d}-{fp}"

        key, names = self.key, self.names
        checked = check_rows(raw, self.name)
        # All rows of a key meet in one shuffle; repeats and versions are then told apart in place.
        both = (
            checked.typed.select(*names)
            .withColumn("_new", F.lit(1))
            .unionByName(self.clean(before=seq).withColumn("_new", F.lit(0)))
            .repartition(key)
            .groupBy(*names)
            .agg(F.min("_new").alias("_new"))
            .withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(key)))
        )
        rows = self.spark.read.parquet(storage.write_once(both.where("_new = 1 OR _versions > 1"), f"{folder}/rows"))
        versions = rows.where("_versions > 1")
        conflicts = self.spark.read.parquet(storage.write_once(versions.select(key).distinct(), f"{folder}/conflicts"))
        withdrawn = versions.where("_new = 0").select(
            F.lit(CONFLICT).alias("reason"), F.to_json(F.struct(*names)).alias("raw"), F.lit(None).cast("string").alias("source_file")
        )
        bad_keys = self.conflicted(before=seq).unionByName(conflicts)
        quarantined = checked.rejected.unionByName(withdrawn)
        # Most batches meet no conflict, and then their rows aren't read again to look for it.
        if not bad_keys.isEmpty():
            quarantined = quarantined.unionByName(conflicting_rows(checked.typed, bad_keys, key))
        storage.write_once(quarantined, f"{folder}/quarantine")
        storage.create_text(self.spark, f"{folder}/{APPLIED}", batch_id)
        return True


def merge_batches(
    spark: SparkSession, name: str, batches: list[tuple[str, DataFrame]], *, target: str
) -> DataFrame:
    """Apply ``(batch id, raw rows)`` batches in order to the store at ``target``; return the clean table."""
    store = KeyedStore(spark, target, name)
    for batch_id, raw in batches:
        store.apply(batch_id, raw)
    return store.clean()
