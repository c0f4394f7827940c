"""Keep the session facts table current as batches of new rows arrive.

Each batch may hold rows of any of the three tables, in any order: views or
orders of sessions written earlier, sessions whose views came before, and
repeats of earlier rows.  A batch is merged into the three clean stores
(:class:`visitlens.sources.merge.KeyedStore`), and then only the sessions it
touches are recomputed from the stores; all other fact rows are carried over
unchanged.  After each batch the facts table equals
:func:`visitlens.plans.reports.session_facts_frame` over all rows received so
far.

Facts are stored by month of session start.  A version is a manifest that
names one data folder per month; a batch rewrites only the months holding
sessions it touches and names the previous folders of all other months, so
late rows of recent sessions do not rewrite the whole history.  Each batch
leaves a new committed manifest; applying a batch id twice, or rerunning
after a stop, changes nothing.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.exprs import month_label
from visitlens.operators.columns import AT, SID
from visitlens.plans.reports import session_facts_frame
from visitlens.sources import storage
from visitlens.sources.merge import KeyedStore
from visitlens.sources.tables import ORDERS, PAGEVIEWS, SESSIONS, Tables

_VERSION = re.compile(r"facts-(\d+)-([0-9a-f]+)$")
MANIFEST = "_MANIFEST"
MONTH = "session_month"
# Folder name Spark gives a NULL partition value.
NULL_FOLDER = f"{MONTH}=__HIVE_DEFAULT_PARTITION__"

FACTS_SCHEMA = (
    "website_session_id bigint, created_at timestamp_ntz, utm_source string, utm_campaign string, "
    "device_type string, http_referer string, channel_group string, landing_page string, "
    "pageview_count bigint, is_bounce int, order_count bigint"
)
FACTS_COLUMNS = [field.split()[0] for field in FACTS_SCHEMA.split(", ")]


def _month_folder(month: str | None) -> str:
    return NULL_FOLDER if month is None else f"{MONTH}={month}"


class SessionFactsTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stores = {name: KeyedStore(spark, f"{self.root}/{name}", name) for name in (SESSIONS, PAGEVIEWS, ORDERS)}

    def _versions(self) -> list[tuple[int, str, str]]:
        fs, p = storage._fs(self.spark, f"{self.root}/facts/facts-*/{MANIFEST}")
        out = []
        for status in fs.globStatus(p) or []:
            folder = str(status.getPath().getParent().toString())
            m = _VERSION.search(folder)
            if m:
                out.append((int(m.group(1)), m.group(2), folder))
        return sorted(out)

    def _manifest(self, version: str | None) -> dict[str, str]:
        """Month folder name -> data folder of that month, for ``version``."""
        if version is None:
            return {}
        text = storage.read_text(self.spark, f"{version}/{MANIFEST}")
        return dict(line.split("\t", 1) for line in text.splitlines() if line)

    def _read(self, folders) -> DataFrame:
        folders = list(folders)
        if not folders:
            return self.spark.createDataFrame([], FACTS_SCHEMA)
        return self.spark.read.schema(FACTS_SCHEMA).parquet(*folders)

    def current(self) -> DataFrame:
        versions = self._versions()
        return self._read(self._manifest(versions[-1][2] if versions else None).values())

    def apply(self, batch_id: str, batch: dict[str, DataFrame]) -> bool:
        """Merge ``batch`` (table name -> raw rows) and update the facts of the sessions it touches."""
        fp = storage.fingerprint(batch_id)
        versions = self._versions()
        if any(f == fp for _, f, _ in versions):
            return False
        for name, raw in batch.items():
            self.stores[name].apply(batch_id, raw)
        seq = (versions[-1][0] + 1) if versions else 1
        target = f"{self.root}/facts/facts-{seq:08d}-{fp}"
        touched = reduce(
            DataFrame.unionByName,
            [raw.select(F.col(SID).try_cast("long").alias(SID)) for raw in batch.values()],
        ).where(F.col(SID).isNotNull()).distinct()
        # Both are needed several times, so they are worked out once and read back.
        touched = self.spark.read.parquet(storage.write_once(touched, f"{target}/touched"))
        clean = {name: store.clean().join(touched, SID, "left_semi") for name, store in self.stores.items()}
        recomputed = session_facts_frame(Tables(clean[SESSIONS], clean[PAGEVIEWS], clean[ORDERS]))
        recomputed = self.spark.read.parquet(storage.write_once(recomputed.select(*FACTS_COLUMNS), f"{target}/recomputed")).withColumn(MONTH, month_label(AT))
        manifest = self._manifest(versions[-1][2] if versions else None)
        previous = self._read(manifest.values()).withColumn(MONTH, month_label(AT))
        # Months whose rows change: those of the touched sessions before and after the batch.
        # There is one row per month of history, so the list is small whatever the data volume.
        months = (
            previous.join(touched, SID, "left_semi").select(MONTH).unionByName(recomputed.select(MONTH)).distinct()
        )
        changed = {_month_folder(r[0]) for r in months.collect()}
        kept = self._read([manifest[m] for m in sorted(changed) if m in manifest]).join(touched, SID, "left_anti")
        rewritten = kept.withColumn(MONTH, month_label(AT)).unionByName(recomputed)
        data = storage.write_once(rewritten, f"{target}/data", partition_by=[MONTH])
        fs, p = storage._fs(self.spark, f"{data}/{MONTH}=*")
        written = {str(st.getPath().getName()): str(st.getPath().toString()) for st in fs.globStatus(p) or []}
        entries = {m: path for m, path in manifest.items() if m not in changed}
        entries.update(written)
        text = "".join(f"{m}\t{entries[m]}\n" for m in sorted(entries))
        storage.create_text(self.spark, f"{target}/{MANIFEST}", text)
        return True


def incremental_session_facts(
    spark: SparkSession, batches: list[tuple[str, dict[str, DataFrame]]], *, target: str
) -> DataFrame:
    """Apply ``(batch id, {table: raw rows})`` batches in order; return the facts table."""
    table = SessionFactsTable(spark, target)
    for batch_id, batch in batches:
        table.apply(batch_id, batch)
    return table.current()
