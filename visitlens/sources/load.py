"""Load raw table files into clean tables keyed by their id, quarantining bad rows.

Rules, the same for all tables:

* Every declared column is cast with ``try_cast``; a value present in the raw
  file that cannot be read as the declared type rejects the row.
* A NULL in a required column (the key, the time, and for pageviews the
  session id, for order items the order id) rejects the row.
* Exact repeats of a row are kept once.
* If one key appears with different values, all of its rows are rejected:
  there is no way to tell which version is right.
* Values are otherwise kept exactly as read: no trimming, case folding or
  repair of tags and URLs, and no referential filtering.

Every raw row is either represented in the clean table or written to the
quarantine with a reason, and the result does not depend on file or row
order.

Plan: the exact-repeat removal is a hash aggregate on all columns (repeats
collapse map-side, so a key delivered a million times costs nothing
downstream); the version count per key is then a window over at most a few
rows per key.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from visitlens.sources import storage
from visitlens.sources.tables import KEYS, ORDER_ITEMS, ORDERS, PAGEVIEWS, SCHEMAS, SESSIONS, table_path

# Columns that must not be NULL, per table.
REQUIRED = {
    SESSIONS: ("website_session_id", "created_at"),
    PAGEVIEWS: ("website_pageview_id", "website_session_id", "created_at"),
    ORDERS: ("order_id", "created_at"),
    ORDER_ITEMS: ("order_item_id", "order_id", "created_at"),
}

CONFLICT = "conflicting versions of the key"

QUARANTINE_SCHEMA = "reason string, raw string, source_file string"


@dataclass(frozen=True)
class Checked:
    """Rows of one raw input split into typed candidates and rejected rows."""

    typed: DataFrame  # declared columns and _raw (the raw row), only rows that passed the row checks
    rejected: DataFrame  # reason, raw (JSON of the raw row), source_file


def read_raw(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read raw files of table ``name``.

    Parquet files keep their own column types; text formats (csv, json) are
    read as strings, so that the typed cast in :func:`check_rows` decides what
    is unreadable.  CSV columns go by the header's names, in any order; all files
    of one folder must share a header, or the read fails.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in SCHEMAS[name].fields])
        if fmt == "csv":
            reader = spark.read.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
            df = reader.option("ignoreTrailingWhiteSpace", "false").option("enforceSchema", "false").csv(path)
        else:
            df = spark.read.schema(as_text).json(path)
    return df.withColumn("_source_file", F.input_file_name())


def check_rows(raw: DataFrame, name: str) -> Checked:
    """Cast raw rows to the declared schema and attach a rejection reason to bad ones."""
    schema = SCHEMAS[name]
    present = set(raw.columns)
    raw_cols = [c for c in raw.columns if c != "_source_file"]
    typed_cols = []
    problems = []
    for f in schema.fields:
        if f.name in present:
            src = raw[f.name]
            typed = src.try_cast(f.dataType)
            if raw.schema[f.name].dataType != f.dataType:
                problems.append(F.when(src.isNotNull() & typed.isNull(), F.lit(f"unreadable {f.name}")))
        else:
            typed = F.lit(None).cast(f.dataType)
        typed_cols.append(typed.alias(f.name))
    staged = raw.select(
        *typed_cols,
        F.struct(*[raw[c] for c in raw_cols]).alias("_raw"),
        (raw["_source_file"] if "_source_file" in present else F.lit(None).cast("string")).alias("_source_file"),
        *[p.alias(f"_p{i}") for i, p in enumerate(problems)],
    )
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in REQUIRED[name]]
    reason = F.coalesce(*[F.col(f"_p{i}") for i in range(len(problems))], *missing)
    staged = staged.withColumn("_reason", reason).drop(*[f"_p{i}" for i in range(len(problems))])
    names = [f.name for f in schema.fields]
    typed = staged.where(F.col("_reason").isNull()).select(*names, "_raw", "_source_file")
    bad = F.col("_reason").isNotNull()
    if not problems:
        # Files know which of their parts hold NULLs, so that the others aren't read for this.
        bad = functools.reduce(operator.or_, [F.col(c).isNull() for c in REQUIRED[name]])
    rejected = staged.where(bad).select(
        F.col("_reason").alias("reason"), F.to_json("_raw").alias("raw"), F.col("_source_file").alias("source_file")
    )
    return Checked(typed, rejected)


def resolve_versions(typed: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split checked rows into clean rows (one per key) and conflict rejects.

    Returns ``(clean, rejected)``; ``clean`` has the declared columns only.
    """
    names = [f.name for f in SCHEMAS[name].fields]
    key = KEYS[name]
    distinct_rows = typed.select(*names).dropDuplicates(names)
    counted = distinct_rows.withColumn("_versions", F.count(F.lit(1)).over(Window.partitionBy(key)))
    clean = counted.where(F.col("_versions") == 1).select(*names)
    conflicted = counted.where(F.col("_versions") > 1).select(key).distinct()
    return clean, conflicting_rows(typed, conflicted, key)


def conflicting_rows(typed: DataFrame, conflicted: DataFrame, key: str) -> DataFrame:
    """The checked rows whose key is among ``conflicted``, as rejects."""
    return typed.join(conflicted, key, "left_semi").select(
        F.lit(CONFLICT).alias("reason"), F.to_json("_raw").alias("raw"), F.col("_source_file").alias("source_file")
    )


def clean_table(raw: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """All checks on one raw input: returns ``(clean, quarantine)``."""
    checked = check_rows(raw, name)
    clean, conflicts = resolve_versions(checked.typed, name)
    return clean, checked.rejected.unionByName(conflicts)


def _folder(spark: SparkSession, name: str, path: str, target: str | None) -> str:
    root = target.rstrip("/") if target else storage.job_folder(spark, f"load_{name}", path)
    return f"{root}/{storage.input_version(spark, [path])}"


def load_table(
    spark: SparkSession,
    source: str,
    name: str,
    *,
    target: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read raw files of ``name`` under the folder ``source``, write clean and quarantine tables.

    Tables are written once under ``target``, in a folder named for the present
    input files (``clean`` and ``quarantine`` in it).  A rerun over unchanged files
    finds them committed and only reads them back; after files were added or
    changed, all are read again.  Returns the clean table.
    """
    path = table_path(source, name) if fmt == "parquet" else source
    target = _folder(spark, name, path, target)
    clean, quarantine = clean_table(read_raw(spark, path, name, fmt), name)
    clean_path = storage.write_once(clean, f"{target}/clean")
    storage.write_once(quarantine, f"{target}/quarantine")
    return spark.read.parquet(clean_path)


def load_website_sessions(spark: SparkSession, source: str, *, target: str | None = None) -> DataFrame:
    """Clean sessions table: one row per accepted session id, nine columns as read."""
    return load_table(spark, source, SESSIONS, target=target)


def load_website_pageviews(spark: SparkSession, source: str, *, target: str | None = None) -> DataFrame:
    """Clean pageviews table: one row per accepted pageview id; orphans are kept."""
    return load_table(spark, source, PAGEVIEWS, target=target)


def load_web_orders(spark: SparkSession, source: str, *, target: str | None = None) -> DataFrame:
    """Clean orders table: one row per accepted order id; orders of unknown sessions are kept."""
    return load_table(spark, source, ORDERS, target=target)


def load_web_order_items(spark: SparkSession, source: str, *, target: str | None = None) -> DataFrame:
    """Clean order items table: one row per accepted item id; items of unknown orders are kept."""
    return load_table(spark, source, ORDER_ITEMS, target=target)


def quarantine_of(spark: SparkSession, source: str, name: str, *, target: str | None = None) -> DataFrame:
    """The quarantine written by :func:`load_table` for the same arguments."""
    target = _folder(spark, name, table_path(source, name), target)
    return storage.read_committed(spark, f"{target}/quarantine")
