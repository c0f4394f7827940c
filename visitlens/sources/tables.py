"""Declared schemas of the three traffic tables and a reader for them.

A table folder holds one Parquet dataset per table, named
``<folder>/<table>.parquet`` (a file or a directory of part files).  Reading is
lazy: only the columns a report selects are read, and its filters are pushed
into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SESSIONS = "website_sessions"
PAGEVIEWS = "website_pageviews"
ORDERS = "web_orders"
ORDER_ITEMS = "web_order_items"

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("website_session_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("is_repeat_session", T.IntegerType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("http_referer", T.StringType()),
    ]
)

PAGEVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("website_pageview_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("pageview_url", T.StringType()),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("primary_product_id", T.IntegerType()),
        T.StructField("items_purchased", T.IntegerType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("cogs_usd", T.DoubleType()),
    ]
)

ORDER_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("is_primary_item", T.IntegerType()),
        T.StructField("price_usd", T.DoubleType()),
        T.StructField("cogs_usd", T.DoubleType()),
    ]
)

SCHEMAS = {SESSIONS: SESSIONS_SCHEMA, PAGEVIEWS: PAGEVIEWS_SCHEMA, ORDERS: ORDERS_SCHEMA, ORDER_ITEMS: ORDER_ITEMS_SCHEMA}

# Primary key of each table.
KEYS = {SESSIONS: "website_session_id", PAGEVIEWS: "website_pageview_id", ORDERS: "order_id", ORDER_ITEMS: "order_item_id"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table and cast it to its declared schema.

    Columns are selected by name in declared order, so extra columns in the
    files are ignored and a missing column fails at analysis time.  The casts
    are no-ops when the files already carry the declared types.
    """
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def check_schema(df: DataFrame, name: str) -> None:
    """Raise ``ValueError`` if ``df`` lacks a declared column or has another type."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in SCHEMAS[name].fields:
        if f.name not in have:
            raise ValueError(f"{name}: missing column {f.name}")
        if have[f.name] != f.dataType:
            raise ValueError(f"{name}: column {f.name} is {have[f.name]}, expected {f.dataType}")


@dataclass(frozen=True)
class Tables:
    """The three traffic tables as DataFrames.

    ``sessions`` has one row per session id; ``pageviews`` and ``orders`` may
    hold exact repeats of a row (equal key, equal values), which every report
    counts once.  ``session_views`` optionally holds the per-session pageview
    summary of :func:`visitlens.operators.landing.session_view_summary`,
    computed once and shared by the reports that need no more than that.
    """

    sessions: DataFrame
    pageviews: DataFrame
    orders: DataFrame
    session_views: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(
            read_table(spark, folder, SESSIONS),
            read_table(spark, folder, PAGEVIEWS),
            read_table(spark, folder, ORDERS),
        )

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Tables") -> "Tables":
        """Accept either a table folder or an existing ``Tables``."""
        if isinstance(source, Tables):
            return source
        return cls.read(spark, source)
