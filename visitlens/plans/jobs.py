"""Jobs that write tables: the session facts table and the full report suite.

Both write through :func:`visitlens.sources.storage.write_once`, so each
table appears only when complete, and a run that stops half way resumes on
the next start: committed tables are skipped, the rest are written again.
"""

from __future__ import annotations

import dataclasses
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.landing import session_view_summary
from visitlens.plans import reports
from visitlens.plans.customers import visitor_facts_frame
from visitlens.sources import storage
from visitlens.sources.tables import ORDERS, PAGEVIEWS, SESSIONS, Tables, table_path

# The shop's 26 standard reports, in the order it reviews them.
SUITE = (
    ("lander_test_bounce", reports.lander_test_bounce),
    ("weekly_bounce", reports.weekly_bounce),
    ("checkout_funnel_rates", reports.checkout_funnel_rates),
    ("billing_page_test", reports.billing_page_test),
    ("product_funnel_counts", reports.product_funnel_counts),
    ("product_funnel_rates", reports.product_funnel_rates),
    ("top_pages", reports.top_pages),
    ("pageviews_per_session", reports.pageviews_per_session),
    ("session_landings", reports.session_landings),
    ("top_entry_pages", reports.top_entry_pages),
    ("landing_page_bounce", reports.landing_page_bounce),
    ("conversion_by_ad_content", reports.conversion_by_ad_content),
    ("weekly_sessions_by_source", reports.weekly_sessions_by_source),
    ("mobile_share_by_source", reports.mobile_share_by_source),
    ("conversion_by_device_source", reports.conversion_by_device_source),
    ("converting_sessions_by_device_source", reports.converting_sessions_by_device_source),
    ("weekly_sessions_by_device_source", reports.weekly_sessions_by_device_source),
    ("traffic_source_combinations", reports.traffic_source_combinations),
    ("channel_groups", reports.channel_groups),
    ("monthly_source_trend", reports.monthly_source_trend),
    ("monthly_campaign_trend", reports.monthly_campaign_trend),
    ("monthly_device_trend", reports.monthly_device_trend),
    ("monthly_channel_trend", reports.monthly_channel_trend),
    ("monthly_conversion", reports.monthly_conversion),
    ("lander_test_conversion", reports.lander_test_conversion),
    ("session_funnel_flags", reports.session_funnel_flags),
)


def target_folder(spark: SparkSession, job: str, source, target: str | None) -> str:
    """Where ``job`` writes: for a table folder, under the version of its present files."""
    if not isinstance(source, str):
        if target:
            return target.rstrip("/")
        raise ValueError(f"{job}: pass target= when the input is not a table folder")
    root = target.rstrip("/") if target else storage.job_folder(spark, job, source)
    return f"{root}/{storage.input_version(spark, [table_path(source, name) for name in (SESSIONS, PAGEVIEWS, ORDERS)])}"


def session_facts(spark: SparkSession, source, *, target: str | None = None) -> DataFrame:
    """Write and return one enriched row per session.

    Columns: the session's tags, device and referer as read, its channel
    group, landing page (URL of the smallest view id, NULL without views),
    distinct view count, bounce flag and distinct order count.  Views and
    orders of unknown sessions are ignored.  This is the shared base for
    traffic reports that only need session-level facts.
    """
    folder = target_folder(spark, "session_facts", source, target)
    path = storage.write_once(reports.session_facts_frame(Tables.of(spark, source)), folder)
    return spark.read.parquet(path)


def visitor_facts(spark: SparkSession, source, *, target: str | None = None) -> DataFrame:
    """Write and return one row per visitor, the shared base for customer reports."""
    folder = target_folder(spark, "visitor_facts", source, target)
    return spark.read.parquet(storage.write_once(visitor_facts_frame(Tables.of(spark, source)), folder))


def report_suite(
    spark: SparkSession, source, *, target: str | None = None, parallel: int = 4
) -> DataFrame:
    """Write each of the 26 standard reports as its own table; return (report, row_count).

    Reports already committed under ``target`` by an earlier, interrupted
    run are not recomputed, so a restart never doubles or half-writes a
    report.  Up to ``parallel`` reports are written at once: they are
    independent Spark jobs, and running several keeps a large cluster busy
    while one of them is in a small final stage.  The per-session pageview
    summary is computed and written once, and the reports that need no more
    than per-session facts read it instead of scanning every view again.
    Row counts are read from the written tables.
    """
    root = target_folder(spark, "report_suite", source, target)
    tables = Tables.of(spark, source)
    summary = storage.write_once(session_view_summary(tables.pageviews), f"{root}/_session_views")
    tables = dataclasses.replace(tables, session_views=spark.read.parquet(summary))

    def write(item):
        name, build = item
        return name, storage.write_once(build(spark, tables), f"{root}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        written = list(pool.map(write, SUITE))
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
        for name, path in written
    ]
    return reduce(DataFrame.unionByName, counts)


def suite_table(spark: SparkSession, source, name: str, *, target: str | None = None) -> DataFrame:
    """Read one report table written by :func:`report_suite`."""
    root = target_folder(spark, "report_suite", source, target)
    return storage.read_committed(spark, f"{root}/{name}")
