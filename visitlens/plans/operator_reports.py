"""The clickstream operators on their own, over the whole tables.

Each function runs one building block of the reports (landing page, depth,
bounce, funnel flags and counts, variant completion, conversion, segment
pivots and shares, channel labels, page popularity) over all of the history,
with no time window or traffic tag.  They answer the all-time questions
directly and let a user inspect or export an operator's output on its own.
Every function is ``(spark, source) -> DataFrame`` like the reports; the
operators themselves take DataFrames and parameters
(:mod:`visitlens.operators`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.exprs import channel_group
from visitlens.operators import funnel, landing, traffic
from visitlens.operators.columns import AT, CHECKOUT_STEPS, SID, URL
from visitlens.plans.reports import BILLING_VARIANTS, FLAG_STEPS
from visitlens.sources.tables import Tables

# Device segments of the all-time weekly pivot.
DEVICES = ("desktop", "mobile")


def _tables(spark: SparkSession, source) -> Tables:
    return Tables.of(spark, source)


def landing_page(spark: SparkSession, source) -> DataFrame:
    """Landing page of every session with views: the URL of its smallest view id."""
    t = _tables(spark, source)
    return landing.landing_summary(t.pageviews, bounce=False).select(SID, "min_pageview_id", "landing_page")


def landing_page_by_time(spark: SparkSession, source) -> DataFrame:
    """Every view at its session's earliest view time (tied views all kept)."""
    t = _tables(spark, source)
    return landing.landing_by_time(t.pageviews)


def session_depth(spark: SparkSession, source) -> DataFrame:
    """Distinct views of every session that has views."""
    t = _tables(spark, source)
    return landing.session_depth(t.pageviews, "pageview_count")


def bounce_rate(spark: SparkSession, source) -> DataFrame:
    """All-time sessions, bounced sessions and bounce fraction per landing page."""
    t = _tables(spark, source)
    landed = landing.landing_summary(t.pageviews)
    return landing.bounce_rate(
        landed, ["landing_page"], places=4, scale=1, names=("sessions", "bounced_sessions", "bounce_rate")
    )


def funnel_flags(spark: SparkSession, source) -> DataFrame:
    """Per session with views: a 0/1 flag for each checkout step it viewed, in any order."""
    t = _tables(spark, source)
    return funnel.funnel_flags(t.pageviews, FLAG_STEPS)


def funnel_counts(spark: SparkSession, source) -> DataFrame:
    """All-time sessions with views, and how many of them reached each checkout step."""
    t = _tables(spark, source)
    return funnel.funnel_counts(funnel.funnel_flags(t.pageviews, CHECKOUT_STEPS), CHECKOUT_STEPS)


def funnel_rates(spark: SparkSession, source) -> DataFrame:
    """All-time checkout step percentages: each step over the step before, the first over all sessions."""
    t = _tables(spark, source)
    counts = funnel.funnel_counts(funnel.funnel_flags(t.pageviews, CHECKOUT_STEPS), CHECKOUT_STEPS)
    return counts.select("sessions", *funnel.funnel_rates(counts, CHECKOUT_STEPS))


def variant_completion(spark: SparkSession, source) -> DataFrame:
    """Per billing page over all time: sessions that viewed it, and those that also reached the thank-you page."""
    t = _tables(spark, source)
    return funnel.variant_completion(t.pageviews, BILLING_VARIANTS)


def conversion(spark: SparkSession, source) -> DataFrame:
    """All-time sessions, distinct orders and orders per session for each traffic source."""
    t = _tables(spark, source)
    return traffic.conversion(t.sessions.select(SID, "utm_source"), t.orders, ["utm_source"])


def weekly_segment_pivot(spark: SparkSession, source) -> DataFrame:
    """All-time sessions per Sunday-start week, in total and per device type."""
    t = _tables(spark, source)
    segments = {device: F.col("device_type") == device for device in DEVICES}
    return traffic.weekly_segment_pivot(t.sessions, segments)


def segment_share(spark: SparkSession, source) -> DataFrame:
    """All-time share of each traffic source's sessions that came from mobile devices."""
    t = _tables(spark, source)
    return traffic.segment_share(
        t.sessions, ["utm_source"], F.col("device_type") == "mobile", names=("sessions", "mobile", "mobile_share")
    )


def classify_channel(spark: SparkSession, source) -> DataFrame:
    """Every session with its tags and traffic channel group."""
    t = _tables(spark, source)
    return t.sessions.select(SID, AT, "utm_source", "utm_campaign", "http_referer", channel_group().alias("channel_group"))


def page_popularity(spark: SparkSession, source) -> DataFrame:
    """Distinct views per URL over all pageviews."""
    t = _tables(spark, source)
    return landing.page_popularity(t.pageviews, "views").select(F.col(URL), "views")
