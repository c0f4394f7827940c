"""The traffic reports.

Every report is a function ``(spark, source, **params) -> DataFrame`` where
``source`` is a table folder or a :class:`~visitlens.sources.tables.Tables`.
The defaults are the periods and pages of the shop's past tests and reviews (the
2012 lander test, the 2012 billing-page test, January 2014, ...); every one
of them can be changed by keyword.  Reports trigger no Spark action.

Conventions shared by all reports:

* Text matches exactly: case and stray spaces make different values.
* Dates as window bounds mean midnight; each report keeps its own open or
  closed bounds.
* Repeated pageview or order rows count once.
* Ratios are rounded half up from the exact fraction (see
  :func:`~visitlens.functions.exprs.ratio_half_up`); a zero denominator
  gives NULL.
* NULL values form their own groups.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.functions.exprs import (
    TimeWindow,
    channel_group,
    month_label,
    ratio_half_up,
    week_start_monday,
    week_start_sunday,
)
from visitlens.operators import landing
from visitlens.operators.columns import AT, CHECKOUT_STEPS, PID, SID, URL
from visitlens.operators.funnel import funnel_counts, funnel_flags, funnel_rates, ordered_steps, variant_completion
from visitlens.operators.landing import (
    SUMMARY_PAGES,
    bounce_rate,
    landing_by_time,
    landing_mismatch,
    landing_summary,
    page_popularity,
    seen_column,
    session_depth,
)
from visitlens.operators.traffic import (
    conversion,
    segment_share,
    weekly_segment_pivot,
    with_orders,
)
from visitlens.sources.tables import Tables

# Periods of the shop's analyses.
LANDER_TEST = TimeWindow.closed("2012-06-19", "2012-07-28")
LANDER_WEEKS = TimeWindow.closed("2012-06-01", "2012-08-31")
CHECKOUT_PERIOD = TimeWindow.closed("2012-08-05", "2012-09-05")
JANUARY_2014 = TimeWindow.closed("2014-01-01", "2014-02-01")
AUTUMN_2012_WEEKS = TimeWindow.open("2012-08-22", "2012-11-29")
AUTUMN_2012 = TimeWindow.open("2012-08-22", "2012-11-30")
BID_TEST = TimeWindow.closed("2012-08-22", "2012-09-18")
MONTHS_2012 = TimeWindow.closed("2012-03-01", "2012-11-30")

LANDER_PAGES = ("/home", "/lander-1")
SHORT_FUNNEL_PAGES = ("/lander-2", "/products", "/the-original-mr-fuzzy", "/cart")
SHORT_FUNNEL_STEPS = CHECKOUT_STEPS[:3]
BILLING_VARIANTS = {"/billing": 1, "/billing-2": 2}
# Per-session flag columns use the stem "product" for the product list step.
FLAG_STEPS = (("product", "/products"),) + CHECKOUT_STEPS[1:]
# Checkout steps where either billing page counts as the billing step.
CHECKOUT_STEPS_ANY_BILLING = CHECKOUT_STEPS[:4] + (("billing", ("/billing", "/billing-2")),) + CHECKOUT_STEPS[5:]


def _tables(spark: SparkSession, source) -> Tables:
    return Tables.of(spark, source)


def _tagged(sessions: DataFrame, source: str | None = None, campaign: str | None = None) -> DataFrame:
    cond = F.lit(True)
    if source is not None:
        cond = cond & (F.col("utm_source") == source)
    if campaign is not None:
        cond = cond & (F.col("utm_campaign") == campaign)
    return sessions.where(cond)


def _in(window: TimeWindow | None) -> "F.Column":
    return window.contains(F.col(AT)) if window is not None else F.lit(True)


def _viewed(t: Tables, window: TimeWindow | None) -> Tables:
    """The tables with only the views in ``window``; the summary of all views doesn't serve them."""
    return t if window is None else replace(t, pageviews=t.pageviews.where(_in(window)), session_views=None)


# Per-session pageview facts, from the shared summary when the caller computed
# one (see Tables.session_views), else straight from the pageviews.


def _views(t: Tables) -> DataFrame:
    """All-time: min_pageview_id, landing_page, first_view_at, is_bounce per session with views."""
    if t.session_views is not None:
        return t.session_views.select(SID, "min_pageview_id", "landing_page", "first_view_at", "is_bounce")
    return landing_summary(t.pageviews)


def _depth(t: Tables, name: str) -> DataFrame:
    if t.session_views is not None:
        return t.session_views.select(SID, F.col("pageview_count").alias(name))
    return session_depth(t.pageviews, name)


def _window_landing(t: Tables, window: TimeWindow) -> DataFrame:
    """Landing among the views in ``window``, with the all-time bounce flag."""
    landed = landing_summary(t.pageviews, window, bounce=False)
    return landed.join(_views(t).select(SID, "is_bounce"), SID, "inner")


def _urls(urls) -> list[str]:
    return [urls] if isinstance(urls, str) else list(urls)


def _flags(t: Tables, steps, suffix: str = "_made_it", *, landing: bool = False) -> DataFrame:
    """Per-session 0/1 step flags, from the summary when it records every step's pages."""
    summary = t.session_views
    if summary is not None and all(u in SUMMARY_PAGES for _, urls in steps for u in _urls(urls)):
        cols = []
        for stem, urls in steps:
            seen = [F.col(seen_column(u)) for u in _urls(urls)]
            cols.append((F.greatest(*seen) if len(seen) > 1 else seen[0]).alias(f"{stem}{suffix}"))
        extra = ["landing_page"] if landing else []
        return summary.select(SID, *cols, *extra)
    return funnel_flags(t.pageviews, steps, suffix, landing=landing)


# ---------------------------------------------------------------- landing pages and bounce


def lander_test_bounce(
    spark: SparkSession,
    source,
    *,
    window: TimeWindow = LANDER_TEST,
    pages: Sequence[str] = LANDER_PAGES,
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Bounce rate per landing page of a landing-page test.

    The landing page is the first view by id among the session's views in
    ``window`` (view time, so a session already under way lands on its first
    page inside the window); only ``pages`` are kept, after that choice.  A
    bounce is a session with one view over all time.
    """
    t = _tables(spark, source)
    landed = _window_landing(t, window)
    tagged = _tagged(t.sessions, utm_source, utm_campaign).select(SID)
    rows = landed.join(tagged, SID, "inner").where(F.col("landing_page").isin(*pages))
    return (
        bounce_rate(rows, ["landing_page"], places=2, scale=100)
        .select("landing_page", "total_sessions", "bounced_sessions", "bounce_rate_percent")
        .orderBy(F.desc("bounce_rate_percent"), "landing_page")
    )


def _weekly_lander_bounce(t: Tables, window, pages, utm_source, utm_campaign, by: list[str]) -> DataFrame:
    landed = _window_landing(t, window).withColumn("week_start", week_start_monday("first_view_at"))
    tagged = _tagged(t.sessions, utm_source, utm_campaign).select(SID)
    rows = landed.join(tagged, SID, "inner").where(F.col("landing_page").isin(*pages))
    return bounce_rate(rows, by, places=2, scale=100)


def weekly_bounce(
    spark: SparkSession,
    source,
    *,
    window: TimeWindow = LANDER_WEEKS,
    pages: Sequence[str] = LANDER_PAGES,
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Bounce rate per Monday-start week, landing pages pooled.

    The week is that of the session's earliest view inside ``window``.
    """
    t = _tables(spark, source)
    out = _weekly_lander_bounce(t, window, pages, utm_source, utm_campaign, ["week_start"])
    return out.select("week_start", "total_sessions", "bounced_sessions", "bounce_rate_percent").orderBy("week_start")


def weekly_bounce_by_landing_page(
    spark: SparkSession,
    source,
    *,
    window: TimeWindow = LANDER_WEEKS,
    pages: Sequence[str] = LANDER_PAGES,
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """:func:`weekly_bounce` split by landing page; its counts sum to the pooled ones."""
    t = _tables(spark, source)
    out = _weekly_lander_bounce(t, window, pages, utm_source, utm_campaign, ["week_start", "landing_page"])
    return out.select(
        "week_start", "landing_page", "total_sessions", "bounced_sessions", "bounce_rate_percent"
    ).orderBy("week_start", "landing_page")


def landing_page_bounce(spark: SparkSession, source, *, window: TimeWindow = JANUARY_2014) -> DataFrame:
    """Bounce rate of every landing page for sessions started in ``window``, any traffic.

    Landing page and bounce use all of a session's views.
    """
    t = _tables(spark, source)
    chosen = t.sessions.where(_in(window)).select(SID)
    rows = _views(t).join(chosen, SID, "inner")
    return (
        bounce_rate(rows, ["landing_page"], places=4, scale=1, names=("sessions", "bounced_sessions", "bounce_rate"))
        .select("landing_page", "sessions", "bounced_sessions", "bounce_rate")
        .orderBy(F.desc("sessions"), "landing_page")
    )


def bounce_by_channel_group(spark: SparkSession, source) -> DataFrame:
    """All-time bounce rate per traffic channel group, over sessions with views."""
    t = _tables(spark, source)
    sessions = t.sessions.select(SID, channel_group().alias("channel_group"))
    rows = _views(t).select(SID, "is_bounce").join(sessions, SID, "inner")
    return bounce_rate(
        rows, ["channel_group"], places=2, scale=100, names=("sessions", "bounced_sessions", "bounce_rate_percent")
    ).select("channel_group", "sessions", "bounced_sessions", "bounce_rate_percent")


def top_pages(spark: SparkSession, source, *, window: TimeWindow | None = None) -> DataFrame:
    """Distinct views (those in ``window``, if given) per URL as stored, most viewed first."""
    t = _viewed(_tables(spark, source), window)
    return page_popularity(t.pageviews, "pvc").select(URL, "pvc").orderBy(F.desc("pvc"), URL)


def pageviews_per_session(spark: SparkSession, source, *, window: TimeWindow | None = None) -> DataFrame:
    """Distinct views (in ``window``) of each session that has any, known to the sessions table or not."""
    t = _viewed(_tables(spark, source), window)
    return _depth(t, "pvc").select(SID, "pvc")


def session_landings(spark: SparkSession, source, *, window: TimeWindow | None = None) -> DataFrame:
    """Each session's views at its earliest view time (in ``window``); tied views all appear."""
    t = _viewed(_tables(spark, source), window)
    return landing_by_time(t.pageviews)


def top_entry_pages(spark: SparkSession, source, *, window: TimeWindow | None = None) -> DataFrame:
    """Sessions per entry page, the entry being the session's first view by id (in ``window``)."""
    t = _viewed(_tables(spark, source), window)
    return (
        _views(t)
        .groupBy("landing_page")
        .agg(F.count(F.lit(1)).alias("hit_count"))
        .select("hit_count", "landing_page")
        .orderBy(F.desc("hit_count"), "landing_page")
    )


def page_flow(spark: SparkSession, source) -> DataFrame:
    """Where visitors go next from each page: views per step or exit, and their share of the page's views."""
    steps = landing.page_flow(_tables(spark, source).pageviews)
    total = F.sum("views").over(Window.partitionBy(URL))
    return steps.withColumn("share_percent", ratio_half_up(F.col("views"), total, 2, 100))


def first_pageview(spark: SparkSession, source) -> DataFrame:
    """Per session with views: first view by id, its URL, earliest view time and its Monday."""
    t = _tables(spark, source)
    return _views(t).select(
        SID, "min_pageview_id", "landing_page", "first_view_at", week_start_monday("first_view_at").alias("week_start")
    )


def bounced_sessions(spark: SparkSession, source) -> DataFrame:
    """Sessions with exactly one distinct view, with that view's URL and time."""
    t = _tables(spark, source)
    return (
        _views(t)
        .where(F.col("is_bounce") == 1)
        .select(SID, "landing_page", F.col("first_view_at").alias("viewed_at"))
    )


def session_depth_distribution(spark: SparkSession, source) -> DataFrame:
    """How many sessions of the sessions table viewed each number of pages (0 included)."""
    t = _tables(spark, source)
    depth = _depth(t, "_depth")
    rows = t.sessions.select(SID).join(depth, SID, "left")
    return (
        rows.groupBy(F.coalesce(F.col("_depth"), F.lit(0).cast("long")).alias("pages_viewed"))
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy("pages_viewed")
    )


def landing_method_mismatch(spark: SparkSession, source) -> DataFrame:
    """Sessions whose first view by id is later than their earliest view by time."""
    t = _tables(spark, source)
    return landing_mismatch(t.pageviews)


# ---------------------------------------------------------------- funnels and page tests


def checkout_funnel_rates(
    spark: SparkSession,
    source,
    *,
    window: TimeWindow = CHECKOUT_PERIOD,
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Step-to-step click-through percentages of the six-step checkout funnel.

    Sessions are tagged sessions started in ``window`` that have views.  One
    row, even when no session qualifies (then every rate is NULL).
    """
    t = _tables(spark, source)
    chosen = _tagged(t.sessions, utm_source, utm_campaign).where(_in(window)).select(SID)
    flags = _flags(t, CHECKOUT_STEPS).join(chosen, SID, "inner")
    counts = funnel_counts(flags, CHECKOUT_STEPS)
    return counts.select(*funnel_rates(counts, CHECKOUT_STEPS, places=2, scale=100))


def ordered_checkout_funnel(spark: SparkSession, source, *, minutes: int = 30) -> DataFrame:
    """How many sessions pass the checkout steps one after the other within ``minutes``, over all views.

    Unlike the other funnels, a step counts only after all steps before it. Either billing page
    is the billing step. Each rate is over the sessions of the step before.
    """
    steps = CHECKOUT_STEPS_ANY_BILLING
    reached = ordered_steps(_tables(spark, source).pageviews, steps, minutes=minutes)
    counts = reached.agg(*[F.count_if(F.col("steps_reached") >= i).alias(f"n{i}") for i in range(len(steps) + 1)])
    rows = F.array(*[
        F.struct(F.lit(i).alias("step_number"), F.lit(stem).alias("step"), F.col(f"n{i}").alias("sessions"), ratio_half_up(f"n{i}", f"n{i - 1}", 2, 100).alias("rate_percent"))
        for i, (stem, _) in enumerate(steps, 1)
    ])
    return counts.select(F.inline(rows))


def billing_page_test(
    spark: SparkSession,
    source,
    *,
    until: str = "2012-11-10",
    min_pageview_id: int = 53550,
    variants: dict[str, int] | None = None,
) -> DataFrame:
    """Sessions exposed to each billing page and how many reached the thank-you page.

    ``bounce_rate_percent`` keeps the formula of the shop's earlier billing reports,
    ``total - completed / total`` (operator precedence made it so), rounded
    half up to 4 places; ``abandon_rate_percent`` is the intended
    ``100 * (total - completed) / total`` to 2 places.
    """
    t = _tables(spark, source)
    exposure = TimeWindow.until(until).contains(F.col(AT)) & (F.col(PID) >= F.lit(min_pageview_id))
    vc = variant_completion(t.pageviews, variants or BILLING_VARIANTS, exposure=exposure)
    total = F.col("total_sessions").cast("decimal(38,0)")
    return vc.select(
        F.col("bill_version").cast("int").alias("bill_version"),
        "total_sessions",
        "completed_sessions",
        ratio_half_up(total * total - F.col("completed_sessions"), F.col("total_sessions"), 4).alias(
            "bounce_rate_percent"
        ),
        ratio_half_up(
            F.col("total_sessions") - F.col("completed_sessions"), F.col("total_sessions"), 2, 100
        ).alias("abandon_rate_percent"),
    ).orderBy("bill_version")


def _short_funnel_counts(t: Tables, window: TimeWindow, pages: Sequence[str]) -> DataFrame:
    chosen = t.sessions.where(_in(window)).select(SID)
    if t.session_views is not None and all(p in SUMMARY_PAGES for p in pages):
        # Sessions with a view of one of ``pages``; their step flags are the summary's.
        counted = t.session_views.where(F.greatest(*[F.col(seen_column(p)) for p in pages]) == 1)
        flags = _flags(Tables(t.sessions, t.pageviews, t.orders, counted), SHORT_FUNNEL_STEPS)
    else:
        views = t.pageviews.where(F.col(URL).isin(*pages))
        flags = funnel_flags(views, SHORT_FUNNEL_STEPS)
    return funnel_counts(flags.join(chosen, SID, "inner"), SHORT_FUNNEL_STEPS)


def product_funnel_counts(
    spark: SparkSession, source, *, window: TimeWindow = JANUARY_2014, pages: Sequence[str] = SHORT_FUNNEL_PAGES
) -> DataFrame:
    """Sessions of ``window`` with a view among ``pages``, and those reaching each product step.

    Only views of ``pages`` count.  One row, with zeros when nothing qualifies.
    """
    t = _tables(spark, source)
    return _short_funnel_counts(t, window, pages).select("sessions", "to_products", "to_mrfuzzy", "to_cart")


def product_funnel_rates(
    spark: SparkSession, source, *, window: TimeWindow = JANUARY_2014, pages: Sequence[str] = SHORT_FUNNEL_PAGES
) -> DataFrame:
    """:func:`product_funnel_counts` with step-to-step fractions (4 places)."""
    t = _tables(spark, source)
    counts = _short_funnel_counts(t, window, pages)
    rates = funnel_rates(counts, SHORT_FUNNEL_STEPS, places=4, scale=1)
    return counts.select(
        "sessions",
        "to_products",
        rates[0],
        "to_mrfuzzy",
        rates[1],
        "to_cart",
        rates[2],
    )


def session_funnel_flags(
    spark: SparkSession,
    source,
    *,
    window: TimeWindow = LANDER_TEST,
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Per tagged session started in ``window`` with views: a 0/1 flag per checkout step."""
    t = _tables(spark, source)
    chosen = _tagged(t.sessions, utm_source, utm_campaign).where(_in(window)).select(SID)
    flags = _flags(t, FLAG_STEPS).join(chosen, SID, "inner")
    return flags.select(SID, *[F.col(f"{stem}_made_it").cast("int") for stem, _ in FLAG_STEPS])


def funnel_by_landing_page(
    spark: SparkSession,
    source,
    *,
    window: TimeWindow = LANDER_TEST,
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Checkout funnel counts per landing page (first view by id over all views).

    Landing page and step flags come from one aggregation per session.
    """
    t = _tables(spark, source)
    chosen = _tagged(t.sessions, utm_source, utm_campaign).where(_in(window)).select(SID)
    flags = _flags(t, CHECKOUT_STEPS, landing=True).join(chosen, SID, "inner")
    counts = funnel_counts(flags, CHECKOUT_STEPS, by=["landing_page"])
    return counts.select("landing_page", "sessions", *[f"to_{s}" for s, _ in CHECKOUT_STEPS]).orderBy(
        F.desc("sessions"), "landing_page"
    )


def funnel_by_device(spark: SparkSession, source) -> DataFrame:
    """All-time checkout funnel counts per device type; either billing page is the billing step."""
    t = _tables(spark, source)
    devices = t.sessions.select(SID, "device_type")
    flags = _flags(t, CHECKOUT_STEPS_ANY_BILLING).join(devices, SID, "inner")
    counts = funnel_counts(flags, CHECKOUT_STEPS_ANY_BILLING, by=["device_type"])
    return counts.select("device_type", "sessions", *[f"to_{s}" for s, _ in CHECKOUT_STEPS_ANY_BILLING])


# ---------------------------------------------------------------- conversion


def conversion_by_ad_content(spark: SparkSession, source) -> DataFrame:
    """Sessions, orders and conversion fraction per ad variant, all sessions."""
    t = _tables(spark, source)
    return (
        conversion(
            t.sessions.select(SID, "utm_content"),
            t.orders,
            ["utm_content"],
            names=("sessions", "ords", "conversion_rate"),
            places=4,
        )
        .select("utm_content", "sessions", "ords", "conversion_rate")
        .orderBy(F.desc("sessions"), "utm_content")
    )


def _device_source_conversion(t: Tables, window, campaign, numerator, places) -> DataFrame:
    chosen = _tagged(t.sessions, campaign=campaign).where(_in(window)).select(SID, "device_type", "utm_source")
    return conversion(
        chosen,
        t.orders,
        ["device_type", "utm_source"],
        numerator=numerator,
        names=("sessions", "order_count", "cvr"),
        places=places,
    ).select("device_type", "utm_source", "order_count", "sessions", "cvr")


def conversion_by_device_source(
    spark: SparkSession, source, *, window: TimeWindow = BID_TEST, utm_campaign: str = "nonbrand"
) -> DataFrame:
    """Orders per session by device and source (a session with two orders adds two)."""
    t = _tables(spark, source)
    return _device_source_conversion(t, window, utm_campaign, "orders", 4).orderBy("device_type", "utm_source")


def converting_sessions_by_device_source(
    spark: SparkSession, source, *, window: TimeWindow = BID_TEST, utm_campaign: str = "nonbrand"
) -> DataFrame:
    """Share of sessions with at least one order, by device and source (5 places)."""
    t = _tables(spark, source)
    return _device_source_conversion(t, window, utm_campaign, "converting_sessions", 5).orderBy(
        "device_type", "utm_source"
    )


def _monthly(
    t: Tables,
    sessions: DataFrame,
    by: list,
    rate: str,
    places: int,
) -> DataFrame:
    return conversion(
        sessions,
        t.orders,
        [month_label(AT).alias("years_months"), *by],
        names=("session_count", "order_count", rate),
        places=places,
        scale=100,
    )


def monthly_source_trend(spark: SparkSession, source, *, utm_source: str = "gsearch") -> DataFrame:
    """Monthly sessions, orders and conversion percentage (4 places) of one source."""
    t = _tables(spark, source)
    s = _tagged(t.sessions, utm_source).select(SID, AT)
    return (
        _monthly(t, s, [], "cvr", 4)
        .select("session_count", "order_count", "cvr", "years_months")
        .orderBy("years_months")
    )


def monthly_campaign_trend(spark: SparkSession, source, *, utm_source: str = "gsearch") -> DataFrame:
    """:func:`monthly_source_trend` split by campaign."""
    t = _tables(spark, source)
    s = _tagged(t.sessions, utm_source).select(SID, AT, "utm_campaign")
    return (
        _monthly(t, s, ["utm_campaign"], "cvr", 4)
        .select("years_months", "utm_campaign", "session_count", "order_count", "cvr")
        .orderBy("years_months", "utm_campaign")
    )


def monthly_device_trend(
    spark: SparkSession, source, *, utm_source: str = "gsearch", utm_campaign: str = "nonbrand"
) -> DataFrame:
    """Monthly conversion percentage (2 places) of tagged traffic per device type."""
    t = _tables(spark, source)
    s = _tagged(t.sessions, utm_source, utm_campaign).select(SID, AT, "device_type")
    return (
        _monthly(t, s, ["device_type"], "cvr_percent", 2)
        .select("years_months", "device_type", "session_count", "order_count", "cvr_percent")
        .orderBy("years_months", "device_type")
    )


def monthly_channel_trend(spark: SparkSession, source) -> DataFrame:
    """Monthly conversion percentage per raw source tag; organic and direct share NULL."""
    t = _tables(spark, source)
    s = t.sessions.select(SID, AT, F.col("utm_source").alias("channel_type"))
    return (
        _monthly(t, s, ["channel_type"], "cvr_percent", 2)
        .select("years_months", "channel_type", "session_count", "order_count", "cvr_percent")
        .orderBy("years_months", "channel_type")
    )


def monthly_conversion(spark: SparkSession, source, *, window: TimeWindow = MONTHS_2012) -> DataFrame:
    """Monthly conversion percentage of all traffic in ``window``."""
    t = _tables(spark, source)
    s = t.sessions.where(_in(window)).select(SID, AT)
    return (
        _monthly(t, s, [], "cvr_percent", 2)
        .select("years_months", "session_count", "order_count", "cvr_percent")
        .orderBy("years_months")
    )


def monthly_channel_group_conversion(spark: SparkSession, source) -> DataFrame:
    """Monthly conversion percentage per labelled channel group (organic apart from direct)."""
    t = _tables(spark, source)
    s = t.sessions.select(SID, AT, channel_group().alias("channel_group"))
    return (
        _monthly(t, s, ["channel_group"], "cvr_percent", 2)
        .select("years_months", "channel_group", "session_count", "order_count", "cvr_percent")
        .orderBy("years_months", "channel_group")
    )


def lander_test_conversion(
    spark: SparkSession,
    source,
    *,
    window: TimeWindow = LANDER_TEST,
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Conversion percentage per landing page (first view by id among views in ``window``).

    No page list applies, so sessions already under way can land on any page.
    """
    t = _tables(spark, source)
    landed = landing_summary(t.pageviews, window, bounce=False).select(SID, "landing_page")
    tagged = _tagged(t.sessions, utm_source, utm_campaign).select(SID)
    rows = landed.join(tagged, SID, "inner")
    return (
        conversion(rows, t.orders, ["landing_page"], names=("sessions", "orders", "cvr_percent"), places=2, scale=100)
        .select("landing_page", "sessions", "orders", "cvr_percent")
        .orderBy(F.desc("sessions"), "landing_page")
    )


def landing_page_conversion(spark: SparkSession, source) -> DataFrame:
    """All-time conversion percentage per landing page, all traffic with views."""
    t = _tables(spark, source)
    landed = _views(t).select(SID, "landing_page")
    rows = landed.join(t.sessions.select(SID), SID, "inner")
    return (
        conversion(rows, t.orders, ["landing_page"], names=("sessions", "orders", "cvr_percent"), places=2, scale=100)
        .select("landing_page", "sessions", "orders", "cvr_percent")
        .orderBy(F.desc("sessions"), "landing_page")
    )


# ---------------------------------------------------------------- segments and channels


def weekly_sessions_by_source(
    spark: SparkSession, source, *, window: TimeWindow = AUTUMN_2012_WEEKS, utm_campaign: str = "nonbrand"
) -> DataFrame:
    """Weekly (Sunday-start) sessions of a campaign, in total and for gsearch and bsearch."""
    t = _tables(spark, source)
    s = _tagged(t.sessions, campaign=utm_campaign).where(_in(window))
    src = F.col("utm_source")
    return weekly_segment_pivot(s, {"gsearch": src == "gsearch", "bsearch": src == "bsearch"}).orderBy(
        "week_start_date"
    )


def mobile_share_by_source(
    spark: SparkSession, source, *, window: TimeWindow = AUTUMN_2012, utm_campaign: str = "nonbrand"
) -> DataFrame:
    """Share of a campaign's sessions on mobile, per source tag (4 places)."""
    t = _tables(spark, source)
    s = _tagged(t.sessions, campaign=utm_campaign).where(_in(window))
    return segment_share(
        s, ["utm_source"], F.col("device_type") == "mobile", names=("web", "mobile_session", "pct_mobile")
    ).orderBy(F.desc("web"), "utm_source")


def weekly_sessions_by_device_source(
    spark: SparkSession, source, *, window: TimeWindow = TimeWindow.before("2012-11-04"), utm_campaign: str = "nonbrand"
) -> DataFrame:
    """Weekly sessions of a campaign split by search engine and device."""
    t = _tables(spark, source)
    s = _tagged(t.sessions, campaign=utm_campaign).where(_in(window))
    src, dev = F.col("utm_source"), F.col("device_type")
    segments = {
        "gm_session": (dev == "mobile") & (src == "gsearch"),
        "bm_session": (dev == "mobile") & (src == "bsearch"),
        "bd_session": (dev == "desktop") & (src == "bsearch"),
        "gd_session": (dev == "desktop") & (src == "gsearch"),
    }
    return weekly_segment_pivot(s, segments).orderBy("week_start_date")


def traffic_source_combinations(
    spark: SparkSession, source, *, window: TimeWindow = TimeWindow.before("2012-12-23")
) -> DataFrame:
    """Distinct (source, campaign, referer) combinations of sessions in ``window``."""
    t = _tables(spark, source)
    return t.sessions.where(_in(window)).select("utm_source", "utm_campaign", "http_referer").distinct()


def channel_groups(spark: SparkSession, source, *, window: TimeWindow = TimeWindow.before("2012-12-23")) -> DataFrame:
    """:func:`traffic_source_combinations`, each labelled with its channel group."""
    combos = traffic_source_combinations(spark, source, window=window)
    return combos.select(channel_group().alias("channel_group"), "utm_source", "utm_campaign", "http_referer")


def session_channels(spark: SparkSession, source) -> DataFrame:
    """Channel group of every session."""
    t = _tables(spark, source)
    return t.sessions.select(SID, channel_group().alias("channel_group"))


CHANNELS = ("organic_search", "paid_nonbrand", "paid_brand", "direct_type_in")


def weekly_channel_mix(spark: SparkSession, source) -> DataFrame:
    """Weekly sessions per channel group, all history; the groups sum to the total."""
    t = _tables(spark, source)
    s = t.sessions.select(AT, channel_group().alias("_ch"))
    segments = {name: F.col("_ch") == name for name in CHANNELS}
    segments["unlabelled"] = F.col("_ch").isNull()
    return weekly_segment_pivot(s, segments).orderBy("week_start_date")


# ---------------------------------------------------------------- approximate counts

# lgConfigK of the HyperLogLog sketches: 2**16 buckets, relative standard error about 0.4%.
SKETCH_LG_K = 16


def _approx_distinct(col) -> "F.Column":
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)).cast("double")


def approx_weekly_sessions_by_source(spark: SparkSession, source, *, utm_campaign: str = "nonbrand") -> DataFrame:
    """Weekly distinct sessions of a campaign, estimated with HyperLogLog sketches.

    Sketches are small, merge in partial aggregation, and need no distinct
    shuffle; the set of weeks and ``week_start_date`` are exact.
    """
    t = _tables(spark, source)
    s = _tagged(t.sessions, campaign=utm_campaign)
    src = F.col("utm_source")
    sid = F.col(SID)
    return (
        s.groupBy(week_start_sunday(AT).alias("_week"))
        .agg(
            F.min(F.to_date(F.col(AT))).alias("week_start_date"),
            _approx_distinct(sid).alias("total_sessions"),
            _approx_distinct(F.when(src == "gsearch", sid)).alias("gsearch"),
            _approx_distinct(F.when(src == "bsearch", sid)).alias("bsearch"),
        )
        .drop("_week")
        .orderBy("week_start_date")
    )


def approx_sessions_per_page(spark: SparkSession, source) -> DataFrame:
    """Estimated distinct sessions that viewed each URL as stored."""
    t = _tables(spark, source)
    return t.pageviews.groupBy(URL).agg(_approx_distinct(F.col(SID)).alias("sessions"))


# ---------------------------------------------------------------- referential checks


def orphan_pageviews(spark: SparkSession, source) -> DataFrame:
    """Sessions with views but no row in the sessions table, with view counts and time range.

    Views are reduced per session first, so the anti join sees one row per
    session however many views a session has.
    """
    t = _tables(spark, source)
    per = t.pageviews.groupBy(SID).agg(
        F.count_distinct(F.col(PID)).alias("pageviews"),
        F.min(AT).alias("first_view_at"),
        F.max(AT).alias("last_view_at"),
    )
    return per.join(t.sessions.select(SID), SID, "left_anti")


def orders_without_session(spark: SparkSession, source) -> DataFrame:
    """Orders whose session id is NULL or unknown to the sessions table, once each.

    Orders with a NULL session id cannot match any session, so they bypass
    the anti join instead of piling up in the one task that NULL keys hash
    to.
    """
    t = _tables(spark, source)
    cols = ["order_id", SID, AT, "price_usd"]
    unknown = t.orders.where(F.col(SID).isNotNull()).select(*cols).join(t.sessions.select(SID), SID, "left_anti")
    missing = t.orders.where(F.col(SID).isNull()).select(*cols)
    return unknown.select(*cols).unionByName(missing).dropDuplicates(["order_id"])


# ---------------------------------------------------------------- per-session facts


def session_facts_frame(t: Tables) -> DataFrame:
    """One enriched row per session of the sessions table (see :func:`session_facts`)."""
    if t.session_views is not None:
        views = t.session_views.select(SID, "landing_page", "pageview_count")
    else:
        views = landing_summary(t.pageviews, depth=True, bounce=False).select(SID, "landing_page", "pageview_count")
    rows = with_orders(
        t.sessions.select(SID, AT, "utm_source", "utm_campaign", "device_type", "http_referer"),
        t.orders,
        "order_count",
    ).join(views, SID, "left")
    count = F.coalesce(F.col("pageview_count"), F.lit(0).cast("long"))
    return rows.select(
        SID,
        AT,
        "utm_source",
        "utm_campaign",
        "device_type",
        "http_referer",
        channel_group().alias("channel_group"),
        "landing_page",
        count.alias("pageview_count"),
        (count == 1).cast("int").alias("is_bounce"),
        F.col("order_count").cast("long").alias("order_count"),
    )


# ---------------------------------------------------------------- revenue

# Money is summed as decimal(38,2), so totals are exact whatever the row order.
MONEY = "decimal(38,2)"


def _distinct_orders(orders: DataFrame, *cols: str) -> DataFrame:
    """One row per order id with ``cols``.

    Repeated order rows are exact copies, so a distinct over the order id and
    the needed columns keeps one row per order.  It is a hash aggregate with
    no buffer, and it shuffles only those columns.
    """
    return orders.select("order_id", *cols).distinct()


def _revenue_per_session(orders: DataFrame) -> DataFrame:
    return (
        _distinct_orders(orders.where(F.col(SID).isNotNull()), SID, "price_usd")
        .groupBy(SID)
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum(F.col("price_usd").cast(MONEY)).alias("_revenue"))
    )


def _per_session_value(revenue, sessions) -> "F.Column":
    """Revenue per session, rounded half up to cents from the exact quotient.

    The division is done on whole cents with :func:`ratio_half_up`; a decimal
    quotient keeps only a few digits past the cents, so with many sessions it
    can round a value just below a half of a cent up.
    """
    cents = (revenue * F.lit(100)).cast("decimal(38,0)")
    return ratio_half_up(cents, sessions, 0) / F.lit(100.0)


def lander_test_revenue(
    spark: SparkSession,
    source,
    *,
    window: TimeWindow = LANDER_TEST,
    pages: Sequence[str] = LANDER_PAGES,
    utm_source: str = "gsearch",
    utm_campaign: str = "nonbrand",
) -> DataFrame:
    """Revenue per session of each landing page in a landing-page test.

    Landing pages as in :func:`lander_test_bounce`; revenue is the sum of
    ``price_usd`` over the distinct orders of those sessions, placed at any time.
    """
    t = _tables(spark, source)
    landed = landing_summary(t.pageviews, window, bounce=False).select(SID, "landing_page")
    tagged = _tagged(t.sessions, utm_source, utm_campaign).select(SID)
    rows = (
        landed.join(tagged, SID, "inner")
        .where(F.col("landing_page").isin(*pages))
        .join(_revenue_per_session(t.orders), SID, "left")
    )
    return (
        rows.groupBy("landing_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"),
            F.coalesce(F.sum("_revenue"), F.lit(0).cast(MONEY)).alias("_rev"),
        )
        .select(
            "landing_page",
            "sessions",
            "orders",
            F.col("_rev").cast("double").alias("revenue"),
            _per_session_value(F.col("_rev"), F.col("sessions")).alias("revenue_per_session"),
        )
        .orderBy(F.desc("revenue_per_session"), "landing_page")
    )


def billing_test_revenue(
    spark: SparkSession,
    source,
    *,
    window: TimeWindow | None = None,
    variants: dict[str, int] | None = None,
) -> DataFrame:
    """Revenue per exposed session for each billing page of the billing-page test.

    A session is exposed by viewing the page within ``window``, by default the test's
    time from 2012-09-10 to 2012-11-10; one exposed to both pages counts for both.
    Revenue sums the distinct orders of the exposed sessions.
    """
    t = _tables(spark, source)
    exposure = (window or TimeWindow.closed("2012-09-10", "2012-11-10")).contains(F.col(AT))
    items = list((variants or BILLING_VARIANTS).items())
    per_session = t.pageviews.where(exposure & F.col(URL).isin([url for url, _ in items])).groupBy(SID).agg(
        *[
            F.max(F.when(F.col(URL) == url, F.lit(1)).otherwise(F.lit(0))).alias(f"_v{i}")
            for i, (url, _) in enumerate(items)
        ]
    )
    exposed = per_session.select(
        SID, F.explode(F.array(*[F.when(F.col(f"_v{i}") == 1, F.lit(v)) for i, (_, v) in enumerate(items)])).alias("bill_version")
    ).where(F.col("bill_version").isNotNull())
    rows = exposed.join(_revenue_per_session(t.orders), SID, "left")
    return (
        rows.groupBy("bill_version")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"),
            F.coalesce(F.sum("_revenue"), F.lit(0).cast(MONEY)).alias("_rev"),
        )
        .select(
            F.col("bill_version").cast("int").alias("bill_version"),
            "sessions",
            "orders",
            F.col("_rev").cast("double").alias("revenue"),
            _per_session_value(F.col("_rev"), F.col("sessions")).alias("revenue_per_billing_session"),
        )
        .orderBy("bill_version")
    )


def monthly_product_sales(spark: SparkSession, source) -> DataFrame:
    """Orders, items, revenue and margin per month of order time and primary product."""
    t = _tables(spark, source)
    orders = _distinct_orders(t.orders, AT, "primary_product_id", "items_purchased", "price_usd", "cogs_usd")
    return (
        orders.groupBy(month_label(AT).alias("years_months"), "primary_product_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("items_purchased").cast("long").alias("items"),
            F.sum(F.col("price_usd").cast(MONEY)).alias("_rev"),
            F.sum(F.col("cogs_usd").cast(MONEY)).alias("_cogs"),
        )
        .select(
            "years_months",
            "primary_product_id",
            "orders",
            "items",
            F.col("_rev").cast("double").alias("revenue"),
            (F.col("_rev") - F.col("_cogs")).cast("double").alias("margin"),
        )
        .orderBy("years_months", "primary_product_id")
    )


def repeat_session_conversion(spark: SparkSession, source) -> DataFrame:
    """Sessions, orders, conversion and revenue of new against repeat sessions per channel group.

    Shows which channels bring visitors back and whether returning visitors
    buy more often or spend more per session.  Orders count once per order id
    and are attributed to the session they were placed in, whenever.
    """
    t = _tables(spark, source)
    s = t.sessions.select(SID, channel_group().alias("channel_group"), "is_repeat_session")
    rows = s.join(_revenue_per_session(t.orders), SID, "left")
    return (
        rows.groupBy("channel_group", "is_repeat_session")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("orders"),
            F.coalesce(F.sum("_revenue"), F.lit(0).cast(MONEY)).alias("_rev"),
        )
        .select(
            "channel_group",
            F.col("is_repeat_session").cast("int").alias("is_repeat_session"),
            "sessions",
            "orders",
            ratio_half_up("orders", "sessions", 2, scale=100).alias("cvr_percent"),
            F.col("_rev").cast("double").alias("revenue"),
            _per_session_value(F.col("_rev"), F.col("sessions")).alias("revenue_per_session"),
        )
        .orderBy("channel_group", "is_repeat_session")
    )


def product_cross_sell(spark: SparkSession, source) -> DataFrame:
    """Per month of order time and primary product: orders, orders with a second item, and their share.

    An order with more than one item bought something alongside its primary
    product; the share tracks how often each product carries a cross-sell.
    """
    t = _tables(spark, source)
    orders = _distinct_orders(t.orders, AT, "primary_product_id", "items_purchased")
    return (
        orders.groupBy(month_label(AT).alias("years_months"), "primary_product_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("items_purchased") > 1).alias("cross_sell_orders"),
        )
        .select(
            "years_months",
            "primary_product_id",
            "orders",
            "cross_sell_orders",
            ratio_half_up("cross_sell_orders", "orders", 4).alias("cross_sell_rate"),
        )
        .orderBy("years_months", "primary_product_id")
    )


WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def session_volume_by_hour_weekday(
    spark: SparkSession, source, *, start: str = "2012-09-15", end: str = "2012-11-15"
) -> DataFrame:
    """Average sessions per day in each hour of the day, by weekday, over ``[start, end)``.

    For staffing live support: each cell is the sessions started in that hour
    on that weekday, divided by how many of those weekdays the period holds
    (days without sessions count), rounded half up to one decimal; NULL for a
    weekday the period does not hold.  Rows are the hours in which any
    session started.
    """
    first, stop = datetime.date.fromisoformat(start), datetime.date.fromisoformat(end)
    # Number of each weekday (Monday = 0) in the period, from the dates alone.
    days = [0] * 7
    for offset in range((stop - first).days):
        days[(first + datetime.timedelta(days=offset)).weekday()] += 1
    t = _tables(spark, source)
    window = TimeWindow(start, end, hi_open=True)
    s = t.sessions.where(window.contains(AT)).select(
        F.hour(AT).alias("hr"), F.weekday(F.to_date(AT)).alias("_wd")
    )
    counts = s.groupBy("hr").agg(*[F.count_if(F.col("_wd") == i).alias(f"_{d}") for i, d in enumerate(WEEKDAYS)])
    return counts.select(
        "hr", *[ratio_half_up(f"_{d}", F.lit(days[i]), 1).alias(d) for i, d in enumerate(WEEKDAYS)]
    ).orderBy("hr")
