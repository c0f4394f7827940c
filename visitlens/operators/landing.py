"""Per-session pageview summaries: landing page, first view, depth, bounce.

Pageview rows may be exact repeats (same id, same values), and one session
(for example a monitoring robot) may own a large share of all rows.  Every
operator here therefore reduces pageviews to one row per session with
aggregates that ignore repeats (``min``, ``max``, ``min_by``) or count
distinct ids, so Spark's partial aggregation collapses a hot session inside
each map task before the shuffle on ``website_session_id``.  Joins with the
sessions table come afterwards and are one-to-one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.functions.exprs import TimeWindow, ratio_half_up, week_start_monday
from visitlens.operators.columns import AT, PID, SID, URL

#: Views that one task counts: about 400 MB in the hash tables of a distinct count.
VIEWS_PER_TASK = 1_000_000


def landing_summary(
    pageviews: DataFrame,
    window: TimeWindow | None = None,
    *,
    depth: bool = False,
    bounce: bool = True,
) -> DataFrame:
    """One row per session of ``pageviews``.

    Columns:

    * ``min_pageview_id``: smallest view id among the views in ``window``
      (all views when ``window`` is None); sessions without a view there are
      absent
    * ``landing_page``: the URL of that view, as stored (may be NULL)
    * ``first_view_at``: earliest ``created_at`` among the views in ``window``
    * ``is_bounce`` (when ``bounce``): 1 if the session has exactly one
      distinct view over all of ``pageviews``, ignoring ``window``; else 0
    * ``pageview_count`` (when ``depth``): distinct views over all of ``pageviews``

    Bounce uses ``min(id) == max(id)``, which ignores repeated rows and needs
    no distinct count.  Without a window everything is one aggregation with
    one shuffle.  With a window, the landing comes from the window's views
    only, so the time filter reaches the Parquet scan (row groups outside the
    window are skipped); the all-time bounce flag is a separate aggregate on
    the two narrow id columns, joined one-to-one.  ``depth=True`` adds a
    distinct count and with it a second, evenly spread shuffle on
    (session, view id).
    """
    if window is None:
        aggs = [
            F.min(PID).alias("min_pageview_id"),
            F.min_by(F.col(URL), F.col(PID)).alias("landing_page"),
            F.min(AT).alias("first_view_at"),
        ]
        if bounce:
            aggs.append((F.min(PID) == F.max(PID)).cast("int").alias("is_bounce"))
        if depth:
            aggs.append(F.count_distinct(F.col(PID)).alias("pageview_count"))
        return pageviews.groupBy(SID).agg(*aggs)
    landed = (
        pageviews.where(window.contains(F.col(AT)))
        .groupBy(SID)
        .agg(
            F.min(PID).alias("min_pageview_id"),
            F.min_by(F.col(URL), F.col(PID)).alias("landing_page"),
            F.min(AT).alias("first_view_at"),
        )
    )
    if not (bounce or depth):
        return landed
    aggs = []
    if bounce:
        aggs.append((F.min(PID) == F.max(PID)).cast("int").alias("is_bounce"))
    if depth:
        aggs.append(F.count_distinct(F.col(PID)).alias("pageview_count"))
    return landed.join(pageviews.groupBy(SID).agg(*aggs), SID, "inner")


# Pages whose visit the per-session summary records: the checkout steps, both
# billing pages and the second landing page.
SUMMARY_PAGES = (
    "/products",
    "/the-original-mr-fuzzy",
    "/cart",
    "/shipping",
    "/billing",
    "/billing-2",
    "/thank-you-for-your-order",
    "/lander-2",
)


def seen_column(url: str) -> str:
    """Name of the summary column telling whether a session viewed ``url``."""
    return "seen_" + re.sub(r"[^a-z0-9]+", "_", url.strip("/").lower())


def session_view_summary(pageviews: DataFrame, pages: tuple[str, ...] = SUMMARY_PAGES) -> DataFrame:
    """Everything most reports need from pageviews, one row per session with views.

    Columns: ``min_pageview_id``, ``landing_page`` (its URL),
    ``first_view_at``, ``pageview_count`` (distinct views), ``is_bounce`` and
    a 0/1 ``seen_<page>`` column per page of ``pages``.  Computed in one pass;
    a job that runs many reports writes it once and reads it back instead of
    scanning and shuffling every view again.
    """
    out = pageviews.groupBy(SID).agg(
        F.min(PID).alias("min_pageview_id"),
        F.min_by(F.col(URL), F.col(PID)).alias("landing_page"),
        F.min(AT).alias("first_view_at"),
        F.count_distinct(F.col(PID)).alias("pageview_count"),
        *[F.max(F.when(F.col(URL) == page, F.lit(1)).otherwise(F.lit(0))).alias(seen_column(page)) for page in pages],
    )
    return out.withColumn("is_bounce", (F.col("pageview_count") == 1).cast("int"))


def first_pageview(pageviews: DataFrame) -> DataFrame:
    """Each session's first view by id, its URL, its earliest view time and that week's Monday.

    ``first_view_at`` is the earliest time over all of the session's views, which
    may belong to another view than the first by id when views were loaded late.
    """
    s = landing_summary(pageviews)
    return s.select(
        SID,
        "min_pageview_id",
        "landing_page",
        "first_view_at",
        week_start_monday("first_view_at").alias("week_start"),
    )


def bounced_sessions(pageviews: DataFrame) -> DataFrame:
    """Sessions with exactly one distinct view, with that view's URL and time."""
    return (
        pageviews.groupBy(SID)
        .agg(
            F.min(PID).alias("_lo"),
            F.max(PID).alias("_hi"),
            F.min_by(F.col(URL), F.col(PID)).alias("landing_page"),
            F.min(AT).alias("viewed_at"),
        )
        .where(F.col("_lo") == F.col("_hi"))
        .select(SID, "landing_page", "viewed_at")
    )


def session_depth(pageviews: DataFrame, name: str = "pvc") -> DataFrame:
    """Number of distinct views of each session that has views.

    Both steps, distinct views and then their number per session, use as many tasks as the views
    need at VIEWS_PER_TASK each, so that a task holds no more of a larger table. A hot
    session's views are spread over all tasks of the first step.
    """
    tasks = pageviews.count() // VIEWS_PER_TASK + 1
    part = F.pmod(F.xxhash64(PID), F.lit(tasks)).alias("_part")
    counted = pageviews.select(SID, PID, part).repartition(tasks, SID, "_part").groupBy(SID, "_part").agg(F.count_distinct(F.col(PID)).alias("_views"))
    return counted.select(SID, "_views").repartition(tasks, SID).groupBy(SID).agg(F.sum("_views").alias(name))


def page_popularity(pageviews: DataFrame, name: str = "pvc") -> DataFrame:
    """Distinct views per URL as stored; NULL is its own URL.

    URL groups are few and very unequal.  The distinct count is planned as a
    shuffle on (URL, view id), which spreads evenly, followed by a tiny one
    on URL after partial counting.
    """
    return pageviews.groupBy(URL).agg(F.count_distinct(F.col(PID)).alias(name))


def landing_by_time(pageviews: DataFrame) -> DataFrame:
    """Every view at its session's earliest time; tied views all survive.

    Spark keeps only each session's earliest views before the shuffle, so a hot
    session sends few rows. Repeated rows of one view are removed afterwards.
    """
    earliest = F.rank().over(Window.partitionBy(SID).orderBy(AT))
    views = pageviews.where(F.col(AT).isNotNull()).select(SID, AT, PID, URL).withColumn("_rank", earliest)
    return views.where("_rank = 1").distinct().select(SID, F.col(AT).alias("landing_time"), F.col(URL).alias("landing_page"))


def page_flow(pageviews: DataFrame) -> DataFrame:
    """Views per step from a page to the next one viewed in the session, or to the exit.

    Views follow each other by time, then by id. Steps within a day come from a window
    over (session, day), and those to a later day from each day's first and last view.
    So a session that never ends is spread over its days instead of sorted in one task.
    """
    day = F.to_date(AT).alias("_day")
    view = F.struct(AT, PID, URL)
    in_day = Window.partitionBy(SID, "_day").orderBy(AT, PID)
    within = pageviews.select(SID, AT, PID, URL, day).distinct().withColumn("_next", F.lead(F.struct(URL)).over(in_day)).where(F.col("_next").isNotNull())
    days = pageviews.groupBy(SID, day).agg(F.min(view).alias("_first"), F.max(view).alias("_last"))
    following = F.lead(F.struct(F.col("_first")[URL].alias(URL))).over(Window.partitionBy(SID).orderBy("_day"))
    across = days.select(F.col("_last")[URL].alias(URL), following.alias("_next"))
    steps = within.select(URL, "_next").unionByName(across)
    return steps.groupBy(URL, F.col("_next")[URL].alias("next_url"), F.col("_next").isNull().cast("int").alias("is_exit")).agg(F.count("*").alias("views"))


def bounce_rate(
    landed: DataFrame,
    by: list[str],
    *,
    places: int,
    scale: int,
    names: tuple[str, str, str] = ("total_sessions", "bounced_sessions", "bounce_rate_percent"),
) -> DataFrame:
    """Sessions, bounced sessions and their ratio per group of ``by``.

    ``landed`` has one row per session and an ``is_bounce`` column.
    """
    total, bounced, rate = names
    return (
        landed.groupBy(*by)
        .agg(F.count(F.lit(1)).alias(total), F.count_if(F.col("is_bounce") == 1).alias(bounced))
        .withColumn(rate, ratio_half_up(F.col(bounced), F.col(total), places, scale))
    )


def landing_mismatch(pageviews: DataFrame) -> DataFrame:
    """Sessions whose first view by id is later than their earliest view.

    Late-loaded views carry high ids but early times, so the landing page by
    id and by time can disagree.  ``earliest_pages`` counts the distinct views
    at ``earliest_time`` (ties all count).
    """
    summary = pageviews.groupBy(SID).agg(
        F.min_by(F.struct(F.col(URL), F.col(AT)), F.col(PID)).alias("_first"),
        F.min(AT).alias("earliest_time"),
    )
    late = summary.where(F.col("_first").getField(AT) > F.col("earliest_time")).select(
        SID,
        F.col("_first").getField(URL).alias("id_landing_page"),
        F.col("_first").getField(AT).alias("id_landing_time"),
        "earliest_time",
    )
    keys = late.select(F.col(SID).alias("_sid"), F.col("earliest_time").alias("_t"))
    ties = (
        pageviews.join(keys, (F.col(SID) == F.col("_sid")) & (F.col(AT) == F.col("_t")), "inner")
        .groupBy(SID)
        .agg(F.count_distinct(F.col(PID)).alias("earliest_pages"))
    )
    return late.join(ties, SID, "inner").select(
        SID, "id_landing_page", "id_landing_time", "earliest_time", "earliest_pages"
    )
