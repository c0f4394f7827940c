"""What the shop's page tests earned: their lift applied to later traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions import TimeWindow
from visitlens.operators.columns import THANK_YOU
from visitlens.operators.landing import landing_summary
from visitlens.sources.tables import Tables

SID, AT, URL = "website_session_id", "created_at", "pageview_url"
LANDER_TEST = TimeWindow.closed("2012-06-19", "2012-07-28")
BILLING_TEST = TimeWindow.closed("2012-09-10", "2012-11-10")
PAST_MONTH = TimeWindow("2012-11-01", "2012-12-01", hi_open=True)


def orders_per_session(orders: DataFrame) -> DataFrame:
    """Distinct orders and their revenue (exact decimals) of each session that has any."""
    once = orders.where(F.col(SID).isNotNull()).select("order_id", SID, F.col("price_usd").cast("decimal(38,2)").alias("price")).distinct()
    return once.groupBy(SID).agg(F.count("*").alias("orders"), F.sum("price").alias("revenue"))


def lander_test_revenue_gain(
    spark: SparkSession, source, *, window: TimeWindow = LANDER_TEST, old: str = "/home", new: str = "/lander-1"
) -> DataFrame:
    """Revenue that the lander test earned, over gsearch nonbrand sessions.

    ``cvr_lift`` is how many more orders per session ``new`` brought than ``old`` among
    sessions that landed on them within ``window``. It is applied to the later sessions
    that landed on ``new``, at the average price of their own orders. Nothing is rounded,
    and what would divide by zero is null.
    """
    t = Tables.of(spark, source)
    tagged = t.sessions.where((F.col("utm_source") == "gsearch") & (F.col("utm_campaign") == "nonbrand")).select(SID, AT)
    orders = orders_per_session(t.orders)
    tested = landing_summary(t.pageviews, window, bounce=False).select(SID, "landing_page").where(F.col("landing_page").isin(old, new))
    tested = tested.join(tagged.select(SID), SID).join(orders, SID, "left")

    def rate(page: str):
        here = F.col("landing_page") == page
        return F.try_divide(F.sum(F.when(here, F.coalesce("orders", F.lit(0)))).cast("double"), F.count_if(here).cast("double"))

    lift = tested.agg((rate(new) - rate(old)).alias("cvr_lift"))
    since = tagged.where(~TimeWindow.until(window.hi).contains(F.col(AT))).select(SID)
    later = landing_summary(t.pageviews, bounce=False).where(F.col("landing_page") == new).select(SID).join(since, SID).join(orders, SID, "left")
    later = later.agg(
        F.count("*").alias("later_sessions"),
        F.try_divide(F.sum("revenue").cast("double"), F.sum("orders").cast("double")).alias("price"),
    )
    gain = F.col("cvr_lift") * F.col("later_sessions")
    return _side_by_side(lift, later).select("cvr_lift", "later_sessions", gain.alias("incremental_orders"), (gain * F.col("price")).alias("revenue_gain_usd"))


def billing_test_monthly_impact(
    spark: SparkSession,
    source,
    *,
    window: TimeWindow = BILLING_TEST,
    month: TimeWindow = PAST_MONTH,
    old: str = "/billing",
    new: str = "/billing-2",
) -> DataFrame:
    """What the new billing page is worth in a month.

    ``lift_usd`` is the revenue per session that saw ``new`` within ``window`` minus that of
    ``old``; a session that saw both counts for both. It is multiplied by the sessions that
    saw either page in ``month``. Nothing is rounded; without exposures to a page the lift is null.
    """
    t = Tables.of(spark, source)
    views = t.pageviews.where(F.col(URL).isin(old, new))
    exposed = views.where(window.contains(F.col(AT))).groupBy(SID).agg(F.max(F.col(URL) == old).alias("old"), F.max(F.col(URL) == new).alias("new"))
    exposed = exposed.join(orders_per_session(t.orders), SID, "left").withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(38,2)")))

    def value(page: str):
        return F.try_divide(F.sum(F.when(F.col(page), F.col("revenue"))).cast("double"), F.count_if(F.col(page)).cast("double"))

    lift = exposed.agg((value("new") - value("old")).alias("lift_usd"))
    seen = views.where(month.contains(F.col(AT))).select(SID).distinct().agg(F.count("*").alias("month_sessions"))
    return _side_by_side(lift, seen).select("lift_usd", "month_sessions", (F.col("lift_usd") * F.col("month_sessions")).alias("monthly_impact_usd"))


def tested_sessions(t: Tables, lander: TimeWindow = LANDER_TEST, billing: TimeWindow = BILLING_TEST) -> tuple[DataFrame, DataFrame]:
    """The sessions of the lander test and of the billing test, and whether each had the ``new`` page.

    Lander test: gsearch nonbrand sessions by the page they landed on within ``lander``. Billing
    test: sessions that saw just one of the pages within ``billing``.
    """
    tagged = t.sessions.where((F.col("utm_source") == "gsearch") & (F.col("utm_campaign") == "nonbrand")).select(SID)
    landed = landing_summary(t.pageviews, lander, bounce=False).where(F.col("landing_page").isin("/home", "/lander-1"))
    landed = landed.select(SID, (F.col("landing_page") == "/lander-1").alias("new")).join(tagged, SID)
    seen = t.pageviews.where(billing.contains(F.col(AT)) & F.col(URL).isin("/billing", "/billing-2")).groupBy(SID)
    seen = seen.agg(F.min(URL).alias("page"), F.max(URL).alias("other")).where("page = other").select(SID, (F.col("page") == "/billing-2").alias("new"))
    return landed, seen


def page_test_significance(
    spark: SparkSession, source, *, lander: TimeWindow = LANDER_TEST, billing: TimeWindow = BILLING_TEST
) -> DataFrame:
    """Whether the lander and billing tests show a real difference: conversions and their z-score.

    Lander test: gsearch nonbrand sessions that landed on either page within ``lander``;
    those with an order converted. Billing test: sessions that saw just one of the pages
    within ``billing``; those that ever saw the thank-you page converted. A positive score
    favours the new page; it is null where it would divide by zero.
    """
    t = Tables.of(spark, source)
    landed, seen = tested_sessions(t, lander, billing)
    thanked = t.pageviews.where(F.col(URL) == THANK_YOU)
    return _compared("lander", landed, t.orders).unionByName(_compared("billing", seen, thanked))


def _compared(test: str, exposed: DataFrame, converted: DataFrame) -> DataFrame:
    """Sessions and conversions of the old and the new page, with the z-score of their difference."""
    rows = exposed.join(converted.select(SID).distinct().withColumn("converted", F.lit(True)), SID, "left")
    new, done = F.col("new"), F.col("converted").isNotNull()
    counts = rows.agg(
        F.count_if(~new).alias("old_sessions"), F.count_if(~new & done).alias("old_converted"),
        F.count_if(new).alias("new_sessions"), F.count_if(new & done).alias("new_converted"),
    )
    n1, c1, n2, c2 = (F.col(c).cast("double") for c in counts.columns)
    p = F.try_divide(c1 + c2, n1 + n2)
    spread = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    score = F.try_divide(F.try_divide(c2, n2) - F.try_divide(c1, n1), spread)
    return counts.select(F.lit(test).alias("test"), "*", score.alias("z_score"))


def _side_by_side(a: DataFrame, b: DataFrame) -> DataFrame:
    """Two one-row tables as one row."""
    one = F.lit(1).alias("_one")
    return a.select("*", one).join(b.select("*", one), "_one").drop("_one")
