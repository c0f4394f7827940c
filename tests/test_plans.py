"""Physical plans of the reports: no Python, no Cartesian products, filters in the scan."""

from __future__ import annotations

import inspect

import pytest

from visitlens.operators.landing import landing_by_time
from visitlens.plans import operator_reports as O
from visitlens.plans import reports as R
from visitlens.plans import traffic_health
from visitlens.sources.tables import Tables


def _queries(module):
    return sorted(
        (module, name)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source"]
    )


QUERIES = _queries(R) + _queries(O)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_no_python_or_cartesian(spark, sf001, module, name):
    text = plan(getattr(module, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


@pytest.mark.parametrize(
    "name",
    ["lander_test_bounce", "weekly_bounce", "monthly_conversion", "weekly_sessions_by_source", "landing_page_bounce",
     "monthly_device_trend", "checkout_funnel_rates", "weekly_channel_mix"],
)
def test_no_expand(spark, sf001, name):
    assert "Expand" not in plan(getattr(R, name)(spark, sf001))


def test_session_filters_reach_the_scan(spark, sf001):
    text = plan(R.monthly_device_trend(spark, sf001))
    assert "PushedFilters: [IsNotNull(utm_source), IsNotNull(utm_campaign), EqualTo(utm_source,gsearch)" in text
    text = plan(R.weekly_sessions_by_source(spark, sf001))
    assert "GreaterThan(created_at,2012-08-22T00:00)" in text and "LessThan(created_at,2012-11-29T00:00)" in text


def test_columns_are_pruned(spark, sf001):
    text = plan(R.top_pages(spark, sf001))
    assert "ReadSchema: struct<website_pageview_id:bigint,pageview_url:string>" in text


def test_url_filter_reaches_the_scan(spark, sf001):
    text = plan(R.product_funnel_counts(spark, sf001))
    assert "In(pageview_url, [/cart,/lander-2,/products,/the-original-mr-fuzzy])" in text


def test_landing_by_time_cuts_sessions_before_the_shuffle(spark, sf001):
    text = plan(landing_by_time(Tables.read(spark, sf001).pageviews))
    assert "Join" not in text
    assert "WindowGroupLimit" in text.split("Exchange hashpartitioning(website_session_id")[-1]


def test_views_are_spread_before_they_are_compared(spark, sf0001, scratch):
    source = Tables.read(spark, sf0001)
    for df in (R.pageviews_per_session(spark, source), traffic_health.robot_sessions(spark, source)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.rindex("Exchange") > plan.rindex("Aggregate")
