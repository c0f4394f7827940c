"""Sketch-based distinct counts stay within 2% of the exact counts; the groups are exact."""

from __future__ import annotations

from pyspark.sql import functions as F

from visitlens.functions.exprs import TimeWindow
from visitlens.plans import reports as R


def _within(est, exact, tol=0.02):
    if exact == 0:
        return est == 0
    return abs(est - exact) <= tol * exact


def test_weekly_estimates(spark, sf001):
    approx = {r[0]: r[1:] for r in R.approx_weekly_sessions_by_source(spark, sf001).collect()}
    exact = {r[0]: r[1:] for r in R.weekly_sessions_by_source(spark, sf001, window=TimeWindow()).collect()}
    assert set(approx) == set(exact)
    for week, counts in exact.items():
        for est, n in zip(approx[week], counts):
            assert _within(est, n), (week, est, n)


def test_sessions_per_page_estimates(spark, sf001):
    views = spark.read.parquet(f"{sf001}/website_pageviews.parquet")
    exact = {r[0]: r[1] for r in views.groupBy("pageview_url").agg(F.count_distinct("website_session_id")).collect()}
    approx = {r[0]: r[1] for r in R.approx_sessions_per_page(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(_within(approx[u], exact[u]) for u in exact)
