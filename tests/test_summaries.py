"""Stored summaries against exact counts, and days that are added later."""

from __future__ import annotations

from itertools import combinations

import duckdb

from visitlens.functions import TimeWindow
from visitlens.plans.summaries import add_visitor_days, daily_visitors, session_times, session_time_quantiles, shared_visitors, time_quantiles, visitor_overlap
from visitlens.sources.tables import Tables

CHANNEL = """CASE WHEN utm_source IS NULL AND http_referer IN ('https://www.gsearch.com', 'https://www.bsearch.com') THEN 'organic_search'
  WHEN utm_campaign IN ('nonbrand', 'brand') THEN 'paid_' || utm_campaign
  WHEN utm_source IS NULL AND http_referer IS NULL THEN 'direct_type_in' ELSE 'unlabelled' END"""


def _visitors(folder, where="true"):
    groups = {}
    for group, user in duckdb.sql(f"SELECT DISTINCT {CHANNEL}, user_id FROM '{folder}/website_sessions.parquet' WHERE {where}").fetchall():
        groups.setdefault(group, set()).add(user)
    return groups


def _check(found, groups):
    found = {(r.group_a, r.group_b): tuple(r)[2:] for r in found.collect()}
    assert set(found) == set(combinations(sorted(groups), 2))
    for (a, b), got in found.items():
        exact = (len(groups[a]), len(groups[b]), len(groups[a] & groups[b]))
        assert max(abs(g - e) for g, e in zip(got, exact, strict=True)) <= 0.03 * len(groups[a] | groups[b])


def test_visitor_overlap(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.1"
    _check(visitor_overlap(spark, folder, target=scratch), _visitors(folder))
    period = visitor_overlap(spark, folder, first="2013-03-01", last="2013-05-31", target=scratch)
    _check(period, _visitors(folder, "created_at >= '2013-03-01' AND created_at < '2013-06-01'"))


def test_days_are_added_in_any_order_and_twice(spark, sf001, scratch):
    sessions = Tables.read(spark, sf001).sessions
    late, early = TimeWindow("2014-01-01", None), TimeWindow.before("2014-01-01")
    for window in (late, early, late):
        add_visitor_days(sessions, f"{scratch}/days", window)
    got = sorted(map(tuple, shared_visitors(spark.read.parquet(f"{scratch}/days")).collect()))
    assert got == sorted(map(tuple, shared_visitors(daily_visitors(sessions)).collect()))
    plan = daily_visitors(sessions, late)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(created_at,2014-01-01" in plan


def test_session_time_quantiles(spark, sf001, scratch):
    times = {}
    sql = f"""SELECT strftime(min(created_at), '%Y-%m'), arg_min(coalesce(pageview_url, '-'), website_pageview_id), floor(epoch(max(created_at) - min(created_at)))
      FROM '{sf001}/website_pageviews.parquet' GROUP BY website_session_id"""
    for month, page, seconds in duckdb.sql(sql).fetchall():
        times.setdefault((month, page), []).append(seconds)

    def check(found, times):
        assert {r[0] for r in found} == set(times)
        for key, sessions, *values in found:
            all_times = times[key]
            assert sessions == len(all_times)
            for rank, value in zip((0.5, 0.75, 0.9), values, strict=True):
                assert sum(t < value for t in all_times) <= (rank + 0.01) * sessions and sum(t <= value for t in all_times) >= (rank - 0.01) * sessions

    rows = session_time_quantiles(spark, sf001, target=scratch).collect()
    check([((r.years_months, r.landing_page or "-"), *tuple(r)[2:]) for r in rows], times)
    # Merged over pages, the summaries answer for whole months.
    months = {}
    for (month, _), seconds in times.items():
        months.setdefault(month, []).extend(seconds)
    merged = time_quantiles(session_times(Tables.read(spark, sf001).pageviews), ("years_months",))
    check([(r.years_months, *tuple(r)[1:]) for r in merged.collect()], months)
