"""Reports on the twelve-session fixture, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import edge
import pytest
from pyspark.sql import functions as F

from visitlens.functions.exprs import TimeWindow
from visitlens.operators.traffic import weekly_segment_pivot
from visitlens.plans import reports as R

D = dt.date


@pytest.fixture(scope="module", params=[False, True], ids=["once", "repeated"])
def t(request, spark):
    return edge.tables(spark, repeat=request.param)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_lander_test_bounce(spark, t):
    assert rows(R.lander_test_bounce(spark, t)) == Counter([("/lander-1", 2, 1, 50.0), ("/home", 4, 1, 25.0)])


def test_weekly_bounce_monday_weeks(spark, t):
    got = rows(R.weekly_bounce(spark, t))
    assert got == Counter([(D(2012, 6, 18), 4, 2, 50.0), (D(2012, 6, 25), 1, 0, 0.0), (D(2012, 7, 23), 2, 1, 50.0)])


def test_weekly_bounce_by_page_sums_to_pooled(spark, t):
    pooled = {r[0]: (r[1], r[2]) for r in R.weekly_bounce(spark, t).collect()}
    split = R.weekly_bounce_by_landing_page(spark, t).groupBy("week_start").agg(
        F.sum("total_sessions"), F.sum("bounced_sessions")
    )
    assert {r[0]: (r[1], r[2]) for r in split.collect()} == pooled


def test_checkout_funnel_steps_are_unordered(spark, t):
    got = R.checkout_funnel_rates(spark, t, window=TimeWindow.closed("2012-06-19", "2012-07-28")).collect()
    assert [tuple(r) for r in got] == [(40.0, 50.0, 200.0, 50.0, 100.0, 100.0)]


def test_checkout_funnel_empty_window_gives_null_rates(spark, t):
    got = R.checkout_funnel_rates(spark, t, window=TimeWindow.closed("2030-01-01", "2030-02-01")).collect()
    assert [tuple(r) for r in got] == [(None,) * 6]


def test_billing_page_test_counts_both_variants(spark, t):
    got = rows(R.billing_page_test(spark, t, min_pageview_id=0))
    assert got == Counter([(1, 2, 2, 1.0, 0.0), (2, 2, 1, 1.5, 50.0)])


def test_product_funnel_empty_window(spark, t):
    assert [tuple(r) for r in R.product_funnel_counts(spark, t).collect()] == [(0, 0, 0, 0)]
    assert [tuple(r) for r in R.product_funnel_rates(spark, t).collect()] == [(0, 0, None, 0, None, 0, None)]


def test_session_landings_keep_ties(spark, t):
    got = R.session_landings(spark, t).collect()
    assert len(got) == 13
    assert len({r[0] for r in got}) == 12
    assert sorted(r[2] for r in got if r[0] == 4) == ["/cart", "/lander-1"]


def test_top_entry_pages(spark, t):
    got = {r["landing_page"]: r["hit_count"] for r in R.top_entry_pages(spark, t).collect()}
    assert got == {"/home": 8, "/lander-1": 3, "/lander-2": 1}


def test_orders_against_converting_sessions(spark, t):
    kw = {"window": TimeWindow()}
    orders = {(r[0], r[1]): (r[2], r[3]) for r in R.conversion_by_device_source(spark, t, **kw).collect()}
    converting = {(r[0], r[1]): (r[2], r[3]) for r in R.converting_sessions_by_device_source(spark, t, **kw).collect()}
    assert orders[("desktop", "gsearch")] == (2, 4)
    assert converting[("desktop", "gsearch")] == (1, 4)


def test_sunday_weeks_do_not_split_at_new_year(spark, t):
    got = weekly_segment_pivot(t.sessions, {}).collect()
    assert Counter((r[0], r[1]) for r in got) == Counter(
        [(D(2012, 6, 18), 3), (D(2012, 6, 24), 2), (D(2012, 7, 28), 2), (D(2012, 9, 10), 2), (D(2012, 12, 31), 2), (D(2013, 1, 6), 1)]
    )


def test_channel_rules(spark, t):
    got = {r[0]: r[1] for r in R.session_channels(spark, t).collect()}
    want = {i: "paid_nonbrand" for i in range(1, 9)}
    want.update({9: "paid_brand", 10: "organic_search", 11: "direct_type_in", 12: None})
    assert got == want


def test_monthly_source_trend(spark, t):
    got = rows(R.monthly_source_trend(spark, t))
    assert got == Counter([(5, 2, 40.0, "2012-06"), (2, 0, 0.0, "2012-07"), (1, 0, 0.0, "2012-09")])


def test_lander_test_conversion(spark, t):
    assert rows(R.lander_test_conversion(spark, t)) == Counter([("/home", 4, 2, 50.0), ("/lander-1", 2, 0, 0.0)])


def test_session_funnel_flags(spark, t):
    got = {r[0]: tuple(r[1:]) for r in R.session_funnel_flags(spark, t).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1] == (1, 1, 1, 1, 1, 1)
    assert got[4] == (0, 0, 1, 0, 0, 0)


def test_session_depth_distribution_counts_sessions_without_views(spark, t):
    got = {r[0]: r[1] for r in R.session_depth_distribution(spark, t).collect()}
    assert got == {0: 1, 1: 5, 2: 4, 4: 1, 7: 1}


def test_orphans(spark, t):
    assert [tuple(r)[:2] for r in R.orphan_pageviews(spark, t).collect()] == [(99, 1)]
    assert R.orders_without_session(spark, t).count() == 0


def test_landing_mismatch_and_first_pageview(spark, t):
    assert R.landing_method_mismatch(spark, t).count() == 0
    first = {r[0]: (r[1], r[2]) for r in R.first_pageview(spark, t).collect()}
    assert first[7] == (70, "/lander-1")
    assert first[99] == (990, "/home")


def test_session_facts_frame(spark, t):
    facts = {r["website_session_id"]: r for r in R.session_facts_frame(t).collect()}
    assert len(facts) == 12
    assert (facts[1]["pageview_count"], facts[1]["order_count"], facts[1]["is_bounce"]) == (7, 2, 0)
    assert (facts[11]["pageview_count"], facts[11]["landing_page"], facts[11]["is_bounce"]) == (0, None, 0)
    assert facts[2]["is_bounce"] == 1


def test_session_volume_by_hour_weekday(spark, t):
    # One week from Monday 2012-06-18: every weekday occurs once; the session at 2012-06-25 is past the end.
    rows = {r["hr"]: r.asDict() for r in R.session_volume_by_hour_weekday(spark, t, start="2012-06-18", end="2012-06-25").collect()}
    zero = dict.fromkeys(R.WEEKDAYS, 0.0)
    assert rows == {
        0: {"hr": 0, **zero, "tue": 1.0},
        10: {"hr": 10, **zero, "sat": 1.0, "sun": 1.0},
        23: {"hr": 23, **zero, "mon": 1.0},
    }
    # A weekend alone holds no weekdays: their averages are NULL, not zero.
    rows = R.session_volume_by_hour_weekday(spark, t, start="2012-06-23", end="2012-06-25").collect()
    assert [r.asDict() for r in rows] == [
        {"hr": 10, "mon": None, "tue": None, "wed": None, "thu": None, "fri": None, "sat": 1.0, "sun": 1.0}
    ]


def test_device_splits(spark, t):
    shares = [tuple(r) for r in R.mobile_share_by_source(spark, t, window=TimeWindow()).collect()]
    assert shares == [("gsearch", 7, 3, 0.4286), ("bsearch", 1, 0, 0.0)]
    weeks = R.weekly_sessions_by_device_source(spark, t).select("week_start_date", "total_sessions", "gm_session", "bm_session", "bd_session", "gd_session")
    assert [tuple(r) for r in weeks.collect()] == [
        (D(2012, 6, 18), 3, 1, 0, 0, 2), (D(2012, 6, 24), 2, 1, 0, 0, 1), (D(2012, 7, 28), 2, 1, 0, 0, 1), (D(2012, 9, 10), 1, 0, 0, 1, 0)
    ]


def test_all_time_funnels_and_conversion(spark, t):
    by_device = {r.device_type: r.asDict() for r in R.funnel_by_device(spark, t).collect()}
    assert {d: (r["sessions"], r["to_billing"], r["to_thankyou"]) for d, r in by_device.items()} == {"desktop": (7, 2, 2), "mobile": (4, 1, 0)}
    pages = {r.landing_page: (r.sessions, r.orders) for r in R.landing_page_conversion(spark, t).collect()}
    assert pages == {"/home": (7, 3), "/lander-1": (3, 0), "/lander-2": (1, 0)}
    bounces = {r.channel_group: (r.sessions, r.bounced_sessions) for r in R.bounce_by_channel_group(spark, t).collect()}
    assert bounces == {"paid_nonbrand": (8, 3), "paid_brand": (1, 0), "organic_search": (1, 1), None: (1, 1)}
