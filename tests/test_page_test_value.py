"""Values of the page tests, worked out by hand on small logs made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest

from visitlens.functions import TimeWindow
from visitlens.plans import reports
from visitlens.plans.page_test_value import billing_test_monthly_impact, lander_test_revenue_gain
from visitlens.sources.tables import ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, SESSIONS_SCHEMA, Tables


def _tables(spark, sessions, views, orders):
    """Sessions (id, day), views (id, day, session, url), orders (id, session, price)."""
    def at(day):
        return dt.datetime.fromisoformat(f"{day} 12:00")

    def frame(schema, rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    tag = {"utm_source": "gsearch", "utm_campaign": "nonbrand", "user_id": 1, "is_repeat_session": 0}
    return Tables(
        frame(SESSIONS_SCHEMA, [{"website_session_id": i, "created_at": at(d), **tag} for i, d in sessions]),
        frame(PAGEVIEWS_SCHEMA, [{"website_pageview_id": i, "created_at": at(d), "website_session_id": s, "pageview_url": u} for i, d, s, u in views]),
        frame(ORDERS_SCHEMA, [{"order_id": i, "created_at": at("2013-01-01"), "website_session_id": s, "price_usd": p, "user_id": 1} for i, s, p in orders]),
    )


def test_lander_gain(spark):
    days = {1: "2012-06-20", 2: "2012-06-20", 3: "2012-06-21", 4: "2012-06-21", 5: "2012-08-01", 6: "2012-08-02", 7: "2012-08-03"}
    pages = {1: "/home", 2: "/home", 3: "/lander-1", 4: "/lander-1", 5: "/lander-1", 6: "/lander-1", 7: "/home"}
    views = [(100 + i, days[i], i, pages[i]) for i in days]
    t = _tables(spark, days.items(), views + views[:1], [(1, 3, 50.0), (2, 4, 50.0), (3, 1, 50.0), (4, 5, 30.0), (4, 5, 30.0)])
    # Two orders in two sessions against one in two; two later sessions with one order of 30 dollars.
    assert tuple(lander_test_revenue_gain(spark, t).first()) == pytest.approx((0.5, 2, 1.0, 30.0))


def test_billing_impact_leaves_out_views_before_the_test(spark):
    views = [
        (1, "2012-08-01", 1, "/billing"),
        (2, "2012-09-20", 2, "/billing"), (3, "2012-09-20", 3, "/billing"),
        (4, "2012-11-05", 4, "/billing-2"), (5, "2012-11-20", 5, "/billing-2"), (6, "2012-11-21", 6, "/cart"),
    ]
    t = _tables(spark, [(i, "2012-08-01") for i in range(1, 7)], views, [(1, 1, 900.0), (2, 2, 20.0), (3, 4, 35.0)])
    # 35 dollars for the one session on the new page, 10 for each of two on the old; two sessions in November.
    assert tuple(billing_test_monthly_impact(spark, t).first()) == pytest.approx((25.0, 2, 50.0))
    found = {r.bill_version: (r.sessions, r.revenue) for r in reports.billing_test_revenue(spark, t).collect()}
    assert found == {1: (2, 20.0), 2: (1, 35.0)}


def test_nothing_to_compare_gives_nulls(spark):
    t = _tables(spark, [], [], [])
    assert tuple(lander_test_revenue_gain(spark, t).first()) == (None, 0, None, None)
    assert tuple(billing_test_monthly_impact(spark, t).first()) == (None, 0, None)


def test_traffic_reports_by_hand(spark):
    t = _tables(spark, [(1, "2012-09-03"), (2, "2012-09-04"), (3, "2012-09-12")], [], [(1, 1, 50.0), (2, 1, 50.0)])
    weeks = [tuple(r) for r in reports.weekly_sessions_by_source(spark, t).collect()]
    assert [w[1:] for w in weeks] == [(2, 2, 0), (1, 1, 0)]
    assert [r.asDict()["channel_group"] for r in reports.channel_groups(spark, t).collect()] == ["paid_nonbrand"]
    known = reports.orders_without_session(spark, Tables(t.sessions.where("website_session_id > 1"), t.pageviews, t.orders))
    assert sorted(r.order_id for r in known.collect()) == [1, 2]


def test_page_reports_take_a_range(spark):
    views = [(1, "2012-09-01", 1, "/home"), (2, "2012-10-01", 1, "/cart"), (3, "2012-10-02", 2, "/home"), (4, "2012-10-02", 2, "/cart")]
    t = _tables(spark, [], views, [])
    october = {"window": TimeWindow.closed("2012-10-01", "2012-11-01")}
    assert [tuple(r) for r in reports.top_pages(spark, t, **october).collect()] == [("/cart", 2), ("/home", 1)]
    assert {tuple(r) for r in reports.pageviews_per_session(spark, t, **october).collect()} == {(1, 1), (2, 2)}
    assert {(r[0], r[2]) for r in reports.session_landings(spark, t, **october).collect()} == {(1, "/cart"), (2, "/home"), (2, "/cart")}
    assert {tuple(r) for r in reports.top_entry_pages(spark, t, **october).collect()} == {(1, "/cart"), (1, "/home")}


def test_steps_run_on_over_midnight(spark):
    views = [(1, "2012-09-01", 1, "/home"), (2, "2012-09-01", 1, "/cart"), (3, "2012-09-02", 1, "/home"), (3, "2012-09-02", 1, "/home")]
    found = {tuple(r) for r in reports.page_flow(spark, _tables(spark, [], views, [])).collect()}
    assert found == {("/home", "/cart", 0, 1, 50.0), ("/cart", "/home", 0, 1, 100.0), ("/home", None, 1, 1, 50.0)}
