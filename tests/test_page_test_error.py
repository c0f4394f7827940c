"""Errors of the page tests against least squares on full rows and a plain bootstrap."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from test_page_test_value import _tables
from visitlens.plans import page_test_error
from visitlens.sources.tables import Tables

ROWS = """
WITH landed AS (SELECT website_session_id AS sid, arg_min(pageview_url, website_pageview_id) AS page FROM '{0}/website_pageviews.parquet'
  WHERE created_at BETWEEN '2012-06-19' AND '2012-07-28' GROUP BY 1),
seen AS (SELECT website_session_id AS sid, min(pageview_url) AS page FROM '{0}/website_pageviews.parquet' WHERE pageview_url IN ('/billing', '/billing-2')
  AND created_at BETWEEN '2012-09-10' AND '2012-11-10' GROUP BY 1 HAVING count(DISTINCT pageview_url) = 1),
s AS (FROM '{0}/website_sessions.parquet'),
tested AS (SELECT 'lander' AS test, sid, page = '/lander-1' AS new FROM landed JOIN s ON sid = website_session_id
    WHERE page IN ('/home', '/lander-1') AND utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
  UNION ALL SELECT 'billing', sid, page = '/billing-2' FROM seen)
SELECT test, new, coalesce((SELECT sum(price_usd) FROM (SELECT DISTINCT * FROM '{0}/web_orders.parquet') o WHERE o.website_session_id = sid), 0) AS revenue,
  (SELECT count(*) FROM s a JOIN s b ON a.user_id = b.user_id AND a.created_at < b.created_at WHERE b.website_session_id = sid) AS earlier,
  EXISTS (FROM s WHERE website_session_id = sid) AS known
FROM tested
"""


@pytest.fixture(scope="module")
def tested(data_dir):
    found = {}
    for test, *row in duckdb.sql(ROWS.format(f"{data_dir}/sf0.1")).fetchall():
        found.setdefault(test, []).append(row)
    return {test: np.array(rows, float) for test, rows in found.items()}


def _fit(x, y):
    """The first coefficient after the constant, and its standard error."""
    x = np.column_stack([np.ones(len(y)), *x])
    b, *_ = np.linalg.lstsq(x, y, rcond=None)
    return b[1], np.sqrt(((y - x @ b) ** 2).sum() / (len(y) - x.shape[1]) * np.linalg.inv(x.T @ x)[1, 1])


def test_lift_equals_least_squares(spark, data_dir, tested):
    found = {r.test: tuple(r)[1:] for r in page_test_error.covariate_adjusted_lift(spark, f"{data_dir}/sf0.1").collect()}
    for test, rows in tested.items():
        new, revenue, earlier, _ = rows[rows[:, 3] == 1].T
        assert found[test] == pytest.approx((*_fit([new], revenue), *_fit([new, earlier], revenue)), rel=1e-9)


def test_interval_holds_the_right_share_of_redraws(spark, data_dir, tested):
    found = {r.test: r for r in page_test_error.test_revenue_interval(spark, f"{data_dir}/sf0.1").collect()}
    again = page_test_error.test_revenue_interval(spark, _shuffled(spark, f"{data_dir}/sf0.1")).collect()
    assert {r.test: r for r in again} == found
    for test, rows in tested.items():
        new, revenue = rows[:, 0] == 1, rows[:, 1]
        assert found[test].lift_usd == pytest.approx(revenue[new].mean() - revenue[~new].mean())
        times = np.random.default_rng(1).poisson(1, (20_000, len(rows)))
        lifts = np.divide(times[:, new] @ revenue[new], times[:, new].sum(1)) - np.divide(times[:, ~new] @ revenue[~new], times[:, ~new].sum(1))
        assert (lifts < found[test].lower_usd).mean() <= 0.04 and (lifts <= found[test].lower_usd).mean() >= 0.01
        assert (lifts > found[test].upper_usd).mean() <= 0.04 and (lifts >= found[test].upper_usd).mean() >= 0.01


def _shuffled(spark, folder):
    t = Tables.read(spark, folder)
    return Tables(t.sessions.repartition(7), t.pageviews.repartition(5), t.orders.repartition(3, "price_usd"))


def test_nothing_or_too_little_to_compare(spark):
    none = {r.test: tuple(r)[1:] for r in page_test_error.covariate_adjusted_lift(spark, _tables(spark, [], [], [])).collect()}
    assert none == {"lander": (None,) * 4, "billing": (None,) * 4}
    assert {tuple(r) for r in page_test_error.test_revenue_interval(spark, _tables(spark, [], [], [])).collect()} == {("lander", None, None, None), ("billing", None, None, None)}
    # One session a page: a lift without an error. All sessions start at the same time, so earlier visits say nothing.
    views = [(1, "2012-06-20", 1, "/home"), (2, "2012-06-20", 2, "/lander-1")]
    two = _tables(spark, [(1, "2012-06-20"), (2, "2012-06-20")], views, [(1, 2, 30.0)])
    found = {r.test: tuple(r)[1:] for r in page_test_error.covariate_adjusted_lift(spark, two).collect()}
    assert found["lander"] == (30.0, None, 30.0, None) and found["billing"] == (None,) * 4
