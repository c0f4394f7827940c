"""Column expressions: exact ratios, calendar buckets, windows and channel labels."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from visitlens.functions.exprs import (
    TimeWindow,
    channel_group,
    month_label,
    ratio_half_up,
    week_start_monday,
    week_start_sunday,
)


def _half_up(num: int, den: int, places: int, scale: int):
    if den == 0:
        return None
    q = Fraction(num * scale, den) * 10**places
    return float((q + Fraction(1, 2)).__floor__()) / 10**places


def test_ratio_known_values(spark):
    df = spark.createDataFrame([(23, 160), (0, 0), (1, 3), (2, 3), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d", 2, 100)).collect()]
    assert got == [14.38, None, 33.33, 66.67, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(0, 10**12)), min_size=1, max_size=20))
def test_ratio_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    for places, scale in [(2, 100), (4, 1), (5, 1), (4, 100)]:
        got = [r[0] for r in df.select(ratio_half_up("n", "d", places, scale)).collect()]
        assert got == [_half_up(n, d, places, scale) for n, d in pairs]


def test_weeks_and_months(spark):
    days = [dt.datetime(2012, 12, 29, 23, 0), dt.datetime(2012, 12, 30, 1, 0), dt.datetime(2013, 1, 5, 12, 0),
            dt.datetime(2013, 1, 6, 0, 0), dt.datetime(2012, 6, 24, 10, 0), dt.datetime(2012, 6, 25, 10, 0)]
    df = spark.createDataFrame([(d,) for d in days], "t timestamp_ntz")
    got = df.select(week_start_sunday("t"), week_start_monday("t"), month_label("t")).collect()
    D = dt.date
    assert [tuple(r) for r in got] == [
        (D(2012, 12, 23), D(2012, 12, 24), "2012-12"),
        (D(2012, 12, 30), D(2012, 12, 24), "2012-12"),
        (D(2012, 12, 30), D(2012, 12, 31), "2013-01"),
        (D(2013, 1, 6), D(2012, 12, 31), "2013-01"),
        (D(2012, 6, 24), D(2012, 6, 18), "2012-06"),
        (D(2012, 6, 24), D(2012, 6, 25), "2012-06"),
    ]


def test_window_bounds_are_midnights(spark):
    times = [dt.datetime(2012, 7, 28, 0, 0), dt.datetime(2012, 7, 28, 0, 0, 1), dt.datetime(2012, 6, 19, 0, 0)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    closed = [r[0] for r in df.select(TimeWindow.closed("2012-06-19", "2012-07-28").contains("t")).collect()]
    opened = [r[0] for r in df.select(TimeWindow.open("2012-06-19", "2012-07-28").contains("t")).collect()]
    assert closed == [True, False, True]
    assert opened == [False, False, False]


def test_channel_rules_first_match_wins(spark):
    # Tag combinations invented for the test, including odd case and spaces.
    rows = [
        (None, None, "https://www.gsearch.com", "organic_search"),
        (None, None, "https://www.bsearch.com", "organic_search"),
        ("gsearch", "nonbrand", "https://www.gsearch.com", "paid_nonbrand"),
        ("bsearch", "brand", "https://www.bsearch.com", "paid_brand"),
        (None, None, None, "direct_type_in"),
        ("social", "pilot", "https://social.example", None),
        (None, None, "https://blog.example", None),
        ("gsearch", "nonbrand ", "https://www.gsearch.com", None),
        ("GSearch", "Brand", None, None),
        (None, "nonbrand", None, "paid_nonbrand"),
    ]
    df = spark.createDataFrame(rows, "utm_source string, utm_campaign string, http_referer string, want string")
    got = df.select(channel_group().alias("got"), "want").collect()
    assert [r[0] for r in got] == [r[1] for r in got]


def test_ratio_stays_exact_beyond_double_precision(spark):
    n, d = 3 * 10**14 + 1, 6 * 10**14
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(ratio_half_up("n", "d", 4, 100)).first()[0] == _half_up(n, d, 4, 100)
    assert df.select(F.lit(1)).count() == 1


def test_revenue_per_session_rounds_from_exact_cents(spark):
    from visitlens.plans.reports import _per_session_value

    # 100.00 over 20001 sessions is 0.0049997..., below half a cent: exact rounding gives 0.00,
    # while a decimal quotient kept to six places reads 0.005000 and would give 0.01.
    rows = [("100.00", 20001), ("469.90", 20), ("0.00", 7), ("5.00", 0)]
    df = spark.createDataFrame(rows, "rev string, n long").select(
        F.col("rev").cast("decimal(38,2)").alias("rev"), "n"
    )
    got = [r[0] for r in df.select(_per_session_value(F.col("rev"), F.col("n"))).collect()]
    assert got == [0.0, 23.5, 0.0, None]
