"""How sure the revenue lift of the shop's page tests is."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.functions import TimeWindow
from visitlens.operators.columns import AT, SID
from visitlens.plans.page_test_value import BILLING_TEST, LANDER_TEST, orders_per_session, tested_sessions
from visitlens.sources.tables import Tables

USER = "user_id"
#: The 2.5% quantile of so many redraws is off by a quarter of a point on average.
REDRAWS = 4000
TESTS = ("lander", "billing")


def _revenues(t: Tables, lander: TimeWindow, billing: TimeWindow) -> DataFrame:
    """Test, session, whether it had the new page, and its revenue in cents."""
    both = [rows.select(F.lit(test).alias("test"), SID, "new") for test, rows in zip(TESTS, tested_sessions(t, lander, billing), strict=True)]
    cents = F.coalesce((F.col("revenue") * 100).cast("long"), F.lit(0).cast("long")).alias("cents")
    return both[0].unionByName(both[1]).join(orders_per_session(t.orders), SID, "left").select("test", SID, "new", cents)


def _redrawn(batches: Iterable[pa.RecordBatch], redraws: int) -> Iterator[pa.RecordBatch]:
    """Sessions and cents of each page in every redraw, summed over a task's rows."""
    totals: dict[tuple[str, bool], np.ndarray] = {}
    for batch in batches:
        for test, new, cents, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            draw = np.random.default_rng([*test.encode(), new, cents % 2**32, cents // 2**32 % 2**32]).poisson(n, redraws)
            total = totals.setdefault((test, new), np.zeros((2, redraws), np.int64))
            total += [draw, cents * draw]
    for (test, new), (sessions, cents) in totals.items():
        columns = [pa.array([test] * redraws), pa.array([new] * redraws), pa.array(np.arange(redraws, dtype=np.int32)), pa.array(sessions), pa.array(cents)]
        yield pa.RecordBatch.from_arrays(columns, ["test", "new", "redraw", "sessions", "cents"])


def _lift() -> F.Column:
    def mean(page):
        return F.try_divide(F.sum(F.when(page, F.col("cents"))).cast("double"), F.sum(F.when(page, F.col("sessions"))).cast("double"))

    return (mean(F.col("new")) - mean(~F.col("new"))) / 100


def test_revenue_interval(
    spark: SparkSession, source, *, lander: TimeWindow = LANDER_TEST, billing: TimeWindow = BILLING_TEST, redraws: int = REDRAWS
) -> DataFrame:
    """Revenue per session of the new page less that of the old, with its 95% bootstrap interval.

    In a redraw each session counts a Poisson(1) number of times. Sessions of the same test, page and
    revenue are alike, and n of them together count a Poisson(n) number of times. So they are
    counted first, and the redraws cost as much as there are different revenues, not sessions. Draws are
    seeded by test, page and revenue and summed in whole cents: no rerun or order of rows changes them.
    """
    counts = _revenues(Tables.of(spark, source), lander, billing).groupBy("test", "new", "cents").agg(F.count("*").alias("n"))
    # Rows that stand for no session keep both tests in the result.
    none = spark.range(1).select(F.explode(F.array(*map(F.lit, TESTS))).alias("test"), F.lit(True).alias("new"), F.lit(0).cast("long").alias("cents"), F.lit(0).cast("long").alias("n"))
    counts = counts.unionByName(none)
    whole = counts.select("test", "new", (F.col("cents") * F.col("n")).alias("cents"), F.col("n").alias("sessions"))
    whole = whole.groupBy("test").agg(_lift().alias("lift_usd"))
    draws = counts.mapInArrow(partial(_redrawn, redraws=redraws), "test string, new boolean, redraw int, sessions long, cents long")
    lifts = draws.groupBy("test", "redraw").agg(_lift().alias("lift")).groupBy("test")
    bounds = lifts.agg(F.percentile("lift", F.array(F.lit(0.025), F.lit(0.975))).alias("bounds"))
    return whole.join(bounds, "test").select("test", "lift_usd", F.get("bounds", F.lit(0)).alias("lower_usd"), F.get("bounds", F.lit(1)).alias("upper_usd"))


# A report, whatever test collectors make of its name.
test_revenue_interval.__test__ = False


def earlier_visits(sessions: DataFrame) -> DataFrame:
    """Each session's number of earlier ones by its visitor. Visits are ordered within days and counted over days, so no visitor is sorted in one task."""
    visits = sessions.where(F.col(USER).isNotNull()).select(SID, USER, AT, F.to_date(AT).alias("day"))
    daily = visits.groupBy(USER, "day").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(USER).orderBy("day")) - F.col("n")
    in_day = F.rank().over(Window.partitionBy(USER, "day").orderBy(AT)) - 1
    return visits.withColumn("in_day", in_day).join(daily.select(USER, "day", before.alias("before")), [USER, "day"]).select(SID, (F.col("before") + F.col("in_day")).alias("earlier_visits"))


def covariate_adjusted_lift(spark: SparkSession, source, *, lander: TimeWindow = LANDER_TEST, billing: TimeWindow = BILLING_TEST) -> DataFrame:
    """The tests' revenue lift per session and its standard error, plain and allowing for earlier visits.

    Least squares of revenue on the page and, in the second fit, on the visitor's number of earlier sessions. Both follow
    from sums of products over all sessions, kept as exact whole numbers. Where earlier
    visits differ within no page, the second fit is the first. What the data leave open is null.
    """
    t = Tables.of(spark, source)
    rows = _revenues(t, lander, billing).join(earlier_visits(t.sessions), SID)
    x, y, z = F.col("new").cast("int"), F.col("cents"), F.col("earlier_visits")
    terms = {"x": x, "y": y, "z": z}
    sums = [F.sum(v.cast("decimal(38,0)")).alias(k) for k, v in terms.items()]
    sums += [F.sum(terms[a].cast("decimal(19,0)") * terms[b].cast("decimal(18,0)")).alias(a + b) for a, b in ("xx", "xy", "xz", "yy", "yz", "zz")]
    spread = [(F.max(F.when(page, z)) - F.min(F.when(page, z))).alias(name) for name, page in (("new_spread", F.col("new")), ("old_spread", ~F.col("new")))]
    found = rows.groupBy("test").agg(F.count("*").alias("n"), *sums, *spread)
    tests = spark.range(1).select(F.explode(F.array(*map(F.lit, TESTS))).alias("test"))
    n = F.col("n").cast("decimal(19,0)")
    found = tests.join(found, "test", "left").select("test", F.col("n").cast("double").alias("n"), (F.col("new_spread") + F.col("old_spread") > 0).alias("varied"), *[(n * F.col(a + b) - F.col(a) * F.col(b)).cast("double").alias(f"s{a}{b}") for a, b in ("xx", "xy", "xz", "yy", "yz", "zz")])
    sxx, sxy, sxz, syy, syz, szz = map(F.col, ("sxx", "sxy", "sxz", "syy", "syz", "szz"))

    def error(unexplained, free, share):
        return F.when(F.col("n") > free, F.sqrt(F.greatest(F.try_divide(unexplained * share, F.col("n") - free), F.lit(0.0))) / 100)

    lift = F.try_divide(sxy, sxx)
    det = sxx * szz - sxz * sxz
    page, visit = F.try_divide(sxy * szz - syz * sxz, det), F.try_divide(syz * sxx - sxy * sxz, det)
    plain = error(syy - lift * sxy, 2, F.try_divide(F.lit(1.0), sxx))
    adjusted = error(syy - page * sxy - visit * syz, 3, F.try_divide(szz, det))
    return found.select(
        "test",
        (lift / 100).alias("lift_usd"),
        plain.alias("error_usd"),
        (F.when(F.col("varied"), page).otherwise(lift) / 100).alias("adjusted_lift_usd"),
        F.when(F.col("varied"), adjusted).otherwise(plain).alias("adjusted_error_usd"),
    )
