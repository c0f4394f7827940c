"""Checkout funnels and page-variant tests.

A session "reaches" a step if any of its views has one of the step's URLs,
at any time and in any order; steps are independent, so a later step can be
reached by more sessions than an earlier one.  Flags are ``max`` of 0/1
indicators per session, which ignore repeated view rows and combine in
partial aggregation before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.exprs import epoch_minutes, ratio_half_up
from visitlens.operators.columns import AT, CHECKOUT_STEPS, PID, SID, THANK_YOU, URL

Steps = Sequence[tuple[str, "str | Iterable[str]"]]


def _urls(value: "str | Iterable[str]") -> list[str]:
    return [value] if isinstance(value, str) else list(value)


def funnel_flags(
    pageviews: DataFrame,
    steps: Steps = CHECKOUT_STEPS,
    suffix: str = "_made_it",
    *,
    landing: bool = False,
) -> DataFrame:
    """One row per session of ``pageviews`` with a 0/1 column per step.

    ``steps`` is a sequence of (stem, url or urls); the column is
    ``<stem><suffix>``.  URLs match exactly.  With ``landing`` the same
    aggregation also returns ``landing_page``, the URL of the session's
    smallest view id.
    """
    aggs = [
        F.max(F.when(F.col(URL).isin(*_urls(urls)), F.lit(1)).otherwise(F.lit(0))).alias(f"{stem}{suffix}")
        for stem, urls in steps
    ]
    if landing:
        aggs.append(F.min_by(F.col(URL), F.col(PID)).alias("landing_page"))
    return pageviews.groupBy(SID).agg(*aggs)


def ordered_steps(pageviews: DataFrame, steps: Steps = CHECKOUT_STEPS, *, minutes: int = 30) -> DataFrame:
    """Per session with views, how many of ``steps`` it passes in order within ``minutes``: ``steps_reached``.

    A session reaches a step with one view of it and of each step before, every one later
    than the last (ties by view id), and at most ``minutes`` from first to last. Other views
    may lie between.

    Such views lie in one period of ``minutes`` or in two that follow each other. So views are
    grouped by session and pair of periods, and a session that never ends is spread over its
    whole life. Within a group, one pass over the views in order keeps for each step the
    latest start of a chain that leads there.
    """
    pages = [u for _, urls in steps for u in _urls(urls)]
    number = F.coalesce(*[F.when(F.col(URL).isin(*_urls(urls)), F.lit(i)) for i, (_, urls) in enumerate(steps)])
    period = F.floor(epoch_minutes(AT) / minutes)
    views = pageviews.where(F.col(URL).isin(pages)).select(SID, F.explode(F.array(period - 1, period)).alias("_period"), F.struct(F.col(AT), F.col(PID), number.alias("step")).alias("_view"))
    limit = F.make_dt_interval(mins=F.lit(minutes))

    def passed(starts, view):
        before = F.get(starts, view["step"] - 1)
        start = F.when(view["step"] == 0, view[AT]).when(view[AT] <= before + limit, before)
        return F.transform(starts, lambda old, i: F.when(i == view["step"], F.coalesce(start, old)).otherwise(old))

    none = F.array_repeat(F.lit(None).cast("timestamp_ntz"), len(steps))
    starts = F.aggregate(F.array_sort(F.collect_set("_view")), none, passed)
    found = views.groupBy(SID, "_period").agg(starts.alias("_starts"))
    found = found.select(SID, F.size(F.filter("_starts", lambda s: s.isNotNull())).alias("_reached"))
    every = pageviews.select(SID, F.lit(0).alias("_reached"))
    return every.unionByName(found).groupBy(SID).agg(F.max("_reached").alias("steps_reached"))


def funnel_counts(
    flags: DataFrame,
    steps: Steps = CHECKOUT_STEPS,
    by: Sequence[str] = (),
    *,
    suffix: str = "_made_it",
    total: str = "sessions",
) -> DataFrame:
    """Sessions in total and reaching each step, per group of ``by``.

    With no ``by`` this is a global aggregate, which returns one row even on
    empty input (all counts 0).
    """
    aggs = [F.count(F.lit(1)).alias(total)] + [
        F.count_if(F.col(f"{stem}{suffix}") == 1).alias(f"to_{stem}") for stem, _ in steps
    ]
    return flags.groupBy(*by).agg(*aggs) if by else flags.agg(*aggs)


def funnel_rates(
    counts: DataFrame,
    steps: Steps = CHECKOUT_STEPS,
    *,
    total: str = "sessions",
    places: int = 2,
    scale: int = 100,
) -> list:
    """Rate columns ``to_<stem>_rate``: each step over the step before, the first over ``total``.

    Returns the list of column expressions, for use in ``counts.select``.
    A zero denominator gives NULL.
    """
    cols = []
    prev = total
    for stem, _ in steps:
        cols.append(ratio_half_up(F.col(f"to_{stem}"), F.col(prev), places, scale).alias(f"to_{stem}_rate"))
        prev = f"to_{stem}"
    return cols


def variant_completion(
    pageviews: DataFrame,
    variants: Mapping[str, int],
    *,
    goal: str = THANK_YOU,
    exposure=None,
    label: str = "bill_version",
) -> DataFrame:
    """Per page variant: sessions exposed to it, and how many of them reached ``goal``.

    ``variants`` maps a URL to its integer label.  An exposure is a view of a
    variant URL satisfying the column predicate ``exposure`` (all views when
    None).  A session exposed to several variants counts in each.  Reaching
    the goal is judged on all of the session's views, at any time.

    Only views of the variants and the goal are read.  One aggregation per session computes an exposure flag per variant and the
    goal flag; the flags are then unpivoted and counted per variant.
    """
    cond = exposure if exposure is not None else F.lit(True)
    items = list(variants.items())
    views = pageviews.where(F.col(URL).isin([*variants, goal]))
    per_session = views.groupBy(SID).agg(
        *[
            F.max(F.when((F.col(URL) == url) & cond, F.lit(1)).otherwise(F.lit(0))).alias(f"_v{i}")
            for i, (url, _) in enumerate(items)
        ],
        F.max(F.when(F.col(URL) == goal, F.lit(1)).otherwise(F.lit(0))).alias("_goal"),
    )
    exposed = F.explode(
        F.array(*[F.when(F.col(f"_v{i}") == 1, F.lit(v)) for i, (_, v) in enumerate(items)])
    ).alias(label)
    return (
        per_session.select(SID, "_goal", exposed)
        .where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias("total_sessions"), F.count_if(F.col("_goal") == 1).alias("completed_sessions"))
    )
