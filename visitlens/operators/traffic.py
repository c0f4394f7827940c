"""Traffic segments, channels and session-to-order conversion.

The sessions table has one row per session id, so plain ``count`` gives
distinct sessions.  Orders may be repeated rows; they are reduced to one row
per session (distinct order ids) before they meet the sessions, so the join
is one-to-one and no session fans out into several rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.functions.exprs import channel_group, ratio_half_up, week_start_sunday
from visitlens.operators.columns import AT, OID, SID


def orders_per_session(orders: DataFrame, name: str = "orders") -> DataFrame:
    """Distinct order ids per session; orders without a session id are dropped."""
    return (
        orders.where(F.col(SID).isNotNull()).groupBy(SID).agg(F.count_distinct(F.col(OID)).alias(name))
    )


def with_orders(sessions: DataFrame, orders: DataFrame, name: str = "orders") -> DataFrame:
    """``sessions`` plus the number of distinct orders placed in each (0 if none).

    Orders pointing to unknown sessions are ignored.
    """
    per = orders_per_session(orders, name)
    return sessions.join(per, SID, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0).cast("long")))


def conversion(
    sessions: DataFrame,
    orders: DataFrame,
    by: Sequence["str | Column"],
    *,
    numerator: str = "orders",
    names: tuple[str, str, str] = ("sessions", "orders", "cvr"),
    places: int = 4,
    scale: int = 1,
) -> DataFrame:
    """Sessions, orders and their ratio per group of ``by``.

    ``numerator`` is ``"orders"`` (every distinct order counts, so a session
    with two orders adds two) or ``"converting_sessions"`` (sessions with at
    least one order, each counted once).  Orders are attributed to the
    session's group, whenever they were placed.
    """
    sessions_col, orders_col, rate_col = names
    joined = with_orders(sessions, orders, "_orders")
    if numerator == "orders":
        num = F.sum("_orders")
    elif numerator == "converting_sessions":
        num = F.count_if(F.col("_orders") > 0)
    else:
        raise ValueError(f"unknown numerator {numerator!r}")
    return (
        joined.groupBy(*by)
        .agg(F.count(F.lit(1)).alias(sessions_col), num.cast("long").alias(orders_col))
        .withColumn(rate_col, ratio_half_up(F.col(orders_col), F.col(sessions_col), places, scale))
    )


def weekly_segment_pivot(
    sessions: DataFrame,
    segments: Mapping[str, Column],
    *,
    total: str = "total_sessions",
) -> DataFrame:
    """Sessions per Sunday-to-Saturday week, in total and per named segment.

    ``week_start_date`` is the earliest session date seen in the week, which is
    not necessarily a Sunday.  Weeks without sessions are absent.  All counts
    come from one aggregation with one shuffle.
    """
    aggs = [F.min(F.to_date(F.col(AT))).alias("week_start_date"), F.count(F.lit(1)).alias(total)]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in segments.items()]
    return sessions.groupBy(week_start_sunday(AT).alias("_week")).agg(*aggs).drop("_week")


def segment_share(
    sessions: DataFrame,
    by: Sequence[str],
    cond: Column,
    *,
    names: tuple[str, str, str] = ("sessions", "matching", "share"),
    places: int = 4,
    scale: int = 1,
) -> DataFrame:
    """Share of each group's sessions meeting ``cond`` (a NULL test counts as not met)."""
    total, matching, share = names
    return (
        sessions.groupBy(*by)
        .agg(F.count(F.lit(1)).alias(total), F.count_if(F.coalesce(cond, F.lit(False))).alias(matching))
        .withColumn(share, ratio_half_up(F.col(matching), F.col(total), places, scale))
    )


def with_channel_group(sessions: DataFrame, name: str = "channel_group") -> DataFrame:
    """``sessions`` plus its traffic channel label (see :func:`channel_group`)."""
    return sessions.withColumn(name, channel_group())
