"""The shop's visitors over time: where they came from, whether they return, what they spend."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.functions import channel_group, ratio_half_up
from visitlens.operators.columns import AT, OID, SID
from visitlens.sources.tables import Tables

USER = "user_id"


def _sales(orders: DataFrame) -> DataFrame:
    """Each order once, with its price as an exact decimal."""
    return orders.select(OID, USER, AT, F.col("price_usd").cast("decimal(38,2)").alias("price")).distinct()


def visitor_retention(spark: SparkSession, source) -> DataFrame:
    """How many visitors first seen in a month come back in each later month.

    ``months_since`` counts calendar months from the month of a visitor's earliest
    session. Months in which nobody of a cohort came back have no row.
    """
    month = F.year(AT) * 12 + F.month(AT) - 1
    active = Tables.of(spark, source).sessions.where(F.col(USER).isNotNull()).select(USER, month.alias("month")).distinct()
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy(USER)))
    counts = active.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count("*").alias("active_visitors"))
    # All visitors of a cohort are active in its first month.
    counts = counts.withColumn("cohort_visitors", F.max("active_visitors").over(Window.partitionBy("cohort")))
    return counts.select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_since",
        "cohort_visitors",
        "active_visitors",
        ratio_half_up("active_visitors", "cohort_visitors", 2, 100).alias("retention_percent"),
    )


def visitor_facts_frame(tables: Tables) -> DataFrame:
    """One row per visitor: first and last visit, acquiring channel, visits, orders and revenue.

    Orders belong to the visitor they name, whatever their session. A buyer without
    sessions has no visits and a null first visit. Rows without a visitor are left out.
    """
    first = F.min(F.struct(AT, SID, channel_group().alias("channel"))).alias("first")
    visits = tables.sessions.where(F.col(USER).isNotNull()).groupBy(USER).agg(first, F.max(AT).alias("last_seen_at"), F.count("*").alias("visits"))
    sales = _sales(tables.orders.where(F.col(USER).isNotNull())).groupBy(USER)
    sales = sales.agg(F.count("*").alias("sold"), F.sum("price").alias("revenue"), F.min(AT).alias("first_order_at"))
    return visits.join(sales, USER, "full_outer").select(
        USER,
        F.col("first")[SID].alias("first_session_id"),
        F.col("first")[AT].alias("first_seen_at"),
        F.col("first")["channel"].alias("first_channel_group"),
        "last_seen_at",
        F.coalesce("visits", F.lit(0)).cast("long").alias("session_count"),
        F.coalesce("sold", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue_usd"),
        "first_order_at",
    )


def time_to_first_order(spark: SparkSession, source) -> DataFrame:
    """How many days visitors of each channel take to place their first order.

    A visitor's days run from the first session to the first order or, without one, to the end of the data.
    Those still undecided count as long as they were watched: ``at_risk`` holds visitors
    with at least that many days, and ``undecided_share`` is the Kaplan-Meier estimate of the share without an order
    by then. Visitors who ordered before their first session are left out.
    """
    t = Tables.of(spark, source)
    first = F.min(F.struct(AT, SID, channel_group().alias("channel_group"))).alias("first")
    visitors = t.sessions.where(F.col(USER).isNotNull()).groupBy(USER).agg(first)
    bought = t.orders.groupBy(USER).agg(F.min(AT).alias("bought_at"))
    end = t.sessions.select(AT).unionByName(t.orders.select(AT)).agg(F.max(AT)).scalar()
    seen = F.col("first")[AT]
    days = F.extract(F.lit("DAY"), F.coalesce("bought_at", end) - seen).cast("int")
    watched = visitors.join(bought, USER, "left").where(F.col("bought_at").isNull() | (F.col("bought_at") >= seen))
    # From here on there is a row per channel and day, whatever the number of visitors.
    ends = watched.groupBy(F.col("first")["channel_group"].alias("channel_group"), days.alias("days"))
    ends = ends.agg(F.count("*").alias("ended"), F.count("bought_at").alias("first_orders"))
    group = Window.partitionBy("channel_group")
    ends = ends.withColumn("at_risk", F.sum("ended").over(group.orderBy(F.desc("days"))))
    left = F.product(1 - F.col("first_orders") / F.col("at_risk")).over(group.orderBy("days"))
    return ends.withColumn("undecided_share", left).where("first_orders > 0").select("channel_group", "days", "at_risk", "first_orders", "undecided_share")


def channel_attribution(spark: SparkSession, source) -> DataFrame:
    """Orders and revenue by the channel of the buyer's first visit and of the last one before ordering.

    A visit at the very time of the order counts. Orders without an earlier visit are
    credited to ``no_session``. One pass over each buyer's visits and orders in order of
    time finds both visits, so no order is paired with every visit.
    """
    t = Tables.of(spark, source)
    orders = _sales(t.orders).select(USER, AT, F.lit(1).alias("kind"), F.lit(None).cast("long").alias(SID), "price")
    visits = t.sessions.join(t.orders.select(USER), USER, "left_semi")
    visits = visits.select(USER, AT, F.lit(0).alias("kind"), SID, F.struct(channel_group().alias("group")).alias("touch"))
    so_far = Window.partitionBy(USER).orderBy(AT, "kind", SID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    touched = visits.unionByName(orders, allowMissingColumns=True).select(
        "kind", "price", F.first("touch", True).over(so_far).alias("first"), F.last("touch", True).over(so_far).alias("last")
    )

    def credited(touch: str):
        return F.when(F.col(touch).isNull(), F.lit("no_session")).otherwise(F.col(touch)["group"])

    pairs = touched.where("kind = 1").groupBy(credited("first").alias("first"), credited("last").alias("last"))
    pairs = pairs.agg(F.count("*").alias("orders"), F.sum("price").alias("revenue"))
    both = F.array(*[F.struct(F.col(c).alias("channel_group"), F.lit(c).alias("touch")) for c in ("first", "last")])
    credit = pairs.select(F.explode(both).alias("to"), "orders", "revenue").select("to.*", "orders", "revenue")

    def total(value: str, touch: str, kind: str):
        return F.coalesce(F.sum(F.when(F.col("touch") == touch, F.col(value))), F.lit(0)).cast(kind)

    return credit.groupBy("channel_group").agg(
        *[total(v, t, k).alias(f"{t}_touch_{n}") for t in ("first", "last") for v, n, k in (("orders", "orders", "long"), ("revenue", "revenue_usd", "double"))]
    )


def removal_attribution(spark: SparkSession, source) -> DataFrame:
    """Orders credited to each channel by how many would be lost without it.

    A visitor's sessions up to an order, or up to the last one, are a journey from ``start`` to
    ``order`` or ``lost``. The shares of moves between channels make a Markov chain, and a channel's
    ``removal_effect`` is the share of orders lost if every move to it led to ``lost``. All orders are credited in
    proportion to these effects.
    """
    t = Tables.of(spark, source)
    node = F.concat(F.lit(":"), F.coalesce(channel_group(), F.lit("")))
    visits = t.sessions.where(F.col(USER).isNotNull()).select(USER, AT, F.lit(0).alias("kind"), F.col(SID).alias("id"), node.alias("node"))
    orders = t.orders.select(USER, AT, F.lit(1).alias("kind"), F.col(OID).alias("id"), F.lit("order").alias("node")).distinct()
    path = Window.partitionBy(USER).orderBy(AT, "kind", "id")
    steps = visits.unionByName(orders).select("kind", "node", F.lag("node").over(path).alias("before"), F.lead("kind").over(path).alias("next"))
    source_node = F.when(F.coalesce(F.col("before"), F.lit("order")) == "order", "start").otherwise(F.col("before"))
    ended = F.when((F.col("kind") == 0) & F.col("next").isNull(), F.struct(F.col("node").alias("a"), F.lit("lost").alias("b")))
    moves = steps.select(F.explode(F.array(F.struct(source_node.alias("a"), F.col("node").alias("b")), ended)).alias("move")).select("move.*")
    # Two orders in a row have no session between them; their move from start to order is no journey.
    moves = moves.where("a is not null and not (a = 'start' and b = 'order')").groupBy("a", "b").agg(F.count("*").alias("n"))
    every = orders.agg(F.lit("all").alias("a"), F.lit("orders").alias("b"), F.count("*").alias("n"))
    # One row per pair of channels is left for the task that solves the chain.
    return moves.unionByName(every).groupBy().applyInPandas(_removal_effects, "channel_group string, removal_effect double, credited_orders double")


def _removal_effects(moves: pd.DataFrame) -> pd.DataFrame:
    """The chance of an order from start, with all channels and without each, by solving the chain's equations."""
    count = {(a, b): n for a, b, n in moves.itertuples(index=False)}
    nodes = ["start", *sorted({a for a, _ in count if a.startswith(":")})]
    chance = np.array([[count.get((a, b), 0) for b in [*nodes, "order", "lost"]] for a in nodes], float)
    chance /= np.maximum(chance.sum(1, keepdims=True), 1)
    inner, ordered = chance[:, : len(nodes)], chance[:, len(nodes)]

    def from_start(removed: int | None = None) -> float:
        kept = np.arange(len(nodes)) != removed
        return float(np.linalg.solve(np.eye(len(nodes)) - inner * kept, ordered)[0])

    whole = from_start()
    effects = np.array([1 - from_start(i) / whole if whole else np.nan for i in range(1, len(nodes))])
    credit = count["all", "orders"] * effects / effects.sum() if len(effects) else effects
    names = [n[1:] or None for n in nodes[1:]]
    return pd.DataFrame({"channel_group": pd.Series(names, dtype=object), "removal_effect": effects, "credited_orders": credit}).replace({np.nan: None})
