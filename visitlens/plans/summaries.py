"""Small stored summaries that answer for any period without reading sessions or views again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions import TimeWindow, channel_group, month_label
from visitlens.functions.exprs import ALL_TIME, epoch_seconds
from visitlens.operators.columns import AT, PID, SID, URL
from visitlens.plans.jobs import target_folder
from visitlens.sources import storage
from visitlens.sources.tables import Tables

#: Theta sketches of 2**15 entries: estimates err by half a percent of both groups' visitors on average.
THETA = 15
#: KLL sketches of this size put a quantile a quarter of a percentage point off in rank.
KLL = 2000
CHANNELS = ("direct_type_in", "organic_search", "paid_brand", "paid_nonbrand", "unlabelled")


def daily_visitors(sessions: DataFrame, window: TimeWindow = ALL_TIME) -> DataFrame:
    """A sketch of the visitors of each day and channel group, from the sessions started in ``window`` alone."""
    group = F.coalesce(channel_group(), F.lit("unlabelled")).alias("channel_group")
    days = sessions.where(window.contains(AT)).groupBy(F.to_date(AT).alias("day"), group)
    return days.agg(F.theta_sketch_agg("user_id", F.lit(THETA)).alias("visitors"))


def add_visitor_days(sessions: DataFrame, folder: str, window: TimeWindow) -> None:
    """Add the days of ``window`` to the summaries in ``folder``. Adding a day again changes no answer."""
    daily_visitors(sessions, window).write.mode("append").parquet(folder)


def shared_visitors(summaries: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """Estimated visitors of each pair of channel groups from day ``first`` to ``last``, and of those in both."""
    days = summaries
    days = days if first is None else days.where(F.col("day") >= F.lit(first).cast("date"))
    days = days if last is None else days.where(F.col("day") <= F.lit(last).cast("date"))
    groups = days.groupBy("channel_group").agg(F.theta_union_agg("visitors", F.lit(THETA)).alias("visitors"))
    own = F.col("channel_group")
    pairs = groups.withColumn("other", F.explode(F.array(*map(F.lit, CHANNELS)))).where(F.col("other") != own)
    pairs = pairs.groupBy(F.least(own, "other").alias("group_a"), F.greatest(own, "other").alias("group_b"))
    pairs = pairs.agg(F.min_by("visitors", "channel_group").alias("a"), F.max_by("visitors", "channel_group").alias("b"), F.count("*").alias("n")).where("n = 2")
    estimates = {"visitors_a": F.col("a"), "visitors_b": F.col("b"), "visitors_both": F.theta_intersection("a", "b")}
    return pairs.select("group_a", "group_b", *[F.theta_sketch_estimate(s).cast("double").alias(name) for name, s in estimates.items()])


def visitor_overlap(spark: SparkSession, source, *, first: str | None = None, last: str | None = None, target: str | None = None) -> DataFrame:
    """How many visitors each pair of channels shares, from day ``first`` to ``last`` (by default all).

    Writes a summary per day and channel group, unless it is there for the present input, and answers from it.
    """
    folder = storage.write_once(daily_visitors(Tables.of(spark, source).sessions), target_folder(spark, "visitor_overlap", source, target))
    return shared_visitors(spark.read.parquet(folder), first, last)


def session_times(pageviews: DataFrame) -> DataFrame:
    """Sessions per month and landing page, with a sketch of how many seconds they last."""
    sessions = pageviews.groupBy(SID).agg(F.min(AT).alias("a"), F.max(AT).alias("b"), F.min_by(URL, PID).alias("landing_page"))
    seconds = F.floor(epoch_seconds("b") - epoch_seconds("a")).cast("long").alias("seconds")
    sessions = sessions.select(month_label("a").alias("years_months"), "landing_page", seconds)
    return sessions.groupBy("years_months", "landing_page").agg(F.count("*").alias("sessions"), F.kll_sketch_agg_bigint("seconds", F.lit(KLL)).alias("times"))


def time_quantiles(summaries: DataFrame, by: tuple[str, ...] = ("years_months", "landing_page")) -> DataFrame:
    """Sessions and quantiles of their duration by any of the summaries' columns, from merged sketches."""
    merged = summaries.groupBy(*by).agg(F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("times", F.lit(KLL)).alias("times"))
    ranks = {"median_seconds": 0.5, "p75_seconds": 0.75, "p90_seconds": 0.9}
    return merged.select(*by, "sessions", *[F.kll_sketch_get_quantile_bigint("times", F.lit(r)).alias(name) for name, r in ranks.items()])


def session_time_quantiles(spark: SparkSession, source, *, target: str | None = None) -> DataFrame:
    """How long sessions last, per month of their first view and landing page: median, upper quartile and top tenth.

    Writes the summaries of :func:`session_times` and answers from them.
    """
    folder = storage.write_once(session_times(Tables.of(spark, source).pageviews), target_folder(spark, "session_time_quantiles", source, target))
    return time_quantiles(spark.read.parquet(folder))
