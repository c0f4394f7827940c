"""Days and sessions that don't look like ordinary traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from visitlens.functions.exprs import epoch_seconds
from visitlens.operators.columns import AT, PID, SID
from visitlens.sources.tables import Tables

#: Scales a median of absolute deviations to the standard deviation of normal data.
NORMAL = 1.4826


def traffic_anomalies(spark: SparkSession, source, *, weeks: int = 4, threshold: float = 3.5) -> DataFrame:
    """Every day's sessions against the median of the same weekday in the ``weeks`` before and after.

    ``score`` measures the deviation, over the square root of what was expected, in spreads: the
    scaled median of all days' absolute deviations, at least 1. Days beyond ``threshold``
    are a peak or a drop. Days without sessions count as 0.
    """
    daily = Tables.of(spark, source).sessions.groupBy(F.to_date(AT).alias("day")).agg(F.count("*").alias("sessions"))
    dates = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).select(F.explode(F.sequence("a", "b")).alias("day"))
    days = dates.join(daily, "day", "left").select("day", F.coalesce("sessions", F.lit(0)).alias("sessions"))
    shifts = F.array(*[F.date_add("day", 7 * w) for w in range(-weeks, weeks + 1) if w])
    around = days.select(F.explode(shifts).alias("day"), "sessions").groupBy("day").agg(F.median("sessions").alias("expected"))
    scored = days.join(around, "day", "left").withColumn("deviation", (F.col("sessions") - F.col("expected")) / F.sqrt(F.greatest("expected", F.lit(1.0))))
    spread = scored.agg(F.greatest(NORMAL * F.median(F.abs("deviation")), F.lit(1.0))).scalar()
    scored = scored.withColumn("score", F.col("deviation") / spread)
    anomaly = F.when(F.col("score") > threshold, "peak").when(F.col("score") < -threshold, "drop")
    return scored.select("day", "sessions", "expected", "score", anomaly.alias("anomaly"))


def robot_sessions(spark: SparkSession, source, *, views: int = 100, hours: int = 24) -> DataFrame:
    """Sessions of at least ``views`` views over at least ``hours`` hours, with the rhythm of their views.

    Gaps lie between views that follow each other in time. Those within a day come from a window
    over (session, day), the others from each day's first and last view, so no session is
    sorted in one task.
    """
    # Spread evenly first, so that a task that reads a large file doesn't hold all of its sessions and views.
    pageviews = Tables.of(spark, source).pageviews.select(SID, PID, AT).repartition(SID, PID, AT)
    long = F.max(AT) >= F.min(AT) + F.make_dt_interval(hours=F.lit(hours))
    # Repeated rows can only add to this count, so it leaves no robot out.
    likely = pageviews.groupBy(SID).agg(F.count("*").alias("n"), long.alias("long")).where((F.col("n") >= views) & F.col("long")).select(SID)
    seen = pageviews.join(likely, SID, "left_semi").distinct().select(SID, F.to_date(AT).alias("day"), F.col(AT).alias("at"))
    in_day = Window.partitionBy(SID, "day").orderBy("at")
    within = seen.select(SID, "at", F.lag("at").over(in_day).alias("before")).where("before is not null")
    days = seen.groupBy(SID, "day").agg(F.min("at").alias("at"), F.max("at").alias("last"))
    across = days.select(SID, "at", F.lag("last").over(Window.partitionBy(SID).orderBy("day")).alias("before"))
    gap = (epoch_seconds("at") - epoch_seconds("before")).cast("double")
    # Of all views, only a session's first has no gap before it.
    return (
        within.unionByName(across)
        .withColumn("gap", gap)
        .groupBy(SID)
        .agg(
            F.count("*").alias("views"),
            F.least(F.min("before"), F.min("at")).alias("first_view_at"),
            F.max("at").alias("last_view_at"),
            F.avg("gap").alias("mean_gap_seconds"),
            F.stddev_pop("gap").alias("gap_stddev_seconds"),
            F.max("gap").alias("longest_gap_seconds"),
        )
        .where(F.col("views") >= views)
    )
