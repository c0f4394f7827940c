"""Traffic results maintained from the tables read as streams.

Each job has a ``start_*`` function that starts the streaming query and
returns it, and a function of ``(spark, source)`` that runs the query over
everything available (``availableNow``), waits, and returns the result table.
Reruns restart from the query's checkpoint: rows already processed are not
read again, and a micro-batch replayed after a failure writes nothing twice
(see :mod:`visitlens.streaming.sinks`).

No watermark is used anywhere: the results must count every row however
late it arrives, so state is kept for every key.  The RocksDB state store is
selected when the session has not chosen one, so that state lives on local
disk and in checkpoints rather than in executor memory.

* All of them are plain streaming aggregations (partial aggregation before
  the shuffle; repeats of a row change nothing).
* Monthly conversion and landing-page bounce must *revise* earlier counts:
  a session's month is only known once its row arrives, and a session stops
  being a bounce when its second view arrives.  So the stream keeps one row
  per session, and the table per month or page is summed from the latest rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from visitlens.functions.exprs import month_label, ratio_half_up, week_start_sunday
from visitlens.operators.columns import AT, OID, PID, SID, URL
from visitlens.sources import storage
from visitlens.sources.tables import ORDERS, PAGEVIEWS, SCHEMAS, SESSIONS, table_path
from visitlens.streaming.sinks import ChangeLogSink, SnapshotSink

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def read_stream(spark: SparkSession, source: str, name: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under the folder ``source``.

    ``<source>/<name>.parquet`` may be a folder that new files arrive in, or a
    single file (then its folder is watched for that file name only).
    """
    path = table_path(source, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = storage._fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source.rstrip("/"))


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, DEFAULT_STORE) == DEFAULT_STORE:
        spark.conf.set(key, ROCKSDB)


def _folder(spark: SparkSession, job: str, source: str, target: str | None) -> str:
    return target.rstrip("/") if target else storage.job_folder(spark, job, source)


def _start(df: DataFrame, sink, folder: str, mode: str, name: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(sink)
        .queryName(f"{name}_{storage.fingerprint(folder)}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- session landings


def _landing_sink(folder: str) -> ChangeLogSink:
    return ChangeLogSink(f"{folder}/result", [SID])


def start_session_landings(
    spark: SparkSession, source: str, *, target: str | None = None, available_now: bool = True, max_files_per_trigger=None
) -> StreamingQuery:
    """Keep each session's smallest view id and its URL, updated per session."""
    _use_rocksdb(spark)
    folder = _folder(spark, "streaming_session_landings", source, target)
    views = read_stream(spark, source, PAGEVIEWS, max_files_per_trigger=max_files_per_trigger)
    per_session = views.groupBy(SID).agg(
        F.min(PID).alias("min_pageview_id"), F.min_by(F.col(URL), F.col(PID)).alias("landing_page")
    )
    return _start(per_session, _landing_sink(folder), folder, "update", "session_landings", available_now)


def streaming_session_landings(spark: SparkSession, source: str, *, target: str | None = None) -> DataFrame:
    """Run the session-landing stream over all available views; return its result table."""
    folder = _folder(spark, "streaming_session_landings", source, target)
    _run(start_session_landings(spark, source, target=folder))
    out = _landing_sink(folder).read(spark)
    return out.select(SID, "min_pageview_id", "landing_page")


# ---------------------------------------------------------------- weekly sessions by source


def _weekly_sink(folder: str) -> SnapshotSink:
    return SnapshotSink(f"{folder}/result", ["_week"], mode="replace")


def start_weekly_sessions_by_source(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    utm_campaign: str = "nonbrand",
    available_now: bool = True,
    max_files_per_trigger=None,
) -> StreamingQuery:
    """Keep weekly (Sunday-start) sessions of a campaign, total and per search engine."""
    _use_rocksdb(spark)
    folder = _folder(spark, "streaming_weekly_sessions_by_source", source, target)
    sessions = read_stream(spark, source, SESSIONS, max_files_per_trigger=max_files_per_trigger)
    src = F.col("utm_source")
    weekly = (
        sessions.where(F.col("utm_campaign") == utm_campaign)
        .dropDuplicates([SID])
        .groupBy(week_start_sunday(AT).alias("_week"))
        .agg(
            F.min(F.to_date(F.col(AT))).alias("week_start_date"),
            F.count(F.lit(1)).alias("total_sessions"),
            F.count_if(F.coalesce(src == "gsearch", F.lit(False))).alias("gsearch"),
            F.count_if(F.coalesce(src == "bsearch", F.lit(False))).alias("bsearch"),
        )
    )
    return _start(weekly, _weekly_sink(folder), folder, "update", "weekly_sessions_by_source", available_now)


def streaming_weekly_sessions_by_source(spark: SparkSession, source: str, *, target: str | None = None) -> DataFrame:
    """Run the weekly-sessions stream over all available sessions; return the weekly table."""
    folder = _folder(spark, "streaming_weekly_sessions_by_source", source, target)
    _run(start_weekly_sessions_by_source(spark, source, target=folder))
    out = _weekly_sink(folder).read(spark)
    cols = ["week_start_date", "total_sessions", "gsearch", "bsearch"]
    if out is None:
        return spark.createDataFrame([], "week_start_date date, total_sessions bigint, gsearch bigint, bsearch bigint")
    return out.select(*cols).orderBy("week_start_date")


# ---------------------------------------------------------------- monthly conversion


def _monthly_sink(folder: str) -> ChangeLogSink:
    return ChangeLogSink(f"{folder}/result", [SID])


def start_monthly_conversion(
    spark: SparkSession, source: str, *, target: str | None = None, available_now: bool = True, max_files_per_trigger=None
) -> StreamingQuery:
    """Keep monthly sessions and orders from the session and order streams, in any arrival order."""
    _use_rocksdb(spark)
    folder = _folder(spark, "streaming_monthly_conversion", source, target)
    sessions = read_stream(spark, source, SESSIONS, max_files_per_trigger=max_files_per_trigger).select(
        F.col(SID), month_label(AT).alias("month"), F.lit(0).alias("is_order")
    )
    orders = (
        read_stream(spark, source, ORDERS, max_files_per_trigger=max_files_per_trigger)
        .where(F.col(SID).isNotNull())
        .select(SID, OID)
        .dropDuplicates([OID])
        .select(F.col(SID), F.lit(None).cast("string").alias("month"), F.lit(1).alias("is_order"))
    )
    # Orders that arrive before their session wait in its row, which has no month yet.
    per_session = sessions.unionByName(orders).groupBy(SID).agg(F.min("month").alias("month"), F.sum("is_order").alias("orders"))
    return _start(per_session, _monthly_sink(folder), folder, "update", "monthly_conversion", available_now)


def streaming_monthly_conversion(spark: SparkSession, source: str, *, target: str | None = None) -> DataFrame:
    """Run the monthly-conversion stream over everything available; return the monthly table."""
    folder = _folder(spark, "streaming_monthly_conversion", source, target)
    _run(start_monthly_conversion(spark, source, target=folder))
    out = _monthly_sink(folder).read(spark)
    if out is None:
        return spark.createDataFrame(
            [], "years_months string, session_count bigint, order_count bigint, cvr_percent double"
        )
    return (
        out.where(F.col("month").isNotNull())
        .groupBy(F.col("month").alias("years_months"))
        .agg(F.count("*").alias("session_count"), F.sum("orders").alias("order_count"))
        .select(
            "years_months",
            "session_count",
            "order_count",
            ratio_half_up("order_count", "session_count", 2, 100).alias("cvr_percent"),
        )
        .orderBy("years_months")
    )


# ---------------------------------------------------------------- landing-page bounce


def _bounce_sink(folder: str) -> ChangeLogSink:
    return ChangeLogSink(f"{folder}/result", [SID])


def start_landing_bounce(
    spark: SparkSession, source: str, *, target: str | None = None, available_now: bool = True, max_files_per_trigger=None
) -> StreamingQuery:
    """Keep sessions and bounces per landing page from the session and pageview streams."""
    _use_rocksdb(spark)
    folder = _folder(spark, "streaming_landing_bounce", source, target)
    sessions = read_stream(spark, source, SESSIONS, max_files_per_trigger=max_files_per_trigger).select(
        F.col(SID), F.lit(None).cast("long").alias("pid"), F.lit(None).cast("string").alias("url"), F.lit(0).alias("is_view")
    )
    views = read_stream(spark, source, PAGEVIEWS, max_files_per_trigger=max_files_per_trigger).select(
        F.col(SID), F.col(PID).alias("pid"), F.col(URL).alias("url"), F.lit(1).alias("is_view")
    )
    # A session counts once it has both its own row and a view; repeats of a view leave a bounce a bounce.
    per_session = sessions.unionByName(views).groupBy(SID).agg(
        (F.min("is_view") == 0).alias("has_session"),
        F.min_by("url", "pid").alias("landing_page"),
        F.min("pid").alias("first_pid"),
        F.max("pid").alias("last_pid"),
    )
    return _start(per_session, _bounce_sink(folder), folder, "update", "landing_bounce", available_now)


def streaming_landing_bounce(spark: SparkSession, source: str, *, target: str | None = None) -> DataFrame:
    """Run the landing-bounce stream over everything available; return the per-page table."""
    folder = _folder(spark, "streaming_landing_bounce", source, target)
    _run(start_landing_bounce(spark, source, target=folder))
    out = _bounce_sink(folder).read(spark)
    if out is None:
        return spark.createDataFrame(
            [], "landing_page string, sessions bigint, bounced_sessions bigint, bounce_rate double"
        )
    counted = out.where(F.col("has_session") & F.col("first_pid").isNotNull()).groupBy("landing_page")
    bounced = F.count_if(F.col("first_pid") == F.col("last_pid"))
    return counted.agg(F.count("*").alias("sessions"), bounced.alias("bounced_sessions")).select(
        "landing_page",
        "sessions",
        "bounced_sessions",
        ratio_half_up("bounced_sessions", "sessions", 4).alias("bounce_rate"),
    )
