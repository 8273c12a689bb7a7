"""Batch jobs over the click topic.

Each job takes ``(spark, data_dir)``: the folder holding the input tables.  Jobs
that store results write them under the session's shared checkpoint folder and
return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.clicks import address, click_rejects as decode_rejects, valid_clicks, \
    with_period_keys
from shoplens.operators import channel_metrics as cm
from shoplens.operators.windows import mark_late
from shoplens.operators.visitor_flags import FLAGS, visitor_flags as flag_clicks, \
    stored_visits, last_to_arrive, last_visits, stored_as_visits, visits_of
from shoplens.session import job_dir
from shoplens.sources.tables import CLICK_TOPIC, VISIT_HISTORY, read_table, write_parquet, \
    write_quarantine

FLAG_COLUMNS = ["partition", "offset", "user_id", "channel_id", "event_ms", *FLAGS]
WIDE_COLUMNS = ["partition", "offset", "user_id", "channel_id", "category_id", "product_id",
                "country", "province", "city", "network", "source", "browser_type",
                "entry_time", "leave_time", "count", "event_ms", "address",
                "hour", "day", "month", *FLAGS]


def clicks_of(spark: SparkSession, data_dir: str, wide: bool = False) -> DataFrame:
    return valid_clicks(read_table(spark, data_dir, CLICK_TOPIC), wide=wide)


def click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click records that cannot be used, with the first failing check, quarantined."""
    rejects = decode_rejects(read_table(spark, data_dir, CLICK_TOPIC)) \
        .dropDuplicates(["partition", "offset"])
    return write_quarantine(rejects, job_dir(spark, "click_rejects"))


def visitor_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor flags with each pair's clicks ordered by event time."""
    return flag_clicks(clicks_of(spark, data_dir), order="event").select(*FLAG_COLUMNS)


def visitor_flags_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor flags as a streaming job sets them: against the previous arrival."""
    return flag_clicks(clicks_of(spark, data_dir), order="arrival").select(*FLAG_COLUMNS)


def visitor_flags_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time visitor flags continuing from the stored last visit of each pair."""
    stored = stored_visits(read_table(spark, data_dir, VISIT_HISTORY))
    return flag_clicks(clicks_of(spark, data_dir), order="event", stored=stored) \
        .select(*FLAG_COLUMNS)


def visitor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last arrived visit and click count per user and channel."""
    return last_visits(clicks_of(spark, data_dir))


def visit_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored history with the clicks' last visits; store the new table.

    One row per row key: its last click to arrive, or the stored row where none did.
    """
    visits = visits_of(clicks_of(spark, data_dir)) \
        .unionByName(stored_as_visits(read_table(spark, data_dir, VISIT_HISTORY)))
    merged = last_to_arrive(visits, ["row_key"]).select("row_key", "user_id", "channel_id", "last_visited")
    return write_parquet(merged, job_dir(spark, "visit_history"))


def channel_hotness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total clicks per channel."""
    return cm.channel_hotness(clicks_of(spark, data_dir))


def channel_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and unique visitors per channel and period, arrival-order flags."""
    flagged = flag_clicks(clicks_of(spark, data_dir), order="arrival")
    return cm.period_metrics(flagged).select(*cm.METRIC_KEYS, "pv", "uv")


def channel_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and returning visitors per channel and period, arrival-order flags."""
    flagged = flag_clicks(clicks_of(spark, data_dir), order="arrival")
    return cm.period_metrics(flagged).select(*cm.METRIC_KEYS, "new_count", "old_count")


def channel_first_time_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users visiting a channel for the first time, per channel and period."""
    return cm.first_time_visitors(clicks_of(spark, data_dir))


def channel_report_event_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel PV, UV, new and returning visitors with visits in event-time order.

    With event-time flags a period flag marks a user's first click in the period,
    so its sum is the distinct user count, and a flagged click that is not the
    first ever belongs to a user seen on the channel before the period began.
    """
    flagged = flag_clicks(clicks_of(spark, data_dir), order="event")
    return cm.period_metrics(flagged).select(*cm.METRIC_KEYS, "pv", "uv", "new_count",
                                             "old_count")


def approx_channel_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct visitors and exact page views per channel and period."""
    return cm.approx_unique_visitors(clicks_of(spark, data_dir))


def wide_clicks(clicks: DataFrame, order: str = "event", stored: DataFrame | None = None) \
        -> DataFrame:
    """Decoded clicks with address, period keys and visitor flags."""
    flagged = flag_clicks(clicks, order=order, stored=stored)
    flagged = flagged.withColumn(
        "address", address(F.col("country"), F.col("province"), F.col("city")))
    return with_period_keys(flagged).select(*WIDE_COLUMNS)


def click_wide_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the wide click table (event-time flags).

    Each backfill writes a complete new version of the table in a fresh folder,
    which replaces earlier backfills for readers of the latest version.
    """
    wide = wide_clicks(clicks_of(spark, data_dir, wide=True), order="event")
    return write_parquet(wide, job_dir(spark, "click_wide"), partition_by=["day"]) \
        .select(*WIDE_COLUMNS)


LATE_COLUMNS = ["partition", "offset", "channel_id", "event_ms", "window_start", "watermark_ms"]


def late_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks that arrive after their 3-second window closed (zero-delay watermark),
    written to a side table."""
    late = mark_late(clicks_of(spark, data_dir)).where("is_late").select(*LATE_COLUMNS)
    return write_parquet(late, job_dir(spark, "late_clicks"))


def channel_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel PV, UV, new and returning visitors per 3-second event-time window.

    Visitor flags are set on every click in arrival order; clicks late for a
    closed window keep their effect on the flags but are not summed.
    """
    marked = mark_late(clicks_of(spark, data_dir))
    flagged = flag_clicks(marked, order="arrival").where(~F.col("is_late"))
    return cm.period_metrics(flagged, extra_keys=("window_start",)).select(
        "window_start", *cm.METRIC_KEYS, "pv", "uv", "new_count", "old_count")


def channel_hotness_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks (sum of ``count``) per channel per 3-second event-time window.

    The windowed form of channel hotness: clicks late for an already closed window
    (zero-delay watermark over arrival order) are dropped, as a streaming window
    would drop them.
    """
    marked = mark_late(clicks_of(spark, data_dir)).where(~F.col("is_late"))
    return (marked.groupBy("window_start", "channel_id")
            .agg(F.sum("count").alias("visited")))
