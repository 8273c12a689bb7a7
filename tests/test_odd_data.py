"""Every batch job on the small table copy with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from shoplens.functions.clicks import valid_clicks
from shoplens.plans import clicks
from shoplens.sources.tables import read_table


def test_click_laws(spark, odd_dir):
    messages = read_table(spark, odd_dir, "click_messages")
    records = messages.select("partition", "offset").distinct().count()
    rejects = clicks.click_rejects(spark, odd_dir).count()
    valid = valid_clicks(messages).select("partition", "offset").distinct().count()
    assert rejects + valid == records
    flags = clicks.visitor_flags(spark, odd_dir)
    assert flags.count() == valid
    fresh = clicks.channel_freshness(spark, odd_dir)
    assert fresh.where(F.col("old_count") > F.col("new_count")).count() == 0
    hot = {r.channel_id: r.visited for r in clicks.channel_hotness(spark, odd_dir).collect()}
    pv = clicks.channel_pv_uv(spark, odd_dir).groupBy("channel_id", "grain") \
        .agg(F.sum("pv").alias("pv")).collect()
    assert all(hot[r.channel_id] == r.pv for r in pv)
    report = clicks.channel_report_event_order(spark, odd_dir)
    uv = report.groupBy("channel_id", "grain").agg(F.sum("uv").alias("uv"),
                                                   F.sum("new_count").alias("n"))
    firsts = clicks.channel_first_time_visitors(spark, odd_dir) \
        .groupBy("channel_id", "grain").agg(F.sum("first_visitors").alias("f"))
    users = valid_clicks(messages).groupBy("channel_id") \
        .agg(F.countDistinct("user_id").alias("u"))
    joined = firsts.join(users, "channel_id")
    assert joined.where(F.col("f") != F.col("u")).count() == 0
    assert uv.where(F.col("uv") != F.col("n")).count() == 0
