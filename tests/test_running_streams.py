"""Click streams that keep running, stop and go on, and the tables they keep current."""

from __future__ import annotations

import datetime as dt
import glob
import os
import re
import threading
import time

import pytest
from pyspark.sql import functions as F

from shoplens.plans import clicks_sql
from shoplens.streaming.audience import DIMENSIONS, SEEN, audience, audience_stream
from shoplens.streaming.collector import posts_to_channel_report
from tests.builders import click_table, ms
from tests.compare import assert_same, duck

BASE = ms("2024-01-01 00:00:00")


def add_file(spark, folder, values, first_offset):
    """Append one file of made-up clicks to a file-backed topic."""
    rows = click_table(spark, values).withColumns({
        "offset": F.col("offset") + first_offset,
        "broker_ts": F.timestamp_seconds(F.lit(BASE // 1000) + first_offset + F.col("offset"))})
    rows.coalesce(1).write.parquet(os.path.join(folder, f"part-{time.time_ns()}"))


def history(spark, folder):
    stored = [("1:1", "1", "1", "5"), ("9:9", "9", "9", ""), ("x", None, None, None)]
    spark.createDataFrame(stored, "row_key string, user_id string, channel_id string, last_visited string") \
        .write.parquet(os.path.join(folder, "visit_history.parquet"))


def brute_force_hotness(clicks):
    """Closed windows of (channel, ms, count) in arrival order."""
    sums, watermark = {}, -1
    for channel, at, count in clicks:
        start = at - at % 3000
        if start + 2999 > watermark:
            sums[start, channel] = sums.get((start, channel), 0) + count
        watermark = max(watermark, at)
    return sorted((s, c, n) for (s, c), n in sums.items() if s + 2999 <= watermark)


def test_audience_matches_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert assert_same(audience_stream(spark, folder), duck(folder), clicks_sql.AUDIENCE) > 0


def made_up_visits(spark):
    """Visits of a few users over two months, some of them from earlier micro-batches (without ``pv``)."""
    hours = [BASE + 3_600_000 * h for h in (0, 1, 5, 23, 24, 30, 24 * 31, 24 * 31 + 1)]
    rows = [(str(n % 5), hours[n * 7 % 8], *["a" if n * k % 3 else "" for k in range(1, 7)], n % 4 or None)
            for n in range(60)]
    return rows, spark.createDataFrame(rows, f"{SEEN}, pv long")


def test_new_visitors_are_those_no_earlier_batch_saw_in_the_period(spark):
    rows, visits = made_up_visits(spark)
    users, views = {}, {}
    for user, hour, *items, pv in rows:
        at = dt.datetime.fromtimestamp(hour / 1000, dt.timezone.utc)
        for name, item in zip(DIMENSIONS, items):
            for grain, key in (("hour", "%Y%m%d%H"), ("day", "%Y%m%d"), ("month", "%Y%m")):
                place = name, item, grain, at.strftime(key)
                users.setdefault(place, {}).setdefault(user, []).append(pv)
                views[place] = views.get(place, 0) + (pv or 0)
    want = sorted((*place, views[place], sum(None not in pv for pv in seen.values()))
                  for place, seen in users.items() if views[place])
    assert sorted(tuple(r) for r in audience(visits).collect()) == want
    assert audience(visits.where("pv is null")).count() == 0


def test_no_task_holds_users_by_period(spark, capsys):
    audience(made_up_visits(spark)[1]).explain()
    grouped = re.findall(r"Aggregate\(keys=\[(.*?)\]", capsys.readouterr().out)
    assert grouped and not any("user_id" in keys for keys in grouped)
