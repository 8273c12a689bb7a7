"""Hand-checked click cases: period boundaries, arrival order, bad records."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.functions.clicks import decode_clicks, valid_clicks, address
from shoplens.operators.visitor_flags import visitor_flags, last_visits
from shoplens.functions.periods import hour_key
from shoplens.operators.windows import mark_late
from tests.builders import click_table, envelope, ms

FLAGS = ["is_new", "is_hour_new", "is_day_new", "is_month_new"]

PERIOD_CLICKS = [  # user, channel, time, count, expected flags
    (1, 1, "2024-01-31 22:10:00", 1, (1, 1, 1, 1)),
    (1, 1, "2024-01-31 22:10:02", 2, (0, 0, 0, 0)),
    (2, 1, "2024-01-31 22:10:03", 1, (1, 1, 1, 1)),
    (1, 1, "2024-01-31 23:00:00", 1, (0, 1, 0, 0)),
    (1, 2, "2024-01-31 23:30:00", 1, (1, 1, 1, 1)),
    (1, 1, "2024-02-01 00:00:00", 1, (0, 1, 1, 1)),
]


def _period_clicks(spark):
    values = [envelope(u, c, ms(t), n) for u, c, t, n, _ in PERIOD_CLICKS]
    return valid_clicks(click_table(spark, values))


def test_flags_across_period_boundaries(spark):
    for order in ("event", "arrival"):
        got = visitor_flags(_period_clicks(spark), order=order).orderBy("offset") \
            .select(*FLAGS).collect()
        assert [tuple(r) for r in got] == [f for *_, f in PERIOD_CLICKS]


def test_out_of_order_arrivals(spark):
    values = [envelope(7, 3, ms("2024-03-01 11:00:00")),
              envelope(7, 3, ms("2024-03-01 10:00:00")),
              envelope(7, 3, ms("2024-03-01 11:30:00"))]
    clicks = valid_clicks(click_table(spark, values))
    arrival = [r.is_hour_new for r in
               visitor_flags(clicks, order="arrival").orderBy("offset").collect()]
    event = [r.is_hour_new for r in
             visitor_flags(clicks, order="event").orderBy("offset").collect()]
    assert arrival == [1, 0, 1]
    assert event == [1, 1, 0]
    hist = last_visits(clicks).collect()
    assert hist[0].last_visited_ms == ms("2024-03-01 11:30:00") and hist[0].clicks == 3


def test_copies_count_once_and_hot_pair_is_split(spark):
    # One pair with clicks over many hours (split into many pieces) plus a copy.
    values = [envelope(9, 3, ms("2024-05-01 00:00:00") + i * 600_000) for i in range(40)]
    df = click_table(spark, values)
    copy = df.where("offset = 5")
    clicks = valid_clicks(df.unionByName(copy))
    flagged = visitor_flags(clicks, order="arrival", split_ms=1_800_000).orderBy("offset")
    rows = flagged.collect()
    assert len(rows) == 40
    assert [r.is_new for r in rows] == [1] + [0] * 39
    hours = [r.is_hour_new for r in rows]
    assert sum(hours) == len({(ms("2024-05-01 00:00:00") + i * 600_000) // 3_600_000
                              for i in range(40)})


def test_bad_records_get_first_reason(spark):
    t = ms("2019-08-31 07:01:59")
    values = [
        '{"count":1,"message":"{\\"userID\\"',            # truncated
        "",                                                # empty
        "[1, 2]",                                          # array
        "null",
        "plain text",
        '{"count":1,"message":"not json","timestamp":"1"}',
        '{"count":1,"message":5,"timestamp":"1"}',
        envelope(..., 1, t),                               # no user
        envelope(None, 1, t),                              # null user
        envelope(1, ..., t),                               # no channel
        '{"message":{"userID":1,"channelID":2},"timestamp":"1"}',     # no count
        '{"count":"x","message":{"userID":1,"channelID":2},"timestamp":"1"}',
        '{"count":1,"message":{"userID":1,"channelID":2},"timestamp":""}',
        '{"count":1,"message":{"userID":1,"channelID":2},"timestamp":"n/a"}',
        '{"count":"2","message":{"userID":"1","channelID":2},"timestamp":1567234919908}',
        envelope(1, 1, t, province=...),
    ]
    got = [r.reason for r in decode_clicks(click_table(spark, values)).orderBy("offset").collect()]
    assert got == ["not_object"] * 5 + ["bad_message"] * 2 + ["no_user"] * 2 + ["no_channel"] \
        + ["bad_count"] * 2 + ["bad_timestamp"] * 2 + [None, None]
    valid = valid_clicks(click_table(spark, values), wide=True).orderBy("offset").collect()
    assert valid[0]["count"] == 2 and valid[0].event_ms == 1567234919908
    assert valid[0].user_id == "1" and valid[0].channel_id == "2"
    addr = valid_clicks(click_table(spark, values), wide=True).where("offset = 15") \
        .select(address(F.col("country"), F.col("province"), F.col("city")).alias("a")).first()
    assert addr.a == "AnullC"
    key = spark.range(1).select(hour_key(F.lit(valid[0].event_ms)).alias("h")).first().h
    assert key == "2019083107"


def test_late_clicks_against_running_max(spark):
    base = ms("2024-01-01 00:00:00")
    offsets = [0, 2999, 3000, 7000, 1000, 8000, 6500]
    values = [envelope(i, 1, base + o) for i, o in enumerate(offsets)]
    late = {r.offset: r.is_late for r in mark_late(valid_clicks(click_table(spark, values)),
                                                  range_ms=2000, block=2).collect()}
    assert late == {0: False, 1: False, 2: False, 3: False, 4: True, 5: False, 6: False}
