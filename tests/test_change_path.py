"""Order within a log entry, positions, refreshed reports and topic archives."""

from __future__ import annotations

import os

from shoplens.functions.clicks import decode_clicks, valid_clicks
from shoplens.operators.visitor_flags import stored_visits, visitor_flags
from tests.builders import change, change_table, click_table, envelope, ms

ENTRIES = ("entry_type string, event_type string, log_file_name string, log_file_offset long, db_name string, "
           "table_name string, execute_ms long, poll_seq long, rows array<struct<"
           "before:array<struct<name:string,value:string,updated:boolean>>,"
           "after:array<struct<name:string,value:string,updated:boolean>>>>")


def entry(event, offset, rows, file="mysql-bin.000002"):
    return ("ROWDATA", event, file, offset, "shop", "t", 0, offset, rows)


def image(key, value, updated=True):
    return [("id", key, True), ("v", value, updated)]


def write_orders(spark, folder, cells, changes):
    rows = [("mysql.shop.order_record", key, name, value) for key, order in cells.items()
            for name, value in order.items()]
    spark.createDataFrame(rows, "table_name string, row_key string, col_name string, col_value string") \
        .write.parquet(os.path.join(folder, "replica_cells.parquet"))
    change_table(spark, changes).write.parquet(os.path.join(folder, "change_messages.parquet"))


def order(key, method, amount, day="2024-01-02"):
    return {"orderId": key, "payMethod": method, "payAmount": amount, "payTime": f"{day} 00:00:00"}


def order_change(event, cells, offset):
    return change(event, [(n, v, True) for n, v in cells.items()], table="order_record", offset=offset)


def test_every_stored_visit_of_digits_counts(spark):
    stored = [("1", "1", "9" * 19), ("2", "1", "9" * 30), ("3", "1", "12"), ("4", "1", "x"), ("5", "1", None)]
    visits = stored_visits(spark.createDataFrame(stored, "user_id string, channel_id string, last_visited string"))
    clicks = click_table(spark, [envelope(user, 1, ms("2024-01-01 00:00:00")) for user in range(1, 6)])
    flags = {r.user_id: (r.is_new, r.is_hour_new) for r in
             visitor_flags(valid_clicks(clicks), stored=visits).collect()}
    assert flags == {"1": (0, 0), "2": (0, 0), "3": (0, 1), "4": (1, 1), "5": (1, 1)}


def test_text_after_an_object_in_brackets_is_refused(spark):
    for text in ("{} ] junk", "{}] [{}", "{},{}"):            # made-up broken records
        assert decode_clicks(spark.createDataFrame([(text,)], "value string")).first().reason == "not_object"
