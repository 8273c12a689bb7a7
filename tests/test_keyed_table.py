"""Keyed-table upsert, delete and lookup, and the console sink."""

from __future__ import annotations

import subprocess
import sys

from shoplens.operators.keyed_table import delete, lookup, upsert


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_delete_lookup(spark):
    current = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), ("c", None, "z")],
                                    "k string, n int, s string")
    updates = spark.createDataFrame([("b", 20, None), ("d", 4, "w")], "k string, n int, s string")
    assert _rows(upsert(current, updates, ["k"])) == [
        ("a", 1, "x"), ("b", 20, None), ("c", None, "z"), ("d", 4, "w")]
    assert _rows(upsert(current, updates, ["k"], merge_cells=True)) == [
        ("a", 1, "x"), ("b", 20, "y"), ("c", None, "z"), ("d", 4, "w")]
    twice = spark.createDataFrame([("b", 5, "p", 2), ("b", 9, None, 1), ("e", 1, "q", 1)],
                                  "k string, n int, s string, at int")
    assert _rows(upsert(current, twice, ["k"], order="at")) == [
        ("a", 1, "x"), ("b", 5, "p"), ("c", None, "z"), ("e", 1, "q")]
    gone = spark.createDataFrame([("a",), ("q",)], "k string")
    assert _rows(delete(current, gone, ["k"])) == [("b", 2, "y"), ("c", None, "z")]
    probes = spark.createDataFrame([("a",), ("a",), ("q",)], "k string")
    assert _rows(lookup(probes, current, ["k"], "s", default="")) == [
        ("a", "x"), ("a", "x"), ("q", "")]


PRINT_CLICKS = """
import sys
from shoplens.session import build_session
from shoplens.sources.topics import CLICK_TOPIC_SCHEMA, Topic, console, read_topic_stream
spark = build_session("local[1]", shuffle_partitions=1)
clicks = read_topic_stream(spark, Topic(sys.argv[1], options={"pathGlobFilter": "click_messages.parquet"}),
                           CLICK_TOPIC_SCHEMA)
console(clicks.select("partition", "offset"), sys.argv[2], rows=3).awaitTermination()
"""


def test_console_sink_prints_stream(sf001, scratch):
    # Spark prints from its own process, so the output is read from a session of its own.
    printed = subprocess.run([sys.executable, "-c", PRINT_CLICKS, sf001, scratch], capture_output=True,
                             text=True, timeout=120, check=True).stdout
    assert "Batch: 0" in printed and "|partition|offset|" in printed and "only showing top 3 rows" in printed
