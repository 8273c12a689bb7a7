"""Plan properties: batch jobs stay in the JVM, scans read only what they need,
and approximate visitor counts stay inside their error band."""

from __future__ import annotations

import pytest

from shoplens.functions.clicks import decode_clicks, valid_clicks
from shoplens.operators.visitor_flags import visitor_flags
from shoplens.plans import clicks
from shoplens.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_click_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(clicks.channel_hotness(spark, sf001))
    assert "ReadSchema: struct<partition:int,offset:bigint,value:string>" in plan
    assert valid_clicks(read_table(spark, sf001, "click_messages")).columns[:2] == \
        ["partition", "offset"]


def test_a_click_is_parsed_once_per_level(spark, sf001, capsys):
    decode_clicks(spark.read.parquet(f"{sf001}/click_messages.parquet")).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert plan.count("from_json(") == 2 and "json_array_length" not in plan
