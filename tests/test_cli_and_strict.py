"""The command-line runner and strict click decoding."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shoplens.__main__ import JOBS, main
from shoplens.functions.clicks import valid_clicks
from tests.builders import click_table, envelope, ms


def test_cli_lists_and_runs_a_job(spark, data_root, scratch, capsys):
    assert main(["--list"]) == 0
    assert "channel_pv_uv" in capsys.readouterr().out.split()
    assert len(JOBS) == 47
    out = os.path.join(scratch, "hotness")
    JOBS["channel_hotness"](spark, os.path.join(data_root, "sf0.001")) \
        .write.parquet(out)
    assert pq.read_table(out).num_rows > 0


def test_strict_clicks_fail_on_bad_records(spark):
    good = envelope(1, 2, ms("2024-01-01 00:00:00"))
    assert valid_clicks(click_table(spark, [good]), strict=True).count() == 1
    bad = click_table(spark, [good, "plain text"])
    assert valid_clicks(bad).count() == 1
    with pytest.raises(PySparkException, match="rejected click record: not_object"):
        valid_clicks(bad, strict=True).count()
