"""Streams over topics whose partitions lag, tables in several files, odd records."""

from __future__ import annotations

import os
import time

import pytest
from shoplens.functions.clicks import decode_clicks
from shoplens.plans import clicks


@pytest.mark.parametrize("value, reason", [       # made-up broken records
    ('{"count":1,"message":"{}","timestamp":"1"} trailing', "not_object"),
    ('{"count":1,"message":"{}","timestamp":"1"}}', "not_object"),
    ("{'count':1,'message':'{}','timestamp':'1'}", "not_object"),
    ('{"count":1,"message":"{\\"userID\\":1,\\"channelID\\":2}","timestamp":"9999999999999999999"}', "bad_timestamp"),
    ('{"count":1,"message":"{\\"userID\\":1,\\"channelID\\":2}","timestamp":"999999999999999999"}', "bad_timestamp"),
    ('{"count":1,"message":"{\\"userID\\":1,\\"channelID\\":2}","timestamp":"1"} ', None)])
def test_only_whole_objects_are_clicks(spark, value, reason):
    assert decode_clicks(spark.createDataFrame([(value,)], "value string")).first().reason == reason
