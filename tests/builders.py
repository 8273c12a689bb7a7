"""Small input tables built inside tests.

All ids, names and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc


def ms(text: str) -> int:
    """Epoch ms of a ``yyyy-MM-dd HH:mm:ss`` UTC time."""
    return int(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
               .timestamp() * 1000)


def envelope(user, channel, ts_ms, count=1, message_as_text=True, **extra) -> str:
    click = {"channelID": channel, "categoryID": 1, "produceID": 2, "userID": user,
             "country": "A", "province": "B", "city": "C", "network": "n",
             "source": "s", "browserType": "b", "entryTime": ts_ms - 1000,
             "leaveTime": ts_ms}
    click.update(extra)
    click = {k: v for k, v in click.items() if v is not ...}
    message = json.dumps(click) if message_as_text else click
    return json.dumps({"count": count, "message": message, "timestamp": str(ts_ms)})


def click_table(spark, values: list[str], start: str = "2024-01-01 00:00:00"):
    """A click topic table: one partition, offsets in list order, arrival 1 s apart."""
    t0 = dt.datetime.strptime(start, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
    rows = [(0, i, t0 + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, broker_ts timestamp, value string")


def change(event, columns, db="shop", table="commodity", file="mysql-bin.000001",
           offset=0, ts=0) -> str:
    """A change record; ``columns`` is a list of (name, value, changed)."""
    return json.dumps({
        "emptyCount": 1, "logFileName": file, "logFileOffset": offset, "dbName": db,
        "tableName": table, "eventType": event, "timestamp": ts,
        "columnValueList": [{"columnName": n, "columnValue": v, "isValid": f}
                            for n, v, f in columns]})


def change_table(spark, values: list[str], partition: int = 0):
    rows = [(partition, i, f"k{i}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, key string, value string")
