"""Period keys of epoch-millisecond times, computed in UTC.

Keys are built from the epoch number itself (days since 1970 and hour of day), so
they never depend on the session time zone.  Comparisons use integer period ids,
which order exactly like the key strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000

GRAINS = ("hour", "day", "month")


def _day_number(ms: Column) -> Column:
    return F.floor(ms / F.lit(DAY_MS))


def utc_date(ms: Column) -> Column:
    """Calendar date (UTC) of an epoch-ms column."""
    return F.date_from_unix_date(_day_number(ms).cast("int"))


def hour_id(ms: Column) -> Column:
    return F.floor(ms / F.lit(HOUR_MS))


def day_id(ms: Column) -> Column:
    return _day_number(ms)


def month_id(ms: Column) -> Column:
    d = utc_date(ms)
    return F.year(d) * 12 + F.month(d)


def hour_key(ms: Column) -> Column:
    """``yyyyMMddHH`` of an epoch-ms column in UTC."""
    hour_of_day = F.floor((ms - _day_number(ms) * F.lit(DAY_MS)) / F.lit(HOUR_MS))
    return F.concat(F.date_format(utc_date(ms), "yyyyMMdd"),
                    F.lpad(hour_of_day.cast("string"), 2, "0"))


def day_key(ms: Column) -> Column:
    return F.date_format(utc_date(ms), "yyyyMMdd")


def month_key(ms: Column) -> Column:
    return F.date_format(utc_date(ms), "yyyyMM")


def grain_rows(*triples: tuple[str, Column, Column]) -> Column:
    """An array of ``(grain, period, flag)`` structs, one per grain.

    Used with ``inline`` to fan one row out into one row per time grain before a
    single aggregation, instead of three aggregations and a union.
    """
    return F.array(*[
        F.struct(F.lit(grain).alias("grain"), period.alias("period"), flag.alias("flag"))
        for grain, period, flag in triples
    ])
