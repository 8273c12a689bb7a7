"""Decoding of click-topic messages.

A message value is an envelope ``{"count", "message", "timestamp"}`` whose
``message`` holds the click either as an embedded JSON object or as text that
contains one.  Every field is read as raw text first (``from_json`` into STRING
fields keeps numbers as their digits and nested objects as their JSON text), and
only then validated and cast, so that one bad field never turns a whole record
into nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.metrics import count_decoded, fail_on_rejects
from shoplens.functions.periods import hour_key, day_key, month_key

CORRUPT = "_corrupt_record"
JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}
OBJECT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

ENVELOPE_SCHEMA = "count STRING, message STRING, timestamp STRING"

# Click payload fields on the wire and the column names used here.
CLICK_FIELDS = [
    ("channelID", "channel_id"),
    ("categoryID", "category_id"),
    ("produceID", "product_id"),
    ("userID", "user_id"),
    ("country", "country"),
    ("province", "province"),
    ("city", "city"),
    ("network", "network"),
    ("source", "source"),
    ("browserType", "browser_type"),
    ("entryTime", "entry_time"),
    ("leaveTime", "leave_time"),
]
CLICK_SCHEMA = ", ".join(f"{wire} STRING" for wire, _ in CLICK_FIELDS)

# Reject reasons, in the order they are checked.
CLICK_REASONS = ("not_object", "bad_message", "no_user", "no_channel", "bad_count", "bad_timestamp")

INTEGER_TEXT = r"^-?[0-9]+$"
DIGITS_TEXT = r"^[0-9]+$"


#: The last millisecond of the year 9999.
LAST_MS = 253_402_300_799_999


def is_one_object(text: Column) -> Column:
    """True when ``text`` starts as an object and nothing but space follows its end."""
    # A second element after the text shows that the array does not end within it.
    return text.rlike(r"^\s*\{") & (F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2)


def looks_like_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is one JSON object that ``parsed`` (its from_json) read cleanly."""
    return F.coalesce(
        is_one_object(text) & parsed.isNotNull() & parsed[CORRUPT].isNull(),
        F.lit(False),
    )


def read_object(text: Column, schema: str) -> Column:
    """``text`` read as the first of two array elements; see :func:`is_object`.

    So one parse gives the object's fields and shows whether anything follows its end.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), f"ARRAY<STRUCT<{schema}>>", OBJECT_OPTIONS)


def is_object(text: Column, read: Column) -> Column:
    """True when ``text`` is one JSON object and nothing else; ``read`` is its :func:`read_object`."""
    return F.coalesce(text.rlike(r"^\s*\{") & (F.size(read) == 2), F.lit(False))


def _is_long_text(text: Column, pattern: str) -> Column:
    return F.coalesce(text.rlike(pattern) & text.try_cast("bigint").isNotNull(), F.lit(False))


def decode_clicks(messages: DataFrame) -> DataFrame:
    """Add the decoded click fields and a ``reason`` column (null for valid records).

    Keeps every input column.  Added: ``user_id``, ``channel_id`` and the other
    payload fields as text, ``count``, ``event_ms``, ``entry_time``, ``leave_time``
    as bigint and ``reason``.
    """
    df = messages.withColumn("_envs", read_object(F.col("value"), ENVELOPE_SCHEMA))
    env = F.get("_envs", F.lit(0))
    df = df.withColumn("_clicks", read_object(env["message"], CLICK_SCHEMA))
    click = F.get("_clicks", F.lit(0))

    env_ok = is_object(F.col("value"), F.col("_envs"))
    msg_ok = is_object(env["message"], F.col("_clicks"))
    count_ok = _is_long_text(env["count"], INTEGER_TEXT)
    ts_ok = _is_long_text(env["timestamp"], DIGITS_TEXT) & (env["timestamp"].try_cast("bigint") <= LAST_MS)

    reason = (
        F.when(~env_ok, "not_object")
        .when(~msg_ok, "bad_message")
        .when(click["userID"].isNull(), "no_user")
        .when(click["channelID"].isNull(), "no_channel")
        .when(~count_ok, "bad_count")
        .when(~ts_ok, "bad_timestamp")
    )
    fields = {name: click[wire] for wire, name in CLICK_FIELDS}
    for name in ("entry_time", "leave_time"):
        fields[name] = fields[name].try_cast("bigint")
    fields["count"] = env["count"].try_cast("bigint")
    fields["event_ms"] = env["timestamp"].try_cast("bigint")
    fields["reason"] = reason
    return count_decoded(df.withColumns(fields).drop("_envs", "_clicks"), "clicks")


def click_rejects(messages: DataFrame) -> DataFrame:
    """Rejected records: ``partition, offset, reason, value`` (copies not removed)."""
    return (decode_clicks(messages)
            .where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", "value"))


def valid_clicks(messages: DataFrame, wide: bool = False, strict: bool = False) -> DataFrame:
    """Valid click records with the columns the click operators use.

    ``arrival_us`` is the broker time in microseconds; with ``partition`` and
    ``offset`` it orders records by arrival.  Copies (same partition and offset)
    are still present; the flag operators drop them on the way.  With ``strict``
    the job fails on the first unusable record instead of skipping it.
    """
    decoded = decode_clicks(messages)
    if strict:
        decoded = fail_on_rejects(decoded, "click")
    df = decoded.where(F.col("reason").isNull())
    cols = [
        "partition", "offset",
        F.unix_micros(F.col("broker_ts")).alias("arrival_us"),
        "user_id", "channel_id", "count", "event_ms",
    ]
    if wide:
        cols += [name for _, name in CLICK_FIELDS if name not in ("user_id", "channel_id")]
    return df.select(*cols)


def address(country: Column, province: Column, city: Column) -> Column:
    """Country, province and city run together; a missing part is written ``null``."""
    return F.concat(*[F.coalesce(c, F.lit("null")) for c in (country, province, city)])


def with_period_keys(df: DataFrame, ms: str = "event_ms") -> DataFrame:
    """Add ``hour``, ``day`` and ``month`` keys (UTC) of an epoch-ms column."""
    c = F.col(ms)
    return df.withColumns({"hour": hour_key(c), "day": day_key(c), "month": month_key(c)})
