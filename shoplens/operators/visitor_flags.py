"""New-visitor flags per user and channel, and the stored last-visit history.

A click is *new* when its user has no earlier visit to the channel, and new in an
hour, day or month when its period is later than the previous visit's.  Summed
per channel and period, a period flag counts each visitor once, which keeps
unique visitors additive across batches and micro-batches.

"Previous" depends on the order: by event time (``timestamp``, then arrival) the
flags equal first-visit-in-period; by arrival order they reproduce a streaming
job that compares each click with the last click it saw for the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.clicks import LAST_MS
from shoplens.functions.periods import hour_id, day_id, month_id
from shoplens.operators.ordered import with_previous, drop_copies, split_bucket

PAIR = ["user_id", "channel_id"]
ARRIVAL_ORDER = ["arrival_us", "partition", "offset"]
EVENT_ORDER = ["event_ms", "arrival_us", "partition", "offset"]
FLAGS = ["is_new", "is_hour_new", "is_day_new", "is_month_new"]

# A stored visit: the history's columns and when the click arrived.
VISIT_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("row_key", "user_id", "channel_id", "last_visited")]
    + [T.StructField("arrival_us", T.LongType()), T.StructField("partition", T.IntegerType()),
       T.StructField("offset", T.LongType())])

# Width of the time pieces a (user, channel) history is cut into; see
# ``operators.ordered``.  Smaller pieces spread a hot pair over more tasks; a pair
# with a few clicks per piece adds about one summary row per click whatever the
# width, so one minute costs ordinary pairs nothing and caps a hot pair's piece at
# one minute of its traffic.
DEFAULT_SPLIT_MS = 60_000


def stored_visits(history: DataFrame) -> DataFrame:
    """Usable rows of a stored history table: ``user_id, channel_id, event_ms``.

    Only digit ``last_visited`` values count; blank, null or other text means no
    stored visit.  Digits beyond the year 9999 count as its last millisecond.  If several
    rows name the same pair, the latest visit wins.
    """
    digits = F.col("last_visited")
    ms = F.least(F.coalesce(digits.try_cast("bigint"), F.lit(LAST_MS)), F.lit(LAST_MS))
    return (history
            .where(F.col("user_id").isNotNull() & F.col("channel_id").isNotNull()
                   & digits.rlike(r"^[0-9]+$"))
            .groupBy(*PAIR)
            .agg(F.max(ms).alias("event_ms")))


def visitor_flags(clicks: DataFrame, order: str = "event", stored: DataFrame | None = None,
                  split_ms: int = DEFAULT_SPLIT_MS) -> DataFrame:
    """Add the four visitor flags to valid clicks and drop record copies.

    ``clicks`` needs ``partition, offset, arrival_us, user_id, channel_id,
    event_ms``; other columns are carried along.  ``order`` is ``"event"`` or
    ``"arrival"``.  ``stored`` (``user_id, channel_id, event_ms``, see
    :func:`stored_visits`) supplies the previous visit of a pair's first click.
    """
    if order == "event":
        ordering, split = EVENT_ORDER, split_bucket("event_ms", split_ms)
    elif order == "arrival":
        ordering, split = ARRIVAL_ORDER, split_bucket("arrival_us", split_ms * 1000)
    else:
        raise ValueError(f"unknown order {order!r}")

    initial = None
    if stored is not None:
        initial = stored.select(*PAIR, F.lit(None).cast("int").alias("partition"),
                                F.lit(None).cast("bigint").alias("offset"), "event_ms")

    df = with_previous(clicks.withColumn("_split", split), PAIR, ordering,
                       ["partition", "offset", "event_ms"], "_split", initial=initial)
    df = drop_copies(df)

    ms, prev = F.col("event_ms"), F.col("_prev.event_ms")
    first = F.col("_prev").isNull()

    def later(period) -> F.Column:
        return F.when(first | (period(ms) > period(prev)), 1).otherwise(0)

    return (df.withColumns({
        "is_new": F.when(first, 1).otherwise(0),
        "is_hour_new": later(hour_id),
        "is_day_new": later(day_id),
        "is_month_new": later(month_id),
    }).drop("_prev", "_split"))


def dedupe_records(clicks: DataFrame) -> DataFrame:
    """One row per (partition, offset); copies are identical, so any one is kept."""
    return clicks.dropDuplicates(["partition", "offset"])


def last_visits(clicks: DataFrame) -> DataFrame:
    """Per pair: the timestamp of the last click to arrive and the record count.

    A plain aggregation (partial per task, then merged), so a hot pair never
    gathers its rows in one place.
    """
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    return (dedupe_records(clicks.select(*PAIR, "event_ms", *ARRIVAL_ORDER))
            .groupBy(*PAIR)
            .agg(F.max_by("event_ms", arrival).alias("last_visited_ms"),
                 F.count(F.lit(1)).alias("clicks")))


def first_visits(clicks: DataFrame) -> DataFrame:
    """Per pair: the timestamp of the first click to arrive (copies are harmless)."""
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    return (clicks.groupBy(*PAIR)
            .agg(F.min_by("event_ms", arrival).alias("event_ms")))


def visits_of(clicks: DataFrame) -> DataFrame:
    """Clicks as rows of a visit table."""
    return clicks.select(F.concat_ws(":", "user_id", "channel_id").alias("row_key"), "user_id", "channel_id",
                         F.col("event_ms").cast("string").alias("last_visited"), *ARRIVAL_ORDER)


def last_to_arrive(visits: DataFrame, group: list[str]) -> DataFrame:
    """Per group the visit that arrived last; stored visits without an arrival come first."""
    rest = [c for c in VISIT_SCHEMA.names if c not in group]
    whole = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], *[F.col(c) for c in rest if c not in ARRIVAL_ORDER])
    return visits.groupBy(*group).agg(F.max(whole).alias("_last")).select(
        *group, *[F.col(f"_last.{c}").alias(c) for c in rest])


def stored_as_visits(history: DataFrame) -> DataFrame:
    """Rows of a stored history as a visit table, before anything that arrives."""
    return history.select("row_key", "user_id", "channel_id", "last_visited",
                          *[F.lit(None).cast(VISIT_SCHEMA[c].dataType).alias(c) for c in ARRIVAL_ORDER])
