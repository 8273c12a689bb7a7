"""Tumbling event-time windows and late clicks, as batch operators.

Under a zero-delay watermark a click is late when its window has already closed:
its window's last millisecond is at or before the largest timestamp among the
valid clicks that arrived before it.  That "largest earlier timestamp" is a
running maximum over the whole arrival order.  Computing it with a window without
partitioning would pull all clicks into one task, so the arrival order is cut
into short time ranges: a running max inside each range (one window per range),
plus the maximum of all earlier ranges.  That carried maximum is itself a prefix
maximum over one row per range, computed in blocks of ranges, so no task sees
more than one block of range summaries or one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.ordered import split_bucket
from shoplens.operators.visitor_flags import ARRIVAL_ORDER

WINDOW_MS = 3000
DEFAULT_RANGE_MS = 1000
RANGES_PER_BLOCK = 4096


def _before(order: str) -> Window:
    return Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def carried_maximum(maxima: DataFrame, block: int = RANGES_PER_BLOCK) -> DataFrame:
    """For ``_range, _m`` rows (one per range), the max of ``_m`` over earlier ranges.

    A two-level prefix maximum: inside blocks of ``block`` consecutive ranges
    (a window per block), and over the block maxima (one row per block).
    """
    blocks = maxima.withColumn("_block", F.floor(F.col("_range") / F.lit(block)))
    inside = blocks.withColumn("_in_block", F.max("_m").over(
        Window.partitionBy("_block").orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)))
    earlier_blocks = (blocks.groupBy("_block").agg(F.max("_m").alias("_bm"))
                      .select("_block", F.max("_bm").over(_before("_block")).alias("_bb")))
    return (inside.join(earlier_blocks, "_block", "left")
            .select("_range", F.greatest("_in_block", "_bb").alias("_carried")))


def with_watermark(clicks: DataFrame, range_ms: int = DEFAULT_RANGE_MS,
                   block: int = RANGES_PER_BLOCK) -> DataFrame:
    """Add ``watermark_ms``: the largest timestamp of earlier-arrived clicks.

    Copies of a record (same partition and offset) are dropped on the way; they
    tie on the arrival order and so sit next to each other inside a range.
    """
    df = clicks.withColumn("_range", split_bucket("arrival_us", range_ms * 1000)) \
        .where(F.col("_range").isNotNull())
    spread = df.repartition("_range")
    ordered = Window.partitionBy("_range").orderBy(*ARRIVAL_ORDER)
    within = spread.withColumns({
        "_before": F.max("event_ms").over(
            ordered.rowsBetween(Window.unboundedPreceding, -1)),
        "_prev_id": F.lag(F.struct("partition", "offset")).over(ordered),
    })
    # The max is taken over whole rows (event time first) so that this branch reads
    # the same columns as the window above and both share one shuffle.
    whole_row = F.struct("event_ms", *[c for c in df.columns if c != "event_ms"])
    maxima = spread.groupBy("_range").agg(F.max(whole_row)["event_ms"].alias("_m"))
    carried = carried_maximum(maxima, block)
    copy = F.coalesce((F.col("_prev_id.partition") == F.col("partition"))
                      & (F.col("_prev_id.offset") == F.col("offset")), F.lit(False))
    return (within.join(carried, "_range", "left")
            .where(~copy)
            .withColumn("watermark_ms", F.greatest("_before", "_carried"))
            .drop("_range", "_before", "_carried", "_prev_id"))


def window_start(ms: F.Column, width: int = WINDOW_MS) -> F.Column:
    return ms - F.pmod(ms, F.lit(width))


def mark_late(clicks: DataFrame, width: int = WINDOW_MS, range_ms: int = DEFAULT_RANGE_MS,
              block: int = RANGES_PER_BLOCK) -> DataFrame:
    """Add ``window_start``, ``watermark_ms`` and ``is_late`` to valid clicks."""
    df = with_watermark(clicks, range_ms, block).withColumn("window_start",
                                                     window_start(F.col("event_ms"), width))
    late = F.coalesce(F.col("window_start") + F.lit(width - 1) <= F.col("watermark_ms"),
                      F.lit(False))
    return df.withColumn("is_late", late)
