"""Who visits: page views and unique visitors by place, network, source and browser."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.periods import HOUR_MS, day_id, day_key, hour_id, hour_key, month_id, month_key
from shoplens.operators.visitor_flags import dedupe_records
from shoplens.session import job_dir
from shoplens.sources.keyed_store import KeyedStore
from shoplens.sources.ledger import BatchLedger, accumulate, current_totals
from shoplens.sources.topics import Topic
from shoplens.streaming.batches import ReadOffsets
from shoplens.streaming.clicks import click_stream, input_topic, quarantine_stream
from shoplens.streaming.pace import TO_THE_END, Pace, finish, start

# Dimensions by their names in a click, and the columns that hold them.
DIMENSIONS = {"country": "country", "province": "province", "city": "city", "network": "network",
              "source": "source", "browserType": "browser_type"}
# Grains with the number and the key of a time's period.
PERIODS = [("hour", hour_id, hour_key), ("day", day_id, day_key), ("month", month_id, month_key)]
AUDIENCE = ["dimension", "item", "grain", "period"]
VISIT = ["user_id", "hour_ms", *DIMENSIONS.values()]
SEEN = ", ".join(f"{c} {'long' if c == 'hour_ms' else 'string'}" for c in VISIT)


def visits_by_hour(clicks: DataFrame) -> DataFrame:
    """Page views per user, hour and items of all dimensions: at most one row per click.

    Items are without case and edge spaces; an empty one stands for missing and blank text.
    """
    items = {c: F.coalesce(F.trim(F.lower(c)), F.lit("")) for c in DIMENSIONS.values()}
    hour = F.col("event_ms") - F.pmod("event_ms", F.lit(HOUR_MS))
    return (clicks.select("user_id", hour.alias("hour_ms"), *[t.alias(c) for c, t in items.items()], "count")
            .groupBy(*VISIT).agg(F.sum("count").alias("pv")))


def audience(visits: DataFrame) -> DataFrame:
    """Page views and new visitors per dimension, item, grain and period.

    Visits without ``pv`` are those of earlier micro-batches: their users are not new.  A period's
    new visitors are the users seen there by now, less those seen there before.  Each counts in the
    hour of their first visit in the period, so users meet once for all grains, and days and months
    are sums of hours.
    """
    items = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(c).alias("item"))
                      for name, c in DIMENSIONS.items()])
    ms = F.col("hour_ms")
    user = Window.partitionBy("dimension", "item", "user_id").orderBy("hour_ms")
    known = F.when(F.col("pv").isNull(), ms)
    by_user = visits.select("user_id", "hour_ms", "pv", F.inline(items)).withColumns({
        "_seen": F.lag("hour_ms").over(user),
        "_known": F.max(known).over(user.rowsBetween(Window.unboundedPreceding, -1))})

    def new_visitors(period: Callable[[Column], Column]) -> Column:
        first = F.coalesce(period(ms) > period(F.col("_seen")), F.lit(True))
        first_known = F.coalesce(period(known) > period(F.col("_known")), known.isNotNull())
        return F.count_if(first) - F.count_if(first_known)

    by_hour = by_user.groupBy("dimension", "item", "hour_ms").agg(
        F.sum("pv").alias("pv"), *[new_visitors(period).alias(grain) for grain, period, _ in PERIODS])
    periods = F.array(*[F.struct(F.lit(grain).alias("grain"), key(ms).alias("period"), F.col(grain).alias("uv"))
                        for grain, _, key in PERIODS])
    return (by_hour.select("dimension", "item", "pv", F.inline(periods)).groupBy(*AUDIENCE)
            .agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv")).where("pv is not null"))


def audience_stream(spark: SparkSession, data_dir: str, topic: Topic | None = None,
                    root: str | None = None, pace: Pace = TO_THE_END) -> DataFrame:
    """Keep page views and unique visitors of every dimension current from one click stream.

    Totals are stored after each micro-batch.  A user counts as a visitor of an item and period
    if no earlier micro-batch saw them there, so neither the cut into micro-batches nor late
    clicks, replays and restarts change the result.  Invalid records go to a quarantine table.
    """
    topic = topic or input_topic(data_dir)
    root = root or job_dir(spark, "audience")
    read = ReadOffsets(spark, root)
    totals = BatchLedger(spark, os.path.join(root, "totals"))
    visitors = KeyedStore(spark, os.path.join(root, "visitors"), ["user_id"],
                          spark.createDataFrame([], SEEN).schema)

    def work(batch: DataFrame, batch_id: int) -> None:
        if read.is_done(batch_id):
            return
        batch = batch.persist()
        views = visits_by_hour(dedupe_records(read.new_records(batch))).persist()
        known = visitors.matching(views).withColumn("pv", F.lit(None).cast("long"))
        # The totals come first: a replay finds them done, whatever became of the visitors.
        accumulate(totals, batch_id, audience(views.unionByName(known)), AUDIENCE, ["pv", "uv"])
        visitors.apply(batch_id, views, lambda rows, keys: rows.dropDuplicates([*keys, *VISIT[1:]]))
        read.done(batch_id, batch)
        views.unpersist()
        batch.unpersist()

    clicks = start(click_stream(spark, topic, pace, wide=True), os.path.join(root, "checkpoints", "clicks"), pace,
                   each_batch=work)
    finish(pace, quarantine_stream(spark, topic, root, pace), clicks)
    return current_totals(totals).withColumn("item", F.when(F.col("item") != "", F.col("item")))
