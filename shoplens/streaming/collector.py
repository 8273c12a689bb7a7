"""The click collector as a stream: posted bodies in, envelopes on the click topic.

Bodies are not validated; each is wrapped as ``{"count": 1, "message": <body as a
JSON string>, "timestamp": "<receive time in epoch ms>"}`` and published without
a message key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.clicks import click_rejects, valid_clicks
from shoplens.operators.channel_metrics import METRIC_KEYS, period_metrics
from shoplens.operators.visitor_flags import visitor_flags
from shoplens.session import job_dir
from shoplens.sources.tables import CLICK_POSTS, write_parquet, write_quarantine
from shoplens.sources.topics import CLICK_TOPIC_SCHEMA, POST_SCHEMA, Topic, publish, read_topic, \
    read_topic_stream
from shoplens.streaming.clicks import input_topic
from shoplens.streaming.pace import TO_THE_END, Pace, finish, start


def envelopes(posts: DataFrame) -> DataFrame:
    """Wrap each posted body in an envelope with count 1 and its receive time."""
    received_ms = F.unix_millis(F.col("received_at"))
    envelope = F.to_json(F.struct(
        F.lit(1).alias("count"),
        F.col("body").alias("message"),
        received_ms.cast("string").alias("timestamp")))
    return posts.select("request_id", envelope.alias("envelope"),
                        received_ms.alias("received_ms"))


def as_topic_records(collected: DataFrame) -> DataFrame:
    """Envelopes with the columns of a file-backed click topic of one partition.

    Request ids are unique and rise with arrival, so they serve as offsets.
    """
    return collected.select(F.lit(0).alias("partition"), F.col("request_id").alias("offset"),
                            F.timestamp_millis("received_ms").alias("broker_ts"),
                            F.col("envelope").alias("value"))


def click_collect(spark: SparkSession, data_dir: str, source: Topic | None = None,
                  topic: Topic | None = None, root: str | None = None,
                  pace: Pace = TO_THE_END) -> DataFrame:
    """Read posted click bodies as they arrive and publish their envelopes.

    Without a Kafka topic the envelopes go to a Parquet folder, which the click jobs
    read as their topic; returns the published rows.
    """
    source = source or input_topic(data_dir, CLICK_POSTS)
    root = root or job_dir(spark, "click_collect")
    topic = topic or Topic(os.path.join(root, "click_topic"))
    out = envelopes(read_topic_stream(spark, source, POST_SCHEMA, pace.at_most))
    checkpoint = os.path.join(root, "checkpoints", "collect")
    if topic.is_kafka:
        finish(pace, start(out.select(F.col("envelope").alias("value")), checkpoint, pace,
                           each_batch=lambda batch, _: publish(batch, topic)))
        return out
    records = as_topic_records(out)
    finish(pace, start(records, checkpoint, pace, folder=topic.path))
    return spark.read.schema(records.schema).parquet(topic.path).select(
        F.col("offset").alias("request_id"), F.col("value").alias("envelope"),
        F.unix_millis("broker_ts").alias("received_ms"))


def posts_to_channel_report(spark: SparkSession, data_dir: str, topic: Topic | None = None) -> DataFrame:
    """The whole click path: posted bodies to the click topic, and from there to the report.

    Page views and unique, new and returning visitors per channel and hour, day and month of
    the receive time.  Every body is published; invalid clicks are quarantined when read.
    """
    root = job_dir(spark, "posts_to_channel_report")
    topic = topic or Topic(os.path.join(root, "click_topic"))
    click_collect(spark, data_dir, topic=topic, root=root)
    messages = read_topic(spark, topic, CLICK_TOPIC_SCHEMA)
    write_quarantine(click_rejects(messages), os.path.join(root, "rejects"))
    report = period_metrics(visitor_flags(valid_clicks(messages), order="event"))
    return write_parquet(report.select(*METRIC_KEYS, "pv", "uv", "new_count", "old_count"),
                         os.path.join(root, "report"))
