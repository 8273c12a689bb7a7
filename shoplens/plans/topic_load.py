"""Loading a growing topic into an archive, run by run.

Every run stores what it read and then the next offset of each partition, both under the
run's number.  A run that stops halfway left no offsets: the next one finds its number free,
keeps the records that are complete, and stores the offsets that belong to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.ledger import BatchLedger
from shoplens.sources.tables import complete_writes, write_once
from shoplens.sources.topics import CLICK_TOPIC_SCHEMA, Topic, read_topic


def next_offsets(ledger: BatchLedger) -> dict[int, int]:
    """The next offset to read of each partition, as the last run stored them."""
    runs = ledger.applied()
    return {r.partition: r.next for r in ledger.read("offsets", runs[-1]).collect()} if runs else {}


def load_new_records(spark: SparkSession, topic: Topic, root: str) -> int:
    """Add the topic's records that no earlier run in ``root`` read; returns their number.

    Copies with equal partition and offset land once.  Values are stored as they are.
    """
    ledger = BatchLedger(spark, root)
    starts, run = next_offsets(ledger), len(ledger.applied())
    new = read_topic(spark, topic, CLICK_TOPIC_SCHEMA, starts=starts).dropDuplicates(["partition", "offset"])
    loaded = write_once(new, ledger.batch_path("archive", run))
    counts = loaded.groupBy("partition").agg(F.max("offset").alias("last"), F.count("*").alias("n")).collect()
    after = starts | {r.partition: r.last + 1 for r in counts}      # one entry per partition
    write_once(spark.createDataFrame(list(after.items()), "partition int, next long"),
               ledger.batch_path("offsets", run))
    ledger.record(run)
    return sum(r.n for r in counts)


def archived_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record that the runs in ``root`` loaded."""
    runs = complete_writes(spark, os.path.join(root, "archive"), each_below=True)
    return spark.read.schema(CLICK_TOPIC_SCHEMA).parquet(*runs)
