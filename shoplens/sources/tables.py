"""Reading the input tables and writing result tables.

Every input is a Parquet table ``<data_dir>/<name>.parquet``.  Readers return
lazy DataFrames so that Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CLICK_TOPIC = "click_messages"
CLICK_POSTS = "click_posts"
CHANGE_TOPIC = "change_messages"
BINLOG = "binlog_entries"
ORDER_ROWS = "order_rows"
VISIT_HISTORY = "visit_history"
REPLICA_CELLS = "replica_cells"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               min_partitions: int | None = None) -> DataFrame:
    """Read one input table by name from a data folder.

    A table that scans as a single split (one small file) would be decoded by a
    single task, so its rows are spread round-robin first.  All other tables keep
    their splits.  ``min_partitions`` asks for as many in any case.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    splits = df.rdd.getNumPartitions()
    if splits < (min_partitions or 2):
        df = df.repartition(min_partitions or spark.sparkContext.defaultParallelism)
    return df


def _read_back(df: DataFrame, path: str) -> DataFrame:
    # The schema is given so that an empty result reads back as an empty table.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return a DataFrame reading it back.

    The folder must not exist yet: results go to a fresh folder per run and
    nothing already stored is ever replaced.  Reading back cuts the lineage, so
    later steps start from stored files and a lost executor never forces a
    recomputation of the whole job.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return _read_back(df, path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and the file system it lies on."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_writes(spark: SparkSession, folder: str, each_below: bool = False) -> list[str]:
    """The folder that :func:`write_once` completed for ``folder``, or none.

    With ``each_below``, those of all folders directly in ``folder``.
    """
    pattern, fs = file_system(spark, os.path.join(folder, "*" if each_below else "", "_complete-*"))
    first = {}
    for status in fs.globStatus(pattern) or []:
        marker = status.getPath()
        parent = marker.getParent().toString()
        first.setdefault(parent, f"{parent}/{marker.getName().removeprefix('_complete-')}")
    return list(first.values())


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a deterministic result for one batch id, at most once.

    Every attempt writes to a folder of its own below ``path`` and, when it is complete,
    leaves an empty marker file with that folder's name.  Readers open only the folder
    that :func:`complete_writes` names, so files of an attempt that broke off never
    count, and a replayed batch keeps what is stored.
    """
    spark = df.sparkSession
    if not complete_writes(spark, path):
        attempt = f"attempt-{uuid.uuid4().hex}"
        write_parquet(df, os.path.join(path, attempt), partition_by)
        marker, fs = file_system(spark, os.path.join(path, f"_complete-{attempt}"))
        fs.create(marker).close()
    return _read_back(df, complete_writes(spark, path)[0])


def write_quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Store rejected records with their reason in a quarantine table."""
    return write_parquet(rejects, path, partition_by=["reason"])
