"""Turning decoded binlog entries into change records.

Transaction markers and entries of tables outside the subscription pattern are
dropped; every row image of a kept entry becomes one change record (before-image
for DELETE, after-image otherwise), keyed by database, table and row key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROW_DATA = "ROWDATA"
MAX_RANK_BUCKETS = 1024


def global_dense_rank(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: the dense rank (from 1) of ``col`` over the whole DataFrame.

    A window without partitioning would move every row to one task.  Instead the
    distinct values are cut into at most ``MAX_RANK_BUCKETS`` value ranges: ranks
    inside a range come from a window per range, and each range's starting rank
    from a running sum over the (at most 1024) range sizes.
    """
    bounds = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if bounds is None or bounds.lo is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    width = max(1, math.ceil((bounds.hi - bounds.lo + 1) / MAX_RANK_BUCKETS))
    values = (df.select(col).where(F.col(col).isNotNull()).distinct()
              .withColumn("_bucket", F.floor((F.col(col) - F.lit(bounds.lo)) / F.lit(width))))
    inner = values.withColumn(
        "_inner", F.row_number().over(Window.partitionBy("_bucket").orderBy(col)))
    sizes = values.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most MAX_RANK_BUCKETS rows: safe to rank in one task and to broadcast.
    starts = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"))
    ranks = (inner.join(F.broadcast(starts), "_bucket")
             .select(col, (F.col("_start") + F.col("_inner")).cast("int").alias(out)))
    return df.join(ranks, col, "left")


def change_records(entries: DataFrame, pattern: str = ".*") -> DataFrame:
    """One change record per changed row of the kept entries.

    Returns ``log_file_name, log_file_offset, row_index, key, value`` where
    ``value`` is the change JSON and ``key`` identifies database, table and row
    key, so that all changes of one row share a key (and a topic partition).
    """
    ranked = global_dense_rank(entries, "poll_seq", "empty_count")
    name = F.concat(F.col("db_name"), F.lit("."), F.col("table_name"))
    kept = ranked.where((F.col("entry_type") == ROW_DATA)
                        & name.rlike(f"^(?:{pattern})$"))
    rows = kept.select("*", F.posexplode("rows").alias("row_index", "image"))
    image = F.when(F.col("event_type") == "DELETE", F.col("image.before")) \
        .otherwise(F.col("image.after"))
    columns = F.transform(image, lambda c: F.struct(
        c["name"].alias("columnName"), c["value"].alias("columnValue"),
        c["updated"].alias("isValid")))
    first_value = F.try_element_at(image, F.lit(1))["value"]
    value = F.to_json(F.struct(
        F.col("empty_count").cast("bigint").alias("emptyCount"),
        F.col("log_file_name").alias("logFileName"),
        F.col("log_file_offset").alias("logFileOffset"),
        F.col("db_name").alias("dbName"),
        F.col("table_name").alias("tableName"),
        F.col("event_type").alias("eventType"),
        F.col("execute_ms").alias("timestamp"),
        columns.alias("columnValueList")), {"ignoreNullFields": "false"})
    key = F.to_json(F.struct(F.col("db_name").alias("db"), F.col("table_name").alias("table"),
                             first_value.alias("key")), {"ignoreNullFields": "false"})
    return rows.select("log_file_name", "log_file_offset",
                       F.col("row_index").cast("int").alias("row_index"),
                       key.alias("key"), value.alias("value"))
