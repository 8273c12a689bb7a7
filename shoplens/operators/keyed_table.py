"""Keyed tables: upsert, delete and lookup-with-default as joins.

A keyed result table (visitor history, channel totals, replica rows) is updated
with set operations on its keys instead of one read and one write per row: an upsert
is a union and one aggregation per key, a delete an anti join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(current: DataFrame, updates: DataFrame, keys: list[str], merge_cells: bool = False,
           order: str | None = None) -> DataFrame:
    """Replace or add rows of ``current`` by key; one row per key remains.

    If several updates have a key, the one with the greatest ``order`` counts, a column of
    ``updates`` (without it, or between ties, the greatest values).  With ``merge_cells`` a
    row keeps the columns that its updates leave null.
    """
    values = [c for c in current.columns if c not in keys]
    rank = F.col(order) if order else F.lit(0)
    new = updates.select(*current.columns, rank.alias("_order"), F.lit(1).alias("_new"))
    both = new.unionByName(current.withColumns({"_order": F.lit(None).cast(new.schema["_order"].dataType),
                                                "_new": F.lit(0)}))
    if merge_cells:
        return both.groupBy(*keys).agg(*[
            F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("_new", "_order", c))).alias(c)
            for c in values]).select(*current.columns)
    last = F.max(F.struct("_new", "_order", *values))
    return both.groupBy(*keys).agg(last.alias("_last")).select(
        *[F.col(c) if c in keys else F.col(f"_last.{c}").alias(c) for c in current.columns])


def delete(current: DataFrame, removed: DataFrame, keys: list[str]) -> DataFrame:
    """Drop the rows of ``current`` whose key appears in ``removed``."""
    return current.join(removed.select(*keys), keys, "left_anti")


def lookup(rows: DataFrame, table: DataFrame, keys: list[str], column: str,
           default: Column | str | None = None, alias: str | None = None) -> DataFrame:
    """Add ``table.column`` to ``rows`` by key, ``default`` where the key is absent.

    ``table`` must hold at most one row per key; the join is a left join, so
    every input row is kept exactly once.
    """
    name = alias or column
    fetched = table.select(*keys, F.col(column).alias(f"_found_{name}"))
    out = rows.join(fetched, keys, "left")
    fill = F.lit(default) if not isinstance(default, Column) else default
    return out.withColumn(name, F.coalesce(F.col(f"_found_{name}"), fill)) \
        .drop(f"_found_{name}")
