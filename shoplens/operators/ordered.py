"""Previous-row lookups in a per-key order, split so that no key needs one task.

``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one task.  A
key that holds a large share of the data (a crawler account, one hot channel)
would then be a single straggler.  :func:`with_previous` instead partitions by
``(key, split)``, where ``split`` is a coarse bucket that never decreases along
the order (for example the minute of the ordering time).  Inside a piece ``lag``
finds the previous row; for the first row of each piece the previous row is the
last row of the key's preceding piece, found from a small per-piece summary.
:func:`running` splits running totals in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.metrics import shared


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  split: str, prev_col: str = "_prev",
                  initial: DataFrame | None = None) -> DataFrame:
    """Add ``prev_col``: a struct of the ``carry`` columns of the previous row.

    ``keys`` must be non-null.  ``order`` must be a total order within a key
    (rows tying on every order column are treated as copies of one record and end
    up next to each other).  ``split`` must not decrease along ``order``.
    The first row of each key gets the key's row of ``initial`` (``keys`` plus the
    ``carry`` columns, at most one row per key), or null without one.
    """
    pieces = keys + [split]
    # Stating the non-null keys here keeps the window side and the summary side of
    # the join below identical (Catalyst would infer the filter for one side only),
    # so the one shuffle by (key, split) is shared by both.
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    spread = df.repartition(*pieces)
    carry_struct = F.struct(*[F.col(c) for c in carry])
    order_struct = F.struct(*[F.col(c) for c in order])

    within = spread.withColumn(
        prev_col, F.lag(carry_struct).over(Window.partitionBy(*pieces).orderBy(*order)))

    # Last row of every piece; one row per (key, split), so the window over a key
    # below sees at most (time span / split width) rows even for the hottest key.
    # The whole row is kept, so both branches read the same columns of ``spread``
    # and share its shuffle instead of each planning (and decoding) its own.
    whole_row = F.struct(*[F.col(c) for c in df.columns])
    last = (spread.groupBy(*pieces)
            .agg(F.max_by(whole_row, order_struct).alias("_row"))
            .select(*pieces, F.struct(*[F.col(f"_row.{c}").alias(c) for c in carry])
                    .alias("_last")))
    carry_in = last.select(
        *pieces,
        F.lag("_last").over(Window.partitionBy(*keys).orderBy(split)).alias("_carry_in"))

    if initial is not None:
        # Stored state only matters for the first piece of a key, so it is joined
        # to the small piece summary rather than to the rows.
        start = initial.select(*keys, F.struct(*[F.col(c) for c in carry]).alias("_init"))
        carry_in = (carry_in.join(start, keys, "left")
                    .withColumn("_carry_in", F.coalesce("_carry_in", "_init"))
                    .drop("_init"))

    joined = within.join(carry_in, pieces, "left")
    return (joined
            .withColumn(prev_col, F.coalesce(F.col(prev_col), F.col("_carry_in")))
            .drop("_carry_in"))


def running(df: DataFrame, keys: list[str], order: list[str], split: str,
            totals: dict[str, tuple[Callable[[str], Column], Callable[[Column, Column], Column], str]]) \
        -> DataFrame:
    """Add running totals over each key's rows in ``order``, the row itself included.

    ``totals`` maps a new column to :data:`LATEST` or :data:`SUM` and the column it runs over.
    ``order`` and ``split`` are as for :func:`with_previous`, and a key is split in the same way: a
    total within the piece is combined with that of the key's earlier pieces.
    """
    pieces = keys + [split]
    spread = shared(df, "running").repartition(*pieces)
    here = Window.partitionBy(*pieces).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy(split).rowsBetween(Window.unboundedPreceding, -1)
    within = spread.withColumns({name: total(col).over(here) for name, (total, _, col) in totals.items()})
    sums = spread.groupBy(*pieces).agg(*[total(col).alias(name) for name, (total, _, col) in totals.items()])
    carried = sums.select(*pieces, *[total(name).over(before).alias(f"_before_{name}")
                                     for name, (total, _, _) in totals.items()])
    return within.join(carried, pieces, "left").withColumns({
        name: F.coalesce(both(F.col(name), F.col(f"_before_{name}")), name, f"_before_{name}")
        for name, (_, both, _) in totals.items()}).drop(*[f"_before_{name}" for name in totals])


#: The latest value that isn't null, of a column whose values rise along the order.
LATEST = (F.max, F.greatest)
SUM = (F.sum, lambda a, b: a + b)


def drop_copies(df: DataFrame, prev_col: str = "_prev",
                identity: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Drop rows whose previous row (from :func:`with_previous`) is the same record.

    Copies of one record tie on the whole order, so they sit next to each other
    and every copy after the first sees its twin as the previous row.
    """
    same = None
    for c in identity:
        cond = F.col(f"{prev_col}.{c}") == F.col(c)
        same = cond if same is None else (same & cond)
    return df.where(~F.coalesce(same, F.lit(False)))


def split_bucket(time_col: str, width: int) -> F.Column:
    """Bucket number of a time column for :func:`with_previous` splits."""
    return F.floor(F.col(time_col) / F.lit(width))
