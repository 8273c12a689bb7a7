"""Hand-checked change-log folding, order decoding and payment rollups."""

from __future__ import annotations

import json
from shoplens.operators.binlog import global_dense_rank
from tests.builders import change, change_table

I, U, D = "INSERT", "UPDATE", "DELETE"
FOLD_CASE = [  # event, (id, changed), (name, changed), (price, changed)
    (I, ("1", True), ("a", True), ("888.0", True)),
    (U, ("1", False), ("zzz", False), ("820.0", True)),
    (I, ("2", True), ("b", True), ("900.0", True)),
    (D, ("2", False), ("b", False), ("900.0", False)),
    (U, ("2", False), ("b", False), ("870.0", True)),
    (I, ("3", True), ("c", True), ("10.0", True)),
    (D, ("3", False), ("c", False), ("10.0", False)),
    (I, ("3", False), ("d", False), ("11.0", False)),
    (U, ("1", False), ("a", False), ("1.0", False)),
    (I, ("4", True), ("e", True), ("5.0", True)),
    (D, ("4", False), ("e", False), ("5.0", False)),
]


def _fold_messages(spark, shuffle: bool = False):
    values = []
    for seq, (event, *cols) in enumerate(FOLD_CASE):
        named = [(n, v, f) for n, (v, f) in zip(("id", "name", "price"), cols)]
        values.append(change(event, named, offset=100 + seq))
    if shuffle:  # arrival order must not matter
        values = values[::2] + values[1::2]
    return change_table(spark, values)


def _replica(df):
    out = {}
    for r in df.collect():
        out.setdefault((r.table_name, r.row_key), {})[r.col_name] = r.col_value
    return out


def test_global_dense_rank(spark):
    df = spark.createDataFrame([(v,) for v in [5, 5, 9, 1000, 7, 1, 1, 5000, 9]], "v long")
    got = sorted((r.v, r.rank) for r in global_dense_rank(df, "v", "rank").collect())
    assert got == [(1, 1), (1, 1), (5, 2), (5, 2), (7, 3), (9, 4), (9, 4), (1000, 5),
                   (5000, 6)]
