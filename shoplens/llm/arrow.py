"""Running Python functions over Arrow record batches."""

from __future__ import annotations

import os
import pickle
import sys
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# This module travels inside the functions it makes, so that workers can start them
# before they find the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
PACKAGE_FOLDER = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
#: Bytes of a record batch that are worked on at once.
SLICE_BYTES = 6_000_000


def portable(function: Callable) -> Callable:
    """``function`` of one argument, for workers whose Python path may lack the package.

    They look for it where the driver has it; a cluster gets it with ``--py-files``.
    """
    data, folder = cloudpickle.dumps(function), PACKAGE_FOLDER

    def call(rows):
        if folder not in sys.path:
            sys.path.append(folder)
        return pickle.loads(data)(rows)

    return call


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that a result would add again (names ignore case)."""
    taken = {n.lower() for n in names}
    return df.select(*[c for c in df.columns if c.lower() not in taken])


def record_batch(schema: T.StructType, columns: list) -> pa.RecordBatch:
    """A record batch of ``schema`` from one list or array of values per column."""
    arrays = [pa.array(v, type=to_arrow_type(f.dataType)) for v, f in zip(columns, schema)]
    return pa.RecordBatch.from_arrays(arrays, schema.names)


def in_slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in order, about ``size`` bytes at a time.

    Spark cuts batches by rows, so those of long texts are large, and working on one takes
    several times its size.
    """
    rows = max(1, batch.num_rows * size // max(1, batch.nbytes))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def append_columns(df: DataFrame, new: T.StructType,
                   start: Callable[[], Callable[[pa.RecordBatch], list[list]]]) -> DataFrame:
    """``df`` with the columns ``new``; an input column of the same name is replaced.

    ``start`` runs once per task and returns the function that maps a record batch to
    one list of values per new column, so models and tables load once per task.
    """
    kept = without(df, new.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for part in chain.from_iterable(map(in_slices, batches)):
            added = record_batch(new, compute(part))
            yield pa.RecordBatch.from_arrays([*part.columns, *added.columns],
                                             [*part.schema.names, *new.names])

    return kept.mapInArrow(portable(run), T.StructType([*kept.schema, *new]))
