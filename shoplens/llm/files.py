"""Binary files that tasks write to and read from the shared folder.

A task that is run again writes a new file under a new name.  The tasks' results name
the files that count; readers open no others, so half-written files of lost executors
are never seen.
"""

from __future__ import annotations

import os
import re
import uuid

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shoplens.session import job_dir
from shoplens.sources.tables import write_parquet


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it, and the path within it."""
    path = re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def new_file(folder: str, suffix: str) -> str:
    """A name in ``folder`` that no other attempt of a task uses."""
    return os.path.join(folder, f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}")


def create(path: str):
    """A stream writing the new file ``path``; its folder is made if missing."""
    system, inner = filesystem(path)
    system.create_dir(os.path.dirname(inner), recursive=True)
    return system.open_output_stream(inner, compression=None)


def open_stream(path: str):
    """A stream reading ``path`` from its start, as stored."""
    system, inner = filesystem(path)
    return system.open_input_stream(inner, compression=None)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back."""
    return write_parquet(df, job_dir(df.sparkSession, job))


def one_task_each(files: DataFrame) -> DataFrame:
    """A stored list of files dealt out so that about one task reads each file."""
    return files.coalesce(1).repartition(max(1, files.count()))
