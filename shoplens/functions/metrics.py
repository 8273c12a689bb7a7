"""Decode counters that also keep each record's JSON parsed only once.

``observe`` adds a metrics node (record and reject counts, readable from a
``pyspark.sql.Observation`` or the query listener).  Catalyst does not push filters
through that node, so a later filter on ``reason`` is evaluated on the parsed
columns instead of being rewritten into the parse expressions, which would run
the JSON parser once per referenced field.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_decoded(decoded: DataFrame, label: str) -> DataFrame:
    """Count records and rejects (non-null ``reason``) of a decoded DataFrame."""
    name = f"{label}_{uuid.uuid4().hex[:8]}"
    return decoded.observe(name, F.count(F.lit(1)).alias("records"),
                           F.count("reason").alias("rejects"))


def shared(df: DataFrame, label: str) -> DataFrame:
    """Mark a DataFrame that several branches of one plan read.

    Branches prune columns differently; below this counter every branch sees the
    same input, so an exchange under it is computed once and reused by all of
    them instead of being re-planned (and its input re-read) per branch.
    """
    return df.observe(f"{label}_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))


def fail_on_rejects(decoded: DataFrame, label: str) -> DataFrame:
    """Strict mode: make the job fail on the first record with a reject reason.

    For pipelines that must stop rather than quarantine; the error names the
    reason, so the bad input can be found with the matching rejects query.
    """
    error = F.raise_error(F.concat(F.lit(f"rejected {label} record: "), F.col("reason")))
    return decoded.where(F.when(F.col("reason").isNull(), F.lit(True))
                         .otherwise(error.cast("boolean")))
