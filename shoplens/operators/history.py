"""The history of a replica: every value a cell held, and from when until when.

Rows and cells may change any number of times: their place in the log cuts them into pieces, one
per log file, so no row or cell has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ordered import SUM, running, with_previous
from shoplens.operators.replica import CELL, POSITION, ROW

HISTORY = [*CELL, "version", "col_value", "valid_from_ms", "valid_to_ms"]


def row_changes(entries: DataFrame) -> DataFrame:
    """One row per changed row of decoded log entries, with ``reason`` (null for usable ones)."""
    event = F.col("event_type")
    kept = entries.where((F.col("entry_type") == "ROWDATA") & event.isin("INSERT", "UPDATE", "DELETE"))
    rows = kept.select("*", F.posexplode("rows").alias("row_index", "_row")).drop("rows")
    number = F.regexp_extract("log_file_name", r"([0-9]+)$", 1).try_cast("bigint")
    rows = rows.withColumns({
        "log_file_number": number,
        "image": F.when(event == "DELETE", F.col("_row.before")).otherwise(F.col("_row.after")),
        "table_name": F.concat(F.lit("mysql."), "db_name", F.lit("."), "table_name")})
    key = F.try_element_at("image", F.lit(1))["value"]
    reason = (F.when(F.col("log_file_number").isNull(), "bad_position")
              .when(F.coalesce(F.size("image"), F.lit(0)) <= 0, "no_columns").when(key.isNull(), "no_key"))
    return rows.select("table_name", key.alias("row_key"), *POSITION, "event_type", "execute_ms", "image",
                       reason.alias("reason"))


def cell_history(changes: DataFrame) -> DataFrame:
    """One row per value that a cell held, from usable ``changes`` of :func:`row_changes`.

    ``version`` counts a cell's values from 1, on after a delete of the row.  Writing the value
    that a cell holds starts no new one.  ``valid_to_ms`` is null while the value is stored.
    """
    deletes = F.when(F.col("event_type") == "DELETE", 1).otherwise(0)
    lives = running(changes.withColumn("_delete", deletes), ROW, POSITION, "log_file_number",
                    {"life": (*SUM, "_delete")})
    # A delete ends the life before it; copies of a delete end empty ones.
    ends = lives.where("_delete = 1").select(*ROW, (F.col("life") - 1).alias("life"),
                                             F.col("execute_ms").alias("deleted_ms"))

    sets = F.filter("image", lambda c: c["name"].isNotNull() & c["value"].isNotNull()
                    & ((F.col("event_type") == "INSERT") | F.coalesce(c["updated"], F.lit(False))))
    writes = (lives.where("_delete = 0").select(*ROW, *POSITION, "life", "execute_ms", F.explode(sets).alias("_c"))
              .select(*ROW, F.col("_c.name").alias("col_name"), F.col("_c.value").alias("col_value"),
                      *POSITION, "life", F.col("execute_ms").alias("valid_from_ms")))
    before = with_previous(writes, CELL, POSITION, ["life", "col_value"], "log_file_number")
    held = (F.col("_prev.life") == F.col("life")) & (F.col("_prev.col_value") == F.col("col_value"))
    values = before.where(~F.coalesce(held, F.lit(False))).drop("_prev").withColumn("_one", F.lit(1))
    values = running(values, CELL, POSITION, "log_file_number", {"version": (*SUM, "_one")})
    after = values.select(*CELL, "life", (F.col("version") - 1).alias("version"),
                          F.col("valid_from_ms").alias("replaced_ms"))
    return (values.join(after, [*CELL, "life", "version"], "left").join(ends, [*ROW, "life"], "left")
            .withColumn("valid_to_ms", F.coalesce("replaced_ms", "deleted_ms"))
            .withColumn("version", F.col("version").cast("int")).select(*HISTORY))
