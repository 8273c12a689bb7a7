"""Incremental click jobs that run batch after batch over stored state.

Each run reads the visitor history stored by the previous run, flags its own
clicks against it, and stores the updated history; channel totals are added once
per batch id (see ``sources.ledger``).  Only run boundaries (a handful of numbers)
are decided on the driver; every run is an ordinary distributed job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.channel_metrics import METRIC_KEYS, period_metrics
from shoplens.operators.visitor_flags import PAIR, last_visits, visitor_flags
from shoplens.plans.clicks import FLAG_COLUMNS, clicks_of
from shoplens.session import job_dir
from shoplens.sources.ledger import BatchLedger, accumulate, current_totals
from shoplens.sources.tables import write_once, write_parquet

TOTAL_MEASURES = ["pv", "uv", "old_count"]


def updated_history(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Stored last visits (``user_id, channel_id, event_ms``) updated by a batch:
    the batch's last arrived click wins for every pair it touches."""
    seen = last_visits(batch).select(*PAIR, F.col("last_visited_ms").alias("event_ms"))
    if stored is None:
        return seen
    return stored.join(seen.select(*PAIR), PAIR, "left_anti").unionByName(seen)


def arrival_cuts(clicks: DataFrame, batches: int) -> list[int]:
    """Arrival times cutting the clicks into ``batches`` consecutive runs."""
    lo, hi = clicks.agg(F.min("arrival_us"), F.max("arrival_us")).first()
    if lo is None:
        return []
    step = (hi - lo) // batches + 1
    return [lo + step * i for i in range(1, batches)]


def _run_filter(cuts: list[int], batch_id: int) -> F.Column:
    a = F.col("arrival_us")
    cond = F.lit(True)
    if batch_id > 0:
        cond = cond & (a >= cuts[batch_id - 1])
    if batch_id < len(cuts):
        cond = cond & (a < cuts[batch_id])
    return cond


def channel_totals_accumulate(spark: SparkSession, data_dir: str, batches: int = 4,
                              replay: int = 1) -> DataFrame:
    """Channel PV, UV and returning-visitor totals accumulated batch by batch.

    Clicks are cut into consecutive arrival runs.  Each run flags its clicks
    against the history stored by the previous run, adds its sums to the stored
    totals under its batch id, and stores the new history.  Run ``replay`` is
    applied a second time at the end, which the ledger turns into a no-op.
    """
    root = job_dir(spark, "channel_totals")
    ledger = BatchLedger(spark, root)
    # Decode once; every run then reads its slice of the stored narrow table.
    clicks = write_parquet(clicks_of(spark, data_dir), f"{root}/clicks")
    cuts = arrival_cuts(clicks, batches)
    for batch_id in [*range(len(cuts) + 1), min(replay, len(cuts))]:
        applied = ledger.applied()
        if batch_id in applied:
            continue
        stored = ledger.read("history", applied[-1]) if applied else None
        batch = clicks.where(_run_filter(cuts, batch_id))
        flagged = visitor_flags(batch, order="arrival", stored=stored)
        write_once(updated_history(stored, batch), ledger.batch_path("history", batch_id))
        accumulate(ledger, batch_id, period_metrics(flagged), METRIC_KEYS, TOTAL_MEASURES)
    return current_totals(ledger).select(*METRIC_KEYS, *TOTAL_MEASURES)


DAY_US = 86_400_000_000


def arrival_day(arrival_us: F.Column) -> F.Column:
    """Days since 1970-01-01 (UTC) of an arrival time in microseconds."""
    return F.floor(arrival_us / F.lit(DAY_US))


def arrival_days(clicks: DataFrame) -> list[int]:
    """UTC arrival days present in the clicks, in order (one per day of the span)."""
    days = clicks.select(arrival_day(F.col("arrival_us")).alias("d")) \
        .distinct().orderBy("d").collect()
    return [r.d for r in days]


def visitor_flags_daily_batches(spark: SparkSession, data_dir: str,
                                parallel_runs: int = 4) -> DataFrame:
    """Visitor flags computed one arrival day at a time over stored history.

    Each day's run reads the last-visit history stored by the previous day's run
    (none for the first), flags the day's clicks in arrival order, and stores the
    updated history.  A day's history needs only the previous history and the
    day's clicks, so the history chain is stored first and the daily flag runs,
    each reading its stored predecessor, then go up to ``parallel_runs`` at a time
    as concurrent Spark jobs.  The union of the runs equals one run over all days.
    """
    root = job_dir(spark, "daily_flags")
    # Decode once into a table partitioned by arrival day; each run reads one day.
    clicks = write_parquet(
        clicks_of(spark, data_dir).withColumn("_day", arrival_day(F.col("arrival_us"))),
        f"{root}/clicks", partition_by=["_day"])
    days = arrival_days(clicks)

    def day_clicks(day: int) -> DataFrame:
        return clicks.where(F.col("_day") == F.lit(day)).drop("_day")

    before: list[DataFrame | None] = []
    stored = None
    for i, day in enumerate(days):
        before.append(stored)
        stored = write_parquet(updated_history(stored, day_clicks(day)),
                               f"{root}/history/run={i}")

    def flag_day(i: int) -> None:
        flags = visitor_flags(day_clicks(days[i]), order="arrival", stored=before[i])
        flags.select(*FLAG_COLUMNS).write.mode("errorifexists") \
            .parquet(f"{root}/flags/day={days[i]}")

    with ThreadPoolExecutor(max_workers=max(1, parallel_runs)) as pool:
        list(pool.map(flag_day, range(len(days))))
    return spark.read.parquet(f"{root}/flags").select(*FLAG_COLUMNS)
