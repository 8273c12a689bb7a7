"""Run one shoplens job from the command line and store its result as Parquet.

    python -m shoplens <job> <data_dir> <out_dir> [--master local[8]]

``data_dir`` holds the input tables (``<table>.parquet``); the result is written
to the new folder ``out_dir``.  ``python -m shoplens --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from shoplens.plans import cdc, clicks, orders, report_refresh, runs, shopping
from shoplens.session import build_session
from shoplens.streaming import audience, clicks as click_streams, collector, replica

JOBS = {f.__name__: f for f in (
    clicks.click_rejects, clicks.visitor_flags, clicks.visitor_flags_arrival_order,
    clicks.visitor_flags_incremental, clicks.visitor_history, clicks.visit_history_merge,
    clicks.channel_hotness, clicks.channel_pv_uv, clicks.channel_freshness,
    clicks.channel_first_time_visitors, clicks.channel_report_event_order,
    clicks.approx_channel_uv, clicks.click_wide_batch, clicks.late_clicks,
    clicks.channel_window_metrics, clicks.channel_hotness_windows,
    runs.channel_totals_accumulate, runs.visitor_flags_daily_batches,
    orders.order_rejects, orders.order_wide, orders.pay_method_report,
    orders.pay_method_totals_accumulate,
    cdc.change_rejects, cdc.change_mutations, cdc.replica_snapshot, cdc.replica_as_of,
    cdc.replica_scan, cdc.replica_apply_batches, cdc.cdc_to_pay_method_report,
    cdc.binlog_publish, cdc.binlog_to_replica, report_refresh.pay_method_report_refresh,
    cdc.replica_history, shopping.visitor_sessions, shopping.related_products, shopping.product_conversion,
    shopping.channel_sales_attribution, audience.audience_stream,
    click_streams.visit_history_stream, click_streams.channel_hotness_stream,
    click_streams.stream_visitor_flags, click_streams.click_enrich_stream,
    click_streams.channel_metrics_stream, click_streams.stream_window_metrics,
    replica.replica_sync_stream, collector.click_collect, collector.posts_to_channel_report)}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder of input tables")
    parser.add_argument("out_dir", nargs="?", help="new folder for the result")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir or not args.out_dir:
        parser.error("give a known job, a data folder and an output folder")
    spark = build_session(args.master)
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
