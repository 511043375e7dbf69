"""Command-line runner: ``python -m agrilens <job> --tables DIR [--work DIR] [--out PATH | --show N]``.

``python -m agrilens --list`` prints the jobs.  A job reads the raw tables
under ``--tables`` (one ``<table>.parquet`` each); its result is written as
Parquet to ``--out`` (replacing it) or its first rows are printed.  Jobs that
store tables keep them under ``--work``, where the next run goes on from them.

The ``fetch-`` jobs read the data service at ``--service`` instead, with the key
in the environment variable ``AGRILENS_SERVICE_KEY``.  ``export-`` jobs read the database at ``--database``,
as the user in ``AGRILENS_DATABASE_USER`` with the password in ``AGRILENS_DATABASE_PASSWORD``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os
import sys

from agrilens.plans import advice, audits, boards, cursors, ingest, live, maintenance, refresh, reports, streams
from agrilens.sources import api

JOBS = {
    "staged-sales": reports.staged_sales,
    "staged-trades": reports.staged_trades,
    "staged-forecast": reports.staged_forecast,
    "staged-warnings": reports.staged_warnings,
    "variety-price-trend": reports.variety_price_trend,
    "grade-price-trend": reports.grade_price_trend,
    "origin-latest-price": reports.origin_latest_price,
    "monthly-price-trend": reports.monthly_price_trend,
    "yearly-price-trend": reports.yearly_price_trend,
    "flow-edges": reports.flow_edges,
    "flow-nodes": reports.flow_nodes,
    "flow-links": reports.flow_links,
    "sankey-graph": refresh.sankey_graph,
    "price-condition-match": reports.price_condition_match,
    "price-alerts": reports.price_alerts,
    "price-alert-messages": reports.price_alert_messages,
    "forecast-pivot": reports.forecast_pivot,
    "warning-alerts": reports.warning_alerts,
    "warning-messages": reports.warning_messages,
    "forecast-revisions": maintenance.forecast_revision_upsert,
    "warnings-since": maintenance.warnings_since,
    "auctions-since": maintenance.auctions_since,
    "required-fields": ingest.required_fields,
    "daily-sales-ingest": ingest.daily_sales_ingest,
    "realtime-trade-ingest": ingest.realtime_trade_ingest,
    "forecast-ingest": ingest.forecast_ingest,
    "warning-ingest": ingest.warning_ingest,
    "price-condition-snapshot": ingest.price_condition_snapshot,
    "sales-gap-fill": ingest.sales_gap_fill,
    "grid-auction-ingest": cursors.grid_auction_ingest,
    "warning-cursor-ingest": cursors.warning_cursor_ingest,
    "live-price-board": boards.live_price_board,
    "regional-forecast": boards.regional_forecast,
    "sales-rerun-repair": boards.sales_rerun_repair,
    "crop-suitability": boards.crop_suitability,
    "late-trade-repair": audits.late_trade_repair,
    "trade-settlement-check": audits.trade_settlement_check,
    "dead-price-conditions": audits.dead_price_conditions,
    "best-paying-markets": advice.best_paying_markets,
    "price-forecast": advice.price_forecast,
    "alert-outcome-report": advice.alert_outcome_report,
    "price-trend-update": refresh.price_trend_update,
    "price-alerts-only-new": refresh.price_alerts_only_new,
    "sales-refresh": refresh.sales_refresh,
    "price-alert-refresh": refresh.price_alert_refresh,
    "forecast-refresh": refresh.forecast_refresh,
    "warning-alert-refresh": refresh.warning_alert_refresh,
    "stream-trade-staging": streams.stream_trade_staging,
    "stream-price-alerts": streams.stream_price_alerts,
    "stream-warning-alerts": streams.stream_warning_alerts,
}

# Jobs that ask the service once, and jobs that ask it for a day and each row of ``--requests``.
FETCH_ALL = {
    "fetch-trades": live.ingest_trades,
    "fetch-warnings": live.ingest_warnings,
    "fetch-new-warnings": live.add_warnings,
}
FETCH_EACH = {
    "fetch-sales": live.ingest_sales_day,
    "fetch-forecasts": live.ingest_forecasts,
    "fetch-auctions": live.ingest_auctions,
}
# Jobs that ask for every day from ``--first`` to ``--date``, and jobs that read a database.
FETCH_DAYS = {"fetch-sales-backfill": live.backfill_sales}
EXPORTS = {"export-conditions": live.snapshot_conditions}


def main(argv=None) -> int:
    jobs = JOBS | FETCH_ALL | FETCH_EACH | FETCH_DAYS | EXPORTS
    parser = argparse.ArgumentParser(prog="agrilens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--tables", help="folder holding one <table>.parquet per raw table")
    parser.add_argument("--work", help="folder in which the job keeps its tables between runs")
    parser.add_argument("--service", help="address of the data service, for fetch- jobs")
    parser.add_argument("--requests", help="CSV of the markets, grid cells or auction houses to ask for")
    parser.add_argument("--date", type=dt.date.fromisoformat, default=dt.date.today(), help="day to fetch for, by default today")
    parser.add_argument("--first", type=dt.date.fromisoformat, help="first run date of a backfill, which ends with --date")
    parser.add_argument("--database", help="JDBC address of the database, for export- jobs")
    parser.add_argument("--source-table", default="notification_condition", help="table to export")
    parser.add_argument("--out", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:26s} {summary[0] if summary else ''}")
        return 0
    if args.job in JOBS and not args.tables:
        parser.error("--tables is required")
    if args.job in EXPORTS and not args.database:
        parser.error("--database is required")
    if args.job not in JOBS | EXPORTS and not args.service:
        parser.error("--service is required")
    if args.job in FETCH_EACH | FETCH_DAYS and not args.requests:
        parser.error("--requests is required")
    if args.job in FETCH_DAYS and not args.first:
        parser.error("--first is required")
    job = jobs[args.job]
    if args.work and "work_dir" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no tables, so it takes no --work")

    from pyspark.sql import SparkSession

    from agrilens import session

    spark = session.configure(SparkSession.builder.appName(f"agrilens {args.job}")).getOrCreate()
    if args.job in JOBS:
        inputs = [args.tables]
    elif args.job in EXPORTS:
        login = {"user": os.environ.get("AGRILENS_DATABASE_USER"), "password": os.environ.get("AGRILENS_DATABASE_PASSWORD")}
        inputs = [args.database, args.source_table, {k: v for k, v in login.items() if v}]
    else:
        inputs = [api.http_fetcher(args.service, os.environ.get("AGRILENS_SERVICE_KEY"))]
    if args.job in FETCH_EACH:
        inputs += [spark.read.csv(args.requests, header=True), args.date]
    if args.job in FETCH_DAYS:
        inputs += [spark.read.csv(args.requests, header=True), args.first, args.date]
    result = job(spark, *inputs, **({"work_dir": args.work} if args.work else {}))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
