"""Ingestion runs against the live data service.

Each run builds its requests with Spark, fetches them with a fetcher (see
``sources.api.http_fetcher``), checks and flattens the responses, lands them
as JSON Lines and loads the raw table, exactly as the replayed jobs in
``plans.ingest`` do with recorded pages.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilens.operators import quality
from agrilens.plans import cursors, ingest
from agrilens.schemas import FORECAST_SCHEMA, REQUIRED_FIELDS, TRADE_SCHEMA, TRADE_POLL_SCHEMA, WARNING_SCHEMA
from agrilens.sources import api, feeds, files, sinks
from agrilens.sources.runs import Runs, checked_load
from agrilens.sources.tables import new_work_dir, path_exists


def ingest_sales_day(spark: SparkSession, fetch: api.Fetch, markets: DataFrame, run_date: dt.date,
                     work_dir: str | None = None, required: Sequence[str] = REQUIRED_FIELDS["kat_sale"]) -> DataFrame:
    """Fetch the day before ``run_date`` for every market and append it to the raw table.

    A run that is repeated on ``work_dir`` asks only for what is still missing.
    """
    return backfill_sales(spark, fetch, markets, run_date, run_date, work_dir, required)


def backfill_sales(spark: SparkSession, fetch: api.Fetch, markets: DataFrame, first: dt.date, last: dt.date,
                   work_dir: str | None = None, required: Sequence[str] = REQUIRED_FIELDS["kat_sale"]) -> DataFrame:
    """Fetch the day before every run date from ``first`` to ``last`` for every market, and append them.

    Pages that were received are kept: after a failed call the next run makes that call alone.  A null in a
    ``required`` field stops the load and leaves the table as it was.
    """
    work = work_dir or new_work_dir(spark, "sales-days")
    kept = api.stored_fetcher(fetch, Runs(spark, posixpath.join(work, "pages", "sale")), feeds.SALES.accepted_codes)
    return ingest.sales_backfill(spark, markets, first, last, ingest.live_sale_rows(kept), work, required)


def ingest_warnings(spark: SparkSession, fetch: api.Fetch, work_dir: str | None = None) -> DataFrame:
    """Fetch the warning list, land it, and replace the raw warning table with it.

    A fetch that is not ready leaves the table as it is; a failed page, or a null in a required field,
    stops the run and does so too.
    """
    work = work_dir or new_work_dir(spark, "warnings")
    pages = feeds.fetch_feed(feeds.WARNINGS, feeds.single_request(spark, feeds.WARNINGS), fetch)
    rows, rejected = api.api_envelope_flatten(pages, WARNING_SCHEMA, feeds.WARNINGS.accepted_codes)
    ingest.stop_if_rejected(rejected, "warnings")
    runs = Runs(spark, posixpath.join(work, "raw", "wrn"))
    run = runs.start()
    landing = posixpath.join(work, "landing", "wrn")
    if sinks.jsonl_landing(rows.select(*WARNING_SCHEMA.fieldNames(), F.lit(run).alias("fetch")), landing, ["fetch"]):
        landed = sinks.read_landing(spark, landing, WARNING_SCHEMA, ["fetch"]).where(F.col("fetch") == run).drop("fetch")
        checked_load(runs, run, landed, "wrn", REQUIRED_FIELDS["wrn"])
        runs.finish(run)
    return runs.read("wrn", WARNING_SCHEMA, last=True)


def add_warnings(spark: SparkSession, fetch: api.Fetch, work_dir: str | None = None) -> DataFrame:
    """Fetch the warning list and add the warnings issued after the stored cursor to the raw table."""
    pages = feeds.fetch_feed(feeds.WARNINGS, feeds.single_request(spark, feeds.WARNINGS), fetch)
    polls = pages.drop("feed").withColumn("run_time", F.lit(dt.datetime.now()))
    return cursors.add_warning_polls(spark, polls, work_dir or new_work_dir(spark, "new-warnings"))


def ingest_forecasts(spark: SparkSession, fetch: api.Fetch, cells: DataFrame, run_date: dt.date,
                     work_dir: str | None = None) -> DataFrame:
    """Fetch ``run_date``'s forecasts per grid cell, land them per cell, check, replace the raw table.

    A failed request, or a NULL in a required field, stops the run before the raw table is touched.
    """
    work = work_dir or new_work_dir(spark, "forecasts")
    pages = feeds.fetch_feed(feeds.FORECAST, feeds.forecast_requests(cells, run_date), fetch)
    rows, rejected = api.api_envelope_flatten(pages, FORECAST_SCHEMA, feeds.FORECAST.accepted_codes)
    ingest.stop_if_rejected(rejected, "forecasts")
    keyed = rows.select(*FORECAST_SCHEMA.fieldNames(), F.col("baseDate").alias("land_date"),
                        F.col("nx").alias("cell_nx"), F.col("ny").alias("cell_ny"))
    landing = posixpath.join(work, "landing", "fcst_short")
    keys = ["land_date", "cell_nx", "cell_ny"]
    raw = posixpath.join(work, "raw", "fcst_short")
    if sinks.jsonl_landing(keyed, landing, keys):
        landed = sinks.read_landing(spark, landing, FORECAST_SCHEMA, keys)
        landed = landed.where(F.col("land_date") == run_date.strftime("%Y%m%d")).select(*FORECAST_SCHEMA.fieldNames())
        quality.assert_required(landed, "fcst_short", REQUIRED_FIELDS["fcst_short"])
        sinks.load_replace(landed, raw)
    return spark.read.schema(FORECAST_SCHEMA).parquet(raw) if _has(spark, raw) else spark.createDataFrame([], FORECAST_SCHEMA)


def ingest_auctions(spark: SparkSession, fetch: api.Fetch, houses: DataFrame, sale_date: dt.date,
                    work_dir: str | None = None) -> DataFrame:
    """Fetch ``sale_date``'s bids of every auction house and add those after each market's cursor.

    A market with a failed page is reported and keeps its cursor, so the next run takes its bids.
    """
    pages = feeds.fetch_feed(feeds.AUCTION_GRID, feeds.auction_grid_requests(houses, sale_date), fetch)
    polls = pages.withColumns({"market": F.col("req_market"), "run_time": F.lit(dt.datetime.now())})
    return cursors.add_grid_polls(spark, polls, work_dir or new_work_dir(spark, "auctions"), feeds.AUCTION_GRID_ID)


def ingest_trades(spark: SparkSession, fetch: api.Fetch, work_dir: str | None = None) -> DataFrame:
    """Fetch the live trades of this moment, land them, and replace the raw trade table with them."""
    work = work_dir or new_work_dir(spark, "trades")
    landing, raw = (posixpath.join(work, part, "real_time") for part in ("landing", "raw"))
    return ingest_trade_poll(spark, fetch, dt.datetime.now().replace(microsecond=0), landing, raw)


def ingest_trade_poll(spark: SparkSession, fetch: api.Fetch, poll_time: dt.datetime,
                      landing_root: str, raw_path: str) -> DataFrame:
    """Fetch the live trades once, land them under this poll's folder, replace the raw table."""
    pages = feeds.fetch_feed(feeds.TRADES, feeds.single_request(spark, feeds.TRADES), fetch)
    rows, rejected = api.api_envelope_flatten(pages, TRADE_SCHEMA)
    ingest.stop_if_rejected(rejected, "trades")
    stamp = F.lit(poll_time.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    poll = rows.select(*TRADE_SCHEMA.fieldNames(), stamp.alias("poll_time"),
                       F.lit(poll_time.strftime("%Y%m%d%H%M%S")).alias("poll"))
    if sinks.jsonl_landing(poll, landing_root, ["poll"], balance=False):
        landed = sinks.read_landing(spark, landing_root, TRADE_POLL_SCHEMA, ["poll"])
        sinks.load_replace(landed.where(F.col("poll") == poll_time.strftime("%Y%m%d%H%M%S")).drop("poll"), raw_path)
    return spark.read.schema(TRADE_POLL_SCHEMA).parquet(raw_path)


def snapshot_conditions(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                        work_dir: str | None = None) -> DataFrame:
    """Export the members' conditions from the application database into the raw conditions table."""
    source = files.jdbc_snapshot(spark, url, table, properties=properties)
    return ingest.price_condition_snapshot(spark, "", work_dir, source=source)


def _has(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)
