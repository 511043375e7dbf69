"""Ingestion jobs: API pages -> landed JSON Lines -> raw tables, and raw-table loads.

Landing and loading are set-based: all polls, days or fetches of a catch-up
run are landed in one partitioned write (one folder each), and the raw table
ends in the state the one-at-a-time loads would leave it in.  Outputs go to a
fresh folder under the shared checkpoint folder unless a path is given.
"""

from __future__ import annotations

import datetime as dt
import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrilens.operators import prices, quality, staging
from agrilens.schemas import (
    CONDITION_SCHEMA,
    FORECAST_SCHEMA,
    REQUIRED_FIELDS,
    SALE_SCHEMA,
    TRADE_POLL_SCHEMA,
    WARNING_SCHEMA,
)
from agrilens.sources import api, feeds, files, sinks
from agrilens.sources.runs import Runs, checked_load
from agrilens.sources.tables import broadcast_if_small, names_last, new_work_dir, read_table

log = logging.getLogger(__name__)

SALE_COLUMNS = SALE_SCHEMA.fieldNames()
PAGED_FEEDS = ("sale", "warning")
AUCTION_GRID_ID = "Grid_AUC_ROWS"
AUCTION_GRID_ROW = T.StructType(
    [
        T.StructField("ROW_NUM", T.LongType()),
        T.StructField("SALEDATE", T.StringType()),
        T.StructField("WHSALCD", T.StringType()),
        T.StructField("SMALLNAME", T.StringType()),
        T.StructField("SMALL", T.StringType()),
        T.StructField("COST", T.LongType()),
        T.StructField("QTY", T.LongType()),
        T.StructField("SBIDTIME", T.StringType()),
    ]
)


def _pages(spark: SparkSession, tables_dir: str, *feeds: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages").where(F.col("feed").isin(*feeds))


def _report(spark: SparkSession, df: DataFrame, job: str, what: str) -> str:
    """Store a small report table (rejected requests, bad bodies) and log where it is."""
    path = new_work_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    n = spark.read.parquet(path).count()
    if n:
        log.warning("%s: %d %s, listed at %s", job, n, what, path)
    return path


def stop_if_rejected(rejected: DataFrame, what: str) -> None:
    """Fail a load that replaces its table when a request failed, so that no table shrinks unnoticed."""
    failed = rejected.count()
    if failed:
        raise RuntimeError(f"{failed} requests for {what} failed; the raw table stays as it is")


# --- API pages -------------------------------------------------------------------

def api_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every paged-feed response: ready, not_ready or error."""
    return api.api_response_status(_pages(spark, tables_dir, *PAGED_FEEDS)).select("response_id", "status")


def api_first_page_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Further page requests implied by the ready first pages of the paged feeds."""
    first = _pages(spark, tables_dir, *PAGED_FEEDS).where(F.col("page_no") == 1)
    return api.api_page_plan(first)


def sale_pages_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settlement rows from the sale feed's pages; rejected requests are reported."""
    rows, rejected = api.api_envelope_flatten(_pages(spark, tables_dir, "sale"), SALE_SCHEMA)
    _report(spark, rejected, "sale-rejected-requests", "rejected requests")
    return rows.select("response_id", "page_no", *SALE_COLUMNS)


def grid_auction_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auction rows from the grid feed's bodies; bodies without the grid key are reported."""
    rows, errors = api.grid_rows_flatten(
        _pages(spark, tables_dir, "auction_grid"), AUCTION_GRID_ID, AUCTION_GRID_ROW,
        {"SBIDTIME": "yyyy-MM-dd HH:mm:ss"},
    )
    _report(spark, errors, "grid-body-errors", "bodies without the grid key")
    return rows.select("response_id", "ROW_NUM", "SALEDATE", "WHSALCD", "SMALLNAME", "SMALL", "COST", "QTY", "SBIDTIME")


def sale_request_fanout(spark: SparkSession, tables_dir: str, run_date: dt.date = dt.date(2025, 1, 4)) -> DataFrame:
    """One settlement request per known market for the day before ``run_date``."""
    markets = (
        read_table(spark, tables_dir, "kat_sale")
        .select("whsl_mrkt_cd").where(F.col("whsl_mrkt_cd").isNotNull()).distinct()
    )
    p = F.col("params")
    return feeds.sale_requests(markets, run_date).select(
        p[feeds.SALE_MARKET].alias("whsl_mrkt_cd"),
        p[feeds.SALE_DAY].alias("trd_clcln_ymd"),
        p["pageNo"].cast("long").alias("pageNo"),
        p["numOfRows"].cast("long").alias("numOfRows"),
    )


def live_sale_rows(fetch: api.Fetch):
    """A ``fetch_rows`` for ``sales_backfill`` that calls the settlement service.

    Pages are fetched with ``fetch`` (for example ``api.http_fetcher``),
    rejected requests are reported, and items become settlement rows.
    """
    def fetch_rows(requests: DataFrame) -> DataFrame:
        pages = feeds.fetch_feed(feeds.SALES, requests, fetch)
        rows, rejected = api.api_envelope_flatten(pages, SALE_SCHEMA)
        _report(requests.sparkSession, rejected, "sale-rejected-requests", "rejected requests")
        return rows.select(*SALE_COLUMNS)

    return fetch_rows


def replayed_paged_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every page of every recorded request by replaying the recorded responses.

    The requests are the recorded first pages' parameters; page 1 is fetched,
    its body decides the further pages, and those are fetched in turn.
    """
    recorded = read_table(spark, tables_dir, "api_pages")
    params = F.create_map(
        F.lit("pageNo"), F.lit("1"),
        F.lit("numOfRows"), F.col("num_of_rows").cast("string"),
    )
    requests = recorded.select("request_id", "feed", "req_market", "req_date", params.alias("params")).dropDuplicates(["request_id"])
    pages = api.api_paged_scan(requests, api.recorded_fetcher(recorded), materialize=False)
    return pages.select("request_id", "feed", "req_market", "req_date", "page_no", "response_id", "body")


# --- feed ingestion ------------------------------------------------------------------

MARKET_DAY = "whsl_mrkt_cd string, trd_clcln_ymd string"


def sales_runs(spark: SparkSession, work: str) -> Runs:
    """The runs that make up the raw settlement table below ``work``."""
    return Runs(spark, posixpath.join(work, "raw", "kat_sale"))


def land_and_append_sales(spark: SparkSession, rows: DataFrame, work: str, required: Sequence[str] = ()) -> DataFrame:
    """Land settlement rows as JSON Lines per date and market, then append them to the raw table.

    Every run lands in a folder of its own, so a later run appends only its own rows, and remembers
    the market-days that it brought.  A null in a ``required`` field stops the load: the table stays as it
    was and the rows go to quarantine.  Returns the raw table.
    """
    runs = sales_runs(spark, work)
    run = runs.start()
    landing = posixpath.join(work, "landing", "sale", run)
    keyed = rows.select(
        *SALE_COLUMNS,
        F.regexp_replace("trd_clcln_ymd", "-", "").alias("land_date"),
        F.col("whsl_mrkt_cd").alias("market"),
    )
    if sinks.jsonl_landing(keyed, landing, ["land_date", "market"]):
        landed = sinks.read_landing(spark, landing, SALE_SCHEMA, ["land_date", "market"])
        stored = checked_load(runs, run, landed.select(*SALE_COLUMNS), "kat_sale", required)
        runs.write(run, "market_days", stored.select("whsl_mrkt_cd", "trd_clcln_ymd").distinct())
        runs.finish(run)
    return runs.read("kat_sale", SALE_SCHEMA)


def not_yet_loaded(spark: SparkSession, requests: DataFrame, work: str) -> DataFrame:
    """The settlement requests whose market-day no run below ``work`` has brought."""
    known = sales_runs(spark, work).read("market_days", MARKET_DAY).toDF("req_market", "req_date")
    return requests.join(known, ["req_market", "req_date"], "left_anti").select(*requests.columns)


def ingest_sale_pages(spark: SparkSession, pages: DataFrame, work: str, required: Sequence[str] = ()) -> DataFrame:
    """Fetched settlement pages -> status check -> landing -> raw append; rejected requests reported."""
    rows, rejected = api.api_envelope_flatten(pages, SALE_SCHEMA)
    _report(spark, rejected, "sale-rejected-requests", "rejected requests")
    return land_and_append_sales(spark, rows.select(*SALE_COLUMNS), work, required)


def daily_sales_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Fetched settlement pages -> status check -> JSON Lines per date and market -> raw append.

    The stored ``api_pages`` rows of the sale feed are the fetched responses.  They are taken as they were
    sent; loads from the live service also stop at missing required fields.
    Returns the rows appended to the raw settlement table.
    """
    work = work_dir or new_work_dir(spark, "daily-sales-ingest")
    return ingest_sale_pages(spark, _pages(spark, tables_dir, "sale"), work)


def sales_backfill(spark: SparkSession, markets: DataFrame, start: dt.date, end: dt.date,
                   fetch_rows, work_dir: str | None = None, required: Sequence[str] = ()) -> DataFrame:
    """Run the daily settlement load for every run date in ``[start, end]``.

    Each run date fetches the previous day for every market: the requests
    are generated per market with ``explode(sequence(...))`` (no cross join),
    and ``fetch_rows`` turns request rows (``req_market``, ``req_date``,
    ``params``) into settlement rows (``live_sale_rows`` calls the service).
    Everything is landed per date and market and appended to the raw table,
    which is returned.  Market-days that an earlier run brought are not fetched again.
    """
    work = work_dir or new_work_dir(spark, "sales-backfill")
    rows = fetch_rows(not_yet_loaded(spark, feeds.sale_backfill_requests(markets, start, end), work))
    return land_and_append_sales(spark, rows.select(*SALE_COLUMNS), work, required)


def sales_gap_fill(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Fetch again the market-days whose recorded fetch failed or came too early; return the rows this run added.

    The stored settlements answer the requests, as the service would now.
    """
    sales = read_table(spark, tables_dir, "kat_sale")

    def fetch_rows(requests: DataFrame) -> DataFrame:
        days = requests.select(F.col("req_market").alias("whsl_mrkt_cd"), F.col("req_date").alias("trd_clcln_ymd"))
        return sales.join(broadcast_if_small(days), ["whsl_mrkt_cd", "trd_clcln_ymd"], "left_semi")

    return fill_gaps(spark, _pages(spark, tables_dir, "sale"), fetch_rows, work_dir or new_work_dir(spark, "sales-gap-fill"))


def fill_gaps(spark: SparkSession, pages: DataFrame, fetch_rows, work: str) -> DataFrame:
    """Ask ``fetch_rows`` once for each market-day without a complete request in ``pages``, and append what comes.

    Market-days that got rows are remembered, so the next run on ``work`` asks only for those still
    open, which are reported.  Returns the rows that this run added.
    """
    day = ["req_market", "req_date"]
    asked = pages.where("req_market IS NOT NULL AND req_date IS NOT NULL")
    complete = api.complete_requests(asked, ["request_id", *day]).select(*day)
    open_days = not_yet_loaded(spark, asked.select(*day).distinct().join(complete, day, "left_anti"), work)
    path = _report(spark, open_days, "sales-gaps", "market-days to fetch again")
    gaps = spark.read.schema(open_days.schema).parquet(path)
    requests = feeds.sale_day_requests(gaps)
    runs = sales_runs(spark, work)
    before = runs.names()
    land_and_append_sales(spark, fetch_rows(requests).select(*SALE_COLUMNS), work)
    _report(spark, not_yet_loaded(spark, gaps, work), "sales-gaps-open", "market-days without rows")
    return runs.read("kat_sale", SALE_SCHEMA, last=True) if runs.names() != before else spark.createDataFrame([], SALE_SCHEMA)


def realtime_trade_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land every trade poll under its own folder, then replace the raw table with the latest.

    Loading the polls one by one, each replacing the table, leaves the latest
    poll; the load reads only that poll's folder (partition pruning).
    """
    work = work_dir or new_work_dir(spark, "realtime-trade-ingest")
    polls = read_table(spark, tables_dir, "real_time")
    landing = posixpath.join(work, "landing", "real_time")
    poll = F.date_format("poll_time", "yyyyMMddHHmmss")
    # The folder's name follows from the time, so it is only added once the rows are shuffled.
    dealt = sinks.one_task_per_folder(polls.select(*names_last(polls.columns)), [poll]).withColumn("poll", poll)
    sinks.jsonl_landing(dealt, landing, ["poll"], balance=False, has_rows=not polls.isEmpty())
    landed = sinks.read_landing(spark, landing, TRADE_POLL_SCHEMA, ["poll"])
    # The latest poll comes from the (column-pruned) source, so the load
    # reads only that poll's folder.
    latest = polls.select(F.max(poll)).scalar()
    raw = posixpath.join(work, "raw", "real_time")
    sinks.load_replace(landed.where(F.col("poll") == latest).drop("poll"), raw)
    return spark.read.schema(TRADE_POLL_SCHEMA).parquet(raw)


def forecast_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land each base date's forecasts per grid cell, check required fields, replace the raw table.

    A base date with a NULL required field fails its run and is reported; the
    raw table ends holding the latest base date whose run passed.
    """
    work = work_dir or new_work_dir(spark, "forecast-ingest")
    raw_rows = read_table(spark, tables_dir, "fcst_short")
    landing = posixpath.join(work, "landing", "fcst_short")
    keys = ["land_date", "cell_nx", "cell_ny"]
    sinks.jsonl_landing(
        raw_rows.select("*", F.col("baseDate").alias("land_date"), F.col("nx").alias("cell_nx"),
                        F.col("ny").alias("cell_ny")),
        landing, keys,
    )
    landed = sinks.read_landing(spark, landing, FORECAST_SCHEMA, keys)
    required = REQUIRED_FIELDS["fcst_short"]
    bad = F.lit(False)
    for f in required:
        bad = bad | F.col(f).isNull()
    runs = landed.groupBy("land_date").agg(F.count_if(bad).alias("violations"))
    _report(spark, runs.where(F.col("violations") > 0), "forecast-required-fields", "failed runs")
    last_good = runs.where(F.col("violations") == 0).select(F.max("land_date")).scalar()
    raw = posixpath.join(work, "raw", "fcst_short")
    sinks.load_replace(landed.where(F.col("land_date") == last_good).select(*FORECAST_SCHEMA.fieldNames()), raw)
    return spark.read.schema(FORECAST_SCHEMA).parquet(raw)


def warning_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land each warning fetch as JSON Lines; the raw table holds the last ready fetch.

    A fetch is ready when none of its distinct pages is an error or not ready;
    fetches are ordered by their last page's fetch time.
    """
    work = work_dir or new_work_dir(spark, "warning-ingest")
    pages = _pages(spark, tables_dir, "warning")
    rows, _ = api.api_envelope_flatten(pages, WARNING_SCHEMA)
    landing = posixpath.join(work, "landing", "wrn")
    wrote = sinks.jsonl_landing(
        rows.select(*WARNING_SCHEMA.fieldNames(), F.col("request_id").cast("string").alias("fetch")),
        landing, ["fetch"],
    )
    fetched = pages.groupBy("request_id").agg(F.max("fetched_at").alias("fetched_at"))
    fetches = api.request_flags(api.dedupe_pages(pages)).join(fetched, "request_id")
    last = (
        fetches.where((F.col("error_pages") == 0) & (F.col("waiting_pages") == 0))
        .select(F.max(F.struct("fetched_at", "request_id"))["request_id"].cast("string"))
        .scalar()
    )
    raw = posixpath.join(work, "raw", "wrn")
    if wrote:
        landed = sinks.read_landing(spark, landing, WARNING_SCHEMA, ["fetch"]).where(F.col("fetch") == last)
    else:
        landed = spark.createDataFrame([], WARNING_SCHEMA)
    sinks.load_replace(landed.select(*WARNING_SCHEMA.fieldNames()), raw)
    return spark.read.schema(WARNING_SCHEMA).parquet(raw)


def price_condition_snapshot(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                             source: DataFrame | None = None) -> DataFrame:
    """Export the conditions table, write a CSV snapshot, load it typed into the raw table.

    ``source`` is the exported table (for example from ``files.jdbc_snapshot``);
    by default the stored conditions table is the source.
    """
    work = work_dir or new_work_dir(spark, "price-condition-snapshot")
    src = source if source is not None else read_table(spark, tables_dir, "price_conditions")
    csv_path = posixpath.join(work, "snapshot", "price_conditions")
    files.write_csv_snapshot(src, csv_path)
    raw = posixpath.join(work, "raw", "price_conditions")
    sinks.load_replace(files.csv_snapshot_load(spark, csv_path, CONDITION_SCHEMA), raw)
    return spark.read.schema(CONDITION_SCHEMA).parquet(raw)


def conditions_csv_round_trip(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The conditions written as a CSV snapshot and loaded back with the declared types."""
    work = work_dir or new_work_dir(spark, "conditions-csv")
    path = posixpath.join(work, "price_conditions")
    files.write_csv_snapshot(read_table(spark, tables_dir, "price_conditions"), path)
    return files.csv_snapshot_load(spark, path, CONDITION_SCHEMA)


def warnings_jsonl_load(spark: SparkSession, landing_glob: str) -> DataFrame:
    """Landed warning JSON Lines loaded under the declared schema (fails on a bad line)."""
    return files.jsonl_typed_load(spark, landing_glob, WARNING_SCHEMA)


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every required field of the settlement, forecast, warning and auction feeds.

    One aggregation pass per table; each table that has a violation is
    reported as a failed load.  ``quality.assert_required`` is the check a
    load calls to stop.
    """
    tables = {name: read_table(spark, tables_dir, name) for name in REQUIRED_FIELDS}
    path = new_work_dir(spark, "required-fields")
    quality.required_field_check(tables, REQUIRED_FIELDS).write.mode("overwrite").parquet(path)
    counts = spark.read.parquet(path)
    for row in quality.failing_tables(counts).collect():
        detail = ", ".join(f"{v.field}={v.null_rows}" for v in row.violations)
        log.error("load of %s fails: NULL in required fields (%s)", row.table_name, detail)
    return counts


# --- raw-table loads and stored results ----------------------------------------------

def sales_landing(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Settlement rows landed as JSON Lines per date and market, read back."""
    work = work_dir or new_work_dir(spark, "sales-landing")
    landing = posixpath.join(work, "landing", "sale")
    sales = read_table(spark, tables_dir, "kat_sale").select(
        *SALE_COLUMNS,
        F.regexp_replace("trd_clcln_ymd", "-", "").alias("land_date"),
        F.col("whsl_mrkt_cd").alias("market"),
    )
    sinks.jsonl_landing(sales, landing, ["land_date", "market"])
    return sinks.read_landing(spark, landing, SALE_SCHEMA, ["land_date", "market"])


def trades_load_replace(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The raw trade table after loading the polls in order, each replacing it."""
    work = work_dir or new_work_dir(spark, "trades-load-replace")
    polls = read_table(spark, tables_dir, "real_time")
    latest = polls.where(F.col("poll_time") == polls.select(F.max("poll_time")).scalar())
    path = posixpath.join(work, "raw", "real_time")
    sinks.load_replace(latest, path)
    return spark.read.parquet(path)


def sales_load_append(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The raw settlement table after appending every day's load (duplicates kept)."""
    work = work_dir or new_work_dir(spark, "sales-load-append")
    path = posixpath.join(work, "raw", "kat_sale")
    sinks.load_append(read_table(spark, tables_dir, "kat_sale"), path)
    return spark.read.schema(SALE_SCHEMA).parquet(path)


def variety_trend_table(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        name: str = "variety_price_trend") -> DataFrame:
    """The daily variety price trend stored as a named table, rebuilt in full."""
    work = work_dir or new_work_dir(spark, "variety-trend-table")
    trend = prices.variety_price_trend(staging.stage_sales(read_table(spark, tables_dir, "kat_sale")))
    return sinks.table_materialize(trend, name, posixpath.join(work, name))


def sales_by_date(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Staged sales stored partitioned by settlement date, read back."""
    work = work_dir or new_work_dir(spark, "sales-by-date")
    staged = staging.stage_sales(read_table(spark, tables_dir, "kat_sale"))
    path = posixpath.join(work, "stg_sales")
    sinks.partitioned_write(staged, path, "date_time")
    return sinks.read_partitioned(spark, path, staged.schema)
