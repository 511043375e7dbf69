"""The public feeds as request specifications, and their fan-out into request rows.

Each feed is an operation path below the data service's base URL plus base
query parameters.  Requests are built with Spark (one row per market, grid
cell, run date or auction house), so a backfill of thousands of requests is
a distributed scan like any other; the key is added by the fetcher inside
the tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilens.sources import api


@dataclass(frozen=True)
class Feed:
    name: str
    path: str
    base: Mapping[str, str] = field(default_factory=dict)
    # Rows of a page, for a feed whose path names the {first} and {last} row wanted.
    page_rows: int | None = None
    # Result codes of a good answer; None takes every answer that has rows.
    accepted_codes: tuple[str, ...] | None = ("0",)


# Operation paths and base parameters of the feeds.  "{key}" marks a feed
# whose key goes in the path rather than in the query string.
TRADES = Feed("trades", "B552845/katRealTime/trades", {"pageNo": "1", "numOfRows": "10000", "dataType": "json"})
SALES = Feed("sale", "B552845/katSale/trades", {"pageNo": "1", "numOfRows": "1000"})
FORECAST = Feed(
    "forecast", "1360000/VilageFcstInfoService_2.0/getVilageFcst",
    {"pageNo": "1", "numOfRows": "290", "base_time": "0200", "dataType": "json"}, accepted_codes=None,
)
WARNINGS = Feed("warning", "1360000/WthrWrnInfoService/getWthrWrnList", {"pageNo": "1", "numOfRows": "100", "dataType": "json"},
                accepted_codes=None)
AUCTION_GRID_ID = "Grid_20240625000000000654_1"
AUCTION_GRID = Feed("auction_grid", f"{{key}}/json/{AUCTION_GRID_ID}/{{first}}/{{last}}", page_rows=1000)

# Query parameters of the settlement feed that filter by day and by market.
SALE_DAY = "cond[trd_clcln_ymd::EQ]"
SALE_MARKET = "cond[whsl_mrkt_cd::EQ]"


def _date(d: dt.date | str) -> Column:
    return F.lit(str(d)).cast("date")


def requests_for(feed: Feed, variants: DataFrame, variant_cols: Mapping[str, Column],
                 market: Column | None = None, day: Column | None = None) -> DataFrame:
    """One request row per variant: ``request_id, feed, req_market, req_date, path, params``.

    ``request_id`` is a hash of the feed and its parameters, so rebuilding the
    same requests gives the same ids (a rerun of a task does not renumber).
    """
    req = api.api_request_fanout(feed.base, variants, variant_cols)
    return req.select(
        F.xxhash64(F.lit(feed.name), F.to_json(F.array_sort(F.map_entries("params")))).alias("request_id"),
        F.lit(feed.name).alias("feed"),
        (market if market is not None else F.lit(None).cast("string")).alias("req_market"),
        (day if day is not None else F.lit(None).cast("string")).alias("req_date"),
        F.lit(feed.path).alias("path"),
        "params",
    )


def sale_requests(markets: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Settlement requests for the day before ``run_date``, one per market (``whsl_mrkt_cd``)."""
    day = F.date_format(F.date_sub(_date(run_date), 1), "yyyy-MM-dd")
    return requests_for(SALES, markets, {SALE_DAY: day, SALE_MARKET: F.col("whsl_mrkt_cd")},
                        F.col("whsl_mrkt_cd"), day)


def sale_backfill_requests(markets: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Settlement requests for every run date in ``[start, end]`` and market (previous days)."""
    runs = markets.select("whsl_mrkt_cd", F.explode(F.sequence(_date(start), _date(end))).alias("run_date"))
    day = F.date_format(F.date_sub("run_date", 1), "yyyy-MM-dd")
    return requests_for(SALES, runs, {SALE_DAY: day, SALE_MARKET: F.col("whsl_mrkt_cd")},
                        F.col("whsl_mrkt_cd"), day)


def sale_day_requests(days: DataFrame) -> DataFrame:
    """One settlement request for each market-day (``req_market``, ``req_date``)."""
    return requests_for(SALES, days, {SALE_DAY: F.col("req_date"), SALE_MARKET: F.col("req_market")},
                        F.col("req_market"), F.col("req_date"))


def forecast_requests(cells: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Forecast requests of ``run_date``, one per grid cell (``nx``, ``ny``)."""
    day = F.date_format(_date(run_date), "yyyyMMdd")
    return requests_for(FORECAST, cells, {"base_date": day, "nx": F.col("nx"), "ny": F.col("ny")}, None, day)


def single_request(spark: SparkSession, feed: Feed) -> DataFrame:
    """The one request of a feed without fan-out (trades, warnings)."""
    return requests_for(feed, spark.range(1), {})


def auction_grid_requests(houses: DataFrame, sale_date: dt.date | str) -> DataFrame:
    """Grid-feed requests of one sale date, one per (market ``WHSALCD``, auction house ``CMPCD``)."""
    day = F.date_format(_date(sale_date), "yyyyMMdd")
    return requests_for(AUCTION_GRID, houses,
                        {"SALEDATE": day, "WHSALCD": F.col("WHSALCD"), "CMPCD": F.col("CMPCD")},
                        F.col("WHSALCD"), day)


def fetch_feed(feed: Feed, requests: DataFrame, fetch: api.Fetch, materialize: bool = True) -> DataFrame:
    """Every page of every request of ``feed``.

    Each page gets a ``response_id`` derived from its request and page
    number, the identity the flattening steps expect.
    """
    def fetch_rows(pages: DataFrame) -> DataFrame:
        last = F.col("page_no") * feed.page_rows
        path = F.replace("path", F.lit("{first}"), (last - feed.page_rows + 1).cast("string"))
        return fetch(pages.withColumn("path", F.replace(path, F.lit("{last}"), last.cast("string"))))

    if feed.page_rows:
        fetch_pages, plan = fetch_rows, partial(api.grid_page_plan, page_rows=feed.page_rows)
    else:
        fetch_pages, plan = fetch, partial(api.api_page_plan, accepted_codes=feed.accepted_codes)
    pages = api.api_paged_scan(requests, fetch_pages, materialize=materialize, plan=plan)
    return pages.withColumn("response_id", F.xxhash64("request_id", "page_no"))
