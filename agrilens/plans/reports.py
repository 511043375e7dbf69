"""Report jobs over the raw tables: staging, prices, flows, alerts, weather.

Each job reads only the tables it needs; column pruning and filters reach the
Parquet scan through Catalyst.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from agrilens.operators import alerts, flows, prices, staging, weather
from agrilens.sources import files
from agrilens.sources.tables import read_table, shared_dir

log = logging.getLogger(__name__)


# --- staging -----------------------------------------------------------------

def staged_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed settlement lines (one per raw line, repeats kept)."""
    return staging.stage_sales(read_table(spark, tables_dir, "kat_sale"))


def staged_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed live trades with a unit price (one per landed row)."""
    return staging.stage_trades(read_table(spark, tables_dir, "real_time"))


def staged_forecast(spark: SparkSession, tables_dir: str, report: bool = True,
                    strict: bool = False) -> DataFrame:
    """Typed forecast values; logs how many values were text rather than numbers.

    Text values ('강수없음', "no rain"; '1mm 미만', "under 1 mm") are staged
    as NULL.  With ``strict`` any such value fails the job instead.
    """
    raw = read_table(spark, tables_dir, "fcst_short")
    if report or strict:
        bad = staging.count_non_numeric_forecasts(raw).first()["non_numeric"]
        if strict and bad:
            raise ValueError(f"{bad} forecast values are not numbers")
        log.warning("forecast values that are not numbers (staged as NULL): %d", bad)
    return staging.stage_forecast(raw)


def staged_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings with station id, title and a formatted issue time."""
    return staging.stage_warnings(read_table(spark, tables_dir, "wrn"))


def latest_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged sales of the single latest settlement date."""
    return staging.latest_date_slice(staged_sales(spark, tables_dir))


def auctions_without_row_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy grid auctions without the feed's row numbers."""
    return staging.drop_envelope_fields(read_table(spark, tables_dir, "auction"), ["ROW_NUM"])


# --- prices ------------------------------------------------------------------

def variety_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean unit price per item and variety."""
    return prices.variety_price_trend(staged_sales(spark, tables_dir))


def grade_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily mean unit price per item, variety and grade."""
    return prices.grade_price_trend(staged_sales(spark, tables_dir))


def origin_latest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean unit price per origin, variety and item on the latest date."""
    return prices.origin_latest_price(staged_sales(spark, tables_dir))


def monthly_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean unit price per item and variety."""
    return prices.period_price_trend(staged_sales(spark, tables_dir), "month")


def yearly_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean unit price per item and variety."""
    return prices.period_price_trend(staged_sales(spark, tables_dir), "year")


# --- flows -------------------------------------------------------------------

def variety_origin_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade value from each variety to each origin, per date and item."""
    return flows.flow_variety_origin(staged_sales(spark, tables_dir))


def origin_market_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade value from each origin to each market, per date and item."""
    return flows.flow_origin_market(staged_sales(spark, tables_dir))


def flow_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both layers of the daily flow graphs' edges."""
    return flows.flow_edges(staged_sales(spark, tables_dir))


def flow_node_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct labels of each daily flow graph."""
    return flows.flow_node_set(flow_edges(spark, tables_dir))


def flow_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of each daily flow graph numbered from 0 in label order."""
    return flows.flow_nodes(flow_edges(spark, tables_dir))


def flow_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges as node ids.

    The edge table is checkpointed (to the shared checkpoint folder) before
    it feeds both the node numbering and the two id lookups, so the sales are
    read once rather than once per branch.
    """
    shared_dir(spark)
    edges = flow_edges(spark, tables_dir).checkpoint(eager=True)
    return flows.flow_links(edges, flows.flow_nodes(edges))


# --- price alerts --------------------------------------------------------------

def _conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_conditions")


def price_condition_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every satisfied (condition, trade) pair."""
    return alerts.price_condition_match(_conditions(spark, tables_dir), staged_trades(spark, tables_dir))


def price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per member, variety, market and direction.

    The trades' price summary (distinct prices per variety and market) is
    checkpointed once and feeds both the "down" and the "up" rules, so the
    trades are read once.
    """
    shared_dir(spark)
    prices_ = alerts.price_summary(staged_trades(spark, tables_dir)).checkpoint(eager=True)
    return alerts.price_alerts_from_summary(_conditions(spark, tables_dir), prices_)


def price_alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON message of every current alert."""
    return alerts.price_alert_messages(price_alerts(spark, tables_dir))


# --- weather -----------------------------------------------------------------

def forecast_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide forecast table over every staged forecast value."""
    return weather.forecast_pivot(staged_forecast(spark, tables_dir, report=False))


def station_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warning-station list with text station ids."""
    return files.station_dimension(spark, f"{tables_dir.rstrip('/')}/weather_stations.parquet", fmt="parquet")


def warning_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged warnings labelled with station names, titles cleaned."""
    return weather.warning_alerts(staged_warnings(spark, tables_dir), station_dimension(spark, tables_dir))


def warning_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning messages in the two-field payload members receive."""
    return weather.warning_messages(warning_alerts(spark, tables_dir))


def warning_messages_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warning messages with station id, name, cleaned title and issue time."""
    return weather.warning_messages_full(warning_alerts(spark, tables_dir))
