"""Forecast pivot and warning labelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.functions import clean_warning_title
from agrilens.schemas import PIVOT_CATEGORIES
from agrilens.sources.tables import broadcast_if_small

PIVOT_KEYS = ["nx", "ny", "fcst_date_time"]

# Upper bound on the station list broadcast to label warnings.  Stations are
# a fixed national list; beyond the bound the join falls back to a shuffle.
STATION_BROADCAST_ROWS = 100_000


def forecast_pivot(forecast: DataFrame, categories: Sequence[str] = PIVOT_CATEGORIES) -> DataFrame:
    """Long forecast values -> one wide row per grid cell and forecast time.

    Each listed category becomes a column holding the largest non-NULL value
    of that category for the key (so a revised value yields the largest, not
    the newest).  Unlisted categories get no column but still create the row.
    A fixed category list keeps this a single aggregation: one shuffle, no
    job to discover the distinct categories.
    """
    aggs = [
        F.max(F.when(F.col("category") == F.lit(c), F.col("fcst_value"))).alias(c)
        for c in categories
    ]
    return forecast.groupBy(*PIVOT_KEYS).agg(*aggs).select(*PIVOT_KEYS, *categories)


def warning_alerts(warnings: DataFrame, stations: DataFrame, check_size: bool = True) -> DataFrame:
    """Staged warnings with their station name and a cleaned title.

    A left join keeps every warning (NULL name for an unknown station).  The
    station list is broadcast only after a count shows it is small.
    """
    st = stations.select("stn_id", "stn_nm")
    if check_size:
        st = broadcast_if_small(st, STATION_BROADCAST_ROWS)
    return warnings.join(st, "stn_id", "left").select(
        "stn_id",
        "stn_nm",
        clean_warning_title("title").alias("title"),
        "fcst_date_time",
    )


def warning_messages(alerts: DataFrame) -> DataFrame:
    """Two-field payload: ``station_id`` carries the station *name*, and no time.

    This mirrors the messages members already receive.
    """
    payload = F.struct(F.col("stn_nm").alias("station_id"), F.col("title"))
    return alerts.select(F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))


def warning_messages_full(alerts: DataFrame) -> DataFrame:
    """Full payload: station id, station name, cleaned title and issue time."""
    payload = F.struct("stn_id", "stn_nm", "title", "fcst_date_time")
    return alerts.select(F.to_json(payload, {"ignoreNullFields": "false"}).alias("value"))
