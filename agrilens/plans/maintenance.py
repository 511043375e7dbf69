"""Incremental-maintenance jobs over the raw tables.

Each job splits a raw table into what a target table already holds and the
newest batch, then applies one maintenance rule.  For trades the batch is the
latest poll; for forecasts it is the latest base date.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilens.functions import title_time
from agrilens.operators import incremental, staging, weather
from agrilens.sources.tables import new_work_dir, read_table

log = logging.getLogger(__name__)

DEFAULT_CURSOR = dt.datetime(2025, 1, 1, 0, 0)


def _split_latest(raw: DataFrame, col: str):
    latest = raw.select(F.max(col)).scalar()
    return raw.where(F.col(col) < latest), raw.where(F.col(col) == latest)


def trades_high_water_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trades of earlier polls plus the latest poll's rows newer than all of them."""
    earlier, latest = _split_latest(read_table(spark, tables_dir, "real_time"), "poll_time")
    return incremental.high_water_append(staging.stage_trades(earlier), staging.stage_trades(latest))


def trades_keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trades of earlier polls merged with the latest poll on the trade key."""
    earlier, latest = _split_latest(read_table(spark, tables_dir, "real_time"), "poll_time")
    return incremental.keyed_upsert(staging.stage_trades(earlier), staging.stage_trades(latest))


def forecast_incremental_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide forecasts of earlier base dates extended by the latest base date's new times."""
    earlier, latest = _split_latest(read_table(spark, tables_dir, "fcst_short"), "baseDate")
    wide = weather.forecast_pivot(staging.stage_forecast(earlier))
    return incremental.incremental_forecast_pivot(wide, staging.stage_forecast(latest))


def forecast_revision_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest forecast for each cell, time and category across base dates."""
    staged = staging.stage_forecast(read_table(spark, tables_dir, "fcst_short"))
    return incremental.latest_revision(staged)


def _store_cursor(spark: SparkSession, cursor_df: DataFrame, state_dir: str | None, job: str) -> str:
    path = state_dir or new_work_dir(spark, job)
    cursor_df.write.mode("overwrite").parquet(path)
    return path


def read_cursor(spark: SparkSession, path: str):
    """The cursor stored by a ``*_since`` job."""
    return spark.read.parquet(path).first()["cursor"]


def warnings_since(spark: SparkSession, tables_dir: str, cursor: dt.datetime = DEFAULT_CURSOR,
                   state_dir: str | None = None) -> DataFrame:
    """Warnings whose title time is after ``cursor``; stores the new cursor.

    The title time is the first 'yyyy.MM.dd.HH:mm' in the title; titles
    without one are left out.
    """
    raw = read_table(spark, tables_dir, "wrn").withColumn("title_time", title_time("title"))
    new = incremental.rows_after_cursor(raw, "title_time", cursor)
    path = _store_cursor(spark, incremental.next_cursor(new, "title_time", cursor), state_dir, "warning-cursor")
    log.info("warning cursor stored at %s", path)
    return new.select("stnId", "title", "tmFc", "tmSeq", "title_time")


def auctions_since(spark: SparkSession, tables_dir: str, cursor: dt.datetime = DEFAULT_CURSOR,
                   state_dir: str | None = None) -> DataFrame:
    """Legacy auction rows bid after ``cursor``, without row numbers; stores the new cursor."""
    raw = staging.drop_envelope_fields(read_table(spark, tables_dir, "auction"), ["ROW_NUM"])
    new = incremental.rows_after_cursor(raw, "SBIDTIME", cursor)
    path = _store_cursor(spark, incremental.next_cursor(new, "SBIDTIME", cursor), state_dir, "auction-cursor")
    log.info("auction cursor stored at %s", path)
    return new
