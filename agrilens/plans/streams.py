"""Streaming jobs over the landed feeds, run as two drains with a restart between.

Polls (or warning days) that have landed by a cut-off are drained by a first
run of the stream; the rest land afterwards and a second run, restarted from
the same checkpoint, picks up only those.  The result equals one run over
everything, which the restart must not change.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilens.plans import ingest
from agrilens.sources.tables import new_work_dir, read_table
from agrilens.streaming import trades as trade_streams
from agrilens.streaming import warnings as warning_streams

def _drain(query) -> None:
    """Wait until an ``availableNow`` query has taken all that has landed; its failure is raised here."""
    query.awaitTermination()


def _with_rows(*parts: DataFrame) -> list[DataFrame]:
    """The parts that hold rows: a stream cannot start on a folder in which nothing has landed."""
    return [part for part in parts if not part.isEmpty()]


def _split_polls(polls: DataFrame) -> list[DataFrame]:
    cut = polls.select(F.max("poll_time")).scalar()
    return _with_rows(polls.where(F.col("poll_time") < cut), polls.where(F.col("poll_time") >= cut))


def stream_trade_staging(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stage landed trade polls with the high-water rule through a restarted stream."""
    work = work_dir or new_work_dir(spark, "stream-trade-staging")
    landing = posixpath.join(work, "landing", "real_time")
    target = posixpath.join(work, "stg_trades")
    checkpoint = posixpath.join(work, "checkpoint")
    for part in _split_polls(read_table(spark, tables_dir, "real_time")):
        trade_streams.land_polls(part, landing)
        _drain(trade_streams.stream_trade_staging(spark, landing, target, checkpoint))
    return trade_streams.read_staged(spark, target)


def stream_price_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stage landed polls and publish all current alerts after every micro-batch.

    Returns the messages of the last micro-batch.
    """
    work = work_dir or new_work_dir(spark, "stream-price-alerts")
    landing = posixpath.join(work, "landing", "real_time")
    target = posixpath.join(work, "stg_trades")
    outbox = posixpath.join(work, "outbox")
    checkpoint = posixpath.join(work, "checkpoint")
    snapshot = posixpath.join(work, "conditions")
    ingest.price_condition_snapshot(spark, tables_dir, snapshot)
    conditions_path = posixpath.join(snapshot, "raw", "price_conditions")
    for part in _split_polls(read_table(spark, tables_dir, "real_time")):
        trade_streams.land_polls(part, landing)
        _drain(trade_streams.stream_price_alerts(spark, landing, conditions_path, target, outbox, checkpoint))
    return trade_streams.last_batch_messages(spark, outbox)


def stream_warning_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Label and publish landed warnings once each through a restarted stream."""
    work = work_dir or new_work_dir(spark, "stream-warning-alerts")
    landing = posixpath.join(work, "landing", "wrn")
    outbox = posixpath.join(work, "outbox")
    checkpoint = posixpath.join(work, "checkpoint")
    wrn = read_table(spark, tables_dir, "wrn")
    stations = read_table(spark, tables_dir, "weather_stations")
    last_day = wrn.select(F.max(F.substring("tmFc", 1, 8))).scalar()
    day = F.substring("tmFc", 1, 8)
    for part in _with_rows(wrn.where(day < last_day), wrn.where(~(day < last_day) | day.isNull())):
        warning_streams.land_warnings(part, landing)
        _drain(warning_streams.stream_warning_alerts(spark, landing, stations, outbox, checkpoint))
    return warning_streams.published(spark, outbox)
