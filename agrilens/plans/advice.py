"""Jobs that help farmers decide where and when to sell, and at which price to be alerted."""

from __future__ import annotations

import datetime as dt
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilens.operators import alerts, outlook, prices, staging
from agrilens.plans import boards
from agrilens.sources.tables import new_work_dir, read_table

log = logging.getLogger(__name__)


def best_paying_markets(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Which markets paid most for each variety and grade over the last four weeks.

    Settlements count once, without the loads that reruns appended again.
    """
    work = work_dir or new_work_dir(spark, "best-paying-markets")
    return prices.best_paying_markets(staging.stage_sales(boards.sales_rerun_repair(spark, tables_dir, work)))


def price_forecast(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Forecast each variety's price for the coming week, and return the same forecast for the last known week.

    ``price_forecast`` in ``work_dir`` holds the coming week, learned from all days.  The returned test is
    learned without the week it forecasts; ``price_forecast_error`` compares its error with that of
    expecting each latest price to stay.
    """
    work = work_dir or new_work_dir(spark, "price-forecast")
    sales = staging.stage_sales(boards.sales_rerun_repair(spark, tables_dir, work))
    daily = _stored(outlook.daily_prices(sales), posixpath.join(work, "daily_prices"))
    latest = daily.agg(F.max("date_time")).first()[0]
    _stored(outlook.forecast_week(daily, latest).drop("actual"), posixpath.join(work, "price_forecast"))
    cut = latest and latest - dt.timedelta(days=outlook.DAYS)
    test = _stored(outlook.forecast_week(daily, cut), posixpath.join(work, "price_forecast_test"))
    errors = test.agg(
        F.count("actual").alias("tested"),
        outlook.mean_error(F.col("forecast")).alias("forecast_error"),
        outlook.mean_error(F.col("last_price")).alias("last_price_error"),
    )
    found = _stored(errors, posixpath.join(work, "price_forecast_error")).first()
    log.warning("price forecast: mean error %s over %d prices, %s if the last price stayed", found[1], found[0], found[2])
    return test


def alert_outcome_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each alert rule was followed by a better price within a week, so that members can mend targets.

    A trade counts once, as its latest poll returned it.
    """
    polled = staging.stage_trades(read_table(spark, tables_dir, "real_time"), keep=["auctn_seq", "poll_time"])
    trade = F.struct("variety", "whsl_mrkt_nm", "rt_price", "date_time")
    trades = polled.groupBy("auctn_seq").agg(F.max_by(trade, "poll_time").alias("trade")).select("trade.*")
    return alerts.alert_outcomes(read_table(spark, tables_dir, "price_conditions"), trades)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
