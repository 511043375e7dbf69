"""Forecasts of daily prices, smoothed with weights that halve as prices grow older.

Days with many lines weigh more, and prices are averaged as logarithms, so that one
very high price doesn't pull up the whole series.  How fast weights fall is chosen
by what would have forecast the last known week best.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.operators.prices import price_per_unit, priced

SERIES = ["item", "variety", "unit_nm"]
DAYS = 7
HALF_LIVES = [3, 7, 14, 30, 60]
# Keeps the total above zero for a series whose prices are all many years old.
LEAST_WEIGHT = 1e-100


def daily_prices(sales: DataFrame) -> DataFrame:
    """The ``price`` of one unit per series and day, and the number of ``lines`` behind it."""
    days = sales.where(priced() & F.col("date_time").isNotNull()).groupBy(*SERIES, "date_time")
    return days.agg(price_per_unit().alias("price"), F.count("*").alias("lines"))


def week_after(prices: DataFrame, cut: dt.date | None, half_lives: list[int]) -> DataFrame:
    """Each of the ``DAYS`` days after ``cut`` for every series priced by then.

    ``forecasts`` has one price for each half-life in days, ``last_price`` is the latest by
    ``cut``, and ``actual`` the day's own, null if it has none.  Only ``actual`` depends on later days.
    """
    end = F.lit(cut).cast("date")
    age = F.datediff(end, "date_time")
    known = lambda value: F.when(age >= 0, value)
    weight = lambda days: known(F.col("lines") * F.greatest(F.pow(F.lit(0.5), age / days), F.lit(LEAST_WEIGHT)))
    smoothed = [F.exp(F.sum(weight(h) * F.ln("price")) / F.sum(weight(h))) for h in half_lives]
    series = prices.where(F.col("date_time") <= F.date_add(end, DAYS)).groupBy(*SERIES).agg(
        F.array(*smoothed).alias("forecasts"),
        F.max_by("price", known(F.col("date_time"))).alias("last_price"),
        F.map_from_entries(F.collect_list(F.when(age < 0, F.struct("date_time", "price")))).alias("later"),
        F.count(known(F.lit(1))).alias("known"),
    )
    week = F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, DAYS)))
    days = series.where("known > 0").withColumn("date_time", week)
    return days.select(*SERIES, "date_time", "forecasts", "last_price", F.col("later")[F.col("date_time")].alias("actual"))


def forecast_week(prices: DataFrame, cut: dt.date | None) -> DataFrame:
    """``forecast``, ``last_price`` and ``actual`` for the week after ``cut``, learned from the days up to it."""
    before = cut and cut - dt.timedelta(days=DAYS)
    errors = week_after(prices, before, HALF_LIVES).agg(*(mean_error(F.col("forecasts")[i]) for i in range(len(HALF_LIVES)))).first()
    tested = [(error, days) for error, days in zip(errors, HALF_LIVES) if error is not None]
    best = min(tested)[1] if tested else HALF_LIVES[len(HALF_LIVES) // 2]
    week = week_after(prices, cut, [best])
    return week.select(*SERIES, "date_time", F.col("forecasts")[0].alias("forecast"), "last_price", "actual")


def mean_error(forecast):
    """The mean distance between the logarithms of ``forecast`` and of the actual price, over days with one."""
    return F.avg(F.abs(F.ln(forecast / F.col("actual"))))
