"""Where and when to sell: worked cases, and forecasts against what really was paid."""

import datetime as dt
import math

from agrilens.operators import outlook
from agrilens.plans import advice
from conftest import data_dir

SALES = "item string, variety string, grd_nm string, unit_nm string, whsl_mrkt_nm string, date_time date, totprc long, unit_tot_qty double"
LAST = dt.date(2025, 3, 29)


def line(market, paid, quantity, days_ago=0, variety="후지"):
    return ("사과", variety, "특", "kg", market, LAST - dt.timedelta(days=days_ago), paid, quantity)


def test_a_market_day_appended_again_changes_nothing(spark, work):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/kat_sale.parquet")
    day = raw.orderBy("trd_clcln_ymd", ascending=False).select("trd_clcln_ymd", "whsl_mrkt_cd").limit(1)
    raw.unionByName(raw.join(day, day.columns).select(*raw.columns)).write.parquet(f"{work}/kat_sale.parquet")
    rows = lambda folder, to: sorted(map(str, advice.best_paying_markets(spark, folder, f"{work}/{to}").collect()))
    assert rows(work, "again") == rows(data_dir("sf0.001"), "once")


def test_later_prices_do_not_change_a_forecast(spark):
    cut = LAST - dt.timedelta(days=7)
    rows = [line("a", 100 + 7 * n % 40, 1.0, n) for n in range(40)] + [line("a", 5, 1.0, 9000, "옛"), line("a", 5, 1.0, 1, "새")]
    sales = spark.createDataFrame(rows, SALES)
    forecast = lambda df: {(r.variety, r.date_time): r for r in outlook.forecast_week(outlook.daily_prices(df), cut).collect()}
    full, early = forecast(sales), forecast(sales.where(sales.date_time <= cut))
    assert full.keys() == early.keys() == {(v, cut + dt.timedelta(days=n)) for v in ("후지", "옛") for n in range(1, 8)}
    assert all(math.isclose(full[k].forecast, early[k].forecast) and full[k].last_price == early[k].last_price for k in full)
    assert full["후지", LAST].actual == 100 and full["후지", LAST].last_price == 109 and early["후지", LAST].actual is None
    assert math.isclose(full["옛", LAST].forecast, 5)


def test_smoothed_prices_beat_the_last_price(spark, work):
    test = advice.price_forecast(spark, data_dir("sf0.01"), work)
    error = spark.read.parquet(f"{work}/price_forecast_error").first()
    assert error.tested >= 100 and error.forecast_error <= 0.9 * error.last_price_error
    assert test.where("forecast IS NULL OR forecast <= 0").isEmpty()
    coming = spark.read.parquet(f"{work}/price_forecast")
    assert coming.agg({"date_time": "min"}).first()[0] == test.agg({"date_time": "max"}).first()[0] + dt.timedelta(days=1)


def test_no_sales_no_advice(spark, work):
    spark.read.parquet(f"{data_dir('sf0.001')}/kat_sale.parquet").limit(0).write.parquet(f"{work}/kat_sale.parquet")
    assert advice.price_forecast(spark, work, f"{work}/w").isEmpty()
    assert advice.best_paying_markets(spark, work, f"{work}/w").isEmpty()
