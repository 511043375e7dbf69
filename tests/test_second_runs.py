"""Jobs that run again on one work folder, and feeds that fail or hold more than one page."""

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from agrilens.operators import staging
from agrilens.plans import advice, audits, boards, cursors, ingest, refresh, streams
from agrilens.schemas import SALE_SCHEMA, TRADE_POLL_SCHEMA
from agrilens.sources import api, sinks
from conftest import data_dir


def page(rows, **more):
    return json.dumps({"Grid_AUC_ROWS": {"row": rows} | more})


def bid(time, cost=100, number=1):
    return {"SBIDTIME": time, "WHSALCD": "m", "COST": cost, "ROW_NUM": number}


def test_grid_auctions_follow_the_cursor_over_two_runs(spark, work):
    early, late, later = "2025-01-01 09:00:00", "2025-01-01 10:00:00", "2025-01-01 11:00:00"
    bodies = [
        (1, 1, 1, 9, page([bid(late), bid(early), bid(early, number=2)])),
        (2, 1, 1, 9, page([bid(late)])),  # the first page fetched twice
        (3, 2, 1, 10, page([bid(later, cost=None), bid("2025-01-01 10:30:00")])),  # fails as a whole
        (4, 3, 1, 11, page([bid(later), bid("2025-01-01 09:30:00"), bid("2025-01-01 10:30:00")])),
        (5, 4, 1, 12, json.dumps({"RESULT": "made up"})),
    ]
    rows = [(i, r, p, "m", dt.datetime(2025, 1, 1, h), b) for i, r, p, h, b in bodies]
    polls = spark.createDataFrame(rows, "response_id long, request_id long, page_no long, market string, run_time timestamp, body string")
    polls.where("request_id < 3").write.parquet(f"{work}/a/grid_polls.parquet")
    polls.write.parquet(f"{work}/b/grid_polls.parquet")
    times = lambda df: Counter(str(r.SBIDTIME)[11:16] for r in df.collect())
    assert times(cursors.grid_auction_ingest(spark, f"{work}/a", f"{work}/w")) == {"09:00": 2, "10:00": 1}
    want = {"09:00": 2, "10:00": 1, "10:30": 1, "11:00": 1}
    assert times(cursors.grid_auction_ingest(spark, f"{work}/b", f"{work}/w")) == want
    assert times(cursors.grid_auction_ingest(spark, f"{work}/b", f"{work}/w")) == want


@pytest.mark.parametrize("job", [cursors.warning_cursor_ingest, cursors.grid_auction_ingest])
def test_polls_taken_twice_add_nothing(spark, work, job):
    first = job(spark, data_dir("sf0.01"), work).count()
    assert first and job(spark, data_dir("sf0.01"), work).count() == first


def test_repaired_sales_are_stable(spark, work):
    once = boards.sales_rerun_repair(spark, data_dir("sf0.001"), f"{work}/one")
    once.write.parquet(f"{work}/kat_sale.parquet")
    twice = boards.sales_rerun_repair(spark, work, f"{work}/two")
    assert Counter(once.collect()) == Counter(twice.collect())
    raw = Counter(spark.read.parquet(f"{data_dir('sf0.001')}/kat_sale.parquet").select(*SALE_SCHEMA.fieldNames()).collect())
    assert set(raw) == set(once.collect()) and once.count() <= sum(raw.values())


@pytest.mark.parametrize("job", [boards.sales_rerun_repair, advice.best_paying_markets, advice.price_forecast, audits.trade_settlement_check])
def test_repair_shuffles_whole_lines_once(spark, work, monkeypatch, job):
    stored = []
    monkeypatch.setattr(sinks, "load_replace", lambda df, path, put=sinks.load_replace: (stored.append(df), put(df, path)))
    job(spark, data_dir("sf0.001"), work)
    assert stored[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_only_loads_that_can_be_repeated_have_their_lines_counted(spark, work):
    def lines(market, n, times=1):
        rows = [{"trd_clcln_ymd": "2025-01-01", "whsl_mrkt_cd": market, "totprc": str(i) if i else None} for i in range(n)]
        return [tuple(row.get(name) for name in SALE_SCHEMA.fieldNames()) for row in rows] * times

    once = lines("once", 1000) + lines("once", 3)
    sales = spark.createDataFrame(once + lines("twice", 500, 2) + lines("six", 2, 6), SALE_SCHEMA)
    assert {r.whsl_mrkt_cd for r in boards.suspected_loads(sales).collect()} == {"twice", "six"}
    sales.write.parquet(f"{work}/kat_sale.parquet")
    repaired = boards.sales_rerun_repair(spark, work, f"{work}/w").collect()
    assert Counter(map(tuple, repaired)) == Counter(once + lines("twice", 500) + lines("six", 2))


def test_price_board_shows_the_latest_day(spark, work):
    board = boards.live_price_board(spark, data_dir("sf0.01"), work).collect()
    assert len({str(r.last_time)[:10] for r in board}) == 1
    assert all(r.low_price <= r.last_price <= r.high_price for r in board)


def test_price_board_counts_a_trade_once_as_its_latest_poll_returned_it(spark, work, monkeypatch):
    def polled(hour, seq, time, price):
        row = {"poll_time": dt.datetime(2025, 1, 2, hour, tzinfo=dt.timezone.utc), "auctn_seq": seq, "scsbd_dt": time,
               "scsbd_prc": price, "unit_qty": "1", "whsl_mrkt_nm": "market", "gds_mclsf_nm": "apple"}
        return tuple(row.get(name) for name in TRADE_POLL_SCHEMA.fieldNames())

    revised = polled(10, "revised", "2025-01-02 08:00:00", "7")
    polls = [
        polled(9, "revised", "2025-01-02 08:00:00", "5"), revised, revised, polled(9, "day before", "2025-01-01 08:00:00", "1"),
        polled(9, "no time left", "2025-01-02 08:30:00", "2"), polled(10, "no time left", None, "2"),
        polled(9, "moved", "2025-01-02 08:40:00", "3"), polled(10, "moved", "2025-01-01 08:40:00", "3"),
        polled(9, None, "2025-01-02 08:10:00", "4"), polled(10, None, "2025-01-02 08:20:00", "9"),
    ]
    spark.createDataFrame(polls, TRADE_POLL_SCHEMA).write.parquet(f"{work}/real_time.parquet")
    stored = []
    monkeypatch.setattr(sinks, "partitioned_write", lambda df, *to, put=sinks.partitioned_write: (stored.append(df), put(df, *to)))
    board = boards.live_price_board(spark, work, f"{work}/w").collect()
    assert [(r.whsl_mrkt_nm, r.item, r.variety, r.last_price, r.low_price, r.high_price, r.trades) for r in board] == [
        ("market", "apple", None, 9, 7, 9, 2)]
    # Names come last in both shuffles; the stored table has all columns of staged trades.
    columns = stored[0].columns
    assert sorted(columns) == sorted(["auctn_seq", *staging.STAGED_TRADE_COLUMNS, "bid_date"])
    assert columns.index("corp_cd") < columns.index("whsl_mrkt_nm") and columns.index("item_id") < columns.index("item")


def test_crops_and_outlook(spark):
    outlook = boards.regional_forecast(spark, data_dir("sf0.01"))
    assert outlook.where("temp_low > temp_high OR wind_max = -999").count() == 0
    fit = boards.crop_suitability(spark, data_dir("sf0.001"))
    parcels = spark.read.parquet(f"{data_dir('sf0.001')}/parcels.parquet").count()
    assert fit.count() == 60 * parcels and fit.where("score NOT BETWEEN 0 AND 1").count() == 0


def test_refreshes_run_again_without_repeating_rows(spark, work):
    first = refresh.forecast_refresh(spark, data_dir("sf0.001"), f"{work}/f").count()
    assert first and refresh.forecast_refresh(spark, data_dir("sf0.001"), f"{work}/f").count() == first
    messages = Counter(refresh.price_alert_refresh(spark, data_dir("sf0.001"), f"{work}/p").collect())
    # The raw table now holds the latest poll alone; alerts still cover all staged trades.
    polls = spark.read.parquet(f"{data_dir('sf0.001')}/real_time.parquet")
    polls.where(F.col("poll_time") == polls.select(F.max("poll_time")).scalar()).write.parquet(f"{work}/t/real_time.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/price_conditions.parquet").write.parquet(f"{work}/t/price_conditions.parquet")
    assert Counter(refresh.price_alert_refresh(spark, f"{work}/t", f"{work}/p").collect()) == messages


def test_a_later_day_appends_only_its_own_sales(spark, work):
    sales = spark.read.parquet(f"{data_dir('sf0.001')}/kat_sale.parquet")
    days = [r[0] for r in sales.select("trd_clcln_ymd").distinct().orderBy("trd_clcln_ymd").limit(2).collect()]
    for day in days:
        table = ingest.land_and_append_sales(spark, sales.where(F.col("trd_clcln_ymd") == day), work)
    assert table.count() == sales.where(F.col("trd_clcln_ymd").isin(days)).count()


def test_status_of_odd_bodies(spark):
    good = '{"response":{"header":{"resultCode":"00"},"body":{"totalCount":"3"}}}'
    rows = spark.createDataFrame([(good,), (good + " x",), (good + good,)], "body string")
    status = lambda codes: [r.status for r in api.api_response_status(rows, codes).collect()]
    assert status(None) == status(("00",)) == ["ready", "error", "error"]
    assert status(("0",)) == ["error"] * 3


def test_upsert_keeps_rows_without_a_date(spark, work):
    table = lambda *rows: spark.createDataFrame(rows, "k int, v int, d date")
    upsert = lambda df: sinks.upsert_partitions(spark, df, f"{work}/t", ["k"], "d", f"{work}/scratch")
    upsert(table((1, 1, None), (2, 2, dt.date(2025, 1, 1))))
    upsert(table((3, 99, None)))
    upsert(table((2, 5, dt.date(2025, 1, 1))))
    assert sorted((r.k, r.v) for r in spark.read.parquet(f"{work}/t").collect()) == [(1, 1), (2, 5), (3, 99)]


def test_an_empty_retry_clears_its_messages(spark, work):
    messages = spark.createDataFrame([("a",)], "value string")
    assert sinks.message_publish(messages, "t", work + "/o", 1) and sinks.message_publish(messages, "t", work + "/o", 2)
    assert not sinks.message_publish(messages.limit(0), "t", work + "/o", 2)
    assert sinks.read_outbox(spark, work + "/o").count() == 1


def test_few_files_for_each_date(spark, work):
    days = spark.range(16000, numPartitions=16).select("id", F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 20).cast("int")).alias("d"))
    sinks.partitioned_write(days, work + "/t", "d")
    assert len(spark.read.parquet(work + "/t").inputFiles()) <= 40


def test_streams_take_a_single_poll_and_landings_an_empty_table(spark, work):
    polls = spark.read.parquet(f"{data_dir('sf0.001')}/real_time.parquet")
    polls.where(F.col("poll_time") == polls.select(F.max("poll_time")).scalar()).write.parquet(f"{work}/one/real_time.parquet")
    assert streams.stream_trade_staging(spark, f"{work}/one", f"{work}/s").count() > 0
    spark.read.parquet(f"{data_dir('sf0.001')}/kat_sale.parquet").limit(0).write.parquet(f"{work}/none/kat_sale.parquet")
    assert ingest.sales_landing(spark, f"{work}/none", f"{work}/l").count() == 0
