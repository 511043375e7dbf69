"""Writers keep reruns idempotent; streams equal the batch result and survive restarts."""

import datetime as dt
import os
import posixpath

from pyspark.sql import functions as F

from agrilens.operators import staging, weather
from agrilens.plans import ingest, refresh
from agrilens.schemas import SALE_SCHEMA, TRADE_POLL_SCHEMA
from agrilens.sources import sinks
from agrilens.streaming import trades as trade_streams
from agrilens.streaming import warnings as warning_streams
from conftest import data_dir
from helpers import bag


def files_under(path):
    return sorted(
        os.path.relpath(os.path.join(d, f), path)
        for d, _, fs in os.walk(path) for f in fs if not f.startswith((".", "_"))
    )


def sales(spark, rows):
    names = SALE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SALE_SCHEMA)


def test_landing_rerun_replaces_only_its_folders(spark, work):
    day1 = [dict(trd_clcln_ymd="2025-01-01", whsl_mrkt_cd="1", avgprc="10", plor_nm="경북 청송")]
    day2 = [dict(trd_clcln_ymd="2025-01-02", whsl_mrkt_cd="1", avgprc="20")]

    def keyed(df):
        return df.select("*", F.regexp_replace("trd_clcln_ymd", "-", "").alias("land_date"),
                         F.col("whsl_mrkt_cd").alias("market"))

    root = posixpath.join(work, "landing")
    assert sinks.jsonl_landing(keyed(sales(spark, day1 + day2)), root, ["land_date", "market"])
    rerun = [dict(trd_clcln_ymd="2025-01-01", whsl_mrkt_cd="1", avgprc="11")]
    sinks.jsonl_landing(keyed(sales(spark, rerun)), root, ["land_date", "market"])
    back = sinks.read_landing(spark, root, SALE_SCHEMA, ["land_date", "market"])
    assert sorted((r.land_date, r.avgprc) for r in back.collect()) == [("20250101", "11"), ("20250102", "20")]
    empty_root = posixpath.join(work, "empty")
    assert not sinks.jsonl_landing(keyed(sales(spark, [])), empty_root, ["land_date", "market"])
    assert not os.path.exists(empty_root)


def test_partitioned_write_rewrites_only_touched_dates(spark, work):
    rows = [dict(trd_clcln_ymd=d, whsl_mrkt_cd="1", avgprc=p) for d, p in
            [("2025-01-01", "1"), ("2025-01-02", "2"), ("2025-01-02", "2")]]
    staged = staging.stage_sales(sales(spark, rows))
    path = posixpath.join(work, "stg")
    sinks.partitioned_write(staged, path, "date_time")
    folders = sorted(d for d in os.listdir(path) if d.startswith("date_time="))
    assert folders == ["date_time=2025-01-01", "date_time=2025-01-02"]
    sinks.partitioned_write(staging.stage_sales(sales(spark, [dict(trd_clcln_ymd="2025-01-02", avgprc="9")])), path)
    back = sinks.read_partitioned(spark, path, staged.schema)
    assert back.columns == staged.columns
    assert sorted((str(r.date_time), r.avgprc) for r in back.collect()) == [("2025-01-01", 1.0), ("2025-01-02", 9.0)]


def test_materialized_table_is_rebuilt_not_appended(spark, work):
    df = spark.createDataFrame([(1,), (2,)], "x long")
    path = posixpath.join(work, "t")
    sinks.table_materialize(df, "agrilens_test_table", path)
    assert sinks.table_materialize(df, "agrilens_test_table", path).count() == 2


def test_outbox_retry_overwrites_its_batch(spark, work):
    msgs = spark.createDataFrame([('{"a":1}',), ('{"a":2}',)], "value string")
    box = posixpath.join(work, "outbox")
    assert sinks.message_publish(msgs, "t", box, 3)
    assert sinks.message_publish(msgs, "t", box, 3)
    assert sinks.message_publish(msgs.limit(1), "t", box, 4)
    assert sinks.read_outbox(spark, box).count() == 3
    assert not sinks.message_publish(msgs.where("false"), "t", posixpath.join(work, "none"), 0)
    assert not os.path.exists(posixpath.join(work, "none"))


def test_publisher_receives_every_message(spark, work):
    # Defined here so that it is shipped to the Python workers by value.
    class Recorder(sinks.Publisher):
        """Publisher that appends each message to a local file (single-machine test only)."""

        def __init__(self, path):
            self.path = path

        def open(self):
            self.f = open(self.path, "a", encoding="utf-8")
            return self

        def send(self, topic, data):
            self.f.write(f"{topic}\t{data.decode('utf-8')}\n")

        def close(self):
            self.f.close()

    msgs = spark.createDataFrame([('{"a":"가"}',), ('{"a":2}',)], "value string").repartition(1)
    log_path = posixpath.join(work, "sent.txt")
    sinks.message_publish(msgs, "price-alerts", posixpath.join(work, "box"), 0, Recorder(log_path))
    with open(log_path, encoding="utf-8") as f:
        assert sorted(f.read().splitlines()) == ['price-alerts\t{"a":"가"}', 'price-alerts\t{"a":2}']


def poll_rows(spark):
    t0 = dt.datetime(2025, 1, 1, 1, 5)
    rows = []
    # (poll hour, bid minute or None, price)
    for hour, minute, price in [(0, 10, "100"), (0, 20, "110"), (1, 15, "120"), (1, 30, "130"), (1, None, "1"),
                                (2, 5, "140"), (3, 40, "150"), (3, 40, "151"), (4, 50, "160")]:
        bid = None if minute is None else f"2025-01-01 0{hour}:{minute:02d}:00"
        rows.append(dict(auctn_seq=f"{hour}-{price}", scsbd_dt=bid, scsbd_prc=price, unit_qty="1", qty="1",
                         whsl_mrkt_cd="1", whsl_mrkt_nm="가락", gds_sclsf_nm="부사",
                         poll_time=t0 + dt.timedelta(hours=hour)))
    names = TRADE_POLL_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TRADE_POLL_SCHEMA)


def test_trade_stream_equals_batch_and_restart_adds_nothing(spark, work):
    polls = poll_rows(spark)
    batch = refresh.staged_trades_from_polls(polls)
    landing = posixpath.join(work, "landing")
    target = posixpath.join(work, "staged")
    ckpt = posixpath.join(work, "ckpt")
    cut = dt.datetime(2025, 1, 1, 3, 0)
    for part in (polls.where(F.col("poll_time") < cut), polls.where(F.col("poll_time") >= cut)):
        trade_streams.land_polls(part, landing)
        q = trade_streams.stream_trade_staging(spark, landing, target, ckpt)
        q.awaitTermination(600)
    q = trade_streams.stream_trade_staging(spark, landing, target, ckpt)
    q.awaitTermination(600)
    got = trade_streams.read_staged(spark, target)
    assert bag(got.collect()) == bag(batch.collect())
    assert sorted(r.scsbd_prc for r in got.collect()) == [100, 110, 120, 130, 140, 150, 151, 160]


def test_every_poll_is_landed_whole_and_the_latest_replaces_the_table(spark, work, monkeypatch):
    polls = poll_rows(spark).withColumn("pkg_nm", F.when(F.col("qty") == "1", ""))
    # A repeated row, and a row without a number from the same second as the latest poll.
    latest = polls.where("scsbd_prc = '160'")
    same_second = latest.withColumns({"poll_time": F.col("poll_time") + F.expr("INTERVAL 0.5 SECOND"), "auctn_seq": F.lit(None).cast("string")})
    polls = polls.union(latest).union(same_second.select(*polls.columns))
    polls.write.parquet(f"{work}/real_time.parquet")
    shuffled = []
    monkeypatch.setattr(sinks, "one_task_per_folder", lambda df, keys, deal=sinks.one_task_per_folder: (shuffled.append(df), deal(df, keys))[1])
    table = ingest.realtime_trade_ingest(spark, work, f"{work}/w")
    assert table.columns == TRADE_POLL_SCHEMA.fieldNames()
    assert bag(table.collect()) == bag(latest.union(latest).union(same_second.select(*polls.columns)).collect())
    landing = f"{work}/w/landing/real_time"
    landed = sinks.read_landing(spark, landing, TRADE_POLL_SCHEMA, ["poll"])
    assert bag(landed.drop("poll").collect()) == bag(polls.collect())
    folders = [name.split("/")[0] for name in files_under(landing)]
    assert len(folders) == len(set(folders)) == 5
    # The shuffle carries the trades' own columns alone, names last.
    columns = shuffled[0].columns
    assert sorted(columns) == sorted(polls.columns) and columns.index("corp_cd") < columns.index("whsl_mrkt_nm")


def test_warning_stream_publishes_each_row_once(spark, work):
    tables = data_dir("sf0.001")
    wrn = spark.read.parquet(posixpath.join(tables, "wrn.parquet"))
    stations = spark.read.parquet(posixpath.join(tables, "weather_stations.parquet"))
    landing, box, ckpt = (posixpath.join(work, n) for n in ("landing", "box", "ckpt"))
    warning_streams.land_warnings(wrn, landing)
    for _ in range(2):
        warning_streams.stream_warning_alerts(spark, landing, stations, box, ckpt).awaitTermination(600)
    expected = weather.warning_messages(weather.warning_alerts(staging.stage_warnings(wrn), stations))
    assert bag(warning_streams.published(spark, box).collect()) == bag(expected.collect())


def test_upsert_touches_only_batch_partitions(spark, work):
    schema = "k string, d date, v long"
    target = posixpath.join(work, "t")
    first = spark.createDataFrame(
        [("a", dt.date(2025, 1, 1), 1), ("b", dt.date(2025, 1, 1), 2), ("a", dt.date(2025, 1, 2), 3)], schema)
    sinks.upsert_partitions(spark, first, target, ["k", "d"], "d", posixpath.join(work, "s1"))
    untouched = sorted(os.listdir(posixpath.join(target, "d=2025-01-01")))
    batch = spark.createDataFrame([("a", dt.date(2025, 1, 2), 30), ("c", dt.date(2025, 1, 2), 40)], schema)
    sinks.upsert_partitions(spark, batch, target, ["k", "d"], "d", posixpath.join(work, "s2"))
    got = sorted((r.k, str(r.d), r.v) for r in spark.read.parquet(target).collect())
    assert got == [("a", "2025-01-01", 1), ("a", "2025-01-02", 30), ("b", "2025-01-01", 2), ("c", "2025-01-02", 40)]
    assert sorted(os.listdir(posixpath.join(target, "d=2025-01-01"))) == untouched


def test_landing_keeps_microseconds(spark, work):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 1, 2, 3, 456789), "x")], "t timestamp, k string")
    root = posixpath.join(work, "l")
    sinks.jsonl_landing(df, root, ["k"])
    from pyspark.sql import types as T
    back = sinks.read_landing(spark, root, T.StructType([T.StructField("t", T.TimestampType())]), ["k"])
    assert back.first().t == dt.datetime(2025, 1, 1, 1, 2, 3, 456789)


def test_trade_stream_when_first_poll_has_no_times(spark, work):
    polls = poll_rows(spark)
    first = polls.select(F.min("poll_time")).first()[0]
    blank = polls.withColumn("scsbd_dt", F.when(F.col("poll_time") == first, None).otherwise(F.col("scsbd_dt")))
    expected = refresh.staged_trades_from_polls(blank)
    assert sorted(r.scsbd_prc for r in expected.collect()) == [100, 110]
    landing, target, ckpt = (posixpath.join(work, n) for n in ("landing", "staged", "ckpt"))
    for (pt,) in sorted(blank.select("poll_time").distinct().collect()):
        trade_streams.land_polls(blank.where(F.col("poll_time") == pt), landing)
    trade_streams.stream_trade_staging(spark, landing, target, ckpt, max_polls=1).awaitTermination(600)
    assert bag(trade_streams.read_staged(spark, target).collect()) == bag(expected.collect())


def test_trade_stream_over_an_empty_landing(spark, work):
    empty = poll_rows(spark).where(F.lit(False))
    landing, target, ckpt = (posixpath.join(work, n) for n in ("landing", "staged", "ckpt"))
    os.makedirs(landing)
    trade_streams.land_polls(empty, landing)
    trade_streams.stream_trade_staging(spark, landing, target, ckpt).awaitTermination(600)
    assert trade_streams.read_staged(spark, target).count() == 0


def test_warning_stream_can_publish_repeats_once(spark, work):
    tables = data_dir("odd")
    wrn = spark.read.parquet(posixpath.join(tables, "wrn.parquet"))
    stations = spark.read.parquet(posixpath.join(tables, "weather_stations.parquet"))
    landing, box, ckpt = (posixpath.join(work, n) for n in ("landing", "box", "ckpt"))
    warning_streams.land_warnings(wrn, landing)
    warning_streams.stream_warning_alerts(
        spark, landing, stations, box, ckpt, deduplicate_within="6 hours"
    ).awaitTermination(600)
    distinct = staging.stage_warnings(wrn).select("stn_id", "title", "fcst_date_time").distinct().count()
    published = warning_streams.published(spark, box)
    assert published.count() == distinct < wrn.count()


def test_landed_lines_are_compressed(spark, work):
    df = spark.createDataFrame([("가락", "a"), ("구리", "b")], "name string, k string")
    assert sinks.jsonl_landing(df, work + "/l", ["k"])
    assert {f[-8:] for f in files_under(work + "/l")} == {".json.gz"}
    assert bag(sinks.read_landing(spark, work + "/l", df.select("name").schema, ["k"]).collect()) == bag(df.collect())


def test_trades_are_landed_with_one_shuffle(spark, work, monkeypatch):
    landed = []
    monkeypatch.setattr(sinks, "jsonl_landing", lambda df, *args, **more: landed.append(df))
    trade_streams.land_polls(spark.read.parquet(posixpath.join(data_dir("sf0.001"), "real_time.parquet")), work)
    assert landed[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
