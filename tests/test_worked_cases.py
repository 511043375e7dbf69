"""Small hand-made inputs with odd rows: NULLs, halves, ties, zero amounts, Hangul."""

import datetime as dt
import json

import pytest
from pyspark.sql import Row

from agrilens.operators import  staging, weather
from agrilens.schemas import FORECAST_SCHEMA, SALE_SCHEMA, TRADE_SCHEMA, WARNING_SCHEMA


def raw_rows(spark, schema, rows):
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def test_trade_cleaning(spark):
    rows = [
        dict(scsbd_prc="25000.000", unit_qty="10.000", plor_nm="경북 청송군", scsbd_dt="2025-03-07 09:00:00"),
        dict(scsbd_prc="5", unit_qty="2", plor_nm=None),
        dict(scsbd_prc="1000", unit_qty="0.4", plor_nm=""),
        dict(scsbd_prc="1000", unit_qty="0", plor_nm=" 제주"),
        dict(scsbd_prc="n/a", unit_qty="2.5", plor_nm="제주"),
        dict(scsbd_prc="1d", unit_qty="2", plor_nm="제주"),
    ]
    out = staging.stage_trades(raw_rows(spark, TRADE_SCHEMA, rows)).collect()
    got = [(r.rt_price, r.unit_qty, r.plor_nm, r.scsbd_prc) for r in out]
    assert got == [
        (2500, 10, "경북", 25000),
        (3, 2, "미상", 5),
        (2500, 0, "", 1000),
        (None, 0, "", 1000),
        (None, 3, "제주", None),
        (None, 2, "제주", None),
    ]
    assert out[0].date_time == dt.datetime(2025, 3, 7, 9, 0)
    assert out[1].date_time is None


def sales_case(spark):
    # (date, item, variety, grade, origin, market, avgprc, unit_qty, totprc)
    data = [
        ("2025-03-06", "apple", "fuji", "A", "north", "m1", "900", "1", "9000"),
        ("2025-03-06", "pear", "bosc", "A", "south", "m1", "700", "1", "700"),
        ("2025-03-07", "apple", "fuji", "A", "north", "m1", "1000", "1", "10000"),
        ("2025-03-07", "apple", "fuji", "B", "north", "m2", "2002", "2", "4000"),
        ("2025-03-07", "apple", "gala", "A", "south", "m1", "500", "0", "500"),
        ("2025-03-07", "apple", None, "A", "south", "m2", "300", "1", "300"),
    ]
    rows = [
        dict(trd_clcln_ymd=d, gds_mclsf_nm=i, gds_sclsf_nm=v, grd_nm=g, plor_nm=o, whsl_mrkt_nm=m,
             avgprc=a, unit_qty=q, totprc=t, pkg_cd="11", whsl_mrkt_cd=m)
        for d, i, v, g, o, m, a, q, t in data
    ]
    return staging.stage_sales(raw_rows(spark, SALE_SCHEMA, rows))


CONDITIONS = [
    # made-up member rules for the test
    (1, "u1", 100, "U", "m1|m2", True),
    (2, "u1", 110, "U", "m1", True),
    (3, "u2", 100, "D", "m1|m1", True),
    (4, "u3", 90, "D", "m1", True),
    (5, "u4", 1, "U", "m1", False),
    (6, "u5", 1, "U", "m9| m2", True),
    (7, "u6", 1, "X", "m1", True),
    (8, "u7", 1, "u", "m1", True),
    (9, "u8", None, "U", "m1", True),
    (10, "u9", 1, "U", None, True),
    (11, "u10", 1, "U", "m1", None),
]


def conditions_df(spark, rows=CONDITIONS, variety="v"):
    return spark.createDataFrame(
        [(i, m, t, d, r, a, variety) for i, m, t, d, r, a in rows],
        "notification_condition_id long, member_id string, target_price long, price_direction string, "
        "region string, active boolean, variety string",
    )


def trades_df(spark, rows, variety="v"):
    return spark.createDataFrame(
        [(variety, m, p, dt.datetime(2025, 3, 7, 9, mi) if mi is not None else None) for m, mi, p in rows],
        "variety string, whsl_mrkt_nm string, rt_price long, date_time timestamp_ntz",
    )


TRADES = [("m1", 0, 90), ("m1", 1, 100), ("m1", 2, 120), ("m1", 3, 100), ("m2", 4, 150), ("m10", 5, 110)]


def test_forecast_pivot_case(spark):
    rows = [
        dict(nx="60", ny="127", fcstDate="20250307", fcstTime="0300", category="TMP", fcstValue="3", baseDate="20250307", baseTime="0200"),
        dict(nx="60", ny="127", fcstDate="20250307", fcstTime="0300", category="TMP", fcstValue="5", baseDate="20250307", baseTime="0200"),
        dict(nx="60", ny="127", fcstDate="20250307", fcstTime="0300", category="POP", fcstValue="20", baseDate="20250307", baseTime="0200"),
        dict(nx="60", ny="127", fcstDate="20250307", fcstTime="0400", category="TMX", fcstValue="9", baseDate="20250307", baseTime="0200"),
        dict(nx="60", ny="127", fcstDate="20250307", fcstTime="0400", category="PCP", fcstValue="강수없음", baseDate="20250307", baseTime="0200"),
    ]
    raw = raw_rows(spark, FORECAST_SCHEMA, rows)
    assert staging.count_non_numeric_forecasts(raw).first().non_numeric == 1
    wide = {r.fcst_date_time: r for r in weather.forecast_pivot(staging.stage_forecast(raw)).collect()}
    r3 = wide["2025-03-07 03:00:00"]
    assert (r3.TMP, r3.POP) == (5.0, 20.0)
    assert sum(v is None for v in r3.asDict().values()) == 11
    r4 = wide["2025-03-07 04:00:00"]
    assert all(r4[c] is None for c in ["PCP", "POP", "TMP", "WSD"]) and "TMX" not in r4.asDict()


def test_warning_titles_and_messages(spark):
    rows = [
        dict(stnId="108", title="강풍 (*)", tmFc="202503070900"),
        dict(stnId="108", title="강풍 (*) ", tmFc="202503070900"),
        dict(stnId="999", title=" (*) 호우", tmFc="202503070900"),
        dict(stnId="108", title="호우\t(*)", tmFc="202503070900"),
        dict(stnId="108", title="호우 (*)\n", tmFc="202503070900"),
        dict(stnId="108", title=" 대설（*）", tmFc="202503070900"),
    ]
    stations = spark.createDataFrame([("108", "서울", "서울")], "stn_id string, stn_nm string, wrn_region string")
    labelled = weather.warning_alerts(staging.stage_warnings(raw_rows(spark, WARNING_SCHEMA, rows)), stations).collect()
    assert [(r.stn_nm, r.title) for r in labelled] == [
        ("서울", "강풍"), ("서울", "강풍 (*)"), (None, "(*) 호우"), ("서울", "호우"), ("서울", "호우 (*)"),
        ("서울", "대설（*）"),
    ]
    assert labelled[0].fcst_date_time == "2025-03-07 09:00:00"
    msg = weather.warning_messages(spark.createDataFrame(labelled[:1])).first().value
    assert json.loads(msg) == {"station_id": "서울", "title": "강풍"}


def test_drop_envelope_fields_ignores_absent(spark):
    df = spark.createDataFrame([Row(a=1, ROW_NUM=2)])
    assert staging.drop_envelope_fields(df, ["ROW_NUM", "SALEDATE"]).columns == ["a"]


def test_strict_forecast_staging_fails_on_text_values(spark):
    from agrilens.plans import reports
    from conftest import data_dir

    with pytest.raises(ValueError):
        reports.staged_forecast(spark, data_dir("sf0.001"), strict=True)
