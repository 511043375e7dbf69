"""Live ingestion runs, end to end, against made-up in-memory services (no network)."""

import datetime as dt
from http.client import IncompleteRead

import pytest

from agrilens.operators.quality import RequiredFieldError
from agrilens.plans import live
from agrilens.sources import api


def sale_service():
    # Made-up settlement service for the test: market 1 has 3 rows (pages of 2),
    # market 2 is not ready yet, market 3 answers with an error.
    def get(url, timeout):
        import json as js
        import urllib.parse as up

        q = dict(up.parse_qsl(up.urlsplit(url).query))
        market, day, page_no, size = (q["cond[whsl_mrkt_cd::EQ]"], q["cond[trd_clcln_ymd::EQ]"],
                                      int(q["pageNo"]), int(q["numOfRows"]))
        if market == "3":
            return js.dumps({"response": {"header": {"resultCode": "99", "resultMsg": "error"}}})
        total = 3 if market == "1" else 0
        items = [{"avgprc": str(100 * i), "whsl_mrkt_cd": market, "trd_clcln_ymd": day, "pkg_cd": "11", "hgprc": "900",
                  "plor_nm": "경북 청송군"} for i in range((page_no - 1) * size + 1, min(page_no * size, total) + 1)]
        body = {"totalCount": total, "pageNo": page_no, "numOfRows": size, "items": {"item": items}}
        return js.dumps({"response": {"header": {"resultCode": "0", "resultMsg": "OK"}, "body": body}},
                        ensure_ascii=False)
    return get


def test_sales_day(spark, work):
    markets = spark.createDataFrame([("1",), ("2",), ("3",)], "whsl_mrkt_cd string")
    # The service address and key are made up for the test.
    fetch = api.http_fetcher("https://example.invalid", api_key="k", retry_wait=0, get=sale_service())
    raw = live.ingest_sales_day(spark, fetch, markets, dt.date(2025, 1, 4), work)
    got = sorted((r.whsl_mrkt_cd, r.trd_clcln_ymd, r.avgprc, r.plor_nm) for r in raw.collect())
    assert got == [("1", "2025-01-03", "100", "경북 청송군"), ("1", "2025-01-03", "200", "경북 청송군"),
                   ("1", "2025-01-03", "300", "경북 청송군")]


def test_forecasts_fail_on_missing_required_field(spark, work):
    def get(url, timeout):
        import json as js
        import urllib.parse as up

        q = dict(up.parse_qsl(up.urlsplit(url).query))
        items = [{"nx": q["nx"], "ny": q["ny"], "fcstValue": "3", "fcstDate": q["base_date"], "category": "TMP",
                  "baseTime": "0200", "fcstTime": None if q["nx"] == "99" else "0300", "baseDate": q["base_date"]}]
        body = {"totalCount": 1, "pageNo": 1, "numOfRows": 290, "items": {"item": items}}
        return js.dumps({"response": {"header": {"resultCode": "0"}, "body": body}})

    # The service address and key are made up for the test.
    fetch = api.http_fetcher("https://example.invalid", api_key="k", get=get)
    ok_cells = spark.createDataFrame([("60", "127"), ("61", "128")], "nx string, ny string")
    raw = live.ingest_forecasts(spark, fetch, ok_cells, dt.date(2025, 3, 7), work + "/a")
    assert sorted((r.nx, r.fcstTime, r.baseDate) for r in raw.collect()) == [("60", "0300", "20250307"), ("61", "0300", "20250307")]
    bad_cells = spark.createDataFrame([("99", "1")], "nx string, ny string")
    from agrilens.operators.quality import RequiredFieldError
    try:
        live.ingest_forecasts(spark, fetch, bad_cells, dt.date(2025, 3, 7), work + "/b")
        raised = False
    except RequiredFieldError:
        raised = True
    assert raised


def test_trade_poll_and_warnings(spark, work):
    def get(url, timeout):
        import json as js

        if "WthrWrn" in url:
            items = [{"stnId": "108", "title": "강풍 (*)", "tmFc": "202501010900", "tmSeq": "1"}]
        else:
            items = [{"auctn_seq": "1", "scsbd_dt": "2025-01-01 09:00:00", "scsbd_prc": "1000", "unit_qty": "2"}]
        body = {"totalCount": 1, "pageNo": 1, "numOfRows": 10, "items": {"item": items}}
        return js.dumps({"response": {"header": {"resultCode": "0"}, "body": body}}, ensure_ascii=False)

    # The service address and key are made up for the test.
    fetch = api.http_fetcher("https://example.invalid", api_key="k", get=get)
    raw = live.ingest_trade_poll(spark, fetch, dt.datetime(2025, 1, 1, 10, 5), work + "/landing", work + "/raw")
    (r,) = raw.collect()
    assert (r.auctn_seq, r.scsbd_prc) == ("1", "1000") and r.poll_time is not None
    (w,) = live.ingest_warnings(spark, fetch, work + "/w").collect()
    assert w.title == "강풍 (*)"


def test_auctions_are_read_to_the_last_row_and_follow_the_cursor(spark, work):
    # Made-up grid service for the test: market 1 has 2,500 bids in a day; market 2 fails on its second page.
    def get(url, timeout):
        import json as js
        import urllib.parse as up

        parts = up.urlsplit(url)
        grid, first, last = parts.path.split("/")[-3:]
        market = dict(up.parse_qsl(parts.query))["WHSALCD"]
        if market == "2" and first != "1":
            raise OSError("down")
        rows = [{"SBIDTIME": f"2025-02-17 09:{i // 60:02d}:{i % 60:02d}", "WHSALCD": market, "COST": i}
                for i in range(int(first), min(int(last), 2500) + 1)]
        return js.dumps({grid: {"totalCnt": 2500, "row": rows}})

    houses = spark.createDataFrame([("1", "11"), ("2", "21")], "WHSALCD string, CMPCD string")
    # The service address and key are made up for the test.
    fetch = api.http_fetcher("https://example.invalid", api_key="k", retries=0, get=get)
    for _ in range(2):
        raw = live.ingest_auctions(spark, fetch, houses, dt.date(2025, 2, 17), work)
        assert raw.groupBy("WHSALCD").count().collect() == [("1", 2500)]
        assert raw.select("COST").distinct().count() == 2500


def settlements(calls, broken, missing=()):
    """A made-up settlement service with one line for each market-day; it notes every call in ``calls``, a folder."""
    def get(url, timeout):
        import json as js
        import os
        import urllib.parse as up
        import uuid

        q = dict(up.parse_qsl(up.urlsplit(url).query))
        market, day = q["cond[whsl_mrkt_cd::EQ]"], q["cond[trd_clcln_ymd::EQ]"]
        open(os.path.join(calls, f"{market} {day} {uuid.uuid4()}"), "w").close()
        if market in broken:
            raise IncompleteRead(b"")
        line = {"avgprc": "5", "hgprc": None if market in missing else "9", "pkg_cd": "1", "whsl_mrkt_cd": market, "trd_clcln_ymd": day}
        body = {"totalCount": 1, "pageNo": 1, "numOfRows": 10, "items": {"item": [line]}}
        return js.dumps({"response": {"header": {"resultCode": "0"}, "body": body}})

    return api.http_fetcher("https://example.invalid", retries=0, get=get)


def test_the_run_after_a_failed_call_makes_that_call_alone(spark, work, tmp_path):
    markets = spark.createDataFrame([(str(i),) for i in range(20)], "whsl_mrkt_cd string")
    days = dt.date(2025, 1, 2), dt.date(2025, 1, 4)
    for n, (broken, calls, lines) in enumerate([("7", 60, 57), ("", 3, 60), ("", 0, 60)]):
        noted = tmp_path / f"calls-{n}"
        noted.mkdir()
        found = live.backfill_sales(spark, settlements(str(noted), {broken}), markets, *days, work + "/w")
        assert found.count() == found.distinct().count() == lines
        assert len(list(noted.iterdir())) == calls


def test_a_load_without_required_fields_leaves_the_table_as_it_was(spark, work, tmp_path):
    markets = spark.createDataFrame([("1",), ("2",)], "whsl_mrkt_cd string")
    day = lambda n, missing: live.ingest_sales_day(spark, settlements(str(tmp_path), set(), missing), markets, dt.date(2025, 1, n), work + "/w")
    assert day(2, ()).count() == 2
    with pytest.raises(RequiredFieldError, match="kat_sale.*hgprc=1"):
        day(3, {"2"})
    assert day(2, ()).count() == 2


def test_new_warnings_follow_the_cursor_and_bad_ones_stop_the_load(spark, work):
    def service(*items):
        def get(url, timeout):
            import json as js

            rows = [{"stnId": s, "title": f"2025.01.0{d}.09:00 made up", "tmFc": "202501010900", "tmSeq": "1"} for s, d in items]
            body = {"totalCount": len(rows), "pageNo": 1, "numOfRows": 100, "items": {"item": rows}}
            return js.dumps({"response": {"header": {"resultCode": "00"}, "body": body}})

        return api.http_fetcher("https://example.invalid", retries=0, get=get)

    assert live.add_warnings(spark, service(("1", 2)), work + "/new").count() == 1
    assert live.add_warnings(spark, service(("1", 2), ("1", 3)), work + "/new").count() == 2
    assert live.ingest_warnings(spark, service(("1", 2), ("2", 2)), work + "/all").count() == 2
    with pytest.raises(RequiredFieldError, match="wrn.*stnId=1"):
        live.ingest_warnings(spark, service((None, 2)), work + "/all")
    assert live.ingest_warnings(spark, service(("1", 3)), work + "/all").count() == 1
