"""Paged responses: status, page plan, flattening, fan-out and replayed scans."""

import datetime as dt
import json

from pyspark.sql import functions as F

from agrilens.sources import api
from agrilens.schemas import WARNING_SCHEMA


def page(total, page_no, size, items, code="0"):
    body = {"totalCount": total, "pageNo": page_no, "numOfRows": size, "items": {"item": items}}
    return json.dumps({"response": {"header": {"resultCode": code, "resultMsg": "OK"}, "body": body}},
                      ensure_ascii=False)


def item(n):
    return {"stnId": str(n), "title": f"경보 {n}", "tmFc": "202501010000", "tmSeq": None}


def pages_df(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    rid = 0

    def add(req, page_no, body):
        nonlocal rid
        rid += 1
        rows.append((rid, req, "warning", None, None, page_no, 2, t0, body))

    add(1, 1, page(5, 1, 2, [item(1), item(2)]))
    add(1, 2, page(5, 2, 2, [item(3), item(4)]))
    add(1, 3, page(5, 3, 2, [item(5)]))
    add(2, 1, page(4, 1, 2, [item(1), item(2)]))
    add(2, 2, page(4, 2, 2, [item(3), item(4)]))
    add(2, 2, page(4, 2, 2, [item(3), item(4)]))  # the same page fetched twice
    add(3, 1, page(2, 1, 2, [item(1), item(2)]))
    add(4, 1, page(0, 1, 2, []))
    add(5, 1, page(4, 1, 2, [item(1), item(2)]))
    add(5, 2, page(0, 2, 2, []))
    add(6, 1, json.dumps({"response": {"header": {"resultCode": "99", "resultMsg": "quota"}}}))
    add(7, 1, "")
    add(8, 1, "<html>not json</html>")
    add(9, 1, "[1, 2]")
    return spark.createDataFrame(
        rows, "response_id long, request_id long, feed string, req_market string, req_date string, "
              "page_no long, num_of_rows long, fetched_at timestamp, body string")


def test_status(spark):
    st = {(r.request_id, r.page_no): r.status for r in api.api_response_status(pages_df(spark)).collect()}
    assert st[(1, 1)] == "ready" and st[(4, 1)] == "not_ready" and st[(5, 2)] == "not_ready"
    assert st[(6, 1)] == st[(7, 1)] == st[(8, 1)] == st[(9, 1)] == "error"


def test_page_plan(spark):
    first = pages_df(spark).where(F.col("page_no") == 1)
    plan = sorted((r.request_id, r.page_no) for r in api.api_page_plan(first).collect())
    assert plan == [(1, 2), (1, 3), (2, 2), (5, 2)]


def test_flatten(spark):
    rows, rejected = api.api_envelope_flatten(pages_df(spark), WARNING_SCHEMA)
    per_request = {}
    for r in rows.collect():
        per_request[r.request_id] = per_request.get(r.request_id, 0) + 1
    assert per_request == {1: 5, 2: 4, 3: 2}
    assert sorted(r.request_id for r in rejected.collect()) == [6, 7, 8, 9]
    one = rows.where(F.col("request_id") == 1).orderBy("stnId").first()
    assert one.title == "경보 1" and one.tmSeq is None


def test_replayed_scan_reproduces_recorded_pages(spark):
    recorded = pages_df(spark)
    requests = recorded.where(F.col("page_no") == 1).select(
        "request_id", "feed", "req_market", "req_date",
        F.create_map(F.lit("pageNo"), F.lit("1"), F.lit("numOfRows"), F.lit("2")).alias("params"),
    )
    got = api.api_paged_scan(requests, api.recorded_fetcher(recorded), materialize=False)
    pairs = sorted((r.request_id, r.page_no) for r in got.select("request_id", "page_no").distinct().collect())
    assert pairs == sorted({(r.request_id, r.page_no) for r in recorded.collect()})


def test_fanout_overrides_base(spark):
    markets = spark.createDataFrame([("100",), ("200",)], "m string")
    req = api.api_request_fanout({"pageNo": "1", "numOfRows": "1000", "whsl_mrkt_cd": "x"}, markets,
                                 {"whsl_mrkt_cd": F.col("m"), "trd_clcln_ymd": F.lit("2025-01-03")})
    got = sorted(tuple(sorted(r.params.items())) for r in req.collect())
    assert got[0] == (("numOfRows", "1000"), ("pageNo", "1"), ("trd_clcln_ymd", "2025-01-03"), ("whsl_mrkt_cd", "100"))


def test_grid_rows(spark):
    from pyspark.sql import types as T
    row_schema = T.StructType([T.StructField("ROW_NUM", T.LongType()), T.StructField("SBIDTIME", T.StringType())])
    bodies = [
        (1, json.dumps({"Grid_AUC_ROWS": {"row": [{"ROW_NUM": 1, "SBIDTIME": "2025-01-01 09:00:00"}]}})),
        (2, json.dumps({"Grid_AUC_ROWS": {"row": []}})),
        (3, json.dumps({"Other": {}})),
        (4, "not json"),
    ]
    df = spark.createDataFrame(bodies, "response_id long, body string")
    rows, errors = api.grid_rows_flatten(df, "Grid_AUC_ROWS", row_schema, {"SBIDTIME": "yyyy-MM-dd HH:mm:ss"})
    assert [(r.response_id, r.SBIDTIME) for r in rows.collect()] == [(1, dt.datetime(2025, 1, 1, 9))]
    assert sorted(r.response_id for r in errors.collect()) == [3, 4]


def test_scan_hooks(spark):
    recorded = pages_df(spark)
    requests = recorded.where(F.col("page_no") == 1).select(
        "request_id", "feed", "req_market", "req_date",
        F.create_map(F.lit("pageNo"), F.lit("1")).alias("params"),
    )
    only_first = api.api_paged_scan(requests, api.recorded_fetcher(recorded), materialize=False,
                                    plan=api.no_further_pages, check=api.api_response_status)
    assert set(r.page_no for r in only_first.collect()) == {1}
    assert "status" in only_first.columns
    checkpointed = api.api_paged_scan(requests, api.recorded_fetcher(recorded), materialize=True)
    assert checkpointed.count() == recorded.count()


def test_http_fetcher_path_with_a_stand_in_service(spark):
    """The executor-side fetch loop, retries and paging, against an in-memory stand-in service."""

    # Made-up responses for the test: 5 items over pages of 2; the first call of page 2 fails.
    # Everything it uses is local, so it is shipped to the Python workers by value.
    def stand_in_get(url, timeout):
        import json as js
        import urllib.parse as up

        q = dict(up.parse_qsl(up.urlsplit(url).query))
        assert q["serviceKey"] == "k"
        n = int(q["pageNo"])
        if n == 2 and not getattr(stand_in_get, "failed", False):
            stand_in_get.failed = True
            raise OSError("temporary failure")
        items = [{"stnId": str(i), "title": "t", "tmFc": "202501010000", "tmSeq": "1"}
                 for i in range(2 * n - 1, min(2 * n, 5) + 1)]
        body = {"totalCount": 5, "pageNo": n, "numOfRows": 2, "items": {"item": items}}
        return js.dumps({"response": {"header": {"resultCode": "0", "resultMsg": "OK"}, "body": body}})

    requests = spark.createDataFrame(
        [(1, "warning", None, None, {"pageNo": "1", "numOfRows": "2"})],
        "request_id long, feed string, req_market string, req_date string, params map<string,string>",
    ).repartition(1)
    # The service address and key are made up for the test.
    fetch = api.http_fetcher("https://example.invalid/list", api_key="k", retry_wait=0, get=stand_in_get)
    pages = api.api_paged_scan(requests, fetch, materialize=True)
    assert "body" in pages.columns and "serviceKey" not in str(pages.collect())
    rows, rejected = api.api_envelope_flatten(pages.withColumn("response_id", F.col("page_no")), WARNING_SCHEMA)
    assert sorted(r.stnId for r in rows.collect()) == ["1", "2", "3", "4", "5"]
    assert rejected.count() == 0


def test_feed_requests_and_urls(spark):
    import datetime as dt2

    from agrilens.sources import feeds

    markets = spark.createDataFrame([("110001",), ("210001",)], "whsl_mrkt_cd string")
    sale = feeds.sale_requests(markets, dt2.date(2025, 1, 4)).collect()
    assert sorted(r.req_market for r in sale) == ["110001", "210001"]
    assert all(r.params[feeds.SALE_DAY] == "2025-01-03" and r.params["numOfRows"] == "1000" for r in sale)
    again = feeds.sale_requests(markets, dt2.date(2025, 1, 4)).collect()
    assert sorted(r.request_id for r in sale) == sorted(r.request_id for r in again)
    back = feeds.sale_backfill_requests(markets, "2024-10-06", "2024-10-08")
    assert back.count() == 6 and back.select("request_id").distinct().count() == 6
    cells = spark.createDataFrame([("60", "127")], "nx string, ny string")
    (fc,) = feeds.forecast_requests(cells, "2025-03-07").collect()
    assert fc.params["base_date"] == "20250307" and fc.params["nx"] == "60" and fc.params["base_time"] == "0200"
    houses = spark.createDataFrame([("110001", "11000104")], "WHSALCD string, CMPCD string")
    grid = feeds.auction_grid_requests(houses, "2025-02-17")

    # Made-up service for the test: echoes the URL it was asked for (no network).
    def echo(url, timeout):
        import json as js
        return js.dumps({"url": url})

    # The service address and key are made up for the test.
    fetch = api.http_fetcher("https://example.invalid/openapi", api_key="secret", get=echo)
    (page1,) = feeds.fetch_feed(feeds.AUCTION_GRID, grid, fetch, materialize=False).collect()
    url = json.loads(page1.body)["url"]
    assert url.startswith("https://example.invalid/openapi/secret/json/Grid_") and "SALEDATE=20250217" in url
    assert "secret" not in str(grid.collect())
    (w,) = feeds.fetch_feed(feeds.WARNINGS, feeds.single_request(spark, feeds.WARNINGS), fetch, materialize=False).collect()
    assert "serviceKey=secret" in json.loads(w.body)["url"]


def test_page_size_does_not_change_fetched_rows(spark):
    # Made-up service for the test: 7 warnings served in pages of whatever size is asked for.
    def service(url, timeout):
        import json as js
        import urllib.parse as up

        q = dict(up.parse_qsl(up.urlsplit(url).query))
        n, size = int(q["pageNo"]), int(q["numOfRows"])
        items = [{"stnId": str(i), "title": f"t{i}", "tmFc": "202501010000", "tmSeq": None}
                 for i in range((n - 1) * size + 1, min(n * size, 7) + 1)]
        body = {"totalCount": 7, "pageNo": n, "numOfRows": size, "items": {"item": items}}
        return js.dumps({"response": {"header": {"resultCode": "0"}, "body": body}})

    fetch = api.http_fetcher("https://example.invalid", get=service)
    got = {}
    for size in (1, 2, 3, 7, 100):
        requests = spark.createDataFrame(
            [(1, "warning", None, None, {"pageNo": "1", "numOfRows": str(size)})],
            "request_id long, feed string, req_market string, req_date string, params map<string,string>",
        )
        pages = api.api_paged_scan(requests, fetch, materialize=False)
        rows, _ = api.api_envelope_flatten(pages.withColumn("response_id", F.col("page_no")), WARNING_SCHEMA)
        got[size] = sorted(r.stnId for r in rows.collect())
    assert all(v == [str(i) for i in range(1, 8)] for v in got.values())
