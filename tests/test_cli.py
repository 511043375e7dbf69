"""The command-line runner lists its jobs and writes a job's result."""

import posixpath
from functools import partial

import pytest

from agrilens.__main__ import JOBS, main
from agrilens.sources import api
from conftest import data_dir
from test_live_ingest import sale_service


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_writes_parquet(spark, work):
    out = posixpath.join(work, "trend")
    assert main(["variety-price-trend", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["variety-price-trend"](spark, data_dir("sf0.001")).count()


def test_fetched_days_add_up_in_the_work_folder(spark, work, monkeypatch):
    monkeypatch.setattr(api, "http_fetcher", partial(api.http_fetcher, retry_wait=0, get=sale_service()))
    spark.createDataFrame([("1",)], "whsl_mrkt_cd string").write.csv(f"{work}/markets", header=True)
    for day in ("2025-01-04", "2025-01-05"):
        # The service address is made up for the test.
        assert main(["fetch-sales", "--service", "https://example.invalid", "--requests", f"{work}/markets",
                     "--date", day, "--work", f"{work}/kept", "--out", f"{work}/out"]) == 0
    days = spark.read.parquet(f"{work}/out").groupBy("trd_clcln_ymd").count().collect()
    assert sorted(map(tuple, days)) == [("2025-01-03", 3), ("2025-01-04", 3)]


def test_reports_take_no_work_folder():
    with pytest.raises(SystemExit):
        main(["price-alerts", "--tables", "t", "--work", "w"])
