"""Runs that break off, loads that are refused, and alerts over many runs."""

import datetime as dt
import json

import pytest
from agrilens.plans import cursors


def polls(spark, *bodies):
    rows = [(i, i, 1, "m", dt.datetime(2025, 1, 1, 9 + i), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, request_id long, page_no long, market string, run_time timestamp, body string")


def grid(*times):
    return json.dumps({"Grid_AUC_ROWS": {"row": [{"SBIDTIME": t, "WHSALCD": "m", "COST": 1} for t in times]}})


def test_a_bad_time_or_body_fails_its_own_poll_alone(spark, work):
    good = grid("2025-01-01 10:00:00")
    found = cursors.add_grid_polls(spark, polls(spark, grid("soon"), good + " and more", grid("2025-13-01 10:00:00"), "", good), work)
    assert [str(r.SBIDTIME) for r in found.collect()] == ["2025-01-01 10:00:00"]
