"""Physical-plan checks: no Python in the hot path, no pair-building joins, pruned scans."""

import pytest

from agrilens.plans import reports
from conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reports.staged_sales, reports.staged_trades, reports.variety_price_trend, reports.flow_links,
    reports.price_condition_match, reports.price_alerts, reports.forecast_pivot, reports.warning_alerts,
])
def test_no_python_and_no_pair_joins(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert not any(n in plan for n in PAIR_JOINS), plan


def test_price_trend_reads_only_needed_columns_and_combines_map_side(spark):
    df = reports.variety_price_trend(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    for used in ("avgprc", "unit_qty", "trd_clcln_ymd", "gds_mclsf_nm", "gds_sclsf_nm"):
        assert used in schema
    for unused in ("corp_nm", "plor_nm", "totprc", "hgprc"):
        assert unused not in schema
    assert plan.count("HashAggregate") >= 2 or "partial_avg" in plan


def test_windows_are_partitioned(spark):
    plan = plan_of(reports.flow_nodes(spark, data_dir("sf0.001")))
    assert "Window" in plan and "SinglePartition" not in plan
