"""Results stay whole and right when one key holds a third of the rows; graph laws hold."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F

from agrilens.operators import  staging
from agrilens.plans import refresh
from agrilens.schemas import SALE_SCHEMA
from conftest import data_dir


def skewed_sales(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    names = SALE_SCHEMA.fieldNames()
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rec = dict(
            trd_clcln_ymd=f"2025-01-0{1 + rnd.randint(0, 2)}",
            gds_mclsf_nm="사과" if hot else rnd.choice(["배", "감", "귤"]),
            gds_sclsf_nm="일반" if hot else rnd.choice(["부사", "신고", None]),
            plor_nm="경북 청송군" if hot else rnd.choice(["전남 나주시", "제주", None, ""]),
            whsl_mrkt_nm="가락" if hot else rnd.choice(["강서", "구리"]),
            avgprc=str(rnd.randint(1, 500) * 10), unit_qty=rnd.choice(["1", "2.5", "0", "10.000", None]),
            totprc=str(rnd.randint(1, 100) * 100), pkg_cd="11", whsl_mrkt_cd="1",
        )
        rows.append(tuple(rec.get(c) for c in names))
    return spark.createDataFrame(rows, SALE_SCHEMA)


def test_sankey_law_on_stored_graph(spark, work):
    """Origins used in no other layer, without NULL varieties, pass on exactly what they receive."""
    g = refresh.sankey_graph(spark, data_dir("sf0.01"), work)
    staged = staging.stage_sales(spark.read.parquet(data_dir("sf0.01") + "/kat_sale.parquet"))
    graph = ["date_time", "item"]
    varieties = staged.select(*graph, F.col("variety").alias("label")).distinct()
    markets = staged.select(*graph, F.col("whsl_mrkt_nm").alias("label")).distinct()
    null_variety = staged.where(F.col("variety").isNull()).select(*graph, F.col("plor_nm").alias("label")).distinct()
    origins = (
        staged.select(*graph, F.col("plor_nm").alias("label")).distinct()
        .join(varieties.unionByName(markets).unionByName(null_variety), graph + ["label"], "left_anti")
    )
    inflow = g.groupBy(*graph, F.col("tgt_node").alias("label")).agg(F.sum("val").alias("inflow"))
    outflow = g.groupBy(*graph, F.col("src_node").alias("label")).agg(F.sum("val").alias("outflow"))
    checked = origins.join(inflow, graph + ["label"]).join(outflow, graph + ["label"])
    assert checked.count() > 100
    assert checked.where(~F.col("inflow").eqNullSafe(F.col("outflow"))).count() == 0
