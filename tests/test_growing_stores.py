"""Stores that grow run by run: streams over many micro-batches, price sums, snapshots and gaps."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F
from agrilens.plans import expected_sql, ingest
from agrilens.schemas import SALE_SCHEMA
from agrilens.streaming import trades
from conftest import data_dir, duck_over
from helpers import bag


def some_polls(spark, n):
    polls = spark.read.parquet(f"{data_dir('sf0.001')}/real_time.parquet")
    times = [r[0] for r in polls.select("poll_time").distinct().orderBy("poll_time").limit(n).collect()]
    return polls.where(F.col("poll_time").isin(times)), times


def test_a_large_poll_is_landed_by_several_tasks_and_taken_whole(spark, work, monkeypatch):
    monkeypatch.setattr(trades, "ROWS_PER_TASK", 3)
    polls = spark.read.parquet(f"{data_dir('sf0.01')}/real_time.parquet")
    times = sorted(r.poll_time for r in polls.groupBy("poll_time").count().orderBy(F.desc("count")).limit(4).collect())
    polls = polls.where(F.col("poll_time").isin(times))
    trades.land_polls(polls, work + "/l")
    largest = polls.groupBy("poll_time").count().agg(F.max("count")).first()[0]
    landed = spark.read.json(work + "/l/polls")
    per_poll = Counter(path.split("poll=")[1].split("/")[0] for path in landed.inputFiles())
    assert largest > 6 and max(per_poll.values()) > 1
    sizes = []

    def each(batch, batch_id):
        sizes.append(trades.marked_polls(spark, work + "/l", batch).count())

    stream = trades.read_poll_stream(spark, work + "/l", max_polls=1).writeStream.foreachBatch(each)
    stream.option("checkpointLocation", work + "/c").trigger(availableNow=True).start().awaitTermination()
    assert sizes == [polls.where(F.col("poll_time") == t).count() for t in times]


def test_gaps_are_fetched_once_and_stay_filled(spark, work):
    for folder in ("sf0.01", "odd"):
        tables = data_dir(folder)
        want = bag(duck_over(tables).sql(expected_sql.SALES_GAP_FILL).fetchall())
        first = ingest.sales_gap_fill(spark, tables, f"{work}/{folder}")
        assert first.columns == SALE_SCHEMA.fieldNames()
        assert bag(first.collect()) == want
        assert ingest.sales_gap_fill(spark, tables, f"{work}/{folder}").count() == 0
