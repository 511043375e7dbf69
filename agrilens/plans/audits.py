"""Jobs that find what went missing between the feeds, and rules of members that can't work."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrilens.operators import staging
from agrilens.plans import boards, ingest
from agrilens.plans.refresh import LATE_TRADES
from agrilens.sources.runs import Runs
from agrilens.sources.tables import broadcast_if_small, new_work_dir, read_table, shared_dir


def late_trade_repair(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Find the trades that polling lost, add them to the staged trades of ``work_dir`` and return them.

    A poll's rows are staged if they are newer than all that earlier polls staged, so a trade that
    arrives late, or shares a second with the newest one, is left out for good.  Such a trade comes back once,
    as its latest poll returned it, with the time of the first poll that had it.  Alerts take in the repaired
    trades from then on, and a further repair adds only what was lost since.
    """
    work = work_dir or new_work_dir(spark, "late-trade-repair")
    trades = staging.stage_trades(read_table(spark, tables_dir, "real_time"), keep=["auctn_seq", "poll_time"])
    # One row for each poll; the greatest time staged before a poll is the greatest of all polls before it.
    before = Window.orderBy("poll_time").rowsBetween(Window.unboundedPreceding, -1)
    polls = trades.groupBy("poll_time").agg(F.max("date_time").alias("latest"))
    polls = polls.select("poll_time", F.max("latest").over(before).alias("staged_to"))
    shared_dir(spark)
    polls = broadcast_if_small(polls.checkpoint())
    newer = F.col("staged_to").isNull() | F.coalesce(F.col("date_time") > F.col("staged_to"), F.lit(False))
    rows = trades.join(polls, "poll_time").withColumn("staged", newer)
    # None of a lost trade's rows was staged, so a staged row only has to name its trade.
    left_out = rows.where("NOT staged").select("auctn_seq", "staged", "poll_time", F.struct(*staging.STAGED_TRADE_COLUMNS).alias("trade"))
    named = rows.where("staged").select("auctn_seq", "staged")
    found = left_out.unionByName(named, allowMissingColumns=True).groupBy("auctn_seq").agg(
        F.bool_or("staged").alias("staged"),
        F.min("poll_time").alias("first_poll"),
        F.max_by("trade", "poll_time").alias("trade"),
    )
    lost = found.where(~F.col("staged")).select("auctn_seq", "first_poll", "trade.*")
    repairs = Runs(spark, posixpath.join(work, LATE_TRADES))
    run = repairs.start()
    lost = lost.join(repairs.read("trades", lost.schema).select("auctn_seq"), "auctn_seq", "left_anti")
    added = repairs.write(run, "trades", lost)
    repairs.finish(run)
    ingest._report(spark, added.groupBy("whsl_mrkt_cd", "whsl_mrkt_nm").agg(F.count("*").alias("lost")), "late-trades", "markets with lost trades")
    return added


def trade_settlement_check(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Live trades against settlements for each day, market and item: how many, of what value, and the difference.

    A trade counts once, as its latest poll returned it, and settlements count without the loads that
    reruns appended again.  Market-days that were traded but never settled are reported.
    """
    work = work_dir or new_work_dir(spark, "trade-settlement-check")
    key = ["whsl_mrkt_cd", "item_id"]
    day = lambda form: F.try_to_timestamp("trd_clcln_ymd", F.lit(form)).cast("date").alias("day")
    none = F.lit(None).cast("long")
    live = staging.stage_trades(read_table(spark, tables_dir, "real_time"), keep=["auctn_seq", "poll_time"])
    live = live.withColumn("value", F.col("scsbd_prc") * F.col("qty"))
    live = live.groupBy("auctn_seq").agg(F.max_by(F.struct("trd_clcln_ymd", *key, "value"), "poll_time").alias("trade")).select("trade.*")
    live = live.groupBy(day("yyyyMMdd"), *key).agg(F.count("*").alias("live_trades"), F.sum("value").alias("live_value"))
    settled = staging.stage_sales(boards.sales_rerun_repair(spark, tables_dir, work))
    settled = settled.groupBy(day("yyyy-MM-dd"), *key).agg(F.count("*").alias("settled_lines"), F.sum("totprc").cast("long").alias("settled_value"))
    both = live.withColumns({"settled_lines": F.lit(0).cast("long"), "settled_value": none}).unionByName(
        settled.withColumns({"live_trades": F.lit(0).cast("long"), "live_value": none})
    )
    counts = ["live_trades", "settled_lines", "live_value", "settled_value"]
    found = both.groupBy("day", *key).agg(*(F.sum(c).alias(c) for c in counts))
    found = found.withColumn("difference", F.col("settled_value") - F.col("live_value"))
    path = posixpath.join(work, "settlement_check")
    found.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(found.schema).parquet(path)
    days = stored.groupBy("day", "whsl_mrkt_cd").agg(F.sum("live_trades").alias("live_trades"), F.sum("settled_lines").alias("settled_lines"))
    ingest._report(spark, days.where("live_trades > 0 AND settled_lines = 0"), "unsettled-market-days", "market-days with trades but no settlements")
    return stored


def dead_price_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active alert rules that no price can ever set off, with the first reason and the unknown market names.

    Reasons, in order: the ``direction`` is neither U nor D, there is no ``target`` price, no trade has the
    ``variety``, none is at any ``market`` of the rule, or none has that ``pair`` of both.
    """
    trades = staging.stage_trades(read_table(spark, tables_dir, "real_time")).where("rt_price IS NOT NULL")
    pairs = trades.select("variety", F.col("whsl_mrkt_nm").alias("name")).distinct().checkpoint()
    known = lambda df, *on: df.select(*on).distinct().withColumn("known_" + on[-1] + str(len(on)), F.lit(True))
    rules = read_table(spark, tables_dir, "price_conditions").where("active").select(
        "notification_condition_id", "member_id", "price_direction", "target_price", "variety", "region"
    )
    names = rules.select("notification_condition_id", "variety", F.posexplode(F.array_distinct(F.split("region", "[|]"))).alias("at", "name"))
    names = names.join(known(pairs, "name"), "name", "left").join(known(pairs, "variety", "name"), ["variety", "name"], "left")
    unknown = F.when(F.col("known_name1").isNull(), F.struct("at", "name"))
    markets = names.groupBy("notification_condition_id").agg(
        F.transform(F.array_sort(F.collect_list(unknown)), lambda x: x["name"]).alias("unknown_markets"),
        F.count("known_name1").alias("markets"), F.count("known_name2").alias("pairs"),
    )
    judged = rules.join(markets, "notification_condition_id", "left").join(known(pairs, "variety"), "variety", "left")
    no = lambda column: F.coalesce(F.col(column), F.lit(0)) == 0
    reason = (
        F.when(~F.coalesce(F.col("price_direction").isin("U", "D"), F.lit(False)), "direction")
        .when(F.col("target_price").isNull(), "target")
        .when(F.col("known_variety1").isNull(), "variety")
        .when(no("markets"), "market")
        .when(no("pairs"), "pair")
    )
    return judged.select("notification_condition_id", "member_id", reason.alias("reason"), "unknown_markets").where("reason IS NOT NULL")
