"""The three transform chains, each as one Spark job that stores its tables.

* sales: stage settlements -> price trends, latest price by origin, flow graph
* trades: stage polls with the high-water rule -> alerts -> messages -> outbox
* weather: stage forecasts -> wide forecast table; warnings -> labelled messages

Stored tables go under a work folder (a fresh one below the shared checkpoint
folder unless given).  Tables read by several consumers are written once and
read back, which both cuts lineage and keeps the consumers consistent.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrilens.operators import alerts, flows, prices, staging, weather
from agrilens.operators.incremental import newer_than_target, per_poll_high_water
from agrilens.plans import ingest
from agrilens.sources import sinks
from agrilens.sources.runs import Runs
from agrilens.sources.tables import new_work_dir, path_exists, read_table

PRICE_ALERT_TOPIC = "price-alerts"
WARNING_TOPIC = "weather-warnings"

# Where below a work folder the trades are that polling lost and a repair found again.
LATE_TRADES = "late_trades"


# --- sales -----------------------------------------------------------------------

def _stored_flow_graph(spark: SparkSession, staged: DataFrame, work: str):
    """Edges written once; nodes and links derived from that one stored reading."""
    edges_path = posixpath.join(work, "flow_edges")
    flows.flow_edges(staged).write.mode("overwrite").parquet(edges_path)
    edges = spark.read.parquet(edges_path)
    nodes_path = posixpath.join(work, "flow_nodes")
    flows.flow_nodes(edges).write.mode("overwrite").parquet(nodes_path)
    nodes = spark.read.parquet(nodes_path)
    links_path = posixpath.join(work, "flow_links")
    flows.flow_links(edges, nodes).write.mode("overwrite").parquet(links_path)
    return nodes, spark.read.parquet(links_path)


def sankey_graph(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Store the flow node and link tables; return the links with both labels.

    Both tables are built from one stored reading of the sales, so every link
    id names a stored node of the same date and item.
    """
    work = work_dir or new_work_dir(spark, "sankey-graph")
    staged = staging.stage_sales(read_table(spark, tables_dir, "kat_sale"))
    nodes, links = _stored_flow_graph(spark, staged, work)
    return flows.label_links(links, nodes)


def sales_refresh(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                  incremental: bool = False) -> DataFrame:
    """Stage the settlements (partitioned by date) and rebuild every price and flow table.

    A first run (or ``incremental=False``) stages the whole raw table.  With
    ``incremental`` and an existing staged table under ``work_dir``, only raw
    rows dated strictly after the staged maximum are staged and written,
    touching only their date partitions; as with any high-water rule, rows
    of dates already staged are not revisited (rerun those dates with
    ``sinks.partitioned_write`` to replace them).  The reports are then
    rebuilt from the whole staged table.  Returns the stored staged table.
    """
    work = work_dir or new_work_dir(spark, "sales-refresh")
    staged_path = posixpath.join(work, "stg_sales")
    staged_df = staging.stage_sales(read_table(spark, tables_dir, "kat_sale"))
    if incremental and path_exists(spark, staged_path):
        current = sinks.read_partitioned(spark, staged_path, staged_df.schema)
        staged_df = newer_than_target(current, staged_df, "date_time")
    sinks.partitioned_write(staged_df, staged_path, "date_time")
    staged = sinks.read_partitioned(spark, staged_path, staged_df.schema)
    for name, table in (
        ("variety_price_trend", prices.variety_price_trend(staged)),
        ("grade_price_trend", prices.grade_price_trend(staged)),
        ("origin_latest_price", prices.origin_latest_price(staged)),
    ):
        table.write.mode("overwrite").parquet(posixpath.join(work, name))
    _stored_flow_graph(spark, staged, work)
    return staged


def price_trend_update(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bring the stored price sums up to date and return the daily variety trend from them.

    Only settlement dates whose number of raw lines has changed since the last run on ``work_dir`` are
    aggregated again, so a new day costs that day, and a date that a rerun appended to is redone.
    Every other trend (by grade, month or year) can be had from the same sums.
    """
    path = posixpath.join(work_dir or new_work_dir(spark, "price-trend-update"), "price_parts")
    staged = staging.stage_sales(read_table(spark, tables_dir, "kat_sale"))
    schema = prices.price_parts(staged).schema
    known = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    before = known.groupBy(F.col("date_time").alias("day")).agg(F.sum("lines").alias("before"))
    now = staged.groupBy("date_time").agg(F.count("*").alias("now"))
    changed = now.join(before, F.col("date_time").eqNullSafe(F.col("day")), "left").where("before IS NULL OR before != now")
    days = changed.select(F.col("date_time").alias("day")).checkpoint()
    new = prices.price_parts(staged.join(days, F.col("date_time").eqNullSafe(F.col("day")), "left_semi"))
    sinks.partitioned_write(new, path, "date_time")
    trend = prices.trend_from_parts(sinks.read_partitioned(spark, path, schema))
    return trend.select(F.col("period").alias("date_time"), "avg_ppk", "variety", "item")


# --- trades and price alerts ------------------------------------------------------------

def staged_trades_from_polls(polls: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The trades that every poll adds in ``poll_time`` order under the high-water rule,
    starting from the staged trades ``stored`` so far, if any."""
    staged = staging.stage_trades(polls, keep=["poll_time"])
    start = {} if stored is None else {"start": stored.select(F.max("date_time")).scalar(), "start_staged": stored.exists()}
    return per_poll_high_water(staged, "poll_time", "date_time", **start).select(
        *staging.STAGED_TRADE_COLUMNS
    )


def price_alert_refresh(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stage new trades, snapshot the conditions, publish one message per alert over all staged trades.

    A later run on the same ``work_dir`` adds only trades newer than those staged, takes in those that a
    repair has added (see ``audits.late_trade_repair``),
    and records its messages as a batch of its own.  Returns the messages of this run.
    """
    work = work_dir or new_work_dir(spark, "price-alert-refresh")
    trades_path = posixpath.join(work, "stg_trades")
    polls = read_table(spark, tables_dir, "real_time")
    schema = staged_trades_from_polls(polls).withColumn("bid_date", F.to_date("date_time")).schema
    stored = spark.read.schema(schema).parquet(trades_path) if path_exists(spark, trades_path) else None
    new = staged_trades_from_polls(polls, stored).withColumn("bid_date", F.to_date("date_time"))
    sinks.append_by_date(new, trades_path, "bid_date")
    trades = spark.read.schema(schema).parquet(trades_path).drop("bid_date")
    late = Runs(spark, posixpath.join(work, LATE_TRADES)).read("trades", trades.schema)
    trades = trades.unionByName(late)
    conditions = ingest.price_condition_snapshot(spark, tables_dir, posixpath.join(work, "conditions"))
    messages = alerts.price_alert_messages(alerts.price_alerts(conditions, trades))
    outbox = posixpath.join(work, "outbox")
    batch = uuid.uuid4().hex
    if not sinks.message_publish(messages, PRICE_ALERT_TOPIC, outbox, batch):
        return spark.createDataFrame([], "value string")
    return sinks.read_outbox(spark, outbox, batch).select("value")


def published_price_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Publish every current price-alert message through the outbox; return what this run recorded there."""
    work = work_dir or new_work_dir(spark, "price-alert-publish")
    trades = staging.stage_trades(read_table(spark, tables_dir, "real_time"))
    messages = alerts.price_alert_messages(
        alerts.price_alerts(read_table(spark, tables_dir, "price_conditions"), trades)
    )
    outbox, batch = posixpath.join(work, "outbox"), uuid.uuid4().hex
    if not sinks.message_publish(messages, PRICE_ALERT_TOPIC, outbox, batch):
        return spark.createDataFrame([], "topic string, value string")
    return sinks.read_outbox(spark, outbox, batch)


def price_alerts_only_new(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          publisher: sinks.Publisher | None = None) -> DataFrame:
    """Publish and return the alert messages that no earlier run on this ``work_dir`` has sent.

    The first run takes the polls before the latest one to have been published by a run of their own.
    Every run adds what it has sent to a ledger, which nothing overwrites.  The ledger shows a run only once
    its messages are sent, so a run that breaks off may send some again but never leaves any out.
    """
    work = work_dir or new_work_dir(spark, "price-alerts-only-new")
    polls = read_table(spark, tables_dir, "real_time")
    conditions = read_table(spark, tables_dir, "price_conditions")
    ledger = Runs(spark, posixpath.join(work, "sent"))

    def publish(rows: DataFrame) -> DataFrame:
        messages = alerts.price_alert_messages(alerts.price_alerts(conditions, staging.stage_trades(rows)))
        run = ledger.start()
        new = ledger.write(run, "messages", alerts.new_messages(messages, ledger.read("messages", "value string")))
        sinks.message_publish(new, PRICE_ALERT_TOPIC, posixpath.join(work, "outbox"), run, publisher)
        ledger.finish(run)
        return new

    if not ledger.names():
        publish(polls.where(F.col("poll_time") < polls.select(F.max("poll_time")).scalar()))
    return publish(polls)


# --- weather ---------------------------------------------------------------------------------

def forecast_refresh(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stage forecasts base date by base date with the high-water rule; extend the wide table.

    Base date k stages its values after the greatest time staged by earlier
    base dates, which is the running maximum of the earlier base dates'
    greatest times; each run then pivots exactly those new values.  A later
    run on the same ``work_dir`` starts from the greatest time staged so far.
    New rows are appended to the staged table, partitioned by forecast date,
    and to the wide table.  Returns the wide table.
    """
    work = work_dir or new_work_dir(spark, "forecast-refresh")
    staged = staging.stage_forecast(read_table(spark, tables_dir, "fcst_short")).withColumn(
        "_t", F.to_timestamp_ntz("fcst_date_time", F.lit("yyyy-MM-dd HH:mm:ss"))
    )
    staged_path = posixpath.join(work, "stg_forecast")
    start = {}
    if path_exists(spark, staged_path):
        before = spark.read.schema(staged.drop("_t").schema).parquet(staged_path)
        latest = F.max(F.to_timestamp_ntz("fcst_date_time", F.lit("yyyy-MM-dd HH:mm:ss")))
        start = {"start": before.select(latest).scalar(), "start_staged": before.exists()}
    new_path = posixpath.join(work, "new", uuid.uuid4().hex)
    per_poll_high_water(staged, "base_date", "_t", **start).drop("_t").write.parquet(new_path)
    new = spark.read.parquet(new_path)
    sinks.append_by_date(new, staged_path, "fcst_date")
    wide_path = posixpath.join(work, "forecast_wide")
    sinks.load_append(weather.forecast_pivot(new), wide_path)
    return spark.read.parquet(wide_path)


def warning_alert_refresh(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rebuild staged warnings, store the labelled table, publish one message per row."""
    work = work_dir or new_work_dir(spark, "warning-alert-refresh")
    staged_path = posixpath.join(work, "stg_warnings")
    staging.stage_warnings(read_table(spark, tables_dir, "wrn")).write.mode("overwrite").parquet(staged_path)
    stations = read_table(spark, tables_dir, "weather_stations")
    labelled_path = posixpath.join(work, "warning_alerts")
    weather.warning_alerts(spark.read.parquet(staged_path), stations).write.mode("overwrite").parquet(labelled_path)
    messages = weather.warning_messages(spark.read.parquet(labelled_path))
    outbox, batch = posixpath.join(work, "outbox"), uuid.uuid4().hex
    if not sinks.message_publish(messages, WARNING_TOPIC, outbox, batch):
        return spark.createDataFrame([], "value string")
    return sinks.read_outbox(spark, outbox, batch).select("value")
