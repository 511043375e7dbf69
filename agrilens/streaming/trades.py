"""Streams of trade polls: staging with the high-water rule, and price alerts."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrilens.operators import alerts, incremental, staging
from agrilens.schemas import TRADE_POLL_SCHEMA
from agrilens.sources import sinks
from agrilens.sources.tables import broadcast_if_small, file_system, path_exists

POLL_COLUMN = "poll"
STAGED_TRADE_SCHEMA = T.StructType(
    [
        T.StructField(c, T.TimestampNTZType() if c == "date_time"
                      else T.LongType() if c in ("rt_price", "scsbd_prc", "qty", "unit_qty")
                      else T.StringType())
        for c in staging.STAGED_TRADE_COLUMNS
    ]
)
BATCH_COLUMN = "batch_id"
MARKER_SCHEMA = T.StructType([T.StructField(POLL_COLUMN, T.StringType()), T.StructField("landing", T.StringType())])

# Rows of a poll that one task lands, and polls that one micro-batch takes at most.
ROWS_PER_TASK = 500_000
MOST_POLLS = 5_000
# After how many micro-batches their price summaries are merged.
MERGED_BATCHES = 50


def land_polls(polls: DataFrame, landing_root: str) -> bool:
    """Land trade polls as JSON Lines, one folder for each, and then a marker for each poll.

    A large poll is written by several tasks.  The stream reads the markers alone, and a marker
    appears only when all of its poll's files are there, so no micro-batch ever gets part of a poll.
    Land polls in poll order (as the hourly loader does) so that streams see them in order.
    """
    landing = f"landing={uuid.uuid4().hex}"
    keyed = polls.withColumn(POLL_COLUMN, F.date_format("poll_time", "yyyyMMddHHmmss"))
    sizes = keyed.groupBy(POLL_COLUMN).agg(F.ceil(F.count("*") / ROWS_PER_TASK).cast("int").alias("tasks")).checkpoint()
    dealt = keyed.join(broadcast_if_small(sizes), POLL_COLUMN).withColumn("task", F.pmod(F.xxhash64("auctn_seq"), "tasks"))
    dealt = sinks.one_task_per_folder(dealt, [POLL_COLUMN, "task"]).select(*keyed.columns)
    has_rows = not sizes.where(F.col(POLL_COLUMN).isNotNull()).isEmpty()
    if not sinks.jsonl_landing(dealt, posixpath.join(landing_root, "polls", landing), [POLL_COLUMN], balance=False, has_rows=has_rows):
        return False
    markers = sizes.select(POLL_COLUMN, F.lit(landing).alias("landing")).coalesce(1).sortWithinPartitions(POLL_COLUMN)
    markers.write.mode("append").option("maxRecordsPerFile", 1).json(posixpath.join(landing_root, "markers"))
    return True


def read_poll_stream(spark: SparkSession, landing_root: str, max_polls: int | None = None) -> DataFrame:
    """The markers of the landed polls as a stream; a micro-batch takes ``max_polls`` of them at most."""
    markers = posixpath.join(landing_root, "markers")
    # A stream can only watch a folder that exists, and may be started before the first poll lands.
    fs, path = file_system(spark, markers)
    fs.mkdirs(path)
    reader = spark.readStream.schema(MARKER_SCHEMA).option("mode", "FAILFAST")
    return reader.option("maxFilesPerTrigger", max_polls or MOST_POLLS).json(markers)


def marked_polls(spark: SparkSession, landing_root: str, markers: DataFrame) -> DataFrame:
    """The trades of the polls that ``markers`` name, read from just these polls' folders."""
    root = posixpath.join(landing_root, "polls")
    # One short row for each poll, MOST_POLLS of them at most.
    folders = [posixpath.join(root, m.landing, f"{POLL_COLUMN}={m.poll}") for m in markers.distinct().collect()]
    if not folders:
        return spark.createDataFrame([], TRADE_POLL_SCHEMA)
    return sinks.json_reader(spark, TRADE_POLL_SCHEMA).json(folders)


def _log_path(target: str, name: str) -> str:
    return target.rstrip("/") + f"__{name}"


def _batch_path(path: str, batch_id: int) -> str:
    return posixpath.join(path, f"{BATCH_COLUMN}={batch_id}")


def _write_batch(df: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Write ``df`` as the folder of ``batch_id``, which a retry replaces, and return it as stored."""
    own = _batch_path(path, batch_id)
    df.write.mode("overwrite").parquet(own)
    return df.sparkSession.read.schema(df.schema).parquet(own)


def _read_batches(spark: SparkSession, path: str, schema: T.StructType, batch_ids: Iterable[int]) -> DataFrame:
    """What these micro-batches wrote below ``path``; nothing else is listed or read."""
    own = [p for p in (_batch_path(path, i) for i in batch_ids) if path_exists(spark, p)]
    return spark.read.schema(schema).parquet(*own) if own else spark.createDataFrame([], schema)


HIGH_WATER_SCHEMA = T.StructType(
    [T.StructField("high_water", T.TimestampNTZType()), T.StructField("staged", T.LongType())]
)
PRICE_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("variety", T.StringType()),
        T.StructField("whsl_mrkt_nm", T.StringType()),
        T.StructField("rt_price", T.LongType()),
        T.StructField("date_time", T.TimestampNTZType()),
    ]
)


def stage_batch(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> DataFrame:
    """Apply the high-water rule to every poll of a micro-batch, in poll order.

    The threshold starts at the greatest time staged by earlier micro-batches.  Each one leaves
    it in a row of its own beside the target, so the next reads a single row, however long
    the stream has run.  A retry rewrites only this micro-batch's folders.  Returns the rows
    staged by this micro-batch.
    """
    log_path = _log_path(target, "high_water")
    prior = _read_batches(spark, log_path, HIGH_WATER_SCHEMA, [batch_id - 1]).first() or (None, 0)
    # The micro-batch feeds both the per-poll summary and the filtered rows;
    # keep it for this batch so its files are read once (recomputed from the
    # files if an executor is lost).
    staged = staging.stage_trades(batch, keep=["poll_time"]).persist()
    start = F.lit(None if prior[0] is None else str(prior[0])).cast("timestamp_ntz")
    new = incremental.per_poll_high_water(staged, "poll_time", "date_time", start, F.lit(prior[1] > 0))
    written = _write_batch(new.select(*staging.STAGED_TRADE_COLUMNS), batch_id, target)
    staged.unpersist()
    log_row = written.agg(
        F.greatest(F.max("date_time"), start).alias("high_water"), (F.count("*") + prior[1]).alias("staged")
    )
    _write_batch(log_row, batch_id, log_path)
    return written


def staged_prices(spark: SparkSession, summary_path: str, batch_id: int) -> DataFrame:
    """The price summary of all micro-batches up to ``batch_id``.

    Every ``MERGED_BATCHES`` of them the summaries so far are merged into one, so at most one merged
    summary and those since are read, however long the stream has run.
    """
    def merged(number: int) -> str:
        return posixpath.join(summary_path + "_merged", f"before={number}")

    def since(number: int, stop: int) -> DataFrame:
        parts = _read_batches(spark, summary_path, PRICE_SUMMARY_SCHEMA, range(number, stop))
        return parts.union(spark.read.schema(PRICE_SUMMARY_SCHEMA).parquet(merged(number))) if number else parts

    last = batch_id // MERGED_BATCHES * MERGED_BATCHES
    if last == batch_id and last:
        alerts.merge_price_summaries(since(last - MERGED_BATCHES, last)).write.mode("overwrite").parquet(merged(last))
    return alerts.merge_price_summaries(since(last, batch_id + 1))


def stream_trade_staging(spark: SparkSession, landing_root: str, target: str, checkpoint: str,
                         max_polls: int | None = None):
    """Start a stream that stages every newly landed poll into ``target``.

    Returns the started query; with ``availableNow`` it drains what has
    landed and stops.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        stage_batch(spark, marked_polls(spark, landing_root, batch), batch_id, target)

    return (
        read_poll_stream(spark, landing_root, max_polls)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_staged(spark: SparkSession, target: str) -> DataFrame:
    """The staged-trade table written by the stream."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], STAGED_TRADE_SCHEMA)
    return spark.read.schema(STAGED_TRADE_SCHEMA).parquet(target).select(*staging.STAGED_TRADE_COLUMNS)


def stream_price_alerts(spark: SparkSession, landing_root: str, conditions_path: str, target: str,
                        outbox: str, checkpoint: str, topic: str = "price-alerts",
                        publisher: sinks.Publisher | None = None, max_polls: int | None = None):
    """Stage each micro-batch of polls, then publish all current price alerts.

    Alerts depend on the trades only through their distinct prices per
    (variety, market) with the earliest time, so each micro-batch stores the
    summary of the rows it staged and the alerts are computed from the merged
    summaries, not from the whole staged history.  The conditions are reread
    every micro-batch.  The messages of a micro-batch are recorded in the
    outbox under its batch id (a retry overwrites them) and then published.
    """
    summary_path = _log_path(target, "prices")

    def each(batch: DataFrame, batch_id: int) -> None:
        new = stage_batch(spark, marked_polls(spark, landing_root, batch), batch_id, target)
        _write_batch(alerts.price_summary(new), batch_id, summary_path)
        prices = staged_prices(spark, summary_path, batch_id)
        conditions = spark.read.parquet(conditions_path)
        messages = alerts.price_alert_messages(alerts.price_alerts_from_summary(conditions, prices))
        sinks.message_publish(messages, topic, outbox, batch_id, publisher)

    return (
        read_poll_stream(spark, landing_root, max_polls)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def last_batch_messages(spark: SparkSession, outbox: str) -> DataFrame:
    """Messages recorded by the latest micro-batch in the outbox."""
    if not path_exists(spark, outbox):
        return spark.createDataFrame([], "value string")
    box = spark.read.parquet(outbox)
    last = box.select(F.max(F.col("batch_id").cast("long"))).scalar()
    return box.where(F.col("batch_id").cast("long") == last).select("value")
