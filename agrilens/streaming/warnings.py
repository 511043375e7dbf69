"""Stream of weather warnings: stage, label with stations, publish once each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrilens.operators import staging, weather
from agrilens.schemas import WARNING_SCHEMA
from agrilens.sources import sinks
from agrilens.sources.tables import broadcast_if_small, path_exists

LANDED_WARNING_SCHEMA = T.StructType(WARNING_SCHEMA.fields + [T.StructField("issue_day", T.StringType())])


def land_warnings(warnings: DataFrame, landing_root: str) -> bool:
    """Land warnings as JSON Lines, one folder per issue day."""
    keyed = warnings.withColumn("issue_day", F.substring("tmFc", 1, 8))
    return sinks.jsonl_landing(keyed, landing_root, ["issue_day"])


def stream_warning_alerts(spark: SparkSession, landing_root: str, stations: DataFrame, outbox: str,
                          checkpoint: str, topic: str = "weather-warnings",
                          publisher: sinks.Publisher | None = None, max_files: int | None = None,
                          deduplicate_within: str | None = None):
    """Start a stream that labels and publishes every newly landed warning once.

    The station list is a static side of a stream-static left join,
    broadcast after a size check.  Each micro-batch's messages are recorded
    in the outbox under its batch id, so a retry rewrites them instead of
    adding them again; the checkpoint makes a restart skip consumed files.

    Every landed row is published, repeats included.  With
    ``deduplicate_within`` (for example ``"6 hours"``) a warning already seen
    with the same station, title and issue time is dropped while it is
    within that delay of the stream's event-time watermark, so polls that
    return the same warning again publish it once.
    """
    st = broadcast_if_small(stations.select("stn_id", "stn_nm"), weather.STATION_BROADCAST_ROWS)
    reader = spark.readStream.schema(LANDED_WARNING_SCHEMA).option("mode", "FAILFAST")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    staged = staging.stage_warnings(reader.json(landing_root))
    if deduplicate_within:
        issued = F.to_timestamp(F.col("fcst_date_time"), "yyyy-MM-dd HH:mm:ss")
        staged = (
            staged.withColumn("_issued", issued)
            .withWatermark("_issued", deduplicate_within)
            .dropDuplicatesWithinWatermark(["stn_id", "title", "fcst_date_time"])
            .drop("_issued")
        )
    labelled = weather.warning_alerts(staged, st, check_size=False)
    messages = weather.warning_messages(labelled)

    def each(batch: DataFrame, batch_id: int) -> None:
        sinks.message_publish(batch, topic, outbox, batch_id, publisher)

    return (
        messages.writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def published(spark: SparkSession, outbox: str) -> DataFrame:
    """Every message recorded in the outbox."""
    if not path_exists(spark, outbox):
        return spark.createDataFrame([], "value string")
    return sinks.read_outbox(spark, outbox).select("value")
