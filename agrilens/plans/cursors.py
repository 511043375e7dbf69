"""Polls of feeds that return everything so far: only rows after a stored cursor are added.

Every job may run again on the same work folder.  It starts from the cursors that earlier
runs stored there, so polls that were taken before add nothing.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrilens.plans import ingest
from agrilens.schemas import AUCTION_SCHEMA, REQUIRED_FIELDS, WARNING_SCHEMA
from agrilens.sources import api, sinks
from agrilens.sources.runs import Runs, checked_load
from agrilens.sources.tables import new_work_dir, read_table

FIRST_CURSOR = "2025-01-01 00:00:00"
_TIME = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"


def grid_auction_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Add each market's bids after its cursor to the raw auction table, and return the table."""
    return add_grid_polls(spark, read_table(spark, tables_dir, "grid_polls"), work_dir or new_work_dir(spark, "grid-auction-ingest"))


def add_grid_polls(spark: SparkSession, polls: DataFrame, work: str, grid_id: str = ingest.AUCTION_GRID_ID) -> DataFrame:
    """Add what ``polls`` (pages with ``market``, ``run_time`` and ``body``) hold after each market's cursor."""
    sent = T.StructType([T.StructField(f.name, T.StringType() if f.name == "SBIDTIME" else f.dataType) for f in AUCTION_SCHEMA])
    grid = T.StructType([T.StructField(grid_id, T.StructType([T.StructField("row", T.ArrayType(sent))]))])
    items = F.from_json("body", grid)[grid_id]["row"]
    return _after_cursor(
        spark, polls, work, "auction", "market", items, AUCTION_SCHEMA,
        lambda row: F.when(row["SBIDTIME"].rlike(_TIME), row["SBIDTIME"].try_cast("timestamp_ntz")), {"SBIDTIME"},
    )


def warning_cursor_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Add the warnings issued after the cursor to the raw warning table, and return the table."""
    return add_warning_polls(spark, read_table(spark, tables_dir, "warning_polls"), work_dir or new_work_dir(spark, "warning-cursor-ingest"))


def add_warning_polls(spark: SparkSession, polls: DataFrame, work: str) -> DataFrame:
    """Add what ``polls`` (pages with ``run_time`` and ``body``) hold after the cursor.

    The time of issue is the first one in a warning's title; warnings without one are left out.
    """
    body = F.from_json("body", api.paged_items_schema(WARNING_SCHEMA))["response"]["body"]
    items = F.when(body.isNotNull(), F.coalesce(body["items"]["item"], F.array().cast(T.ArrayType(WARNING_SCHEMA))))

    def issued(row: Column) -> Column:
        text = F.regexp_extract(row["title"], r"(\d{4}\.\d{2}\.\d{2}\.\d{2}:\d{2})", 1)
        return F.try_to_timestamp(text, F.lit("yyyy.MM.dd.HH:mm")).cast("timestamp_ntz")

    return _after_cursor(spark, polls.withColumn("feed", F.lit("wrn")), work, "wrn", "feed", items, WARNING_SCHEMA, issued, set())


def _after_cursor(spark: SparkSession, pages: DataFrame, work: str, table: str, source: str, items: Column,
                  schema: T.StructType, time, as_time: Sequence[str]) -> DataFrame:
    """Take the polls (``source``, ``run_time``) in order and append what follows the source's cursor.

    A poll fails as a whole if a body is not one JSON object with items, or if an item lacks a
    required field or has an unreadable time there.  What a good poll adds moves the cursor to the poll's
    greatest time, so the cursor before each poll is the greatest time of the good polls before it, or
    the stored one.  Rows and cursors of a run are shown together, so a run that broke off can be repeated.
    """
    runs = Runs(spark, posixpath.join(work, table))
    items = F.when(api.is_one_object(F.col("body")), items)
    parsed = api.dedupe_pages(pages).select(source, "run_time", items.alias("items"))
    missing = lambda row: F.greatest(*((time(row) if f in as_time else row[f]).isNull() for f in REQUIRED_FIELDS[table]))
    polls = parsed.groupBy(source, "run_time").agg(
        F.bool_or(F.col("items").isNull() | F.exists("items", missing)).alias("failed"),
        F.max(F.array_max(F.transform("items", time))).alias("latest"),
    )
    stored = runs.read("cursors", f"{source} string, stored timestamp_ntz", last=True)
    earlier = Window.partitionBy(source).orderBy("run_time").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce("stored", F.lit(FIRST_CURSOR).cast("timestamp_ntz"))
    good = F.when(~F.coalesce("failed", F.lit(True)), F.col("latest"))
    polls = polls.join(stored, source, "left").withColumn("cursor", F.greatest(start, F.max(good).over(earlier)))
    run = runs.start()
    polls = runs.write(run, "polls", polls)
    ingest._report(spark, polls.where("failed").select(source, "run_time"), f"{table}-failed-polls", "failed polls")

    adding = polls.where("NOT failed AND latest > cursor")
    rows = parsed.join(adding, [source, "run_time"])
    rows = rows.select("cursor", "run_time", F.explode("items").alias("item")).where(time(F.col("item")) > F.col("cursor"))
    typed = [time(F.col("item")).alias(f) if f in as_time else F.col(f"item.{f}") for f in schema.fieldNames()]
    landing = posixpath.join(new_work_dir(spark, f"{table}-landing"), table)
    landed = rows.select(*typed, F.date_format("run_time", "yyyyMMddHHmmss").alias("poll"))
    if sinks.jsonl_landing(landed, landing, ["poll"]):
        new = sinks.read_landing(spark, landing, schema, ["poll"]).select(*schema.fieldNames())
        checked_load(runs, run, new, table, REQUIRED_FIELDS[table])
        moved = stored.union(adding.select(source, "latest")).groupBy(source).agg(F.max("stored").alias("stored"))
        runs.write(run, "cursors", moved)
        runs.finish(run)
    return runs.read(table, schema)
