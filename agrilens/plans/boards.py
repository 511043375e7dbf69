"""Jobs that read whole tables into something people look at, and a repair of the raw sales."""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from agrilens.operators import staging
from agrilens.plans import ingest
from agrilens.schemas import SALE_SCHEMA
from agrilens.sources import sinks
from agrilens.sources.tables import broadcast_if_small, names_last, new_work_dir, read_table, shared_dir

MISSING = -999
LOAD = ["trd_clcln_ymd", "whsl_mrkt_cd"]
BUCKETS = 64


def live_price_board(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The latest day's last, lowest and highest price per market and variety.

    Stores the staged trades by bid date, each trade once as its latest poll returned it.
    """
    work = work_dir or new_work_dir(spark, "live-price-board")
    staged = staging.stage_trades(read_table(spark, tables_dir, "real_time"), keep=["auctn_seq", "poll_time"])
    trade = F.struct(*names_last(staging.STAGED_TRADE_COLUMNS))
    latest = staged.groupBy("auctn_seq").agg(F.max_by(trade, "poll_time").alias("trade")).select("auctn_seq", "trade.*")
    dated = latest.where("date_time IS NOT NULL AND rt_price IS NOT NULL").withColumn("bid_date", F.to_date("date_time"))
    trades = posixpath.join(work, "stg_trades")
    sinks.partitioned_write(dated, trades, "bid_date")
    stored = sinks.read_partitioned(spark, trades, dated.schema)
    today = stored.where(F.col("bid_date") == stored.select(F.max("bid_date")).scalar())
    last = F.max(F.struct("date_time", (-F.col("rt_price")).alias("price")))
    board = today.groupBy("whsl_mrkt_nm", "item", "variety", "unit_nm").agg(
        last["date_time"].alias("last_time"),
        (-last["price"]).alias("last_price"),
        F.min("rt_price").alias("low_price"),
        F.max("rt_price").alias("high_price"),
        F.count("*").alias("trades"),
    )
    path = posixpath.join(work, "price_board")
    board.write.mode("overwrite").parquet(path)
    return spark.read.schema(board.schema).parquet(path)


def regional_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily temperature range, chance of rain and strongest wind of each grid cell.

    For every time and category only the newest forecast counts, even if it has no value.
    """
    staged = staging.stage_forecast(read_table(spark, tables_dir, "fcst_short")).where("fcst_date IS NOT NULL")
    value = F.when(F.col("fcst_value") != MISSING, F.col("fcst_value"))
    key = ["nx", "ny", "fcst_date", "fcst_date_time", "category"]
    runs = staged.groupBy(*key, "base_date").agg(F.min(value).alias("low"), F.max(value).alias("high"))
    newest = runs.groupBy(*key).agg(F.max(F.struct("base_date", "low", "high")).alias("run"))
    of = lambda edge, *names: F.when(F.col("category").isin(*names), F.col(f"run.{edge}"))
    return newest.groupBy("nx", "ny", "fcst_date").agg(
        F.min(of("low", "TMP", "TMN")).alias("temp_low"),
        F.max(of("high", "TMP", "TMX")).alias("temp_high"),
        F.max(of("high", "POP")).alias("rain_chance"),
        F.max(of("high", "WSD")).alias("wind_max"),
    )


def sales_rerun_repair(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The raw sales with every market-day that reruns appended again reduced to one load.

    Lines have no id, so equal lines may be different sales.  A load counts as appended n times
    if n is the greatest number that divides how often each of its distinct lines occurs.
    Only loads that can be repeated have their lines counted, by a digest of all their fields, and only
    lines of repeated loads are shuffled whole.
    Lines without a day or a market belong to no load and are left out.
    """
    work = work_dir or new_work_dir(spark, "sales-rerun-repair")
    columns = SALE_SCHEMA.fieldNames()
    sales = read_table(spark, tables_dir, "kat_sale").select(*columns).dropna(subset=LOAD)
    suspects = sales.join(broadcast_if_small(suspected_loads(sales)), LOAD, "left_semi")
    # JSON leaves out nulls and names the other fields, so only equal lines have equal texts.
    line = F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)).alias("line")
    times = _times_appended(suspects.select(*LOAD, line).groupBy(*LOAD, "line"))
    repeated = times.where("times > 1")
    report = ingest._report(spark, repeated, "repaired-sales-loads", "market-days appended more than once")
    repeated = spark.read.schema(repeated.schema).parquet(report)
    again = sales.join(repeated, LOAD).groupBy(*columns, "times").agg(F.count("*").alias("n"))
    again = again.withColumn("copy", F.explode(F.sequence(F.lit(1), (F.col("n") / F.col("times")).cast("int"))))
    path = posixpath.join(work, "raw", "kat_sale")
    sinks.load_replace(sales.join(repeated, LOAD, "left_anti").select(*columns).union(again.select(*columns)), path)
    return spark.read.schema(SALE_SCHEMA).parquet(path)


def suspected_loads(sales: DataFrame) -> DataFrame:
    """The loads that may have been appended more than once, among them all that were.

    Equal lines fall into the same bucket, so what divides the count of every line also divides the
    count of every bucket.  Counting buckets takes a few rows for each load, however many lines it has.
    """
    shared_dir(sales.sparkSession)
    bucket = F.pmod(F.xxhash64(*sales.columns), F.lit(BUCKETS)).alias("bucket")
    return _times_appended(sales.groupBy(*LOAD, bucket)).where("times > 1").select(*LOAD).checkpoint()


def _times_appended(groups: GroupedData) -> DataFrame:
    """Per load, the greatest number that divides the count of each of its ``groups``."""
    divisor = F.udf(lambda counts: math.gcd(*counts), "long")
    counts = groups.agg(F.count("*").alias("n")).groupBy(*LOAD).agg(F.collect_set("n").alias("counts"))
    return counts.select(*LOAD, divisor("counts").alias("times"))


def crop_suitability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each parcel suits each crop: the share of the crop's known needs that it meets.

    Soil texture, acidity, depth and slope come from the parcel, and the air temperature from the
    forecast of its grid cell.  A need counts only if the crop states it and the parcel's value is
    known; without any, the score is null.  ``unmet`` names the needs that fail.
    """
    air = regional_forecast(spark, tables_dir).groupBy("nx", "ny").agg(F.avg("temp_low").alias("low"), F.avg("temp_high").alias("high"))
    # The list of crops is a short fixed table, so it travels with the parcels as one value.
    crops = read_table(spark, tables_dir, "crop_traits").agg(F.collect_list(F.struct("*")).alias("crops"))
    parcels = read_table(spark, tables_dir, "parcels").join(air, ["nx", "ny"], "left")
    each = parcels.withColumn("crop", F.explode(crops.scalar())).select(*parcels.columns, "crop.*")
    needs = {
        "soil_texture": "array_contains(soil_textures, soil_texture)",
        "soil_ph": "soil_ph >= coalesce(ph_min, soil_ph) AND soil_ph <= coalesce(ph_max, soil_ph)",
        "soil_depth": "soil_depth_cm >= depth_min_cm",
        "slope": "slope_pct <= slope_max_pct",
        "temperature": "low >= coalesce(temp_min, low) AND high <= coalesce(temp_max, high)",
    }
    stated = {"soil_ph": "coalesce(ph_min, ph_max)", "temperature": "coalesce(temp_min, temp_max)"}
    met = [F.struct(F.lit(n).alias("need"), F.when(F.expr(f"{stated.get(n, '1')} IS NOT NULL"), F.expr(rule)).alias("met")) for n, rule in needs.items()]
    judged = each.withColumn("judged", F.filter(F.array(*met), lambda x: x["met"].isNotNull()))
    unmet = F.transform(F.filter("judged", lambda x: ~x["met"]), lambda x: x["need"])
    score = F.try_divide(F.size("judged") - F.size(unmet), F.size("judged"))
    return judged.select("parcel_id", "crop_cd", "crop_nm", score.alias("score"), F.array_join(unmet, ",").alias("unmet"))
