"""Typing and cleaning of raw feed rows into staged tables.

Every function is a single projection (no shuffle, no row dropped unless
stated), so it fuses with the scan and with whatever follows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrilens.functions import (
    first_word_origin,
    format_minute_stamp,
    join_date_time,
    parse_number,
    round_half_away,
)

# Output columns of staged trades, in order.
STAGED_TRADE_COLUMNS = [
    "date_time", "rt_price", "whsl_mrkt_nm", "corp_nm", "category", "item", "variety",
    "plor_nm", "scsbd_prc", "qty", "unit_qty", "unit_nm", "pkg_nm", "trd_se", "category_id",
    "item_id", "variety_id", "whsl_mrkt_cd", "unit_cd", "pkg_cd", "plor_cd", "corp_cd",
    "trd_clcln_ymd",
]

# Output columns of staged sales, in order.
STAGED_SALE_COLUMNS = [
    "date_time", "category", "item", "variety", "category_id", "item_id", "variety_id",
    "grd_cd", "grd_nm", "plor_cd", "plor_nm", "whsl_mrkt_cd", "whsl_mrkt_nm", "corp_cd",
    "corp_nm", "avgprc", "hgprc", "lwprc", "totprc", "unit_qty", "unit_tot_qty", "unit_cd",
    "unit_nm", "pkg_cd", "pkg_nm", "sz_cd", "sz_nm", "trd_se", "trd_clcln_ymd",
]

STAGED_FORECAST_COLUMNS = [
    "nx", "ny", "fcst_value", "fcst_date", "category", "base_time", "fcst_time", "base_date",
    "fcst_date_time",
]

_HIERARCHY = [
    ("category", "gds_lclsf_nm"),
    ("item", "gds_mclsf_nm"),
    ("variety", "gds_sclsf_nm"),
    ("category_id", "gds_lclsf_cd"),
    ("item_id", "gds_mclsf_cd"),
    ("variety_id", "gds_sclsf_cd"),
]


def stage_trades(raw: DataFrame, keep=()) -> DataFrame:
    """Live auction trades -> staged trades with a unit price.

    ``rt_price`` divides the unrounded price by the unrounded amount per
    package and rounds once; the stored price, lots and amount are rounded
    separately.  The origin keeps its first word only.  Columns named in
    ``keep`` (such as ``poll_time``) are carried through after the staged ones.
    """
    price = parse_number("scsbd_prc")
    unit_qty = parse_number("unit_qty")
    h = dict(_HIERARCHY)
    cols = {
        "date_time": F.to_timestamp_ntz(F.col("scsbd_dt"), F.lit("yyyy-MM-dd HH:mm:ss")),
        "rt_price": round_half_away(F.when(unit_qty != 0, price / unit_qty)),
        "plor_nm": first_word_origin("plor_nm"),
        "scsbd_prc": round_half_away(price),
        "qty": round_half_away(parse_number("qty")),
        "unit_qty": round_half_away(unit_qty),
    }
    return raw.select(
        [
            cols[c].alias(c) if c in cols else F.col(h.get(c, c)).alias(c)
            for c in STAGED_TRADE_COLUMNS
        ]
        + [F.col(c) for c in keep]
    )


def stage_sales(raw: DataFrame) -> DataFrame:
    """Daily settlement lines -> typed staged sales.

    Prices and amounts become doubles (a 0.4 package must not round to a zero
    divisor); the total price is rounded to a long so that flow sums are exact.
    """
    h = dict(_HIERARCHY)
    cols = {
        "date_time": F.to_date(F.col("trd_clcln_ymd"), "yyyy-MM-dd"),
        "plor_nm": first_word_origin("plor_nm"),
        "totprc": round_half_away(parse_number("totprc")),
    }
    for c in ("avgprc", "hgprc", "lwprc", "unit_qty", "unit_tot_qty"):
        cols[c] = parse_number(c)
    return raw.select(
        [
            cols[c].alias(c) if c in cols else F.col(h.get(c, c)).alias(c)
            for c in STAGED_SALE_COLUMNS
        ]
    )


def stage_forecast(raw: DataFrame) -> DataFrame:
    """Short-range forecast values -> one typed row per value.

    A value that is not a number (such as '강수없음', "no rain") becomes NULL;
    ``count_non_numeric_forecasts`` reports how many there were.
    """
    return raw.select(
        F.col("nx"),
        F.col("ny"),
        parse_number("fcstValue").alias("fcst_value"),
        F.to_date(F.col("fcstDate"), "yyyyMMdd").alias("fcst_date"),
        F.col("category"),
        F.col("baseTime").alias("base_time"),
        F.col("fcstTime").alias("fcst_time"),
        F.col("baseDate").alias("base_date"),
        join_date_time("fcstDate", "fcstTime").alias("fcst_date_time"),
    )


def count_non_numeric_forecasts(raw: DataFrame) -> DataFrame:
    """One row, one column ``non_numeric``: forecast values that are text, not numbers."""
    bad = F.col("fcstValue").isNotNull() & parse_number("fcstValue").isNull()
    return raw.agg(F.count_if(bad).alias("non_numeric"))


def stage_warnings(raw: DataFrame) -> DataFrame:
    """Weather warnings -> station id, title and issue time as 'yyyy-MM-dd HH:mm:ss'."""
    return raw.select(
        F.col("stnId").alias("stn_id"),
        F.col("title"),
        format_minute_stamp("tmFc").alias("fcst_date_time"),
    )


def drop_envelope_fields(rows: DataFrame, exclude=("ROW_NUM",)) -> DataFrame:
    """Remove feed bookkeeping fields; names that are absent are ignored."""
    return rows.drop(*[c for c in exclude if c in rows.columns])


def latest_date_slice(df: DataFrame, time_col: str = "date_time") -> DataFrame:
    """Rows at the single greatest ``time_col`` of the whole frame.

    The maximum is an uncorrelated scalar subquery, which Spark evaluates once
    and can use to prune date partitions of a stored table.
    """
    latest = df.select(F.max(time_col)).scalar()
    return df.where(F.col(time_col) == latest)
