"""Declared schemas of the raw feeds and the fields each feed requires.

Codes stay text so that leading zeros survive.  Field names are spelled
exactly as the feeds send them, because Spark's JSON reader is
case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text_schema(names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names.split()])


# Daily settlement lines (28 text fields), in the feed's field order.
SALE_FIELDS = (
    "avgprc corp_cd corp_nm gds_lclsf_cd gds_lclsf_nm gds_mclsf_cd gds_mclsf_nm "
    "gds_sclsf_cd gds_sclsf_nm grd_cd grd_nm hgprc lwprc pkg_cd pkg_nm plor_cd plor_nm "
    "sz_cd sz_nm totprc trd_clcln_ymd trd_se unit_cd unit_nm unit_qty unit_tot_qty "
    "whsl_mrkt_cd whsl_mrkt_nm"
)
SALE_SCHEMA = _text_schema(SALE_FIELDS)

# Live auction trades (27 text fields), in the feed's field order.
TRADE_FIELDS = (
    "auctn_seq scsbd_dt trd_clcln_ymd whsl_mrkt_cd whsl_mrkt_nm corp_cd corp_nm "
    "gds_lclsf_cd gds_lclsf_nm gds_mclsf_cd gds_mclsf_nm gds_sclsf_cd gds_sclsf_nm "
    "corp_gds_cd corp_gds_item_nm corp_gds_vrty_nm plor_cd plor_nm scsbd_prc qty unit_qty "
    "unit_cd unit_nm pkg_cd pkg_nm spm_no trd_se"
)
TRADE_SCHEMA = _text_schema(TRADE_FIELDS)
# A landed trade poll also carries the poll that returned it.
TRADE_POLL_SCHEMA = T.StructType(
    TRADE_SCHEMA.fields + [T.StructField("poll_time", T.TimestampType(), True)]
)

# Short-range forecast values.
FORECAST_SCHEMA = _text_schema("nx ny fcstValue fcstDate category baseTime fcstTime baseDate")

# Weather warnings.
WARNING_SCHEMA = _text_schema("stnId title tmFc tmSeq")

# Warning stations.
STATION_SCHEMA = _text_schema("stn_id stn_nm wrn_region")

# Members' price-alert rules.
CONDITION_SCHEMA = T.StructType(
    [
        T.StructField("notification_condition_id", T.LongType(), True),
        T.StructField("member_id", T.StringType(), True),
        T.StructField("target_price", T.LongType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("item", T.StringType(), True),
        T.StructField("region", T.StringType(), True),
        T.StructField("variety", T.StringType(), True),
        T.StructField("price_direction", T.StringType(), True),
        T.StructField("active", T.BooleanType(), True),
        T.StructField("created_date", T.TimestampType(), True),
        T.StructField("last_modified_date", T.TimestampType(), True),
    ]
)

# Trades from the older grid feed (as stored; the feed also sends ROW_NUM).
AUCTION_SCHEMA = T.StructType(
    [
        T.StructField("SBIDTIME", T.TimestampNTZType(), True),
        T.StructField("QTY", T.LongType(), True),
        T.StructField("SMALLNAME", T.StringType(), True),
        T.StructField("MIDNAME", T.StringType(), True),
        T.StructField("SANNAME", T.StringType(), True),
        T.StructField("MID", T.StringType(), True),
        T.StructField("SANCD", T.StringType(), True),
        T.StructField("LARGENAME", T.StringType(), True),
        T.StructField("SMALL", T.StringType(), True),
        T.StructField("LARGE", T.StringType(), True),
        T.StructField("WHSALCD", T.StringType(), True),
        T.StructField("CMPNAME", T.StringType(), True),
        T.StructField("COST", T.LongType(), True),
        T.StructField("WHSALNAME", T.StringType(), True),
        T.StructField("STD", T.StringType(), True),
        T.StructField("CMPCD", T.StringType(), True),
        T.StructField("SALEDATE", T.StringType(), True),
    ]
)

# Fields each feed schema declares REQUIRED.  Spark's readers do not enforce
# NOT NULL, so loads check them explicitly (operators.quality).
REQUIRED_FIELDS = {
    "kat_sale": ["avgprc", "hgprc", "pkg_cd"],
    "fcst_short": ["nx", "ny", "fcstTime"],
    "wrn": ["stnId", "title", "tmFc"],
    "auction": ["SBIDTIME", "WHSALCD", "COST"],
}

# Forecast categories that become columns of the wide forecast table.
PIVOT_CATEGORIES = ["PCP", "POP", "PTY", "REH", "SKY", "SNO", "TMN", "TMP", "UUU", "VEC", "VVV", "WAV", "WSD"]
