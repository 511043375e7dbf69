"""Independent SQL statements of what the jobs return.

They are written for DuckDB over the raw tables registered as views under
their own names, and serve as cross-checks of the Spark jobs in the test
suite.  Each constant is named for the result it computes.
"""

from __future__ import annotations

from agrilens.schemas import SALE_SCHEMA

# A plain decimal number (same rule as agrilens.functions.exprs.NUMBER_PATTERN).
_NUMBER_RE = r"^[ \t\n\x{0B}\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x{0B}\f\r]*$"


def _num(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '{_NUMBER_RE}') THEN TRY_CAST({col} AS DOUBLE) END)"


def _round(expr: str) -> str:
    return f"TRY_CAST(round({expr}) AS BIGINT)"


_ORIGIN = "coalesce(split_part(plor_nm, ' ', 1), '미상')"

STAGED_SALES = f"""
SELECT
  CAST(strptime(trd_clcln_ymd, '%Y-%m-%d') AS DATE) AS date_time,
  gds_lclsf_nm AS category, gds_mclsf_nm AS item, gds_sclsf_nm AS variety,
  gds_lclsf_cd AS category_id, gds_mclsf_cd AS item_id, gds_sclsf_cd AS variety_id,
  grd_cd, grd_nm, plor_cd, {_ORIGIN} AS plor_nm,
  whsl_mrkt_cd, whsl_mrkt_nm, corp_cd, corp_nm,
  {_num('avgprc')} AS avgprc, {_num('hgprc')} AS hgprc, {_num('lwprc')} AS lwprc,
  {_round(_num('totprc'))} AS totprc,
  {_num('unit_qty')} AS unit_qty, {_num('unit_tot_qty')} AS unit_tot_qty,
  unit_cd, unit_nm, pkg_cd, pkg_nm, sz_cd, sz_nm, trd_se, trd_clcln_ymd
FROM kat_sale
"""

def _staged_trades(source: str = "real_time", keep: str = "") -> str:
    return f"""
SELECT
  CAST(strptime(scsbd_dt, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS date_time,
  {_round(f"CASE WHEN {_num('unit_qty')} <> 0 THEN {_num('scsbd_prc')} / {_num('unit_qty')} END")} AS rt_price,
  whsl_mrkt_nm, corp_nm, gds_lclsf_nm AS category, gds_mclsf_nm AS item, gds_sclsf_nm AS variety,
  {_ORIGIN} AS plor_nm,
  {_round(_num('scsbd_prc'))} AS scsbd_prc, {_round(_num('qty'))} AS qty,
  {_round(_num('unit_qty'))} AS unit_qty,
  unit_nm, pkg_nm, trd_se, gds_lclsf_cd AS category_id, gds_mclsf_cd AS item_id,
  gds_sclsf_cd AS variety_id, whsl_mrkt_cd, unit_cd, pkg_cd, plor_cd, corp_cd, trd_clcln_ymd{keep}
FROM {source}
"""


STAGED_TRADES = _staged_trades()

STAGED_FORECAST = f"""
SELECT
  nx, ny, {_num('fcstValue')} AS fcst_value,
  CAST(strptime(fcstDate, '%Y%m%d') AS DATE) AS fcst_date,
  category, baseTime AS base_time, fcstTime AS fcst_time, baseDate AS base_date,
  strftime(strptime(fcstDate || fcstTime, '%Y%m%d%H%M'), '%Y-%m-%d %H:%M:%S') AS fcst_date_time
FROM fcst_short
"""

STAGED_WARNINGS = """
SELECT stnId AS stn_id, title,
       strftime(strptime(tmFc, '%Y%m%d%H%M'), '%Y-%m-%d %H:%M:%S') AS fcst_date_time
FROM wrn
"""

LATEST_SALES = f"""
WITH s AS ({STAGED_SALES})
SELECT * FROM s WHERE date_time = (SELECT max(date_time) FROM s)
"""

AUCTIONS_WITHOUT_ROW_NUMBERS = "SELECT * EXCLUDE (ROW_NUM) FROM auction"

_MEAN = (
    "TRY_CAST(round(round(avg(CASE WHEN unit_qty <> 0 THEN avgprc / unit_qty END), 6)) AS BIGINT)"
)

VARIETY_PRICE_TREND = f"""
WITH s AS ({STAGED_SALES})
SELECT date_time, {_MEAN} AS avg_ppk, variety, item
FROM s GROUP BY date_time, item, variety
"""

GRADE_PRICE_TREND = f"""
WITH s AS ({STAGED_SALES})
SELECT grd_nm, {_MEAN} AS avg_ppk, variety, date_time, item
FROM s GROUP BY date_time, item, variety, grd_nm
"""

ORIGIN_LATEST_PRICE = f"""
WITH s AS ({STAGED_SALES}),
l AS (SELECT * FROM s WHERE date_time = (SELECT max(date_time) FROM s))
SELECT plor_nm, {_MEAN} AS avg_ppk, variety, any_value(date_time) AS date_time, item
FROM l GROUP BY plor_nm, variety, item
"""

MONTHLY_PRICE_TREND = f"""
WITH s AS ({STAGED_SALES})
SELECT CAST(date_trunc('month', date_time) AS DATE) AS period, {_MEAN} AS avg_ppk, variety, item
FROM s GROUP BY 1, item, variety
"""

YEARLY_PRICE_TREND = f"""
WITH s AS ({STAGED_SALES})
SELECT CAST(date_trunc('year', date_time) AS DATE) AS period, {_MEAN} AS avg_ppk, variety, item
FROM s GROUP BY 1, item, variety
"""

VARIETY_ORIGIN_FLOWS = f"""
WITH s AS ({STAGED_SALES})
SELECT date_time, item, variety AS src, plor_nm AS tgt, CAST(sum(totprc) AS BIGINT) AS val
FROM s GROUP BY date_time, item, variety, plor_nm
"""

ORIGIN_MARKET_FLOWS = f"""
WITH s AS ({STAGED_SALES})
SELECT date_time, item, plor_nm AS src, whsl_mrkt_nm AS tgt, CAST(sum(totprc) AS BIGINT) AS val
FROM s GROUP BY date_time, item, plor_nm, whsl_mrkt_nm
"""

FLOW_EDGES = f"""
SELECT * FROM ({VARIETY_ORIGIN_FLOWS}) UNION ALL SELECT * FROM ({ORIGIN_MARKET_FLOWS})
"""

FLOW_NODE_SET = f"""
WITH e AS ({FLOW_EDGES})
SELECT date_time, item, src AS node FROM e
UNION
SELECT date_time, item, tgt AS node FROM e
"""

FLOW_NODES = f"""
WITH n AS ({FLOW_NODE_SET})
SELECT CAST(row_number() OVER (PARTITION BY date_time, item ORDER BY node ASC NULLS FIRST) - 1 AS BIGINT)
         AS node_id,
       node, item, date_time
FROM n
"""

FLOW_LINKS = f"""
WITH e AS ({FLOW_EDGES}), n AS ({FLOW_NODES})
SELECT e.date_time, e.item, s.node_id AS src, t.node_id AS tgt, e.val
FROM e
JOIN n s ON e.date_time = s.date_time AND e.item = s.item AND e.src = s.node
JOIN n t ON e.date_time = t.date_time AND e.item = t.item AND e.tgt = t.node
"""

PRICE_CONDITION_MATCH = f"""
WITH t AS ({STAGED_TRADES}),
c AS (
  SELECT notification_condition_id, member_id, target_price, price_direction, variety,
         unnest(list_distinct(string_split(region, '|'))) AS whsl_mrkt_nm
  FROM price_conditions
  WHERE active AND price_direction IN ('U', 'D') AND variety IS NOT NULL
    AND target_price IS NOT NULL
)
SELECT c.notification_condition_id, c.member_id, c.target_price, c.price_direction,
       t.rt_price AS matched_price, t.variety, t.whsl_mrkt_nm, t.date_time
FROM c JOIN t ON c.variety = t.variety AND c.whsl_mrkt_nm = t.whsl_mrkt_nm
WHERE t.rt_price IS NOT NULL
  AND ((c.price_direction = 'U' AND t.rt_price >= c.target_price)
    OR (c.price_direction = 'D' AND t.rt_price < c.target_price))
"""

PRICE_ALERTS = f"""
WITH p AS ({PRICE_CONDITION_MATCH}),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY member_id, variety, whsl_mrkt_nm, price_direction
    ORDER BY matched_price, date_time ASC NULLS LAST, notification_condition_id) AS rn
  FROM p
)
SELECT member_id, target_price, matched_price, variety, whsl_mrkt_nm, price_direction, date_time
FROM r WHERE rn = 1
"""

PRICE_ALERT_MESSAGES = f"""
SELECT CAST(json_object(
  'member_id', member_id, 'target_price', target_price, 'matched_price', matched_price,
  'variety', variety, 'whsl_mrkt_nm', whsl_mrkt_nm, 'price_direction', price_direction,
  'scsbd_dt', strftime(date_time, '%Y-%m-%d %H:%M:%S')) AS VARCHAR) AS value
FROM ({PRICE_ALERTS})
"""

FORECAST_PIVOT = f"""
SELECT nx, ny, fcst_date_time,
""" + ",\n".join(
    f"  max(CASE WHEN category = '{c}' THEN fcst_value END) AS {c}"
    for c in ["PCP", "POP", "PTY", "REH", "SKY", "SNO", "TMN", "TMP", "UUU", "VEC", "VVV", "WAV", "WSD"]
) + f"""
FROM ({STAGED_FORECAST}) GROUP BY nx, ny, fcst_date_time
"""

STATION_DIMENSION = """
SELECT CAST(stn_id AS VARCHAR) AS stn_id, stn_nm, wrn_region FROM weather_stations
"""

# Unicode white space, as in agrilens.functions.exprs.UNICODE_SPACE_CLASS.
_WS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

WARNING_ALERTS = f"""
SELECT w.stn_id, s.stn_nm,
       regexp_replace(
         regexp_replace(w.title, '[ \\t\\n\\x{{0B}}\\f\\r]*\\(\\*\\)\\z', ''),
         '^{_WS}+|{_WS}+\\z', '', 'g') AS title,
       w.fcst_date_time
FROM ({STAGED_WARNINGS}) w LEFT JOIN weather_stations s ON w.stn_id = s.stn_id
"""

WARNING_MESSAGES = f"""
SELECT CAST(json_object('station_id', stn_nm, 'title', title) AS VARCHAR) AS value
FROM ({WARNING_ALERTS})
"""

WARNING_MESSAGES_FULL = f"""
SELECT CAST(json_object('stn_id', stn_id, 'stn_nm', stn_nm, 'title', title,
                        'fcst_date_time', fcst_date_time) AS VARCHAR) AS value
FROM ({WARNING_ALERTS})
"""

SANKEY_GRAPH = f"""
WITH l AS ({FLOW_LINKS}), n AS ({FLOW_NODES})
SELECT l.date_time, l.item, l.src, l.tgt, s.node AS src_node, t.node AS tgt_node, l.val
FROM l
JOIN n s ON l.date_time = s.date_time AND l.item = s.item AND l.src = s.node_id
JOIN n t ON l.date_time = t.date_time AND l.item = t.item AND l.tgt = t.node_id
"""

# --- incremental maintenance -----------------------------------------------------------

_EARLIER_POLLS = "(SELECT * FROM real_time WHERE poll_time < (SELECT max(poll_time) FROM real_time))"
_LATEST_POLL = "(SELECT * FROM real_time WHERE poll_time = (SELECT max(poll_time) FROM real_time))"

TRADES_HIGH_WATER_APPEND = f"""
WITH tgt AS ({_staged_trades(_EARLIER_POLLS)}), b AS ({_staged_trades(_LATEST_POLL)})
SELECT * FROM tgt
UNION ALL
SELECT * FROM b
WHERE NOT EXISTS (SELECT 1 FROM tgt) OR date_time > (SELECT max(date_time) FROM tgt)
"""

TRADES_KEYED_UPSERT = f"""
WITH tgt AS ({_staged_trades(_EARLIER_POLLS)}), b AS ({_staged_trades(_LATEST_POLL)})
SELECT * FROM tgt
WHERE NOT EXISTS (
  SELECT 1 FROM b
  WHERE b.date_time = tgt.date_time AND b.corp_cd = tgt.corp_cd
    AND b.item_id = tgt.item_id AND b.whsl_mrkt_cd = tgt.whsl_mrkt_cd)
UNION ALL
SELECT * FROM b
"""


def _staged_forecast(source: str = "fcst_short") -> str:
    return STAGED_FORECAST.replace("FROM fcst_short", f"FROM {source}")


_PIVOT_COLUMNS = ",\n".join(
    f"  max(CASE WHEN category = '{c}' THEN fcst_value END) AS {c}"
    for c in ["PCP", "POP", "PTY", "REH", "SKY", "SNO", "TMN", "TMP", "UUU", "VEC", "VVV", "WAV", "WSD"]
)


def _pivot(staged: str) -> str:
    return f"SELECT nx, ny, fcst_date_time,\n{_PIVOT_COLUMNS}\nFROM ({staged}) GROUP BY nx, ny, fcst_date_time"


_T = "strptime(fcst_date_time, '%Y-%m-%d %H:%M:%S')"

FORECAST_INCREMENTAL_PIVOT = f"""
WITH tgt AS ({_pivot(_staged_forecast("(SELECT * FROM fcst_short WHERE baseDate < (SELECT max(baseDate) FROM fcst_short))"))}),
b AS ({_staged_forecast("(SELECT * FROM fcst_short WHERE baseDate = (SELECT max(baseDate) FROM fcst_short))")}),
hw AS (SELECT max({_T}) AS m FROM tgt),
nb AS (SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM tgt) OR {_T} > (SELECT m FROM hw))
SELECT * FROM tgt
UNION ALL
{_pivot("SELECT * FROM nb")}
"""

FORECAST_REVISION_UPSERT = f"""
WITH s AS ({STAGED_FORECAST}),
m AS (SELECT *, max(base_date) OVER (PARTITION BY nx, ny, fcst_date_time, category) AS newest FROM s)
SELECT nx, ny, fcst_value, fcst_date, category, base_time, fcst_time, base_date, fcst_date_time
FROM m
WHERE nx IS NULL OR ny IS NULL OR fcst_date_time IS NULL OR category IS NULL
   OR base_date IS NOT DISTINCT FROM newest
"""

WARNINGS_SINCE = r"""
WITH w AS (
  SELECT *, regexp_extract(title, '[0-9]{4}\.[0-9]{2}\.[0-9]{2}\.[0-9]{2}:[0-9]{2}') AS found FROM wrn)
SELECT stnId, title, tmFc, tmSeq, try_strptime(found, '%Y.%m.%d.%H:%M') AS title_time
FROM w
WHERE found <> '' AND try_strptime(found, '%Y.%m.%d.%H:%M') > TIMESTAMP '2025-01-01 00:00:00'
"""

AUCTIONS_SINCE = """
SELECT * EXCLUDE (ROW_NUM) FROM auction WHERE SBIDTIME > TIMESTAMP '2025-01-01 00:00:00'
"""

# --- API pages ---------------------------------------------------------------------------

_STATUS = """CASE
  WHEN NOT coalesce(json_valid(body), false) THEN 'error'
  WHEN json_type(body) <> 'OBJECT' THEN 'error'
  WHEN coalesce(json_type(body, '$.response.header'), 'NULL') <> 'OBJECT' THEN 'error'
  WHEN coalesce(json_extract_string(body, '$.response.header.resultCode'), '') <> '0' THEN 'error'
  WHEN coalesce(TRY_CAST(json_extract(body, '$.response.body.totalCount') AS BIGINT), 0) = 0 THEN 'not_ready'
  ELSE 'ready' END"""

API_RESPONSE_STATUS = f"""
SELECT response_id, {_STATUS} AS status FROM api_pages WHERE feed IN ('sale', 'warning')
"""

API_PAGE_PLAN = f"""
WITH r AS (
  SELECT request_id, feed, req_market, req_date, body
  FROM api_pages
  WHERE page_no = 1 AND feed IN ('sale', 'warning') AND ({_STATUS}) = 'ready'),
f AS (
  SELECT request_id, feed, req_market, req_date,
         TRY_CAST(json_extract(CASE WHEN json_valid(body) THEN body END, '$.response.body.totalCount') AS BIGINT) AS total,
         TRY_CAST(json_extract(CASE WHEN json_valid(body) THEN body END, '$.response.body.numOfRows') AS BIGINT) AS size
  FROM r),
g AS (
  SELECT request_id, feed, req_market, req_date,
         unnest(range(2, CAST(ceil(total / size) AS BIGINT) + 1)) AS page_no
  FROM f WHERE size > 0 AND total > size)
SELECT DISTINCT request_id, feed, req_market, req_date, CAST(page_no AS BIGINT) AS page_no FROM g
"""

SALES_GAP_FILL = f"""
WITH p AS (
  SELECT request_id, req_market, req_date, page_no, body, {_STATUS} AS status FROM api_pages
  WHERE feed = 'sale' AND req_market IS NOT NULL AND req_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id, page_no ORDER BY response_id) = 1),
n AS (
  SELECT request_id,
         TRY_CAST(json_extract(CASE WHEN json_valid(body) THEN body END, '$.response.body.totalCount') AS BIGINT) AS total,
         TRY_CAST(json_extract(CASE WHEN json_valid(body) THEN body END, '$.response.body.numOfRows') AS BIGINT) AS size
  FROM p WHERE page_no = 1),
c AS (
  SELECT req_market, req_date FROM p JOIN n USING (request_id)
  GROUP BY request_id, req_market, req_date, total, size
  HAVING bool_and(status = 'ready')
     AND count(CASE WHEN page_no = 1 OR (page_no > 1 AND size > 0 AND (page_no - 1) * size < total) THEN 1 END)
         = greatest(1, coalesce(CASE WHEN size > 0 THEN ceil(total / size) END, 1))),
g AS (SELECT req_market, req_date FROM p EXCEPT SELECT req_market, req_date FROM c)
SELECT {", ".join(SALE_SCHEMA.fieldNames())}
FROM kat_sale SEMI JOIN g ON trd_clcln_ymd = req_date AND whsl_mrkt_cd = req_market
"""

_SALE_ITEM = "[{" + ", ".join(
    f'"{c}": "VARCHAR"'
    for c in (
        "avgprc corp_cd corp_nm gds_lclsf_cd gds_lclsf_nm gds_mclsf_cd gds_mclsf_nm "
        "gds_sclsf_cd gds_sclsf_nm grd_cd grd_nm hgprc lwprc pkg_cd pkg_nm plor_cd plor_nm "
        "sz_cd sz_nm totprc trd_clcln_ymd trd_se unit_cd unit_nm unit_qty unit_tot_qty "
        "whsl_mrkt_cd whsl_mrkt_nm"
    ).split()
) + "}]"

_WARNING_ITEM = '[{"stnId": "VARCHAR", "title": "VARCHAR", "tmFc": "VARCHAR", "tmSeq": "VARCHAR"}]'


def _ready_items(feed: str, item_type: str) -> str:
    return f"""
WITH p AS (
  SELECT * FROM api_pages WHERE feed = '{feed}'
  QUALIFY row_number() OVER (PARTITION BY request_id, page_no ORDER BY response_id) = 1),
s AS (SELECT *, {_STATUS} AS status FROM p),
ok AS (SELECT request_id FROM s GROUP BY request_id HAVING count(*) FILTER (WHERE status <> 'ready') = 0),
i AS (
  SELECT request_id, response_id, page_no, fetched_at,
         unnest(json_transform(json_extract(body, '$.response.body.items.item'), '{item_type}')) AS it
  FROM s WHERE request_id IN (SELECT request_id FROM ok))
"""


SALE_PAGES_FLATTEN = _ready_items("sale", _SALE_ITEM) + "SELECT response_id, page_no, unnest(it) FROM i"

DAILY_SALES_INGEST = _ready_items("sale", _SALE_ITEM) + "SELECT unnest(it) FROM i"

WARNING_INGEST = _ready_items("warning", _WARNING_ITEM) + """,
last AS (
  SELECT request_id FROM s GROUP BY request_id
  HAVING count(*) FILTER (WHERE status <> 'ready') = 0
  ORDER BY max(fetched_at) DESC, request_id DESC LIMIT 1)
SELECT unnest(it) FROM i WHERE request_id = (SELECT request_id FROM last)
"""

_GRID_ROW = (
    '[{"ROW_NUM": "BIGINT", "SALEDATE": "VARCHAR", "WHSALCD": "VARCHAR", "SMALLNAME": "VARCHAR", '
    '"SMALL": "VARCHAR", "COST": "BIGINT", "QTY": "BIGINT", "SBIDTIME": "VARCHAR"}]'
)

GRID_AUCTION_ROWS = f"""
WITH g AS (
  SELECT response_id, body FROM api_pages
  WHERE feed = 'auction_grid' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND list_contains(json_keys(body), 'Grid_AUC_ROWS')),
r AS (
  SELECT response_id, unnest(json_transform(json_extract(body, '$.Grid_AUC_ROWS.row'), '{_GRID_ROW}')) AS it
  FROM g)
SELECT response_id, it.ROW_NUM, it.SALEDATE, it.WHSALCD, it.SMALLNAME, it.SMALL, it.COST, it.QTY,
       strptime(it.SBIDTIME, '%Y-%m-%d %H:%M:%S') AS SBIDTIME
FROM r
"""

SALE_REQUEST_FANOUT = """
SELECT DISTINCT whsl_mrkt_cd, '2025-01-03' AS trd_clcln_ymd, CAST(1 AS BIGINT) AS pageNo,
       CAST(1000 AS BIGINT) AS numOfRows
FROM kat_sale WHERE whsl_mrkt_cd IS NOT NULL
"""

REQUIRED_FIELDS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f}' AS field, CAST(count(*) FILTER (WHERE {f} IS NULL) AS BIGINT) AS null_rows FROM {t}"
    for t, fields in (
        ("kat_sale", ["avgprc", "hgprc", "pkg_cd"]),
        ("fcst_short", ["nx", "ny", "fcstTime"]),
        ("wrn", ["stnId", "title", "tmFc"]),
        ("auction", ["SBIDTIME", "WHSALCD", "COST"]),
    )
    for f in fields
)

# --- loads and stored tables -------------------------------------------------------------

CONDITIONS = "SELECT * FROM price_conditions"

SALES_LANDING = """
SELECT *, replace(trd_clcln_ymd, '-', '') AS land_date, whsl_mrkt_cd AS market FROM kat_sale
"""

LATEST_TRADE_POLL = "SELECT * FROM real_time WHERE poll_time = (SELECT max(poll_time) FROM real_time)"

ALL_SALES = "SELECT * FROM kat_sale"

LATEST_FORECAST_RUN = """
WITH runs AS (
  SELECT baseDate FROM fcst_short GROUP BY baseDate
  HAVING count(*) FILTER (WHERE nx IS NULL OR ny IS NULL OR fcstTime IS NULL) = 0)
SELECT * FROM fcst_short WHERE baseDate = (SELECT max(baseDate) FROM runs)
"""

# --- chains ---------------------------------------------------------------------------------

POLL_STAGED_TRADES = f"""
WITH st AS ({_staged_trades(keep=", poll_time")}),
pm AS (SELECT poll_time, max(date_time) AS m FROM st GROUP BY poll_time),
th AS (
  SELECT poll_time,
         max(m) OVER (ORDER BY poll_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS thr,
         count(*) OVER (ORDER BY poll_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
         first_value(m) OVER (ORDER BY poll_time ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
           AS first_max
  FROM pm)
SELECT st.* EXCLUDE (poll_time) FROM st JOIN th USING (poll_time)
WHERE earlier = 0 OR (first_max IS NOT NULL AND date_time > thr)
"""


def _alerts_over(trades: str) -> str:
    return PRICE_CONDITION_MATCH.replace(f"WITH t AS ({STAGED_TRADES})", f"WITH t AS ({trades})")


def _messages_over(trades: str) -> str:
    pairs = _alerts_over(trades)
    alerts = PRICE_ALERTS.replace(f"WITH p AS ({PRICE_CONDITION_MATCH})", f"WITH p AS ({pairs})")
    return PRICE_ALERT_MESSAGES.replace(f"FROM ({PRICE_ALERTS})", f"FROM ({alerts})")


POLL_PRICE_ALERT_MESSAGES = _messages_over(POLL_STAGED_TRADES)

PUBLISHED_PRICE_ALERTS = f"SELECT 'price-alerts' AS topic, value FROM ({PRICE_ALERT_MESSAGES})"

NEW_PRICE_ALERT_MESSAGES = f"""
WITH now_msgs AS ({PRICE_ALERT_MESSAGES}),
before_msgs AS ({_messages_over(_staged_trades(_EARLIER_POLLS))})
SELECT value FROM now_msgs WHERE value NOT IN (SELECT value FROM before_msgs)
"""

_STAGED_FORECAST_T = STAGED_FORECAST.replace(
    "FROM fcst_short", ", strptime(fcstDate || fcstTime, '%Y%m%d%H%M') AS t FROM fcst_short"
)

REFRESHED_FORECAST_WIDE = _pivot(f"""
WITH st AS ({_STAGED_FORECAST_T}),
bm AS (SELECT base_date, max(t) AS m FROM st GROUP BY base_date),
th AS (
  SELECT base_date,
         max(m) OVER (ORDER BY base_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS thr,
         count(*) OVER (ORDER BY base_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
         first_value(m) OVER (ORDER BY base_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
           AS first_max
  FROM bm)
SELECT st.* EXCLUDE (t) FROM st JOIN th ON st.base_date IS NOT DISTINCT FROM th.base_date
WHERE earlier = 0 OR (first_max IS NOT NULL AND t > thr)
""")

LATE_TRADES = f"""
WITH st AS ({_staged_trades(keep=", poll_time, auctn_seq")}),
pm AS (SELECT poll_time, max(date_time) AS m FROM st GROUP BY poll_time),
th AS (
  SELECT poll_time, max(m) OVER (ORDER BY poll_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS thr FROM pm),
f AS (
  SELECT st.*, min(poll_time) OVER w AS first_poll,
         bool_or(thr IS NULL OR coalesce(date_time > thr, false)) OVER w AS staged,
         row_number() OVER (PARTITION BY auctn_seq ORDER BY poll_time DESC) AS back
  FROM st JOIN th USING (poll_time) WINDOW w AS (PARTITION BY auctn_seq))
SELECT auctn_seq, first_poll, * EXCLUDE (auctn_seq, first_poll, poll_time, staged, back) FROM f WHERE NOT staged AND back = 1
"""

TRADE_SETTLEMENT_CHECK = f"""
WITH k AS (SELECT *, count(*) AS n FROM kat_sale GROUP BY ALL),
t AS (
  SELECT trd_clcln_ymd, whsl_mrkt_cd, list_reduce(list(n), lambda a, b: gcd(a, b)) AS times FROM k GROUP BY ALL),
s AS (
  SELECT TRY_CAST(try_strptime(trd_clcln_ymd, '%Y-%m-%d') AS DATE) AS day, whsl_mrkt_cd, gds_mclsf_cd AS item_id,
         CAST(sum(n // times) AS BIGINT) AS settled_lines, CAST(sum({_num("totprc")} * (n // times)) AS BIGINT) AS settled_value
  FROM k JOIN t USING (trd_clcln_ymd, whsl_mrkt_cd) GROUP BY ALL),
r AS (SELECT * FROM real_time QUALIFY row_number() OVER (PARTITION BY auctn_seq ORDER BY poll_time DESC) = 1),
l AS (
  SELECT TRY_CAST(try_strptime(trd_clcln_ymd, '%Y%m%d') AS DATE) AS day, whsl_mrkt_cd, gds_mclsf_cd AS item_id,
         count(*) AS live_trades, CAST(sum({_round(_num("scsbd_prc"))} * {_round(_num("qty"))}) AS BIGINT) AS live_value
  FROM r GROUP BY ALL)
SELECT coalesce(l.day, s.day) AS day, coalesce(l.whsl_mrkt_cd, s.whsl_mrkt_cd) AS whsl_mrkt_cd, coalesce(l.item_id, s.item_id) AS item_id,
       coalesce(live_trades, 0) AS live_trades, coalesce(settled_lines, 0) AS settled_lines, live_value, settled_value,
       settled_value - live_value AS difference
FROM l FULL JOIN s ON l.day IS NOT DISTINCT FROM s.day AND l.whsl_mrkt_cd IS NOT DISTINCT FROM s.whsl_mrkt_cd
  AND l.item_id IS NOT DISTINCT FROM s.item_id
"""

DEAD_PRICE_CONDITIONS = f"""
WITH t AS (SELECT DISTINCT variety, whsl_mrkt_nm FROM ({STAGED_TRADES}) WHERE rt_price IS NOT NULL),
m AS (SELECT coalesce(list(DISTINCT whsl_mrkt_nm), []) AS markets FROM t),
v AS (SELECT variety, list(DISTINCT whsl_mrkt_nm) AS own FROM t WHERE variety IS NOT NULL GROUP BY variety),
c AS (SELECT *, string_split(region, '|') AS names FROM price_conditions WHERE active),
j AS (
  SELECT notification_condition_id, member_id,
         CASE WHEN coalesce(price_direction NOT IN ('U', 'D'), true) THEN 'direction'
              WHEN target_price IS NULL THEN 'target'
              WHEN own IS NULL THEN 'variety'
              WHEN NOT coalesce(list_has_any(markets, names), false) THEN 'market'
              WHEN NOT list_has_any(own, names) THEN 'pair' END AS reason,
         list_filter(names, lambda x, i: NOT list_contains(markets, x) AND list_position(names, x) = i) AS unknown_markets
  FROM c CROSS JOIN m LEFT JOIN v USING (variety))
SELECT * FROM j WHERE reason IS NOT NULL
"""

BEST_PAYING_MARKETS = f"""
WITH k AS (SELECT *, count(*) AS n FROM kat_sale GROUP BY ALL),
t AS (
  SELECT trd_clcln_ymd, whsl_mrkt_cd, list_reduce(list(n), lambda a, b: gcd(a, b)) AS times FROM k GROUP BY ALL),
r AS (SELECT k.*, unnest(range(n // times)) FROM k JOIN t USING (trd_clcln_ymd, whsl_mrkt_cd)),
s AS ({STAGED_SALES.replace("FROM kat_sale", "FROM r")}),
p AS (SELECT * FROM s WHERE totprc > 0 AND unit_tot_qty > 0 AND date_time > (SELECT max(date_time) FROM s) - 28),
a AS (
  SELECT item, variety, grd_nm, unit_nm, {_round("round(sum(totprc) / sum(unit_tot_qty), 6)")} AS all_markets_price
  FROM p GROUP BY ALL),
m AS (
  SELECT item, variety, grd_nm, unit_nm, whsl_mrkt_nm, {_round("round(sum(totprc) / sum(unit_tot_qty), 6)")} AS price,
         sum(unit_tot_qty) AS quantity, max(date_time) AS last_date
  FROM p GROUP BY ALL)
SELECT m.item, m.variety, m.grd_nm, m.unit_nm, whsl_mrkt_nm, price, all_markets_price,
       1 + (SELECT count(*) FROM m AS o WHERE o.price > m.price AND o.item IS NOT DISTINCT FROM m.item
            AND o.variety IS NOT DISTINCT FROM m.variety AND o.grd_nm IS NOT DISTINCT FROM m.grd_nm
            AND o.unit_nm IS NOT DISTINCT FROM m.unit_nm) AS price_rank,
       quantity, last_date
FROM m JOIN a ON a.item IS NOT DISTINCT FROM m.item AND a.variety IS NOT DISTINCT FROM m.variety
  AND a.grd_nm IS NOT DISTINCT FROM m.grd_nm AND a.unit_nm IS NOT DISTINCT FROM m.unit_nm
"""

ALERT_OUTCOMES = f"""
WITH r AS (SELECT * FROM real_time QUALIFY row_number() OVER (PARTITION BY auctn_seq ORDER BY poll_time DESC) = 1),
d AS (
  SELECT variety, whsl_mrkt_nm, CAST(date_time AS DATE) AS day, min(rt_price) AS low, max(rt_price) AS high
  FROM ({_staged_trades("r")})
  WHERE variety IS NOT NULL AND whsl_mrkt_nm IS NOT NULL AND rt_price IS NOT NULL AND date_time IS NOT NULL GROUP BY ALL),
e AS (
  SELECT d.*, max(x.high) AS top, min(x.low) AS bottom
  FROM d LEFT JOIN d AS x ON x.variety = d.variety AND x.whsl_mrkt_nm = d.whsl_mrkt_nm AND x.day BETWEEN d.day + 1 AND d.day + 7
  WHERE d.day + 7 <= (SELECT max(day) FROM d) GROUP BY ALL),
c AS (
  SELECT notification_condition_id, member_id, variety, price_direction, target_price,
         unnest(list_distinct(string_split(region, '|'))) AS whsl_mrkt_nm
  FROM price_conditions
  WHERE active AND price_direction IN ('U', 'D') AND variety IS NOT NULL AND target_price IS NOT NULL),
j AS (
  SELECT c.*, e.day, CASE WHEN price_direction = 'U' THEN high ELSE low END AS price,
         CASE WHEN price_direction = 'U' THEN top - high ELSE low - bottom END AS more
  FROM c LEFT JOIN e ON e.variety = c.variety AND e.whsl_mrkt_nm = c.whsl_mrkt_nm
    AND CASE WHEN price_direction = 'U' THEN high >= target_price ELSE low < target_price END)
SELECT notification_condition_id, member_id, variety, price_direction, target_price,
       count(day) AS alerts, count(*) FILTER (more > 0) AS bettered,
       sum(more / nullif(price, 0)) FILTER (more > 0) / nullif(count(*) FILTER (more > 0), 0) AS mean_gain
FROM j GROUP BY ALL
"""
