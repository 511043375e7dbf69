"""Paged JSON APIs as DataFrames: requests, pages, status, paging and flattening.

A *request* is a row of parameters; a *page* is a row holding one response
body.  Fetching is a DataFrame function (requests -> pages) so that it can be
the live HTTP client, run on executors with ``mapInPandas``, or a replay of
recorded responses, which is a join.  Everything after the fetch is plain
Spark: ``from_json`` parses the envelope, ``sequence``/``explode`` plans the
further pages and ``inline`` turns item arrays into rows.

Paged envelope::

    {"response": {"header": {"resultCode": "0", "resultMsg": "OK"},
                  "body": {"totalCount": N, "pageNo": p, "numOfRows": n,
                           "items": {"item": [ {...}, ... ]}}}}
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrilens.schemas import SALE_SCHEMA
from agrilens.sources.runs import Runs

Fetch = Callable[[DataFrame], DataFrame]

READY, NOT_READY, ERROR = "ready", "not_ready", "error"

_HEAD_SCHEMA = T.StructType(
    [
        T.StructField(
            "response",
            T.StructType(
                [
                    T.StructField(
                        "header",
                        T.StructType(
                            [
                                T.StructField("resultCode", T.StringType()),
                                T.StructField("resultMsg", T.StringType()),
                            ]
                        ),
                    ),
                    T.StructField(
                        "body",
                        T.StructType(
                            [
                                T.StructField("totalCount", T.StringType()),
                                T.StructField("pageNo", T.StringType()),
                                T.StructField("numOfRows", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        )
    ]
)


def paged_items_schema(item_schema: T.StructType) -> T.StructType:
    """Envelope schema whose ``response.body.items.item`` is an array of ``item_schema``."""
    return T.StructType(
        [
            T.StructField(
                "response",
                T.StructType(
                    [
                        T.StructField(
                            "body",
                            T.StructType(
                                [
                                    T.StructField(
                                        "items",
                                        T.StructType(
                                            [T.StructField("item", T.ArrayType(item_schema))]
                                        ),
                                    )
                                ]
                            ),
                        )
                    ]
                ),
            )
        ]
    )


def is_one_object(body: Column) -> Column:
    """Whether a body is one JSON object and nothing else."""
    # As the only element of an array, a body with anything after its object is not valid JSON.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(body).isNotNull() & alone, F.lit(False))


def response_status(body: Column, accepted_codes=("0",)) -> Column:
    """'error', 'not_ready' or 'ready' for a response body.

    Error: not one JSON object, no ``response.header``, or a result code
    outside ``accepted_codes`` (None accepts any code).  Not ready:
    ``totalCount`` is 0 or absent; it may be a number or text.
    """
    head = F.from_json(body, _HEAD_SCHEMA)
    header = head["response"]["header"]
    code = header["resultCode"]
    total = head["response"]["body"]["totalCount"].try_cast("long")
    accepted = F.lit(True) if accepted_codes is None else F.coalesce(code.isin(*accepted_codes), F.lit(False))
    return (
        F.when(~is_one_object(body) | header.isNull(), F.lit(ERROR))
        .when(~accepted, F.lit(ERROR))
        .when(F.coalesce(total, F.lit(0)) == 0, F.lit(NOT_READY))
        .otherwise(F.lit(READY))
    )


def api_response_status(pages: DataFrame, accepted_codes=("0",)) -> DataFrame:
    """Each page with its ``status``."""
    return pages.withColumn("status", response_status(F.col("body"), accepted_codes))


def api_page_plan(first_pages: DataFrame, request_cols=("request_id", "feed", "req_market", "req_date"),
                  accepted_codes=("0",)) -> DataFrame:
    """Further page requests implied by ready first pages.

    There is a page ``n`` for every ``n >= 2`` with ``(n - 1) * numOfRows <
    totalCount``; the numbers come from the body.  A first page fetched twice
    yields its plan once.
    """
    head = F.from_json(F.col("body"), _HEAD_SCHEMA)["response"]["body"]
    ready = api_response_status(first_pages, accepted_codes).where(F.col("status") == READY)
    sized = ready.select(
        *request_cols,
        head["totalCount"].try_cast("long").alias("total"),
        head["numOfRows"].try_cast("long").alias("size"),
    ).where((F.col("size") > 0) & (F.col("total") > F.col("size")))
    pages = F.sequence(F.lit(2).cast("long"), F.ceil(F.col("total") / F.col("size")).cast("long"))
    return sized.select(*request_cols, F.explode(pages).alias("page_no")).distinct()


def api_request_fanout(base: Mapping[str, str], variants: DataFrame, variant_cols: Mapping[str, Column]) -> DataFrame:
    """One request per variant row: variant parameters override base ones.

    ``variant_cols`` maps parameter names to columns of ``variants``; base
    parameters without a variant of the same name stay.  The result has one
    ``params`` map column (text values), the shape a fetcher consumes.
    """
    text_map = "map<string,string>"
    base_map = F.create_map(*[x for k, v in base.items() for x in (F.lit(k), F.lit(str(v)))]).cast(text_map)
    var_map = F.create_map(*[x for k, c in variant_cols.items() for x in (F.lit(k), c.cast("string"))]).cast(text_map)
    names = F.array(*[F.lit(k) for k in variant_cols]).cast("array<string>")
    kept_base = F.map_filter(base_map, lambda k, _: ~F.array_contains(names, k))
    return variants.select("*", F.map_concat(kept_base, var_map).alias("params"))


def dedupe_pages(pages: DataFrame) -> DataFrame:
    """Keep one response per (request, page number): the smallest ``response_id``.

    The choice is made on the narrow (request, page, response) columns and
    applied with a semi join, so response bodies are never shuffled by
    request.
    """
    keep = pages.groupBy("request_id", "page_no").agg(F.min("response_id").alias("response_id"))
    return pages.join(keep.select("response_id"), "response_id", "left_semi")


def request_flags(pages: DataFrame, accepted_codes=("0",)) -> DataFrame:
    """Per request: how many of its pages are errors and how many are not ready."""
    status = response_status(F.col("body"), accepted_codes)
    return pages.groupBy("request_id").agg(
        F.count_if(status == ERROR).alias("error_pages"),
        F.count_if(status == NOT_READY).alias("waiting_pages"),
    )


def api_envelope_flatten(pages: DataFrame, item_schema: T.StructType = SALE_SCHEMA, accepted_codes=("0",)):
    """Flatten paged responses into item rows, request by request.

    Returns ``(rows, rejected)``.  A request with any error page is rejected
    (listed in ``rejected`` with its error count) instead of failing the job;
    a request with any not-ready page yields no rows; otherwise every item of
    its distinct pages becomes a row with ``request_id``, ``response_id``
    and ``page_no``.  Items keep their fields as text exactly as sent.  The
    per-request decision is a small aggregate joined back to the pages.
    """
    pages = dedupe_pages(pages)
    flags = request_flags(pages, accepted_codes)
    rejected = flags.where(F.col("error_pages") > 0).select("request_id", "error_pages")
    ready = flags.where((F.col("error_pages") == 0) & (F.col("waiting_pages") == 0)).select("request_id")
    items = F.from_json(F.col("body"), paged_items_schema(item_schema))["response"]["body"]["items"]["item"]
    rows = pages.join(ready, "request_id", "left_semi").select(
        "request_id", "response_id", "page_no", F.inline(items)
    )
    return rows, rejected


def grid_rows_flatten(pages: DataFrame, grid_id: str, row_schema: T.StructType,
                      time_fields: Mapping[str, str] | None = None):
    """Flatten ``{<grid_id>: {"row": [...]}}`` bodies into rows.

    Returns ``(rows, errors)``: bodies without the grid key are listed in
    ``errors`` and yield no rows; an empty row list yields none.
    ``time_fields`` maps a text field to its timestamp format.
    """
    schema = T.StructType([T.StructField(grid_id, T.StructType([T.StructField("row", T.ArrayType(row_schema))]))])
    grid = F.from_json(F.col("body"), schema)[grid_id]
    has_grid = F.coalesce(F.array_contains(F.json_object_keys(F.col("body")), grid_id), F.lit(False))
    errors = pages.where(~has_grid).select("response_id", F.lit("missing grid key").alias("error"))
    rows = pages.where(has_grid).select("response_id", F.inline(F.coalesce(grid["row"], F.array())))
    for name, fmt in (time_fields or {}).items():
        rows = rows.withColumn(name, F.to_timestamp_ntz(F.col(name), F.lit(fmt)))
    return rows, errors


def recorded_fetcher(recorded: DataFrame) -> Fetch:
    """A fetcher that answers requests from recorded responses.

    ``recorded`` holds pages with ``request_id``, ``page_no``, ``response_id``
    and ``body``; a request row names ``request_id`` and ``page_no``.  The
    lookup is an equi-join, so replaying a large archive stays distributed.
    """
    def fetch(requests: DataFrame) -> DataFrame:
        rec = recorded.select("request_id", "page_no", "response_id", "body")
        return requests.join(rec, ["request_id", "page_no"], "inner")

    return fetch


def stored_fetcher(fetch: Fetch, store: Runs, accepted_codes=("0",), parallel_calls: int = 32) -> Fetch:
    """A fetcher that asks ``fetch`` only for pages that no earlier run on ``store`` got.

    A page is known by its path and parameters, so use a store for requests that name their day, not
    for those that ask for whatever is new.  Pages that are errors, or not ready yet, are
    returned but asked for again by the next run.
    """
    def fetch_missing(requests: DataFrame) -> DataFrame:
        path = F.col("path") if "path" in requests.columns else F.lit(None).cast("string")
        page = F.sha2(F.to_json(F.struct(path.alias("path"), F.array_sort(F.map_entries("params")).alias("params"))), 256)
        asked = requests.withColumn("page_key", page)
        kept = store.read("pages", "page_key string, body string, status string").where(F.col("status") == READY)
        missing = asked.join(kept.select("page_key"), "page_key", "left_anti").dropDuplicates(["page_key"])
        run = store.start()
        fetched = fetch(missing.repartition(parallel_calls)).select("page_key", "body")
        new = store.write(run, "pages", api_response_status(fetched, accepted_codes))
        store.finish(run)
        return asked.join(kept.union(new).select("page_key", "body"), "page_key").select(*requests.columns, "body")

    return fetch_missing


def complete_requests(pages: DataFrame, request_cols: Sequence[str], accepted_codes=("0",)) -> DataFrame:
    """The requests of which every stored page is ready and no page that the first one calls for is missing."""
    head = F.from_json("body", _HEAD_SCHEMA)["response"]["body"]
    rows, size = head["totalCount"].try_cast("long"), head["numOfRows"].try_cast("long")
    wanted = F.greatest(F.lit(1), F.when(size > 0, F.ceil(rows / size)))
    narrow = dedupe_pages(pages).select(
        *request_cols, "page_no", F.when(F.col("page_no") == 1, wanted).alias("wanted"),
        (response_status(F.col("body"), accepted_codes) == READY).alias("ready"),
    )
    found = narrow.groupBy(*request_cols).agg(
        F.every("ready").alias("ready"), F.max("wanted").alias("wanted"), F.collect_set("page_no").alias("stored")
    )
    missing = F.size(F.array_except(F.sequence(F.lit(1).cast("long"), F.col("wanted").cast("long")), "stored"))
    return found.where(F.col("ready") & (missing == 0)).select(*request_cols)


def urllib_get(url: str, timeout: float) -> str:
    """GET ``url`` and return the body as text (raises ``OSError`` on failure)."""
    import urllib.request

    with urllib.request.urlopen(url, timeout=timeout) as r:
        return r.read().decode("utf-8")


def http_fetcher(base_url: str, api_key: str | None = None, key_param: str | None = "serviceKey",
                 timeout: float = 30.0, retries: int = 2, retry_wait: float = 60.0,
                 get: Callable[[str, float], str] = urllib_get) -> Fetch:
    """A fetcher that GETs each request from the service at ``base_url``.

    A request row carries a ``params`` map and, optionally, a ``path`` below
    ``base_url``.  The key is added inside the task, as the ``key_param``
    query parameter or in place of ``{key}`` in the path, and never becomes a
    column or a log line.  Runs on executors through ``mapInPandas``.  A call
    that keeps failing after ``retries`` further attempts yields an empty
    body, which the status check classifies as an error.  Repartition the
    requests first: the partition count bounds how many calls run at once.
    ``get`` performs one call and is replaceable (for example to add
    headers).
    """
    import pandas as pd

    def url_for(path, params):
        import urllib.parse

        q = dict(params or {})
        path = path or ""
        if api_key and "{key}" in path:
            path = path.replace("{key}", urllib.parse.quote(api_key, safe=""))
        elif api_key and key_param:
            q[key_param] = api_key
        url = base_url.rstrip("/") + ("/" + path.lstrip("/") if path else "")
        return f"{url}?{urllib.parse.urlencode(sorted(q.items()))}" if q else url

    def call(batches):
        import time
        from http.client import HTTPException

        for pdf in batches:
            paths = pdf["path"] if "path" in pdf.columns else [None] * len(pdf)
            bodies = []
            for path, params in zip(paths, pdf["params"]):
                url = url_for(path, params)
                body = ""
                for attempt in range(retries + 1):
                    try:
                        body = get(url, timeout)
                        break
                    except (OSError, HTTPException):
                        if attempt < retries:
                            time.sleep(retry_wait)
                bodies.append(body)
            yield pdf.assign(body=pd.Series(bodies, dtype="object"))

    def fetch(requests: DataFrame) -> DataFrame:
        schema = T.StructType(requests.schema.fields + [T.StructField("body", T.StringType())])
        return requests.mapInPandas(call, schema)

    return fetch


def api_paged_scan(requests: DataFrame, fetch: Fetch, page_param: str = "pageNo",
                   request_cols=("request_id", "feed", "req_market", "req_date"),
                   materialize: bool = True, parallel_calls: int = 32,
                   plan: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
                   check: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Fetch page 1 of every request, then every further page its body implies.

    ``requests`` has ``request_cols`` and a ``params`` map; further pages
    reuse the request's parameters with ``page_param`` overridden.  Page 1
    is fetched once and its bodies are reused for both the plan and the
    result: with ``materialize`` the first pages are checkpointed to the
    shared checkpoint folder, so the service is not called twice for them and
    a lost executor does not lose them.

    Requests are spread over ``parallel_calls`` tasks, which bounds how many
    calls run at once; further pages are checkpointed like the first ones, so
    each page is fetched once.

    Hooks: ``plan(first_pages, request_cols)`` returns further page requests
    (``request_cols`` plus ``page_no``; default ``api_page_plan``; a feed
    without paging passes ``no_further_pages``); ``check(pages)`` may filter
    or annotate the
    fetched pages (for example with ``api_response_status``).  Turning
    pages into rows is left to ``api_envelope_flatten`` or
    ``grid_rows_flatten``.
    """
    plan = plan or api_page_plan
    first_req = requests.withColumn(
        "params", F.map_concat(F.map_filter("params", lambda k, _: k != page_param),
                               F.create_map(F.lit(page_param), F.lit("1")))
    ).withColumn("page_no", F.lit(1).cast("long"))
    first = fetch(first_req.repartition(parallel_calls) if materialize else first_req)
    if materialize:
        first = first.checkpoint(eager=True)
    further = plan(first, request_cols)
    extra = [c for c in requests.columns if c not in request_cols]
    more_req = further.join(requests.select("request_id", *extra), "request_id", "inner").withColumn(
        "params",
        F.map_concat(F.map_filter("params", lambda k, _: k != page_param),
                     F.create_map(F.lit(page_param), F.col("page_no").cast("string"))),
    )
    more_req = more_req.select(*first_req.columns)
    rest = fetch(more_req.repartition(parallel_calls)).checkpoint(eager=True) if materialize else fetch(more_req)
    pages = first.unionByName(rest)
    return check(pages) if check is not None else pages


def grid_page_plan(first_pages: DataFrame, request_cols: Sequence[str], page_rows: int) -> DataFrame:
    """Further page requests of a grid feed, whose first pages tell the number of rows as ``totalCnt``.

    A full first page without that number stops the run, as rows may be missing.
    """
    grids = F.from_json("body", "map<string, struct<totalCnt: string, row: array<string>>>")
    grid = F.get(F.map_values(grids), F.lit(0))
    uncounted = F.when(F.size(grid["row"]) >= page_rows, F.raise_error(F.lit("a full grid page has no totalCnt")).cast("long"))
    sized = first_pages.select(*request_cols, F.coalesce(grid["totalCnt"].try_cast("long"), uncounted).alias("total"))
    pages = F.sequence(F.lit(2).cast("long"), F.ceil(F.col("total") / page_rows).cast("long"))
    return sized.where(F.col("total") > page_rows).select(*request_cols, F.explode(pages).alias("page_no")).distinct()


def no_further_pages(first_pages: DataFrame, request_cols: Sequence[str]) -> DataFrame:
    """Page plan of a feed that is read from its first page only."""
    return first_pages.select(*request_cols, F.col("page_no")).where(F.lit(False))
