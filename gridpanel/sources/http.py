"""Partitioned HTTP fetches of the two source APIs.

The request list is a DataFrame built by Spark (datasets x entities x
years, or indicators x country batches x pages); the fetch itself runs in
``mapInPandas`` so requests spread over tasks, with the partition count
capping concurrent connections. Every request yields one row: status,
attempts, body and a scrubbed error, so failures are visible as rows and
raw bodies are stored before any decoding. The transport is a plain
callable, so tests and replays inject their own.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridpanel.functions import INDICATOR_NAMES
from gridpanel.session import checkpoint_root
from gridpanel.sources.payloads import ENERGY_DATASETS

# A transport takes a request path and returns (HTTP status, body text); it
# raises on network failures.
Transport = Callable[[str], tuple[int, str]]

FETCHED = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("request_path", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def http_transport(base_url: str, api_key: str | None = None, key_param: str = "api_key",
                   timeout: float = 60.0) -> Transport:
    """GET ``base_url + path``; the key is added to the query string and never stored or reported."""

    def get(path: str) -> tuple[int, str]:
        url = base_url.rstrip("/") + path
        if api_key:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode({key_param: api_key})
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except Exception as err:
            message = str(err).replace(api_key, "***") if api_key else str(err)
            raise RuntimeError(message) from None

    return get


def get_with_retries(
    transport: Transport, path: str, attempts: int = 3, waits: Sequence[float] = (2.0, 4.0, 6.0),
    sleep: Callable[[float], None] = time.sleep,
) -> tuple[int | None, str | None, int, str | None]:
    """``status, body, attempts, error`` of one request; an exception is retried after ``waits``."""
    error = None
    for tries in range(1, attempts + 1):
        try:
            return *transport(path), tries, None
        except Exception as err:
            error = str(err)
            if tries < attempts:
                sleep(waits[min(tries - 1, len(waits) - 1)])
    return None, None, attempts, error


def fetch(
    requests: DataFrame,
    transport: Transport,
    attempts: int = 3,
    waits: Sequence[float] = (2.0, 4.0, 6.0),
    concurrency: int = 8,
    sleep: Callable[[float], None] = time.sleep,
    pause: float = 0.0,
) -> DataFrame:
    """Fetch every ``request_id, request_path`` row; an exception is retried after ``waits``.

    An HTTP error status is returned as is (no retry), so the caller decides
    whether it fails the job (``require_success``). A request that still
    raises after the last attempt yields a row with a null status and the
    error text. ``pause`` seconds are waited after each request of a task,
    which, with ``concurrency``, bounds the request rate.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rid, path in zip(pdf["request_id"], pdf["request_path"], strict=True):
                status, body, tries, error = get_with_retries(transport, path, attempts, waits, sleep)
                out.append((rid, path, status, tries, pd.Timestamp.now(tz="UTC"), body, error))
                if pause:
                    sleep(pause)
            yield pd.DataFrame(out, columns=[f.name for f in FETCHED.fields])

    return requests.select("request_id", "request_path").repartition(concurrency).mapInPandas(run, FETCHED)


def require_success(fetched: DataFrame) -> DataFrame:
    """Fail the job if any request ended without HTTP 200 (the energy feed's policy); else return it."""
    failed = fetched.filter(F.coalesce(F.col("http_status") != 200, F.lit(True))).groupBy("http_status").agg(
        F.count("*").alias("requests"), F.min(F.struct("request_path", "error")).alias("example")
    ).collect()
    if failed:
        examples = [(r.example.request_path, r.http_status, r.example.error) for r in failed]
        raise RuntimeError(f"{sum(r.requests for r in failed)} requests failed, one of each status: {examples}")
    return fetched


# Request paths of the two APIs.
ENERGY_PATH = "/v1/%s?entity_code=%s&start_date=%s&end_date=%s&is_aggregate_entity=false"
INDICATOR_PATH = "/v2/country/%s/indicator/%s?format=json&date=%d:%d&per_page=%d&page=%d"


def energy_requests(entity_codes: DataFrame, first_year: int = 2015, through: dt.date | None = None,
                    datasets: Sequence[str] = tuple(ENERGY_DATASETS)) -> DataFrame:
    """One request per dataset, entity code and calendar year, up to the current month."""
    through = through or dt.date.today()
    ds = F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset")
    years = F.explode(F.sequence(F.lit(first_year), F.lit(through.year))).alias("year")
    rows = entity_codes.select(F.col("entity_code")).distinct().select("entity_code", ds).select("*", years)
    monthly = F.col("dataset").endswith("/monthly")
    last_month = F.when(F.col("year") == through.year, F.lit(through.month)).otherwise(F.lit(12))
    start = F.when(monthly, F.format_string("%d-01", "year")).otherwise(F.format_string("%d", "year"))
    end = F.when(monthly, F.format_string("%d-%02d", "year", last_month)).otherwise(F.format_string("%d", "year"))
    path = F.format_string(ENERGY_PATH, "dataset", "entity_code", start, end)
    return rows.select(F.xxhash64("dataset", "entity_code", "year").alias("request_id"), "dataset",
                       path.alias("request_path"))


def indicator_requests(country_codes: DataFrame, batch_size: int = 30, first_year: int = 2015,
                       last_year: int = 2026, per_page: int = 2000,
                       indicators: Sequence[str] = tuple(INDICATOR_NAMES)) -> DataFrame:
    """First-page requests: each indicator for batches of up to ``batch_size`` country codes.

    Batching numbers the distinct country codes, a list bounded by the number
    of countries, not by data volume.
    """
    codes = country_codes.select("country_code").distinct()
    numbered = codes.withColumn("__n", F.row_number().over(Window.orderBy("country_code")) - 1)
    batches = numbered.groupBy(F.floor(F.col("__n") / batch_size).alias("batch")).agg(
        F.array_join(F.array_sort(F.collect_list("country_code")), ";").alias("country_codes")
    )
    ind = F.explode(F.array(*[F.lit(i) for i in indicators])).alias("indicator_code")
    rows = batches.select("country_codes", ind).withColumn("page", F.lit(1))
    return with_indicator_paths(rows, first_year, last_year, per_page)


def with_indicator_paths(rows: DataFrame, first_year: int, last_year: int, per_page: int) -> DataFrame:
    path = F.format_string(
        INDICATOR_PATH, "country_codes", "indicator_code", F.lit(first_year), F.lit(last_year), F.lit(per_page), "page"
    )
    return rows.select(
        F.xxhash64("indicator_code", "country_codes", "page").alias("request_id"),
        "indicator_code", "country_codes", "page", path.alias("request_path"),
    )


def follow_pages(first: DataFrame, first_year: int = 2015, last_year: int = 2026, per_page: int = 2000) -> DataFrame:
    """Requests for pages 2..pages announced in the metadata of fetched first pages."""
    meta = F.from_json(F.try_element_at(F.from_json("body", "array<string>"), F.lit(1)), "struct<pages: int>")
    more = first.filter(F.col("http_status") == 200).select(
        "indicator_code", "country_codes", meta["pages"].alias("pages")
    ).filter(F.col("pages") > 1)
    rows = more.select("indicator_code", "country_codes",
                       F.explode(F.sequence(F.lit(2), F.col("pages"))).alias("page"))
    return with_indicator_paths(rows, first_year, last_year, per_page)


def fetch_indicators(requests: DataFrame, transport: Transport, **kw) -> DataFrame:
    """Fetch first pages, then every further page they announce; one row per page fetched."""
    keys = ["request_id", "indicator_code", "country_codes", "page"]
    checkpoint_root(requests.sparkSession)
    # Materialise the first pages once: both the result and the page follow-up read them.
    first = fetch(requests, transport, **kw).join(requests.select(*keys), "request_id").checkpoint(eager=True)
    rest_requests = follow_pages(first)
    rest = fetch(rest_requests, transport, **kw).join(rest_requests.select(*keys), "request_id")
    return first.unionByName(rest)
