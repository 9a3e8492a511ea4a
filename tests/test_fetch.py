"""Partitioned fetches with an injected transport: retries, waits, error rows and paging."""

from __future__ import annotations

import json

import pytest

from gridpanel.sources import http


def test_energy_requests_cover_years_and_datasets(spark):
    import datetime as dt

    codes = spark.createDataFrame([("ALD",), ("ALD",), ("BRD",)], "entity_code string")
    reqs = http.energy_requests(codes, 2015, dt.date(2016, 3, 5)).collect()
    assert len(reqs) == 2 * 9 * 2
    paths = {r.request_path for r in reqs}
    assert "/v1/electricity-generation/monthly?entity_code=ALD&start_date=2016-01&end_date=2016-03"\
           "&is_aggregate_entity=false" in paths
    assert "/v1/carbon-intensity/yearly?entity_code=BRD&start_date=2015&end_date=2015&is_aggregate_entity=false" in paths


def test_indicator_fetch_follows_pages_and_reports_failures(spark):
    # Defined inside the test so executors receive it by value.
    def _made_up_api(path: str) -> tuple[int, str]:
        # Made-up API responses for the test: page counts and records are invented.
        if "fail" in path:
            raise ConnectionError("unreachable")
        page = int(path.rsplit("page=", 1)[1])
        meta = {"page": page, "pages": 3}
        records = [{"country": {"id": "AA", "value": "Aland"}, "date": str(2015 + page), "value": float(page)}]
        return 200, json.dumps([meta, records])

    codes = spark.createDataFrame([("AA",), ("BB",)], "country_code string")
    reqs = http.indicator_requests(codes, indicators=("SP.POP.TOTL",))
    out = http.fetch_indicators(reqs, _made_up_api, sleep=lambda s: None, concurrency=2).collect()
    assert sorted(r.page for r in out) == [1, 2, 3]
    assert all(r.http_status == 200 and r.attempts == 1 for r in out)

    failing = spark.createDataFrame([(1, "/fail?page=1")], "request_id long, request_path string")
    rows = http.fetch(failing, _made_up_api, sleep=lambda s: None).collect()
    assert rows[0].http_status is None and rows[0].attempts == 3 and "unreachable" in rows[0].error


def test_http_status_is_not_retried(spark):
    calls = []

    def server_error(path):
        calls.append(path)
        return 500, "Internal Server Error"

    reqs = spark.createDataFrame([(1, "/x")], "request_id long, request_path string")
    rows = http.fetch(reqs, server_error, sleep=lambda s: None).collect()
    assert rows[0].http_status == 500 and rows[0].attempts == 1


def test_failures_are_counted_and_errors_kept_whole(spark):
    def down(path):
        raise ConnectionError("x" * 2000 + path)

    reqs = spark.createDataFrame([(i, f"/{i}") for i in range(7)], "request_id long, request_path string")
    fetched = http.fetch(reqs, down, sleep=lambda s: None)
    with pytest.raises(RuntimeError, match="^7 requests failed.*x{2000}/0"):
        http.require_success(fetched)


def test_fetch_time_is_utc_in_any_session_zone(spark):
    import datetime as dt

    reqs = spark.createDataFrame([(1, "/x")], "request_id long, request_path string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        before = dt.datetime.now(dt.UTC)
        row = http.fetch(reqs, lambda p: (200, "{}"), sleep=lambda s: None).selectExpr(
            "unix_micros(fetched_at) AS us").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    fetched = dt.datetime.fromtimestamp(row.us / 1e6, dt.UTC)
    assert abs((fetched - before).total_seconds()) < 120
