"""The API data sources with injected transports: chosen requests, and loads that go on after a stop."""

from __future__ import annotations

import json

import pytest

from gridpanel.sources import connectors
from gridpanel.streaming import jobs


def test_a_stopped_load_goes_on_with_the_next_page(spark, tmp_path):
    seen, broken = tmp_path / "seen", tmp_path / "broken"
    broken.touch()

    def made_up_api(path: str) -> tuple[int, str]:
        # Made-up indicator API: two pages per request, and no answer to one of them while it is broken.
        if "SP.POP.TOTL" in path and "page=2" in path and broken.exists():
            raise ConnectionError("unreachable")
        with seen.open("a") as f:
            f.write(path + "\n")
        page = int(path.rsplit("page=", 1)[1])
        record = {"country": {"id": "AA", "value": "Aland"}, "date": str(2015 + page), "value": page}
        return 200, json.dumps([{"page": page, "pages": 2}, [record, {**record, "value": None}]])

    connectors.register_sources(spark, indicators=made_up_api, attempts=1)
    pages = connectors.indicator_pages(spark, ["CC", "AA", "BB"], batch_size=2)
    folders = [str(tmp_path / name) for name in ("raw", "landing", "checkpoint")]
    with pytest.raises(Exception, match="no answer"):
        jobs.land_indicator_pages(pages, *folders)
    before = seen.read_text().splitlines()
    broken.unlink()
    jobs.land_indicator_pages(pages, *folders)
    after = seen.read_text().splitlines()[len(before):]
    # At most the last page before the stop is asked for again.
    assert len(before) + len(after) in (24, 25) and len(set(before + after)) == 24
    landed = spark.read.parquet(folders[1])
    assert landed.count() == 24 and landed.select("indicator", "year").distinct().count() == 12
    assert jobs.land_indicator_pages(pages, *folders).rows == 0
    assert spark.read.parquet(folders[0]).count() == 24
