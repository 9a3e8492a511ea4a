"""The two source APIs as Spark data sources.

``energy_api`` is read in batches: every dataset and year is a partition.
Its options say which datasets, years and entities are requested at all.
Filters stay with Spark, which would apply those pushed into a Python source
to later, unfiltered reads of the same DataFrame too. ``indicator_api`` is a stream: its offset names the next
indicator, country batch and page, so a stopped load goes on where it
ended. That feed has a few hundred pages of bounded size; each is fetched
where the stream is planned, since only a page tells whether another follows.

Both return raw responses with the columns that decoding needs. Requests
go through a transport (see ``gridpanel.sources.http``), given when the
source is registered.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    InputPartition,
    SimpleDataSourceStreamReader,
)

from gridpanel.functions import INDICATOR_NAMES
from gridpanel.sources.http import ENERGY_PATH, INDICATOR_PATH, Transport, get_with_retries
from gridpanel.sources.payloads import ENERGY_DATASETS, FIRST_YEAR, LAST_YEAR

RESPONSE = "request_path string, http_status int, attempts int, fetched_at timestamp, body string, error string"


class EnergyRequests(InputPartition):
    """The requests of one dataset and year."""

    def __init__(self, dataset: str, year: int):
        self.dataset, self.year = dataset, year


class EnergyReader(DataSourceReader):
    def __init__(
        self, transport: Transport, retries: dict, entity_codes: list[str], datasets: list[str], first_year: int, through: dt.date
    ):
        self.transport, self.retries, self.entity_codes = transport, retries, entity_codes
        self.datasets, self.first_year, self.through = datasets, first_year, through

    def partitions(self) -> Sequence[InputPartition]:
        return [EnergyRequests(d, y) for d in self.datasets for y in range(self.first_year, self.through.year + 1)]

    def read(self, partition: EnergyRequests) -> Iterator[tuple]:
        year = start = end = str(partition.year)
        if partition.dataset.endswith("/monthly"):
            last = self.through.month if partition.year == self.through.year else 12
            start, end = f"{year}-01", f"{year}-{last:02d}"
        for code in self.entity_codes:
            path = ENERGY_PATH % (partition.dataset, code, start, end)
            status, body, tries, error = get_with_retries(self.transport, path, **self.retries)
            yield partition.dataset, code, partition.year, path, status, tries, dt.datetime.now(dt.UTC), body, error


class IndicatorReader(SimpleDataSourceStreamReader):
    """One page per batch. A request without any answer stops the stream; a restart repeats it."""

    def __init__(self, transport: Transport, retries: dict, country_codes: list[str], batch_size: int, per_page: int):
        self.transport, self.retries, self.per_page = transport, retries, per_page
        self.countries = [";".join(country_codes[i : i + batch_size]) for i in range(0, len(country_codes), batch_size)]
        self.order = [(indicator, batch) for indicator in INDICATOR_NAMES for batch in range(len(self.countries))]

    def first_page(self, place: int) -> dict:
        """The offset of a country batch's first page; behind the last one, no indicator is left."""
        indicator, batch = self.order[place] if place < len(self.order) else ("", 0)
        return {"indicator": indicator, "countries": batch, "page": 1}

    def initialOffset(self) -> dict:
        return self.first_page(0)

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        if not start["indicator"]:
            return iter(()), start
        indicator, batch, page = start["indicator"], start["countries"], start["page"]
        path = INDICATOR_PATH % (self.countries[batch], indicator, FIRST_YEAR, LAST_YEAR, self.per_page, page)
        status, body, tries, error = get_with_retries(self.transport, path, **self.retries)
        if status is None:
            raise ConnectionError(f"no answer to {path}: {error}")
        row = (indicator, self.countries[batch], page, path, status, tries, dt.datetime.now(dt.UTC), body, error)
        if status == 200 and page < announced_pages(body):
            return iter([row]), {**start, "page": page + 1}
        return iter([row]), self.first_page(self.order.index((indicator, batch)) + 1)

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        while start != end and start["indicator"]:
            rows, start = self.read(start)
            yield from rows


def announced_pages(body: str) -> int:
    """How many pages an indicator response says there are; 1 if it says nothing."""
    try:
        return int(json.loads(body)[0]["pages"])
    except (ValueError, LookupError, TypeError):
        return 1


def listed(option: str) -> list[str]:
    return sorted({code.strip() for code in option.split(",")} - {""})


def register_sources(spark: SparkSession, energy: Transport | None = None, indicators: Transport | None = None, **retries) -> None:
    """Make ``energy_api`` and ``indicator_api`` known to the session; ``retries`` are those of ``get_with_retries``."""

    class EnergySource(DataSource):
        """Options: ``entity_codes`` and ``datasets`` (comma-separated), ``first_year``, ``through`` (a date, by default today)."""

        @classmethod
        def name(cls) -> str:
            return "energy_api"

        def schema(self) -> str:
            return f"dataset string, entity_code string, year int, {RESPONSE}"

        def reader(self, schema) -> DataSourceReader:
            through = self.options.get("through")
            return EnergyReader(
                energy, retries, listed(self.options["entity_codes"]),
                listed(self.options.get("datasets", ",".join(ENERGY_DATASETS))), int(self.options.get("first_year", FIRST_YEAR)),
                dt.date.fromisoformat(through) if through else dt.date.today(),
            )

    class IndicatorSource(DataSource):
        """Options: ``country_codes`` (comma-separated), ``batch_size``, ``per_page``."""

        @classmethod
        def name(cls) -> str:
            return "indicator_api"

        def schema(self) -> str:
            return f"indicator_code string, country_codes string, page int, {RESPONSE}"

        def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
            return IndicatorReader(
                indicators, retries, listed(self.options["country_codes"]), int(self.options.get("batch_size", 30)),
                int(self.options.get("per_page", 2000)),
            )

    if energy:
        spark.dataSource.register(EnergySource)
    if indicators:
        spark.dataSource.register(IndicatorSource)


def energy_responses(spark: SparkSession, entity_codes: Sequence[str], **options) -> DataFrame:
    """Responses of the energy API for the given entities; ``options`` are those of ``energy_api``."""
    rows = spark.read.format("energy_api").options(entity_codes=",".join(entity_codes), **options).load()
    return rows.withColumn("request_id", F.xxhash64("dataset", "entity_code", "year"))


def indicator_pages(spark: SparkSession, country_codes: Sequence[str], **options) -> DataFrame:
    """A stream of the indicator API's pages."""
    rows = spark.readStream.format("indicator_api").options(country_codes=",".join(country_codes), **options).load()
    return rows.withColumn("request_id", F.xxhash64("indicator_code", "country_codes", "page"))
