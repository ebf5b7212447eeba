"""Fetching raw responses from the feed and risk APIs into the landed-table layout.

The daily feed is read with a Python data source that has one input partition per
requested day, so a backfill of many days fetches in parallel across the cluster. The
risk lookup fetches once per distinct flagged asteroid with `mapInPandas`; the number of
partitions bounds how many requests run at once. Any `api_key` is removed from the body
before a row is produced, and keys never appear in a column.

Requests use `urllib`, so any URL scheme it opens works (https for the real services).
A request that gets no response is landed with status 0.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from closepass.schemas import FEED_PAGES, RISK_RESPONSES

FEED_URL = "https://api.nasa.gov/neo/rest/v1/feed?start_date={date}&end_date={date}&api_key={api_key}"
RISK_URL = "https://ssd-api.jpl.nasa.gov/sentry.api?des={id}"
NO_RESPONSE = 0
_KEY_VALUE = re.compile(r'(api_key=)[^&"\s]*')


def redact(text: str) -> str:
    return _KEY_VALUE.sub(r"\1REDACTED", text)


def fetch(url: str, timeout: float = 60.0, attempts: int = 1, pause: float = 1.0) -> tuple[int, str]:
    """GET `url`: (status, body text). Refused requests keep their status and body;
    429 and 5xx answers are retried up to `attempts` times."""
    status, body = NO_RESPONSE, ""
    for attempt in range(max(1, attempts)):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return getattr(response, "status", 200) or 200, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            status, body = err.code, err.read().decode("utf-8", "replace")
            if status != 429 and status < 500:
                return status, body
        except (urllib.error.URLError, OSError) as err:
            status, body = NO_RESPONSE, str(err)
        if attempt + 1 < attempts:
            time.sleep(pause * (attempt + 1))
    return status, body


def task_interval(per_second: float | None, tasks: int) -> float:
    """Seconds between two requests of one task, so that `tasks` of them together send at most
    `per_second` requests a second; 0 without a limit."""
    return tasks / per_second if per_second else 0.0


def landing_id(*parts) -> int:
    """A stable 63-bit id for a landed response."""
    return xxhash.xxh64("|".join(str(p) for p in parts).encode()).intdigest() >> 1


class _Day(InputPartition):
    def __init__(self, day: dt.date):
        self.day = day


class _FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.start = dt.date.fromisoformat(options["start"])
        self.end = dt.date.fromisoformat(options.get("end", options["start"]))
        self.url = options.get("url", FEED_URL)
        self.api_key = options.get("api_key", "")
        self.timeout = float(options.get("timeout", "60"))
        self.attempts = int(options.get("attempts", "3"))

    def partitions(self):
        days = (self.end - self.start).days + 1
        return [_Day(self.start + dt.timedelta(days=i)) for i in range(max(0, days))]

    def read(self, partition: _Day) -> Iterator[tuple]:
        day = partition.day.isoformat()
        url = self.url.format(date=day, api_key=self.api_key)
        status, body = fetch(url, self.timeout, self.attempts)
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        yield (landing_id(day, fetched_at.isoformat()), partition.day, 1, fetched_at, status, redact(body))


class FeedApiSource(DataSource):
    """`spark.read.format("neo_feed")` with options `start`, `end` (yyyy-MM-dd), `url`
    (template with {date} and {api_key}), `api_key`, `timeout`, `attempts`. Produces rows
    shaped like the landed `feed_pages` table."""

    @classmethod
    def name(cls) -> str:
        return "neo_feed"

    def schema(self):
        return FEED_PAGES

    def reader(self, schema) -> DataSourceReader:
        return _FeedReader(self.options)


def read_feed_api(
    spark: SparkSession, start, end=None, url: str = FEED_URL, api_key: str = "", attempts: int = 3
) -> DataFrame:
    """Fetch the feed for every day from `start` to `end`, one partition per day."""
    spark.dataSource.register(FeedApiSource)
    reader = (
        spark.read.format(FeedApiSource.name())
        .option("start", str(start))
        .option("end", str(end or start))
        .option("url", url)
        .option("attempts", str(attempts))
    )
    if api_key:
        reader = reader.option("api_key", api_key)
    return reader.load()


def fetch_feed_days(
    days: DataFrame,
    url: str = FEED_URL,
    api_key: str = "",
    parallel_requests: int = 8,
    attempts: int = 3,
    per_second: float | None = None,
) -> DataFrame:
    """One landed feed response per row of `days` (column `feed_date`), shaped like the landed
    `feed_pages` table. All tasks together keep to `per_second` requests, retries included."""
    interval = task_interval(per_second, parallel_requests)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for day in batch["feed_date"]:
                time.sleep(interval)
                status, body = fetch(url.format(date=day, api_key=api_key), attempts=attempts, pause=max(1.0, interval))
                at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                row = (landing_id(day, at.isoformat()), day, 1, at, status, redact(body))
                yield pd.DataFrame([row], columns=FEED_PAGES.names)

    return days.select("feed_date").repartition(parallel_requests, "feed_date").mapInPandas(run, FEED_PAGES)


def fetch_risk_responses(
    ids: DataFrame,
    url: str = RISK_URL,
    parallel_requests: int = 8,
    attempts: int = 3,
    per_second: float | None = None,
) -> DataFrame:
    """One landed risk response per distinct id in `ids` (column `id`), fetched in
    `parallel_requests` partitions, shaped like the landed `risk_responses` table. All of
    them together keep to `per_second` requests, retries included."""
    interval = task_interval(per_second, parallel_requests)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for neo_id in batch["id"]:
                time.sleep(interval)
                status, body = fetch(url.format(id=int(neo_id)), attempts=attempts, pause=max(1.0, interval))
                fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                rows.append(
                    {
                        "response_id": landing_id(int(neo_id), fetched_at.isoformat()),
                        "neo_id": int(neo_id),
                        "fetched_at": fetched_at,
                        "body": redact(body or ""),
                    }
                )
            yield pd.DataFrame(rows, columns=[f.name for f in RISK_RESPONSES.fields])

    wanted = ids.select(F.col("id").cast("int").alias("id")).filter(F.col("id").isNotNull()).distinct()
    return wanted.repartition(parallel_requests, "id").mapInPandas(run, RISK_RESPONSES)


def land_feed(spark: SparkSession, start, end, pages_table: str, url: str = FEED_URL, api_key: str = "") -> None:
    """Fetch the feed for the days from `start` to `end` and append the responses to the
    landed pages table (Parquet, partitioned by requested day)."""
    pages = read_feed_api(spark, start, end, url=url, api_key=api_key)
    pages.write.mode("append").partitionBy("feed_date").parquet(pages_table)
