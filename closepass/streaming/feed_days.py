"""Following the daily feed: every calendar day is requested once, in order, as it ends.

The stream's source is the calendar. Its offset is the next day to request, so the checkpoint
knows what was asked for, and a restart goes on after the last finished day. The days of a batch
are answered by a function from requests to landed pages: `closepass.sources.api.fetch_feed_days`
asks the feed itself.

A batch that breaks off is run again whole and replaces what it had landed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from closepass.functions import redact_api_keys
from closepass.schemas import FEED_PAGES
from closepass.sources.feed import object_schema, requested_list

BATCH = "batch_id"


class _Days(InputPartition):
    def __init__(self, first: str, end: str):
        self.first = first
        self.end = end


class _Calendar(DataSourceStreamReader):
    """Offsets are `{"next": day}`: all days before it have been handed out."""

    def __init__(self, options: dict):
        self.start = options["start"]
        self.last = options.get("last")

    def initialOffset(self) -> dict:
        return {"next": self.start}

    def latestOffset(self) -> dict:
        # Today's list is still growing, so the last day to ask for is yesterday's.
        today = dt.datetime.now(dt.timezone.utc).date()
        end = dt.date.fromisoformat(self.last) + dt.timedelta(days=1) if self.last else today
        return {"next": max(self.start, end.isoformat())}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [_Days(start["next"], end["next"])]

    def read(self, partition: _Days) -> Iterator[tuple]:
        day, end = dt.date.fromisoformat(partition.first), dt.date.fromisoformat(partition.end)
        while day < end:
            yield (day,)
            day += dt.timedelta(days=1)


class CalendarSource(DataSource):
    """`spark.readStream.format("feed_days")`: one row `feed_date` per day from option `start` on,
    through `last` or, without it, through yesterday (UTC) for as long as the stream runs."""

    @classmethod
    def name(cls) -> str:
        return "feed_days"

    def schema(self) -> str:
        return "feed_date date"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Calendar(self.options)


def follow_feed(
    spark: SparkSession,
    answer: Callable[[DataFrame], DataFrame],
    landing: str,
    checkpoint: str,
    start: dt.date,
    last: dt.date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Request the days not asked for yet and land all responses, refused ones too, in `landing`.

    `answer` takes days (`feed_date`) and gives pages shaped like `feed_pages`. It is evaluated
    once per batch. API keys are removed from the bodies before they are written. The query ends
    when no day is left, or looks for new ones at the interval `every` (such as '1 hour').
    """
    spark.dataSource.register(CalendarSource)
    days = spark.readStream.format(CalendarSource.name()).option("start", start.isoformat())
    if last:
        days = days.option("last", last.isoformat())

    def land(batch: DataFrame, batch_id: int) -> None:
        pages = answer(batch).select(*FEED_PAGES.names).withColumn("body", redact_api_keys("body"))
        pages.write.mode("overwrite").parquet(f"{landing}/{BATCH}={batch_id}")

    return (
        days.load()
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def landed_pages(spark: SparkSession, landing: str) -> DataFrame:
    """All pages that `follow_feed` has landed."""
    return spark.read.schema(FEED_PAGES).option("recursiveFileLookup", "true").parquet(landing)


def day_answers(pages: DataFrame) -> DataFrame:
    """What came back for each day: `feed_date, pages, refused_pages, approaches`."""
    sizes = F.transform(requested_list(object_schema(set())), lambda o: F.coalesce(F.size(o["close_approach_data"]), F.lit(0)))
    listed = F.aggregate(sizes, F.lit(0).cast("long"), lambda total, n: total + F.greatest(n, F.lit(0)))
    return (
        pages.select("page_id", "feed_date", "http_status", F.coalesce(listed, F.lit(0)).alias("approaches"))
        .distinct()
        .groupBy("feed_date")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("http_status") != 200).alias("refused_pages"),
            F.sum("approaches").alias("approaches"),
        )
    )
