"""Final figures of each feed day, published once, when the day closes.

A page is late if it was fetched after the second midnight after its day. A day closes when a page fetched after
that moment arrives, of whatever day. The time of fetching is the stream's watermark, and everything it remembers carries
the closing time of its day, so Spark's state store drops a day's pages and counts when it closes.
Responses must arrive in order of fetching; within a batch they can be in any order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closepass.functions import parse_number
from closepass.schemas import FEED_PAGES
from closepass.sources.feed import object_schema, requested_list
from closepass.streaming.feed_stream import read_landing

#: A day is open until so many days after it began.
OPEN_DAYS = 2

_FIGURES = (
    "feed_date date, pages long, approaches long, asteroids long, closest_km double, fastest_km_per_hour double, version long"
)
_SLOTS = ("slot-0", "slot-1")


def closing_time() -> Column:
    """The last moment at which a page of the day is punctual."""
    return F.date_add("feed_date", OPEN_DAYS).cast("timestamp_ntz")


def _moment(time: Column, later: int) -> Column:
    """A time without zone as a moment, so many microseconds later; the same in every session's time zone."""
    of_day = (F.hour(time) * 60 + F.minute(time)) * F.lit(60_000_000).cast("long") + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")
    return F.timestamp_micros(F.unix_date(F.to_date(time)) * F.lit(86_400_000_000) + of_day + later)


def _items() -> Column:
    """One item for a page, and one per approach it lists under the requested day."""
    schema = object_schema({"id", "miss_distance_kilometers", "relative_velocity_km_per_hour"})

    def item(id_: Column, km: Column, speed: Column, is_page: bool) -> Column:
        return F.struct(
            id_.cast("string").alias("id"), km.cast("double").alias("km"), speed.cast("double").alias("speed"), F.lit(is_page).alias("is_page")
        )

    approaches = F.transform(
        requested_list(schema),
        lambda obj: F.transform(
            F.coalesce(obj["close_approach_data"], F.array().cast(schema["close_approach_data"].dataType)),
            lambda a: item(
                obj["id"],
                parse_number(a["miss_distance"]["kilometers"]),
                parse_number(a["relative_velocity"]["kilometers_per_hour"]),
                False,
            ),
        ),
    )
    nothing = F.lit(None)
    page = F.array(item(nothing, nothing, nothing, True))
    return F.concat(page, F.coalesce(F.flatten(approaches), F.slice(page, 1, 0)))


def day_parts(pages: DataFrame) -> DataFrame:
    """What a stream of pages remembers of each open day: a row for its pages and one per asteroid."""
    # A watermark counts whole milliseconds. Rounded up, a page fetched after the closing time passes it, and one fetched then doesn't.
    # Of two watermarks the lesser holds: that of the fetching times, as no punctual page is fetched after its day closes.
    # A batch of late pages must move both, so these are left out only after the second one.
    clock = pages.select(
        F.lit(None).cast("long").alias("page_id"),
        _moment(F.col("fetched_at"), 999).alias("closes"),
        *[F.lit(None).cast(FEED_PAGES[c].dataType).alias(c) for c in ("feed_date", "http_status", "body")],
    )
    closes = _moment(closing_time(), 1000)
    is_late = F.col("fetched_at") > closing_time()
    known = pages.select(
        "page_id", F.when(is_late, _moment(F.col("fetched_at"), 1001)).otherwise(closes).alias("closes"), "feed_date", "http_status", "body"
    )
    new = (
        known.withWatermark("closes", "0 seconds")
        .filter(F.col("closes") == closes)
        .unionByName(clock.withWatermark("closes", "0 seconds"))
        .dropDuplicates(["page_id", "closes"])
    )
    items = new.select("closes", "feed_date", F.explode(_items()).alias("item")).select("closes", "feed_date", "item.*")
    return items.groupBy("closes", "feed_date", "is_page", F.col("id").try_cast("int").alias("id")).agg(
        F.count("*").alias("n"), F.min("km").alias("km"), F.max("speed").alias("speed")
    )


def day_figures(parts: DataFrame) -> DataFrame:
    """The figures of closed days. All parts of a day leave the state in one batch."""
    is_page = F.col("is_page")
    return parts.filter("feed_date is not null").groupBy("feed_date").agg(
        F.sum(F.when(is_page, F.col("n")).otherwise(0)).alias("pages"),
        F.sum(F.when(is_page, 0).otherwise(F.col("n"))).alias("approaches"),
        F.count("id").alias("asteroids"),
        F.min("km").alias("closest_km"),
        F.max("speed").alias("fastest_km_per_hour"),
    )


def _slot(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_FIGURES).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _FIGURES)


def _latest_slot(spark: SparkSession, store: str) -> tuple[int, int]:
    """Version and number of the slot that was written last; version -1 if none was."""
    versions = [_slot(spark, f"{store}/{name}").agg(F.max("version")).first()[0] for name in _SLOTS]
    return max((-1 if version is None else version, slot) for slot, version in enumerate(versions))


def publish(spark: SparkSession, figures: DataFrame, store: str, version: int) -> None:
    """Add days to the published ones.

    There is a row per day, so all of them fit one file. It is written anew into the slot that doesn't hold the
    latest version: readers always find a whole one, and however long the stream runs, there are two files. A batch that is
    repeated after a failure finds its version published, or writes it again.
    """
    latest, slot = _latest_slot(spark, store)
    if latest >= version or figures.isEmpty():
        return
    earlier = _slot(spark, f"{store}/{_SLOTS[slot]}").drop("version")
    every = earlier.unionByName(figures).withColumn("version", F.lit(version).cast("long"))
    every.coalesce(1).write.mode("overwrite").parquet(f"{store}/{_SLOTS[1 - slot]}")


def closed_days(spark: SparkSession, store: str) -> DataFrame:
    """The final figures of all days closed so far."""
    _, slot = _latest_slot(spark, store)
    return _slot(spark, f"{store}/{_SLOTS[slot]}").drop("version")


def start_closing_days(
    spark: SparkSession, landing: str, store: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Read the pages landed since the last run and publish the days that they close."""

    def run(parts: DataFrame, batch_id: int) -> None:
        figures = day_figures(parts).persist()
        try:
            publish(spark, figures, store, batch_id)
        finally:
            figures.unpersist()

    return (
        day_parts(read_landing(spark, landing, FEED_PAGES, files_per_batch))
        .writeStream.outputMode("append")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def start_late_pages(spark: SparkSession, landing: str, late: str, checkpoint: str) -> StreamingQuery:
    """Set aside the late pages landed since the last run, for a reload of their days. Run it as often as days are
    reloaded: every run that finds some adds one batch of files."""
    return (
        read_landing(spark, landing, FEED_PAGES)
        .filter(F.col("fetched_at") > closing_time())
        .writeStream.format("parquet")
        .option("path", late)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
