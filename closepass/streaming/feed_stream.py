"""Incremental loads with Structured Streaming.

Landed pages (or risk responses) arrive as Parquet files in a landing folder. A stream
reads them with a checkpoint, so each file is processed once across stops and restarts.

Micro-batches write each table into their own `batch_id=N` folder with overwrite: if a
batch fails half-way and is re-run after a restart, the re-run replaces what the failed
attempt wrote, so nothing is lost or written twice. What is known of earlier batches (pages
seen, counts, latest summaries) is kept in the streams' state.

A micro-batch takes landed files up to a size, however many they are: each batch saves every partition of the
state, so a batch per file would cost more than the rows in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from closepass.functions import approach_time
from closepass.operators.partitioning import balanced_for_write
from closepass.plans.quarantine import quarantine
from closepass.plans.load import accepted_approaches, run_concurrently, tables_of, written_schema
from closepass.plans.risk import LATEST_COLUMNS
from closepass.schemas import FEED_PAGES, RISK_RESPONSES
from closepass.sources.feed import approach_text, typed_approaches
from closepass.sources.risk import latest_summaries, summary_rows

BATCH = "batch_id"
QUARANTINE = "feed_quarantine"
#: Bytes of the landed files that a micro-batch takes, unless their number is given.
BATCH_BYTES = 1 << 30
ADAPTIVE = "spark.sql.adaptive.enabled"


def read_landing(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files landed in `landing`, oldest first. A batch takes so many files, or files of so many
    bytes in all; without either, all that have landed."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(landing)


def new_pages(stream: DataFrame) -> DataFrame:
    """Each landed page once, however often and late it is landed again. The ids of pages seen
    are kept in the stream's state, so a batch costs no look at earlier ones."""
    return stream.dropDuplicates(["page_id"])


@contextmanager
def adaptive_jobs(spark: SparkSession) -> Iterator[None]:
    """Run the jobs of a micro-batch with adaptive execution. Spark turns it off for streams with state, whose number of
    partitions is fixed; what is done with a batch is free of that."""
    before = spark.conf.get(ADAPTIVE)
    spark.conf.set(ADAPTIVE, "true")
    try:
        yield
    finally:
        spark.conf.set(ADAPTIVE, before)


def _write_batch(frame: DataFrame, folder: str, batch_id: int) -> None:
    balanced_for_write(frame, "feed_date").write.mode("overwrite").partitionBy("feed_date").parquet(f"{folder}/{BATCH}={batch_id}")


def feed_load_batch(warehouse: str, responses: DataFrame) -> Callable[[DataFrame, int], None]:
    """The micro-batch function of the streaming load: all five tables and the quarantine for
    the pages of one batch."""

    def run(pages: DataFrame, batch_id: int) -> None:
        pages = pages.persist(StorageLevel.MEMORY_AND_DISK)
        accepted = accepted_approaches(pages).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            frames = tables_of(accepted, responses)
            frames[QUARANTINE] = quarantine(pages)
            with adaptive_jobs(pages.sparkSession):
                run_concurrently(
                    [lambda n=name, f=frame: _write_batch(f, f"{warehouse}/{n}", batch_id) for name, frame in frames.items()]
                )
        finally:
            accepted.unpersist()
            pages.unpersist()

    return run


def start_feed_load(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    checkpoint: str,
    responses: DataFrame,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the streaming load of every page file landed so far (available-now)."""
    stream = read_landing(spark, landing, FEED_PAGES, files_per_batch, BATCH_BYTES)
    return (
        new_pages(stream)
        .writeStream.foreachBatch(feed_load_batch(warehouse, responses))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_stream_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A table written by the streaming load, over all batches (lineage kept)."""
    schema = written_schema(name)
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    rows = spark.read.schema(full).parquet(f"{warehouse}/{name}")
    return rows.select(*[f.name for f in schema.fields])


# ---------------------------------------------------------------- running day counts

_COUNTS = "day date, id int, n long"


def start_daily_counts(
    spark: SparkSession, landing: str, store: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep the approaches per approach day and asteroid as pages stream in.

    The counts live in the stream's state; each micro-batch writes those it changed into its
    own folder, and `running_daily_counts` takes the highest of each, since counts only grow.
    """
    pages = new_pages(read_landing(spark, landing, FEED_PAGES, files_per_batch, BATCH_BYTES))
    rows = typed_approaches(approach_text(pages, {"id", "close_approach_date"}))
    day = F.to_date(approach_time("close_approach_date"))
    counts = rows.groupBy(day.alias("day"), "id").agg(F.count(F.lit(1)).alias("n"))

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store}/{BATCH}={batch_id}")

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def running_daily_counts(spark: SparkSession, store: str) -> DataFrame:
    """Approaches and distinct asteroids per approach day over everything streamed."""
    updates = spark.read.schema(_COUNTS).parquet(store)
    latest = updates.groupBy("day", "id").agg(F.max("n").alias("n"))
    return latest.groupBy(F.col("day").alias("date")).agg(
        F.sum("n").alias("approaches"), F.count("id").alias("distinct_asteroids")
    )


# ---------------------------------------------------------------- latest risk summary


def start_risk_upsert(
    spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Keep the latest usable summary per asteroid as responses stream in.

    The per-id maximum by (fetched_at, response_id) lives in the stream's state store,
    one row per asteroid; each micro-batch writes the ids it changed into its own
    folder, and `read_latest_risk` folds those updates with the same maximum. A response
    older than the one kept never replaces it, whatever the arrival order.
    """
    stream = read_landing(spark, landing, RISK_RESPONSES, files_per_batch, BATCH_BYTES)
    latest = latest_summaries(summary_rows(stream, collapse_copies=False).select(*LATEST_COLUMNS))

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/{BATCH}={batch_id}")

    return (
        latest.writeStream.outputMode("update")
        .foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_latest_risk(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    updates = spark.read.schema(schema).parquet(table)
    return latest_summaries(updates.select(*LATEST_COLUMNS))
