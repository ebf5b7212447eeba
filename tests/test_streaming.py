"""Streams stopped and restarted from their checkpoint end with the same rows as one
batch run: nothing lost, nothing twice, copies landed in later files dropped."""

from __future__ import annotations

from pyspark.sql import functions as F

from closepass.plans.feed import daily_counts
from closepass.plans.load import load_frames
from closepass.plans.risk import LATEST_COLUMNS
from closepass.schemas import RISK_RESPONSES
from closepass.session import new_run_folder
from closepass.sources.risk import latest_summaries, summary_rows
from closepass.streaming.feed_stream import (
    read_landing,
    read_latest_risk,
    read_stream_table,
    running_daily_counts,
    start_daily_counts,
    start_feed_load,
    start_risk_upsert,
)

from feed_samples import sample_pages, sample_responses

# Landing order: the second copy of page 1 arrives in a later file than the first.
FILES = [[1, 2, 3], [1, 4, 5, 6], [7, 8, 9]]


def _land(pages, landing, ids):
    pages.filter(F.col("page_id").isin(ids)).dropDuplicates(["page_id"]).coalesce(1).write.mode(
        "append"
    ).parquet(landing)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_feed_stream_survives_restart(spark):
    pages, responses = sample_pages(spark), sample_responses(spark)
    run = new_run_folder(spark, "test-stream")
    landing, wh, ckpt = f"{run}/landing", f"{run}/tables", f"{run}/checkpoint"
    _land(pages, landing, FILES[0])
    start_feed_load(spark, landing, wh, ckpt, responses).awaitTermination()
    _land(pages, landing, FILES[1])
    start_feed_load(spark, landing, wh, ckpt, responses).awaitTermination()
    # A restart with nothing new changes nothing.
    start_feed_load(spark, landing, wh, ckpt, responses).awaitTermination()
    _land(pages, landing, FILES[2])
    start_feed_load(spark, landing, wh, ckpt, responses).awaitTermination()
    expected = load_frames(pages, responses)
    for name in ("space_objects", "miss_distance", "sentry_object"):
        cols = expected[name].columns
        assert _rows(read_stream_table(spark, wh, name), cols) == _rows(expected[name], cols)


def test_stream_daily_counts_equal_batch(spark):
    pages = sample_pages(spark)
    run = new_run_folder(spark, "test-stream-counts")
    landing, store, ckpt = f"{run}/landing", f"{run}/store", f"{run}/checkpoint"
    for ids in FILES:
        _land(pages, landing, ids)
        start_daily_counts(spark, landing, store, ckpt).awaitTermination()
    cols = ["date", "approaches", "distinct_asteroids"]
    assert _rows(running_daily_counts(spark, store), cols) == _rows(daily_counts(pages), cols)


def test_risk_upsert_keeps_latest_whatever_the_order(spark):
    responses = sample_responses(spark)
    run = new_run_folder(spark, "test-stream-risk")
    landing, table, ckpt = f"{run}/landing", f"{run}/latest", f"{run}/checkpoint"
    # Newest first: later files carry older responses, which must not replace newer ones.
    for ids in ([2, 6], [3], [1, 4, 5]):
        responses.filter(F.col("response_id").isin(ids)).coalesce(1).write.mode("append").parquet(landing)
        start_risk_upsert(spark, landing, table, ckpt).awaitTermination()
    schema = latest_summaries(summary_rows(responses).select(*LATEST_COLUMNS)).schema
    got = {r.id: r.response_id for r in read_latest_risk(spark, table, schema).collect()}
    assert got == {2000002: 2, 2000012: 6}


def test_batches_follow_the_size_of_the_files_not_their_number(spark):
    pages, responses = sample_pages(spark), sample_responses(spark)
    run = new_run_folder(spark, "test-stream-batches")
    pages.repartition(6).write.parquet(f"{run}/pages")
    responses.repartition(3).write.parquet(f"{run}/responses")
    queries = [
        start_feed_load(spark, f"{run}/pages", f"{run}/tables", f"{run}/load", responses),
        start_daily_counts(spark, f"{run}/pages", f"{run}/counts", f"{run}/count"),
        start_risk_upsert(spark, f"{run}/responses", f"{run}/latest", f"{run}/risk"),
    ]
    for query in queries:
        query.awaitTermination()
        assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1
    # A day's rows of a batch are in one file, however many partitions the stream's state has.
    days = read_stream_table(spark, f"{run}/tables", "space_objects")
    assert days.select(F.input_file_name()).distinct().count() == days.select("feed_date").distinct().count()
    # Files over the limit wait for the next batch.
    for limit, batches in ((1, 3), (1 << 30, 1)):
        rows = read_landing(spark, f"{run}/responses", RISK_RESPONSES, batch_bytes=limit)
        query = rows.writeStream.format("noop").option("checkpointLocation", f"{run}/noop-{limit}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == batches
