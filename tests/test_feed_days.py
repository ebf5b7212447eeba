"""Following the feed by the calendar, pointed at local documents through file URLs (no server is
involved). All keys and ids here are made up for the test."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import functions as F

from closepass.sources.api import fetch_feed_days, fetch_risk_responses
from closepass.streaming.feed_days import day_answers, follow_feed, landed_pages

from feed_samples import approach, document, neo, sample_pages


def test_each_day_is_requested_once_across_restarts(spark, tmp_path):
    feed, landing, log, checkpoint = (tmp_path / n for n in ("feed", "landing", "log", "checkpoint"))
    feed.mkdir()
    for day, n in (("2024-09-14", 1), ("2024-09-16", 2)):
        body = document({day: [neo(2000001, "(2009 OG)", [approach()] * n), neo(2000002, "(none)", [])]})
        (feed / f"{day}.json").write_text(body)

    def answer(days):
        days.write.mode("append").parquet(str(log))
        return fetch_feed_days(days, feed.as_uri() + "/{date}.json", parallel_requests=2, attempts=1)

    start = dt.date(2024, 9, 13)
    for last in (14, 14, 17):
        follow_feed(spark, answer, str(landing), str(checkpoint), start, dt.date(2024, 9, last)).awaitTermination()
    assert sorted(r[0].day for r in spark.read.parquet(str(log)).collect()) == [13, 14, 15, 16, 17]
    pages = landed_pages(spark, str(landing))
    assert {r[0].day: tuple(r)[1:] for r in day_answers(pages).collect()} == {
        13: (1, 1, 0), 14: (1, 0, 1), 15: (1, 1, 0), 16: (1, 0, 2), 17: (1, 1, 0)
    }
    assert pages.filter(F.col("body").contains("TESTKEY")).count() == 0


def test_answers_of_odd_pages(spark):
    found = {r[0].day: tuple(r)[1:] for r in day_answers(sample_pages(spark)).collect()}
    # Copies count once; refused, cut off and other days' lists have no approaches.
    assert found == {14: (8, 1, 7), 15: (1, 0, 1)}
    assert day_answers(sample_pages(spark).limit(0)).count() == 0


def test_requests_of_all_tasks_keep_to_one_rate(spark, tmp_path):
    ids = spark.range(6).select(F.col("id").cast("int"))
    began = time.monotonic()
    responses = fetch_risk_responses(ids, tmp_path.as_uri() + "/{id}", parallel_requests=2, attempts=1, per_second=4)
    assert responses.count() == 6
    assert time.monotonic() - began >= 6 / 4
