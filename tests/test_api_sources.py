"""Fetching from the feed and risk APIs, pointed at local documents through file URLs
(no server is involved). All keys and ids here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import pathlib

from pyspark.sql import functions as F

from closepass.plans.load import accepted_approaches
from closepass.sources.api import fetch_risk_responses, read_feed_api
from closepass.sources.risk import summary_rows

from feed_samples import approach, document, neo, summary


def _documents(folder: pathlib.Path) -> str:
    (folder / "feed").mkdir()
    (folder / "risk").mkdir()
    day1 = document({"2024-09-14": [neo(2000001, "(2009 OG)", [approach()], sentry=True)]})
    day2 = document({"2024-09-15": [neo(2000002, "(2001 AB)", [approach(day="2024-09-15", full="2024-Sep-15 01:02")])]})
    (folder / "feed" / "2024-09-14.json").write_text(day1)
    (folder / "feed" / "2024-09-15.json").write_text(day2)
    (folder / "risk" / "2000001.json").write_text(summary("2000001", energy="75190"))
    return folder.as_uri()


def test_feed_source_fetches_one_partition_per_day(spark, tmp_path):
    base = _documents(tmp_path)
    pages = read_feed_api(spark, "2024-09-13", "2024-09-15", url=base + "/feed/{date}.json", attempts=1)
    assert pages.rdd.getNumPartitions() == 3
    rows = {r.feed_date: r for r in pages.collect()}
    assert rows[dt.date(2024, 9, 14)].http_status == 200
    assert rows[dt.date(2024, 9, 13)].http_status != 200
    for r in rows.values():
        assert "TESTKEY" not in r.body
    assert "api_key=REDACTED" in rows[dt.date(2024, 9, 14)].body
    loaded = accepted_approaches(pages).select("id", "name", "close_approach_date").collect()
    assert sorted((r.id, r.name) for r in loaded) == [(2000001, "2009 OG"), (2000002, "2001 AB")]


def test_risk_fetch_once_per_distinct_id(spark, tmp_path):
    base = _documents(tmp_path)
    ids = spark.createDataFrame([(2000001,), (2000001,), (2000077,), (None,)], "id int")
    responses = fetch_risk_responses(ids, url=base + "/risk/{id}.json", parallel_requests=2, attempts=1)
    rows = responses.collect()
    assert sorted(r.neo_id for r in rows) == [2000001, 2000077]
    usable = summary_rows(responses).collect()
    assert [(r.id, r.energy) for r in usable] == [(2000001, 75190.0)]
    assert json.loads([r.body for r in rows if r.neo_id == 2000001][0])["summary"]["des"] == "2000001"
    assert responses.filter(F.col("response_id").isNull()).count() == 0
