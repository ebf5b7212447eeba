"""A day's run against documents behind file URLs. Keys, names and ids are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from closepass.plans.day_run import loaded_with_risk, run_day
from closepass.sources.api import fetch_risk_responses, read_feed_api

from feed_samples import approach, document, neo, summary

DAY = dt.date(2024, 9, 14)


def run(spark, folder, objects) -> str:
    (folder / "2024-09-14.json").write_text(document({"2024-09-14": objects}))
    (folder / "2000001.json").write_text(summary("2000001", energy="75190"))
    warehouse = str(folder / "warehouse")
    url = folder.as_uri()
    run_day(
        spark,
        DAY,
        warehouse,
        fetch_feed=lambda day: read_feed_api(spark, day, url=url + "/{date}.json", attempts=1),
        look_up=lambda ids: fetch_risk_responses(ids, url=url + "/{id}.json", parallel_requests=2, attempts=1),
    )
    return warehouse


def test_a_day_is_fetched_landed_and_loaded(spark, tmp_path):
    objects = [
        neo(2000001, "(2009 OG)", [approach()], sentry=True),
        neo(2000002, "(2001 AB)", [approach()]),
        neo(2000003, "(2020 NS)", [approach()], sentry=True),
    ]
    for _ in range(2):
        warehouse = run(spark, tmp_path, objects)
        rows = {r["id"]: r["energy"] for r in loaded_with_risk(spark, warehouse, DAY).collect()}
        assert rows == {2000001: 75190.0, 2000002: None, 2000003: None}
        assert spark.read.parquet(f"{warehouse}/space_objects").count() == 3
    misses = spark.read.parquet(f"{warehouse}/risk_lookup_misses").collect()
    assert [(r["id"], r["reason"]) for r in misses] == [(2000003, "no_summary")]
    for table in os.listdir(warehouse):
        text = spark.read.parquet(f"{warehouse}/{table}").selectExpr("to_json(struct(*)) AS t")
        assert text.filter("t LIKE '%TESTKEY%'").count() == 0, table


def test_nothing_flagged_writes_no_risk_table(spark, tmp_path):
    warehouse = run(spark, tmp_path, [neo(2000002, "(2001 AB)", [approach()])])
    assert loaded_with_risk(spark, warehouse, DAY).count() == 1
    assert not os.path.exists(f"{warehouse}/sentry_object")


def test_a_day_without_answer_loads_nothing(spark, tmp_path):
    run_day(
        spark,
        DAY,
        str(tmp_path),
        fetch_feed=lambda day: read_feed_api(spark, day, url=tmp_path.as_uri() + "/none/{date}.json", attempts=1),
        look_up=lambda ids: fetch_risk_responses(ids, url=tmp_path.as_uri() + "/{id}.json", attempts=1),
    )
    assert loaded_with_risk(spark, str(tmp_path), DAY).count() == 0
    assert spark.read.parquet(f"{tmp_path}/feed_quarantine").first()["reason"] == "http_error"
