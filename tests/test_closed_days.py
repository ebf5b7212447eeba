from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from closepass.schemas import FEED_PAGES
from closepass.streaming.closed_days import closed_days, start_closing_days, start_late_pages

from feed_samples import approach, document, neo


def page(spark, number: int, day: int, fetched: dt.datetime, objects: list, status: int = 200):
    date = dt.date(2024, 9, day)
    row = (number, date, 1, fetched, status, document({str(date): objects}))
    return spark.createDataFrame([row], FEED_PAGES)


def test_a_day_is_published_once_and_forgotten(spark, tmp_path):
    landing, store, checkpoint, late = (str(tmp_path / n) for n in ("landing", "days", "checkpoint", "late"))
    at = dt.datetime

    def arrive(*pages):
        for p in pages:
            p.write.mode("append").parquet(landing)
        query = start_closing_days(spark, landing, store, checkpoint)
        query.awaitTermination()
        remembered = sum(op["numRowsTotal"] for op in json.loads(query.lastProgress.json)["stateOperators"])
        return {r["feed_date"].day: tuple(r)[1:] for r in closed_days(spark, store).collect()}, remembered

    first = page(spark, 1, 1, at(2024, 9, 1, 5), [neo(7, "a", [approach(km="10"), approach(km="x")]), neo(8, "b", [approach(km="4", kmph="9")])])
    assert arrive(first, first)[0] == {}
    # A copy in a later batch, a refused page, and a page at the last punctual moment, which doesn't close the day.
    found, before = arrive(first, page(spark, 2, 1, at(2024, 9, 2), [], 503), page(spark, 3, 1, at(2024, 9, 3), [neo(7, "a", [approach(km="3")])]))
    assert found == {} and before >= 4
    day_one = (3, 4, 2, 3.0, 49911.9)
    found, after = arrive(page(spark, 4, 3, at(2024, 9, 3, 0, 0, 0, 1), []))
    assert found == {1: day_one} and after < before
    # Late pages change nothing, but close others.
    assert arrive(page(spark, 5, 1, at(2024, 9, 5, 0, 0, 1), [neo(9, "c", [approach(km="1")])]))[0] == {1: day_one, 3: (1, 0, 0, None, None)}
    for day in range(6, 10):
        found, _ = arrive(page(spark, day, day, at(2024, 9, day, 7), [neo(1, "a", [approach()])]))
    assert set(found) == {1, 3, 6, 7} and found[1] == day_one
    assert len([p for p in (tmp_path / "days").rglob("*.parquet")]) == 2
    start_late_pages(spark, landing, late, f"{checkpoint}-late").awaitTermination()
    assert [r["page_id"] for r in spark.read.parquet(late).select(F.col("page_id")).collect()] == [5]
