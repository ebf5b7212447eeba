"""Backfilled risk equals what each day's own run would have written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from closepass.operators.asof import latest_as_of
from closepass.plans.load import backfill, load_days, read_if_written
from closepass.plans.risk_backfill import BACKFILL_RISK_AS_KNOWN_SQL, backfill_risk_as_known
from closepass.schemas import FEED_PAGES, RISK_RESPONSES, SPACE_OBJECTS

from feed_samples import approach, document, neo, summary
from sql_check import same_rows


def test_backfill_matches_daily_runs(spark, tmp_path):
    days = [dt.date(2024, 9, d) for d in (10, 11, 12, 13)]
    pages = spark.createDataFrame(
        [
            # Some pages arrive weeks late; the run of the day still counts.
            (i, day, 1, dt.datetime(2024, 10, i + 1), 200, document({str(day): [neo(7, "a", [approach(), approach()], sentry=True), neo(8, "b", [approach()], sentry=True)]}))
            for i, day in enumerate(days)
        ],
        FEED_PAGES,
    )
    at = [dt.datetime(2024, 9, 11), dt.datetime(2024, 9, 12, 0, 0, 0, 1), dt.datetime(2024, 9, 13, 8), dt.datetime(2024, 9, 13, 8), dt.datetime(2024, 11, 1)]
    responses = spark.createDataFrame([(i, 7, t, summary("7", energy=str(i))) for i, t in enumerate(at)], RISK_RESPONSES)
    backfill(spark, pages, responses, spark.createDataFrame([], SPACE_OBJECTS), str(tmp_path / "backfill"))
    got = read_if_written(spark, str(tmp_path / "backfill"), "sentry_object").collect()
    want = []
    for day in days:
        due = dt.datetime.combine(day + dt.timedelta(1), dt.time())
        load_days(spark, pages, responses.filter(F.col("fetched_at") <= F.lit(due)), str(tmp_path / str(day)), [day])
        want += read_if_written(spark, str(tmp_path / str(day)), "sentry_object").collect()
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sorted((r["feed_date"].day, r["energy"]) for r in got) == [(10, 0), (10, 0), (11, 0), (11, 0), (12, 1), (12, 1), (13, 3), (13, 3)]


def test_a_busy_key_takes_one_row_per_day(spark):
    """A hundred thousand facts of one key in ten days meet a few questions."""
    facts = spark.range(100_000).selectExpr("1 AS k", "date_add(DATE'2024-01-01', cast(id % 10 AS int)) AS d", "struct(id) AS fact")
    asked = spark.sql("SELECT * FROM VALUES (1, DATE'2023-12-31'), (1, DATE'2024-01-03'), (1, DATE'2025-01-01'), (2, DATE'2025-01-01'), (NULL, NULL) AS t(k, d)")
    got = latest_as_of(asked.union(asked), facts, "k", "d").collect()
    assert sorted((r["d"].isoformat(), r["fact"]["id"]) for r in got) == [("2024-01-03", 99_992), ("2025-01-01", 99_999)]


def test_query_matches_reference_sql(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        folder = f"{data_dir}/{scale}"
        rows = backfill_risk_as_known(spark, folder)
        sql = f"SELECT {', '.join(rows.columns)} FROM ({BACKFILL_RISK_AS_KNOWN_SQL})"
        ok, diff = same_rows(rows, folder, sql)
        assert ok, diff
