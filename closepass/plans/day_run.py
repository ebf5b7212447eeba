"""A whole day in one call: fetch the feed, look up its flagged asteroids, land, and load."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.functions import redact_api_keys
from closepass.plans.feed import flagged_feed_approaches
from closepass.plans.json_sql import FEED_CTE, LOADED_APPROACHES_CTE
from closepass.plans.load import load_days, read_if_written, write_day
from closepass.plans.risk import RISK_CTE, lookup_misses
from closepass.session import new_run_folder
from closepass.sources import conform, read_table
from closepass.sources.feed import APPROACH_KEY, read_pages


def landed(responses: DataFrame, table_folder: str, day: dt.date) -> DataFrame:
    """Write a day's responses without API keys, in place of an earlier run's, and read them back.
    Answers can differ from one request to the next, so all later steps read what was written."""
    write_day(responses.withColumn("body", redact_api_keys("body")), table_folder, day)
    stored = T.StructType([*responses.drop("feed_date").schema.fields, T.StructField("feed_date", T.DateType())])
    rows = responses.sparkSession.read.schema(stored).parquet(table_folder)
    return conform(rows.filter(F.col("feed_date") == F.lit(day)), responses.schema)


def run_day(
    spark: SparkSession,
    day: dt.date,
    warehouse: str,
    fetch_feed: Callable[[dt.date], DataFrame],
    look_up: Callable[[DataFrame], DataFrame],
) -> None:
    """Fetch, land and load one day.

    `fetch_feed` answers a day with feed pages, and `look_up` answers asteroids (`id`, each once)
    with risk responses, as `sources.api` does. Refused pages and failed lookups are landed like
    others and stop nothing; `risk_lookup_misses` lists flagged asteroids without a summary.
    Running a day again replaces it.
    """
    pages = landed(fetch_feed(day), f"{warehouse}/feed_pages", day)
    flagged = flagged_feed_approaches(pages)
    responses = landed(look_up(flagged.select("id").filter("id is not null").distinct()), f"{warehouse}/risk_responses", day)
    write_day(lookup_misses(flagged, responses), f"{warehouse}/risk_lookup_misses", day)
    load_days(spark, pages, responses, warehouse, days=[day])


def loaded_with_risk(spark: SparkSession, warehouse: str, day: dt.date) -> DataFrame:
    """Approaches loaded for a day, with impact energy and probability where they are flagged."""
    approaches, risk = (
        read_if_written(spark, warehouse, name).filter(F.col("feed_date") == F.lit(day)) for name in ("space_objects", "sentry_object")
    )
    return approaches.join(risk.select(*APPROACH_KEY, "energy", "ip"), APPROACH_KEY, "left").select(
        "id", "name", "is_sentry_object", "close_approach_date", "energy", "ip"
    )


def fetch_and_load_day(spark: SparkSession, folder: str, day: str = "2024-09-14") -> DataFrame:
    """Run a day whose requests are answered by the responses landed in `folder`."""
    date = dt.date.fromisoformat(day)
    answers = read_table(spark, folder, "risk_responses")
    warehouse = new_run_folder(spark, "day-run")
    run_day(
        spark,
        date,
        warehouse,
        fetch_feed=lambda day: read_pages(spark, folder).filter(F.col("feed_date") == F.lit(day)).dropDuplicates(["page_id"]),
        look_up=lambda ids: answers.join(ids, answers["neo_id"] == ids["id"], "left_semi"),
    )
    return loaded_with_risk(spark, warehouse, date)


FETCH_AND_LOAD_DAY_SQL = f"""
WITH {FEED_CTE}, {LOADED_APPROACHES_CTE}, {RISK_CTE}
SELECT a.id, name, is_sentry_object, close_approach_date,
       CASE WHEN is_sentry_object THEN energy END AS energy, CASE WHEN is_sentry_object THEN ip END AS ip
FROM loaded a LEFT JOIN latest l ON a.id = l.id WHERE feed_date = DATE '2024-09-14'
"""
