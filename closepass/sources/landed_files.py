"""Reading responses that were landed as one JSON file each.

A file holds exactly the body it was answered with and is named `<landing id>.json`, in any folder
below the landing folder. What else is known of a response (the day asked for, the status, the
time, and `n_bytes`, the size of its file) is in a log table with a row per landing id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closepass.schemas import FEED_PAGES, RISK_RESPONSES
from closepass.sources.tables import conform


def _logged_bodies(log: DataFrame, landing_id: str, folder: str) -> DataFrame:
    """`log` with the text of each response's file as `body`; null where the file is missing.

    Spark's readers pass over empty files; the log tells them from missing ones.
    """
    files = (
        log.sparkSession.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .text(folder, wholetext=True)
        .select(F.substring_index("_metadata.file_name", ".", 1).try_cast("long").alias(landing_id), F.col("value").alias("body"))
    )
    return log.join(files, landing_id, "left").withColumn("body", F.coalesce("body", F.when(F.col("n_bytes") == 0, "")))


def with_bodies(log: DataFrame, landing_id: str, folder: str) -> DataFrame:
    """The logged responses whose file is there, with its text as `body`, character for character. `missing_files`
    lists the others."""
    return _logged_bodies(log, landing_id, folder).filter("body is not null")


def missing_files(log: DataFrame, landing_id: str, folder: str) -> DataFrame:
    """Logged responses whose file was lost, to be fetched again. They are no empty responses."""
    return _logged_bodies(log, landing_id, folder).filter("body is null").drop("body")


def read_feed_files(log: DataFrame, folder: str) -> DataFrame:
    """Feed responses landed as files, in the layout of the landed pages table."""
    return conform(with_bodies(log, "page_id", folder), FEED_PAGES)


def read_risk_files(log: DataFrame, folder: str) -> DataFrame:
    """Risk responses landed as files, in the layout of the landed responses table."""
    return conform(with_bodies(log, "response_id", folder), RISK_RESPONSES)


def all_responses(feed: DataFrame, risk: DataFrame) -> DataFrame:
    """Landed responses of both services in one table; what only one of them has is null."""
    tagged = [
        feed.select(F.lit("feed").alias("source"), F.col("page_id").alias("landing_id"), *feed.columns[1:]),
        risk.select(F.lit("risk").alias("source"), F.col("response_id").alias("landing_id"), *risk.columns[1:]),
    ]
    return tagged[0].unionByName(tagged[1], allowMissingColumns=True).select(
        "source", "landing_id", "feed_date", "page_no", "neo_id", "fetched_at", "http_status", "body"
    )
