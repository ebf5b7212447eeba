"""How the risk lookups of asteroids ended, from the log of their requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.operators.sequence import sequence_within_groups
from closepass.plans.feed import flagged_feed_approaches
from closepass.plans.json_sql import FEED_CTE
from closepass.sources import read_table
from closepass.sources.feed import read_pages
from closepass.sources.risk import decode_responses


def requests_per_asteroid(requests: DataFrame) -> DataFrame:
    """Requests and retries per asteroid: `id, requests, retries, last_requested_at, answered`. A retry
    follows a request of the same asteroid that wasn't answered. Copies of a log row count once."""
    answered = F.coalesce(F.col("http_status") == 200, F.lit(False))
    once = (
        requests.filter("neo_id is not null")
        .select(F.col("neo_id").cast("long").alias("id"), "request_id", "requested_at", answered.alias("answered"))
        .distinct()
    )
    in_order = sequence_within_groups(once, "id", ["requested_at", "request_id"], ["answered"], F.to_date("requested_at"))
    return in_order.groupBy("id").agg(
        F.count("*").alias("requests"),
        F.count_if(~F.col("prev_answered")).alias("retries"),
        F.max("requested_at").alias("last_requested_at"),
        F.max("answered").alias("answered"),
    )


def lookup_outcomes(flagged: DataFrame, requests: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per asteroid that is flagged or was asked for, with its requests and their outcome."""
    wanted = flagged.filter("id is not null").select(F.col("id").cast("long").alias("id")).distinct()
    usable = decode_responses(responses).filter("usable").select(F.col("neo_id").cast("long").alias("id")).distinct()
    outcome = (
        F.when(F.col("has_summary"), "summary")
        .when(F.col("requests").isNull(), "never_asked")
        .when(~F.col("answered"), "unanswered")
        .otherwise("no_summary")
    )
    return (
        wanted.join(requests_per_asteroid(requests), "id", "full")
        .join(usable.withColumn("has_summary", F.lit(True)), "id", "left")
        .select(
            "id",
            F.coalesce("requests", F.lit(0)).alias("requests"),
            F.coalesce("retries", F.lit(0)).alias("retries"),
            "last_requested_at",
            outcome.alias("outcome"),
        )
    )


def risk_lookup_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Account for every logged risk lookup."""
    tables = [read_table(spark, folder, name) for name in ("risk_requests", "risk_responses")]
    return lookup_outcomes(flagged_feed_approaches(read_pages(spark, folder)), *tables)


RISK_LOOKUP_OUTCOMES_SQL = f"""
WITH {FEED_CTE},
flagged AS (SELECT DISTINCT TRY_CAST(obj ->> 'id' AS BIGINT) AS id FROM apprs
            WHERE TRY_CAST(obj ->> 'is_sentry_object' AS BOOLEAN) AND TRY_CAST(obj ->> 'id' AS BIGINT) IS NOT NULL),
log AS (SELECT DISTINCT request_id, neo_id AS id, requested_at, coalesce(http_status = 200, false) AS answered FROM risk_requests),
steps AS (SELECT *, lag(answered) OVER (PARTITION BY id ORDER BY requested_at, request_id) AS before FROM log),
asked AS (SELECT id, count(*) AS requests, count(*) FILTER (WHERE NOT before) AS retries,
                 max(requested_at) AS last_requested_at, bool_or(answered) AS answered FROM steps GROUP BY id),
usable AS (SELECT DISTINCT neo_id AS id FROM risk_responses
           WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body::JSON -> 'summary') = 'OBJECT')
SELECT id, coalesce(requests, 0), coalesce(retries, 0), last_requested_at,
       CASE WHEN id IN (SELECT id FROM usable) THEN 'summary' WHEN requests IS NULL THEN 'never_asked'
            WHEN NOT answered THEN 'unanswered' ELSE 'no_summary' END
FROM flagged FULL JOIN asked USING (id)
"""
