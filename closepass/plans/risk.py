"""Impact-risk enrichment: landed risk responses in, sentry_object rows and reports out.

The lookup itself is re-aimed as a scan of landed responses; the requests that would
produce them are listed by `request_urls`. Responses are decoded once, usable summaries
kept, and each asteroid's latest summary joins the flagged feed approaches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.operators.sequence import sequence_within_groups
from closepass.plans.feed import flagged_feed_approaches
from closepass.plans.json_sql import FEED_CTE, number_sql
from closepass.schemas import SENTRY_OBJECT
from closepass.session import new_run_folder
from closepass.sources import read_table
from closepass.sources.feed import APPROACH_KEY, read_pages
from closepass.sources.risk import decode_responses, latest_summaries, summary_rows

SUMMARY_COLUMNS = [f.name for f in SENTRY_OBJECT.fields if f.name != "id"]
LATEST_COLUMNS = [
    "id", "response_id", "fetched_at", "method", "first_obs", "last_obs", "ip", "n_imp",
    "ndop", "energy", "ps_cum", "ps_max", "ts_max",
]


def enrich(flagged: DataFrame, latest: DataFrame) -> DataFrame:
    """Each flagged approach with the latest summary of its asteroid (inner join)."""
    joined = flagged.select(*APPROACH_KEY, "id").join(
        latest.select("id", *SUMMARY_COLUMNS), "id", "inner"
    )
    return joined.select(*APPROACH_KEY, "id", *SUMMARY_COLUMNS)


def lookup_misses(flagged: DataFrame, responses: DataFrame) -> DataFrame:
    """Flagged asteroids without a usable landed summary: 'never_fetched' when nothing
    was landed for the id, else 'no_summary'; with the id's flagged approach count."""
    per_id = flagged.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("approaches")
    )
    landed = decode_responses(responses).groupBy(F.col("neo_id").alias("id")).agg(
        F.max(F.col("usable").cast("int")).alias("_usable")
    )
    joined = per_id.join(landed, "id", "left").filter(F.coalesce(F.col("_usable"), F.lit(0)) == 0)
    reason = F.when(F.col("_usable").isNull(), F.lit("never_fetched")).otherwise(F.lit("no_summary"))
    return joined.select("id", reason.alias("reason"), "approaches")


def response_rejects(responses: DataFrame) -> DataFrame:
    """Landed responses that cannot be used, with the reason."""
    decoded = decode_responses(responses)
    reason = F.when(F.col("doc._corrupt_record").isNotNull() | F.col("doc").isNull(), "bad_json").otherwise(
        "no_summary"
    )
    return decoded.filter(~F.col("usable")).select(
        "response_id", "neo_id", "fetched_at", reason.alias("reason")
    ).distinct()


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert: the latest summary per id over the current table and new summaries.
    Taking the maximum by (fetched_at, response_id) is order-free and idempotent, so
    applying responses in any order, or twice, gives the same table."""
    rows = incoming.select(*LATEST_COLUMNS)
    if current is not None:
        rows = current.select(*LATEST_COLUMNS).unionByName(rows)
    return latest_summaries(rows).select(*LATEST_COLUMNS)


def change_history(summaries: DataFrame) -> DataFrame:
    """Successive usable summaries per asteroid, numbered by landing order, with the
    change of impact probability and energy since the previous one. An asteroid fetched
    very often is numbered in several blocks, never in one task."""
    rows = summaries.select("id", "response_id", "fetched_at", "ip", "energy")
    seq = sequence_within_groups(rows, "id", ["fetched_at", "response_id"], ["ip", "energy"], F.to_date("fetched_at"))
    return seq.select(
        "id",
        "seq",
        "response_id",
        "fetched_at",
        "ip",
        "energy",
        (F.col("ip") - F.col("prev_ip")).alias("ip_change"),
        (F.col("energy") - F.col("prev_energy")).alias("energy_change"),
    )


# ---------------------------------------------------------------- runners on a folder


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_pages(spark, folder), read_table(spark, folder, "risk_responses")


def risk_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched sentry_object rows and the flagged ids lacking a summary, and
    return the sentry_object rows."""
    pages, responses = _inputs(spark, folder)
    flagged = flagged_feed_approaches(pages).persist(StorageLevel.MEMORY_AND_DISK)
    rows = enrich(flagged, latest_summaries(summary_rows(responses, collapse_copies=False)))
    run = new_run_folder(spark, "risk")
    try:
        rows.write.parquet(f"{run}/sentry_object")
        lookup_misses(flagged, responses).write.parquet(f"{run}/risk_lookup_misses")
    finally:
        flagged.unpersist()
    return spark.read.schema(rows.schema).parquet(f"{run}/sentry_object")


def risk_lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged asteroids without a usable landed risk summary, with the reason."""
    pages, responses = _inputs(spark, folder)
    return lookup_misses(flagged_feed_approaches(pages), responses)


def parse_risk_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the responses, write the rejects report, return the usable rows."""
    responses = read_table(spark, folder, "risk_responses")
    rejects = response_rejects(responses)
    rejects.write.parquet(f"{new_run_folder(spark, 'risk-rejects')}/rejects")
    return summary_rows(responses).select("response_id", "fetched_at", "id", *SUMMARY_COLUMNS)


def latest_risk_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every landed summary into a fresh summary table keyed by id."""
    responses = read_table(spark, folder, "risk_responses")
    table = merge_latest(None, summary_rows(responses, collapse_copies=False))
    path = f"{new_run_folder(spark, 'risk-summary')}/latest_risk_summary"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def observation_date_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable response's observation dates, raw and as dates."""
    responses = read_table(spark, folder, "risk_responses")
    rows = summary_rows(
        responses,
        extra=[
            F.col("doc.summary.first_obs").alias("first_obs_raw"),
            F.col("doc.summary.last_obs").alias("last_obs_raw"),
        ],
    )
    return rows.select("response_id", "first_obs_raw", "last_obs_raw", "first_obs", "last_obs")


def risk_response_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed risk responses that cannot be used, with the reason."""
    return response_rejects(read_table(spark, folder, "risk_responses"))


def risk_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Successive summaries per asteroid with the change of probability and energy."""
    return change_history(summary_rows(read_table(spark, folder, "risk_responses")))



# ---------------------------------------------------------------- reference SQL (DuckDB)


def _int_sql(expr: str) -> str:
    d = number_sql(expr)
    return f"CASE WHEN {d} = floor({d}) THEN CAST({d} AS INTEGER) END"


_SUMMARY_SQL = {
    "method": "s ->> 'method'",
    "pdate": "TRY_CAST(s ->> 'pdate' AS TIMESTAMP)",
    "cdate": "TRY_CAST(s ->> 'cdate' AS TIMESTAMP)",
    "first_obs": "TRY_CAST(split_part(s ->> 'first_obs', '.', 1) AS DATE)",
    "last_obs": "TRY_CAST(split_part(s ->> 'last_obs', '.', 1) AS DATE)",
}
_INT_FIELDS = ("n_imp", "ndop", "ndel", "nsat")


def _summary_sql(field: str) -> str:
    if field in _SUMMARY_SQL:
        return _SUMMARY_SQL[field]
    leaf = f"(s ->> '{field}')"
    return _int_sql(leaf) if field in _INT_FIELDS else number_sql(leaf)


SUMMARY_COLUMNS_SQL = ", ".join(f"{_summary_sql(c)} AS {c}" for c in SUMMARY_COLUMNS)

RISK_CTE = f"""
r AS (SELECT DISTINCT response_id, neo_id, fetched_at, body FROM risk_responses),
u AS (SELECT response_id, neo_id, fetched_at, body::JSON -> 'summary' AS s FROM r
      WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body::JSON -> 'summary') = 'OBJECT'),
typed AS (SELECT response_id, fetched_at, CAST(neo_id AS INTEGER) AS id, {SUMMARY_COLUMNS_SQL} FROM u),
latest AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1)
"""

PARSE_RISK_RESPONSES_SQL = f"WITH {RISK_CTE} SELECT * FROM typed"

OBSERVATION_DATE_CLEAN_SQL = f"""
WITH {RISK_CTE}
SELECT u.response_id, s ->> 'first_obs' AS first_obs_raw, s ->> 'last_obs' AS last_obs_raw,
       t.first_obs, t.last_obs
FROM u JOIN typed t ON u.response_id = t.response_id
"""

LATEST_RISK_SUMMARY_SQL = f"""
WITH {RISK_CTE}
SELECT {", ".join(LATEST_COLUMNS)} FROM latest
"""

RISK_CHANGE_HISTORY_SQL = f"""
WITH {RISK_CTE}
SELECT id, CAST(row_number() OVER w AS INTEGER) AS seq, response_id, fetched_at, ip, energy,
       ip - lag(ip) OVER w AS ip_change, energy - lag(energy) OVER w AS energy_change
FROM typed WINDOW w AS (PARTITION BY id ORDER BY fetched_at, response_id)
"""

RISK_RESPONSE_REJECTS_SQL = """
WITH r AS (SELECT DISTINCT response_id, neo_id, fetched_at, body FROM risk_responses)
SELECT response_id, neo_id, fetched_at,
       CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN 'no_summary' ELSE 'bad_json' END AS reason
FROM r
WHERE NOT (json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body::JSON -> 'summary') = 'OBJECT', false))
"""

_FLAGGED_SQL = """
flagged AS (SELECT page_id, object_idx, approach_idx, TRY_CAST(obj ->> 'id' AS INTEGER) AS id FROM apprs
            WHERE TRY_CAST(obj ->> 'is_sentry_object' AS BOOLEAN))
"""

RISK_ENRICHMENT_SQL = f"""
WITH {FEED_CTE}, {RISK_CTE}, {_FLAGGED_SQL}
SELECT f.page_id, f.object_idx, f.approach_idx, f.id, {", ".join(f"l.{c}" for c in SUMMARY_COLUMNS)}
FROM flagged f JOIN latest l ON f.id = l.id
"""

RISK_LOOKUP_MISSES_SQL = f"""
WITH {FEED_CTE}, {_FLAGGED_SQL},
per_id AS (SELECT id, count(*) AS approaches FROM flagged WHERE id IS NOT NULL GROUP BY id),
landed AS (SELECT neo_id AS id,
                  bool_or(json_valid(body) AND json_type(body) = 'OBJECT'
                          AND coalesce(json_type(body::JSON -> 'summary') = 'OBJECT', false)) AS usable
           FROM risk_responses GROUP BY neo_id)
SELECT p.id, CASE WHEN l.id IS NULL THEN 'never_fetched' ELSE 'no_summary' END AS reason, p.approaches
FROM per_id p LEFT JOIN landed l ON p.id = l.id
WHERE NOT coalesce(l.usable, false)
"""
