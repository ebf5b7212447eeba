"""Backfilling the risk table with what was known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.functions import remove_parentheses
from closepass.plans.json_sql import CLEAN_NAME_SQL, FEED_CTE
from closepass.plans.load import LINEAGE, enrich_as_known, flagged_approaches, overwrite_days, written_schema
from closepass.plans.risk import RISK_CTE, SUMMARY_COLUMNS
from closepass.schemas import LENGTH_LIMITS
from closepass.session import new_run_folder
from closepass.sources import read_table
from closepass.sources.feed import feed_approaches, read_pages
from closepass.sources.risk import summary_rows


def backfill_risk(pages: DataFrame, responses: DataFrame, warehouse: str) -> None:
    """Write `sentry_object` for every day of `pages`, in place of what it holds for them, with the risk known when the
    day's run was due. Of the feed, only what tells flagged approaches is decoded."""
    named = feed_approaches(pages, [*LINEAGE, "id", "name", "is_sentry_object"])
    too_long = F.char_length(remove_parentheses("name")) > LENGTH_LIMITS["name"]
    flagged = flagged_approaches(named.filter(~F.coalesce(too_long, F.lit(False))))
    rows = enrich_as_known(flagged, summary_rows(responses, collapse_copies=False))
    overwrite_days(rows, f"{warehouse}/sentry_object")


def backfill_risk_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the risk of every landed day as known then, and return the rows written."""
    warehouse = new_run_folder(spark, "risk-backfill")
    backfill_risk(read_pages(spark, folder), read_table(spark, folder, "risk_responses"), warehouse)
    columns = [*LINEAGE, "id", "response_id", *SUMMARY_COLUMNS]
    stored = T.StructType([*written_schema("sentry_object").fields, T.StructField("response_id", T.LongType())])
    return spark.read.schema(stored).parquet(f"{warehouse}/sentry_object").select(columns)


BACKFILL_RISK_AS_KNOWN_SQL = f"""
WITH {FEED_CTE}, {RISK_CTE},
flagged AS (SELECT page_id, object_idx, approach_idx, feed_date, TRY_CAST(obj ->> 'id' AS INTEGER) AS id FROM apprs
            WHERE TRY_CAST(obj ->> 'is_sentry_object' AS BOOLEAN) AND coalesce(length({CLEAN_NAME_SQL}) <= 50, true))
SELECT f.*, t.response_id, {", ".join(f"t.{c}" for c in SUMMARY_COLUMNS)}
FROM flagged f JOIN typed t ON f.id = t.id AND t.fetched_at <= CAST(f.feed_date + 1 AS TIMESTAMP)
QUALIFY row_number() OVER (PARTITION BY page_id, object_idx, approach_idx ORDER BY t.fetched_at DESC, t.response_id DESC) = 1
"""
