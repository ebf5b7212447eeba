"""The quarantine: what the load cannot accept, reported with a reason instead of
failing the day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.functions import approach_time, parse_number, redact_api_keys, remove_parentheses
from closepass.operators.reshape import flatten_struct
from closepass.plans.json_sql import CLEAN_NAME_SQL, FEED_CTE, number_sql, time_sql
from closepass.schemas import CORRUPT, LENGTH_LIMITS, RENAME_MAP, feed_document
from closepass.sources.feed import JSON_OPTIONS, NUMBER_COLUMNS, day_key, decode_pages, object_columns, object_schema

#: An object whose blocks of numbers stay text, to tell what else than an object they are.
_BLOCKS_AS_TEXT = T.StructType().add("estimated_diameter", "string").add(
    "close_approach_data", T.ArrayType(T.StructType().add("relative_velocity", "string").add("miss_distance", "string"))
)


def odd_block(obj: Column, approach: Column) -> Column:
    """Whether a whole block of numbers (diameters, speeds or distances) is something else than an
    object. Such a block decodes as missing, so it is looked at as text here."""
    blocks = [obj["estimated_diameter"], approach["relative_velocity"], approach["miss_distance"]]
    return reduce(Column.__or__, [F.coalesce(~block.startswith("{"), F.lit(False)) for block in blocks])


def page_reason() -> Column:
    """Why a decoded page is refused as a whole, or null."""
    has_day = F.map_contains_key(F.col("doc.near_earth_objects"), day_key("feed_date"))
    return (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(~F.col("is_valid"), F.lit("bad_json"))
        .when(~F.coalesce(has_day, F.lit(False)), F.lit("no_day"))
    )


def approach_reason(object_type: T.StructType) -> Column:
    """Why an approach (`obj`, `appr`, and `as_text` for pages that don't fit the schema) is
    refused, or null."""
    leaves = [
        *object_columns(object_type),
        *flatten_struct("appr", object_type["close_approach_data"].dataType.elementType, RENAME_MAP),
    ]
    values = F.struct(*leaves)
    text_object = F.get("as_text", F.col("object_idx"))
    odd = odd_block(text_object, F.get(text_object["close_approach_data"], F.col("approach_idx")))
    bad_numbers = [values[name].isNotNull() & parse_number(values[name]).isNull() for name in NUMBER_COLUMNS]
    return (
        F.when(F.char_length(remove_parentheses(values["name"])) > LENGTH_LIMITS["name"], F.lit("name_too_long"))
        .when(reduce(Column.__or__, bad_numbers, odd), F.lit("bad_number"))
        .when(approach_time(values["close_approach_date"]).isNull(), F.lit("bad_time"))
    )


def quarantine(pages: DataFrame) -> DataFrame:
    """Every landed page or approach the load cannot accept, with its reason.

    Page level (object_idx and approach_idx null, body kept without API keys): 'http_error' for a
    refused request, 'bad_json' for an undecodable body, 'no_day' for a document without
    the requested day. Approach level, first applicable: 'name_too_long',
    'bad_number' (a numeric text that is no number), 'bad_time' (an unreadable time).

    A page is decoded once; only one that doesn't fit the declared schema is decoded again.
    """
    object_type = object_schema({"name", "close_approach_date", *NUMBER_COLUMNS})
    misfit = F.col(f"doc.{CORRUPT}").isNotNull()
    as_text = F.from_json("body", feed_document(_BLOCKS_AS_TEXT), JSON_OPTIONS)["near_earth_objects"]
    day = day_key("feed_date")
    decoded = decode_pages(pages, object_type).select(
        "page_id",
        "feed_date",
        page_reason().alias("page_reason"),
        F.when(page_reason().isNotNull(), redact_api_keys("body")).alias("body"),
        F.when(page_reason().isNull(), F.try_element_at("doc.near_earth_objects", day)).alias("objects"),
        F.when(page_reason().isNull() & misfit, F.try_element_at(as_text, day)).alias("as_text"),
    )
    page = ["page_id", "feed_date", "page_reason", "body", "as_text"]
    approaches = decoded.select(*page, F.posexplode_outer("objects").alias("object_idx", "obj")).select(
        *page, "object_idx", "obj", F.posexplode_outer("obj.close_approach_data").alias("approach_idx", "appr")
    )
    reason = F.coalesce("page_reason", F.when(F.col("approach_idx").isNotNull(), approach_reason(object_type)))
    # Copies of a page are refused alike, and collapse.
    return (
        approaches.select("page_id", "feed_date", "object_idx", "approach_idx", reason.alias("reason"), "body")
        .filter("reason is not null")
        .distinct()
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NUMBER_LEAVES = [
    "obj ->> 'absolute_magnitude_h'",
    *[f"obj -> 'estimated_diameter' -> '{u}' ->> 'estimated_diameter_{m}'"
      for u in ("kilometers", "meters", "miles", "feet") for m in ("min", "max")],
    *[f"appr -> 'relative_velocity' ->> '{v}'" for v in ("kilometers_per_second", "kilometers_per_hour", "miles_per_hour")],
    *[f"appr -> 'miss_distance' ->> '{d}'" for d in ("astronomical", "lunar", "kilometers", "miles")],
]
_BAD_NUMBER_SQL = " OR ".join(f"(({leaf}) IS NOT NULL AND {number_sql(f'({leaf})')} IS NULL)" for leaf in _NUMBER_LEAVES)

FEED_QUARANTINE_SQL = f"""
WITH {FEED_CTE},
pg AS (SELECT page_id, feed_date,
         CASE WHEN http_status <> 200 THEN 'http_error'
              WHEN NOT (json_valid(body) AND json_type(body) = 'OBJECT') THEN 'bad_json'
              WHEN ((body::JSON -> 'near_earth_objects') -> strftime(feed_date, '%Y-%m-%d')) IS NULL THEN 'no_day'
         END AS reason FROM pages),
ap AS (SELECT page_id, feed_date, object_idx, approach_idx,
         CASE WHEN length({CLEAN_NAME_SQL}) > 50 THEN 'name_too_long'
              WHEN {_BAD_NUMBER_SQL} THEN 'bad_number'
              WHEN {time_sql("(appr ->> 'close_approach_date_full')")} IS NULL THEN 'bad_time'
         END AS reason FROM apprs)
SELECT page_id, feed_date, CAST(NULL AS INTEGER) AS object_idx, CAST(NULL AS INTEGER) AS approach_idx, reason
FROM pg WHERE reason IS NOT NULL
UNION ALL
SELECT page_id, feed_date, object_idx, approach_idx, reason FROM ap WHERE reason IS NOT NULL
"""
