"""Building blocks of the reference SQL: DuckDB reading the landed JSON directly.

They restate what the Spark jobs compute in an independent engine, so tests can compare
the two on the same Parquet tables.
"""

from __future__ import annotations


def number_sql(expr: str) -> str:
    """A JSON leaf read as a number: quoted or bare; anything else, and NaN, is null."""
    return f"CASE WHEN isnan(TRY_CAST({expr} AS DOUBLE)) THEN NULL ELSE TRY_CAST({expr} AS DOUBLE) END"


_TIME_RE = r"^(\d{4})-([A-Za-z]{3})-(\d{1,2}) (\d{1,2}):(\d{1,2})$"


def time_sql(expr: str) -> str:
    """A feed time text read as year-monthname-day hour:minute, or null."""

    def part(i: int) -> str:
        return f"CAST(regexp_extract({expr}, '{_TIME_RE}', {i}) AS BIGINT)"

    month = (
        "list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], "
        f"lower(regexp_extract({expr}, '{_TIME_RE}', 2)))"
    )
    return (
        f"CASE WHEN regexp_full_match({expr}, '{_TIME_RE}') THEN "
        f"try(make_timestamp({part(1)}, {month}, {part(3)}, {part(4)}, {part(5)}, 0)) END"
    )


FEED_CTE = """
pages AS (SELECT DISTINCT page_id, feed_date, fetched_at, http_status, body FROM feed_pages),
ok AS (SELECT page_id, feed_date, fetched_at, body::JSON AS doc FROM pages
       WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
lists AS (SELECT page_id, feed_date, fetched_at,
                 (doc -> 'near_earth_objects') -> strftime(feed_date, '%Y-%m-%d') AS list FROM ok),
objs0 AS (SELECT page_id, feed_date, fetched_at, list,
                 unnest(range(CAST(coalesce(json_array_length(list), 0) AS BIGINT))) AS i FROM lists),
objs AS (SELECT page_id, feed_date, fetched_at, CAST(i AS INTEGER) AS object_idx,
                list -> CAST(i AS INTEGER) AS obj FROM objs0),
apprs0 AS (SELECT *, unnest(range(CAST(coalesce(json_array_length(obj -> 'close_approach_data'), 0) AS BIGINT))) AS j FROM objs),
apprs AS (SELECT page_id, feed_date, fetched_at, object_idx, CAST(j AS INTEGER) AS approach_idx, obj,
                 (obj -> 'close_approach_data') -> CAST(j AS INTEGER) AS appr FROM apprs0)
"""


CLEAN_NAME_SQL = "replace(replace(obj ->> 'name', '(', ''), ')', '')"

# Feed approaches cleaned as the load writes them, lineage first; over-long names left out.
LOADED_APPROACHES_CTE = f"""
loaded AS (
  SELECT page_id, object_idx, approach_idx, feed_date, TRY_CAST(obj ->> 'id' AS INTEGER) AS id,
         {CLEAN_NAME_SQL} AS name,
         {number_sql("obj ->> 'absolute_magnitude_h'")} AS absolute_magnitude,
         TRY_CAST(obj ->> 'is_potentially_hazardous_asteroid' AS BOOLEAN) AS is_potentially_hazardous_asteroid,
         TRY_CAST(obj ->> 'is_sentry_object' AS BOOLEAN) AS is_sentry_object,
         {time_sql("(appr ->> 'close_approach_date_full')")} AS close_approach_date,
         appr ->> 'orbiting_body' AS orbiting_body
  FROM apprs WHERE coalesce(length({CLEAN_NAME_SQL}) <= 50, true))
"""
