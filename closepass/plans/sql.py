"""The loaded tables and their views, by name, for questions asked in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closepass.plans.analytics import object_links, size_ranges
from closepass.sources import read_loaded

# The top asteroid of a question: its measure is reduced to one value per id before the
# names are joined, so repeated sightings don't multiply rows.
_TOP_NAME = """
SELECT '{question}' AS question, name AS answer, value FROM (
  SELECT DISTINCT name, value FROM space_objects JOIN
    (SELECT id, {best}({column}) AS value FROM {table} WHERE NOT isnan({column}) GROUP BY id) USING (id)
  WHERE name IS NOT NULL AND value IS NOT NULL)
WHERE value = (
  SELECT {best}({column}) FROM {table} LEFT SEMI JOIN (SELECT id FROM space_objects WHERE name IS NOT NULL) USING (id)
  WHERE NOT isnan({column}))
"""

_BUSIEST_DAY = """
WITH days AS (
  SELECT to_date(close_approach_date) AS day, count(*) AS n FROM space_objects
  WHERE close_approach_date IS NOT NULL GROUP BY 1)
SELECT 'busiest_day' AS question, date_format(day, 'yyyy-MM-dd') AS answer, CAST(n AS DOUBLE) AS value
FROM days WHERE n = (SELECT max(n) FROM days)
"""

#: Question, table, column, and whether its smallest or largest value is asked for.
_MEASURES = [
    ("closest_approach", "miss_distance", "miss_distance_kilometers", "min"),
    ("fastest_approach", "relative_velocity", "relative_velocity_km_per_hour", "max"),
    ("largest_object", "estimated_size", "estimated_diameter_max_km", "max"),
    ("highest_impact_energy", "sentry_object", "energy", "max"),
]

QUESTIONS = [_BUSIEST_DAY] + [
    _TOP_NAME.format(question=question, table=table, column=column, best=best)
    for question, table, column, best in _MEASURES
]


def register_tables(spark: SparkSession, folder: str) -> None:
    """Make the five loaded tables of `folder`, and the views `space_objects_links` and
    `estimated_size_range`, known to `spark.sql` in this session, in place of earlier ones."""
    tables = read_loaded(spark, folder)
    tables["space_objects_links"] = object_links(tables["space_objects"])
    tables["estimated_size_range"] = size_ranges(tables["space_objects"], tables["estimated_size"])
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def questions_in_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The top answers to the five questions about the loaded tables, asked in SQL."""
    register_tables(spark, folder)
    return spark.sql(" UNION ALL ".join(f"({text})" for text in QUESTIONS))
