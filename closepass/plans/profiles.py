"""One profile per asteroid, from loaded tables that hold a row per sighting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.sources import read_loaded

#: Measure, its table and column, and whether the smallest or largest value counts.
MEASURES = [
    ("closest_km", "miss_distance", "miss_distance_kilometers", F.min),
    ("fastest_km_per_hour", "relative_velocity", "relative_velocity_km_per_hour", F.max),
    ("max_diameter_km", "estimated_size", "estimated_diameter_max_km", F.max),
    ("energy", "sentry_object", "energy", F.max),
]


def number(column: str) -> Column:
    """A measured value; NaN counts as missing."""
    return F.when(~F.isnan(column), F.col(column))


def sightings(space_objects: DataFrame) -> DataFrame:
    """Per asteroid its latest name and its distinct approach times.

    Rows fold to one per id and time first, so repeated loads and often seen asteroids stay small.
    """
    times = (
        space_objects.filter("id is not null").groupBy("id", F.col("close_approach_date").alias("at")).agg(F.max("name").alias("name"))
    )
    return times.groupBy("id").agg(
        F.max(F.when(F.col("name").isNotNull(), F.struct("at", "name"))).getField("name").alias("name"),
        F.count("at").alias("approaches"),
        F.min("at").alias("first_approach"),
        F.max("at").alias("last_approach"),
    )


def profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per asteroid of `space_objects`. Every table is reduced to a row per id before the
    joins, so sightings never multiply."""
    measured = [tables[table].groupBy("id").agg(best(number(column)).alias(name)) for name, table, column, best in MEASURES]
    return reduce(lambda left, right: left.join(right, "id", "left"), measured, sightings(tables["space_objects"]))


def asteroid_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, closest pass, top speed, size and impact energy of each loaded asteroid."""
    return profiles(read_loaded(spark, folder))


ASTEROID_PROFILES_SQL = """
WITH named AS (
  SELECT id, name FROM space_objects WHERE name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY close_approach_date DESC NULLS LAST, name DESC) = 1),
s AS (SELECT id, count(DISTINCT close_approach_date) AS approaches, min(close_approach_date) AS first_approach,
             max(close_approach_date) AS last_approach FROM space_objects WHERE id IS NOT NULL GROUP BY id),
m AS (SELECT id, min(miss_distance_kilometers) AS v FROM miss_distance WHERE NOT isnan(miss_distance_kilometers) GROUP BY id),
r AS (SELECT id, max(relative_velocity_km_per_hour) AS v FROM relative_velocity WHERE NOT isnan(relative_velocity_km_per_hour) GROUP BY id),
e AS (SELECT id, max(estimated_diameter_max_km) AS v FROM estimated_size WHERE NOT isnan(estimated_diameter_max_km) GROUP BY id),
i AS (SELECT id, max(energy) AS v FROM sentry_object WHERE NOT isnan(energy) GROUP BY id)
SELECT s.id, named.name, approaches, first_approach, last_approach, m.v, r.v, e.v, i.v
FROM s LEFT JOIN named USING (id) LEFT JOIN m USING (id) LEFT JOIN r USING (id) LEFT JOIN e USING (id) LEFT JOIN i USING (id)
"""
