"""Checks and summaries over the loaded tables: traces of partial or repeated loads,
inconsistent units and flags, coverage of the risk table, length limits, and monthly and
per-asteroid summaries.

Every check is an aggregate keyed by id or by day (combined map-side before its
shuffle), or a plain filter; none gathers an asteroid's rows in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass.schemas import APPROACH_TABLES, LENGTH_LIMITS, SPACE_OBJECTS, TABLES
from closepass.sources import read_table
from closepass.sources.feed import decode_pages, object_schema, read_pages

# Unit factors of the size table and the relative tolerance of the unit check.
METERS_PER_KM = 1000.0
KM_PER_MILE = 1.609344
FEET_PER_METER = 3.28084
UNIT_TOLERANCE = 1e-6
# Upper bounds (km, exclusive) of the size classes, smallest first; above them 'giant'.
SIZE_CLASSES = (("small", 0.05), ("medium", 0.14), ("large", 1.0))


def rows_per_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Per id of any of the four approach tables, its row count in each (0 if absent),
    only for ids whose counts differ. One union and one aggregate: each table is read
    once and counted map-side."""
    tagged = [
        tables[name].select("id", F.lit(i).alias("_t"))
        for i, name in enumerate(APPROACH_TABLES)
    ]
    stacked = reduce(DataFrame.unionByName, tagged)
    counts = stacked.groupBy("id").agg(
        *[
            F.count(F.when(F.col("_t") == i, 1)).alias(f"{name}_rows")
            for i, name in enumerate(APPROACH_TABLES)
        ]
    )
    names = [f"{n}_rows" for n in APPROACH_TABLES]
    same = reduce(lambda a, b: a & b, [F.col(names[0]) == F.col(n) for n in names[1:]])
    return counts.filter(~same)


def missing_days(space_objects: DataFrame, pages: DataFrame) -> DataFrame:
    """Days between the first and last loaded approach without any row, with the pages
    landed for that day and how many of them could be loaded."""

    days = space_objects.select(F.to_date("close_approach_date").alias("day")).filter(
        F.col("day").isNotNull()
    )
    bounds = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    empty = calendar.join(days.distinct(), "day", "left_anti")
    landed = (
        decode_pages(
            pages.select("page_id", "feed_date", "http_status", "body").join(
                empty, F.col("feed_date") == F.col("day"), "left_semi"
            ),
            object_schema(set()),
        )
        .select(
            "page_id",
            F.col("feed_date").alias("day"),
            ((F.col("http_status") == 200) & F.col("is_valid")).alias("ok"),
        )
        .distinct()
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("landed_pages"),
            F.count(F.when(F.col("ok"), 1)).alias("loadable_pages"),
        )
    )
    return empty.join(landed, "day", "left").select(
        "day",
        F.coalesce("landed_pages", F.lit(0)).cast("bigint").alias("landed_pages"),
        F.coalesce("loadable_pages", F.lit(0)).cast("bigint").alias("loadable_pages"),
    )


def _duplicates(df: DataFrame, group: list) -> DataFrame:
    """Rows minus distinct rows (nulls equal) per group, via counts of equal rows."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy(*group).agg(F.sum(F.col("_n") - 1).cast("bigint").alias("duplicate_rows"))


def retried_days(tables: dict[str, DataFrame]) -> DataFrame:
    """Where rows were appended more than once: per day for space_objects, and over the
    whole table for the three tables without a date."""
    so = tables["space_objects"].select(*[f.name for f in SPACE_OBJECTS.fields])
    per_day = _duplicates(so.withColumn("_day", F.to_date("close_approach_date")), ["_day"]).select(
        F.lit("space_objects").alias("table_name"), F.col("_day").alias("day"), "duplicate_rows"
    )
    parts = [per_day]
    for name in APPROACH_TABLES[1:]:
        t = tables[name].select(*[f.name for f in TABLES[name].fields])
        parts.append(
            _duplicates(t.withColumn("_all", F.lit(1)), ["_all"]).select(
                F.lit(name).alias("table_name"), F.lit(None).cast("date").alias("day"), "duplicate_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts).filter(F.col("duplicate_rows") > 0)


def _disagree(a, b):
    """A relative disagreement beyond the tolerance; a null on either side never is."""
    scale = F.greatest(F.abs(a), F.abs(b))
    return F.coalesce(F.abs(a - b) > F.lit(UNIT_TOLERANCE) * scale, F.lit(False))


def unit_issues(estimated_size: DataFrame) -> DataFrame:
    """Size rows whose units disagree, with the first failing test."""
    c = F.col
    tests = [
        ("meters", _disagree(c("estimated_diameter_meters_min"), c("estimated_diameter_min_km") * METERS_PER_KM)
         | _disagree(c("estimated_diameter_meters_max"), c("estimated_diameter_max_km") * METERS_PER_KM)),
        ("miles", _disagree(c("estimated_diameter_miles_min"), c("estimated_diameter_min_km") / KM_PER_MILE)
         | _disagree(c("estimated_diameter_miles_max"), c("estimated_diameter_max_km") / KM_PER_MILE)),
        ("feet", _disagree(c("estimated_diameter_feet_min"), c("estimated_diameter_meters_min") * FEET_PER_METER)
         | _disagree(c("estimated_diameter_feet_max"), c("estimated_diameter_meters_max") * FEET_PER_METER)),
        ("min_over_max", reduce(
            lambda a, b: a | b,
            [F.coalesce(c(lo) > c(hi), F.lit(False)) for lo, hi in (
                ("estimated_diameter_min_km", "estimated_diameter_max_km"),
                ("estimated_diameter_meters_min", "estimated_diameter_meters_max"),
                ("estimated_diameter_miles_min", "estimated_diameter_miles_max"),
                ("estimated_diameter_feet_min", "estimated_diameter_feet_max"),
            )],
        )),
    ]
    issue = None
    for name, failed in reversed(tests):
        issue = F.when(failed, F.lit(name)) if issue is None else F.when(failed, F.lit(name)).otherwise(issue)
    return estimated_size.select("id", issue.alias("issue")).filter(F.col("issue").isNotNull())


def risk_coverage(space_objects: DataFrame, sentry_object: DataFrame) -> DataFrame:
    """Flagged asteroids of the loaded tables, with how many risk rows each has."""
    flagged = (
        space_objects.filter(F.col("is_sentry_object") == F.lit(True))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("flagged_approaches"))
    )
    risk = sentry_object.groupBy("id").agg(F.count(F.lit(1)).alias("risk_rows"))
    joined = flagged.join(risk, "id", "left").withColumn(
        "risk_rows", F.coalesce("risk_rows", F.lit(0)).cast("bigint")
    )
    return joined.select(
        "id", "flagged_approaches", "risk_rows", (F.col("risk_rows") > 0).alias("covered")
    )


def flag_conflicts(space_objects: DataFrame) -> DataFrame:
    """Asteroids whose hazard or monitoring flags disagree across approaches, or whose
    hazard flag is null somewhere."""
    h = F.col("is_potentially_hazardous_asteroid")
    s = F.col("is_sentry_object")
    counts = space_objects.groupBy("id").agg(
        F.count(F.when(h == F.lit(True), 1)).alias("hazardous_true"),
        F.count(F.when(h == F.lit(False), 1)).alias("hazardous_false"),
        F.count(F.when(h.isNull(), 1)).alias("hazardous_null"),
        F.count(F.when(s == F.lit(True), 1)).alias("sentry_true"),
        F.count(F.when(s == F.lit(False), 1)).alias("sentry_false"),
    )
    conflict = (
        ((F.col("hazardous_true") > 0) & (F.col("hazardous_false") > 0))
        | ((F.col("sentry_true") > 0) & (F.col("sentry_false") > 0))
        | (F.col("hazardous_null") > 0)
    )
    return counts.filter(conflict)


def length_violations(space_objects: DataFrame) -> DataFrame:
    """Rows whose text exceeds the declared limits (characters, not bytes); nothing is
    cut. The first offending column in declared order is reported."""
    name_len = F.char_length("name")
    body_len = F.char_length("orbiting_body")
    name_bad = F.coalesce(name_len > LENGTH_LIMITS["name"], F.lit(False))
    body_bad = F.coalesce(body_len > LENGTH_LIMITS["orbiting_body"], F.lit(False))
    return space_objects.filter(name_bad | body_bad).select(
        "id",
        F.when(name_bad, F.lit("name")).otherwise(F.lit("orbiting_body")).alias("column"),
        F.when(name_bad, name_len).otherwise(body_len).cast("int").alias("length"),
    )


def distinct_with_copies(space_objects: DataFrame) -> DataFrame:
    """Each distinct space_objects row once, with the number of copies loaded."""
    cols = [f.name for f in SPACE_OBJECTS.fields]
    return space_objects.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def monthly_summary(space_objects: DataFrame) -> DataFrame:
    rows = space_objects.filter(F.col("close_approach_date").isNotNull()).withColumn(
        "month", F.trunc(F.to_date("close_approach_date"), "month")
    )
    per_asteroid = rows.groupBy("month", "id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_potentially_hazardous_asteroid").alias("hazardous")
    )
    counts = per_asteroid.groupBy("month").agg(
        F.sum("n").alias("approaches"), F.count(F.lit(1)).alias("distinct_asteroids"), F.sum("hazardous").alias("hazardous")
    )
    return counts.select(
        "month",
        "approaches",
        "distinct_asteroids",
        "hazardous",
        (F.col("hazardous") / F.col("approaches")).alias("hazardous_share"),
    )


def repeat_approach_days(space_objects: DataFrame) -> DataFrame:
    """Asteroids approaching on two or more days, each day with its position and the
    days since the previous approach. The window runs over distinct (id, day) pairs, at
    most one row per asteroid and calendar day."""
    days = (
        space_objects.select("id", F.to_date("close_approach_date").alias("day"))
        .filter(F.col("day").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("id").orderBy("day")
    numbered = days.select(
        "id",
        "day",
        F.row_number().over(w).cast("int").alias("day_no"),
        F.datediff("day", F.lag("day").over(w)).cast("int").alias("gap_days"),
        F.count(F.lit(1)).over(Window.partitionBy("id")).alias("_days"),
    )
    return numbered.filter(F.col("_days") >= 2).drop("_days")


def size_class_counts(estimated_size: DataFrame) -> DataFrame:
    d = F.col("estimated_diameter_max_km")
    size_class = F.when(d.isNull(), F.lit("unknown"))
    for name, upper in SIZE_CLASSES:
        size_class = size_class.when(d < upper, F.lit(name))
    size_class = size_class.otherwise(F.lit("giant"))
    per_asteroid = estimated_size.groupBy(size_class.alias("size_class"), "id").agg(F.count(F.lit(1)).alias("n"))
    return per_asteroid.groupBy("size_class").agg(
        F.sum("n").alias("approaches"), F.count("id").alias("distinct_asteroids")
    )


# ---------------------------------------------------------------- runners on a folder


def _tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def load_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Asteroids whose row counts differ between the four approach tables."""
    return rows_per_table(_tables(spark, folder, *APPROACH_TABLES))


def missing_days_report(spark: SparkSession, folder: str) -> DataFrame:
    """Days without loaded approaches, with the pages landed for them."""
    return missing_days(read_table(spark, folder, "space_objects"), read_pages(spark, folder))


def retried_day_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Days (and dateless tables) holding duplicate rows from repeated loads."""
    return retried_days(_tables(spark, folder, *APPROACH_TABLES))


def unit_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Size rows whose units disagree, with the first failing test."""
    return unit_issues(read_table(spark, folder, "estimated_size"))


def sentry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged asteroids of the loaded tables and their risk rows."""
    return risk_coverage(read_table(spark, folder, "space_objects"), read_table(spark, folder, "sentry_object"))


def hazard_flag_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Asteroids whose flags disagree across approaches, or whose hazard flag is null."""
    return flag_conflicts(read_table(spark, folder, "space_objects"))


def typed_conform_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose text exceeds the declared length limits."""
    return length_violations(read_table(spark, folder, "space_objects"))


def dedupe_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct space_objects rows with their number of copies."""
    return distinct_with_copies(read_table(spark, folder, "space_objects"))


def monthly_approach_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per month: approaches, distinct asteroids, hazardous approaches and share."""
    return monthly_summary(read_table(spark, folder, "space_objects"))


def repeat_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Asteroids approaching on several days, with the gap between approach days."""
    return repeat_approach_days(read_table(spark, folder, "space_objects"))


def size_class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Approaches and distinct asteroids per size class."""
    return size_class_counts(read_table(spark, folder, "estimated_size"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LOAD_CONSISTENCY_CHECK_SQL = """
WITH u AS (
  SELECT id, 0 AS t FROM space_objects UNION ALL SELECT id, 1 FROM estimated_size
  UNION ALL SELECT id, 2 FROM relative_velocity UNION ALL SELECT id, 3 FROM miss_distance),
c AS (SELECT id, count(*) FILTER (WHERE t = 0) AS space_objects_rows,
             count(*) FILTER (WHERE t = 1) AS estimated_size_rows,
             count(*) FILTER (WHERE t = 2) AS relative_velocity_rows,
             count(*) FILTER (WHERE t = 3) AS miss_distance_rows FROM u GROUP BY id)
SELECT * FROM c WHERE NOT (space_objects_rows = estimated_size_rows
  AND space_objects_rows = relative_velocity_rows AND space_objects_rows = miss_distance_rows)
"""

MISSING_DAYS_REPORT_SQL = """
WITH d AS (SELECT DISTINCT CAST(close_approach_date AS DATE) AS day FROM space_objects
           WHERE close_approach_date IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
p AS (SELECT DISTINCT page_id, feed_date, http_status = 200 AND json_valid(body)
             AND json_type(body) = 'OBJECT' AS ok FROM feed_pages),
l AS (SELECT feed_date AS day, count(*) AS landed_pages, count(*) FILTER (WHERE ok) AS loadable_pages
      FROM p GROUP BY 1)
SELECT cal.day, coalesce(l.landed_pages, 0) AS landed_pages, coalesce(l.loadable_pages, 0) AS loadable_pages
FROM cal LEFT JOIN l ON cal.day = l.day WHERE cal.day NOT IN (SELECT day FROM d)
"""

RETRIED_DAY_DETECTION_SQL = """
WITH so AS (SELECT CAST(close_approach_date AS DATE) AS day, count(*) - 1 AS extra
            FROM space_objects GROUP BY id, name, absolute_magnitude,
              is_potentially_hazardous_asteroid, is_sentry_object, close_approach_date, orbiting_body),
a AS (SELECT 'space_objects' AS table_name, day, sum(extra) AS duplicate_rows FROM so GROUP BY day
      UNION ALL SELECT 'estimated_size', NULL, (SELECT count(*) FROM estimated_size)
                 - (SELECT count(*) FROM (SELECT DISTINCT * FROM estimated_size))
      UNION ALL SELECT 'relative_velocity', NULL, (SELECT count(*) FROM relative_velocity)
                 - (SELECT count(*) FROM (SELECT DISTINCT * FROM relative_velocity))
      UNION ALL SELECT 'miss_distance', NULL, (SELECT count(*) FROM miss_distance)
                 - (SELECT count(*) FROM (SELECT DISTINCT * FROM miss_distance)))
SELECT table_name, CAST(day AS DATE) AS day, CAST(duplicate_rows AS BIGINT) AS duplicate_rows
FROM a WHERE duplicate_rows > 0
"""

SENTRY_COVERAGE_SQL = """
WITH f AS (SELECT id, count(*) AS flagged_approaches FROM space_objects
           WHERE is_sentry_object GROUP BY id),
r AS (SELECT id, count(*) AS risk_rows FROM sentry_object GROUP BY id)
SELECT f.id, f.flagged_approaches, coalesce(r.risk_rows, 0) AS risk_rows,
       coalesce(r.risk_rows, 0) > 0 AS covered
FROM f LEFT JOIN r ON f.id = r.id
"""

HAZARD_FLAG_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT id,
    count(*) FILTER (WHERE is_potentially_hazardous_asteroid) AS hazardous_true,
    count(*) FILTER (WHERE NOT is_potentially_hazardous_asteroid) AS hazardous_false,
    count(*) FILTER (WHERE is_potentially_hazardous_asteroid IS NULL) AS hazardous_null,
    count(*) FILTER (WHERE is_sentry_object) AS sentry_true,
    count(*) FILTER (WHERE NOT is_sentry_object) AS sentry_false
  FROM space_objects GROUP BY id)
WHERE (hazardous_true > 0 AND hazardous_false > 0) OR (sentry_true > 0 AND sentry_false > 0)
   OR hazardous_null > 0
"""

TYPED_CONFORM_CHECK_SQL = """
SELECT id, CASE WHEN length(name) > 50 THEN 'name' ELSE 'orbiting_body' END AS "column",
       CAST(CASE WHEN length(name) > 50 THEN length(name) ELSE length(orbiting_body) END AS INTEGER) AS length
FROM space_objects
WHERE coalesce(length(name) > 50, false) OR coalesce(length(orbiting_body) > 30, false)
"""

DEDUPE_LOADED_ROWS_SQL = """
SELECT id, name, absolute_magnitude, is_potentially_hazardous_asteroid, is_sentry_object,
       close_approach_date, orbiting_body, count(*) AS copies
FROM space_objects GROUP BY ALL
"""

MONTHLY_APPROACH_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', close_approach_date) AS DATE) AS month, count(*) AS approaches,
       count(DISTINCT id) AS distinct_asteroids,
       count(*) FILTER (WHERE is_potentially_hazardous_asteroid) AS hazardous,
       count(*) FILTER (WHERE is_potentially_hazardous_asteroid) / count(*) AS hazardous_share
FROM space_objects WHERE close_approach_date IS NOT NULL GROUP BY 1
"""

REPEAT_VISITORS_SQL = """
WITH d AS (SELECT DISTINCT id, CAST(close_approach_date AS DATE) AS day FROM space_objects
           WHERE close_approach_date IS NOT NULL),
n AS (SELECT id, day, CAST(row_number() OVER (PARTITION BY id ORDER BY day) AS INTEGER) AS day_no,
             CAST(day - lag(day) OVER (PARTITION BY id ORDER BY day) AS INTEGER) AS gap_days,
             count(*) OVER (PARTITION BY id) AS c FROM d)
SELECT id, day, day_no, gap_days FROM n WHERE c >= 2
"""

SIZE_CLASS_DISTRIBUTION_SQL = """
SELECT CASE WHEN estimated_diameter_max_km IS NULL THEN 'unknown'
            WHEN estimated_diameter_max_km < 0.05 THEN 'small'
            WHEN estimated_diameter_max_km < 0.14 THEN 'medium'
            WHEN estimated_diameter_max_km < 1 THEN 'large' ELSE 'giant' END AS size_class,
       count(*) AS approaches, count(DISTINCT id) AS distinct_asteroids
FROM estimated_size GROUP BY 1
"""

UNIT_CONSISTENCY_CHECK_SQL = """
WITH t AS (SELECT id,
  coalesce(abs(estimated_diameter_meters_min - estimated_diameter_min_km * 1000) > 1e-6 * greatest(abs(estimated_diameter_meters_min), abs(estimated_diameter_min_km * 1000)), false)
  OR coalesce(abs(estimated_diameter_meters_max - estimated_diameter_max_km * 1000) > 1e-6 * greatest(abs(estimated_diameter_meters_max), abs(estimated_diameter_max_km * 1000)), false) AS m,
  coalesce(abs(estimated_diameter_miles_min - estimated_diameter_min_km / 1.609344) > 1e-6 * greatest(abs(estimated_diameter_miles_min), abs(estimated_diameter_min_km / 1.609344)), false)
  OR coalesce(abs(estimated_diameter_miles_max - estimated_diameter_max_km / 1.609344) > 1e-6 * greatest(abs(estimated_diameter_miles_max), abs(estimated_diameter_max_km / 1.609344)), false) AS mi,
  coalesce(abs(estimated_diameter_feet_min - estimated_diameter_meters_min * 3.28084) > 1e-6 * greatest(abs(estimated_diameter_feet_min), abs(estimated_diameter_meters_min * 3.28084)), false)
  OR coalesce(abs(estimated_diameter_feet_max - estimated_diameter_meters_max * 3.28084) > 1e-6 * greatest(abs(estimated_diameter_feet_max), abs(estimated_diameter_meters_max * 3.28084)), false) AS ft,
  coalesce(estimated_diameter_min_km > estimated_diameter_max_km, false)
  OR coalesce(estimated_diameter_meters_min > estimated_diameter_meters_max, false)
  OR coalesce(estimated_diameter_miles_min > estimated_diameter_miles_max, false)
  OR coalesce(estimated_diameter_feet_min > estimated_diameter_feet_max, false) AS mm
  FROM estimated_size)
SELECT id, CASE WHEN m THEN 'meters' WHEN mi THEN 'miles' WHEN ft THEN 'feet' ELSE 'min_over_max' END AS issue
FROM t WHERE m OR mi OR ft OR mm
"""
