"""Questions answered from the loaded tables, and the two views.

The tables have no approach key: rows of one asteroid are related only through `id`,
which repeats for every approach. The listing queries therefore join on `id` alone, as
the loaded model defines them, so an asteroid with a rows in one table and b in the other
yields a*b rows. The top-10 rankings give a total order and never materialise that
product: they find the ten smallest candidate keys first and join only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.functions import (
    api_link,
    is_dangerous,
    lookup_page_url,
    range_text,
    tsar_bombs,
)
from closepass.operators.topk import collect_first, top_pairs_by_key
from closepass.sources import read_table

# Unit suffixes of the size range view and the columns they format.
SIZE_UNITS = {
    "estimated_size_meters": ("m", "estimated_diameter_meters_min", "estimated_diameter_meters_max"),
    "estimated_size_km": ("km", "estimated_diameter_min_km", "estimated_diameter_max_km"),
    "estimated_size_miles": ("mi", "estimated_diameter_miles_min", "estimated_diameter_miles_max"),
    "estimated_size_feet": ("ft", "estimated_diameter_feet_min", "estimated_diameter_feet_max"),
}


#: Repeated rows of a listing that are made from one row at a time.
REPEATS_AT_ONCE = 65_536


# ---------------------------------------------------------------- frame-level queries


def approaches_per_day(space_objects: DataFrame) -> DataFrame:
    """Approach rows per calendar day (repeats included), busiest day first."""
    return (
        space_objects.groupBy(F.to_date("close_approach_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("asteroid_count"))
        .orderBy(F.desc("asteroid_count"), F.asc_nulls_first("date"))
    )


def closest_listing(space_objects: DataFrame, miss_distance: DataFrame) -> DataFrame:
    return (
        space_objects.select("id", "name", "close_approach_date")
        .join(miss_distance.select("id", "miss_distance_kilometers", "miss_distance_lunar"), "id")
        .select("name", "miss_distance_kilometers", "miss_distance_lunar", "close_approach_date")
        .orderBy(F.asc_nulls_first("miss_distance_kilometers"))
    )


def fastest_listing(space_objects: DataFrame, relative_velocity: DataFrame) -> DataFrame:
    return (
        space_objects.select("id", "name")
        .join(
            relative_velocity.select(
                "id", "relative_velocity_km_per_sec", "relative_velocity_km_per_hour"
            ),
            "id",
        )
        .select("name", "relative_velocity_km_per_sec", "relative_velocity_km_per_hour")
        .orderBy(F.desc_nulls_last("relative_velocity_km_per_hour"))
    )


def size_ranges(space_objects: DataFrame, estimated_size: DataFrame) -> DataFrame:
    """The size range view: every size as 'low u - high u' text in four units."""
    sizes = estimated_size.select(
        "id",
        *[range_text(lo, hi, unit).alias(out) for out, (unit, lo, hi) in SIZE_UNITS.items()],
    )
    return space_objects.select("id", "name").join(sizes, "id").select(
        "id", "name", *SIZE_UNITS
    )


def largest_listing(space_objects: DataFrame, estimated_size: DataFrame) -> DataFrame:
    """Names with the kilometre range text of the view, largest maximum diameter first.

    The question joins both tables on id and then the view, which joins them again. So a name comes
    once for every size, size text and row of its asteroid. Each side is reduced to
    distinct values with counts before the joins, and the counts give the repeats at the end: an
    often seen asteroid then costs the joins and the sort a few rows. Repeats are made in pieces, so they fit
    memory and spread over tasks however many there are.
    """
    unit, low, high = SIZE_UNITS["estimated_size_km"]
    names = space_objects.groupBy("id", "name").agg(F.count("*").alias("of_name"))
    rows = space_objects.groupBy("id").agg(F.count("*").alias("of_id"))
    sizes = estimated_size.groupBy("id", "estimated_diameter_max_km").agg(F.count("*").alias("of_size"))
    texts = estimated_size.groupBy("id", range_text(low, high, unit).alias("estimated_diameter_km")).agg(
        F.count("*").alias("of_text")
    )
    joined = names.join(rows, "id").join(sizes, "id").join(texts, "id")
    repeats = joined.withColumn("left", F.col("of_name") * F.col("of_id") * F.col("of_size") * F.col("of_text"))
    pieces = repeats.withColumn("piece", F.explode(F.expr(f"sequence(0, (left - 1) div {REPEATS_AT_ONCE})")))
    size = F.least(F.lit(REPEATS_AT_ONCE), F.col("left") - F.col("piece") * REPEATS_AT_ONCE).cast("int")
    return (
        pieces.orderBy(F.desc_nulls_last("estimated_diameter_max_km"), "piece")
        .select("name", "estimated_diameter_km", F.explode(F.array_repeat(F.lit(True), size)).alias("copy"))
        .drop("copy")
    )


def energy_listing(space_objects: DataFrame, sentry_object: DataFrame) -> DataFrame:
    return (
        space_objects.select("id", "name", "is_potentially_hazardous_asteroid")
        .join(sentry_object.select("id", "energy"), "id")
        .select(
            "name",
            is_dangerous("is_potentially_hazardous_asteroid").alias("is_dangerous"),
            "energy",
            tsar_bombs("energy").alias("tsar_bombs"),
        )
        .orderBy(F.desc_nulls_last("energy"))
    )


def object_links(space_objects: DataFrame) -> DataFrame:
    """Each loaded approach with its public lookup page and API page built from the id."""
    return space_objects.select(
        "id",
        "name",
        lookup_page_url("id").alias("nasa_url"),
        api_link("id").alias("self_api_link"),
    )


def closest_top(space_objects: DataFrame, miss_distance: DataFrame, k: int = 10) -> DataFrame:
    """The k closest (space_objects, miss_distance) pairs on equal id, in the total order
    distance, id, name, time, lunar distance (ascending, nulls last)."""
    left = space_objects.select("id", "name", "close_approach_date")
    right = miss_distance.filter(F.col("miss_distance_kilometers").isNotNull()).select(
        "id", "miss_distance_kilometers", "miss_distance_lunar"
    )
    ranked = top_pairs_by_key(
        left,
        right,
        key="miss_distance_kilometers",
        key_descending=False,
        left_order=[F.asc_nulls_last("name"), F.asc_nulls_last("close_approach_date")],
        right_order=[F.asc_nulls_last("miss_distance_lunar")],
        k=k,
    )
    return ranked.select(
        "rank", "id", "name", "miss_distance_kilometers", "miss_distance_lunar", "close_approach_date"
    )


def fastest_top(space_objects: DataFrame, relative_velocity: DataFrame, k: int = 10) -> DataFrame:
    """The k fastest (space_objects, relative_velocity) pairs on equal id, in the total
    order speed descending, then id, name, km/s ascending (nulls last)."""
    left = space_objects.select("id", "name")
    right = relative_velocity.filter(F.col("relative_velocity_km_per_hour").isNotNull()).select(
        "id", "relative_velocity_km_per_sec", "relative_velocity_km_per_hour"
    )
    ranked = top_pairs_by_key(
        left,
        right,
        key="relative_velocity_km_per_hour",
        key_descending=True,
        left_order=[F.asc_nulls_last("name")],
        right_order=[F.asc_nulls_last("relative_velocity_km_per_sec")],
        k=k,
    )
    return ranked.select(
        "rank", "id", "name", "relative_velocity_km_per_sec", "relative_velocity_km_per_hour"
    )


def smallest_names(space_objects: DataFrame) -> DataFrame:
    """Per id, its smallest non-null name (an ordinary aggregate, combined map-side)."""
    return space_objects.groupBy("id").agg(F.min("name").alias("name"))


def largest_top(space_objects: DataFrame, estimated_size: DataFrame, k: int = 10) -> DataFrame:
    """The k largest distinct asteroids by their largest maximum diameter."""
    per_id = (
        estimated_size.filter(F.col("estimated_diameter_max_km").isNotNull())
        .groupBy("id")
        .agg(F.max("estimated_diameter_max_km").alias("diameter_max_km"))
    )
    top = collect_first(per_id, [F.desc("diameter_max_km"), F.asc("id")], k)
    ids = [row.id for row in top.collect()]
    names = smallest_names(space_objects.filter(F.col("id").isin(ids)))
    named = top.join(names, "id", "left")
    return named.select("rank", "id", "name", "diameter_max_km").orderBy("rank")


def energy_top(space_objects: DataFrame, sentry_object: DataFrame, k: int = 10) -> DataFrame:
    """The k flagged asteroids with the highest impact energy, each once."""
    per_id = (
        sentry_object.filter(F.col("energy").isNotNull())
        .groupBy("id")
        .agg(F.max("energy").alias("energy"))
    )
    top = collect_first(per_id, [F.desc("energy"), F.asc("id")], k)
    ids = [row.id for row in top.collect()]
    flags = (
        space_objects.filter(F.col("id").isin(ids))
        .groupBy("id")
        .agg(
            F.min("name").alias("name"),
            F.max(F.col("is_potentially_hazardous_asteroid").cast("int")).alias("_any_true"),
            F.min(F.col("is_potentially_hazardous_asteroid").cast("int")).alias("_any_false"),
        )
    )
    named = top.join(flags, "id", "left")
    dangerous = F.when(
        (F.col("_any_false") == 0) & (F.coalesce(F.col("_any_true"), F.lit(0)) == 0), F.lit("False")
    ).otherwise(F.lit("True"))
    return named.select(
        "rank",
        "id",
        "name",
        dangerous.alias("is_dangerous"),
        "energy",
        tsar_bombs("energy").alias("tsar_bombs"),
    ).orderBy("rank")


# ---------------------------------------------------------------- runners on a folder


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def busiest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approach rows per calendar day of the loaded table, busiest day first."""
    return approaches_per_day(_t(spark, folder, "space_objects"))


def closest_approach(spark: SparkSession, folder: str) -> DataFrame:
    """Names with miss distances (pairs on id), closest first, nulls first."""
    return closest_listing(_t(spark, folder, "space_objects"), _t(spark, folder, "miss_distance"))


def fastest_approach(spark: SparkSession, folder: str) -> DataFrame:
    """Names with speeds (pairs on id), fastest first, nulls last."""
    return fastest_listing(
        _t(spark, folder, "space_objects"), _t(spark, folder, "relative_velocity")
    )


def largest_object(spark: SparkSession, folder: str) -> DataFrame:
    """Names with the kilometre size range text, largest maximum diameter first."""
    return largest_listing(_t(spark, folder, "space_objects"), _t(spark, folder, "estimated_size"))


def highest_impact_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Names, hazard text, energy and its multiple of a 57 Mt bomb, most energetic first."""
    return energy_listing(_t(spark, folder, "space_objects"), _t(spark, folder, "sentry_object"))


def object_links_view(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded approach with its lookup page and API URLs."""
    return object_links(_t(spark, folder, "space_objects"))


def size_range_view(spark: SparkSession, folder: str) -> DataFrame:
    """Each (approach, size) pair on id with its size range text in four units."""
    return size_ranges(_t(spark, folder, "space_objects"), _t(spark, folder, "estimated_size"))


def closest_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten closest pairs on id in a total order, ranked 1 to 10."""
    return closest_top(_t(spark, folder, "space_objects"), _t(spark, folder, "miss_distance"))


def fastest_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten fastest pairs on id in a total order, ranked 1 to 10."""
    return fastest_top(_t(spark, folder, "space_objects"), _t(spark, folder, "relative_velocity"))


def largest_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest asteroids by maximum diameter, each once."""
    return largest_top(_t(spark, folder, "space_objects"), _t(spark, folder, "estimated_size"))


def energy_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The ten flagged asteroids with the highest impact energy, each once."""
    return energy_top(_t(spark, folder, "space_objects"), _t(spark, folder, "sentry_object"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

BUSIEST_DAY_SQL = """
SELECT CAST(close_approach_date AS DATE) AS date, COUNT(*) AS asteroid_count
FROM space_objects GROUP BY 1 ORDER BY asteroid_count DESC, date NULLS FIRST
"""

CLOSEST_APPROACH_SQL = """
SELECT so.name, md.miss_distance_kilometers, md.miss_distance_lunar, so.close_approach_date
FROM space_objects so JOIN miss_distance md ON so.id = md.id
ORDER BY md.miss_distance_kilometers NULLS FIRST
"""

FASTEST_APPROACH_SQL = """
SELECT so.name, rv.relative_velocity_km_per_sec, rv.relative_velocity_km_per_hour
FROM space_objects so JOIN relative_velocity rv ON so.id = rv.id
ORDER BY rv.relative_velocity_km_per_hour DESC NULLS LAST
"""

# Number text of the size range view: 2 decimals, at most six significant digits.
_SIZE_TEXT = """regexp_replace(CAST(CASE
    WHEN abs(round({x}, 2)::DECIMAL(24,2)) < 10000 THEN round({x}, 2)::DECIMAL(24,2)
    WHEN abs(round({x}, 2)::DECIMAL(24,2)) < 100000 THEN round(round({x}, 2)::DECIMAL(24,2), 1)::DECIMAL(24,2)
    ELSE round(round({x}, 2)::DECIMAL(24,2), 0)::DECIMAL(24,2) END AS VARCHAR), '\\.?0+$', '')"""


def range_sql(lo: str, hi: str, unit: str) -> str:
    return (
        f"{_SIZE_TEXT.format(x=lo)} || ' {unit} - ' || {_SIZE_TEXT.format(x=hi)} || ' {unit}'"
    )


SIZE_RANGE_VIEW_SQL = (
    "SELECT s.id, s.name, "
    + ", ".join(f"{range_sql(lo, hi, unit)} AS {out}" for out, (unit, lo, hi) in SIZE_UNITS.items())
    + " FROM space_objects s JOIN estimated_size e ON s.id = e.id"
)

LARGEST_OBJECT_SQL = f"""
WITH v AS ({SIZE_RANGE_VIEW_SQL})
SELECT so.name, v.estimated_size_km AS estimated_diameter_km
FROM space_objects so JOIN estimated_size es ON so.id = es.id JOIN v ON so.id = v.id
ORDER BY es.estimated_diameter_max_km DESC NULLS LAST
"""

HIGHEST_IMPACT_ENERGY_SQL = """
SELECT so.name,
       CASE WHEN so.is_potentially_hazardous_asteroid = false THEN 'False' ELSE 'True' END AS is_dangerous,
       st.energy, round(st.energy / 57, 2) AS tsar_bombs
FROM space_objects so JOIN sentry_object st ON so.id = st.id
ORDER BY st.energy DESC NULLS LAST
"""

OBJECT_LINKS_VIEW_SQL = """
SELECT id, name,
       'https://ssd.jpl.nasa.gov/tools/sbdb_lookup.html#/?sstr=' || CAST(id AS VARCHAR) AS nasa_url,
       'http://api.nasa.gov/neo/rest/v1/neo/' || CAST(id AS VARCHAR) || '?api_key=DEMO_KEY' AS self_api_link
FROM space_objects
"""

CLOSEST_TOP10_SQL = """
SELECT CAST(row_number() OVER (ORDER BY md.miss_distance_kilometers, so.id, so.name NULLS LAST,
           so.close_approach_date NULLS LAST, md.miss_distance_lunar NULLS LAST) AS INTEGER) AS rank,
       so.id, so.name, md.miss_distance_kilometers, md.miss_distance_lunar, so.close_approach_date
FROM space_objects so JOIN miss_distance md ON so.id = md.id
WHERE md.miss_distance_kilometers IS NOT NULL
ORDER BY rank LIMIT 10
"""

FASTEST_TOP10_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rv.relative_velocity_km_per_hour DESC, so.id,
           so.name NULLS LAST, rv.relative_velocity_km_per_sec NULLS LAST) AS INTEGER) AS rank,
       so.id, so.name, rv.relative_velocity_km_per_sec, rv.relative_velocity_km_per_hour
FROM space_objects so JOIN relative_velocity rv ON so.id = rv.id
WHERE rv.relative_velocity_km_per_hour IS NOT NULL
ORDER BY rank LIMIT 10
"""

LARGEST_TOP10_SQL = """
WITH d AS (SELECT id, max(estimated_diameter_max_km) AS diameter_max_km FROM estimated_size
           WHERE estimated_diameter_max_km IS NOT NULL GROUP BY id),
     n AS (SELECT id, min(name) AS name FROM space_objects GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY d.diameter_max_km DESC, d.id) AS INTEGER) AS rank,
       d.id, n.name, d.diameter_max_km
FROM d LEFT JOIN n ON d.id = n.id ORDER BY rank LIMIT 10
"""

ENERGY_TOP10_SQL = """
WITH e AS (SELECT id, max(energy) AS energy FROM sentry_object WHERE energy IS NOT NULL GROUP BY id),
     n AS (SELECT id, min(name) AS name,
                  bool_or(is_potentially_hazardous_asteroid) AS any_true,
                  bool_or(NOT is_potentially_hazardous_asteroid) AS any_false
           FROM space_objects GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY e.energy DESC, e.id) AS INTEGER) AS rank, e.id, n.name,
       CASE WHEN coalesce(n.any_false, false) AND NOT coalesce(n.any_true, false) THEN 'False' ELSE 'True' END AS is_dangerous,
       e.energy, round(e.energy / 57, 2) AS tsar_bombs
FROM e LEFT JOIN n ON e.id = n.id ORDER BY rank LIMIT 10
"""
