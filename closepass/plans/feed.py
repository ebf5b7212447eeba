"""Queries over the landed feed pages: decoding, picking the requested day, flattening,
projections, checks and per-day statistics.

All of them read the raw `feed_pages` table. A page's copies (rows sharing `page_id`)
count once: rows are reduced to the columns a query needs and then made distinct by
their key, so the JSON bodies themselves never cross a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.functions import (
    api_link_prefix,
    approach_time,
    feed_request_url,
    lookup_page_prefix,
    parse_number,
    remove_parentheses,
    risk_request_url,
)
from closepass.functions.urls import count_api_keys, redact_api_keys
from closepass.operators.reshape import stack_tagged
from closepass.plans.load import clean_approaches
from closepass.plans.json_sql import FEED_CTE, number_sql, time_sql
from closepass.plans.quarantine import quarantine
from closepass.schemas import OBJECT_FIELDS
from closepass.session import new_run_folder
from closepass.sources import read_table
from closepass.sources.feed import (
    APPROACH_KEY,
    OBJECT_KEY,
    all_day_objects,
    day_key,
    decode_pages,
    feed_approaches,
    feed_objects,
    object_schema,
    read_pages,
    requested_objects,
)

VARIANT = T.VariantType()
# Objects decoded as key -> raw value, to see which keys are present.
RAW_OBJECT = T.MapType(T.StringType(), VARIANT)
# Precision of the per-day distinct sketch: 2^14 registers, about 0.8% standard error,
# and exact counting while a day holds few ids.
DISTINCT_SKETCH_LG_K = 14
# Rank accuracy of the quantile sketch: rank error at most n / 1000.
QUANTILE_ACCURACY = 1000
# A page is late when it lands after this many days past the requested day.
LATE_AFTER_DAYS = 2


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_pages(spark, folder)


# ---------------------------------------------------------------- decoding and picking


def page_summary(pages: DataFrame) -> DataFrame:
    """Per distinct page: validity, number of day keys, objects over all keys, and whether
    the body has a top-level `error` field. Objects are decoded raw (as variants), so
    unusual objects still count."""
    decoded = decode_pages(pages, VARIANT)
    neo = F.col("doc.near_earth_objects")
    objects = F.aggregate(
        F.map_values(neo), F.lit(0).cast("bigint"), lambda acc, xs: acc + F.coalesce(F.size(xs), F.lit(0))
    )
    return decoded.select(
        "page_id",
        "feed_date",
        "is_valid",
        F.when(F.col("is_valid"), F.coalesce(F.size(neo), F.lit(0))).otherwise(0).cast("int").alias("day_keys"),
        F.when(F.col("is_valid"), F.coalesce(objects, F.lit(0))).otherwise(0).cast("bigint").alias("objects"),
        F.col("doc.error").isNotNull().alias("has_error"),
    ).distinct()


def requested_day_objects(pages: DataFrame) -> DataFrame:
    """Objects under each page's requested day: their position, id and approach count."""
    rows = feed_objects(
        pages, ["feed_date", F.col("id").try_cast("int").alias("id"), "approach_count"], needs={"id"}
    )
    return rows.select(
        "page_id",
        "object_idx",
        "feed_date",
        "id",
        F.col("approach_count").cast("int").alias("approaches"),
    )


def every_day_objects(pages: DataFrame) -> DataFrame:
    """Objects under every day key of every usable page, for ranged requests."""
    rows = all_day_objects(pages).select(
        "page_id",
        F.try_to_date("day_text", "yyyy-MM-dd").alias("day_key"),
        F.col("object_idx").cast("int").alias("object_idx"),
        "feed_date",
        F.col("obj.id").try_cast("int").alias("id"),
    )
    return rows.withColumn("is_requested", F.coalesce(F.col("day_key") == F.col("feed_date"), F.lit(False))).distinct()


EXPLODED_COLUMNS = [
    "id",
    "close_approach_date",
    "epoch_date_close_approach",
    "relative_velocity_km_per_sec",
    "relative_velocity_km_per_hour",
    "relative_velocity_miles_per_hour",
    "miss_distance_astronomical",
    "miss_distance_lunar",
    "miss_distance_kilometers",
    "miss_distance_miles",
    "orbiting_body",
]
SIZE_COLUMNS = [
    "estimated_diameter_min_km",
    "estimated_diameter_max_km",
    "estimated_diameter_meters_min",
    "estimated_diameter_meters_max",
    "estimated_diameter_miles_min",
    "estimated_diameter_miles_max",
    "estimated_diameter_feet_min",
    "estimated_diameter_feet_max",
]
VELOCITY_COLUMNS = [
    "relative_velocity_km_per_sec",
    "relative_velocity_km_per_hour",
    "relative_velocity_miles_per_hour",
]
DISTANCE_COLUMNS = [
    "miss_distance_astronomical",
    "miss_distance_lunar",
    "miss_distance_kilometers",
    "miss_distance_miles",
]


def flagged_feed_approaches(pages: DataFrame) -> DataFrame:
    """Approaches of objects flagged for impact monitoring, the risk lookup's input."""
    rows = feed_approaches(pages, ["feed_date", "id", "is_sentry_object", "sentry_data"])
    return rows.filter(F.col("is_sentry_object") == F.lit(True)).select(
        *APPROACH_KEY, "feed_date", "id", "sentry_data"
    )


def conformed_space_objects(pages: DataFrame) -> DataFrame:
    """Approaches cleaned into the seven declared space_objects columns (plus the
    approach key); names longer than the table allows are rejects and left out."""
    rows = clean_approaches(pages).filter("name_ok")
    return rows.select(
        "id",
        "name",
        "absolute_magnitude",
        "is_potentially_hazardous_asteroid",
        "is_sentry_object",
        "close_approach_date",
        "orbiting_body",
        *APPROACH_KEY,
    )


# ---------------------------------------------------------------- links and texts


def tagged_urls(pages: DataFrame) -> DataFrame:
    """Both URL columns of each approach as (type, link) rows, nulls and repeats kept."""
    rows = feed_approaches(pages, ["nasa_url", "link_self"])
    return stack_tagged(rows, APPROACH_KEY, ["nasa_url", "link_self"], "type", "link")


def url_prefixes(pages: DataFrame) -> DataFrame:
    """The links table: distinct URL prefixes by kind, without ids or keys. Prefixes are
    computed before the de-duplication, so the shuffle carries only the few distinct
    prefixes each task sees."""
    rows = feed_approaches(
        pages,
        [
            lookup_page_prefix("nasa_url").alias("nasa_url"),
            api_link_prefix("link_self").alias("link_self"),
        ],
        needs={"nasa_url", "link_self"},
    )
    return stack_tagged(rows, APPROACH_KEY, ["nasa_url", "link_self"], "type", "link").select(
        "type", "link"
    ).distinct()


def approach_times(pages: DataFrame) -> DataFrame:
    rows = feed_approaches(pages, [F.col("close_approach_date").alias("raw")], needs={"close_approach_date"})
    return rows.select(*APPROACH_KEY, "raw", approach_time("raw").alias("parsed"))


def cleaned_names(pages: DataFrame) -> DataFrame:
    rows = feed_objects(pages, [F.col("name").alias("raw")], needs={"name"})
    clean = remove_parentheses("raw")
    return rows.select(
        *OBJECT_KEY, "raw", clean.alias("clean"), F.char_length(clean).cast("int").alias("char_length")
    )


def other_body_or_day(pages: DataFrame) -> DataFrame:
    """Approaches at another body than Earth, or on another day than requested."""
    rows = feed_approaches(pages, ["id", "feed_date", "close_approach_date_2", "orbiting_body"])
    approach_day = F.try_to_date("close_approach_date_2", "yyyy-MM-dd")
    keep = ~F.col("orbiting_body").eqNullSafe(F.lit("Earth")) | ~approach_day.eqNullSafe(
        F.col("feed_date")
    )
    return rows.filter(keep).select(
        *APPROACH_KEY, "id", "feed_date", approach_day.alias("approach_day"), "orbiting_body"
    )


def redacted_bodies(pages: DataFrame) -> DataFrame:
    """Each page's body with every api_key value replaced, and the number replaced."""
    return pages.select(
        "page_id",
        redact_api_keys("body").alias("body_redacted"),
        count_api_keys("body").alias("keys_removed"),
    ).distinct()


def request_list(pages: DataFrame) -> DataFrame:
    """The requests of a run: one feed URL per requested day, one risk URL per flagged
    asteroid. Keys are never part of a URL here; the fetcher adds its own."""
    days = pages.select("feed_date").distinct()
    feed = days.select(F.lit("feed").alias("kind"), feed_request_url("feed_date").alias("url"))
    ids = flagged_feed_approaches(pages).select("id").filter(F.col("id").isNotNull()).distinct()
    risk = ids.select(F.lit("risk").alias("kind"), risk_request_url("id").alias("url"))
    return feed.unionByName(risk)


# ---------------------------------------------------------------- audits


def _leaf_kind(v: Column) -> Column:
    """How a JSON leaf was given: 'missing' (absent or null), 'quoted' (a string that
    reads as a number), 'bare' (a JSON number) or 'bad' (anything else)."""
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    is_number = kind.rlike(r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit("missing"))
        .when(is_number, F.lit("bare"))
        .when((kind == "STRING") & parse_number(as_text).isNotNull(), F.lit("quoted"))
        .otherwise(F.lit("bad"))
    )


# Audited numeric fields, by the path of the JSON leaf inside an object or approach.
AUDITED_FIELDS = {
    "absolute_magnitude_h": ("obj", "$.absolute_magnitude_h"),
    "relative_velocity.kilometers_per_second": ("appr", "$.relative_velocity.kilometers_per_second"),
    "relative_velocity.kilometers_per_hour": ("appr", "$.relative_velocity.kilometers_per_hour"),
    "relative_velocity.miles_per_hour": ("appr", "$.relative_velocity.miles_per_hour"),
    "miss_distance.astronomical": ("appr", "$.miss_distance.astronomical"),
    "miss_distance.lunar": ("appr", "$.miss_distance.lunar"),
    "miss_distance.kilometers": ("appr", "$.miss_distance.kilometers"),
    "miss_distance.miles": ("appr", "$.miss_distance.miles"),
}
LEAF_KINDS = ("quoted", "bare", "bad", "missing")


def number_text_counts(pages: DataFrame) -> DataFrame:
    """Per audited field, how many approaches give it quoted, bare, unparsable or not at
    all. Counting is one global aggregate (combined map-side); the result is then turned
    into one row per field."""
    objects = requested_objects(pages, VARIANT)
    approaches = objects.select(
        "page_id",
        "object_idx",
        "obj",
        F.posexplode(F.try_variant_get("obj", "$.close_approach_data", "array<variant>")).alias(
            "approach_idx", "appr"
        ),
    )
    kinds = approaches.select(
        *APPROACH_KEY,
        *[
            _leaf_kind(F.try_variant_get(src, path, "variant")).alias(f"k{i}")
            for i, (src, path) in enumerate(AUDITED_FIELDS.values())
        ],
    ).distinct()
    sums = [
        F.sum(F.when(F.col(f"k{i}") == kind, 1).otherwise(0)).cast("bigint").alias(f"{kind}_{i}")
        for i in range(len(AUDITED_FIELDS))
        for kind in LEAF_KINDS
    ]
    totals = kinds.agg(*sums)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                *[F.coalesce(F.col(f"{kind}_{i}"), F.lit(0)).alias(kind) for kind in LEAF_KINDS],
            )
            for i, name in enumerate(AUDITED_FIELDS)
        ]
    )
    return totals.select(F.inline(rows))


def schema_drift(pages: DataFrame) -> DataFrame:
    """Object fields the declared schema does not know ('unknown') and declared fields
    absent from objects ('missing', sentry_data only for flagged objects), with the
    number of objects concerned."""
    objects = requested_objects(pages, RAW_OBJECT)
    flagged = F.try_variant_get(F.col("obj")["is_sentry_object"], "$", "string") == "true"
    declared = F.array(*[F.lit(f) for f in OBJECT_FIELDS])
    without_sentry = F.array(*[F.lit(f) for f in OBJECT_FIELDS if f != "sentry_data"])
    keys = objects.select(
        "page_id",
        "object_idx",
        F.map_keys("obj").alias("keys"),
        F.coalesce(flagged, F.lit(False)).alias("flagged"),
    ).distinct()
    expected = F.when(F.col("flagged"), declared).otherwise(without_sentry)
    unknown = keys.select(
        F.explode(F.array_except("keys", declared)).alias("field"), F.lit("unknown").alias("kind")
    )
    missing = keys.select(
        F.explode(F.array_except(expected, "keys")).alias("field"), F.lit("missing").alias("kind")
    )
    return (
        unknown.unionByName(missing)
        .groupBy("field", "kind")
        .agg(F.count(F.lit(1)).alias("objects"))
    )


# ---------------------------------------------------------------- statistics


def approaches_with_day(pages: DataFrame, columns: list) -> DataFrame:
    """Feed approaches with `day`: the calendar date of the approach time (null when the
    time does not read)."""
    rows = feed_approaches(
        pages,
        [approach_time("close_approach_date").alias("_t"), *columns],
        needs={"close_approach_date", *[c for c in columns if isinstance(c, str)]},
    )
    return rows.withColumn("day", F.to_date("_t")).drop("_t")


def daily_counts(pages: DataFrame) -> DataFrame:
    """Approaches and distinct asteroids per approach day. Counting per day and asteroid first
    spreads a busy day over all tasks, and gives both numbers from one pass."""
    per_asteroid = approaches_with_day(pages, ["id"]).groupBy("day", "id").agg(F.count(F.lit(1)).alias("n"))
    return per_asteroid.groupBy(F.col("day").alias("date")).agg(
        F.sum("n").alias("approaches"), F.count("id").alias("distinct_asteroids")
    )


def approx_distinct_per_day(pages: DataFrame) -> DataFrame:
    """Distinct ids per approach day estimated with a mergeable HLL sketch: one pass, a
    few kilobytes per day in the shuffle however many ids a day holds."""
    rows = approaches_with_day(pages, ["id"]).filter(F.col("day").isNotNull())
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("approaches"),
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg("id", DISTINCT_SKETCH_LG_K)), F.lit(0)
        ).cast("bigint").alias("distinct_estimate"),
    )


def miss_distance_quantiles(pages: DataFrame) -> DataFrame:
    """Per requested month: the exact count and sketched 50/90/99th percentile miss
    distance (values from the data, rank error at most n / 1000)."""
    rows = feed_approaches(pages, ["feed_date", "miss_distance_kilometers"]).filter(
        F.col("miss_distance_kilometers").isNotNull()
    )
    q = F.percentile_approx(
        "miss_distance_kilometers", [0.5, 0.9, 0.99], QUANTILE_ACCURACY
    )
    agg = rows.groupBy(F.trunc("feed_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return agg.select(
        "month",
        "n",
        F.col("q")[0].alias("p50_km"),
        F.col("q")[1].alias("p90_km"),
        F.col("q")[2].alias("p99_km"),
    )


def speed_distance_per_day(pages: DataFrame) -> DataFrame:
    rows = approaches_with_day(
        pages, ["relative_velocity_km_per_sec", "miss_distance_kilometers"]
    ).filter(F.col("day").isNotNull())
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("approaches"),
        F.avg("relative_velocity_km_per_sec").alias("mean_km_per_sec"),
        F.max("relative_velocity_km_per_sec").alias("max_km_per_sec"),
        F.min("miss_distance_kilometers").alias("min_miss_km"),
    )


def day_coverage(pages: DataFrame) -> DataFrame:
    """Per requested day: pages, refused pages, undecodable pages, approaches under the
    requested key, pages landed late, and the last landing time. Approaches are counted
    inside each page's document, without exploding it."""
    decoded = decode_pages(pages, object_schema(set()))
    listed = F.try_element_at(F.col("doc.near_earth_objects"), day_key("feed_date"))
    approaches = F.aggregate(
        F.coalesce(listed, F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, o: acc + F.coalesce(F.size(o.getField("close_approach_data")), F.lit(0)),
    )
    usable = (F.col("http_status") == 200) & F.col("is_valid")
    per_page = decoded.select(
        "page_id",
        "feed_date",
        "fetched_at",
        (F.col("http_status") != 200).alias("error"),
        ((F.col("http_status") == 200) & ~F.col("is_valid")).alias("bad"),
        F.when(usable, approaches).otherwise(0).alias("approaches"),
        (F.col("fetched_at") > F.date_add("feed_date", LATE_AFTER_DAYS).cast("timestamp_ntz")).alias("late"),
    ).distinct()
    return per_page.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("error"), 1)).alias("error_pages"),
        F.count(F.when(F.col("bad"), 1)).alias("bad_pages"),
        F.sum("approaches").cast("bigint").alias("approaches"),
        F.count(F.when(F.col("late"), 1)).alias("late_pages"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


# ---------------------------------------------------------------- runners on a folder


def parse_feed_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct page: valid JSON, day keys, objects over all keys, top-level error."""
    return page_summary(_pages(spark, folder))


def pick_requested_day(spark: SparkSession, folder: str) -> DataFrame:
    """Objects listed under each page's requested day, with id and approach count."""
    return requested_day_objects(_pages(spark, folder))


def explode_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """Objects under every day key of every usable page, marking the requested day."""
    return every_day_objects(_pages(spark, folder))


def explode_approaches(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per approach of each requested-day object, numbers parsed."""
    return feed_approaches(_pages(spark, folder), EXPLODED_COLUMNS)


def _write_and_read(spark: SparkSession, frame: DataFrame, purpose: str, name: str) -> DataFrame:
    path = f"{new_run_folder(spark, purpose)}/{name}"
    frame.write.mode("errorifexists").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def project_estimated_size(spark: SparkSession, folder: str) -> DataFrame:
    """The size table split off the feed approaches (written, then read back)."""
    rows = feed_approaches(_pages(spark, folder), ["id", *SIZE_COLUMNS])
    return _write_and_read(spark, rows, "projection", "estimated_size")


def project_relative_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """The speed table split off the feed approaches (written, then read back)."""
    rows = feed_approaches(_pages(spark, folder), ["id", *VELOCITY_COLUMNS])
    return _write_and_read(spark, rows, "projection", "relative_velocity")


def project_miss_distance(spark: SparkSession, folder: str) -> DataFrame:
    """The distance table split off the feed approaches (written, then read back)."""
    rows = feed_approaches(_pages(spark, folder), ["id", *DISTANCE_COLUMNS])
    return _write_and_read(spark, rows, "projection", "miss_distance")


def filter_sentry_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """Feed approaches of asteroids flagged for impact monitoring."""
    return flagged_feed_approaches(_pages(spark, folder))


def conform_space_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed approaches cleaned into the declared space_objects columns."""
    return conformed_space_objects(_pages(spark, folder))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine (with the raw body of rejected pages) and return its rows."""
    kept = _write_and_read(spark, quarantine(_pages(spark, folder)), "quarantine", "feed_quarantine")
    return kept.select("page_id", "feed_date", "object_idx", "approach_idx", "reason")


def legacy_links_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct URL prefixes by kind (written, then read back)."""
    return _write_and_read(spark, url_prefixes(_pages(spark, folder)), "links", "links")


def tag_url_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Both URL columns of each approach as (type, link) rows."""
    return tagged_urls(_pages(spark, folder))


def approach_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each approach's time text and its zone-less timestamp."""
    return approach_times(_pages(spark, folder))


def name_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Each object's name with parentheses deleted, and its length in characters."""
    return cleaned_names(_pages(spark, folder))


def second_body_approaches(spark: SparkSession, folder: str) -> DataFrame:
    """Approaches at another body than Earth or on another day than requested."""
    return other_body_or_day(_pages(spark, folder))


def secret_redaction(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's body with API keys replaced, and how many were replaced."""
    return redacted_bodies(_pages(spark, folder))


def request_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The feed request per landed day and the risk request per flagged asteroid."""
    return request_list(_pages(spark, folder))


def number_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric field: values given quoted, bare, unparsable or not at all."""
    return number_text_counts(_pages(spark, folder))


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown object fields, and declared fields missing from objects."""
    return schema_drift(_pages(spark, folder))


def feed_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approaches and distinct asteroids per approach day, from the landed pages."""
    return daily_counts(_pages(spark, folder))


def approx_distinct_asteroids_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approaches and sketched distinct asteroids per approach day."""
    return approx_distinct_per_day(_pages(spark, folder))


def approx_miss_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested month: count and sketched 50/90/99th percentile distance."""
    return miss_distance_quantiles(_pages(spark, folder))


def daily_speed_distance_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per approach day: mean and top speed, closest distance."""
    return speed_distance_per_day(_pages(spark, folder))


def feed_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested day: pages, refused, undecodable, approaches, late pages."""
    return day_coverage(_pages(spark, folder))


def closest_approach_by_approach(spark: SparkSession, folder: str) -> DataFrame:
    """Closest approaches with each approach paired only with its own distance."""
    rows = feed_approaches(
        _pages(spark, folder),
        [
            remove_parentheses("name").alias("name"),
            "miss_distance_kilometers",
            "miss_distance_lunar",
            approach_time("close_approach_date").alias("close_approach_date"),
        ],
        needs={"name", "miss_distance_kilometers", "miss_distance_lunar", "close_approach_date"},
    )
    return rows.orderBy(F.asc_nulls_first("miss_distance_kilometers"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# The same questions answered straight from the JSON text with DuckDB's JSON functions,
# as an independent check of the decoding above.


EXPLODE_APPROACHES_SQL = f"""
WITH {FEED_CTE}
SELECT page_id, object_idx, approach_idx, TRY_CAST(obj ->> 'id' AS INTEGER) AS id,
       appr ->> 'close_approach_date_full' AS close_approach_date,
       TRY_CAST({number_sql("appr ->> 'epoch_date_close_approach'")} AS BIGINT) AS epoch_date_close_approach,
       {number_sql("appr -> 'relative_velocity' ->> 'kilometers_per_second'")} AS relative_velocity_km_per_sec,
       {number_sql("appr -> 'relative_velocity' ->> 'kilometers_per_hour'")} AS relative_velocity_km_per_hour,
       {number_sql("appr -> 'relative_velocity' ->> 'miles_per_hour'")} AS relative_velocity_miles_per_hour,
       {number_sql("appr -> 'miss_distance' ->> 'astronomical'")} AS miss_distance_astronomical,
       {number_sql("appr -> 'miss_distance' ->> 'lunar'")} AS miss_distance_lunar,
       {number_sql("appr -> 'miss_distance' ->> 'kilometers'")} AS miss_distance_kilometers,
       {number_sql("appr -> 'miss_distance' ->> 'miles'")} AS miss_distance_miles,
       appr ->> 'orbiting_body' AS orbiting_body
FROM apprs
"""

CLOSEST_APPROACH_BY_APPROACH_SQL = f"""
WITH {FEED_CTE}
SELECT page_id, object_idx, approach_idx,
       replace(replace(obj ->> 'name', '(', ''), ')', '') AS name,
       {number_sql("appr -> 'miss_distance' ->> 'kilometers'")} AS miss_distance_kilometers,
       {number_sql("appr -> 'miss_distance' ->> 'lunar'")} AS miss_distance_lunar,
       {time_sql("(appr ->> 'close_approach_date_full')")} AS close_approach_date
FROM apprs
"""

PICK_REQUESTED_DAY_SQL = f"""
WITH {FEED_CTE}
SELECT page_id, object_idx, feed_date, TRY_CAST(obj ->> 'id' AS INTEGER) AS id,
       CAST(coalesce(json_array_length(obj -> 'close_approach_data'), 0) AS INTEGER) AS approaches
FROM objs
"""

_SIZE_LEAVES = [
    ("kilometers", "estimated_diameter_min", "estimated_diameter_min_km"),
    ("kilometers", "estimated_diameter_max", "estimated_diameter_max_km"),
    ("meters", "estimated_diameter_min", "estimated_diameter_meters_min"),
    ("meters", "estimated_diameter_max", "estimated_diameter_meters_max"),
    ("miles", "estimated_diameter_min", "estimated_diameter_miles_min"),
    ("miles", "estimated_diameter_max", "estimated_diameter_miles_max"),
    ("feet", "estimated_diameter_min", "estimated_diameter_feet_min"),
    ("feet", "estimated_diameter_max", "estimated_diameter_feet_max"),
]


def _size_sql(unit: str, leaf: str) -> str:
    return number_sql(f"obj -> 'estimated_diameter' -> '{unit}' ->> '{leaf}'")


_SIZE_COLUMNS_SQL = ", ".join(f"{_size_sql(u, leaf)} AS {col}" for u, leaf, col in _SIZE_LEAVES)

PROJECT_ESTIMATED_SIZE_SQL = f"""
WITH {FEED_CTE}
SELECT page_id, object_idx, approach_idx, TRY_CAST(obj ->> 'id' AS INTEGER) AS id, {_SIZE_COLUMNS_SQL}
FROM apprs
"""

PROJECT_RELATIVE_VELOCITY_SQL = f"""
WITH {FEED_CTE}
SELECT page_id, object_idx, approach_idx, TRY_CAST(obj ->> 'id' AS INTEGER) AS id,
       {number_sql("appr -> 'relative_velocity' ->> 'kilometers_per_second'")} AS relative_velocity_km_per_sec,
       {number_sql("appr -> 'relative_velocity' ->> 'kilometers_per_hour'")} AS relative_velocity_km_per_hour,
       {number_sql("appr -> 'relative_velocity' ->> 'miles_per_hour'")} AS relative_velocity_miles_per_hour
FROM apprs
"""

PROJECT_MISS_DISTANCE_SQL = f"""
WITH {FEED_CTE}
SELECT page_id, object_idx, approach_idx, TRY_CAST(obj ->> 'id' AS INTEGER) AS id,
       {number_sql("appr -> 'miss_distance' ->> 'astronomical'")} AS miss_distance_astronomical,
       {number_sql("appr -> 'miss_distance' ->> 'lunar'")} AS miss_distance_lunar,
       {number_sql("appr -> 'miss_distance' ->> 'kilometers'")} AS miss_distance_kilometers,
       {number_sql("appr -> 'miss_distance' ->> 'miles'")} AS miss_distance_miles
FROM apprs
"""

FILTER_SENTRY_FLAGGED_SQL = f"""
WITH {FEED_CTE}
SELECT page_id, object_idx, approach_idx, feed_date, TRY_CAST(obj ->> 'id' AS INTEGER) AS id,
       obj ->> 'sentry_data' AS sentry_data
FROM apprs WHERE TRY_CAST(obj ->> 'is_sentry_object' AS BOOLEAN)
"""

CONFORM_SPACE_OBJECTS_SQL = f"""
WITH {FEED_CTE}
SELECT TRY_CAST(obj ->> 'id' AS INTEGER) AS id,
       replace(replace(obj ->> 'name', '(', ''), ')', '') AS name,
       {number_sql("obj ->> 'absolute_magnitude_h'")} AS absolute_magnitude,
       TRY_CAST(obj ->> 'is_potentially_hazardous_asteroid' AS BOOLEAN) AS is_potentially_hazardous_asteroid,
       TRY_CAST(obj ->> 'is_sentry_object' AS BOOLEAN) AS is_sentry_object,
       {time_sql("(appr ->> 'close_approach_date_full')")} AS close_approach_date,
       appr ->> 'orbiting_body' AS orbiting_body, page_id, object_idx, approach_idx
FROM apprs
WHERE coalesce(length(replace(replace(obj ->> 'name', '(', ''), ')', '')) <= 50, true)
"""

TAG_URL_COLUMNS_SQL = f"""
WITH {FEED_CTE}
SELECT page_id, object_idx, approach_idx, 'nasa_url' AS type, obj ->> 'nasa_jpl_url' AS link FROM apprs
UNION ALL
SELECT page_id, object_idx, approach_idx, 'link_self', obj -> 'links' ->> 'self' FROM apprs
"""

LEGACY_LINKS_TABLE_SQL = f"""
WITH {FEED_CTE}
SELECT DISTINCT 'nasa_url' AS type, substr(obj ->> 'nasa_jpl_url', 1, 55) AS link FROM apprs
UNION
SELECT DISTINCT 'link_self', substr(obj -> 'links' ->> 'self', 1, 36) FROM apprs
"""

APPROACH_TIME_PARSE_SQL = f"""
WITH {FEED_CTE}
SELECT page_id, object_idx, approach_idx, appr ->> 'close_approach_date_full' AS raw,
       {time_sql("(appr ->> 'close_approach_date_full')")} AS parsed
FROM apprs
"""

NAME_CLEAN_SQL = f"""
WITH {FEED_CTE}
SELECT page_id, object_idx, obj ->> 'name' AS raw,
       replace(replace(obj ->> 'name', '(', ''), ')', '') AS clean,
       CAST(length(replace(replace(obj ->> 'name', '(', ''), ')', '')) AS INTEGER) AS char_length
FROM objs
"""

SECOND_BODY_APPROACHES_SQL = f"""
WITH {FEED_CTE}
SELECT page_id, object_idx, approach_idx, TRY_CAST(obj ->> 'id' AS INTEGER) AS id, feed_date,
       TRY_CAST(appr ->> 'close_approach_date' AS DATE) AS approach_day, appr ->> 'orbiting_body' AS orbiting_body
FROM apprs
WHERE (appr ->> 'orbiting_body') IS DISTINCT FROM 'Earth'
   OR TRY_CAST(appr ->> 'close_approach_date' AS DATE) IS DISTINCT FROM feed_date
"""

FEED_DAILY_COUNTS_SQL = f"""
WITH {FEED_CTE},
t AS (SELECT CAST({time_sql("(appr ->> 'close_approach_date_full')")} AS DATE) AS date,
             TRY_CAST(obj ->> 'id' AS INTEGER) AS id FROM apprs)
SELECT date, count(*) AS approaches, count(DISTINCT id) AS distinct_asteroids FROM t GROUP BY date
"""

DAILY_SPEED_DISTANCE_STATS_SQL = f"""
WITH {FEED_CTE},
t AS (SELECT CAST({time_sql("(appr ->> 'close_approach_date_full')")} AS DATE) AS day,
             {number_sql("appr -> 'relative_velocity' ->> 'kilometers_per_second'")} AS v,
             {number_sql("appr -> 'miss_distance' ->> 'kilometers'")} AS km FROM apprs)
SELECT day, count(*) AS approaches, avg(v) AS mean_km_per_sec, max(v) AS max_km_per_sec,
       min(km) AS min_miss_km
FROM t WHERE day IS NOT NULL GROUP BY day
"""

PARSE_FEED_BODIES_SQL = """
WITH pages AS (SELECT DISTINCT page_id, feed_date, body FROM feed_pages),
v AS (SELECT page_id, feed_date, json_valid(body) AND json_type(body) = 'OBJECT' AS is_valid, body FROM pages)
SELECT page_id, feed_date, is_valid,
       CAST(CASE WHEN is_valid THEN coalesce(len(json_keys(body::JSON -> 'near_earth_objects')), 0) ELSE 0 END AS INTEGER) AS day_keys,
       CAST(CASE WHEN is_valid THEN coalesce((SELECT sum(json_array_length(body::JSON -> 'near_earth_objects' -> k))
            FROM unnest(json_keys(body::JSON -> 'near_earth_objects')) AS u(k)), 0) ELSE 0 END AS BIGINT) AS objects,
       CASE WHEN is_valid THEN json_exists(body, '$.error') ELSE false END AS has_error
FROM v
"""

FEED_DAY_COVERAGE_SQL = f"""
WITH {FEED_CTE},
a AS (SELECT page_id, count(*) AS n FROM apprs GROUP BY page_id),
p AS (SELECT page_id, feed_date, fetched_at, http_status,
             json_valid(body) AND json_type(body) = 'OBJECT' AS valid FROM pages)
SELECT p.feed_date, count(*) AS pages,
       count(*) FILTER (WHERE http_status <> 200) AS error_pages,
       count(*) FILTER (WHERE http_status = 200 AND NOT valid) AS bad_pages,
       CAST(coalesce(sum(a.n), 0) AS BIGINT) AS approaches,
       count(*) FILTER (WHERE fetched_at > CAST(p.feed_date + INTERVAL 2 DAY AS TIMESTAMP)) AS late_pages,
       max(fetched_at) AS last_fetched_at
FROM p LEFT JOIN a ON p.page_id = a.page_id GROUP BY p.feed_date
"""

SECRET_REDACTION_SQL = """
SELECT DISTINCT page_id,
       regexp_replace(body, 'api_key=[^&"\\s]*', 'api_key=REDACTED', 'g') AS body_redacted,
       CAST(len(regexp_extract_all(body, 'api_key=[^&"\\s]*')) AS INTEGER) AS keys_removed
FROM feed_pages
"""

REQUEST_URLS_SQL = f"""
WITH {FEED_CTE}
SELECT DISTINCT 'feed' AS kind,
       'https://api.nasa.gov/neo/rest/v1/feed?start_date=' || strftime(feed_date, '%Y-%m-%d')
       || '&end_date=' || strftime(feed_date, '%Y-%m-%d') AS url FROM feed_pages
UNION
SELECT DISTINCT 'risk', 'https://ssd-api.jpl.nasa.gov/sentry.api?des=' || CAST(TRY_CAST(obj ->> 'id' AS INTEGER) AS VARCHAR)
FROM apprs WHERE TRY_CAST(obj ->> 'is_sentry_object' AS BOOLEAN) AND TRY_CAST(obj ->> 'id' AS INTEGER) IS NOT NULL
"""

EXPLODE_ALL_DAYS_SQL = """
WITH pages AS (SELECT DISTINCT page_id, feed_date, http_status, body FROM feed_pages),
ok AS (SELECT page_id, feed_date, body::JSON -> 'near_earth_objects' AS neo FROM pages
       WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
k AS (SELECT page_id, feed_date, neo, unnest(json_keys(neo)) AS day_text FROM ok),
l AS (SELECT page_id, feed_date, day_text, neo -> day_text AS list FROM k),
o AS (SELECT *, unnest(range(CAST(coalesce(json_array_length(list), 0) AS BIGINT))) AS i FROM l)
SELECT page_id, TRY_CAST(day_text AS DATE) AS day_key, CAST(i AS INTEGER) AS object_idx, feed_date,
       TRY_CAST(list -> CAST(i AS INTEGER) ->> 'id' AS INTEGER) AS id,
       coalesce(TRY_CAST(day_text AS DATE) = feed_date, false) AS is_requested
FROM o
"""


def _kind_sql(leaf: str) -> str:
    """How a JSON leaf was given: missing, bare number, quoted number, or bad."""
    text = f"json_extract_string({leaf}, '$')"
    return (
        f"CASE WHEN ({leaf}) IS NULL OR json_type({leaf}) = 'NULL' THEN 'missing' "
        f"WHEN json_type({leaf}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'bare' "
        f"WHEN json_type({leaf}) = 'VARCHAR' AND {number_sql(text)} IS NOT NULL THEN 'quoted' "
        "ELSE 'bad' END"
    )


_AUDIT_LEAVES_SQL = {
    "absolute_magnitude_h": "obj -> 'absolute_magnitude_h'",
    **{
        f"relative_velocity.{v}": f"appr -> 'relative_velocity' -> '{v}'"
        for v in ("kilometers_per_second", "kilometers_per_hour", "miles_per_hour")
    },
    **{
        f"miss_distance.{d}": f"appr -> 'miss_distance' -> '{d}'"
        for d in ("astronomical", "lunar", "kilometers", "miles")
    },
}

NUMBER_TEXT_AUDIT_SQL = f"""
WITH {FEED_CTE},
k AS ({" UNION ALL ".join(f"SELECT '{field}' AS field, {_kind_sql(leaf)} AS kind FROM apprs" for field, leaf in _AUDIT_LEAVES_SQL.items())})
SELECT field, count(*) FILTER (WHERE kind = 'quoted') AS quoted, count(*) FILTER (WHERE kind = 'bare') AS bare,
       count(*) FILTER (WHERE kind = 'bad') AS bad, count(*) FILTER (WHERE kind = 'missing') AS missing
FROM k GROUP BY field
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH {FEED_CTE},
o AS (SELECT json_keys(obj) AS keys, coalesce(TRY_CAST(obj ->> 'is_sentry_object' AS BOOLEAN), false) AS flagged FROM objs),
declared AS (SELECT unnest([{", ".join(f"'{f}'" for f in OBJECT_FIELDS)}]) AS field),
unknown AS (SELECT u.field, 'unknown' AS kind FROM (SELECT unnest(keys) AS field FROM o) u
            WHERE u.field NOT IN (SELECT field FROM declared)),
missing AS (SELECT d.field, 'missing' AS kind FROM o, declared d
            WHERE NOT list_contains(o.keys, d.field) AND (d.field <> 'sentry_data' OR o.flagged))
SELECT field, kind, count(*) AS objects FROM (SELECT * FROM unknown UNION ALL SELECT * FROM missing)
GROUP BY field, kind
"""
