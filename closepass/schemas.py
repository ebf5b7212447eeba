"""Declared schemas of the feed documents, the risk summaries and the five loaded tables.

Numeric and boolean leaves of the two JSON inputs are declared as text on purpose: the
feed sends some numbers quoted and some bare, and a text leaf accepts both. Values are
cast explicitly afterwards, so a bad number becomes a null (or a quarantine row) instead
of failing the whole document.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Name of the column that receives the raw text of an undecodable body.
CORRUPT = "_corrupt_record"


def _struct(*names: str, kind: T.DataType = S) -> T.StructType:
    return T.StructType([T.StructField(n, kind) for n in names])


DIAMETER_RANGE = _struct("estimated_diameter_min", "estimated_diameter_max")
DIAMETER_UNITS = ("kilometers", "meters", "miles", "feet")
VELOCITY_LEAVES = ("kilometers_per_second", "kilometers_per_hour", "miles_per_hour")
DISTANCE_LEAVES = ("astronomical", "lunar", "kilometers", "miles")

APPROACH = T.StructType(
    [
        T.StructField("close_approach_date", S),
        T.StructField("close_approach_date_full", S),
        T.StructField("epoch_date_close_approach", S),
        T.StructField("relative_velocity", _struct(*VELOCITY_LEAVES)),
        T.StructField("miss_distance", _struct(*DISTANCE_LEAVES)),
        T.StructField("orbiting_body", S),
    ]
)

# Top-level fields of one feed object, in the order the feed documents them.
OBJECT_FIELDS = (
    "links",
    "id",
    "neo_reference_id",
    "name",
    "nasa_jpl_url",
    "absolute_magnitude_h",
    "estimated_diameter",
    "is_potentially_hazardous_asteroid",
    "close_approach_data",
    "is_sentry_object",
    "sentry_data",
)

FEED_OBJECT = T.StructType(
    [
        T.StructField("links", _struct("self")),
        T.StructField("id", S),
        T.StructField("neo_reference_id", S),
        T.StructField("name", S),
        T.StructField("nasa_jpl_url", S),
        T.StructField("absolute_magnitude_h", S),
        T.StructField(
            "estimated_diameter",
            T.StructType([T.StructField(u, DIAMETER_RANGE) for u in DIAMETER_UNITS]),
        ),
        T.StructField("is_potentially_hazardous_asteroid", S),
        T.StructField("close_approach_data", T.ArrayType(APPROACH)),
        T.StructField("is_sentry_object", S),
        T.StructField("sentry_data", S),
    ]
)


def feed_document(object_type: T.DataType = FEED_OBJECT) -> T.StructType:
    """Schema of a landed feed response; `object_type` lets callers read objects raw."""
    return T.StructType(
        [
            T.StructField("element_count", S),
            T.StructField(
                "near_earth_objects", T.MapType(S, T.ArrayType(object_type))
            ),
            # Variant keeps `{"error": null}` apart from an absent field.
            T.StructField("error", T.VariantType()),
            T.StructField(CORRUPT, S),
        ]
    )


FEED_DOCUMENT = feed_document()

# Fields of the impact-risk summary, in table order (after the id).
SUMMARY_FIELDS = (
    "method",
    "pdate",
    "cdate",
    "first_obs",
    "last_obs",
    "darc",
    "mass",
    "diameter",
    "ip",
    "n_imp",
    "v_inf",
    "ndop",
    "energy",
    "ndel",
    "ps_cum",
    "ps_max",
    "ts_max",
    "v_imp",
    "nsat",
)

RISK_DOCUMENT = T.StructType(
    [
        T.StructField("summary", _struct("des", *SUMMARY_FIELDS)),
        T.StructField(CORRUPT, S),
    ]
)

# Loaded tables. All columns are nullable, as in the relational definitions.
SPACE_OBJECTS = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", S),
        T.StructField("absolute_magnitude", T.DoubleType()),
        T.StructField("is_potentially_hazardous_asteroid", T.BooleanType()),
        T.StructField("is_sentry_object", T.BooleanType()),
        T.StructField("close_approach_date", T.TimestampNTZType()),
        T.StructField("orbiting_body", S),
    ]
)


def _measures(*names: str) -> T.StructType:
    return T.StructType(
        [T.StructField("id", T.IntegerType())]
        + [T.StructField(n, T.DoubleType()) for n in names]
    )


ESTIMATED_SIZE = _measures(
    "estimated_diameter_min_km",
    "estimated_diameter_max_km",
    "estimated_diameter_meters_min",
    "estimated_diameter_meters_max",
    "estimated_diameter_miles_min",
    "estimated_diameter_miles_max",
    "estimated_diameter_feet_min",
    "estimated_diameter_feet_max",
)
RELATIVE_VELOCITY = _measures(
    "relative_velocity_km_per_sec",
    "relative_velocity_km_per_hour",
    "relative_velocity_miles_per_hour",
)
MISS_DISTANCE = _measures(
    "miss_distance_astronomical",
    "miss_distance_lunar",
    "miss_distance_kilometers",
    "miss_distance_miles",
)

_INT_SUMMARY = {"n_imp", "ndop", "ndel", "nsat"}
_TYPES = {
    "method": S,
    "pdate": T.TimestampNTZType(),
    "cdate": T.TimestampNTZType(),
    "first_obs": T.DateType(),
    "last_obs": T.DateType(),
}
SENTRY_OBJECT = T.StructType(
    [T.StructField("id", T.IntegerType())]
    + [
        T.StructField(
            f,
            _TYPES.get(f, T.IntegerType() if f in _INT_SUMMARY else T.DoubleType()),
        )
        for f in SUMMARY_FIELDS
    ]
)

LINKS = T.StructType([T.StructField("type", S), T.StructField("link", S)])

TABLES: dict[str, T.StructType] = {
    "space_objects": SPACE_OBJECTS,
    "estimated_size": ESTIMATED_SIZE,
    "relative_velocity": RELATIVE_VELOCITY,
    "miss_distance": MISS_DISTANCE,
    "sentry_object": SENTRY_OBJECT,
}
APPROACH_TABLES = ("space_objects", "estimated_size", "relative_velocity", "miss_distance")

# Text length limits of the relational definitions (characters).
LENGTH_LIMITS = {"name": 50, "orbiting_body": 30, "method": 10}

# Landed raw inputs.
FEED_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("feed_date", T.DateType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", S),
    ]
)
RISK_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("neo_id", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", S),
    ]
)
RAW_TABLES: dict[str, T.StructType] = {
    "feed_pages": FEED_PAGES,
    "risk_responses": RISK_RESPONSES,
}

# Flattened feed names and the table column each becomes (the load's rename map).
RENAME_MAP = {
    "nasa_jpl_url": "nasa_url",
    "absolute_magnitude_h": "absolute_magnitude",
    "links.self": "link_self",
    "estimated_diameter.kilometers.estimated_diameter_min": "estimated_diameter_min_km",
    "estimated_diameter.kilometers.estimated_diameter_max": "estimated_diameter_max_km",
    "estimated_diameter.meters.estimated_diameter_min": "estimated_diameter_meters_min",
    "estimated_diameter.meters.estimated_diameter_max": "estimated_diameter_meters_max",
    "estimated_diameter.miles.estimated_diameter_min": "estimated_diameter_miles_min",
    "estimated_diameter.miles.estimated_diameter_max": "estimated_diameter_miles_max",
    "estimated_diameter.feet.estimated_diameter_min": "estimated_diameter_feet_min",
    "estimated_diameter.feet.estimated_diameter_max": "estimated_diameter_feet_max",
    "relative_velocity.kilometers_per_second": "relative_velocity_km_per_sec",
    "relative_velocity.kilometers_per_hour": "relative_velocity_km_per_hour",
    "relative_velocity.miles_per_hour": "relative_velocity_miles_per_hour",
    "close_approach_date": "close_approach_date_2",
    "close_approach_date_full": "close_approach_date",
    "miss_distance.astronomical": "miss_distance_astronomical",
    "miss_distance.lunar": "miss_distance_lunar",
    "miss_distance.kilometers": "miss_distance_kilometers",
    "miss_distance.miles": "miss_distance_miles",
}
