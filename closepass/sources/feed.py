"""Decoding landed feed pages and flattening them to one row per object approach.

A landed page is one API response: `page_id`, the requested `feed_date`, `fetched_at`,
`http_status` and the JSON `body`. Pages can be landed twice (identical rows sharing a
`page_id`), refused (status other than 200), truncated, or carry other days than the one
requested.

Everything here is narrow (no shuffle) except the final de-duplication by key, which runs
after the body has been reduced to the needed columns, so a copy of a page costs only its
flattened values in the shuffle, never its JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.functions import parse_flag, parse_number
from closepass.operators.reshape import flatten_struct
from closepass.sources.tables import read_table
from closepass.schemas import (
    APPROACH,
    CORRUPT,
    FEED_OBJECT,
    RENAME_MAP,
    feed_document,
)

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}

OBJECT_KEY = ["page_id", "object_idx"]
APPROACH_KEY = ["page_id", "object_idx", "approach_idx"]

# Columns of the flattened approach frame that hold numbers once parsed.
NUMBER_COLUMNS = (
    "absolute_magnitude",
    "estimated_diameter_min_km",
    "estimated_diameter_max_km",
    "estimated_diameter_meters_min",
    "estimated_diameter_meters_max",
    "estimated_diameter_miles_min",
    "estimated_diameter_miles_max",
    "estimated_diameter_feet_min",
    "estimated_diameter_feet_max",
    "relative_velocity_km_per_sec",
    "relative_velocity_km_per_hour",
    "relative_velocity_miles_per_hour",
    "miss_distance_astronomical",
    "miss_distance_lunar",
    "miss_distance_kilometers",
    "miss_distance_miles",
)
FLAG_COLUMNS = ("is_potentially_hazardous_asteroid", "is_sentry_object")


def read_pages(spark: SparkSession, folder: str, spread: int | None = None) -> DataFrame:
    """The landed feed pages of `folder`. Where they were landed in a few large row groups,
    `spread` deals them to so many tasks before they are decoded."""
    pages = read_table(spark, folder, "feed_pages")
    return pages.repartition(spread) if spread else pages


def day_key(day: Column | str) -> Column:
    """The map key of a day in a feed document: yyyy-MM-dd."""
    return F.date_format(F.col(day) if isinstance(day, str) else day, "yyyy-MM-dd")


def is_json_object(text: Column | str) -> Column:
    """Whether a text is one JSON object and nothing else. As the only element of an array,
    text after the closing brace makes the array invalid or longer."""
    text = F.col(text) if isinstance(text, str) else text
    elements = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce(text.rlike(r"^\s*\{") & (elements == 1), F.lit(False))


def decode_pages(pages: DataFrame, object_type: T.DataType = FEED_OBJECT) -> DataFrame:
    """Add `doc` (the body decoded against the declared feed schema) and `is_valid`.

    `is_valid` is true for a body that is a JSON object. A value of another type than declared
    reads as null and leaves the rest of the document as it is.
    """
    doc = F.from_json("body", feed_document(object_type), JSON_OPTIONS)
    return pages.withColumn("doc", doc).withColumn("is_valid", is_json_object("body"))


def _day_map(object_type: T.DataType) -> Column:
    """The date-keyed object map of a status-200 page whose body is a JSON object; null
    otherwise. Validity is folded into the generator's input instead of a filter, so the
    optimizer cannot copy the JSON decoding into a second operator."""
    doc = F.from_json("body", feed_document(object_type), JSON_OPTIONS)
    return F.when(
        (F.col("http_status") == 200) & is_json_object("body"),
        doc.getField("near_earth_objects"),
    )


def requested_list(object_type: T.DataType = FEED_OBJECT) -> Column:
    """The objects a page lists under the requested day's key; null if there are none."""
    return F.try_element_at(_day_map(object_type), day_key("feed_date"))


def requested_objects(pages: DataFrame, object_type: T.DataType = FEED_OBJECT) -> DataFrame:
    """One row per object listed under the requested day's key of each status-200 page
    with a valid body (copies of a page not yet collapsed). Other day keys are ignored; a
    missing key or an empty list gives no row."""
    ok = pages.filter(F.col("http_status") == 200)
    return ok.select(
        "page_id",
        "feed_date",
        "fetched_at",
        F.posexplode(requested_list(object_type)).alias("object_idx", "obj"),
    )


def all_day_objects(pages: DataFrame, object_type: T.DataType = FEED_OBJECT) -> DataFrame:
    """One row per (page, day key, object) over every key of each usable page."""
    days = pages.filter(F.col("http_status") == 200).select(
        "page_id",
        "feed_date",
        "fetched_at",
        F.explode(_day_map(object_type)).alias("day_text", "objects"),
    )
    return days.select(
        "page_id",
        "feed_date",
        "fetched_at",
        "day_text",
        F.posexplode("objects").alias("object_idx", "obj"),
    )


def _keep(dtype: T.StructType, wanted, prefix: str = "") -> T.StructType:
    """`dtype` reduced to the leaves whose flattened name is in `wanted`."""
    fields = []
    for field in dtype.fields:
        path = f"{prefix}{field.name}"
        if isinstance(field.dataType, T.StructType):
            inner = _keep(field.dataType, wanted, f"{path}.")
            if inner.fields:
                fields.append(T.StructField(field.name, inner))
        elif RENAME_MAP.get(path, path) in wanted:
            fields.append(field)
    return T.StructType(fields)


def object_schema(needed=None) -> T.StructType:
    """The feed object schema reduced to what a query needs (all of it for None).

    `needed` holds flattened column names (`name`, `miss_distance_kilometers`, ...).
    Decoding only those leaves lets the JSON parser skip the rest of each object. The
    approach list is always kept, with at least one leaf, so approaches can be counted
    and exploded."""
    if needed is None:
        return FEED_OBJECT
    wanted = set(needed)
    approach = _keep(APPROACH, wanted)
    if not approach.fields:
        approach = T.StructType([APPROACH["orbiting_body"]])
    top = _keep(
        T.StructType([f for f in FEED_OBJECT.fields if f.name != "close_approach_data"]), wanted
    )
    return T.StructType(list(top.fields) + [T.StructField("close_approach_data", T.ArrayType(approach))])


def object_columns(object_type: T.StructType = FEED_OBJECT) -> list[Column]:
    """The object's leaves, flattened and renamed as the load names them."""
    return flatten_struct("obj", object_type, RENAME_MAP, skip=("close_approach_data",))


def approach_text(pages: DataFrame, needed=None) -> DataFrame:
    """One row per close approach of each requested-day object, its leaves as text with
    the load's column names (copies of a page not yet collapsed). An approach is paired
    only with its own object; objects without approaches give no row. With `needed`,
    only those flattened columns are decoded and returned."""
    object_type = object_schema(needed)
    approach_type = object_type["close_approach_data"].dataType.elementType
    objects = requested_objects(pages, object_type)
    exploded = objects.select(
        "page_id",
        "feed_date",
        "fetched_at",
        "object_idx",
        "obj",
        F.posexplode("obj.close_approach_data").alias("approach_idx", "appr"),
    )
    return exploded.select(
        "page_id",
        "feed_date",
        "fetched_at",
        F.col("object_idx").cast("int").alias("object_idx"),
        F.col("approach_idx").cast("int").alias("approach_idx"),
        *object_columns(object_type),
        *flatten_struct("appr", approach_type, RENAME_MAP),
    )


def typed_approaches(text: DataFrame) -> DataFrame:
    """Parse the text leaves of `approach_text` into numbers, flags and the integer id.
    The approach time stays text in `close_approach_date`; see `approach_time`."""
    cols = []
    for name in text.columns:
        if name in NUMBER_COLUMNS:
            cols.append(parse_number(name).alias(name))
        elif name in FLAG_COLUMNS:
            cols.append(parse_flag(name).alias(name))
        elif name == "id":
            cols.append(F.col("id").try_cast("int").alias("id"))
        elif name == "epoch_date_close_approach":
            cols.append(parse_number(name).try_cast("bigint").alias(name))
        else:
            cols.append(F.col(name))
    return text.select(*cols)


def once_per_key(rows: DataFrame, key: list[str], columns: list) -> DataFrame:
    """Keep `key` and `columns`, collapsing the rows of landed copies of a page.

    Copies of a page are identical, so their flattened rows are identical too, and a
    hash `distinct` over just the needed columns removes them: it combines map-side and
    shuffles only those columns, never the JSON body.
    """
    extra = [c for c in columns if not (isinstance(c, str) and c in key)]
    return rows.select(*key, *extra).distinct()


def _needed(columns: list | None, needs) -> set | None:
    if needs is not None:
        return set(needs)
    if columns is None or not all(isinstance(c, str) for c in columns):
        return None
    return set(columns)


def feed_approaches(pages: DataFrame, columns: list | None = None, needs=None) -> DataFrame:
    """The feed as flat, typed approach rows with the load's column names, each
    (page_id, object_idx, approach_idx) once even when its page was landed twice.

    Pass `columns` to keep only what a query needs (the key is always kept); only those
    leaves are then decoded. When `columns` holds expressions, `needs` names the
    flattened columns they read."""
    rows = typed_approaches(approach_text(pages, _needed(columns, needs)))
    return once_per_key(rows, APPROACH_KEY, columns if columns is not None else rows.columns)


def object_rows(pages: DataFrame, needed=None) -> DataFrame:
    """Requested-day objects, flattened, copies not yet collapsed."""
    object_type = object_schema(needed)
    objects = requested_objects(pages, object_type)
    return objects.select(
        "page_id",
        "feed_date",
        "fetched_at",
        F.col("object_idx").cast("int").alias("object_idx"),
        *object_columns(object_type),
        F.coalesce(F.size("obj.close_approach_data"), F.lit(0)).alias("approach_count"),
    )


def feed_objects(pages: DataFrame, columns: list | None = None, needs=None) -> DataFrame:
    """Requested-day objects, flattened, each (page_id, object_idx) once; like
    `feed_approaches`, only the leaves named by `columns` or `needs` are decoded."""
    rows = object_rows(pages, _needed(columns, needs))
    return once_per_key(rows, OBJECT_KEY, columns if columns is not None else rows.columns)
