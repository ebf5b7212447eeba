"""Learning the schema of feed objects from the landed pages, and reading the feed with it.

The declared schema names the fields that the load needs. The learnt one names every field that
occurs, at any depth, so nothing the feed adds is lost: fields that aren't declared arrive
together in one variant column.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.schemas import FEED_OBJECT
from closepass.session import new_run_folder
from closepass.sources.feed import all_day_objects, is_json_object, read_pages

PROPOSAL = "path string, found long, nulls long, types string, proposed_type string"
_LEAVES = {"integer": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}
_KINDS = {dict: "object", list: "list", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "double"}


def _no_number(text: str):
    raise ValueError(f"{text} is not JSON")


def value_kinds(body: str) -> Counter:
    """How often each (path, type) occurs in the objects of a feed document. A text that isn't JSON has none."""
    try:
        # Whole numbers are kept apart by how they are written, so their value isn't needed.
        document = json.loads(body, parse_constant=_no_number, parse_int=lambda digits: 0)
    except (ValueError, RecursionError):
        return Counter()
    days = document.get("near_earth_objects") if isinstance(document, dict) else None
    lists = days.values() if isinstance(days, dict) else ()
    open_values = [("", o) for objects in lists if isinstance(objects, list) for o in objects if isinstance(o, dict)]
    found: Counter = Counter()
    while open_values:
        path, value = open_values.pop()
        inside = value.items() if isinstance(value, dict) else ()
        below = [(f"{path}.{key}" if path else key, v) for key, v in inside]
        if isinstance(value, list):
            below = [(f"{path}[]", v) for v in value]
        found.update((p, _KINDS[type(v)]) for p, v in below)
        open_values += [(p, v) for p, v in below if isinstance(v, (dict, list))]
    return found


def _kinds_per_page(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for page_id, body in zip(batch["page_id"], batch["body"]):
            rows = [(page_id, path, kind, n) for (path, kind), n in value_kinds(body).items()]
            yield pd.DataFrame(rows, columns=["page_id", "path", "kind", "n"])


def propose_schema(pages: DataFrame) -> DataFrame:
    """One row per path found in any object of the usable pages: how many values it has, how many of
    them are null, which other types occur, and the type to read it as.

    Pages are counted where they lie; only a row per page, path and type is moved. Copies of a page count once.
    """
    usable = pages.filter((F.col("http_status") == 200) & is_json_object("body")).select("page_id", "body")
    kinds = usable.mapInPandas(_kinds_per_page, "page_id long, path string, kind string, n long").distinct()
    per_path = kinds.groupBy("path").agg(
        F.sum("n").alias("found"),
        F.coalesce(F.sum(F.when(F.col("kind") == "null", F.col("n"))), F.lit(0)).alias("nulls"),
        F.array_sort(F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))).alias("kinds"),
    )
    types = F.array_join("kinds", ",")
    proposed = (
        F.when(F.size("kinds") == 1, F.col("kinds")[0]).when(types == "double,integer", F.lit("double")).otherwise("string")
    )
    return per_path.select("path", "found", "nulls", types.alias("types"), proposed.alias("proposed_type"))


def object_type(proposal: DataFrame) -> T.StructType:
    """The proposed schema as a type to decode feed objects with. A field whose values differ in type is
    read as text, which keeps whole objects and lists too.

    The proposal has a row per field, so it fits the Spark driver like any other schema.
    """
    kinds = {row["path"]: row["proposed_type"] for row in proposal.select("path", "proposed_type").collect()}
    fields: dict[str, list[tuple[str, str]]] = {}
    # Of names that differ in case only, the small letters come first and keep their name.
    for path in sorted(kinds, key=str.swapcase):
        if path.endswith("[]") and path[:-2] in kinds:
            continue
        # A key may hold dots itself: the longest known object it can belong to is its parent.
        cuts = [i for i, c in enumerate(path) if c == "." and kinds.get(path[:i]) == "object"]
        cut = max(cuts, default=-1)
        fields.setdefault(path[: max(cut, 0)], []).append((path[cut + 1 :], path))

    def build(path: str) -> T.DataType:
        kind = kinds.get(path, "string")
        if kind == "list":
            return T.ArrayType(build(f"{path}[]"))
        if kind == "object" and path in fields:
            return T.StructType([T.StructField(name, build(p)) for name, p in fields[path]])
        return _LEAVES.get(kind, T.StringType())

    return T.StructType([T.StructField(name, build(p)) for name, p in fields.get("", ())])


def distinct_names(dtype: T.DataType) -> T.DataType:
    """The type with names that also differ when case is ignored, as SQL and Parquet need: of `ID` and `id`,
    the second becomes `id_2`."""
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(distinct_names(dtype.elementType))
    if not isinstance(dtype, T.StructType):
        return dtype
    taken: set[str] = {name.lower() for name in dtype.names}
    seen: set[str] = set()
    fields = []
    for field in dtype.fields:
        name, n = field.name, 1
        while name.lower() in seen or (n > 1 and name.lower() in taken):
            n += 1
            name = f"{field.name}_{n}"
        seen.add(name.lower())
        fields.append(T.StructField(name, distinct_names(field.dataType)))
    return T.StructType(fields)


def undeclared(value: Column, learnt: T.DataType, declared: T.DataType) -> Column | None:
    """What `value` holds beyond the declared type, in its own structure; None if the types leave nothing over."""
    if isinstance(learnt, T.ArrayType) and isinstance(declared, T.ArrayType):
        if undeclared(value, learnt.elementType, declared.elementType) is None:
            return None
        return F.transform(value, lambda v: undeclared(v, learnt.elementType, declared.elementType))
    if not isinstance(learnt, T.StructType) or not isinstance(declared, T.StructType):
        return None
    parts = []
    for field in learnt.fields:
        part: Column | None = value.getField(field.name)
        if field.name in declared.names:
            part = undeclared(part, field.dataType, declared[field.name].dataType)
        if part is not None:
            parts.append(part.alias(field.name))
    return F.struct(*parts) if parts else None


def objects_with_all_fields(pages: DataFrame, learnt: T.StructType) -> DataFrame:
    """Every object under every day key, decoded with a learnt schema: `page_id, day_text, object_idx, obj`, and
    in the variant `undeclared` those of its fields that the declared schema lacks."""
    named = distinct_names(learnt)
    objects = all_day_objects(pages, learnt).select("page_id", "day_text", "object_idx", F.col("obj").cast(named).alias("obj"))
    extra = undeclared(F.col("obj"), named, FEED_OBJECT)
    kept = F.lit(None).cast("variant") if extra is None else F.to_variant_object(extra)
    return objects.withColumn("undeclared", kept)


def feed_schema_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """Propose a schema for the landed feed, and store its objects decoded with it beside the proposal."""
    pages = read_pages(spark, folder)
    run = new_run_folder(spark, "feed-schema")
    propose_schema(pages).write.parquet(f"{run}/proposal")
    proposal = spark.read.schema(PROPOSAL).parquet(f"{run}/proposal")
    learnt = object_type(proposal)
    if learnt.fields:
        objects_with_all_fields(pages, learnt).write.parquet(f"{run}/objects")
    return proposal


FEED_SCHEMA_PROPOSAL_SQL = """
WITH RECURSIVE pages AS (SELECT DISTINCT page_id, body::JSON AS doc FROM feed_pages
               WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'),
days AS (SELECT doc -> 'near_earth_objects' AS days, unnest(json_keys(doc -> 'near_earth_objects')) AS day FROM pages),
nodes(path, value) AS (
  SELECT '', unnest(CAST(days -> day AS JSON[])) FROM days
  UNION ALL
  SELECT CASE WHEN json_type(value) = 'ARRAY' THEN path || '[]' WHEN path = '' THEN key ELSE path || '.' || key END,
         CASE WHEN json_type(value) = 'ARRAY' THEN value -> CAST(key AS INTEGER) ELSE value -> key END
  FROM (SELECT path, value, unnest(CASE json_type(value) WHEN 'OBJECT' THEN json_keys(value)
          WHEN 'ARRAY' THEN CAST(range(CAST(json_array_length(value) AS BIGINT)) AS VARCHAR[]) ELSE [] END) AS key FROM nodes)),
kinds AS (SELECT path, CASE json_type(value) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'DOUBLE' THEN 'double' ELSE 'integer' END AS kind
          FROM nodes WHERE path <> ''),
paths AS (SELECT path, count(*) AS found, count(*) FILTER (WHERE kind = 'null') AS nulls,
                 coalesce(string_agg(DISTINCT kind, ',' ORDER BY kind) FILTER (WHERE kind <> 'null'), '') AS types
          FROM kinds GROUP BY path)
SELECT *, CASE WHEN types = 'double,integer' THEN 'double' WHEN types = '' OR types LIKE '%,%' THEN 'string' ELSE types END FROM paths
"""
