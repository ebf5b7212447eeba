"""Decoding landed impact-risk responses into typed summary rows.

A landed response is (`response_id`, `neo_id`, `fetched_at`, `body`); `neo_id` is the
asteroid that was asked for and is stamped on the summary, whatever the body says. Only a
body that is valid JSON holding a `summary` object is usable. Copies of a response share
its `response_id`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.functions import observation_date, parse_int, parse_number, summary_time
from closepass.schemas import CORRUPT, RISK_DOCUMENT, SENTRY_OBJECT, SUMMARY_FIELDS

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def summary_values() -> list[Column]:
    """The 19 summary fields typed as the sentry_object table declares them, read from
    the text leaves of `doc.summary`: dates cut at the first '.', integers for counts,
    numbers elsewhere; missing keys, empty text and NaN become null."""
    cols = []
    types = {f.name: f.dataType.simpleString() for f in SENTRY_OBJECT.fields}
    for name in SUMMARY_FIELDS:
        text = F.col(f"doc.summary.{name}")
        kind = types[name]
        if kind == "string":
            value = text
        elif kind == "timestamp_ntz":
            value = summary_time(text)
        elif kind == "date":
            value = observation_date(text)
        elif kind == "int":
            value = parse_int(text)
        else:
            value = parse_number(text)
        cols.append(value.alias(name))
    return cols


def decode_responses(responses: DataFrame, document: T.StructType = RISK_DOCUMENT) -> DataFrame:
    """Every landed response with `doc` decoded and `usable` (valid JSON with a summary)."""
    doc = F.from_json("body", document, JSON_OPTIONS)
    decoded = responses.withColumn("doc", doc)
    usable = F.col(f"doc.{CORRUPT}").isNull() & F.col("doc.summary").isNotNull()
    return decoded.withColumn("usable", F.coalesce(usable, F.lit(False)))


def summary_rows(
    responses: DataFrame, extra: list | None = None, collapse_copies: bool = True
) -> DataFrame:
    """One typed row per usable response: response_id, fetched_at, id (the requested
    neo_id) and the 19 summary fields, plus any `extra` columns of `doc`. Copies of a
    response collapse unless `collapse_copies` is off (as for an order-free maximum,
    which copies cannot change)."""
    decoded = decode_responses(responses).filter("usable")
    rows = decoded.select(
        "response_id",
        "fetched_at",
        F.col("neo_id").cast("int").alias("id"),
        *summary_values(),
        *(extra or []),
    )
    return rows.distinct() if collapse_copies else rows


def latest_summaries(summaries: DataFrame) -> DataFrame:
    """Per id, the summary landed last (latest fetched_at, then highest response_id).

    A `max` over a struct led by the ordering fields is an ordinary aggregate, so it
    combines map-side: an id fetched millions of times never gathers in one task.
    The result does not depend on the order or repetition of the input rows.
    """
    payload = [c for c in summaries.columns if c not in ("id",)]
    ordered = F.struct(
        F.col("fetched_at").alias("_at"),
        F.col("response_id").alias("_rid"),
        *[F.col(c) for c in payload],
    )
    latest = summaries.groupBy("id").agg(F.max(ordered).alias("_latest"))
    return latest.select("id", *[F.col(f"_latest.{c}").alias(c) for c in payload])
