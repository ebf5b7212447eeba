"""Writing loaded tables elsewhere: CSV folders with a header, and a relational database.

The CSV layout quotes with '"' and doubles embedded quotes (RFC 4180), writes nulls as
nothing and empty text as "", so a read with the same options and the table's schema
returns exactly the rows written: nulls stay null, and names with commas, quotes,
apostrophes, line breaks or any Unicode come back unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.session import new_run_folder
from closepass.sources import read_loaded, read_table
from closepass.schemas import TABLES

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}
# A quoted empty field is read as this marker (never a valid name character) and turned
# back into "", so empty text and nulls stay apart.
_EMPTY_MARK = "\u0000"
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": _EMPTY_MARK}


def export_csv(tables: Mapping[str, DataFrame], folder: str) -> dict[str, str]:
    """Write each table as a CSV folder `<folder>/<name>`; no row index is added."""
    paths = {}
    for name, frame in tables.items():
        path = f"{folder}/{name}"
        frame.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
        paths[name] = path
    return paths


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the five loaded tables of `folder` and return space_objects read back."""
    out = new_run_folder(spark, "csv-export")
    paths = export_csv(read_loaded(spark, folder), out)
    return read_csv_export(spark, paths["space_objects"], TABLES["space_objects"])


Writer = Callable[[DataFrame, str], None]


def jdbc_writer(url: str, properties: Mapping[str, str]) -> Writer:
    """Append a frame to a database table over JDBC; credentials come from the caller."""

    def write(frame: DataFrame, table: str) -> None:
        frame.write.jdbc(url, table, mode="append", properties=dict(properties))

    return write


def append_to_database(frames: Mapping[str, DataFrame], write: Writer) -> list[str]:
    """Append the five frames of a run, in table order, skipping the risk table when it
    has no rows. Returns the tables written."""
    written = []
    for name in TABLES:
        frame = frames[name]
        if name == "sentry_object" and frame.isEmpty():
            continue
        write(frame, name)
        written.append(name)
    return written


__all__ = [
    "append_to_database",
    "csv_export",
    "export_csv",
    "jdbc_writer",
    "read_csv_export",
    "read_table",
]


# Reading the export back gives the table itself.
CSV_EXPORT_SQL = """
SELECT id, name, absolute_magnitude, is_potentially_hazardous_asteroid, is_sentry_object,
       close_approach_date, orbiting_body
FROM space_objects
"""
