"""Reading the landed inputs and the loaded tables from a folder of Parquet files.

Each table lives at `<folder>/<name>.parquet` (a file or a folder of part files). Reads
are lazy and conform to the declared schema, so Catalyst still prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.schemas import RAW_TABLES, TABLES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly the declared columns in order: cast present ones, null-fill missing
    ones, drop extras. Casts that do nothing are removed by the optimizer."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one loaded table (space_objects, estimated_size, ...) or landed input
    (feed_pages, risk_responses) with its declared columns."""
    schema = TABLES.get(name) or RAW_TABLES.get(name)
    df = spark.read.parquet(table_path(folder, name))
    return conform(df, schema) if schema is not None else df


def read_loaded(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All five loaded tables of a folder."""
    return {name: read_table(spark, folder, name) for name in TABLES}
