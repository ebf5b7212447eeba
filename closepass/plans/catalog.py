"""A lasting catalog of the five tables and their two views.

The catalog is a folder. `set_up` stores the tables there, and any later session that is told the folder answers SQL
by name after `plans.sql.register_tables(spark, folder)`. The names are those of views, so SQL can't insert past the
text limits; `insert` adds rows and refuses texts that are too long.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.plans.sql import register_tables
from closepass.schemas import LENGTH_LIMITS, TABLES
from closepass.session import new_run_folder
from closepass.sources import read_loaded
from closepass.sources.tables import conform, table_path

VIEWS = ("space_objects_links", "estimated_size_range")


def too_long(name: str) -> Column:
    """Whether a row of table `name` holds a text beyond its limit, in characters; trailing spaces count."""
    limited = [F.coalesce(F.char_length(c) > LENGTH_LIMITS[c], F.lit(False)) for c in TABLES[name].names if c in LENGTH_LIMITS]
    return reduce(Column.__or__, limited, F.lit(False))


def _is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table was written there. A write that broke off leaves a folder without files to read."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False
    return True


def set_up(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> dict[str, int]:
    """Store the five tables with their declared columns, without rows whose texts are too long, and return how
    many rows of each were refused. Tables that the catalog already has stay as they are."""
    refused = {}
    for name, schema in TABLES.items():
        rows = conform(tables[name], schema)
        if not _is_stored(spark, table_path(folder, name)):
            rows.filter(~too_long(name)).write.mode("append").parquet(table_path(folder, name))
        refused[name] = rows.filter(too_long(name)).count() if LENGTH_LIMITS.keys() & set(schema.names) else 0
    return refused


def insert(folder: str, name: str, rows: DataFrame) -> None:
    """Add rows to a table of the catalog. If any text is too long, the insert fails and adds none."""
    message = F.lit(f"a text is too long for table {name}")
    accepted = F.when(too_long(name), F.raise_error(message).cast("boolean")).otherwise(True)
    conform(rows, TABLES[name]).filter(accepted).write.mode("append").parquet(table_path(folder, name))


def lasting_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Set up a catalog from the loaded tables and list what a new session finds in it by name."""
    catalog = new_run_folder(spark, "catalog")
    refused = set_up(spark, catalog, read_loaded(spark, folder))
    session = spark.newSession()
    register_tables(session, catalog)
    found = []
    for name in (*TABLES, *VIEWS):
        rows = session.sql(f"SELECT count(*) FROM {name}").first()[0]
        found.append((name, "view" if name in VIEWS else "table", len(session.table(name).columns), rows, refused.get(name)))
    return spark.createDataFrame(found, "object_name string, kind string, column_count int, row_count long, refused long")


LASTING_CATALOG_SQL = """
WITH objects AS (SELECT id, coalesce(length(name) > 50, false) OR coalesce(length(orbiting_body) > 30, false) AS bad FROM space_objects),
risks AS (SELECT coalesce(length(method) > 10, false) AS bad FROM sentry_object)
SELECT 'space_objects', 'table', 7, count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM objects
UNION ALL SELECT 'sentry_object', 'table', 20, count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM risks
UNION ALL SELECT 'estimated_size', 'table', 9, count(*), 0 FROM estimated_size
UNION ALL SELECT 'relative_velocity', 'table', 4, count(*), 0 FROM relative_velocity
UNION ALL SELECT 'miss_distance', 'table', 5, count(*), 0 FROM miss_distance
UNION ALL SELECT 'space_objects_links', 'view', 4, count(*), NULL FROM objects WHERE NOT bad
UNION ALL SELECT 'estimated_size_range', 'view', 6, count(*), NULL FROM objects JOIN estimated_size USING (id) WHERE NOT bad
"""
