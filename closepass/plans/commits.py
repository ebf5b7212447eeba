"""Loading days into all tables as one commit.

Each load writes its rows of every table into folders of its own, `<table>/run=<id>/feed_date=<day>`. When all
are written, it adds one file to the table `commits` that names the run and the days it loaded. Readers follow that
table: a day's rows are those of the last run that committed it, in every table alike. A run that broke off is in no
commit, so nobody sees its folders. Earlier commits stay readable.

One load at a time may commit to a warehouse, as with a daily schedule.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.operators.partitioning import balanced_for_write
from closepass.plans.json_sql import CLEAN_NAME_SQL, FEED_CTE
from closepass.plans.load import accepted_approaches, run_concurrently, tables_of, written_schema
from closepass.plans.risk import RISK_CTE
from closepass.schemas import TABLES
from closepass.session import new_run_folder
from closepass.sources import read_table
from closepass.sources.feed import read_pages

COMMITS = "commits"
DIGESTS = "digests"
#: Parts of a day that have a digest of their own.
BLOCKS = 16
COMMIT = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("run", T.StringType()),
        T.StructField("feed_date", T.DateType()),
    ]
)


def read_commits(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every commit so far: its version, run, and each day it loaded. None if nothing was committed yet."""
    try:
        return spark.read.schema(COMMIT).parquet(f"{warehouse}/{COMMITS}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COMMIT)


def latest_version(spark: SparkSession, warehouse: str) -> int:
    """Version of the last commit; 0 before the first. Pass it to `read_committed` to see all tables as of one moment."""
    return read_commits(spark, warehouse).agg(F.max("version")).first()[0] or 0


def read_committed(spark: SparkSession, warehouse: str, name: str, version: int | None = None) -> DataFrame:
    """A table as of a commit (the last one if None), lineage columns first.

    The run of each day is known from the commits, so only that run's folders of it are read."""
    current = current_runs(spark, warehouse, version)
    schema = written_schema(name)
    try:
        rows = spark.read.schema(T.StructType([*schema.fields, COMMIT["run"]])).parquet(f"{warehouse}/{name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return rows.join(current, ["run", "feed_date"], "left_semi").select(*schema.names)


def current_runs(spark: SparkSession, warehouse: str, version: int | None = None) -> DataFrame:
    """The run that each day's rows are from, as of a commit (the last one if None)."""
    commits = read_commits(spark, warehouse)
    if version is not None:
        commits = commits.filter(F.col("version") <= version)
    return commits.groupBy("feed_date").agg(F.max(F.struct("version", "run")).alias("last")).select("feed_date", "last.run")


def block_of(page_id: str = "page_id") -> Column:
    """The part of a day's rows that a page belongs to."""
    return F.pmod(F.xxhash64(page_id), F.lit(BLOCKS)).cast("int")


def digests(tables: dict[str, DataFrame]) -> DataFrame:
    """A digest of each table's rows per day and block: `table_name, feed_date, block, digest`. It doesn't depend on their order."""
    parts = None
    for name, rows in tables.items():
        # A hash passes over nulls, so what is null goes in too.
        row_hash = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns]).cast("decimal(38,0)")
        part = rows.groupBy(F.lit(name).alias("table_name"), "feed_date", block_of().alias("block")).agg(F.sum(row_hash).alias("digest"))
        parts = part if parts is None else parts.unionByName(part)
    return parts


def load_as_one(
    spark: SparkSession,
    pages: DataFrame,
    responses: DataFrame,
    warehouse: str,
    days: DataFrame | None = None,
    before_table: Callable[[str], None] | None = None,
    as_known: int | None = None,
) -> int:
    """Load the days of `pages` into all five tables, and commit them together. Returns the commit's version.

    `days` (`feed_date`) are the days that the load replaces, those of `pages` if None; a day without approaches becomes
    empty. `before_table` is called with each table's name before it is written. If it or anything else fails, no day
    changes in any table, and the load can be run again. `as_known` is passed on to `load.tables_of`.

    Digests of the rows are stored too: `changes` compares two commits by them.
    """
    run = uuid.uuid4().hex
    accepted = accepted_approaches(pages).persist(StorageLevel.MEMORY_AND_DISK)

    def write(name: str, frame: DataFrame) -> None:
        if before_table is not None:
            before_table(name)
        balanced_for_write(frame, "feed_date").write.partitionBy("feed_date").parquet(f"{warehouse}/{name}/run={run}")

    try:
        frames = tables_of(accepted, responses, as_known)
        jobs = [lambda n=name, f=frame: write(n, f) for name, frame in frames.items()]
        run_concurrently([*jobs, lambda: digests(frames).write.parquet(f"{warehouse}/{DIGESTS}/run={run}")])
    finally:
        accepted.unpersist()
    version = latest_version(spark, warehouse) + 1
    loaded = (pages if days is None else days).select("feed_date").distinct()
    record = loaded.select(F.lit(version).cast("long").alias("version"), F.lit(run).alias("run"), "feed_date")
    # One file, so that the commit appears as a whole.
    record.coalesce(1).write.mode("append").parquet(f"{warehouse}/{COMMITS}")
    return version


def rows_per_day(spark: SparkSession, warehouse: str, days: DataFrame, count: str) -> DataFrame:
    """What a reader finds: rows of each table on each of `days`, 0 if none."""
    version = latest_version(spark, warehouse)
    counts = None
    for name in TABLES:
        rows = read_committed(spark, warehouse, name, version).select("feed_date", F.lit(name).alias("table_name"))
        counts = rows if counts is None else counts.unionByName(rows)
    every = days.select("feed_date").distinct().withColumn("table_name", F.explode(F.array(*map(F.lit, TABLES))))
    found = counts.groupBy("feed_date", "table_name").agg(F.count("*").alias(count))
    return every.join(found, ["feed_date", "table_name"], "left").withColumn(count, F.coalesce(count, F.lit(0)))


class BrokenOff(Exception):
    """Ends a load between two tables."""


def _break_off(name: str) -> None:
    if name in ("miss_distance", "sentry_object"):
        raise BrokenOff(name)


def punctual(pages: DataFrame) -> DataFrame:
    """Pages fetched by the end of the day after the one they ask for."""
    return pages.filter(F.col("fetched_at") <= F.date_add("feed_date", 2).cast("timestamp_ntz"))


def all_tables_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Rehearse a reload that breaks off: load every day from its punctual pages, reload all days from all pages but stop
    before two of the tables, then repeat the reload. Counts what a reader finds per day and table after each."""
    pages, responses = read_pages(spark, folder), read_table(spark, folder, "risk_responses")
    warehouse = new_run_folder(spark, "commits")
    steps = []

    def look(count: str) -> None:
        path = f"{warehouse}-{count}"
        rows_per_day(spark, warehouse, pages, count).write.parquet(path)
        steps.append(spark.read.parquet(path))

    load_as_one(spark, punctual(pages), responses, warehouse, days=pages)
    look("rows_first")
    try:
        load_as_one(spark, pages, responses, warehouse, before_table=_break_off)
    except BrokenOff:
        look("rows_broken")
    load_as_one(spark, pages, responses, warehouse)
    look("rows_final")
    first, broken, final = steps
    return first.join(broken, ["feed_date", "table_name"]).join(final, ["feed_date", "table_name"])


_COUNTED = f"""
counted AS (SELECT feed_date, fetched_at <= CAST(feed_date + 2 AS TIMESTAMP) AS punctual,
                   TRY_CAST(obj ->> 'is_sentry_object' AS BOOLEAN) AND TRY_CAST(obj ->> 'id' AS INTEGER) IN (SELECT id FROM latest) AS risky
            FROM apprs WHERE coalesce(length({CLEAN_NAME_SQL}) <= 50, true))
"""

ALL_TABLES_COMMIT_SQL = f"""
WITH {FEED_CTE}, {RISK_CTE}, {_COUNTED},
days AS (SELECT DISTINCT feed_date, t AS table_name FROM feed_pages, unnest({list(TABLES)}) u(t))
SELECT d.feed_date, table_name, count(*) FILTER (punctual AND (table_name <> 'sentry_object' OR risky)) AS a,
       a, count(*) FILTER (c.feed_date IS NOT NULL AND (table_name <> 'sentry_object' OR risky))
FROM days d LEFT JOIN counted c ON d.feed_date = c.feed_date GROUP BY ALL
"""
