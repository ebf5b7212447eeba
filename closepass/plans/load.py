"""The daily load: landed feed pages in, five typed tables out.

One run decodes the pages of the days it loads, keeps the list under each requested day,
flattens objects and their approaches, cleans names and times, splits the rows into
`space_objects`, `estimated_size`, `relative_velocity` and `miss_distance`, enriches the
flagged approaches with their latest landed risk summary into `sentry_object`, and writes
every table partitioned by `feed_date`. Rows the load cannot accept are reported by the
quarantine instead of failing the day.

Written tables carry the lineage columns `page_id`, `object_idx` and `approach_idx`
beside the declared ones, so rows of one approach can be related exactly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.functions import approach_time, remove_parentheses
from closepass.schemas import (
    ESTIMATED_SIZE,
    LENGTH_LIMITS,
    MISS_DISTANCE,
    RELATIVE_VELOCITY,
    SENTRY_OBJECT,
    SPACE_OBJECTS,
    TABLES,
)
from closepass.operators.asof import latest_as_of
from closepass.operators.partitioning import balanced_for_write
from closepass.plans.json_sql import FEED_CTE, LOADED_APPROACHES_CTE
from closepass.plans.quarantine import quarantine
from closepass.session import new_run_folder
from closepass.sources import read_table
from closepass.sources.feed import APPROACH_KEY, feed_approaches, read_pages
from closepass.sources.risk import latest_summaries, summary_rows

LINEAGE = ["page_id", "object_idx", "approach_idx", "feed_date"]
LINEAGE_TYPES = {
    "page_id": T.LongType(),
    "object_idx": T.IntegerType(),
    "approach_idx": T.IntegerType(),
    "feed_date": T.DateType(),
}
# Table of rejected pages and approaches, written beside the five tables.
QUARANTINE = "feed_quarantine"
# Earliest day the load ever requests.
FIRST_DAY = dt.date(2023, 1, 1)


def written_schema(name: str) -> T.StructType:
    """Schema of a table as this load writes it: lineage first, then declared columns."""
    fields = [T.StructField(c, LINEAGE_TYPES[c]) for c in LINEAGE]
    return T.StructType(fields + list(TABLES[name].fields))


def clean_approaches(pages: DataFrame) -> DataFrame:
    """Flattened, typed, de-duplicated approach rows with the name cleaned and the time
    parsed; `name_ok` marks rows whose cleaned name fits the table's 50 characters."""
    rows = feed_approaches(pages)
    name = remove_parentheses("name")
    limit = LENGTH_LIMITS["name"]
    return rows.withColumns(
        {
            "name": name,
            "close_approach_date": approach_time("close_approach_date"),
            "name_ok": F.coalesce(F.char_length(name) <= limit, F.lit(True)),
        }
    )


def _project(rows: DataFrame, schema: T.StructType) -> DataFrame:
    return rows.select(*LINEAGE, *[F.col(f.name).cast(f.dataType) for f in schema.fields])


def split_tables(accepted: DataFrame) -> dict[str, DataFrame]:
    """The four approach tables as projections of one accepted approach frame."""
    return {
        "space_objects": _project(accepted, SPACE_OBJECTS),
        "estimated_size": _project(accepted, ESTIMATED_SIZE),
        "relative_velocity": _project(accepted, RELATIVE_VELOCITY),
        "miss_distance": _project(accepted, MISS_DISTANCE),
    }


def flagged_approaches(approaches: DataFrame) -> DataFrame:
    """Approaches of asteroids flagged for impact monitoring; false and null are dropped."""
    return approaches.filter(F.col("is_sentry_object") == F.lit(True))


def enrich_flagged(flagged: DataFrame, latest: DataFrame) -> DataFrame:
    """Join each flagged approach with its asteroid's latest summary (inner: approaches
    without a summary are reported by `risk_lookup_misses`, not loaded). The summary side
    holds one row per asteroid; the engine picks broadcast or a shuffled join from its
    measured size at run time."""
    summary_cols = [f.name for f in SENTRY_OBJECT.fields if f.name != "id"]
    joined = flagged.select(*LINEAGE, "id").join(
        latest.select("id", *summary_cols), on="id", how="inner"
    )
    return joined.select(*LINEAGE, *[F.col(f.name) for f in SENTRY_OBJECT.fields])


#: Days from the start of a day to its daily run, which is due when the day has ended.
DUE_AFTER = 1


def known_from(fetched_at: str, days_after: int) -> Column:
    """The first day whose run knows a response, if runs are so many days after the start of their day."""
    return F.date_sub(F.to_date(F.col(fetched_at) - F.expr("INTERVAL '0.000001' SECOND")), days_after - 1)


def enrich_as_known(flagged: DataFrame, summaries: DataFrame, days_after: int = DUE_AFTER) -> DataFrame:
    """Join each flagged approach with the summary that was its asteroid's latest when the run of its
    `feed_date` was due; `response_id` tells which. Later summaries change nothing, and approaches whose asteroid
    had none by then are left out."""
    summary_cols = [f.name for f in SENTRY_OBJECT.fields if f.name != "id"]
    facts = summaries.select(
        "id", known_from("fetched_at", days_after).alias("feed_date"), F.struct("fetched_at", "response_id", *summary_cols).alias("fact")
    )
    known = latest_as_of(flagged, facts, "id", "feed_date")
    return flagged.select(*LINEAGE, "id").join(known, ["id", "feed_date"]).select(
        *LINEAGE, "id", "fact.response_id", *[F.col(f"fact.{c}") for c in summary_cols]
    )


def accepted_approaches(pages: DataFrame) -> DataFrame:
    """Approach rows the load accepts: cleaned, with names that fit the table."""
    return clean_approaches(pages).filter("name_ok")


def tables_of(accepted: DataFrame, responses: DataFrame, as_known: int | None = None) -> dict[str, DataFrame]:
    """The five tables as projections of accepted approaches (persist `accepted` when
    writing several of them). With `as_known`, the risk is that known so many days after the start of each day."""
    frames = split_tables(accepted)
    flagged, summaries = flagged_approaches(accepted), summary_rows(responses, collapse_copies=False)
    if as_known is not None:
        frames["sentry_object"] = enrich_as_known(flagged, summaries, as_known)
    else:
        frames["sentry_object"] = enrich_flagged(flagged, latest_summaries(summaries))
    return frames


def load_frames(pages: DataFrame, responses: DataFrame) -> dict[str, DataFrame]:
    """All five tables of a load over `pages`, as lazy frames (no write)."""
    return tables_of(accepted_approaches(pages), responses)


def run_concurrently(jobs: list[Callable[[], None]]) -> None:
    """Run independent Spark jobs (such as the writes of the five tables) at the same
    time, so their tasks share the cluster and their commits overlap; the first failure
    is raised once all have finished."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(job) for job in jobs]
    for future in futures:
        future.result()


def _day_literal(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def write_day(frame: DataFrame, table_folder: str, day: dt.date) -> None:
    """Replace day `day` of a table with `frame` (rows of that day only). An empty frame
    leaves the day empty, so a reload never keeps stale rows."""
    (
        frame.drop("feed_date")
        .write.mode("overwrite")
        .parquet(f"{table_folder}/feed_date={day.isoformat()}")
    )


def overwrite_days(frame: DataFrame, table_folder: str) -> None:
    """Write `frame` by day, in place of what the table holds for those days. Other days are
    untouched, and writing the same days again changes nothing."""
    (
        balanced_for_write(frame, "feed_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("feed_date")
        .parquet(table_folder)
    )


def written_days(spark: SparkSession, table_folder: str) -> set[dt.date]:
    """Days for which a table has rows; none if it was never written."""
    day = T.StructType([T.StructField("feed_date", T.DateType())])
    try:
        days = spark.read.schema(day).parquet(table_folder)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return set()
        raise
    return {row[0] for row in days.distinct().collect()}


def replace_days(frame: DataFrame, table_folder: str, days: list[dt.date], optional: bool = False) -> None:
    """Replace the given days of a table with `frame`: one write for the days that have rows,
    and an empty day in place of stale rows for those that have none. An `optional` table
    isn't created for days without rows."""
    present = {row[0] for row in frame.select("feed_date").distinct().collect()}
    if present:
        overwrite_days(frame, table_folder)
    missing = set(days) - present
    if missing and optional:
        missing &= written_days(frame.sparkSession, table_folder)
    for day in missing:
        write_day(frame.limit(0), table_folder, day)


def read_written(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read a table this load wrote (all days), with its lineage columns first."""
    schema = written_schema(name)
    rows = spark.read.schema(schema).parquet(f"{warehouse}/{name}")
    return rows.select(*[f.name for f in schema.fields])


def read_if_written(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Like `read_written`, but a table that was never written has no rows."""
    try:
        return read_written(spark, warehouse, name)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], written_schema(name))


def load_days(
    spark: SparkSession,
    pages: DataFrame,
    responses: DataFrame,
    warehouse: str,
    days: Iterable | None = None,
    replace: bool = True,
    as_known: int | None = None,
) -> None:
    """Load the given requested days (all days of `pages` if None) into `warehouse`.

    With `replace`, each listed day is overwritten in all five tables, so running a day
    twice equals running it once and a day that became empty is cleared. Without it, only
    days with rows are written, as a backfill of days not loaded before does. The sentry table
    is only written when it has rows, or stale ones. Rejected pages (with their body, less API
    keys) and approaches go to the quarantine table. With `as_known`, days get the risk known so
    many days after their start, instead of today's.

    `space_objects`, which tells which days are loaded, is written after all other tables. If
    a write fails, the day counts as not loaded, and loading it again replaces what was written.
    """
    day_list = [_day_literal(d) for d in days] if days is not None else None
    if day_list is not None:
        pages = pages.filter(F.col("feed_date").isin(day_list))
    accepted = accepted_approaches(pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        frames = tables_of(accepted, responses, as_known)
        frames[QUARANTINE] = quarantine(pages)

        def write(name: str, frame: DataFrame) -> None:
            folder = f"{warehouse}/{name}"
            if replace and day_list is not None:
                replace_days(frame, folder, day_list, optional=name == "sentry_object")
            elif name != "sentry_object" or not frame.isEmpty():
                overwrite_days(frame, folder)

        last = frames.pop("space_objects")
        run_concurrently([lambda n=name, f=frame: write(n, f) for name, frame in frames.items()])
        write("space_objects", last)
    finally:
        accepted.unpersist()


def _feed_and_risk(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_pages(spark, folder), read_table(spark, folder, "risk_responses")


def _space_objects_of(spark: SparkSession, warehouse: str, day=None) -> DataFrame:
    rows = read_written(spark, warehouse, "space_objects")
    if day is not None:
        rows = rows.filter(F.col("feed_date") == F.lit(_day_literal(day)))
    return rows


def daily_feed_load(spark: SparkSession, folder: str, day="2024-09-14") -> DataFrame:
    """Load one requested day of the landed feed in `folder` end to end into a fresh
    warehouse and return the space_objects rows it added (with lineage)."""
    pages, responses = _feed_and_risk(spark, folder)
    warehouse = new_run_folder(spark, "daily-load")
    load_days(spark, pages, responses, warehouse, days=[day])
    return _space_objects_of(spark, warehouse, day)


def day_reload(spark: SparkSession, folder: str, day="2024-09-14") -> DataFrame:
    """Load day `day` twice in a row and read the day back: a reload replaces the day in
    every table, so the result equals one load."""
    pages, responses = _feed_and_risk(spark, folder)
    warehouse = new_run_folder(spark, "reload")
    load_days(spark, pages, responses, warehouse, days=[day])
    load_days(spark, pages, responses, warehouse, days=[day])
    return _space_objects_of(spark, warehouse, day)


def days_to_backfill(pages: DataFrame, loaded: DataFrame, start=FIRST_DAY) -> DataFrame:
    """Requested days from `start` through the latest landed day that have landed pages
    but no space_objects row on that calendar day. One row per day (`feed_date`)."""
    landed = pages.filter(F.col("feed_date") >= F.lit(start)).select("feed_date").distinct()
    done = (
        loaded.select(F.to_date("close_approach_date").alias("feed_date"))
        .filter(F.col("feed_date").isNotNull())
        .distinct()
    )
    return landed.join(done, "feed_date", "left_anti")


def backfill(
    spark: SparkSession,
    pages: DataFrame,
    responses: DataFrame,
    loaded_space_objects: DataFrame,
    warehouse: str,
    start=FIRST_DAY,
) -> None:
    """Load, in one job per table, every day since `start` that has landed pages and no
    loaded rows yet; loaded days are left untouched. The day list is applied as a
    semi-join, so it never passes through the Spark driver. Every day gets the risk that its daily run
    would have found."""
    todo = days_to_backfill(pages, loaded_space_objects, start)
    pending = pages.join(todo, "feed_date", "left_semi")
    load_days(spark, pending, responses, warehouse, days=None, replace=False, as_known=DUE_AFTER)


def feed_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the landed feed of `folder` against its loaded space_objects table and
    return the space_objects rows the backfill added."""
    pages, responses = _feed_and_risk(spark, folder)
    loaded = read_table(spark, folder, "space_objects")
    warehouse = new_run_folder(spark, "backfill")
    backfill(spark, pages, responses, loaded, warehouse)
    return _space_objects_of(spark, warehouse)


__all__ = [
    "APPROACH_KEY",
    "backfill",
    "clean_approaches",
    "daily_feed_load",
    "day_reload",
    "days_to_backfill",
    "enrich_flagged",
    "feed_backfill",
    "flagged_approaches",
    "load_days",
    "load_frames",
    "read_if_written",
    "read_written",
    "split_tables",
    "write_day",
]


# ---------------------------------------------------------------- reference SQL (DuckDB)

DAILY_FEED_LOAD_SQL = f"""
WITH {FEED_CTE}, {LOADED_APPROACHES_CTE}
SELECT * FROM loaded WHERE feed_date = DATE '2024-09-14'
"""

# Reloading a day leaves exactly what one load of it writes.
DAY_RELOAD_SQL = DAILY_FEED_LOAD_SQL

FEED_BACKFILL_SQL = f"""
WITH {FEED_CTE}, {LOADED_APPROACHES_CTE},
todo AS (SELECT DISTINCT feed_date FROM feed_pages
         WHERE feed_date >= DATE '2023-01-01'
           AND feed_date NOT IN (SELECT CAST(close_approach_date AS DATE) FROM space_objects
                                 WHERE close_approach_date IS NOT NULL))
SELECT * FROM loaded WHERE feed_date IN (SELECT feed_date FROM todo)
"""
