"""Completing loaded days with feed pages that arrived late."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.operators.partitioning import balanced_for_write
from closepass.plans.json_sql import FEED_CTE, LOADED_APPROACHES_CTE
from closepass.plans.load import accepted_approaches, read_if_written, tables_of
from closepass.session import new_run_folder
from closepass.sources import read_table
from closepass.sources.feed import APPROACH_KEY, read_pages


def pages_of_loaded_days(pages: DataFrame, loaded: DataFrame) -> DataFrame:
    """Landed pages that ask for a day on which some loaded approach lies."""
    days = loaded.select(F.to_date("close_approach_date").alias("feed_date")).distinct()
    return pages.join(days, "feed_date", "left_semi")


def missing_approaches(candidates: DataFrame, loaded: DataFrame) -> DataFrame:
    """Candidates whose id and time no loaded row has, each approach once: from the latest page,
    and there the first in order. Null ids and times equal each other."""
    there = loaded.select(F.col("id").alias("_id"), F.col("close_approach_date").alias("_at")).distinct()
    missing = candidates.join(
        there, F.col("id").eqNullSafe(F.col("_id")) & F.col("close_approach_date").eqNullSafe(F.col("_at")), "left_anti"
    )
    order = F.struct("page_id", (-F.col("object_idx")).alias("o"), (-F.col("approach_idx")).alias("a"))
    chosen = missing.groupBy("id", "close_approach_date").agg(F.max(order).alias("first"))
    keys = chosen.select("first.page_id", (-F.col("first.o")).alias("object_idx"), (-F.col("first.a")).alias("approach_idx"))
    return missing.join(keys, APPROACH_KEY, "left_semi")


def merge_late_pages(pages: DataFrame, responses: DataFrame, loaded: DataFrame, warehouse: str) -> None:
    """Append the approaches that `loaded` lacks on its days to the five tables of `warehouse`.

    Rows already there stay as they are. A table only takes approaches whose key it doesn't hold,
    and `space_objects` comes last, so a merge that failed half-way is completed by repeating it.
    """
    candidates = accepted_approaches(pages_of_loaded_days(pages, loaded)).persist(StorageLevel.MEMORY_AND_DISK)
    added = missing_approaches(candidates, loaded).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = tables_of(added, responses)
        for name in sorted(tables, key=lambda name: name == "space_objects"):
            held = read_if_written(pages.sparkSession, warehouse, name).select(APPROACH_KEY)
            new = tables[name].join(held, APPROACH_KEY, "left_anti").select(tables[name].columns)
            if name != "sentry_object" or not new.isEmpty():
                balanced_for_write(new, "feed_date").write.mode("append").partitionBy("feed_date").parquet(f"{warehouse}/{name}")
    finally:
        added.unpersist()
        candidates.unpersist()


def late_page_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The approaches that late pages add to the loaded days."""
    warehouse = new_run_folder(spark, "late-pages")
    loaded = read_table(spark, folder, "space_objects")
    merge_late_pages(read_pages(spark, folder), read_table(spark, folder, "risk_responses"), loaded, warehouse)
    return read_if_written(spark, warehouse, "space_objects")


LATE_PAGE_MERGE_SQL = f"""
WITH {FEED_CTE}, {LOADED_APPROACHES_CTE},
new AS (SELECT * FROM loaded l
        WHERE feed_date IN (SELECT CAST(close_approach_date AS DATE) FROM space_objects WHERE close_approach_date IS NOT NULL)
          AND NOT EXISTS (SELECT 1 FROM space_objects s WHERE s.id IS NOT DISTINCT FROM l.id
                          AND s.close_approach_date IS NOT DISTINCT FROM l.close_approach_date))
SELECT * FROM new
QUALIFY row_number() OVER (PARTITION BY id, close_approach_date ORDER BY page_id DESC, object_idx, approach_idx) = 1
"""
