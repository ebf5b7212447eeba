"""Listings of loaded approaches, each with its own values.

The loaded tables' `id` names an asteroid, so a join on it pairs every sighting with every other.
Tables written by the load also carry the key of the approach, which these listings join on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closepass.operators.ranking import add_rank, value_ranks
from closepass.plans.load import load_days, read_written
from closepass.session import new_run_folder
from closepass.sources import read_table
from closepass.sources.feed import APPROACH_KEY, read_pages


def approach_listing(space_objects: DataFrame, miss_distance: DataFrame, relative_velocity: DataFrame) -> DataFrame:
    """One row per loaded approach with its distance and speed, and its rank by either. The joined rows are
    saved once, as both rankings and the listing read them."""
    joined = (
        space_objects.select(*APPROACH_KEY, "name", "close_approach_date")
        .join(miss_distance.select(*APPROACH_KEY, "miss_distance_kilometers", "miss_distance_lunar"), APPROACH_KEY)
        .join(
            relative_velocity.select(*APPROACH_KEY, "relative_velocity_km_per_sec", "relative_velocity_km_per_hour"),
            APPROACH_KEY,
        )
    )
    spark, path = joined.sparkSession, new_run_folder(joined.sparkSession, "approach-listing")
    joined.write.parquet(path)
    rows = spark.read.schema(joined.schema).parquet(path)
    distance, speed = "miss_distance_kilometers", "relative_velocity_km_per_hour"
    closest = add_rank(rows, value_ranks(rows, distance), distance, "closest_rank")
    return add_rank(closest, value_ranks(rows, speed, descending=True), speed, "fastest_rank", descending=True)


def approach_grain_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed day, then list the approaches of the written tables."""
    warehouse = new_run_folder(spark, "listings")
    load_days(spark, read_pages(spark, folder), read_table(spark, folder, "risk_responses"), warehouse, replace=False)
    tables = [read_written(spark, warehouse, t) for t in ("space_objects", "miss_distance", "relative_velocity")]
    return approach_listing(*tables)
