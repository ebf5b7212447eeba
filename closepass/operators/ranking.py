"""Ranking all rows of a table without ordering them in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closepass.session import new_run_folder

#: Distinct values that one task puts in order.
BLOCK_VALUES = 1_000_000


def _sort_value(column: str, descending: bool) -> Column:
    return -F.col(column) if descending else F.col(column)


def value_ranks(df: DataFrame, column: str, descending: bool = False, blocks: int | None = None) -> DataFrame:
    """For each value of a column, 1 plus the number of rows with a smaller (or larger) one: `_value, _rank`.

    Rows are counted per value first, so a value that many rows share is one row. Ranges of values are then summed up
    on their own, and a count per range says how many rows lie in earlier ones. There are as many ranges (`blocks`) as the
    number of values needs.
    """
    spark, run = df.sparkSession, new_run_folder(df.sparkSession, "ranking")

    def saved(part: DataFrame, step: str) -> DataFrame:
        part.write.parquet(f"{run}/{step}")
        return spark.read.schema(part.schema).parquet(f"{run}/{step}")

    value = _sort_value(column, descending).alias("_value")
    counts = saved(df.filter(F.col(column).isNotNull()).groupBy(value).agg(F.count("*").alias("_n")), "values")
    ranges = blocks or math.ceil(counts.count() / BLOCK_VALUES) or 1
    placed = saved(counts.repartitionByRange(ranges, "_value").withColumn("_block", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_block").agg(F.sum("_n").alias("_n")).select("_block", F.sum("_n").over(earlier).alias("_offset"))
    smaller = Window.partitionBy("_block").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.select("_block", "_value", F.sum("_n").over(smaller).alias("_before"))
    rank = F.coalesce("_offset", F.lit(0)) + F.coalesce("_before", F.lit(0)) + 1
    return before.join(offsets, "_block").select("_value", rank.alias("_rank"))


def add_rank(df: DataFrame, ranks: DataFrame, column: str, name: str, descending: bool = False) -> DataFrame:
    """Add each row's rank from `value_ranks` of the same column and direction; nulls have none."""
    ranked = df.join(ranks, _sort_value(column, descending) == F.col("_value"), "left")
    return ranked.select(*df.columns, F.col("_rank").alias(name))


def with_rank(df: DataFrame, column: str, name: str, descending: bool = False, blocks: int | None = None) -> DataFrame:
    """Add `name`: 1 plus the number of rows with a smaller (or larger) value; ties share a
    rank, and nulls have none and count for nobody."""
    return add_rank(df, value_ranks(df, column, descending, blocks), column, name, descending)
