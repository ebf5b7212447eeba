"""Counting, for every row, the rows that are at least as extreme in two measures at once."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closepass.session import new_run_folder

#: A strip holds about this many times the square root of all rows.
STRIP_FACTOR = 64


def weight_before(first: np.ndarray, second: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """For each item, the weight of those that come before it in two orders, given as ranks from 0.

    Two ranks differ first in one binary digit, counted from the top. For each digit, items that
    agree above it are gone through in the second order, adding up those that have a 0 there.
    """
    by_second = np.argsort(second)
    place, weight = first[by_second], weight[by_second]
    total = np.zeros(len(place), dtype=np.int64)
    for digit in range(len(place).bit_length()):
        above = place >> (digit + 1)
        order = np.argsort(above, kind="stable")
        is_one = (place[order] >> digit & 1).astype(bool)
        zeros = np.cumsum(np.where(is_one, 0, weight[order]))
        start = np.searchsorted(above[order], above[order])
        earlier = np.where(start > 0, zeros[start - 1], 0)
        total[order] += np.where(is_one, zeros - earlier, 0)
    result = np.empty_like(total)
    result[by_second] = total
    return result


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Rank of each item when sorted by the keys, the most important one first."""
    ranks = np.empty(len(keys[0]), dtype=np.int64)
    ranks[np.lexsort(keys[::-1])] = np.arange(len(keys[0]))
    return ranks


def _whole(batches: Iterator[pd.DataFrame]) -> pd.DataFrame | None:
    parts = [batch for batch in batches if len(batch)]
    return pd.concat(parts, ignore_index=True) if parts else None


def _in_column(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    strip = _whole(batches)
    if strip is not None:
        low, high = strip["low"].to_numpy(), strip["high"].to_numpy()
        before = weight_before(_ranks(low, -high), _ranks(-high, low), strip["n"].to_numpy())
        yield strip.assign(within=before)


def _in_row(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    strip = _whole(batches)
    if strip is not None:
        low, high = strip["low"].to_numpy(), strip["high"].to_numpy()
        place = _ranks(-high, low)
        # Rows of one column were counted there: set in reverse, none comes before another.
        before = weight_before(_ranks(strip["x"].to_numpy(), -place), place, strip["n"].to_numpy())
        yield strip.assign(within=strip["within"] + before)


def count_as_extreme(rows: DataFrame, low: str, high: str, name: str) -> DataFrame:
    """Add `name`: how many other rows have a smaller or equal `low` and a larger or equal `high`.
    Rows where either is null or NaN are left out.

    Equal pairs fold into one point with a count. The points are cut into columns by `low` and into rows by
    `high`, ties in one measure being ordered by the other, so that no value can fill a strip. What precedes a
    point lies in its own column, in its own row, or in cells before both. The first two are counted
    within strips of some `STRIP_FACTOR` * sqrt(n) points, the last from the counts of all cells, of which there are
    n / `STRIP_FACTOR`^2. No pairs of rows are formed.
    """
    spark = rows.sparkSession
    run = new_run_folder(spark, "as-extreme")
    values = [F.col(c).cast("double") for c in (low, high)]
    valued = rows.filter(F.nanvl(values[0], F.lit(None)).isNotNull() & F.nanvl(values[1], F.lit(None)).isNotNull())

    def saved(df: DataFrame, step: str) -> DataFrame:
        df.write.parquet(f"{run}/{step}")
        return spark.read.schema(df.schema).parquet(f"{run}/{step}")

    points = saved(valued.groupBy(values[0].alias("low"), values[1].alias("high")).agg(F.count("*").alias("n")), "points")
    strips = math.ceil(math.sqrt(points.count()) / STRIP_FACTOR) or 1
    schema = "low double, high double, n long, x int"
    columns = (
        points.repartitionByRange(strips, F.asc("low"), F.desc("high"))
        .withColumn("x", F.spark_partition_id())
        .mapInPandas(_in_column, f"{schema}, within long")
    )
    placed = saved(
        saved(columns, "columns")
        .repartitionByRange(strips, F.desc("high"), F.asc("low"))
        .withColumn("y", F.spark_partition_id())
        .mapInPandas(_in_row, f"{schema}, within long, y int"),
        "rows",
    )
    filled = placed.groupBy("x", "y").agg(F.sum("n").alias("n"))
    grid = spark.range(strips * strips).select(
        F.floor(F.col("id") / strips).cast("int").alias("x"), (F.col("id") % strips).cast("int").alias("y")
    )
    above = Window.partitionBy("x").orderBy("y").rowsBetween(Window.unboundedPreceding, -1)
    left = Window.partitionBy("y").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        grid.join(filled, ["x", "y"], "left")
        .withColumn("above", F.coalesce(F.sum("n").over(above), F.lit(0)))
        .select("x", "y", F.coalesce(F.sum("above").over(left), F.lit(0)).alias("before"))
    )
    counted = placed.join(cells, ["x", "y"]).select(
        F.col("low").alias("_low"), F.col("high").alias("_high"), (F.col("within") + F.col("before") + F.col("n") - 1).alias(name)
    )
    same = (values[0] == F.col("_low")) & (values[1] == F.col("_high"))
    return valued.join(counted, same).drop("_low", "_high")
