"""Top-k operators that stay bounded however skewed the keys are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_first(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows of `order`, numbered 1..k in `rank`.

    `orderBy(...).limit(k)` plans as a per-partition top-k followed by one merge of k rows
    per partition, never a full sort; only those k rows reach the numbering window.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def collect_first(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """`rank_first` computed once and kept as a small local frame (at most k rows), so
    later steps can filter other tables by its ids without recomputing it."""
    ranked = rank_first(df, order, k)
    return df.sparkSession.createDataFrame(ranked.collect(), ranked.schema)


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """The first k rows of each group under `order`.

    A `row_number() <= k` filter lets the optimizer insert a group limit before the
    shuffle, so each map task forwards at most k rows per group: a group holding a third
    of all rows never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def top_pairs_by_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    key_descending: bool,
    left_order: list[Column],
    right_order: list[Column],
    k: int,
    on: str = "id",
) -> DataFrame:
    """The first k rows of `left JOIN right USING (on)` in the total order
    (`key` of right, `on`, `left_order`, `right_order`), without forming the join.

    Every join row inherits (`key`, `on`) from its right row, and every matchable right
    row yields at least one join row, so the first k join rows use only the k smallest
    distinct (`key`, `on`) pairs among right rows whose `on` occurs in left. Within one
    such pair the order is left_order then right_order, so only the first k left rows of
    the `on` value and the first k right rows of the pair can appear. What is joined is
    therefore at most k * k * k rows, whatever the multiplicities.

    The k keys are computed first and brought to the Spark driver (at most k rows); both
    inputs are then filtered with literal predicates, which the Parquet scan can use to
    skip row groups, instead of being joined against the keys.
    """
    key_order = F.desc(key) if key_descending else F.asc(key)
    present = left.select(on).distinct()
    candidates = right.filter(F.col(key).isNotNull()).join(present, on, "left_semi")
    keys = candidates.select(key, on).distinct().orderBy(key_order, F.asc(on)).limit(k).collect()
    ids = sorted({row[on] for row in keys})
    is_key = F.lit(False)
    for row in keys:
        is_key = is_key | ((F.col(key) == F.lit(row[key])) & (F.col(on) == F.lit(row[on])))
    right_rows = top_per_group(right.filter(F.col(on).isin(ids) & is_key), [key, on], right_order, k)
    left_rows = top_per_group(left.filter(F.col(on).isin(ids)), [on], left_order, k)
    pairs = left_rows.join(right_rows, on, "inner")
    return rank_first(pairs, [key_order, F.asc(on), *left_order, *right_order], k)
