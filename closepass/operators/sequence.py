"""Numbering rows within groups, and reading the previous row, without gathering a group
in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_within_groups(
    df: DataFrame, group: str, order: list[str], previous: list[str], block: Column
) -> DataFrame:
    """Add `seq` (1-based position of the row within its group under `order`) and, for
    each column c of `previous`, `prev_c` (its value on the row before, null on the first).

    A window partitioned by the group would sort a whole group in one task. `block` cuts a
    group into consecutive parts: it is computed from the row and never falls along `order`,
    such as the day of a time that comes first in it. Rows are numbered within (group, block); a
    summary per part, holding its row count and its last row, supplies each part's offset and
    the row just before it. `order` must be a total order within each group.
    """
    blocked = df.withColumn("_block", block)
    in_block = Window.partitionBy(group, "_block").orderBy(*order)
    local = blocked.select(
        "*",
        F.row_number().over(in_block).alias("_rn"),
        *[F.lag(c).over(in_block).alias(f"_lag_{c}") for c in previous],
    )
    summary = blocked.groupBy(group, "_block").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct(*previous), F.struct(*order)).alias("_last"),
    )
    by_block = Window.partitionBy(group).orderBy("_block")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    offsets = summary.select(
        F.col(group).alias("_group"),
        F.col("_block").alias("_of"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
        F.lag("_last").over(by_block).alias("_before"),
    )
    first = F.col("_rn") == 1
    return local.join(
        offsets, F.col(group).eqNullSafe(F.col("_group")) & F.col("_block").eqNullSafe(F.col("_of"))
    ).select(
        *df.columns,
        (F.col("_rn") + F.col("_offset")).cast("int").alias("seq"),
        *[
            F.when(first, F.col("_before").getField(c)).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in previous
        ],
    )
