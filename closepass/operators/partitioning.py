"""Partitioning before partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame


def balanced_for_write(df: DataFrame, column: str) -> DataFrame:
    """Group rows by the partition column before a partitioned write, letting adaptive
    execution split a hot value over several tasks and merge small ones, so each
    partition folder gets a few well-sized files instead of one per task."""
    return df.hint("rebalance", column)
