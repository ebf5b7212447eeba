"""Cutting a job in two at a table in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from closepass.session import new_run_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet below the shared folder and read it back.

    Later steps read files that outlive any executor, instead of computing `df` again.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
