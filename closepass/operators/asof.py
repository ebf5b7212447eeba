"""Looking up what was known on a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_as_of(questions: DataFrame, facts: DataFrame, key: str, day: str) -> DataFrame:
    """For each distinct (`key`, `day`) of `questions`, the latest fact known by then: `key, day, fact`.

    `facts` has the key, the first day on which a fact is known, and `fact`, a struct that starts with
    what tells the later of two facts. Questions without an earlier fact, and null keys or days, give no row.

    Facts of one key and day are reduced to the latest before anything is moved, so a key that
    is asked for or updated all the time takes one row per day into the window.
    """
    asked = questions.select(key, day, F.lit(None).cast(facts.schema["fact"].dataType).alias("fact"), F.lit(True).alias("_asked"))
    per_day = (
        asked.unionByName(facts.select(key, day, "fact", F.lit(False).alias("_asked")))
        .filter(F.col(key).isNotNull() & F.col(day).isNotNull())
        .groupBy(key, day)
        .agg(F.max("fact").alias("fact"), F.max("_asked").alias("_asked"))
    )
    so_far = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = per_day.withColumn("fact", F.last("fact", ignorenulls=True).over(so_far))
    return known.filter(F.col("_asked") & F.col("fact").isNotNull()).select(key, day, "fact")
