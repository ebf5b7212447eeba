"""What a reload changed: approaches added, removed or altered between two commits.

Every load stores a digest per table, day and block of pages. Only blocks whose digests differ are read and
compared row by row, so the cost follows the changes and not the size of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.plans.commits import DIGESTS, block_of, current_runs, load_as_one, punctual, read_committed
from closepass.plans.load import LINEAGE
from closepass.schemas import TABLES
from closepass.session import new_run_folder
from closepass.sources import read_table
from closepass.sources.feed import APPROACH_KEY, read_pages

_DIGEST = "table_name string, feed_date date, block int, digest decimal(38,0), run string"


def changed_blocks(spark: SparkSession, warehouse: str, before: int, after: int) -> DataFrame:
    """Blocks whose rows differ between two commits: `table_name, feed_date, block`."""
    stored = spark.read.schema(_DIGEST).parquet(f"{warehouse}/{DIGESTS}")
    key = ["table_name", "feed_date", "block"]

    def at(version: int, name: str) -> DataFrame:
        return stored.join(current_runs(spark, warehouse, version), ["run", "feed_date"]).select(*key, F.col("digest").alias(name))

    both = at(before, "old").join(at(after, "new"), key, "full")
    return both.filter(~F.col("old").eqNullSafe(F.col("new"))).select(*key)


def _value(column: str, data_type: T.DataType) -> Column:
    """A value as it is compared: empty text equals null, as NaN does in the tables already."""
    return F.nullif(F.col(column), F.lit("")) if isinstance(data_type, T.StringType) else F.col(column)


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Approaches that differ between two states of a table: the lineage, `change` and `changed_columns`."""
    fields = sorted((f for f in old.schema.fields if f.name not in LINEAGE), key=lambda f: f.name)
    values = F.struct(*[_value(f.name, f.dataType).alias(f.name) for f in fields])
    sides = [rows.select(*APPROACH_KEY, F.col("feed_date").alias(f"{side}_day"), values.alias(side)) for rows, side in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], APPROACH_KEY, "full")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{f.name}").eqNullSafe(F.col(f"new.{f.name}")), f.name) for f in fields])
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    return (
        both.withColumn("change", change)
        .filter("change is not null")
        .select(
            *APPROACH_KEY,
            F.coalesce("new_day", "old_day").alias("feed_date"),
            "change",
            F.when(F.col("change") == "changed", F.array_join(differing, ",")).alias("changed_columns"),
        )
    )


def changes(spark: SparkSession, warehouse: str, before: int, after: int) -> DataFrame:
    """What differs between two commits, in every table."""
    blocks = changed_blocks(spark, warehouse, before, after).persist()
    found = None
    for name in TABLES:
        wanted = blocks.filter(F.col("table_name") == name).select("feed_date", "block")
        old, new = (
            read_committed(spark, warehouse, name, version).withColumn("block", block_of()).join(wanted, ["feed_date", "block"], "left_semi").drop("block")
            for version in (before, after)
        )
        part = table_changes(old, new).select(F.lit(name).alias("table_name"), "*")
        found = part if found is None else found.unionByName(part)
    return found


def reload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Load every day from what was landed by the end of the next day, then from everything, and compare."""
    pages, responses = read_pages(spark, folder), read_table(spark, folder, "risk_responses")
    warehouse = new_run_folder(spark, "reload-changes")
    before = load_as_one(spark, punctual(pages), responses, warehouse, days=pages, as_known=2)
    after = load_as_one(spark, pages, responses, warehouse)
    return changes(spark, warehouse, before, after)
