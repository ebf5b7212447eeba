"""Preparing a corpus of documents for training, in five stages.

Each stage takes the documents that the one before it kept and returns documents; the last one
returns the batches they are packed into. `run` writes every stage to the cluster's shared folder,
so a stage never computes an earlier one again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.llm.line_templates import drop_recurring_lines
from closepass.llm.mixing import mixed_documents
from closepass.llm.packing import pack_sequences
from closepass.llm.quality_rules import keep_good_texts
from closepass.llm.saved import saved
from closepass.llm.simhash import drop_near_duplicates
from closepass.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the current quality policy keeps."""
    return keep_good_texts(docs)


def boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that recur across them; `n_chars` follows the text."""
    return drop_recurring_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The batch of every sequence of the mixed documents."""
    return pack_sequences(docs).withColumnRenamed("id", "doc_id")


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality", quality),
    ("boilerplate", boilerplate),
    ("near_duplicates", near_duplicates),
    ("mixture", mixture),
    ("batches", batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
