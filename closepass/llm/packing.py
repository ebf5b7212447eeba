"""Packing sequences into batches with little padding.

Sequences in a batch are padded to its longest. Batches form inside length buckets, whose
boundaries minimise the padding over the whole corpus: a dynamic programme over the global
histogram of lengths finds them exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass.llm.saved import saved
from closepass.llm.words import word_count
from closepass.sources.tables import read_table

#: Words in the longest sequence; longer texts continue in further sequences.
MAX_LENGTH = 2048
BUCKETS = 8
#: Words in a batch, padding included.
BATCH_WORDS = 65_536
#: Sequences that one task puts in order.
BLOCK_ROWS = 20_000


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Largest length of each bucket, so that padding every sequence to its bucket's largest
    length costs as little as possible with at most `buckets` buckets.

    `lengths` ascend. `cost[j]` holds the least padded size of the first j lengths; each round
    allows one more bucket, ending at j and starting after some i.
    """
    n = len(lengths)
    if n == 0:
        return []
    before = np.append(0, np.cumsum(counts, dtype=np.float64))
    top = np.append(0, np.asarray(lengths, dtype=np.float64))
    cost = np.append(0.0, np.full(n, np.inf))
    choices = []
    for _ in range(min(buckets, n)):
        padded = cost[:, None] + top[None, :] * (before[None, :] - before[:, None])
        padded[np.tril_indices(n + 1)] = np.inf
        padded[0, 0] = 0.0
        choices.append(padded.argmin(axis=0))
        cost = padded.min(axis=0)
    bounds, end = [], n
    for choice in reversed(choices):
        if end > 0:
            bounds.append(lengths[end - 1])
            end = int(choice[end])
    return bounds[::-1]


def pack_sequences(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_length: int = MAX_LENGTH,
    buckets: int = BUCKETS,
    batch_words: int = BATCH_WORDS,
) -> DataFrame:
    """Assign every word of every text to a sequence, and every sequence to a batch.

    Returns `id, part, first_word, length, bucket, batch`: sequence `part` of a text holds
    `length` words from `first_word` on and is padded to `bucket` words; `batch` numbers the
    batches of a bucket from 0. A batch holds as many sequences as fit into `batch_words`
    (at least one), and only the last of a bucket can hold fewer. Null and empty texts give no
    sequence. Repeated rows are packed as often as they occur. Other columns are ignored.

    The histogram has at most `max_length` rows, whatever the corpus, and is the only thing
    that the driver reads.
    """
    n_parts = F.ceil(F.col("size") / max_length).cast("int")
    sequences = saved(
        docs.select(F.col(id_column).alias("id"), word_count(F.col(text_column)).alias("size"))
        .filter("size > 0")
        .withColumn("part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .withColumn("first_word", F.col("part").cast("long") * max_length)
        .withColumn("length", F.least(F.col("size") - F.col("first_word"), F.lit(max_length)).cast("int"))
        .drop("size"),
        "sequences",
    )
    histogram = sequences.groupBy("length").count().orderBy("length").collect()
    bounds = best_boundaries([r["length"] for r in histogram], [r["count"] for r in histogram], buckets)
    bucket = F.lit(bounds[-1] if bounds else 0)
    for bound in reversed(bounds[:-1]):
        bucket = F.when(F.col("length") <= bound, bound).otherwise(bucket)

    # Sequences of a bucket are numbered within blocks; a count per block says where each begins.
    blocks = -(-sum(r["count"] for r in histogram) // BLOCK_ROWS) or 1
    dealt = sequences.withColumn("bucket", bucket).withColumn(
        "block", F.pmod(F.xxhash64("id", "part"), F.lit(blocks)).cast("int")
    )
    earlier = Window.partitionBy("bucket").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        dealt.groupBy("bucket", "block")
        .count()
        .select("bucket", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin"))
    )
    in_block = Window.partitionBy("bucket", "block").orderBy("id", "part")
    place = F.col("begin") + F.col("place") - 1
    return (
        dealt.withColumn("place", F.row_number().over(in_block))
        .join(begins, ["bucket", "block"])
        .select(
            "id",
            "part",
            "first_word",
            "length",
            "bucket",
            F.floor(place / F.greatest(F.floor(F.lit(batch_words) / F.col("bucket")), F.lit(1))).alias("batch"),
        )
    )


def packed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The batch of every sequence of the documents."""
    return pack_sequences(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
