"""Exact search for the vectors with the largest inner products.

Vectors are grouped into cells around pivots. For a query q and a cell with pivot p and radius r,
no inner product in the cell exceeds q.p + |q| r. Each query is first solved in its own cell. The
score it reaches there rules out most other cells on clustered data, and only copies for
the remaining cells are made. Copies are made of queries, of which there are fewer than vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass.llm.saved import saved
from closepass.sources.tables import read_table

PIVOTS = 32
#: Vectors and queries that are multiplied at once.
SLICE_VECTORS = 20_000
BLOCK_QUERIES = 2_000

_HITS = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """`id` and `v`, every component turned into floor(1024 x). Vectors that are null, or hold a
    null or non-finite component, are left out."""
    odd = F.exists(vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col(vector_column).isNotNull() & ~odd).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * 1024).cast("double")).alias("v"),
    )


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors count as continued by zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products, by floating point where it is exact."""
    if a.size and b.size and np.abs(a).max() * np.abs(b).max() * a.shape[1] >= 2**53:
        exact = np.vectorize(int, otypes=[object])
        limit = 2**63 - 1
        return np.clip(exact(a) @ exact(b).T, -limit, limit).astype(np.int64)
    return (a @ b.T).astype(np.int64)


def _assign(pivots: np.ndarray):
    squares = (pivots**2).sum(axis=1)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            m = as_matrix(batch["v"], pivots.shape[1])
            cell = (squares - 2 * m @ pivots.T).argmin(axis=1)
            yield batch.assign(cell=cell, distance=np.linalg.norm(m - pivots[cell], axis=1))

    return rows


def _best(width: int, k: int):
    def solve(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        vectors = vectors.sort_values("id")
        ids = vectors["id"].to_numpy()
        out = []
        if len(queries) and len(vectors):
            scores = inner_products(as_matrix(queries["v"], width), as_matrix(vectors["v"], width))
            for query_id, row in zip(queries["id"], scores):
                keep = min(k + int((ids == query_id).sum()), len(row))
                least = np.partition(row, len(row) - keep)[len(row) - keep]
                # Ties at the least score go to smaller ids, which come first.
                above, equal = np.flatnonzero(row > least), np.flatnonzero(row == least)
                found = np.append(above, equal[: keep - len(above)])
                found = found[ids[found] != query_id]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found], "score": row[found]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return solve


def _other_cells(pivots: np.ndarray, radius: np.ndarray):
    """Cells beside its own that can hold a vector as good as a query's worst hit so far."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            m = as_matrix(batch["v"], pivots.shape[1])
            most = m @ pivots.T + np.linalg.norm(m, axis=1)[:, None] * radius[None, :]
            # Rounding must not rule a cell out.
            needed = most * (1 + 1e-9 * np.sign(most)) + 1 >= batch["worst"].to_numpy()[:, None]
            needed[np.arange(len(batch)), batch["cell"]] = False
            query, cell = np.nonzero(needed & (radius >= 0))
            yield batch[["id", "v"]].iloc[query].assign(cell=cell)

    return rows


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The k vectors with the largest inner product for each query: `query_id, rank, vec_id, score`.

    Both tables are `id, v` as from `integer_vectors`. A vector with the query's own id is no
    candidate. Ties go to the smaller id; a query with fewer than k candidates gets them all.
    The driver holds the pivots and a summary per cell, `PIVOTS` rows each.
    """
    width = max(vectors.agg(F.max(F.size("v"))).first()[0] or 1, queries.agg(F.max(F.size("v"))).first()[0] or 1)
    chosen = vectors.groupBy("v").agg(F.min("id").alias("id")).orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()
    if chosen.empty:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = as_matrix(chosen["v"], width)
    schema = "id long, v array<double>, cell int, distance double"
    data = saved(vectors.mapInPandas(_assign(pivots), schema), "cells")
    asked = saved(queries.mapInPandas(_assign(pivots), schema), "queries")
    cells = data.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()
    radius, slices = np.full(len(pivots), -1.0), [1] * len(pivots)
    for c in cells:
        radius[c["cell"]], slices[c["cell"]] = c["radius"], -(-c["n"] // SLICE_VECTORS)
    n_slices = F.get(F.array(*map(F.lit, slices)), "cell")
    blocks = -(-asked.count() // BLOCK_QUERIES) or 1

    def solved(some: DataFrame) -> DataFrame:
        """Hits of queries in the cell given with each, by slices of the cell and blocks of queries."""
        part = ["cell", "slice", "block"]
        left = some.withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1))).withColumn(
            "block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
        )
        right = data.withColumn("slice", F.pmod(F.xxhash64("id"), n_slices).cast("int")).withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        )
        return (
            left.select(*part, "id", "v")
            .groupBy(*part)
            .cogroup(right.select(*part, "id", "v").groupBy(*part))
            .applyInPandas(_best(width, k), _HITS)
        )

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def first_k(hits: DataFrame) -> DataFrame:
        return hits.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)

    near = saved(first_k(solved(asked)), "hits-in-own-cell")
    worst = near.filter(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("worst"))
    open_queries = asked.join(worst, asked["id"] == worst["query_id"], "left").select(
        "id", "v", "cell", F.coalesce("worst", F.lit(float("-inf"))).alias("worst")
    )
    others = saved(open_queries.mapInPandas(_other_cells(pivots, radius), "id long, v array<double>, cell int"), "other-cells")
    return first_k(near.drop("rank").unionByName(solved(others))).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = integer_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return top_inner_products(vectors.filter(F.col("id") % 100 == 0), vectors)
