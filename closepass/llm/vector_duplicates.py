"""Near-duplicate vectors by cosine, compared in tiles with the leading components first.

Vectors of length 1 are turned so that most of what tells them apart lies in the first components
(principal component analysis). The turned vectors are cut into tiles along the first of them. For a
pair of vectors, the product of what is left after some components can't exceed the product of the lengths
of the two rests. So most pairs are settled by few components, and whole tiles by the first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from closepass.llm.components import connected_components
from closepass.llm.saved import saved
from closepass.sources.tables import read_table

THRESHOLD = 0.95
#: Leading components after which a pair may be given up.
STEPS = (8, 16, 32)
#: Vectors of a tile: a task holds two tiles.
TILE = 16_384
#: Small tables are cut into so many tiles too, to be compared in parallel.
LEAST_TILES = 8
#: Rows of one tile that are compared with the other at a time.
ROWS = 512
#: Pairs are looked at one by one once they are so few of all.
FEW = 0.02
#: Rounding must not rule a pair out.
_SLACK = 1e-9


def _units(width: int):
    """Vectors of length 1 and a key of each. Shorter vectors count as continued by zeros."""

    @pandas_udf("key string, unit array<double>")
    def unit_and_key(vectors: pd.Series) -> pd.DataFrame:
        m = np.zeros((len(vectors), width))
        for row, v in zip(m, vectors):
            row[: len(v)] = v
        # Scaled by a power of two first, so that no square overflows or vanishes.
        m = np.ldexp(m, -np.frexp(np.abs(m).max(axis=1, initial=0))[1][:, None])
        m /= np.linalg.norm(m, axis=1)[:, None]
        keys = [xxhash.xxh3_128_hexdigest((row + 0.0).tobytes()) for row in m]
        return pd.DataFrame({"key": keys, "unit": list(m)})

    return unit_and_key


def leading_axes(units: DataFrame, width: int, count: int) -> np.ndarray:
    """The first `count` principal axes of `units`, as columns."""
    n_axes = min(count, width)
    if len(units.head(2)) < 2:
        return np.eye(width)[:, :n_axes]
    fitted = PCA(k=n_axes, inputCol="x", outputCol="y").fit(units.select(array_to_vector("unit").alias("x")))
    return fitted.pc.toArray()


def near_pairs(
    a: np.ndarray, b: np.ndarray, lead_a: np.ndarray, lead_b: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Rows of `a` and `b` with a cosine of at least `threshold`. `lead_a` and `lead_b` hold their leading components."""
    done, so_far = 0, np.zeros((len(a), len(b)))
    alive = np.ones(so_far.shape, dtype=bool)
    for step in STEPS:
        if step > lead_a.shape[1]:
            break
        so_far += lead_a[:, done:step] @ lead_b[:, done:step].T
        rest_a, rest_b = (np.sqrt(np.maximum(0, 1 - (lead[:, :step] ** 2).sum(axis=1))) for lead in (lead_a, lead_b))
        alive = so_far + np.outer(rest_a, rest_b) >= threshold - _SLACK
        done = step
        if np.count_nonzero(alive) <= FEW * alive.size:
            i, j = np.nonzero(alive)
            near = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
            return i[near], j[near]
    return np.nonzero(alive & (a @ b.T >= threshold))


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked nodes `a` and `b` one root, the smallest of either side, in place."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


def _compare_tiles(axes: np.ndarray, threshold: float):
    """Links within a pair of tiles: for each linked vector their number, and one vector it is connected to.
    So a tile of near copies gives as many rows as it has vectors, not as many as it has pairs."""

    def compare(both: pd.DataFrame) -> pd.DataFrame:
        both = both.sort_values("side", kind="stable")
        units, copies = np.stack(both["unit"].to_list()), both["copies"].to_numpy()
        lead = units @ axes
        n_left = int((both["side"] == 0).sum())
        same = n_left == len(both)
        links, root = np.zeros(len(both), dtype=np.int64), np.arange(len(both))
        for at in range(0, n_left, ROWS):
            end = min(at + ROWS, n_left)
            # Within one tile, each pair is seen once: with the vectors from this one on.
            low = at if same else n_left
            for start in range(low, len(both), 8 * ROWS):
                stop = min(start + 8 * ROWS, len(both))
                i, j = near_pairs(units[at:end], units[start:stop], lead[at:end], lead[start:stop], threshold)
                i, j = i + at, j + start
                if same:
                    i, j = i[i < j], j[i < j]
                links += np.bincount(i, copies[j], len(both)).astype(np.int64) + np.bincount(j, copies[i], len(both)).astype(np.int64)
                join_roots(root, i, j)
        linked = np.flatnonzero(links)
        keys = both["key"].to_numpy()
        return pd.DataFrame({"key": keys[linked], "n": links[linked], "linked": keys[root[linked]]})

    return compare


def tile_pairs(low: np.ndarray, high: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """Tiles that can hold a near pair, given the range of the first component in each. Vectors of length 1 with
    such a cosine lie within sqrt(2 - 2 threshold) of each other, in every direction."""
    reach = np.sqrt(max(0.0, 2 - 2 * threshold)) + _SLACK
    gap = np.maximum(low[None, :] - high[:, None], low[:, None] - high[None, :])
    return [(int(a), int(b)) for a, b in np.argwhere(gap <= reach) if a <= b]


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Each row's links and component: `id, n_links, component`.

    Rows are linked if the cosine of their vectors, in double precision, is at least `threshold` (above 0).
    `n_links` counts the other rows linked directly, `component` is the smallest id reachable. Vectors that are
    null, empty or zero, or hold a null or non-finite component, link with nothing. Rows that share an id are rows
    of their own. The driver holds the principal axes and two numbers per tile.
    """
    spark = vectors.sparkSession
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.exists("v", lambda x: x != 0) & ~odd, F.lit(False))
    rows = vectors.select(F.col(id_column).alias("row"), F.col(vector_column).cast("array<double>").alias("v"))
    width = rows.filter(usable).agg(F.max(F.size("v"))).first()[0] or 1
    units = saved(rows.filter(usable).select("row", _units(width)("v").alias("u")).select("row", "u.*"), "unit-vectors")
    # Copies are compared once.
    distinct = saved(
        units.groupBy("key").agg(F.count("*").alias("copies"), F.min("row").alias("first"), F.first("unit").alias("unit")),
        "distinct-vectors",
    )
    axes = leading_axes(distinct, width, STEPS[-1])
    n_tiles = max(LEAST_TILES, -(-distinct.count() // TILE))
    main = F.aggregate(
        F.zip_with("unit", F.lit(axes[:, 0].tolist()), lambda x, axis: x * axis), F.lit(0.0), lambda total, x: total + x
    )
    placed = distinct.withColumn("main", main)
    cuts = sorted(set(placed.approxQuantile("main", [i / n_tiles for i in range(1, n_tiles)], 0.1 / n_tiles)))
    tile = F.size(F.filter(F.lit(cuts).cast("array<double>"), lambda cut: cut < F.col("main")))
    tiled = saved(placed.select("key", "copies", "unit", "main", tile.alias("tile")), "tiled-vectors")
    spans = tiled.groupBy("tile").agg(F.min("main").alias("low"), F.max("main").alias("high")).orderBy("tile").toPandas()
    numbers = spans["tile"].tolist()
    pairs = [
        (numbers[a], numbers[b]) for a, b in tile_pairs(spans["low"].to_numpy(), spans["high"].to_numpy(), threshold)
    ]
    meetings = spark.createDataFrame(pairs, "a int, b int")
    rows_of_a = tiled.withColumnRenamed("tile", "a").join(meetings, "a").withColumn("side", F.lit(0))
    rows_of_b = tiled.withColumnRenamed("tile", "b").join(meetings.filter("a != b"), "b").withColumn("side", F.lit(1))
    found = saved(
        rows_of_a.unionByName(rows_of_b)
        .select("a", "b", "side", "key", "copies", "unit")
        .groupBy("a", "b")
        .applyInPandas(_compare_tiles(axes, threshold), "key string, n long, linked string"),
        "linked-vectors",
    )
    joined = connected_components(found.select(F.col("key").alias("a"), F.col("linked").alias("b")))
    groups = distinct.join(joined, distinct["key"] == joined["node"], "left").select(
        "key", "copies", "first", F.coalesce("component", "key").alias("group")
    )
    links = found.groupBy("key").agg(F.sum("n").alias("n"))
    named = (
        groups.join(groups.groupBy("group").agg(F.min("first").alias("component")), "group")
        .join(links, "key", "left")
        .select("key", "component", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return (
        units.join(named, "key")
        .select(F.col("row").alias("id"), "n_links", "component")
        .unionByName(
            rows.filter(~usable).select(
                F.col("row").alias("id"), F.lit(0).cast("long").alias("n_links"), F.col("row").alias("component")
            )
        )
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-duplicates among all embeddings; the first of each component is kept."""
    found = near_duplicate_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return found.select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )
