"""Near-duplicate detection by SimHash fingerprints of word shingles.

Fingerprints of 8 bytes that differ in at most 4 bits agree in at least 4 byte positions. An
inverted index lists fingerprints by the bytes they hold at chosen triples of positions; the
triples are such that any 4 positions contain one. Pairs meeting there are counted for
agreeing positions, those reaching the guaranteed number are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.llm.components import connected_components
from closepass.llm.saved import saved
from closepass.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Longest list of fingerprints compared at once; longer ones are compared in pairs of parts.
PART = 2048
#: Rows of the index that a task compares at a time, to whole lists.
CHUNK_ROWS = 500_000


def position_triples() -> list[tuple[int, ...]]:
    """Triples of the 8 byte positions, at least one of them inside any 4 positions.

    With the positions in three groups in a circle, a triple is taken if it lies in one group,
    or has two positions in a group and one in the next."""
    group = [0, 0, 0, 1, 1, 1, 2, 2]
    taken = []
    for triple in combinations(range(8), 3):
        n = [sum(group[p] == g for p in triple) for g in range(3)]
        if 3 in n or any(n[g] == 2 and n[(g + 1) % 3] == 1 for g in range(3)):
            taken.append(triple)
    return taken


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: A-Z in lower case, words parted by ASCII white space, shingles of
    `words` words with repeats, hashed by XXH64 with seed 42. A text without words has 0."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = np.append(0, ends[:-1])
    last = ends[words - 1 :] - 1 if len(tokens) >= words else ends[-1:] - 1
    shingle_hash = xxhash.xxh64_intdigest
    hashes = np.array(
        [shingle_hash(joined[a:b], 42) for a, b in zip(starts.tolist(), last.tolist())], dtype=">u8"
    )
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536]
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def _fingerprints(words: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(t, words) for t in batch["text"]], dtype=np.uint64)
            yield batch[["id", "text_key"]].assign(fingerprint=values.view(np.int64))

    return rows


def linked_in_lists(lists: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between values of one list (rows sorted by list), as a forest: enough of them to
    connect whatever is connected, so that a list of near copies gives no more rows than it has."""
    nodes, at = np.unique(values, return_inverse=True)
    root = np.arange(len(nodes))
    start = np.arange(len(values))
    shift = 1
    while len(start := start[start + shift < len(values)]):
        start = start[lists[start] == lists[start + shift]]
        differ = values[start] ^ values[start + shift]
        equal_bytes = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = start[(equal_bytes >= 8 - max_bits) & (np.bitwise_count(differ) <= max_bits)]
        _join(root, at[near], at[near + shift])
        shift += 1
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked nodes the smallest root of either side, until all agree."""
    while len(a):
        ra, rb = root[a], root[b]
        differ = ra != rb
        a, b, ra, rb = a[differ], b[differ], ra[differ], rb[differ]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


def _links(max_bits: int):
    def found(parts: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(parts, ignore_index=True)
        new_list = (rows[["bytes", "low", "high"]].diff() != 0).any(axis=1)
        a, b = linked_in_lists(
            new_list.cumsum().to_numpy(), rows["value"].to_numpy(np.int64).view(np.uint64), max_bits
        )
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= CHUNK_ROWS:
                rows = pd.concat(held, ignore_index=True)
                last = (rows[["bytes", "low", "high"]] == rows[["bytes", "low", "high"]].iloc[-1]).all(axis=1)
                if not last.all():
                    yield found([rows[~last]])
                held = [rows[last]]
        if held:
            yield found(held)

    return rows


def near_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links `a, b` that connect all `value`s (distinct, long) within `max_bits` (up to 4) bits."""
    byte = [F.shiftrightunsigned("value", 8 * p).bitwiseAND(255) for p in range(8)]
    index = values.select(
        "value",
        F.explode(
            F.array(
                *[
                    F.lit(i << 24) + F.shiftleft(byte[p], 16) + F.shiftleft(byte[q], 8) + byte[r]
                    for i, (p, q, r) in enumerate(position_triples())
                ]
            )
        ).alias("bytes"),
    )
    parts = (
        index.groupBy("bytes")
        .count()
        .filter("count > 1")
        .select("bytes", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    )
    # A long list is dealt into parts, and each value goes to every pair that its part is in.
    part = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    lists = (
        index.join(parts, "bytes")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("bytes", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "value")
    )
    keys = ["bytes", "low", "high"]
    return (
        lists.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(_links(max_bits), "a long, b long").distinct()
    )


def near_duplicate_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Each row's fingerprint and the smallest id reachable over fingerprints that differ in at
    most `max_bits` bits (up to 4): `id, text_key, fingerprint, linked, component`.

    Null, empty and blank texts have fingerprint 0 and link like any other. Repeated rows are
    copies. Rows with a null id take part; the component is null where no row of it has an id.
    `linked` tells components apart in any case: it is the smallest fingerprint of each.
    `text_key` is a hash of the text. Other columns are ignored.
    """
    prints = saved(
        docs.select(
            F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text")
        ).mapInPandas(
            _fingerprints(words),
            f"id {docs.schema[id_column].dataType.simpleString()}, text_key long, fingerprint long",
        ),
        "fingerprints",
    )
    first = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    joined = connected_components(near_links(first.select(F.col("fingerprint").alias("value")), max_bits))
    groups = first.join(joined, first["fingerprint"] == joined["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("linked")
    )
    smallest = groups.groupBy("linked").agg(F.min("first_id").alias("component"))
    named = saved(groups.join(smallest, "linked").select("fingerprint", "linked", "component"), "components")
    return prints.join(named, "fingerprint").select("id", "text_key", "fingerprint", "linked", "component")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each component, with all its columns: the one with the smallest id. Rows without
    an id stay only where no row of their component has one."""
    found = near_duplicate_components(docs, id_column, text_column)
    first = (
        found.groupBy("linked")
        .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("first"))
        .select("first.id", "first.text_key")
    )
    # An id can stand for several texts, so rows are told apart by both.
    same = docs[id_column].eqNullSafe(first["id"]) & (F.xxhash64(docs[text_column]) == first["text_key"])
    return docs.join(first, same, "left_semi").dropDuplicates([id_column, text_column])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of each document."""
    found = near_duplicate_components(read_table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
