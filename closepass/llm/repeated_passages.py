"""Removing byte strings that occur more than once in a corpus.

A suffix array over a whole corpus would need one machine to hold it. Here each window of
`min_bytes` bytes is assigned to its *anchor*: the gram in it with the smallest hash. Equal
windows have equal anchors, so one suffix array per anchor finds every repeat.

1. Consecutive windows with the same anchor form a segment. Anchors seen once are done.
2. Equal segments fold into one row with a count: all windows of a segment seen twice repeat.
3. Anchors with differing segments get a suffix array over these (`suffixes`), which shows
   the windows they share. Anchors with very many differing segments compare digests of
   their windows instead, so that no anchor has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.llm.saved import saved
from closepass.llm.suffixes import repeated_starts
from closepass.sources.tables import read_table

#: Starts whose windows are examined at a time, which bounds memory for very long texts.
STRETCH = 1 << 20
#: Bytes of segments that one suffix array covers, unless a single anchor has more.
BLOCK_BYTES = 1_000_000
#: An anchor with more differing segments than this compares digests of windows.
MOST_SEGMENTS = 2_000

_BYTE_CODES = np.random.default_rng(32).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0x00000000FFFFFFFF)


def gram_width(min_bytes: int) -> int:
    """Bytes in an anchor: the largest power of two up to a third of a window. Wider ones
    are shared less often by differing passages, but change more often along a text."""
    return 1 << max(min_bytes // 3, 1).bit_length() - 1


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash of the `width` bytes from each position on, by joining halves."""
    h, reach, power = _BYTE_CODES[data], 1, _BASE
    while reach < width:
        h = h[:-reach] * np.uint64(power) + h[reach:]
        reach, power = reach * 2, power * power % 2**64
    h ^= h >> np.uint64(32)
    return h * np.uint64(_BASE)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of `width` values from each position on."""
    low, reach = values, 1
    while reach * 2 <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def segments(text: bytes, min_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash of the anchor, first and last start of each segment of a text, by stretches."""
    gram = gram_width(min_bytes)
    for base in range(0, len(text) - min_bytes + 1, STRETCH):
        data = np.frombuffer(text, np.uint8, min(STRETCH + min_bytes - 1, len(text) - base), base)
        hashes = gram_hashes(data, gram)
        # Position in the low half: of equal hashes the leftmost wins, in every copy.
        ranked = (hashes & _HIGH) | np.arange(len(hashes), dtype=np.uint64)
        anchors = window_minima(ranked, min_bytes - gram + 1) & _LOW
        last = np.flatnonzero(np.append(anchors[1:] != anchors[:-1], True))
        first = np.append(0, last[:-1] + 1)
        yield hashes[anchors[last].astype(np.int64)].view(np.int64), first + base, last + base


def _segment_rows(min_bytes: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for id_key, text_key, text in zip(batch["id_key"], batch["text_key"], batch["text"]):
                for anchor, first, last in segments(text, min_bytes):
                    digest = np.fromiter(
                        (
                            xxhash.xxh3_64_intdigest(text[a : b + min_bytes])
                            for a, b in zip(first.tolist(), last.tolist())
                        ),
                        dtype=np.uint64,
                        count=len(first),
                    )
                    parts.append((id_key, text_key, anchor, digest.view(np.int64), first, last))
            if parts:
                sizes = [len(p[2]) for p in parts]
                yield pd.DataFrame(
                    {
                        "id_key": np.repeat([p[0] for p in parts], sizes),
                        "text_key": np.repeat([p[1] for p in parts], sizes),
                    }
                    | {
                        name: np.concatenate([p[i] for p in parts])
                        for i, name in enumerate(("anchor", "digest", "first", "last"), 2)
                    }
                )

    return rows


def _cut_segments(min_bytes: int):
    """From texts with their wanted segments, the bytes of each segment."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [
                (id_key, text_key, s["anchor"], s["first"], text[s["first"] : s["last"] + min_bytes], s["many"], s["dense"])
                for id_key, text_key, text, wanted in zip(
                    batch["id_key"], batch["text_key"], batch["text"], batch["wanted"]
                )
                for s in wanted
            ]
            yield pd.DataFrame(
                out, columns=["id_key", "text_key", "anchor", "first", "bytes", "many", "dense"]
            )

    return rows


def _shared_in_block(rows: list[tuple], min_bytes: int) -> list[tuple]:
    """Runs of repeated starts among the segments of a few anchors, for segments seen once."""
    # 0xFF is in no UTF-8 text, so no window reaches over the end of its segment.
    text = b"".join(r[4] + b"\xff" for r in rows)
    offsets = np.cumsum([0] + [len(r[4]) + 1 for r in rows])[:-1]
    wanted = np.concatenate(
        [o + np.arange(len(r[4]) - min_bytes + 1) for o, r in zip(offsets, rows)]
    )
    found = repeated_starts(text, wanted, min_bytes)
    owner = np.searchsorted(offsets, found, side="right") - 1
    breaks = np.flatnonzero((np.diff(found) != 1) | (np.diff(owner) != 0)) + 1
    out = []
    for run in np.split(np.arange(len(found)), breaks) if len(found) else []:
        id_key, text_key, _, first, _, many, _ = rows[owner[run[0]]]
        if not many:
            at = int(first - offsets[owner[run[0]]])
            out.append((id_key, text_key, int(found[run[0]]) + at, int(found[run[-1]]) + at))
    return out


def _shared_windows(min_bytes: int):
    """Suffix arrays over rows sorted by anchor, a block of whole anchors at a time."""
    names = ["id_key", "text_key", "first", "last"]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block: list[tuple] = []
        size = 0
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False, name=None):
                if size >= BLOCK_BYTES and row[2] != block[-1][2]:
                    out += _shared_in_block(block, min_bytes)
                    block, size = [], 0
                block.append(row)
                size += len(row[4])
            yield pd.DataFrame(out, columns=names)
        if block:
            yield pd.DataFrame(_shared_in_block(block, min_bytes), columns=names)

    return rows


def _window_digests(min_bytes: int):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for id_key, text_key, _, first, text, many, _ in batch.itertuples(index=False, name=None):
                n = len(text) - min_bytes + 1
                yield pd.DataFrame(
                    {
                        "id_key": id_key,
                        "text_key": text_key,
                        "first": first + np.arange(n),
                        "many": many,
                        "window": [xxhash.xxh3_128_digest(text[i : i + min_bytes]) for i in range(n)],
                    }
                )

    return rows


def _without_spans(min_bytes: int):
    """Merge the removed spans of each text and join what remains."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, kept = [], []
            for text, runs in zip(batch["text"], batch["runs"]):
                merged: list[list[int]] = []
                for first, last in sorted((r["first"], r["last"]) for r in runs) if runs is not None else ():
                    if merged and first <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], last + min_bytes)
                    else:
                        merged.append([first, last + min_bytes])
                edges = [0, *(x for span in merged for x in span), len(text)]
                spans.append([{"start": a, "end": b} for a, b in merged])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["text"].map(len), "removed": spans, "kept": kept})

    return rows


def repeated_runs(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Runs of starts (`first` to `last`) whose windows of `min_bytes` bytes also start
    elsewhere, for texts given as `id_key, text_key, text` (binary)."""
    keys = ["id_key", "text_key"]
    found = saved(
        texts.filter(F.length("text") >= min_bytes).mapInPandas(
            _segment_rows(min_bytes),
            "id_key long, text_key long, anchor long, digest long, first long, last long",
        ),
        "segments",
    )
    anchors = saved(
        found.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
        .filter("n > 1")
        .select("anchor", (F.col("low") != F.col("high")).alias("differ")),
        "anchors",
    )
    again = saved(found.join(anchors, "anchor"), "segments-again")
    kinds = saved(
        again.groupBy("anchor", "digest", "differ").agg(
            (F.count("*") > 1).alias("many"), F.min(F.struct(*keys, "first", "last")).alias("one")
        ),
        "segment-kinds",
    )
    whole = again.join(kinds.filter("many").select("anchor", "digest"), ["anchor", "digest"])

    dense = kinds.filter("differ").groupBy("anchor").agg((F.count("*") > MOST_SEGMENTS).alias("dense"))
    wanted = (
        kinds.filter("differ")
        .join(dense, "anchor")
        .groupBy(*[F.col(f"one.{k}").alias(k) for k in keys])
        .agg(F.collect_list(F.struct("anchor", "one.first", "one.last", "many", "dense")).alias("wanted"))
    )
    cut = saved(
        texts.join(wanted, keys).mapInPandas(
            _cut_segments(min_bytes),
            "id_key long, text_key long, anchor long, first long, bytes binary, many boolean, dense boolean",
        ),
        "segment-bytes",
    )
    shared = (
        cut.filter("not dense")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(_shared_windows(min_bytes), "id_key long, text_key long, first long, last long")
    )
    windows = saved(
        cut.filter("dense").mapInPandas(
            _window_digests(min_bytes),
            "id_key long, text_key long, first long, many boolean, window binary",
        ),
        "windows",
    )
    repeated = windows.groupBy("window").count().filter("count > 1")
    single = (
        windows.filter("not many")
        .join(repeated, "window")
        .select(*keys, "first", F.col("first").alias("last"))
    )
    columns = [*keys, "first", "last"]
    return whole.select(columns).unionByName(shared).unionByName(single)


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_bytes: int = 400
) -> DataFrame:
    """Each text without the bytes covered by a string of `min_bytes` bytes that also starts
    anywhere else, in the same text or another; overlapping occurrences count.

    Returns `id, n_bytes, removed` (array of start and end) and `kept` (the remaining bytes,
    which can begin or end inside a character), a row per row of `docs`. A null text counts
    as empty. Texts of repeated rows are copies of each other, so they are removed when long
    enough. Null and repeated ids keep their rows apart by text. Other columns are ignored.
    """
    texts = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"),
    ).select("id", F.xxhash64("id").alias("id_key"), F.xxhash64("text").alias("text_key"), "text")
    keys = ["id_key", "text_key"]
    runs = (
        repeated_runs(texts, min_bytes)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    )
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.join(runs, keys, "left").mapInPandas(
        _without_spans(min_bytes),
        f"id {id_type}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary",
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats in strings of 400 bytes, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        (
            F.col("n_bytes") - F.octet_length("kept")
        ).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
