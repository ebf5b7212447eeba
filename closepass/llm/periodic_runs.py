"""Finding stretches of text that repeat the same words over and over, and keeping one turn of each.

A run is a longest stretch of words in which words `period` apart are the same. Words are read once,
from left to right. Whenever 2^k words are complete, they become a block with a catcher. Each word read
ends one suffix of 2^k words for every k; a suffix that equals a block that began two to four block lengths
before it shows that part of a square of that period. What successive blocks show merges into runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

#: A run has so many words at least, and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Blocks of the lowest level have 2^3 words; they also stand in for smaller ones, as every run has 24 words.
LOWEST = 3

_MIX = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]


def _pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of joined stretches from the names of their halves."""
    mixed = (left ^ (left >> np.uint64(29))) * _MIX + right
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


class SquareCatchers:
    """Squares in a growing sequence of words, given as numbers.

    Kept are the words, and per level the names of the last stretches of 2^k words, as many as
    a catcher can still need. `longest` bounds the length of a run, and so the levels.
    """

    def __init__(self, longest: int):
        self.words = np.empty(0, dtype=np.int64)
        self.levels = LOWEST
        while 2 * LEAST_PERIODS << (self.levels + 1) <= longest:
            self.levels += 1
        self.names = [np.empty(0, dtype=np.uint64) for _ in range(self.levels + 1)]
        self.first = [0] * (self.levels + 1)
        self.squares: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def append(self, words: np.ndarray) -> None:
        """Read further words and note the squares that they complete."""
        self.words = np.append(self.words, words)
        new = words.astype(np.int64).view(np.uint64)
        for k in range(self.levels + 1):
            start = self.first[k] + len(self.names[k])
            if k:
                half, below, at = 1 << (k - 1), self.names[k - 1], start - self.first[k - 1]
                count = max(0, len(below) - half - at)
                new = _pair_names(below[at : at + count], below[at + half : at + half + count])
            self.names[k] = np.append(self.names[k], new)
            if k >= LOWEST:
                self._compare(k, start)
        for k in range(self.levels + 1):
            # Blocks began up to four of their lengths ago.
            spare = len(self.names[k]) - (5 << k)
            if spare > 0:
                self.names[k], self.first[k] = self.names[k][spare:], self.first[k] + spare

    def _compare(self, k: int, start: int) -> None:
        """Compare suffixes of 2^k words from `start` on with the catcher that waits for them."""
        names, first = self.names[k], self.first[k]
        suffix = np.arange(start, first + len(names))
        for back in (3, 2, 1, 0) if k == LOWEST else (3, 2):
            block = ((suffix >> k) - back) << k
            known = (block >= first) & (block < suffix)
            equal = known.copy()
            equal[known] = names[suffix[known] - first] == names[block[known] - first]
            if equal.any():
                self.squares.append((block[equal], suffix[equal] - block[equal], np.full(equal.sum(), 1 << k)))

    def runs(self) -> list[Run]:
        """All runs so far as (start, length, period), by start, then period."""
        if not self.squares:
            return []
        block, period = self._merged()
        found: dict[tuple[int, int], int] = {}
        i = 0
        while i < len(block):
            p = int(period[i])
            start, end = self._stretch(int(block[i]), p)
            i += 1
            if end - start >= max(LEAST_WORDS, LEAST_PERIODS * p):
                # Periods come in ascending order, so the first one of a stretch is its smallest.
                found.setdefault((start, end), p)
                apart = (block[i:] < start) | (block[i:] + period[i:] >= end) | (period[i:] % p != 0)
                block, period, i = block[i:][apart], period[i:][apart], 0
        return sorted((start, end - start, p) for (start, end), p in found.items())

    def _merged(self) -> tuple[np.ndarray, np.ndarray]:
        """First block and period of each row of blocks that follow one another and repeat at the same distance,
        where it is long enough for a run: words repeat over two periods at least, and these hold so many blocks."""
        block, period, size = (np.concatenate(part) for part in zip(*self.squares))
        order = np.lexsort((block, period))
        block, period, size = block[order], period[order], size[order]
        first = np.flatnonzero(np.append(True, (period[1:] != period[:-1]) | (block[1:] != block[:-1] + size[1:])))
        blocks = np.diff(np.append(first, len(block)))
        enough = first[blocks >= 2 * (period[first] // size[first]) - 1]
        return block[enough], period[enough]

    def _stretch(self, at: int, period: int) -> tuple[int, int]:
        """The longest stretch around a word in which words `period` apart are the same."""
        words, n = self.words, len(self.words) - period
        if words[at] != words[at + period]:
            return at, at
        end, step = at + 1, 64
        while end < n:
            differ = np.flatnonzero(words[end : min(end + step, n)] != words[end + period : min(end + step, n) + period])
            if len(differ):
                end += int(differ[0])
                break
            end, step = min(end + step, n), 2 * step
        start, step = at, 64
        while start > 0:
            low = max(0, start - step)
            differ = np.flatnonzero(words[low:start] != words[low + period : start + period])
            if len(differ):
                start = low + int(differ[-1]) + 1
                break
            start, step = low, 2 * step
        return start, end + period


def runs_of_text(words: list[bytes]) -> list[Run]:
    """The runs of a text, given as its words."""
    if len(words) < LEAST_WORDS:
        return []
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    catchers = SquareCatchers(len(words))
    catchers.append(np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words)))
    return catchers.runs()


def collapsed(words: list[bytes], runs: list[Run]) -> str:
    """The words, joined by one space, without those that a run has after its first period."""
    kept, at = [], 0
    for low, high in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:low]
        at = max(at, high)
    return b" ".join(kept + words[at:]).decode("utf-8", "surrogatepass")


RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


@pandas_udf(T.StructType([T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]))
def find_runs(texts: pd.Series) -> pd.DataFrame:
    """Runs of whole texts, and the texts without their repetitions; a null text counts as empty."""
    rows = []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        runs = runs_of_text(words)
        rows.append(([{"start": s, "length": n, "period": p} for s, n, p in runs], collapsed(words, runs)))
    return pd.DataFrame(rows, columns=["runs", "collapsed"])


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Runs of each text, and the text with one period of each: `id, runs, collapsed`, a row per row of `docs`.

    `runs` lists `start` (number of the first word, from 0), `length` and `period` in words, by start, then period.
    Every run of 24 words and 3 periods or more is found, whatever its period. Null, empty and blank texts
    have no runs and collapse to an empty text. Repeated rows, null ids and further columns change nothing.
    """
    return docs.select(F.col(id_column).alias("id"), find_runs(F.col(text_column)).alias("found")).select("id", "found.*")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of its runs, the one of most periods, and digests of all runs and of the
    collapsed text. Of runs with equally many periods the first counts, then the one of the smaller period."""
    found = periodic_runs(docs)
    # Compared as fractions: a run has more periods than another if its length times the other's period is larger.
    most = F.reduce(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
