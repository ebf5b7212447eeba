"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per text. The ledger stores a text's measurements and one bit per
failed rule, so policies (sets of rules) can be applied, revised and compared later without
reading any text again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from closepass.sources.tables import read_table

#: Words in the windows whose repeats count.
WINDOW_WORDS = 8

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_letter_words",
    "n_capitals",
    "n_small_letters",
)

#: Name and failure condition over the measurements; a rule's position is its bit. Append new
#: rules at the end and never reuse a position, so that stored ledgers stay readable.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 20,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "capitals": lambda m: 10 * m["n_capitals"] > 3 * (m["n_capitals"] + m["n_small_letters"]),
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"],
    "word_length": lambda m: ~m["word_chars"].between(3 * m["n_words"], 15 * m["n_words"]),
    "few_letters": lambda m: 10 * m["n_letter_words"] < 7 * m["n_words"],
}

#: Rules that reject a text, by version of the policy.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "2024": tuple(RULES),
}
CURRENT = "2024"

_SPACES = b" \t\n\x0b\x0c\r"
_CAPITALS = bytes(range(65, 91))
_SMALL = bytes(range(97, 123))
_ASCII_OTHERS = bytes(b for b in range(128) if b not in _CAPITALS + _SMALL)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_in_repeats(words: list[bytes]) -> int:
    """Words that lie in a window of 8 words found twice or more, overlaps included."""
    if len(words) <= WINDOW_WORDS:
        return 0
    h = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    for reach in (1, 2, 4):
        h = (h[:-reach] ^ (h[:-reach] >> np.uint64(31))) * _MULTIPLIER + h[reach:]
    order = np.argsort(h)
    same = h[order[1:]] == h[order[:-1]]
    if not same.any():
        return 0
    starts = order[np.append(same, False) | np.append(False, same)]
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
        starts + WINDOW_WORDS, minlength=len(words) + 1
    )
    return int((np.cumsum(edges) > 0).sum())


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of `MEASURES`."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(_SPACES)]
    letters = data.translate(None, _ASCII_OTHERS)
    return (
        len(words),
        len(data.translate(None, _SPACES).decode("utf-8", "surrogatepass")),
        len(data) - len(data.translate(None, b"#*$%&|<>")),
        len(lines),
        len(lines) - len(set(lines)),
        words_in_repeats(words),
        sum(1 for w in words if w.translate(None, _ASCII_OTHERS)),
        len(letters) - len(letters.translate(None, _CAPITALS)),
        len(letters) - len(letters.translate(None, _SMALL)),
    )


@pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measure(texts: pd.Series) -> pd.DataFrame:
    """Measurements of whole texts; a null text counts as empty."""
    return pd.DataFrame([measure_text(t) for t in texts], columns=list(MEASURES))


def mask(rules: tuple[str, ...]) -> int:
    """Bits of the named rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def failures(measures: Column) -> Column:
    """One bit per failed rule."""
    return reduce(
        Column.bitwiseOR,
        [F.when(rule(measures), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())],
    ).cast("long")


def quality_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """`id`, the measurements and `failures` (a bit per failed rule), a row per row of `docs`.

    Null and empty texts have no words, so they fail `few_words`. Repeated rows, null ids and
    further columns change nothing.
    """
    measured = docs.select(F.col(id_column).alias("id"), measure(F.col(text_column)).alias("m"))
    return measured.select("id", "m.*", failures(F.col("m")).alias("failures"))


def passes(failures: Column, policy: str = CURRENT) -> Column:
    """Whether no rule of the policy failed."""
    return failures.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str = CURRENT) -> DataFrame:
    """For each rule of a policy, the texts it fails, and those that only it rejects, which
    would be kept without it: `rule, failed, only_this`."""
    active = F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    per_set = ledger.groupBy(active.alias("failed_rules")).agg(F.count("*").alias("n"))
    rules = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[policy]])
    )
    return (
        per_set.select("failed_rules", "n", rules.alias("r"))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(F.col("failed_rules").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("failed_rules") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only_this"),
        )
    )


def keep_good_texts(docs: DataFrame, text_column: str = "text", policy: str = CURRENT) -> DataFrame:
    """The rows of `docs` whose text passes the policy, with all their columns."""
    return docs.filter(passes(failures(measure(F.col(text_column))), policy))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of each document, and whether the current policy keeps it."""
    ledger = quality_ledger(read_table(spark, folder, "documents"))
    return ledger.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(F.col("failures"), "base")).alias("base_failed"),
        passes(F.col("failures")).alias("kept"),
        "failures",
    )
