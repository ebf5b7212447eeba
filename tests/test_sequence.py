"""Skew-safe numbering within groups against a brute-force numbering, with one group
holding a third of the rows spread over many blocks (made-up rows)."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from closepass.operators.sequence import sequence_within_groups


@pytest.mark.parametrize("width", [1000, 20, 1])
def test_sequence_matches_brute_force(spark, width):
    rnd = random.Random(width)
    rows = []
    for i in range(600):
        g = 0 if i % 3 == 0 else rnd.randint(1, 30)
        rows.append((g, rnd.randint(0, 50), i, rnd.choice([None, rnd.random()])))
    df = spark.createDataFrame(rows, "g int, t int, rid int, v double")
    got = {
        r.rid: (r.seq, r.prev_v)
        for r in sequence_within_groups(df, "g", ["t", "rid"], ["v"], F.floor(F.col("t") / width)).collect()
    }
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        for n, r in enumerate(members):
            expected[r[2]] = (n + 1, members[n - 1][3] if n else None)
    assert got == expected


def test_no_row_is_lost_whatever_is_selected(spark):
    """A million rows, a third of them of one id, with a column that the numbering doesn't use."""
    n = 1_000_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("g"),
        F.col("id").alias("t"),
        F.xxhash64("id").alias("v"),
        F.sha2(F.col("id").cast("string"), 256).alias("extra"),
    )
    seq = sequence_within_groups(df, "g", ["t"], ["v"], F.floor(F.col("t") / 10_000))
    for columns in (["g", "seq"], ["seq", "extra"], ["g", "seq", "prev_v"], seq.columns):
        assert seq.select(*columns).agg(F.count("*"), F.sum(F.hash(*columns) * 0)).first()[0] == n
    tops = seq.groupBy("g").agg(F.max("seq").alias("top"), F.count("*").alias("n"), F.countDistinct("seq").alias("d"))
    assert tops.filter("top != n or d != n").count() == 0
