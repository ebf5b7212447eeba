from __future__ import annotations

import random

import pytest

from closepass.operators import dominance


@pytest.mark.parametrize("factor", [64, 1])
def test_counts_equal_those_over_all_pairs(spark, monkeypatch, factor):
    # With the smaller factor, 300 rows already need many strips.
    monkeypatch.setattr(dominance, "STRIP_FACTOR", factor)
    draw = random.Random(5)
    # A third of the rows share one size, and many share both values.
    rows = [(i, float(draw.randrange(40)), 7.0 if i % 3 == 0 else draw.random() * 14 // 0.5) for i in range(300)]
    odd = [(300, None, 1.0), (301, 1.0, None), (302, float("nan"), 1.0), (303, 1.0, float("nan")), (304, -1.0, float("inf"))]
    table = spark.createDataFrame(rows + odd, "key int, low double, high double")
    found = {r["key"]: r["others"] for r in dominance.count_as_extreme(table, "low", "high", "others").collect()}
    valid = rows + odd[-1:]
    assert found == {k: sum(a <= low and b >= high for _, a, b in valid) - 1 for k, low, high in valid}


def test_no_rows(spark):
    empty = spark.createDataFrame([], "low double, high double")
    assert dominance.count_as_extreme(empty, "low", "high", "others").collect() == []
