from __future__ import annotations

import random

from closepass.operators.ranking import with_rank
from closepass.plans.listings import approach_grain_listings


def ranks(values: list, descending: bool = False) -> list:
    sign = -1 if descending else 1
    return [None if v is None else 1 + sum(w is not None and sign * w < sign * v for w in values) for v in values]


def test_rank_matches_brute_force(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 7.0, float(rng.randint(0, 90)), rng.random()]) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(values)), "i int, v double")
    for descending in (False, True):
        got = {r["i"]: r["r"] for r in with_rank(df, "v", "r", descending, blocks=8).collect()}
        assert [got[i] for i in range(500)] == ranks(values, descending)
    assert with_rank(df.limit(0), "v", "r").count() == 0


def test_each_approach_is_listed_once_with_its_ranks(spark, data_dir):
    rows = approach_grain_listings(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == len({(r["page_id"], r["object_idx"], r["approach_idx"]) for r in rows}) > 0
    assert [r["closest_rank"] for r in rows] == ranks([r["miss_distance_kilometers"] for r in rows])
    assert [r["fastest_rank"] for r in rows] == ranks([r["relative_velocity_km_per_hour"] for r in rows], True)
