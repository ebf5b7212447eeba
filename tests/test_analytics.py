"""The loaded-table questions against their reference SQL, ordering, and the bounded
top-k against a brute-force ranking on skewed data."""

from __future__ import annotations

import random

import pytest

from closepass.plans import analytics, models, quality
from closepass.schemas import MISS_DISTANCE, RELATIVE_VELOCITY, SPACE_OBJECTS

from sql_check import same_rows, spark_rows

PAIRS = [
    (analytics.busiest_day, analytics.BUSIEST_DAY_SQL),
    (analytics.closest_approach, analytics.CLOSEST_APPROACH_SQL),
    (analytics.fastest_approach, analytics.FASTEST_APPROACH_SQL),
    (analytics.largest_object, analytics.LARGEST_OBJECT_SQL),
    (analytics.highest_impact_energy, analytics.HIGHEST_IMPACT_ENERGY_SQL),
    (analytics.object_links_view, analytics.OBJECT_LINKS_VIEW_SQL),
    (analytics.size_range_view, analytics.SIZE_RANGE_VIEW_SQL),
    (analytics.closest_top10, analytics.CLOSEST_TOP10_SQL),
    (analytics.fastest_top10, analytics.FASTEST_TOP10_SQL),
    (analytics.largest_top10, analytics.LARGEST_TOP10_SQL),
    (analytics.energy_top10, analytics.ENERGY_TOP10_SQL),
    (quality.load_consistency_check, quality.LOAD_CONSISTENCY_CHECK_SQL),
    (quality.missing_days_report, quality.MISSING_DAYS_REPORT_SQL),
    (quality.retried_day_detection, quality.RETRIED_DAY_DETECTION_SQL),
    (quality.unit_consistency_check, quality.UNIT_CONSISTENCY_CHECK_SQL),
    (quality.sentry_coverage, quality.SENTRY_COVERAGE_SQL),
    (quality.hazard_flag_conflicts, quality.HAZARD_FLAG_CONFLICTS_SQL),
    (quality.typed_conform_check, quality.TYPED_CONFORM_CHECK_SQL),
    (quality.dedupe_loaded_rows, quality.DEDUPE_LOADED_ROWS_SQL),
    (quality.monthly_approach_summary, quality.MONTHLY_APPROACH_SUMMARY_SQL),
    (quality.repeat_visitors, quality.REPEAT_VISITORS_SQL),
    (quality.size_class_distribution, quality.SIZE_CLASS_DISTRIBUTION_SQL),
    (models.diameter_magnitude_fit, models.DIAMETER_MAGNITUDE_FIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_reference_sql(spark, data_dir, scale, query, sql):
    folder = f"{data_dir}/{scale}"
    ok, diff = same_rows(query(spark, folder), folder, sql)
    assert ok, diff


def test_listings_are_ordered(spark, data_dir):
    folder = f"{data_dir}/odd"
    km = [r[1] for r in spark_rows(analytics.closest_approach(spark, folder))]
    nulls = [v for v in km if v is None]
    assert km[: len(nulls)] == nulls
    assert km[len(nulls):] == sorted(km[len(nulls):])
    kmh = [r[2] for r in spark_rows(analytics.fastest_approach(spark, folder))]
    values = [v for v in kmh if v is not None]
    assert kmh[: len(values)] == sorted(values, reverse=True)
    days = spark_rows(analytics.busiest_day(spark, folder))
    counts = [r[1] for r in days]
    assert counts == sorted(counts, reverse=True)


def _skewed_tables(spark, seed: int):
    """A hot id holding a third of the rows, ties in distance, nulls (made-up data)."""
    rnd = random.Random(seed)
    so, md, rv = [], [], []
    for i in range(300):
        oid = 7 if i % 3 == 0 else rnd.randint(1, 40)
        so.append((oid, rnd.choice(["a", "b", None, "c"]), None, None, None, None, None))
        km = rnd.choice([1.0, 2.0, 2.0, 3.5, None, float(rnd.randint(1, 50))])
        md.append((oid, None, rnd.choice([0.5, None, 1.5]), km, None))
        rv.append((oid, rnd.choice([1.0, None, 2.0]), None if i % 17 == 0 else float(rnd.randint(1, 30)), None))
    return (
        spark.createDataFrame(so, SPACE_OBJECTS),
        spark.createDataFrame(md, MISS_DISTANCE),
        spark.createDataFrame(rv, RELATIVE_VELOCITY),
    )


def _brute_top(left, right, key, on_key, order, k=10):
    pairs = []
    for lrow in left:
        for rrow in right:
            if lrow[0] is not None and lrow[0] == rrow[0] and rrow[on_key] is not None:
                pairs.append((lrow, rrow))
    pairs.sort(key=order)
    return pairs[:k]


def _nl(v):
    return (v is None, v if v is not None else 0)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_closest_top10_equals_brute_force(spark, seed):
    so, md, _ = _skewed_tables(spark, seed)
    got = [(r.rank, r.id, r.name, r.miss_distance_kilometers, r.miss_distance_lunar) for r in
           analytics.closest_top(so, md).orderBy("rank").collect()]
    best = _brute_top(
        so.collect(), md.collect(), "km", 3,
        lambda p: (p[1][3], p[0][0], _nl(p[0][1]), _nl(p[1][2])),
    )
    exp = [(i + 1, lr[0], lr[1], rr[3], rr[2]) for i, (lr, rr) in enumerate(best)]
    assert got == exp


@pytest.mark.parametrize("seed", [4, 5])
def test_fastest_top10_equals_brute_force(spark, seed):
    so, _, rv = _skewed_tables(spark, seed)
    got = [(r.rank, r.id, r.name, r.relative_velocity_km_per_sec, r.relative_velocity_km_per_hour) for r in
           analytics.fastest_top(so, rv).orderBy("rank").collect()]
    best = _brute_top(
        so.collect(), rv.collect(), "kmh", 2,
        lambda p: (-p[1][2], p[0][0], _nl(p[0][1]), _nl(p[1][1])),
    )
    exp = [(i + 1, lr[0], lr[1], rr[1], rr[2]) for i, (lr, rr) in enumerate(best)]
    assert got == exp


def test_an_often_seen_asteroid_among_the_largest(spark):
    """Fifty thousand sightings and one size are billions of rows, of which a reader takes some."""
    seen = spark.range(50_000).selectExpr("7 AS id", "'Big' AS name").unionByName(spark.createDataFrame([(8, "Bigger")], "id int, name string"))
    sizes = spark.createDataFrame([(7, 1.0, 2.0), (8, 2.0, 3.0)], "id int, estimated_diameter_min_km double, estimated_diameter_max_km double")
    rows = analytics.largest_listing(seen, sizes)
    assert [r["name"] for r in rows.take(3)] == ["Bigger", "Big", "Big"]
    few = seen.limit(900).filter("id = 7")
    assert analytics.largest_listing(few, sizes).count() == few.count() ** 2 > 10 * analytics.REPEATS_AT_ONCE
