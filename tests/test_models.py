"""Held-out quality of the classifier, the fit against numpy, the clustering, and the
sketch bounds against exact answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from closepass.plans import feed as fq
from closepass.plans import models
from closepass.sources import read_table
from closepass.sources.feed import feed_approaches


def _auc(labels, scores) -> float:
    pos = [s for l, s in zip(labels, scores) if l]
    neg = [s for l, s in zip(labels, scores) if not l]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_hazard_classifier_beats_magnitude_baseline(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    pages = read_table(spark, folder, "feed_pages")
    out = models.hazard_classifier(spark, folder).collect()
    assert all(0.0 <= r.probability <= 1.0 for r in out)
    assert all(r.id % models.HOLDOUT_MODULUS == 0 for r in out)
    examples = {
        r.id: r
        for r in models.hazard_examples(feed_approaches(pages, models._EXAMPLE_COLUMNS)).collect()
    }
    labels = [r.label for r in out]
    model_auc = _auc(labels, [r.probability for r in out])
    mags = [examples[r.id].absolute_magnitude for r in out]
    baseline = _auc(labels, [-(m if m is not None else 99.0) for m in mags])
    assert model_auc >= baseline - 0.02


def test_fit_matches_numpy(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    so = read_table(spark, folder, "space_objects")
    es = read_table(spark, folder, "estimated_size")
    got = models.diameter_magnitude_line(so, es).first()
    pts = (
        so.select("id", "absolute_magnitude").where("absolute_magnitude is not null").distinct()
        .join(es.select("id", "estimated_diameter_max_km").where("estimated_diameter_max_km > 0").distinct(), "id")
        .collect()
    )
    x = np.array([p.absolute_magnitude for p in pts])
    y = np.log10([p.estimated_diameter_max_km for p in pts])
    slope, intercept = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    assert got.points == len(pts)
    assert abs(got.slope - slope) < 1e-9 and abs(got.intercept - intercept) < 1e-9
    assert abs(got.r2 - r2) < 1e-9
    assert got.slope < 0


def test_clusters_assign_each_approach_once(spark, data_dir):
    out = models.approach_clusters(spark, f"{data_dir}/sf0.001")
    rows = out.collect()
    keys = {(r.page_id, r.object_idx, r.approach_idx) for r in rows}
    assert len(keys) == len(rows)
    assert {r.cluster for r in rows} <= set(range(models.CLUSTERS))


def test_distinct_sketch_within_bounds(spark, data_dir):
    pages = read_table(spark, f"{data_dir}/sf0.01", "feed_pages")
    approx = {r.day: (r.approaches, r.distinct_estimate) for r in fq.approx_distinct_per_day(pages).collect()}
    exact = {r.date: (r.approaches, r.distinct_asteroids) for r in fq.daily_counts(pages).collect() if r.date}
    assert approx.keys() == exact.keys()
    for day, (n, est) in approx.items():
        n_exact, d_exact = exact[day]
        assert n == n_exact
        if d_exact <= 100:
            assert est == d_exact
        assert abs(est - d_exact) <= 0.05 * d_exact


def test_quantiles_within_rank_error(spark, data_dir):
    pages = read_table(spark, f"{data_dir}/sf0.01", "feed_pages")
    q = fq.miss_distance_quantiles(pages).collect()
    rows = feed_approaches(pages, ["feed_date", "miss_distance_kilometers"]).where(
        "miss_distance_kilometers is not null"
    ).select(F.trunc("feed_date", "month").alias("m"), "miss_distance_kilometers").collect()
    by_month: dict = {}
    for r in rows:
        by_month.setdefault(r.m, []).append(r.miss_distance_kilometers)
    for r in q:
        values = sorted(by_month[r.month])
        n = len(values)
        assert r.n == n
        for p, v in ((0.5, r.p50_km), (0.9, r.p90_km), (0.99, r.p99_km)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            # Ranks are whole numbers: one rank of rounding on top of the 1% bound.
            target, slack = p * n, 0.01 * n + 1
            assert lo <= target + slack and hi >= target - slack


def test_clusters_tell_separate_groups_apart(spark):
    """Two made-up kinds of approaches far from each other, and one without a speed."""
    rows = [(i, 0, 0, i, 5.0 + i % 3 / 10, 1e4 + i, 0.01) for i in range(40)]
    rows += [(i, 0, 0, i, 40.0 + i % 3 / 10, 5e7 + i, 3.0) for i in range(40, 80)]
    rows += [(99, 0, 0, 99, None, 1e5, 0.1)]
    schema = (
        "page_id long, object_idx int, approach_idx int, id int, relative_velocity_km_per_sec double, "
        "miss_distance_kilometers double, estimated_diameter_max_km double"
    )
    got = {r["page_id"]: r["cluster"] for r in models.encounter_clusters(spark.createDataFrame(rows, schema), k=2).collect()}
    assert len(got) == 81 and got[99] is None
    assert {got[i] for i in range(40)} != {got[i] for i in range(40, 80)}
    assert len({got[i] for i in range(40)}) == len({got[i] for i in range(40, 80)}) == 1
