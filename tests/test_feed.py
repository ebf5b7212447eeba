"""Decoding and flattening landed feed pages, on hand-built dirty pages."""

from __future__ import annotations

import datetime as dt

from closepass.plans.feed import page_summary
from closepass.schemas import FEED_PAGES
from closepass.plans import feed as fq
from closepass.plans.quarantine import quarantine
from closepass.sources.feed import feed_approaches, read_pages

from feed_samples import sample_pages
from plan_tools import plan_text


def _keys(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_approaches_pair_only_with_their_own_object(spark):
    rows = feed_approaches(sample_pages(spark), ["id"])
    assert _keys(rows, "page_id", "object_idx", "approach_idx", "id") == [
        (1, 0, 0, 2000001),
        (1, 1, 0, 2000002),
        (6, 0, 0, 2000007),
        (7, 0, 0, 2000003),
        (7, 0, 1, 2000003),
        (8, 0, 0, 2000005),
        (8, 1, 0, 2000006),
        (9, 0, 0, 2000001),
    ]


def test_approach_values_are_parsed(spark):
    rows = {
        (r.page_id, r.object_idx): r
        for r in feed_approaches(sample_pages(spark)).collect()
    }
    odd = rows[(8, 0)]
    assert odd.absolute_magnitude == 21.5
    assert odd.relative_velocity_km_per_sec is None
    assert odd.relative_velocity_km_per_hour is None
    assert odd.miss_distance_kilometers is None
    assert odd.estimated_diameter_feet_min is None
    assert odd.estimated_diameter_meters_min == 245.0
    assert odd.is_potentially_hazardous_asteroid is None
    assert rows[(1, 1)].miss_distance_kilometers == 1000.5
    assert rows[(1, 1)].close_approach_date == "2024-sep-14 7:5"
    assert rows[(8, 1)].absolute_magnitude is None


def test_pick_and_explode_days(spark):
    pages = sample_pages(spark)
    picked = fq.requested_day_objects(pages)
    assert _keys(picked, "page_id", "object_idx", "id", "approaches") == [
        (1, 0, 2000001, 1),
        (1, 1, 2000002, 1),
        (6, 0, 2000007, 1),
        (7, 0, 2000003, 2),
        (7, 1, 2000004, 0),
        (8, 0, 2000005, 1),
        (8, 1, 2000006, 1),
        (9, 0, 2000001, 1),
    ]
    every = fq.every_day_objects(pages)
    got = _keys(every, "page_id", "day_key", "object_idx", "id", "is_requested")
    assert (4, dt.date(2024, 9, 13), 0, 2000009, False) in got
    assert (6, dt.date(2024, 9, 15), 0, 2000008, False) in got
    assert (6, dt.date(2024, 9, 14), 0, 2000007, True) in got
    assert len(got) == 10


def test_page_summary(spark):
    got = {r.page_id: r for r in fq.page_summary(sample_pages(spark)).collect()}
    assert len(got) == 9
    assert (got[1].is_valid, got[1].day_keys, got[1].objects, got[1].has_error) == (True, 1, 2, False)
    assert (got[2].is_valid, got[2].has_error) == (True, True)
    assert (got[3].is_valid, got[3].day_keys, got[3].objects) == (False, 0, 0)
    assert (got[5].day_keys, got[5].objects) == (1, 0)
    assert (got[6].day_keys, got[6].objects) == (2, 2)


def test_quarantine_reasons(spark):
    rows = quarantine(sample_pages(spark)).collect()
    got = sorted((r.page_id, r.object_idx, r.approach_idx, r.reason) for r in rows)
    assert got == [
        (2, None, None, "http_error"),
        (3, None, None, "bad_json"),
        (4, None, None, "no_day"),
        (8, 0, 0, "bad_number"),
        (8, 1, 0, "name_too_long"),
    ]
    bodies = {r.page_id: r.body for r in rows}
    assert bodies[3] is not None and bodies[3].startswith('{"links"')


def test_conformed_space_objects(spark):
    rows = fq.conformed_space_objects(sample_pages(spark))
    assert rows.columns[:7] == [
        "id", "name", "absolute_magnitude", "is_potentially_hazardous_asteroid",
        "is_sentry_object", "close_approach_date", "orbiting_body",
    ]
    names = sorted(r.name for r in rows.collect())
    assert names == sorted(["523630 2009 OG", "O'Neil 2001 AB", "2020 TW", "2020 TW", "2019 NB", "Zoë x", "523630 2009 OG"])
    t = {r.id: r.close_approach_date for r in rows.collect()}
    assert t[2000002] == dt.datetime(2024, 9, 14, 7, 5)


def test_number_text_audit(spark):
    got = {r.field: (r.quoted, r.bare, r.bad, r.missing) for r in fq.number_text_counts(sample_pages(spark)).collect()}
    assert got["absolute_magnitude_h"] == (1, 6, 0, 1)
    assert got["relative_velocity.kilometers_per_second"] == (7, 0, 1, 0)
    assert got["relative_velocity.kilometers_per_hour"] == (7, 0, 1, 0)
    assert got["miss_distance.kilometers"] == (7, 0, 1, 0)
    assert got["miss_distance.lunar"] == (8, 0, 0, 0)
    assert len(got) == 8


def test_schema_drift(spark):
    got = _keys(fq.schema_drift(sample_pages(spark)), "field", "kind", "objects")
    assert got == [("unknown_field", "unknown", 1)]


def test_second_body_and_links(spark):
    pages = sample_pages(spark)
    other = fq.other_body_or_day(pages).collect()
    assert [(r.page_id, r.approach_idx, r.orbiting_body, r.approach_day) for r in other] == [
        (7, 1, "Mars", dt.date(2024, 10, 1))
    ]
    tags = fq.tagged_urls(pages)
    assert tags.count() == 16
    prefixes = _keys(fq.url_prefixes(pages), "type", "link")
    assert prefixes == [
        ("link_self", "http://neo.example.net/rest/v1/neo/2"),
        ("nasa_url", "https://sbdb.example.org/lookup.html#/?sstr=2000001"),
        ("nasa_url", "https://sbdb.example.org/lookup.html#/?sstr=2000002"),
        ("nasa_url", "https://sbdb.example.org/lookup.html#/?sstr=2000003"),
        ("nasa_url", "https://sbdb.example.org/lookup.html#/?sstr=2000005"),
        ("nasa_url", "https://sbdb.example.org/lookup.html#/?sstr=2000006"),
        ("nasa_url", "https://sbdb.example.org/lookup.html#/?sstr=2000007"),
    ]


def test_day_coverage_and_counts(spark):
    pages = sample_pages(spark)
    cov = {r.feed_date: r for r in fq.day_coverage(pages).collect()}
    d = cov[dt.date(2024, 9, 14)]
    assert (d.pages, d.error_pages, d.bad_pages, d.approaches, d.late_pages) == (8, 1, 1, 7, 0)
    assert cov[dt.date(2024, 9, 15)].late_pages == 1
    counts = {r.date: (r.approaches, r.distinct_asteroids) for r in fq.daily_counts(pages).collect()}
    assert counts[dt.date(2024, 9, 14)] == (5, 5)
    assert counts[None] == (1, 1)
    assert counts[dt.date(2024, 10, 1)] == (1, 1)


def test_redaction_and_requests(spark):
    pages = sample_pages(spark)
    red = fq.redacted_bodies(pages).collect()
    assert len(red) == 9
    assert all("TESTKEY" not in r.body_redacted for r in red)
    assert {r.page_id: r.keys_removed for r in red}[1] == 2
    urls = _keys(fq.request_list(pages), "kind", "url")
    assert ("risk", "https://ssd-api.jpl.nasa.gov/sentry.api?des=2000002") in urls
    assert ("feed", "https://api.nasa.gov/neo/rest/v1/feed?start_date=2024-09-14&end_date=2024-09-14") in urls
    assert all("key" not in u for _, u in urls)
    assert len(urls) == 3


def _exchanges(text):
    return [section for section in text.split("\n\n") if ") Exchange" in section]


def test_split_scan_never_shuffles_json(spark, tmp_path):
    """A finely split scan is decoded where it lies: copies are collapsed after
    flattening, so no exchange carries the JSON body, and each body is decoded once."""
    cores = spark.sparkContext.defaultParallelism
    sample_pages(spark).repartition(cores * 2).write.parquet(str(tmp_path / "feed_pages.parquet"))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
        spark.conf.set("spark.sql.files.openCostInBytes", "1024")
        pages = read_pages(spark, str(tmp_path))
        assert pages.rdd.getNumPartitions() >= cores
        text = plan_text(feed_approaches(pages, ["id", "name"]))
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    exchanges = _exchanges(text)
    assert len(exchanges) == 1
    assert "body" not in exchanges[0]
    assert text.count("from_json(") <= 2


def test_pages_are_spread_on_request_only(spark, tmp_path):
    sample_pages(spark).coalesce(1).write.parquet(str(tmp_path / "feed_pages.parquet"))
    assert not _exchanges(plan_text(read_pages(spark, str(tmp_path))))
    assert len(_exchanges(plan_text(read_pages(spark, str(tmp_path), spread=5)))) == 1


def test_odd_types_cost_a_value_and_not_the_page(spark):
    """The bodies are deliberately malformed for the test."""
    sound = (
        '{"id": "7", "name": "(7 A)", "close_approach_data": [{"close_approach_date_full": "2024-Jan-02 03:04", '
        '"relative_velocity": {"kilometers_per_second": "1.5"}, "miss_distance": {"kilometers": "9"}, "orbiting_body": "Earth"}]}'
    )
    odd = [
        sound.replace('{"kilometers_per_second": "1.5"}', '"n/a"'),
        sound.replace('{"kilometers": "9"}', '"n/a"'),
        sound.replace('"name"', '"estimated_diameter": "n/a", "name"'),
        sound.replace('"name"', '"links": "n/a", "name"'),
    ]
    body = '{"near_earth_objects": {"2024-01-02": [%s], "2024-01-03": null}}' % ", ".join([sound, *odd])
    bodies = [body, body + " and more", body + body, body[:-1], '["a"]']
    day, time = dt.date(2024, 1, 2), dt.datetime(2024, 1, 3)
    pages = spark.createDataFrame([(i, day, i, time, 200, b) for i, b in enumerate(bodies)], FEED_PAGES)
    rows = feed_approaches(pages).collect()
    assert sorted((r["page_id"], r["object_idx"]) for r in rows) == [(0, i) for i in range(5)]
    by_object = {r["object_idx"]: r for r in rows}
    assert [by_object[i]["relative_velocity_km_per_sec"] for i in range(5)] == [1.5, None, 1.5, 1.5, 1.5]
    assert [by_object[i]["miss_distance_kilometers"] for i in range(5)] == [9, 9, None, 9, 9]
    rejects = {(r["page_id"], r["object_idx"]): r["reason"] for r in quarantine(pages).collect()}
    assert rejects == {(0, 1): "bad_number", (0, 2): "bad_number", (0, 3): "bad_number"} | {(i, None): "bad_json" for i in (1, 2, 3, 4)}
    assert page_summary(pages).filter("page_id = 0").first()["objects"] == 5
