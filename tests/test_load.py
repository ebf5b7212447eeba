"""The daily load, reload and backfill: round trips through written tables in a fresh
folder per test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from closepass.plans import load
from closepass.plans.load import (
    QUARANTINE,
    backfill,
    load_days,
    load_frames,
    read_written,
)
from closepass.schemas import SPACE_OBJECTS, TABLES
from closepass.session import new_run_folder

from feed_samples import DAY, OTHER_DAY, sample_pages, sample_responses


def _keys(df):
    return sorted((r.page_id, r.object_idx, r.approach_idx) for r in df.collect())


EXPECTED_DAY = [(1, 0, 0), (1, 1, 0), (6, 0, 0), (7, 0, 0), (7, 0, 1), (8, 0, 0)]


def test_daily_load_writes_five_tables(spark):
    wh = new_run_folder(spark, "test-load")
    load_days(spark, sample_pages(spark), sample_responses(spark), wh, days=[DAY])
    so = read_written(spark, wh, "space_objects")
    assert _keys(so) == EXPECTED_DAY
    for name in ("estimated_size", "relative_velocity", "miss_distance"):
        assert _keys(read_written(spark, wh, name)) == EXPECTED_DAY
    sentry = read_written(spark, wh, "sentry_object").collect()
    assert [(r.page_id, r.object_idx, r.id, r.energy, r.first_obs) for r in sentry] == [
        (1, 1, 2000002, 1421.0, dt.date(2020, 1, 3))
    ]
    names = {r.id: r.name for r in so.collect()}
    assert names[2000001] == "523630 2009 OG" and names[2000002] == "O'Neil 2001 AB"
    q = spark.read.parquet(f"{wh}/{QUARANTINE}")
    assert sorted(r.reason for r in q.collect()) == ["bad_json", "bad_number", "http_error", "name_too_long", "no_day"]


def test_no_api_key_is_stored(spark):
    wh = new_run_folder(spark, "test-keys")
    load_days(spark, sample_pages(spark), sample_responses(spark), wh, days=[DAY, OTHER_DAY])
    for name in TABLES:
        df = read_written(spark, wh, name)
        text = " ".join(str(r) for r in df.collect())
        assert "TESTKEY" not in text and "api_key" not in text
    rejected = spark.read.parquet(f"{wh}/{QUARANTINE}").filter("body is not null")
    assert rejected.count() > 0
    assert rejected.filter("body rlike 'api_key=(?!REDACTED)'").count() == 0


def test_a_failed_load_is_completed_by_the_next(spark, monkeypatch):
    """One table can't be written at first; after another run all equal a single load."""
    pages, responses = sample_pages(spark), sample_responses(spark)
    nothing = spark.createDataFrame([], SPACE_OBJECTS)
    once, twice = new_run_folder(spark, "test-once"), new_run_folder(spark, "test-twice")
    backfill(spark, pages, responses, nothing, once)

    write = load.overwrite_days

    def failing(frame, folder):
        if folder.endswith("miss_distance"):
            raise OSError("disk full")
        write(frame, folder)

    monkeypatch.setattr(load, "overwrite_days", failing)
    with pytest.raises(OSError):
        backfill(spark, pages, responses, nothing, twice)
    assert not os.path.exists(f"{twice}/space_objects".replace("file:", ""))
    monkeypatch.setattr(load, "overwrite_days", write)
    backfill(spark, pages, responses, nothing, twice)
    for name in TABLES:
        a, b = (read_written(spark, wh, name) for wh in (once, twice))
        assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_reload_equals_one_load_and_clears_an_emptied_day(spark):
    pages, responses = sample_pages(spark), sample_responses(spark)
    wh = new_run_folder(spark, "test-reload")
    load_days(spark, pages, responses, wh, days=[DAY, OTHER_DAY])
    load_days(spark, pages, responses, wh, days=[DAY])
    load_days(spark, pages, responses, wh, days=[DAY])
    so = read_written(spark, wh, "space_objects")
    assert _keys(so.filter(F.col("feed_date") == DAY)) == EXPECTED_DAY
    assert _keys(so.filter(F.col("feed_date") == OTHER_DAY)) == [(9, 0, 0)]
    # The day's pages vanish (say they were withdrawn): a reload must leave the day empty.
    load_days(spark, pages.filter(F.col("feed_date") != DAY), responses, wh, days=[DAY])
    for name in TABLES:
        t = read_written(spark, wh, name)
        assert t.filter(F.col("feed_date") == DAY).count() == 0
    assert _keys(read_written(spark, wh, "space_objects")) == [(9, 0, 0)]


def test_backfill_loads_only_unloaded_days(spark):
    pages, responses = sample_pages(spark), sample_responses(spark)
    # A made-up loaded row marking 2024-09-15 as already loaded.
    loaded = spark.createDataFrame(
        [(1, "x", None, None, None, dt.datetime(2024, 9, 15, 1, 0), "Earth")], SPACE_OBJECTS
    )
    wh = new_run_folder(spark, "test-backfill")
    backfill(spark, pages, responses, loaded, wh)
    so = read_written(spark, wh, "space_objects")
    assert _keys(so) == EXPECTED_DAY
    assert {r.feed_date for r in so.collect()} == {DAY}


def test_sentry_table_skipped_when_empty(spark):
    pages = sample_pages(spark).filter(F.col("page_id") == 6)
    wh = new_run_folder(spark, "test-empty-sentry")
    load_days(spark, pages, sample_responses(spark), wh, days=None, replace=False)
    assert os.path.isdir(f"{wh}/space_objects".replace("file:", ""))
    assert not os.path.exists(f"{wh}/sentry_object".replace("file:", ""))
    load_days(spark, pages, sample_responses(spark), wh, days=[DAY])
    assert not os.path.exists(f"{wh}/sentry_object".replace("file:", ""))


def test_load_frames_are_lazy_projections(spark):
    frames = load_frames(sample_pages(spark), sample_responses(spark))
    assert set(frames) == set(TABLES)
    for name, frame in frames.items():
        declared = [f.name for f in TABLES[name].fields]
        assert frame.columns[-len(declared):] == declared


def test_reload_of_several_days_replaces_each(spark):
    pages, responses = sample_pages(spark), sample_responses(spark)
    wh = new_run_folder(spark, "test-reload-days")
    load_days(spark, pages, responses, wh, days=[DAY, OTHER_DAY])
    # Reload both days from pages of the second day only: the first must end up empty.
    load_days(spark, pages.filter(F.col("feed_date") == OTHER_DAY), responses, wh, days=[DAY, OTHER_DAY])
    for name in TABLES:
        assert read_written(spark, wh, name).filter(F.col("feed_date") == DAY).count() == 0
    assert _keys(read_written(spark, wh, "space_objects")) == [(9, 0, 0)]
    assert read_written(spark, wh, "estimated_size").count() == 1
