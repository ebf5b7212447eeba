from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from closepass.plans.commits import (
    ALL_TABLES_COMMIT_SQL,
    all_tables_commit,
    latest_version,
    load_as_one,
    read_committed,
)
from closepass.schemas import TABLES

from feed_samples import DAY, sample_pages, sample_responses
from sql_check import same_rows


def counts(spark, warehouse, version=None) -> dict[str, int]:
    return {name: read_committed(spark, warehouse, name, version).filter(F.col("feed_date") == DAY).count() for name in TABLES}


@pytest.mark.parametrize("table", TABLES)
def test_a_broken_load_shows_in_no_table(spark, tmp_path, table):
    warehouse, pages, responses = str(tmp_path), sample_pages(spark), sample_responses(spark)
    assert counts(spark, warehouse) == dict.fromkeys(TABLES, 0)
    load_as_one(spark, pages.filter("page_id = 1"), responses, warehouse, days=pages)
    before = counts(spark, warehouse)
    assert before == dict.fromkeys(TABLES, 2) | {"sentry_object": 1}

    def fail(name: str) -> None:
        if name == table:
            raise RuntimeError("the cluster went away")

    with pytest.raises(RuntimeError):
        load_as_one(spark, pages, responses, warehouse, before_table=fail)
    assert counts(spark, warehouse) == before and latest_version(spark, warehouse) == 1


def test_commits_replace_days_and_stay_readable(spark, tmp_path):
    warehouse, pages, responses = str(tmp_path), sample_pages(spark), sample_responses(spark)
    load_as_one(spark, pages, responses, warehouse)
    full = counts(spark, warehouse)
    others = read_committed(spark, warehouse, "space_objects").filter(F.col("feed_date") != DAY).count()
    # The day becomes empty; the other day isn't touched.
    only = pages.filter(F.col("feed_date") == DAY)
    assert load_as_one(spark, only.filter("page_id = 5"), responses, warehouse) == 2
    assert counts(spark, warehouse) == dict.fromkeys(TABLES, 0)
    assert read_committed(spark, warehouse, "space_objects").count() == others > 0
    assert counts(spark, warehouse, version=1) == full and full["space_objects"] > 2


def test_rehearsal_matches_reference_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    ok, diff = same_rows(all_tables_commit(spark, folder), folder, ALL_TABLES_COMMIT_SQL)
    assert ok, diff
