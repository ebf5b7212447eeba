from __future__ import annotations

from closepass.plans.late_pages import merge_late_pages
from closepass.plans.load import read_if_written
from closepass.schemas import SPACE_OBJECTS

from feed_samples import sample_pages, sample_responses


def test_merging_again_adds_nothing(spark, tmp_path):
    pages, responses = sample_pages(spark), sample_responses(spark)
    loaded = spark.createDataFrame([], SPACE_OBJECTS)
    folder = str(tmp_path / "tables")
    merge_late_pages(pages, responses, loaded, folder)
    # No day is loaded, so there is none to complete.
    assert read_if_written(spark, folder, "space_objects").count() == 0

    loaded = spark.sql(
        "SELECT 2000001 AS id, '2009 OG' AS name, 1.0D AS absolute_magnitude, true AS is_potentially_hazardous_asteroid, "
        "false AS is_sentry_object, TIMESTAMP_NTZ '2024-09-14 21:36:00' AS close_approach_date, 'Earth' AS orbiting_body"
    )
    for _ in range(2):
        merge_late_pages(pages, responses, loaded, folder)
        ids = [r["id"] for r in read_if_written(spark, folder, "space_objects").orderBy("id", "approach_idx").collect()]
        assert ids == [2000002, 2000003, 2000003, 2000005, 2000007]
        for table in ("estimated_size", "relative_velocity", "miss_distance"):
            assert read_if_written(spark, folder, table).count() == len(ids)
        assert [r["id"] for r in read_if_written(spark, folder, "sentry_object").collect()] == [2000002]
