"""How exceptional each approach was, among all that are known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closepass.operators.dominance import count_as_extreme
from closepass.plans.json_sql import FEED_CTE, number_sql
from closepass.sources.feed import APPROACH_KEY, feed_approaches, read_pages

MEASURES = ["miss_distance_kilometers", "estimated_diameter_max_km"]


def approach_rarity(spark: SparkSession, folder: str) -> DataFrame:
    """For each approach of the feed, how many others came at least as close with an asteroid at least as
    large; 0 for one without equal. Approaches without a readable distance or size are left out."""
    approaches = feed_approaches(read_pages(spark, folder), ["id", *MEASURES])
    rated = count_as_extreme(approaches, *MEASURES, "as_exceptional")
    return rated.select(*APPROACH_KEY, "id", *MEASURES, "as_exceptional")


APPROACH_RARITY_SQL = f"""
WITH {FEED_CTE},
rated AS (SELECT page_id, object_idx, approach_idx, TRY_CAST(obj ->> 'id' AS INTEGER) AS id,
                 {number_sql("(appr -> 'miss_distance' ->> 'kilometers')")} AS km,
                 {number_sql("(obj -> 'estimated_diameter' -> 'kilometers' ->> 'estimated_diameter_max')")} AS size FROM apprs)
SELECT page_id, object_idx, approach_idx, id, km, size,
       (SELECT count(*) - 1 FROM rated o WHERE o.km <= r.km AND o.size >= r.size)
FROM rated r WHERE km IS NOT NULL AND size IS NOT NULL
"""
