from __future__ import annotations

from pyspark.sql import functions as F

from closepass.plans.changes import changed_blocks, changes, reload_changes
from closepass.plans.commits import load_as_one, punctual
from closepass.plans.load import LINEAGE, load_frames
from closepass.sources import read_table

from feed_samples import sample_pages, sample_responses


def test_only_changed_blocks_are_compared(spark, tmp_path):
    warehouse, pages, responses = str(tmp_path), sample_pages(spark), sample_responses(spark)
    first = load_as_one(spark, pages.filter("page_id != 7"), responses.filter("response_id != 2"), warehouse, days=pages)
    same = load_as_one(spark, pages.filter("page_id != 7"), responses.filter("response_id != 2"), warehouse, days=pages)
    assert changed_blocks(spark, warehouse, first, same).count() == 0
    last = load_as_one(spark, pages.filter("page_id != 9"), responses, warehouse, days=pages)
    assert changed_blocks(spark, warehouse, first, last).count() == 9
    found = {(r["table_name"], r["page_id"], r["approach_idx"]): (r["change"], r["changed_columns"]) for r in changes(spark, warehouse, first, last).collect()}
    four = ("space_objects", "estimated_size", "relative_velocity", "miss_distance")
    want = {(t, 7, i): ("added", None) for t in four for i in (0, 1)} | {(t, 9, 0): ("removed", None) for t in four}
    assert found == want | {("sentry_object", 1, 0): ("changed", "energy")}


def test_query_matches_rows_compared_one_by_one(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pages, responses = read_table(spark, folder, "feed_pages"), read_table(spark, folder, "risk_responses")
    want = set()
    later = load_frames(pages, responses)
    early = load_frames(punctual(pages), responses)
    for name in early:
        if name == "sentry_object":
            continue
        old, new = ({tuple(r[c] for c in LINEAGE): r for r in f[name].collect()} for f in (early, later))
        want |= {(name, *key, "added") for key in new.keys() - old.keys()} | {(name, *key, "removed") for key in old.keys() - new.keys()}
    # Risk by day: the latest usable response fetched by the second midnight after it.
    usable = {}
    for day in [r[0] for r in pages.select("feed_date").distinct().collect()]:
        of_day = pages.filter(F.col("feed_date") == F.lit(day))
        known = responses.filter(F.col("fetched_at") <= F.date_add(F.lit(day), 2).cast("timestamp_ntz"))
        if punctual(of_day).filter("body like '%\"is_sentry_object\": true%' or body like '%\"is_sentry_object\":true%'").isEmpty():
            continue
        usable |= {tuple(r[c] for c in LINEAGE): r for r in load_frames(punctual(of_day), known)["sentry_object"].collect()}
    new = {tuple(r[c] for c in LINEAGE): r for r in later["sentry_object"].collect()}
    for key in usable.keys() | new.keys():
        change = "added" if key not in usable else "removed" if key not in new else "changed" if usable[key] != new[key] else None
        want |= {("sentry_object", *key, change)} if change else set()
    got = [(r["table_name"], *(r[c] for c in LINEAGE), r["change"]) for r in reload_changes(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
