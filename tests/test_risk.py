"""Risk response decoding, latest summary, misses and change history."""

from __future__ import annotations

import datetime as dt

from closepass.plans.risk import change_history, lookup_misses, merge_latest, response_rejects
from closepass.sources.risk import latest_summaries, summary_rows

from feed_samples import sample_responses


def test_summary_rows_decode_and_stamp_the_request(spark):
    rows = {r.response_id: r for r in summary_rows(sample_responses(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 6]
    assert rows[2].id == 2000002 and rows[2].energy == 1421.0
    assert rows[2].first_obs == dt.date(2020, 1, 3) and rows[2].last_obs == dt.date(2021, 2, 2)
    assert rows[2].pdate == dt.datetime(2024, 1, 27, 5, 26, 54)
    assert (rows[2].n_imp, rows[2].ndop, rows[2].nsat) == (129, 5, 2)
    assert rows[6].energy is None and rows[6].ndop is None
    assert "h" not in summary_rows(sample_responses(spark)).columns


def test_latest_summary_is_order_free(spark):
    responses = sample_responses(spark)
    once = {r.id: r.response_id for r in latest_summaries(summary_rows(responses)).collect()}
    assert once == {2000002: 2, 2000012: 6}
    shuffled = responses.union(responses).orderBy("fetched_at", ascending=False)
    again = {r.id: r.response_id for r in latest_summaries(summary_rows(shuffled)).collect()}
    assert again == once
    cols = ["id", "response_id", "fetched_at", "method", "first_obs", "last_obs", "ip", "n_imp",
            "ndop", "energy", "ps_cum", "ps_max", "ts_max"]
    base = summary_rows(responses).select(*cols)
    merged = merge_latest(merge_latest(None, base.filter("response_id = 2")), base)
    assert {r.id: r.response_id for r in merged.collect()} == once


def test_lookup_misses_and_rejects(spark):
    flagged = spark.createDataFrame(
        [(1, 0, 0, 2000002), (2, 0, 0, 2000010), (3, 0, 0, 2000011), (4, 0, 0, 2000099), (5, 0, 0, 2000099)],
        "page_id long, object_idx int, approach_idx int, id int",
    )
    got = sorted((r.id, r.reason, r.approaches) for r in lookup_misses(flagged, sample_responses(spark)).collect())
    assert got == [(2000010, "no_summary", 1), (2000011, "no_summary", 1), (2000099, "never_fetched", 2)]
    rej = sorted((r.response_id, r.reason) for r in response_rejects(sample_responses(spark)).collect())
    assert rej == [(4, "no_summary"), (5, "bad_json")]


def test_change_history(spark):
    hist = [
        (r.seq, r.response_id, r.energy, r.energy_change)
        for r in change_history(summary_rows(sample_responses(spark))).filter("id = 2000002").orderBy("seq").collect()
    ]
    assert hist == [(1, 1, 10.0, None), (2, 3, 20.0, 10.0), (3, 2, 1421.0, 1401.0)]
