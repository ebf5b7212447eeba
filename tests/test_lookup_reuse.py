"""Risk lookups over several runs. All ids and days are made up for the test."""

from __future__ import annotations

import datetime as dt

from closepass.plans.lookup_reuse import lookups_of, run_lookups
from closepass.schemas import RISK_RESPONSES

from feed_samples import summary

START = dt.date(2024, 1, 1)


def test_answers_are_reused_until_they_are_too_old(spark, tmp_path):
    asked: list[set[int]] = []

    def answer(due):
        ids = {r["id"] for r in due.collect()}
        asked.append(ids)
        rows = [(i, i, dt.datetime(2024, 1, 1), summary(str(i)) if i != 3 else "{}") for i in sorted(ids)]
        return spark.createDataFrame(rows, RISK_RESPONSES)

    def run(number, *wanted):
        rows = [(START + dt.timedelta(days=day), i) for day, i in wanted]
        run_lookups(spark, spark.createDataFrame(rows, "feed_date date, id int"), str(tmp_path), number, answer)

    run(0, (0, 1), (20, 1), (20, 1), (0, 3), (5, 3), (20, 2), (20, None))
    run(1, (40, 1), (60, 1), (40, 2), (49, 2), (40, 3))
    run(1, (40, 1), (60, 1), (40, 2), (49, 2), (40, 3))
    assert asked == [{1, 2, 3}, {1, 3}, {1, 3}]
    found = {((r["feed_date"] - START).days, r["id"]): (r["requested"], r["answer_date"] and (r["answer_date"] - START).days)
             for r in lookups_of(spark, str(tmp_path)).collect()}
    assert found == {
        (0, 1): (True, 0), (20, 1): (False, 0), (40, 1): (True, 40), (60, 1): (False, 40),
        (20, 2): (True, 20), (40, 2): (False, 20), (49, 2): (False, 20),
        (0, 3): (True, None), (5, 3): (True, None), (40, 3): (True, None),
    }
    run(2)
    assert lookups_of(spark, str(tmp_path)).count() == len(found)
