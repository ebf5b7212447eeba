from __future__ import annotations

import datetime as dt

import pytest

from closepass.plans.current_answers import (
    ANSWERS_KEPT_CURRENT_SQL,
    answers_kept_current,
    current_answers,
    update_answers,
)
from closepass.schemas import FEED_PAGES, RISK_RESPONSES

from feed_samples import approach, document, neo, summary
from sql_check import same_rows


def test_each_day_corrects_the_answers_from_its_own_rows(spark, tmp_path):
    store = str(tmp_path / "answers")
    responses = spark.createDataFrame([(1, 5, dt.datetime(2024, 1, 1), summary("5", energy="12"))], RISK_RESPONSES)

    def load(day: int, *objects) -> None:
        date = dt.date(2024, 9, day)
        rows = [(day, date, 1, dt.datetime(2024, 9, 20), 200, document({str(date): list(objects)}))]
        update_answers(spark.createDataFrame(rows, FEED_PAGES), responses, store)

    def told(question: str) -> dict:
        return {r["feed_date"].day: (r["answer"], r["value"]) for r in current_answers(spark, store).collect() if r["question"] == question}

    load(12, neo(3, "(c)", [approach(km="30", full="2024-Sep-12 01:00")]))
    load(10, neo(1, "b", [approach(km="50", full="2024-Sep-11 01:00")]), neo(2, "a", [approach(km="50", full="2024-Sep-10 01:00")]))
    load(11, neo(5, "e", [approach(km="x", full="2024-Sep-11 02:00")], sentry=True))
    assert told("closest_approach") == {10: ("a", 50), 11: ("a", 50), 12: ("c", 30)}
    assert told("busiest_day") == {10: ("2024-09-10", 1), 11: ("2024-09-11", 2), 12: ("2024-09-11", 2)}
    assert told("highest_impact_energy") == {11: ("e", 12), 12: ("e", 12)}
    # A reload in which the closest approach moved away, and one that leaves a day empty.
    load(12, neo(3, "(c)", [approach(km="70", full="2024-Sep-12 01:00")]))
    load(10)
    assert told("closest_approach") == {12: ("c", 70)}
    assert told("busiest_day") == {11: ("2024-09-11", 1), 12: ("2024-09-11", 1)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    ok, diff = same_rows(answers_kept_current(spark, folder), folder, ANSWERS_KEPT_CURRENT_SQL)
    assert ok, diff
