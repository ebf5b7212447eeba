"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from closepass.functions import (
    approach_time,
    is_dangerous,
    observation_date,
    parse_flag,
    parse_int,
    parse_number,
    range_text,
    remove_parentheses,
    size_number_text,
    summary_time,
    tsar_bombs,
)
from closepass.functions.urls import (
    api_link,
    api_link_prefix,
    count_api_keys,
    feed_request_url,
    lookup_page_prefix,
    lookup_page_url,
    redact_api_keys,
    risk_request_url,
)


def _one(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_remove_parentheses_keeps_everything_else(spark):
    got = _one(spark, ["523630 (2009 OG)", "(2016 NU55)", " O'Brien (x) ", "Émile ((a))", None], remove_parentheses)
    assert got == ["523630 2009 OG", "2016 NU55", " O'Brien x ", "Émile a", None]


def test_approach_time_accepts_any_case_and_padding(spark):
    got = _one(
        spark,
        ["2023-Apr-06 07:05", "2023-apr-6 7:5", "2024-SEP-04 17:55", "2024-Sep-31 10:00", "junk", "", None, "2024-Sep-04 24:00"],
        approach_time,
    )
    assert got[0] == dt.datetime(2023, 4, 6, 7, 5)
    assert got[1] == dt.datetime(2023, 4, 6, 7, 5)
    assert got[2] == dt.datetime(2024, 9, 4, 17, 55)
    assert got[3:] == [None, None, None, None, None]


def test_approach_time_is_zone_free(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on this day does not exist in New York (clocks jump); the feed has no zone.
        got = _one(spark, ["2024-Mar-10 02:30"], approach_time)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2024, 3, 10, 2, 30)]


def test_observation_and_summary_dates(spark):
    assert _one(spark, ["2020-01-03.51", "2020-01-03", "bad", None], observation_date) == [
        dt.date(2020, 1, 3),
        dt.date(2020, 1, 3),
        None,
        None,
    ]
    assert _one(spark, ["2024-01-27 05:26:54", "2024-1-2 3:4", "x"], summary_time) == [
        dt.datetime(2024, 1, 27, 5, 26, 54),
        dt.datetime(2024, 1, 2, 3, 4),
        None,
    ]


def test_parse_number_rejects_non_numbers(spark):
    got = _one(spark, ["1.5", "n/a", "", "12,5", "NaN", " 3 ", "1e3", None, "4.130e-02"], parse_number)
    assert got == [1.5, None, None, None, None, 3.0, 1000.0, None, 0.0413]


def test_parse_int_and_flag(spark):
    assert _one(spark, ["129", "12.0", "1.5", "", None], parse_int) == [129, 12, None, None, None]
    assert _one(spark, ["true", "false", "True", None, "maybe"], parse_flag) == [True, False, True, None, None]


def test_size_number_text_examples(spark):
    got = _one(
        spark,
        [12.0, 5.281, 12345.67, 1234567.891, 11.804, 0.001, 99999.96, 9999.995, None],
        size_number_text,
        "double",
    )
    assert got == ["12", "5.28", "12345.7", "1234568", "11.8", "0", "100000", "10000", None]


def test_range_text_null_part_nulls_all(spark):
    df = spark.createDataFrame([(5.281, 11.804), (None, 1.0)], "lo double, hi double")
    got = [r[0] for r in df.select(range_text("lo", "hi", "km")).collect()]
    assert got == ["5.28 km - 11.8 km", None]


def test_tsar_bombs_and_danger(spark):
    assert _one(spark, [75190.0, 1421.0, None], tsar_bombs, "double") == [1319.12, 24.93, None]
    assert _one(spark, [True, False, None], is_dangerous, "boolean") == ["True", "False", "True"]


def test_urls(spark):
    row = spark.createDataFrame([(2000433, dt.date(2024, 9, 14))], "id int, d date").select(
        lookup_page_url("id"),
        api_link("id"),
        risk_request_url("id"),
        feed_request_url("d"),
        lookup_page_prefix(lookup_page_url("id")),
        api_link_prefix(api_link("id")),
    ).first()
    assert row[0] == "https://ssd.jpl.nasa.gov/tools/sbdb_lookup.html#/?sstr=2000433"
    assert row[1] == "http://api.nasa.gov/neo/rest/v1/neo/2000433?api_key=DEMO_KEY"
    assert row[2] == "https://ssd-api.jpl.nasa.gov/sentry.api?des=2000433"
    assert row[3] == "https://api.nasa.gov/neo/rest/v1/feed?start_date=2024-09-14&end_date=2024-09-14"
    assert row[4] == "https://ssd.jpl.nasa.gov/tools/sbdb_lookup.html#/?sstr="
    assert row[5] == "http://api.nasa.gov/neo/rest/v1/neo/"


def test_redaction_removes_every_key(spark):
    # Made-up keys for the test.
    texts = [
        '{"self": "http://x/neo/1?api_key=ABC123&x=1", "b": "http://y?api_key=Q9"}',
        "truncated http://x?api_key=ZZZ",
        "no key here",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(redact_api_keys("t").alias("r"), count_api_keys("t").alias("n")).collect()
    assert [r.n for r in rows] == [2, 1, 0]
    for key in ("ABC123", "Q9", "ZZZ"):
        assert all(key not in r.r for r in rows)
    assert rows[0].r == '{"self": "http://x/neo/1?api_key=REDACTED&x=1", "b": "http://y?api_key=REDACTED"}'
