"""Small hand-built feed pages and risk responses covering the dirty cases of landed data.

All names, ids and keys are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from closepass.schemas import FEED_PAGES, RISK_RESPONSES

DAY = dt.date(2024, 9, 14)
OTHER_DAY = dt.date(2024, 9, 15)


def approach(full="2024-Sep-14 21:36", body="Earth", kmps="13.8", kmph="49911.9", km="25135345.1", day="2024-09-14"):
    return {
        "close_approach_date": day,
        "close_approach_date_full": full,
        "epoch_date_close_approach": 1726349760000,
        "relative_velocity": {"kilometers_per_second": kmps, "kilometers_per_hour": kmph, "miles_per_hour": "31013.8"},
        "miss_distance": {"astronomical": "0.168", "lunar": "65.38", "kilometers": km, "miles": "15618379.3"},
        "orbiting_body": body,
    }


def neo(oid, name, approaches, magnitude=20.17, hazardous=False, sentry=False, feet=True, **extra):
    sizes = {
        "kilometers": {"estimated_diameter_min": 0.245, "estimated_diameter_max": 0.549},
        "meters": {"estimated_diameter_min": 245.0, "estimated_diameter_max": 549.0},
        "miles": {"estimated_diameter_min": 0.152, "estimated_diameter_max": 0.341},
    }
    if feet:
        sizes["feet"] = {"estimated_diameter_min": 806.0, "estimated_diameter_max": 1803.0}
    obj = {
        "links": {"self": f"http://neo.example.net/rest/v1/neo/{oid}?api_key=TESTKEY{oid}"},
        "id": str(oid),
        "neo_reference_id": str(oid),
        "name": name,
        "nasa_jpl_url": f"https://sbdb.example.org/lookup.html#/?sstr={oid}",
        "absolute_magnitude_h": magnitude,
        "estimated_diameter": sizes,
        "is_potentially_hazardous_asteroid": hazardous,
        "close_approach_data": approaches,
        "is_sentry_object": sentry,
    }
    if sentry:
        obj["sentry_data"] = f"http://risk.example.org/?des={oid}"
    obj.update(extra)
    return obj


def document(objects_by_day: dict) -> str:
    return json.dumps({"links": {}, "element_count": 1, "near_earth_objects": objects_by_day})


def sample_pages(spark):
    """Pages 1-9; page 1 is landed twice, 2 is refused, 3 truncated, 4 lacks the day,
    5 has an empty list, 6 holds a neighbouring day too, 7 holds an object with two
    approaches and one with none, 8 has odd values, 9 is for another day."""
    at = dt.datetime(2024, 9, 15, 0, 7)
    good = document(
        {
            "2024-09-14": [
                neo(2000001, "523630 (2009 OG)", [approach()], hazardous=True),
                neo(2000002, "O'Neil (2001 AB)", [approach(full="2024-sep-14 7:5", km="1000.5")], sentry=True),
            ]
        }
    )
    two = document(
        {
            "2024-09-14": [
                neo(2000003, "(2020 TW)", [approach(), approach(full="2024-Oct-01 01:00", body="Mars", day="2024-10-01")]),
                neo(2000004, "(2020 NONE)", []),
            ]
        }
    )
    odd = document(
        {
            "2024-09-14": [
                neo(2000005, "Zoë (x)", [approach(kmps="n/a", kmph="", km="12,5")], magnitude="21.5",
                    hazardous=None, feet=False, unknown_field={"a": 1}),
                neo(2000006, "(" + "L" * 60 + ")", [approach(full="2024-Sept-14 25:61")], magnitude=None),
            ]
        }
    )
    neighbour = document(
        {"2024-09-14": [neo(2000007, "(2019 NB)", [approach()])], "2024-09-15": [neo(2000008, "(2019 NC)", [approach(day="2024-09-15")])]}
    )
    rows = [
        (1, DAY, 1, at, 200, good),
        (1, DAY, 1, at, 200, good),
        (2, DAY, 2, at, 429, json.dumps({"error": {"code": 429}})),
        # A deliberately truncated body, made up for the test.
        (3, DAY, 3, at, 200, good[: len(good) // 2]),
        (4, DAY, 4, at, 200, document({"2024-09-13": [neo(2000009, "(x)", [approach()])]})),
        (5, DAY, 5, at, 200, document({"2024-09-14": []})),
        (6, DAY, 6, at, 200, neighbour),
        (7, DAY, 7, at, 200, two),
        (8, DAY, 8, at, 200, odd),
        (9, OTHER_DAY, 1, dt.datetime(2024, 10, 20, 3, 0), 200,
         document({"2024-09-15": [neo(2000001, "523630 (2009 OG)", [approach(day="2024-09-15", full="2024-Sep-15 03:00")])]})),
    ]
    return spark.createDataFrame(rows, FEED_PAGES)


def summary(des, energy="75190", ndop="5", first_obs="2020-01-03", extra=None, drop=()):
    s = {
        "des": des, "method": "IOBS", "pdate": "2024-01-27 05:26:54", "cdate": "2024-01-27 05:26:54",
        "first_obs": first_obs, "last_obs": "2021-02-02.3", "darc": "577", "mass": "2.458e+08",
        "diameter": "0.057", "ip": "4.236e-05", "n_imp": "129", "v_inf": "23.81", "ndop": ndop,
        "energy": energy, "ndel": "4", "ps_cum": "-7.70", "ps_max": "-8.00", "ts_max": "0",
        "v_imp": "26.31", "nsat": "2",
    }
    for k in drop:
        s.pop(k)
    if extra:
        s.update(extra)
    return json.dumps({"signature": {"source": "test"}, "summary": s})


def sample_responses(spark):
    """Responses for id 2000002 (fetched three times, latest wins), one error, one
    truncated, one with NaN energy and an extra key and no ndop."""
    t = dt.datetime
    rows = [
        (1, 2000002, t(2024, 3, 1), summary("999", energy="10")),
        (2, 2000002, t(2024, 5, 1), summary("999", energy="1421", first_obs="2020-01-03.51")),
        (2, 2000002, t(2024, 5, 1), summary("999", energy="1421", first_obs="2020-01-03.51")),
        (3, 2000002, t(2024, 4, 1), summary("999", energy="20")),
        (4, 2000010, t(2024, 4, 1), json.dumps({"error": "not found"})),
        # A deliberately truncated body, made up for the test.
        (5, 2000011, t(2024, 4, 1), summary("2000011")[:40]),
        (6, 2000012, t(2024, 4, 1), summary("2000012", energy="NaN", extra={"h": "19.1"}, drop=("ndop",))),
    ]
    return spark.createDataFrame(rows, RISK_RESPONSES)
