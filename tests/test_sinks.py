"""CSV export round trip and the database append order."""

from __future__ import annotations

import datetime as dt

from closepass.schemas import SPACE_OBJECTS, TABLES
from closepass.session import new_run_folder
from closepass.sinks.export import append_to_database, export_csv, read_csv_export


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up rows with awkward text: commas, quotes, a line break, empty text, Unicode.
    rows = [
        (1, "O'Neil, 2001 AB", 20.17, True, False, dt.datetime(2024, 9, 14, 21, 36), "Earth"),
        (1, "O'Neil, 2001 AB", 20.17, True, False, dt.datetime(2024, 9, 14, 21, 36), "Earth"),
        (2, 'Quote "q" and\nline', None, None, None, None, None),
        (3, "", 0.1 + 0.2, False, True, dt.datetime(2023, 1, 1, 0, 0), ""),
        (4, "Zoë Ünïcödé 日本", 1e-300, None, True, dt.datetime(2024, 2, 29, 23, 59), "Mars"),
    ]
    df = spark.createDataFrame(rows, SPACE_OBJECTS)
    folder = new_run_folder(spark, "test-csv")
    paths = export_csv({"space_objects": df}, folder)
    back = read_csv_export(spark, paths["space_objects"], SPACE_OBJECTS)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    header = spark.read.text(paths["space_objects"]).first()[0]
    assert header == ",".join(f.name for f in SPACE_OBJECTS.fields)


def test_database_append_skips_empty_risk_table(spark):
    frames = {name: spark.createDataFrame([], schema) for name, schema in TABLES.items()}
    written = []
    order = append_to_database(frames, lambda frame, table: written.append(table))
    assert order == written == ["space_objects", "estimated_size", "relative_velocity", "miss_distance"]
    frames["sentry_object"] = spark.createDataFrame([(1,) + (None,) * 19], TABLES["sentry_object"])
    assert append_to_database(frames, lambda frame, table: None)[-1] == "sentry_object"
