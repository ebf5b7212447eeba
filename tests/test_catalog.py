from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from closepass.plans.catalog import insert, set_up
from closepass.plans.sql import register_tables
from closepass.schemas import TABLES


def tables(spark, names):
    rows = {name: spark.createDataFrame([], schema) for name, schema in TABLES.items()}
    rows["space_objects"] = spark.createDataFrame(list(enumerate(names)), "id int, name string").withColumn("more", F.lit(1))
    rows["estimated_size"] = spark.createDataFrame([(0, 1.5), (0, 2.5), (9, 1.0)], "id int, estimated_diameter_max_km double")
    return rows


def names_in(session):
    return sorted(r[0] or "" for r in session.sql("SELECT name FROM space_objects").collect())


def test_a_later_session_answers_by_name_and_long_texts_stay_out(spark, tmp_path):
    folder = str(tmp_path)
    fits, long, blank = "é" * 50, "x" * 51, "y" * 50 + " "
    for _ in range(2):
        assert set_up(spark, folder, tables(spark, [fits, long, blank, None, fits]))["space_objects"] == 2
    session = spark.newSession()
    register_tables(session, folder)
    assert names_in(session) == ["", fits, fits]
    assert session.table("space_objects").columns == TABLES["space_objects"].names
    assert session.sql("SELECT * FROM estimated_size_range").count() == 2

    more = spark.createDataFrame([(7, "new"), (8, blank)], "id int, name string")
    with pytest.raises(PySparkException, match="too long"):
        insert(folder, "space_objects", more)
    insert(folder, "space_objects", more.filter("id = 7"))
    register_tables(session, folder)
    assert names_in(session) == ["", "new", fits, fits]


def test_a_table_that_broke_off_is_written_again(spark, tmp_path):
    (tmp_path / "space_objects.parquet").mkdir()
    set_up(spark, str(tmp_path), tables(spark, ["a"]))
    register_tables(spark.newSession(), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "space_objects.parquet")).count() == 1
