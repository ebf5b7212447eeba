from __future__ import annotations

import json

from pyspark.sql import functions as F

from closepass.plans.feed_schema import objects_with_all_fields, object_type, propose_schema

from feed_samples import DAY, sample_pages


def page(spark, *objects, number=1, body=None):
    text = body if body is not None else json.dumps({"near_earth_objects": {"2024-09-14": list(objects)}})
    return spark.createDataFrame([(number, DAY, text)], "page_id long, feed_date date, body string").select(
        "page_id", "feed_date", F.current_timestamp().alias("fetched_at"), F.lit(200).alias("http_status"), "body"
    )


def proposal(pages):
    return {r[0]: tuple(r)[1:] for r in propose_schema(pages).collect()}


def test_every_path_with_its_types(spark):
    one = page(spark, {"a": 1, "A": "x", "b": [1, 2.5, None], "c": {"d": None}}, {"a": "1", "b": [], "c": {"e": True}})
    broken = page(spark, number=2, body='{"near_earth_objects": {')
    assert proposal(one.union(one).union(broken)) == {
        "a": (2, 0, "integer,string", "string"),
        "A": (1, 0, "string", "string"),
        "b": (2, 0, "list", "list"),
        "b[]": (3, 1, "double,integer", "double"),
        "c": (2, 0, "object", "object"),
        "c.d": (1, 1, "", "string"),
        "c.e": (1, 0, "boolean", "boolean"),
    }
    assert proposal(broken) == {}


def test_objects_keep_fields_that_are_not_declared(spark, tmp_path):
    approach = {"orbiting_body": "Earth", "tilt": {"deg": 3}}
    odd = {"id": "7", "ID": 8, "dotted.key": 1, "mixed": {"x": 1}, "none": {}, "close_approach_data": [approach]}
    pages = page(spark, odd, {"id": "9", "mixed": 2, "close_approach_data": []})
    learnt = object_type(propose_schema(pages))
    objects_with_all_fields(pages, learnt).write.parquet(str(tmp_path / "objects"))
    rows = spark.read.parquet(str(tmp_path / "objects")).orderBy("object_idx").select(F.to_json("undeclared")).collect()
    first = json.loads(rows[0][0])
    assert first["close_approach_data"] == [{"tilt": {"deg": 3}}]
    assert first["ID_2"] == 8 and "id" not in first
    assert first["dotted.key"] == 1 and json.loads(first["mixed"]) == {"x": 1}


def test_sample_pages_are_read_whole(spark):
    pages = sample_pages(spark)
    learnt = object_type(propose_schema(pages))
    extra = objects_with_all_fields(pages, learnt).select(F.to_json("undeclared").alias("j")).filter("j like '%unknown_field%'")
    assert [json.loads(r[0])["unknown_field"] for r in extra.collect() if json.loads(r[0]).get("unknown_field")] == [{"a": 1}]
