"""Possible impacts by year, from the impact lists of the risk responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from closepass.functions import parse_number
from closepass.plans.json_sql import number_sql
from closepass.schemas import RISK_DOCUMENT
from closepass.sources import read_table
from closepass.sources.risk import decode_responses

_DATE = r"^([0-9]{4})-[0-9]{2}-[0-9]{2}(?:\.[0-9]+)?$"
#: The impact list stays text here, so an odd list doesn't make its response unusable.
_WITH_IMPACTS = T.StructType([*RISK_DOCUMENT.fields, T.StructField("data", T.StringType())])


def possible_impacts(responses: DataFrame) -> DataFrame:
    """Each element of the impact list of an asteroid's latest usable response: `id, year, ip, energy`."""
    latest = (
        decode_responses(responses, _WITH_IMPACTS)
        .filter("usable")
        .groupBy(F.col("neo_id").alias("id"))
        .agg(F.max(F.struct("fetched_at", "response_id", F.col("doc.data").alias("impacts"))).alias("last"))
    )
    impact = F.from_json("impact", "date string, ip string, energy string")
    return (
        latest.select("id", F.explode(F.from_json("last.impacts", "array<string>")).alias("impact"))
        .select("id", impact.alias("i"))
        .select(
            "id",
            F.regexp_extract("i.date", _DATE, 1).try_cast("int").alias("year"),
            parse_number("i.ip").alias("ip"),
            parse_number("i.energy").alias("energy"),
        )
        .filter("year is not null")
    )


def outlook_by_year(impacts: DataFrame) -> DataFrame:
    """Impacts, asteroids, the highest probability and the expected energy of each year.

    Impacts fold to one row per year and asteroid first, which makes counting asteroids cheap.
    """
    per_asteroid = impacts.groupBy("year", "id").agg(
        F.count("*").alias("impacts"), F.max("ip").alias("max_ip"), F.sum(F.col("ip") * F.col("energy")).alias("expected_energy")
    )
    return per_asteroid.groupBy("year").agg(
        F.sum("impacts").alias("impacts"),
        F.count("id").alias("asteroids"),
        F.max("max_ip").alias("max_ip"),
        F.sum("expected_energy").alias("expected_energy"),
    )


def impact_outlook_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """What the risk service considers possible in each future year."""
    return outlook_by_year(possible_impacts(read_table(spark, folder, "risk_responses")))


IMPACT_OUTLOOK_BY_YEAR_SQL = f"""
WITH latest AS (
  SELECT neo_id, body::JSON AS doc FROM risk_responses
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body::JSON -> 'summary') = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY neo_id ORDER BY fetched_at DESC, response_id DESC) = 1),
impacts AS (SELECT neo_id, unnest(CAST(doc -> 'data' AS JSON[])) AS i FROM latest WHERE json_type(doc -> 'data') = 'ARRAY'),
typed AS (SELECT neo_id, CAST(left(i ->> 'date', 4) AS INTEGER) AS year,
                 {number_sql("(i ->> 'ip')")} AS ip, {number_sql("(i ->> 'energy')")} AS energy
          FROM impacts WHERE regexp_full_match(i ->> 'date', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([.][0-9]+)?'))
SELECT year, count(*) AS impacts, count(DISTINCT neo_id) AS asteroids, max(ip) AS max_ip, sum(ip * energy) AS expected_energy
FROM typed GROUP BY year
"""
