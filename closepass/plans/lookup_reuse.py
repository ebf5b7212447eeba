"""Risk lookups that reuse recent answers.

The daily load wants the risk of every flagged asteroid, each day anew. Here the day of an asteroid's last
answer is stored, and it is asked for again only when that answer has become too old.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closepass.plans.feed import flagged_feed_approaches
from closepass.plans.json_sql import FEED_CTE
from closepass.schemas import RISK_RESPONSES
from closepass.session import new_run_folder
from closepass.sources import read_table
from closepass.sources.feed import read_pages
from closepass.sources.risk import decode_responses

#: An answer may be reused while it is less than so many days old.
REUSE_DAYS = 30
ANSWERS = "id int, answer_date date"
LOOKUPS = "feed_date date, id int, requested boolean, answer_date date"


def lookup_schedule(wanted: DataFrame, known: DataFrame, answering: DataFrame, reuse_days: int = REUSE_DAYS) -> DataFrame:
    """For each distinct `feed_date, id` wanted: whether it is `requested`, and the `answer_date` of the answer it uses.

    `known` has the last answer of earlier runs (`id, answer_date`), `answering` the ids that get an answer when
    asked; others are asked every day and use none. An id takes one row of its distinct days, however often it is wanted.
    """

    def is_fresh(day: Column, answer: Column) -> Column:
        return F.coalesce(F.date_diff(day, answer) < reuse_days, F.lit(False))

    days = wanted.filter("id is not null and feed_date is not null").groupBy("id").agg(F.array_sort(F.collect_set("feed_date")).alias("days"))
    per_id = days.join(known.select("id", F.col("answer_date").alias("known")), "id", "left").join(
        answering.select("id", F.lit(True).alias("answers")), "id", "left"
    )
    # Only days of answers are gathered, so the list stays short: they lie `reuse_days` apart.
    answers = F.aggregate(
        "days",
        F.array_compact(F.array("known")),
        lambda dates, day: F.when(is_fresh(day, F.try_element_at(dates, F.lit(-1))) | F.col("answers").isNull(), dates).otherwise(
            F.array_append(dates, day)
        ),
    )
    each = per_id.select("id", "known", answers.alias("dates"), F.explode("days").alias("feed_date"))
    latest = F.array_max(F.filter("dates", lambda date: (date <= F.col("feed_date")) | (date == F.col("known"))))
    used = F.when(is_fresh(F.col("feed_date"), latest), latest)
    reused = used.isNotNull() & ((used < F.col("feed_date")) | used.eqNullSafe(F.col("known")))
    return each.select("feed_date", "id", (~reused).alias("requested"), used.alias("answer_date"))


def known_answers(spark: SparkSession, store: str) -> DataFrame:
    """The day of each asteroid's last answer over all runs of a store."""
    runs = spark.read.schema(ANSWERS).option("recursiveFileLookup", "true").parquet(f"{store}/answers")
    return runs.groupBy("id").agg(F.max("answer_date").alias("answer_date"))


def run_lookups(
    spark: SparkSession, wanted: DataFrame, store: str, run: int, answer: Callable[[DataFrame], DataFrame], reuse_days: int = REUSE_DAYS
) -> None:
    """Look up the risk of the asteroids wanted on the days of one run (`feed_date, id`), which follow those of earlier runs.

    `answer` takes the due ids and gives landed responses. `fetch_risk_responses` does so over the network, and its
    `per_second` holds all requests of the run to one rate. An asteroid that is due on several days of a run is asked for
    once. Responses, lookups and answers are stored per run; a run that is repeated replaces its own.
    """
    spark.createDataFrame([], ANSWERS).write.mode("overwrite").parquet(f"{store}/answers/run={run}")
    known = known_answers(spark, store)
    last = wanted.filter("id is not null").groupBy("id").agg(F.max("feed_date").alias("last"))
    is_due = F.col("answer_date").isNull() | (F.date_diff("last", "answer_date") >= reuse_days)
    due = last.join(known, "id", "left").filter(is_due).select("id")
    responses = f"{store}/responses/run={run}"
    answer(due).write.mode("overwrite").parquet(responses)
    usable = decode_responses(spark.read.schema(RISK_RESPONSES).parquet(responses)).filter("usable")
    answering = usable.select(F.col("neo_id").cast("int").alias("id")).distinct()
    lookups = f"{store}/lookups/run={run}"
    lookup_schedule(wanted, known, answering, reuse_days).write.mode("overwrite").parquet(lookups)
    answered = spark.read.schema(LOOKUPS).parquet(lookups).filter("requested and answer_date is not null")
    answered.groupBy("id").agg(F.max("answer_date").alias("answer_date")).write.mode("overwrite").parquet(f"{store}/answers/run={run}")


def lookups_of(spark: SparkSession, store: str) -> DataFrame:
    """The lookups of all runs of a store."""
    return spark.read.schema(LOOKUPS).option("recursiveFileLookup", "true").parquet(f"{store}/lookups")


def risk_lookup_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Which risk lookups the landed days need when answers are reused, from two runs that share a store. The
    landed responses answer for the risk service."""
    wanted = flagged_feed_approaches(read_pages(spark, folder)).select("feed_date", "id").distinct()
    responses = read_table(spark, folder, "risk_responses")
    store = new_run_folder(spark, "lookups")
    wanted.write.parquet(f"{store}/wanted")
    wanted = spark.read.schema("feed_date date, id int").parquet(f"{store}/wanted")
    middle = wanted.select(F.date_from_unix_date(F.avg(F.unix_date("feed_date")).cast("int"))).first()[0]
    is_early = F.coalesce(F.col("feed_date") <= F.lit(middle), F.lit(False))
    for run, part in enumerate((wanted.filter(is_early), wanted.filter(~is_early))):
        run_lookups(spark, part, store, run, lambda due: responses.join(due, responses["neo_id"] == due["id"], "left_semi"))
    return lookups_of(spark, store)


RISK_LOOKUP_REUSE_SQL = f"""
WITH RECURSIVE {FEED_CTE},
wanted AS (SELECT DISTINCT feed_date AS day, TRY_CAST(obj ->> 'id' AS INTEGER) AS id FROM apprs
           WHERE TRY_CAST(obj ->> 'is_sentry_object' AS BOOLEAN) AND TRY_CAST(obj ->> 'id' AS INTEGER) IS NOT NULL),
answering AS (SELECT DISTINCT neo_id AS id FROM risk_responses
              WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body::JSON -> 'summary') = 'OBJECT'),
asked(id, day) AS (
  SELECT id, min(day) FROM wanted SEMI JOIN answering USING (id) GROUP BY id
  UNION ALL
  SELECT a.id, min(w.day) FROM asked a JOIN wanted w ON w.id = a.id AND w.day >= a.day + 30 GROUP BY a.id, a.day)
SELECT w.day, w.id, coalesce(max(a.day) = w.day, true), max(a.day)
FROM wanted w LEFT JOIN asked a ON a.id = w.id AND a.day <= w.day GROUP BY w.day, w.id
"""
