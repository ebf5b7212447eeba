"""The answers to the five questions, kept up to date from summaries per loaded day.

Loading a day stores a few rows about it: how many approaches it adds to each calendar date, and its best
value and name for each other question. Answers are merged from these rows alone, so they never read earlier approaches
again, and loading a day once more replaces its rows and so corrects every answer that it took part in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closepass.functions import approach_time, remove_parentheses
from closepass.plans.commits import punctual
from closepass.plans.json_sql import CLEAN_NAME_SQL, FEED_CTE, number_sql, time_sql
from closepass.plans.load import overwrite_days
from closepass.plans.risk import RISK_CTE
from closepass.schemas import LENGTH_LIMITS
from closepass.session import new_run_folder
from closepass.sources import read_table
from closepass.sources.feed import feed_approaches, read_pages
from closepass.sources.risk import latest_summaries, summary_rows

BUSIEST, CLOSEST = "busiest_day", "closest_approach"
#: Questions answered by the name with the best value, and the column it is in.
BEST_OF = {
    CLOSEST: "miss_distance_kilometers",
    "fastest_approach": "relative_velocity_km_per_hour",
    "largest_object": "estimated_diameter_max_km",
    "highest_impact_energy": "energy",
}
#: Not a question: the number of approaches of a day. It is there for every loaded day, also one without any.
LOADED = "approaches"

SUMMARY = "feed_date date, question string, answer string, value double"


def _order(question: str | Column, value: Column) -> Column:
    """What puts the best value first."""
    is_closest = F.lit(question == CLOSEST) if isinstance(question, str) else question == CLOSEST
    return F.when(is_closest, value).otherwise(-value)


def day_summaries(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """The rows to store for each day of `pages`: `feed_date, question, answer, value`. Of equal values, the first name counts."""
    columns = ["feed_date", "id", "name", "is_sentry_object", "close_approach_date", *list(BEST_OF.values())[:3]]
    name = remove_parentheses("name")
    approaches = (
        feed_approaches(pages, columns)
        .withColumns({"name": name, "date": F.to_date(approach_time("close_approach_date"))})
        .filter(F.coalesce(F.char_length("name") <= LENGTH_LIMITS["name"], F.lit(True)))
    )
    # Approaches of one day, date, name and asteroid fold into one row before they meet the summaries.
    folded = approaches.groupBy("feed_date", "date", "name", F.when(F.col("is_sentry_object"), F.col("id")).alias("id")).agg(
        F.count("*").alias("n"),
        F.min("miss_distance_kilometers").alias("miss_distance_kilometers"),
        F.max("relative_velocity_km_per_hour").alias("relative_velocity_km_per_hour"),
        F.max("estimated_diameter_max_km").alias("estimated_diameter_max_km"),
    )
    latest = latest_summaries(summary_rows(responses, collapse_copies=False).select("id", "response_id", "fetched_at", "energy"))
    rows = folded.join(latest.select("id", "energy"), "id", "left")

    def best(question: str, column: str) -> Column:
        known = F.col("name").isNotNull() & F.col(column).isNotNull()
        return F.min(F.when(known, F.struct(_order(question, F.col(column)).alias("o"), F.col("name").alias("answer"), F.col(column).alias("value"))))

    per_day = rows.groupBy("feed_date").agg(F.sum("n").alias("n"), *[best(q, c).alias(q) for q, c in BEST_OF.items()])
    named = [F.struct(F.lit(q).alias("question"), f"{q}.answer", F.col(f"{q}.value").cast("double").alias("value")) for q in BEST_OF]
    count = F.struct(F.lit(LOADED).alias("question"), F.lit(None).cast("string").alias("answer"), F.coalesce("n", F.lit(0)).cast("double").alias("value"))
    per_date = rows.filter("date is not null").groupBy("feed_date", "date").agg(F.sum("n").cast("double").alias("value"))
    return (
        pages.select("feed_date").distinct().join(per_day, "feed_date", "left")
        .select("feed_date", F.explode(F.array(count, *named)).alias("row"))
        .select("feed_date", "row.*")
        .filter("value is not null")
        .unionByName(per_date.select("feed_date", F.lit(BUSIEST).alias("question"), F.date_format("date", "yyyy-MM-dd").alias("answer"), "value"))
    )


def update_answers(pages: DataFrame, responses: DataFrame, store: str) -> None:
    """Store the summaries of the days of `pages`, in place of those from earlier loads of these days. `pages` holds all
    pages of each such day."""
    overwrite_days(day_summaries(pages, responses), store)


def answers(summaries: DataFrame) -> DataFrame:
    """The answers as of each loaded day that has an approach: `feed_date, question, answer, value`.

    All frames here have a few rows per day. A date's count only grows, so the best of all counts up to a day is the
    best count of that day."""
    growing = Window.partitionBy("question", "answer").orderBy("feed_date")
    counted = summaries.filter(F.col("question") == BUSIEST).withColumn("value", F.sum("value").over(growing))
    values = counted.unionByName(summaries.filter(~F.col("question").isin(BUSIEST, LOADED)))
    best = values.groupBy("feed_date", "question").agg(
        F.min(F.struct(_order(F.col("question"), F.col("value")).alias("o"), "answer", "value")).alias("best")
    )
    days = summaries.filter((F.col("question") == LOADED) & (F.col("value") > 0)).select(
        "feed_date", F.explode(F.array(*map(F.lit, [BUSIEST, *BEST_OF]))).alias("question")
    )
    so_far = Window.partitionBy("question").orderBy("feed_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.join(best, ["feed_date", "question"], "left")
        .withColumn("best", F.min("best").over(so_far))
        .filter("best is not null")
        .select("feed_date", "question", "best.answer", "best.value")
    )


def current_answers(spark: SparkSession, store: str) -> DataFrame:
    """The answers over everything loaded so far, as of each day."""
    return answers(spark.read.schema(SUMMARY).parquet(store))


def answers_kept_current(spark: SparkSession, folder: str) -> DataFrame:
    """Load every day from its punctual pages, then reload the days that got late ones; the answers as of each day."""
    pages, responses = read_pages(spark, folder), read_table(spark, folder, "risk_responses")
    store = f"{new_run_folder(spark, 'answers')}/summaries"
    update_answers(punctual(pages), responses, store)
    late = pages.select("feed_date", "page_id").exceptAll(punctual(pages).select("feed_date", "page_id")).select("feed_date").distinct()
    update_answers(pages.join(late, "feed_date", "left_semi"), responses, store)
    return current_answers(spark, store)


_VALUES = {
    BUSIEST: ("strftime(seen, '%Y-%m-%d')", "1"),
    CLOSEST: ("name", number_sql("(appr -> 'miss_distance' ->> 'kilometers')")),
    "fastest_approach": ("name", number_sql("(appr -> 'relative_velocity' ->> 'kilometers_per_hour')")),
    "largest_object": ("name", number_sql("(obj -> 'estimated_diameter' -> 'kilometers' ->> 'estimated_diameter_max')")),
    "highest_impact_energy": ("name", "CASE WHEN TRY_CAST(obj ->> 'is_sentry_object' AS BOOLEAN) THEN energy END"),
}

# All approaches up to each day, for every day anew.
ANSWERS_KEPT_CURRENT_SQL = f"""
WITH {FEED_CTE}, {RISK_CTE},
a AS (SELECT a.*, {CLEAN_NAME_SQL} AS name, {time_sql("(appr ->> 'close_approach_date_full')")} AS seen, l.energy
      FROM apprs a LEFT JOIN latest l ON l.id = TRY_CAST(obj ->> 'id' AS INTEGER)
      WHERE coalesce(length({CLEAN_NAME_SQL}) <= 50, true)),
v AS ({" UNION ALL ".join(f"SELECT feed_date, '{q}' AS question, {answer} AS answer, CAST({value} AS DOUBLE) AS value FROM a" for q, (answer, value) in _VALUES.items())}),
known AS (SELECT d.feed_date, question, answer,
                 CASE question WHEN '{BUSIEST}' THEN sum(value) WHEN '{CLOSEST}' THEN min(value) ELSE max(value) END AS value
          FROM (SELECT DISTINCT feed_date FROM a) d JOIN v ON v.feed_date <= d.feed_date
          WHERE answer IS NOT NULL AND value IS NOT NULL GROUP BY d.feed_date, question, answer)
SELECT * FROM known
QUALIFY row_number() OVER (PARTITION BY feed_date, question
                           ORDER BY CASE question WHEN '{CLOSEST}' THEN value ELSE -value END, answer) = 1
"""
