from __future__ import annotations

import duckdb

from closepass.plans.sql import questions_in_sql, register_tables


def plain_answers(folder: str) -> set:
    """Each question over the plain join on id."""
    con = duckdb.connect()
    tables = ("space_objects", "miss_distance", "relative_velocity", "estimated_size", "sentry_object")
    for name in tables:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    asked = [
        ("closest_approach", "miss_distance", "miss_distance_kilometers", "ASC"),
        ("fastest_approach", "relative_velocity", "relative_velocity_km_per_hour", "DESC"),
        ("largest_object", "estimated_size", "estimated_diameter_max_km", "DESC"),
        ("highest_impact_energy", "sentry_object", "energy", "DESC"),
    ]
    found = set()
    for question, table, column, order in asked:
        found |= set(
            con.sql(
                f"SELECT DISTINCT '{question}', name, {column} FROM space_objects JOIN {table} USING (id) "
                f"WHERE name IS NOT NULL AND {column} IS NOT NULL AND NOT isnan({column}) "
                f"QUALIFY rank() OVER (ORDER BY {column} {order}) = 1"
            ).fetchall()
        )
    return found | set(
        con.sql(
            "SELECT 'busiest_day', strftime(close_approach_date, '%Y-%m-%d') AS day, count(*)::DOUBLE AS n FROM space_objects "
            "WHERE close_approach_date IS NOT NULL GROUP BY day QUALIFY rank() OVER (ORDER BY n DESC) = 1"
        ).fetchall()
    )


def test_questions_match_plain_joins(spark, data_dir):
    for tables in ("sf0.001", "odd"):
        folder = f"{data_dir}/{tables}"
        rows = [tuple(r) for r in questions_in_sql(spark, folder).collect()]
        assert len(rows) == len(set(rows)) and set(rows) == plain_answers(folder)


def test_any_query_can_use_tables_and_views(spark, data_dir):
    register_tables(spark, f"{data_dir}/sf0.001")
    text = "SELECT count(*) FROM space_objects_links JOIN estimated_size_range USING (id)"
    assert spark.sql(text).first()[0] > 0
