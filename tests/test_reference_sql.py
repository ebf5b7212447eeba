"""Feed, load and risk queries against reference SQL that reads the landed JSON with
DuckDB, an independent decoder, on the small tables and on the odd copy."""

from __future__ import annotations

import pytest

from closepass.plans import catalog, day_run, feed, feed_schema, late_pages, load, lookup_reuse, lookups, outlook, profiles, quarantine, rarity, risk

from sql_check import same_rows

PAIRS = [
    (feed.explode_approaches, feed.EXPLODE_APPROACHES_SQL),
    (feed.closest_approach_by_approach, feed.CLOSEST_APPROACH_BY_APPROACH_SQL),
    (feed.pick_requested_day, feed.PICK_REQUESTED_DAY_SQL),
    (feed.explode_all_days, feed.EXPLODE_ALL_DAYS_SQL),
    (feed.project_estimated_size, feed.PROJECT_ESTIMATED_SIZE_SQL),
    (feed.project_relative_velocity, feed.PROJECT_RELATIVE_VELOCITY_SQL),
    (feed.project_miss_distance, feed.PROJECT_MISS_DISTANCE_SQL),
    (feed.filter_sentry_flagged, feed.FILTER_SENTRY_FLAGGED_SQL),
    (feed.conform_space_objects, feed.CONFORM_SPACE_OBJECTS_SQL),
    (feed.tag_url_columns, feed.TAG_URL_COLUMNS_SQL),
    (feed.legacy_links_table, feed.LEGACY_LINKS_TABLE_SQL),
    (feed.approach_time_parse, feed.APPROACH_TIME_PARSE_SQL),
    (feed.name_clean, feed.NAME_CLEAN_SQL),
    (feed.second_body_approaches, feed.SECOND_BODY_APPROACHES_SQL),
    (feed.feed_daily_counts, feed.FEED_DAILY_COUNTS_SQL),
    (feed.daily_speed_distance_stats, feed.DAILY_SPEED_DISTANCE_STATS_SQL),
    (feed.parse_feed_bodies, feed.PARSE_FEED_BODIES_SQL),
    (feed.feed_day_coverage, feed.FEED_DAY_COVERAGE_SQL),
    (feed.secret_redaction, feed.SECRET_REDACTION_SQL),
    (feed.request_urls, feed.REQUEST_URLS_SQL),
    (feed.number_text_audit, feed.NUMBER_TEXT_AUDIT_SQL),
    (feed.schema_drift_report, feed.SCHEMA_DRIFT_REPORT_SQL),
    (feed_schema.feed_schema_proposal, feed_schema.FEED_SCHEMA_PROPOSAL_SQL),
    (lookup_reuse.risk_lookup_reuse, lookup_reuse.RISK_LOOKUP_REUSE_SQL),
    (rarity.approach_rarity, rarity.APPROACH_RARITY_SQL),
    (catalog.lasting_catalog, catalog.LASTING_CATALOG_SQL),
    (feed.feed_quarantine, quarantine.FEED_QUARANTINE_SQL),
    (load.daily_feed_load, load.DAILY_FEED_LOAD_SQL),
    (load.day_reload, load.DAY_RELOAD_SQL),
    (load.feed_backfill, load.FEED_BACKFILL_SQL),
    (risk.parse_risk_responses, risk.PARSE_RISK_RESPONSES_SQL),
    (risk.observation_date_clean, risk.OBSERVATION_DATE_CLEAN_SQL),
    (risk.latest_risk_summary, risk.LATEST_RISK_SUMMARY_SQL),
    (risk.risk_change_history, risk.RISK_CHANGE_HISTORY_SQL),
    (risk.risk_response_rejects, risk.RISK_RESPONSE_REJECTS_SQL),
    (risk.risk_enrichment, risk.RISK_ENRICHMENT_SQL),
    (risk.risk_lookup_misses, risk.RISK_LOOKUP_MISSES_SQL),
    (profiles.asteroid_profiles, profiles.ASTEROID_PROFILES_SQL),
    (outlook.impact_outlook_by_year, outlook.IMPACT_OUTLOOK_BY_YEAR_SQL),
    (lookups.risk_lookup_outcomes, lookups.RISK_LOOKUP_OUTCOMES_SQL),
    (late_pages.late_page_merge, late_pages.LATE_PAGE_MERGE_SQL),
    (day_run.fetch_and_load_day, day_run.FETCH_AND_LOAD_DAY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_query_matches_reference_sql(spark, data_dir, scale, query, sql):
    folder = f"{data_dir}/{scale}"
    ok, diff = same_rows(query(spark, folder), folder, sql)
    assert ok, diff
