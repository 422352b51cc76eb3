"""Reports and audits against DuckDB statements of the same results."""

import pytest

from revel.plans import audits, jobs, profiles, reports, sample
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = {
    "business_rating_drift": (jobs.business_rating_drift, reports.BUSINESS_RATING_DRIFT_SQL),
    "review_count_reconciliation": (jobs.review_count_reconciliation,
                                    reports.REVIEW_COUNT_RECONCILIATION_SQL),
    "top_businesses_per_city": (jobs.top_businesses_per_city,
                                reports.TOP_BUSINESSES_PER_CITY_SQL),
    "user_activity_summary": (jobs.user_activity_summary, reports.USER_ACTIVITY_SUMMARY_SQL),
    "user_profile_reconciliation": (jobs.user_profile_reconciliation,
                                    reports.USER_PROFILE_RECONCILIATION_SQL),
    "monthly_review_volume": (jobs.monthly_review_volume, reports.MONTHLY_REVIEW_VOLUME_SQL),
    "category_review_counts": (jobs.category_review_counts, reports.CATEGORY_REVIEW_COUNTS_SQL),
    "geo_grid_density": (jobs.geo_grid_density, reports.GEO_GRID_DENSITY_SQL),
    "top_useful_reviews_per_business": (jobs.top_useful_reviews_per_business,
                                        reports.TOP_USEFUL_REVIEWS_PER_BUSINESS_SQL),
    "state_star_histogram": (jobs.state_star_histogram, reports.STATE_STAR_HISTOGRAM_SQL),
    "date_format_profile": (jobs.date_format_profile, reports.DATE_FORMAT_PROFILE_SQL),
    "quarantine_bad_reviews": (jobs.quarantine_bad_reviews, audits.QUARANTINE_BAD_REVIEWS_SQL),
    "dangling_review_keys": (jobs.dangling_review_keys, audits.DANGLING_REVIEW_KEYS_SQL),
    "wide_table_drop_audit": (jobs.wide_table_drop_audit, audits.WIDE_TABLE_DROP_AUDIT_SQL),
    "duplicate_key_fanout": (jobs.duplicate_key_fanout, audits.DUPLICATE_KEY_FANOUT_SQL),
    "dedupe_reviews": (jobs.dedupe_reviews, audits.DEDUPE_REVIEWS_SQL),
    "late_arrival_report": (jobs.late_arrival_report, audits.LATE_ARRIVAL_REPORT_SQL),
    "referential_sample": (jobs.referential_sample, sample.REFERENTIAL_SAMPLE_SQL),
    "user_elite_years": (jobs.user_elite_years, profiles.USER_ELITE_YEARS_SQL),
    "friend_key_coverage": (jobs.friend_key_coverage, profiles.FRIEND_KEY_COVERAGE_SQL),
    "head_in_source_order": (jobs.head_in_source_order, jobs.HEAD_IN_SOURCE_ORDER_SQL),
    "distinct_keys": (jobs.distinct_keys, jobs.DISTINCT_KEYS_SQL),
    "first_row_per_key": (jobs.first_row_per_key, jobs.FIRST_ROW_PER_USER_SQL),
    "semi_join_keys": (jobs.semi_join_keys, jobs.USERS_WITH_REVIEWS_SQL),
    "lookup_first_match": (jobs.lookup_first_match, jobs.FIRST_BUSINESS_PER_REVIEWED_KEY_SQL),
    "source_entity_name": (jobs.source_entity_name, jobs.LINES_PER_EXPORT_FILE_SQL),
    "struct_entries": (jobs.struct_entries_of_hours, jobs.HOURS_ENTRIES_SQL),
    "flatten_structs": (jobs.flatten_business_structs, jobs.FLAT_BUSINESSES_SQL),
    "upsert_business_records": (jobs.upsert_business_records, jobs.LATEST_BUSINESSES_FLAT_SQL),
    "process_user": (jobs.process_user, jobs.PROCESSED_USERS_SQL),
    "process_business": (jobs.process_business, jobs.PROCESSED_BUSINESSES_SQL),
    "sink_parquet_append": (jobs.sink_parquet_append, jobs.PROCESSED_USERS_TWICE_SQL),
    "sink_parquet_replace": (jobs.sink_parquet_replace, jobs.FIVE_STAR_REVIEWS_SQL),
    "sink_json_array": (jobs.sink_json_array, jobs.ALL_USERS_SQL),
    "ctas_delimited_text": (jobs.ctas_delimited_text, jobs.BUSINESS_TEXT_COLUMNS_SQL),
    "register_parquet_table": (jobs.register_parquet_table, jobs.BUSINESS_REGISTERED_COLUMNS_SQL),
    "businesses_open_at": (jobs.businesses_open_at, jobs.OPEN_SATURDAY_NINE_PM_SQL),
    "attribute_literal_errors": (jobs.attribute_literal_errors, jobs.ATTRIBUTE_LITERAL_ERRORS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_sql(spark, request, name, where):
    base = request.getfixturevalue(where)
    job, sql = CASES[name]
    df = job(spark, base)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(base), sql, df.columns))
