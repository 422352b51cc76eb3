"""Physical-plan properties that matter at scale."""

import pytest

from revel.plans import jobs

SCALE_SENSITIVE = [
    "review_wide_table", "business_review_summary", "sentiment_share_by_city",
    "top_businesses_per_city", "top_useful_reviews_per_business", "user_activity_summary",
    "category_review_counts", "geo_grid_density", "state_star_histogram", "dedupe_reviews",
    "dangling_review_keys", "wide_table_drop_audit", "duplicate_key_fanout",
    "late_arrival_report", "semi_join_keys", "lookup_first_match", "distinct_keys",
    "approx_distinct_reviewers_per_business", "approx_heavy_hitter_businesses",
    "parse_literal_maps", "attribute_flag_ratings", "monthly_review_volume",
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", SCALE_SENSITIVE)
def test_no_pairwise_joins(spark, odd, name):
    plan = plan_of(getattr(jobs, name)(spark, odd))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("name", ["monthly_review_volume", "user_activity_summary",
                                  "late_arrival_report", "business_rating_drift",
                                  "dangling_review_keys", "top_useful_reviews_per_business"])
def test_review_text_is_not_read(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    scans = [line for line in plan_of(df).splitlines()
             if "FileScan" in line and "reviews.parquet" in line]
    assert scans and all("text#" not in s for s in scans)


@pytest.mark.parametrize("name", ["top_useful_reviews_per_business", "top_businesses_per_city",
                                  "first_row_per_key", "dedupe_reviews"])
def test_top_k_cut_before_shuffle(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    df.write.format("noop").mode("overwrite").save()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_report_aggregates_are_partial(spark, odd):
    plan = plan_of(jobs.business_review_summary(spark, odd))
    assert "partial_count" in plan
