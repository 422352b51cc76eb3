"""The wide review table: each review with its author and its business."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revel.operators.joins import hot_key_salts, salted_join

WIDE_COLUMNS = [
    "user_id", "user_name", "review_count_of_user", "cool",
    "review_id", "useful", "stars_of_review", "sentiment_analysis_of_review",
    "business_id", "business_name", "city", "state", "postal_code", "latitude", "longitude",
    "review_count_of_business", "stars_of_business",
]
REVIEW_SIDE = ["review_id", "user_id", "business_id", "useful", "stars_of_review",
                "sentiment_analysis_of_review"]
BUSINESS_SIDE = ["business_id", "business_name", "city", "state", "postal_code", "latitude",
                  "longitude", "review_count_of_business", "stars_of_business"]
USER_SIDE = ["user_id", "user_name", "review_count_of_user", "cool"]


def review_wide_table(reviews: DataFrame, users: DataFrame, businesses: DataFrame,
                      hot_fraction: float | None = None, rows_per_task: int = 1_000_000) -> DataFrame:
    """Inner-join processed reviews to processed businesses and users.

    Null or unknown keys drop out; repeated dimension keys multiply rows.
    ``cool`` is the user's, ``useful`` the review's.  Each dimension is
    projected to the columns the table needs before the join.  Keys with
    more than ``rows_per_task`` reviews are salted (see
    ``revel.operators.joins``) so no join task receives them whole.
    """
    order_cols = ["line_no"] if "line_no" in reviews.columns else []
    r = reviews.select(*REVIEW_SIDE, *order_cols)
    salt_by = ["review_id", *order_cols]
    salts = hot_key_salts(r, ["business_id", "user_id"], hot_fraction, rows_per_task)
    b = businesses.select(*BUSINESS_SIDE)
    u = users.select(*USER_SIDE)
    joined = salted_join(r, b, "business_id", salts["business_id"], salt_by)
    joined = salted_join(joined, u, "user_id", salts["user_id"], salt_by)
    return joined.select(*WIDE_COLUMNS)
