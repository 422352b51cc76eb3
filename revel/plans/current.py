"""The wide review table kept current while records are re-sent.

Reviews, users and businesses each have a table with the latest record per key.
A delivery is merged into them first; then the wide rows are joined anew in
those buckets of the wide table that hold a review which the delivery touches,
by itself or through its user or business.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from revel.functions.sentiment import Model, lexicon_model
from revel.operators.columns import rename_fields, select_fields
from revel.operators.keys import semi_join_keys
from revel.plans.business import process_business
from revel.plans.review import process_review
from revel.plans.user import USER_RENAMES
from revel.plans.wide import BUSINESS_SIDE, REVIEW_SIDE, USER_SIDE, WIDE_COLUMNS, review_wide_table
from revel.sources.keyed_table import KeyedTable


def merge_into_wide_table(spark: SparkSession, reviews: DataFrame, users: DataFrame, businesses: DataFrame,
                          folder: str, database: str, table: str, buckets: int = 64,
                          model_factory: Callable[[], Model] = lexicon_model) -> str:
    """Merge a delivery (any of the three may be empty) and return the wide table's name.

    The latest record of a key is its row with the largest ``line_no``.  Each
    review that names a stored user and business has one row in
    ``database.table``.  Deliveries give the same table in any order and split,
    and may be repeated; after a failure, merge the same delivery again.  The
    latest records are in ``<table>_reviews``, ``<table>_users`` and
    ``<table>_businesses``.  All tables lie in ``folder``.
    """
    user_columns = ["user_id", "name", "review_count", "cool"]
    # Labelled where they are read, so that the merge moves labels instead of texts.
    labelled = process_review(reviews, model_factory).select(*REVIEW_SIDE, "line_no")
    sides = {
        "reviews": ("review_id", labelled),
        "users": ("user_id", rename_fields(select_fields(users, [*user_columns, "line_no"]), USER_RENAMES)),
        "businesses": ("business_id", process_business(businesses, with_flags=False).select(*BUSINESS_SIDE, "line_no")),
    }
    stores = {}
    for side, (key, rows) in sides.items():
        stores[side] = KeyedTable(spark, folder, database, f"{table}_{side}", key, rows.schema, buckets)
        stores[side].merge(rows, "line_no")

    current = stores["reviews"].rows()
    changed = None
    for delivered, key in ((reviews, "review_id"), (users, "user_id"), (businesses, "business_id")):
        found = semi_join_keys(current.select("bucket", key), delivered, key).select("bucket").distinct()
        changed = found if changed is None else changed.union(found)
    touched = [r[0] for r in changed.distinct().collect()]

    joined = review_wide_table(stores["reviews"].rows(touched), stores["users"].rows(), stores["businesses"].rows())
    wide = KeyedTable(spark, folder, database, table, "review_id", joined.select(*WIDE_COLUMNS).schema, buckets)
    if touched:
        wide.replace(joined.withColumn("bucket", wide.bucket_of("review_id")), touched)
    return wide.name
