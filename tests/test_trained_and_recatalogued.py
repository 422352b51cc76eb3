"""The classifier trained on ratings, and processed tables replaced by a newer delivery."""

import uuid

import numpy as np
from pyspark.sql import functions as F

from revel import tables
from revel.plans import jobs
from revel.plans.recatalog import column_fill, recatalog_processed_tables
from revel.plans.trained_sentiment import rated_reviews, train_sentiment_model, with_label
from revel.session import scratch_path
from tests.conftest import duck, rows_of_duck, rows_of_spark

HELD_BACK_SQL = """
SELECT review_id, CASE WHEN stars > 3 THEN 'positive' ELSE 'negative' END AS expected_label
FROM (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no) = 1)
WHERE stars IN (1, 2, 4, 5) AND regexp_matches(text, '\\S') AND line_no % 5 = 0
"""


def test_held_back_reviews_are_told_apart(spark, data_root):
    base, root = f"{data_root}/sf0.1", scratch_path(spark, "sentiment")
    got = jobs.train_sentiment_model(spark, base, root)
    assert rows_of_spark(got, ["review_id", "expected_label"]) == rows_of_duck(duck(base), HELD_BACK_SQL, ["review_id", "expected_label"])
    rows = got.toPandas()
    positive = np.sort(rows.p_positive[rows.expected_label == "positive"])
    negative = rows.p_positive[rows.expected_label == "negative"]
    assert np.mean(1 - np.searchsorted(positive, negative, side="right") / len(positive)) > 0.85
    assert ((rows.p_positive > 0.5) == (rows.predicted_label == "positive")).all()
    shares = {r.expected_label: r.share_right for r in spark.read.parquet(f"{root}/right-labels").collect()}
    for label, some in rows.groupby("expected_label"):
        assert abs(shares[label] - (some.predicted_label == label).mean()) < 1e-9

    # The saved model labels the review table; a second run takes the place of the first.
    database = f"test_{uuid.uuid4().hex[:8]}"
    for trained in (None, f"{root}/model"):
        labelled = jobs.process_review(spark, base, root, database, "labelled", trained=trained)
    assert spark.table(f"{database}.labelled").count() == tables.reviews(spark, base).count()
    assert labelled.join(got, "review_id").filter(
        (F.col("line_no") % 5 == 0) & (F.col("stars_of_review") != 3) &
        (F.col("sentiment_analysis_of_review") != F.col("predicted_label"))).count() < 0.01 * len(rows)


def test_training_without_reviews_and_odd_texts(spark):
    reviews = spark.createDataFrame([("a", 1, None, 5.0), ("b", 2, " \n", 1.0), ("c", 3, "Fine", 3.0), ("d", 4, "x", None)],
                                    "review_id string, line_no long, text string, stars double")
    assert rated_reviews(reviews).count() == 0
    labelled = with_label(reviews, train_sentiment_model(rated_reviews(reviews)), "label")
    assert {r.review_id: r.label for r in labelled.collect()} == {"a": None, "b": "neutral", "c": "negative", "d": "negative"}


def test_newer_delivery_replaces_the_tables_and_keeps_lost_columns(spark, odd):
    root, database = scratch_path(spark, "deliveries"), f"test_{uuid.uuid4().hex[:8]}"
    reviews, users, businesses = tables.reviews(spark, odd), tables.users(spark, odd), tables.businesses(spark, odd)
    names = {"business": "b", "user": "u", "review": "r"}

    def deliver(*sides):
        return {(r.table_name, r.column_name, r.change) for r in recatalog_processed_tables(spark, *sides, root, database, names).collect()}

    assert deliver(reviews, users, businesses.filter("attributes IS NULL")) == set()
    changes = deliver(reviews, users, businesses)
    assert changes and all(t == "b" and c.startswith("attributes_") and change == "new" for t, c, change in changes)
    fill = {(r.table_name, r.column_name): (r.data_type, r.n_rows, r.n_filled) for r in column_fill(spark, database, names.values()).collect()}
    assert {key[1] for key in changes} <= {c for t, c in fill if t == "b"}
    assert fill["r", "date"][0] == "timestamp_ntz" and fill["r", "review_id"][1] == reviews.count()
    assert fill["b", "city"] == ("string", businesses.count(), businesses.filter("city IS NOT NULL").count())
    assert all(fill["b", c][0] == "boolean" and fill["b", c][2] > 0 for _, c, _ in changes)

    assert deliver(reviews.drop("funny"), users, businesses) == {("r", "funny", "missing")}
    again = {(r.table_name, r.column_name): r.n_filled for r in column_fill(spark, database, names.values()).collect()}
    assert set(again) == set(fill) and again["r", "funny"] == 0
    assert spark.read.parquet(f"{root}/column-changes").count() == 1
