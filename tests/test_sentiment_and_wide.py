"""Sentiment labels, processed entities, the wide table and its reports."""

import pytest
from pyspark.sql import functions as F

from revel import tables
from revel.functions.sentiment import review_sentiment, sentiment_label
from revel.plans import jobs
from revel.plans.wide import WIDE_COLUMNS
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

WIDE_SQL = """
SELECT u.user_id, u.name AS user_name, u.review_count AS review_count_of_user, u.cool,
       r.review_id, r.useful, r.stars AS stars_of_review, b.business_id,
       b.name AS business_name, b.city, b.state, b.postal_code, b.latitude, b.longitude,
       b.review_count AS review_count_of_business, b.stars AS stars_of_business
FROM businesses b JOIN reviews r ON b.business_id = r.business_id
JOIN users u ON r.user_id = u.user_id
"""


def test_labels(spark):
    # Made-up review texts.
    texts = ["Great food, friendly staff.", "Awful and rude.", "I am POSITIVE it was bad.",
             "", "   ", None, "not good at all", "We ate here."]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r.s for r in df.select("i", review_sentiment("text").alias("s")).orderBy("i").collect()]
    assert got == ["positive", "negative", "negative", "neutral", "neutral", None, "negative",
                   "neutral"]


def test_label_mapping_is_on_label_only(spark):
    df = spark.createDataFrame([("POSITIVE (0.9)",), ("NEGATIVE",), ("neutral",), (None,),
                                ("positive",)], "raw string")
    assert [r[0] for r in df.select(sentiment_label("raw")).collect()] == \
        ["positive", "negative", "neutral", None, "neutral"]


def test_one_python_node(spark, odd):
    plan = jobs.review_wide_table(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_wide_table_matches_sql(spark, request, where):
    base = request.getfixturevalue(where)
    df = jobs.review_wide_table(spark, base)
    assert df.columns == WIDE_COLUMNS
    cols = [c for c in WIDE_COLUMNS if c != "sentiment_analysis_of_review"]
    assert_same_rows(rows_of_spark(df, cols), rows_of_duck(duck(base), WIDE_SQL, cols))


def test_process_review_and_user(spark, odd):
    pr = jobs.process_review(spark, odd)
    r = tables.reviews(spark, odd)
    assert pr.count() == r.count()
    assert pr.schema["date"].dataType.typeName() == "timestamp_ntz"
    bad = pr.filter(F.col("text").isNull() != F.col("sentiment_analysis_of_review").isNull())
    assert bad.count() == 0
    pu = jobs.process_user(spark, odd)
    assert pu.columns == ["user_id", "user_name", "review_count_of_user", "member_since",
                          "useful", "cool", "funny", "fans", "average_stars"]
    assert pu.count() == tables.users(spark, odd).count()


def test_reports_over_labels(spark, odd):
    wide = jobs.review_wide_table(spark, odd)
    summary = jobs.business_review_summary(spark, odd)
    sql = """SELECT business_id, count(*) AS n_reviews, avg(stars_of_review) AS mean_stars
             FROM (""" + WIDE_SQL + ") GROUP BY business_id"
    cols = ["business_id", "n_reviews", "mean_stars"]
    assert_same_rows(rows_of_spark(summary, cols), rows_of_duck(duck(odd), sql, cols))
    for r in summary.collect():
        assert r.n_positive + r.n_negative + r.n_neutral <= r.n_reviews
    shares = jobs.sentiment_share_by_city(spark, odd)
    assert shares.agg(F.sum("n_reviews")).first()[0] == wide.count()
    for r in shares.collect():
        if r.share_positive is not None:
            assert abs(r.share_positive + r.share_negative + r.share_neutral - 1) < 1e-9
    cross = jobs.star_sentiment_crosstab(spark, odd)
    assert cross.agg(F.sum("n_reviews")).first()[0] == tables.reviews(spark, odd).count()
    agree = jobs.sentiment_star_agreement(spark, odd).collect()
    assert all(0 <= r.agreement <= 1 for r in agree)


def test_city_key_ignores_case_and_padding(spark):
    from revel.functions.text import city_key
    df = spark.createDataFrame([(" Phoenix ",), ("PHOENIX",), ("phoenix\t",), ("Zürich ",),
                                (None,)], "c string")
    assert [r[0] for r in df.select(city_key("c")).collect()] == \
        ["phoenix", "phoenix", "phoenix", "zürich", None]


def always_negative():
    """A stand-in classifier factory that labels every text negative."""
    def predict(texts):
        return texts.map(lambda t: None if t is None else "NEGATIVE (1.0)").astype(object)

    return predict


def test_jobs_take_a_model_factory(spark, odd):
    got = jobs.star_sentiment_crosstab(spark, odd, model_factory=always_negative)
    totals = got.agg(F.sum("n_positive"), F.sum("n_neutral"), F.sum("n_negative")).first()
    with_text = tables.reviews(spark, odd).filter(F.col("text").isNotNull()).count()
    assert (totals[0], totals[1], totals[2]) == (0, 0, with_text)
