"""A sentiment classifier trained on the site's own star ratings.

Words are hashed into a fixed number of features, so no vocabulary is gathered,
and a logistic regression learns their weights in passes over all reviews.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revel.plans.common import first_reviews

WORD = r"[\p{L}\p{M}\p{N}']+"


def _is_blank(text: Column) -> Column:
    return ~text.rlike(r"(?U)\S")


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """Each review once, if it has text and its stars take a side: ``review_id``,
    ``line_no``, ``text`` and ``expected_label``."""
    positive = F.when(F.col("stars").isin(4.0, 5.0), "positive").when(F.col("stars").isin(1.0, 2.0), "negative")
    return (first_reviews(reviews).filter(~_is_blank(F.col("text")))
            .select("review_id", "line_no", "text", positive.alias("expected_label"))
            .filter("expected_label IS NOT NULL"))


def train_sentiment_model(rated: DataFrame, features: int = 1 << 18) -> PipelineModel:
    """Learn from rows with ``text`` and ``expected_label``.

    One empty text of each label is added, so that a model comes out even
    where reviews of one label, or of both, are missing.
    """
    spark = rated.sparkSession
    both = spark.createDataFrame([("", 0.0), ("", 1.0)], "_text string, _label double")
    rows = rated.select(F.col("text").alias("_text"), (F.col("expected_label") == "positive").cast("double").alias("_label"))
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=WORD, gaps=False),
        HashingTF(inputCol="_words", outputCol="_features", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_probability",
                           rawPredictionCol="_raw", predictionCol="_prediction", maxIter=20, regParam=0.01),
    ]).fit(rows.union(both))


def with_probability(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``p_positive``, the model's probability that ``text`` is positive."""
    scored = model.transform(rows.withColumn("_text", F.coalesce("text", F.lit(""))))
    return scored.select(*[f"`{c}`" for c in rows.columns], vector_to_array("_probability")[1].alias("p_positive"))


def with_label(rows: DataFrame, model: PipelineModel, label: str) -> DataFrame:
    """Add the column ``label``: null for null text, ``neutral`` for blank text."""
    text = F.col("text")
    return with_probability(rows, model).withColumn(
        label, F.when(text.isNull(), None).when(_is_blank(text), "neutral")
        .when(F.col("p_positive") > 0.5, "positive").otherwise("negative")).drop("p_positive")


def right_labels(predictions: DataFrame) -> DataFrame:
    """Reviews and the share labelled right, per ``expected_label``."""
    right = (F.col("expected_label") == F.col("predicted_label")).cast("double")
    return predictions.groupBy("expected_label").agg(F.count("*").alias("n_reviews"), F.avg(right).alias("share_right"))
