"""Processed review table: typed date, renamed stars, sentiment label."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revel.functions.dates import parse_timestamp
from revel.functions.sentiment import Model, lexicon_model, review_sentiment
from revel.plans.trained_sentiment import with_label

SENTIMENT_COL = "sentiment_analysis_of_review"


def process_review(reviews: DataFrame, model_factory: Callable[[], Model] = lexicon_model,
                   trained: PipelineModel | None = None) -> DataFrame:
    """Every review row and column, with ``stars`` renamed ``stars_of_review``,
    ``date`` parsed to ``timestamp_ntz`` (null when not one of the accepted
    spellings) and the sentiment label of ``text`` appended.

    The classifier runs once per row in Arrow batches; nothing downstream
    filters on its output, so the plan holds exactly one Python node.  A model
    ``trained`` on ratings (``revel.plans.trained_sentiment``) labels in its place.
    """
    cols = []
    for c in reviews.columns:
        if c == "stars":
            cols.append(F.col("stars").alias("stars_of_review"))
        elif c == "date":
            cols.append(parse_timestamp("date").alias("date"))
        else:
            cols.append(F.col(f"`{c}`"))
    if trained is not None:
        return with_label(reviews.select(*cols), trained, SENTIMENT_COL)
    return reviews.select(*cols, review_sentiment("text", model_factory).alias(SENTIMENT_COL))
