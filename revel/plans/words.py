"""What each business is known for, by the words of its reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revel.operators.joins import hot_key_salts, join_dimension
from revel.operators.keys import first_of_few_copies


def _word_counts(reviews: DataFrame, large: list[str]) -> DataFrame:
    """How many reviews of each business hold each word; the empty word stands for
    the reviews themselves.

    The reviews of a business meet before their words become rows, except for the
    ``large`` ones, whose words are counted where they are read first.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{M}]+)")))
    texts = reviews.select("business_id", F.array_join(F.concat(F.array(F.lit("")), words), " ").alias("words"))

    def count(rows: DataFrame) -> DataFrame:
        return (rows.select("business_id", F.explode(F.split("words", " ")).alias("word"))
                .groupBy("business_id", "word").agg(F.count("*").alias("n_reviews")))

    if not large:
        return count(texts.repartition("business_id"))
    is_large = F.col("business_id").isin(large)
    return count(texts.filter(~is_large).repartition("business_id")).unionByName(count(texts.filter(is_large)))


def distinctive_review_words(reviews: DataFrame, folder: str, n_words: int = 10, rows_per_task: int = 100_000,
                             max_sent_rows: int = 1_000_000) -> DataFrame:
    """The words that a business's reviews use most above expectation.

    A review counts once for each word in it, a word being a run of letters and
    combining marks, lower-cased.  ``excess`` is how many more of the business's
    reviews hold the word than if it were as common there as everywhere.
    Returns ``business_id``, ``rank``, ``word``, ``n_reviews`` and ``excess`` for the
    ``n_words`` largest above 0; equal ones go by the word.  Reviews without a
    business or text are left out.  Counts are stored in the new ``folder``.

    The reviews of a business are counted in one task unless there are more than
    ``rows_per_task``.  Words and businesses, if at most ``max_sent_rows``, are held by
    every executor.
    """
    spark = reviews.sparkSession
    folder = folder.rstrip("/")
    reviews = reviews.select("review_id", "line_no", "business_id", "text")
    counted = first_of_few_copies(reviews, "review_id", f"{folder}/repeated").filter("business_id IS NOT NULL AND text IS NOT NULL")
    large = hot_key_salts(reviews, ["business_id"], rows_per_task=rows_per_task)["business_id"]
    _word_counts(counted, list(large or ())).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    total = counts.filter("word = ''").agg(F.sum("n_reviews")).first()[0] or 0

    counts.groupBy("word").agg(F.sum("n_reviews").alias("with_word")).write.parquet(f"{folder}/everywhere")
    everywhere = spark.read.parquet(f"{folder}/everywhere")
    here = counts.filter("word = ''").select("business_id", F.col("n_reviews").alias("of_business"))
    # Small tables are sent to the counts, which then stay where they are read.
    joined = counts.filter("word != ''")
    joined = (joined.join(F.broadcast(everywhere), "word") if everywhere.count() <= max_sent_rows
              else join_dimension(joined, everywhere, "word", ["business_id"]))
    joined = joined.join(F.broadcast(here) if here.count() <= max_sent_rows else here, "business_id")
    # Whole numbers, so that equal ones are told exactly.
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    scaled = joined.withColumn("scaled", whole("n_reviews") * F.lit(total).cast("decimal(19,0)") - whole("of_business") * whole("with_word"))
    best = Window.partitionBy("business_id").orderBy(F.desc("scaled"), "word")
    return (scaled.filter("scaled > 0").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n_words)
            .select("business_id", F.col("rank").cast("long").alias("rank"), "word", "n_reviews",
                    (F.col("scaled").cast("double") / F.lit(float(total or 1))).alias("excess")))
