"""Business ratings corrected for how harsh or lenient the reviewers are."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revel.operators.joins import hot_key_salts, salted_join
from revel.plans.common import first_reviews, valid_stars


def adjusted_business_ratings(reviews: DataFrame, folder: str, weight: float = 5.0, tolerance: float = 0.0005,
                              most_rounds: int = 200) -> DataFrame:
    """Fit ``stars = mean + leniency of the user + quality of the business``.

    Leniencies and qualities are those with the least squared error, plus
    ``weight`` times the square of each, which keeps users and businesses with few
    reviews near the mean.  Returns ``business_id``, ``n_reviews``, ``mean_stars``
    and ``adjusted_stars``, the mean plus the quality.  Each review counts once, if
    it has a whole rating from 1 to 5, a user and a business.

    With the leniencies eliminated, the qualities solve a linear system, here by
    conjugate gradients.  Its matrix outweighs its off-diagonal part in every row,
    so what is left of a row over that surplus bounds the error of all qualities;
    rounds go on until the bound is below ``tolerance`` stars.  Each round is
    stored in a new sub-folder of ``folder`` and reads only the one before.
    """
    spark, folder = reviews.sparkSession, folder.rstrip("/")
    counted = first_reviews(reviews).filter(valid_stars() & F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
    (counted.groupBy("user_id", "business_id").agg(F.count("*").alias("n"), F.sum("stars").alias("stars"))
     .write.parquet(f"{folder}/pairs"))
    pairs = spark.read.parquet(f"{folder}/pairs")
    salts = hot_key_salts(pairs, ["user_id", "business_id"])
    mean = pairs.agg(F.sum("stars") / F.sum("n")).first()[0] or 0.0
    pairs = pairs.withColumn("above", F.col("stars") - F.col("n") * mean).persist(StorageLevel.MEMORY_AND_DISK)

    def to_businesses(per_user: DataFrame, *columns: str) -> DataFrame:
        """Sum user values over the reviews of each business."""
        joined = salted_join(pairs.select("user_id", "business_id", "n"), per_user, "user_id", salts["user_id"], ["business_id"])
        return joined.groupBy("business_id").agg(*[F.sum(F.col("n") * F.col(c)).alias(c) for c in columns])

    held = F.sum("n") + weight
    try:
        users = pairs.groupBy("user_id").agg((F.sum("above") / held).alias("lenient"), (F.sum("n") / held).alias("share"))
        start = (pairs.groupBy("business_id").agg(F.sum("n").alias("n_reviews"), F.sum("stars").alias("stars"), F.sum("above").alias("above"))
                 .join(to_businesses(users, "lenient", "share"), "business_id"))
        diagonal = F.col("n_reviews") + weight
        rest = F.col("above") - F.col("lenient")
        start.select("business_id", "n_reviews", (F.col("stars") / F.col("n_reviews")).alias("mean_stars"),
                     diagonal.alias("diagonal"), (diagonal - F.col("share")).alias("surplus"), F.lit(0.0).alias("quality"),
                     rest.alias("rest"), (rest / diagonal).alias("step")).write.parquet(f"{folder}/round-0")
        state = spark.read.parquet(f"{folder}/round-0")
        for number in range(1, most_rounds + 2):
            size, bound = state.agg(F.sum(F.col("rest") ** 2 / F.col("diagonal")), F.max(F.abs("rest") / F.col("surplus"))).first()
            if bound is None or bound <= tolerance:
                return state.select("business_id", "n_reviews", "mean_stars", (F.col("quality") + mean).alias("adjusted_stars"))
            if number > 1:
                state = state.withColumn("step", F.col("rest") / F.col("diagonal") + size / last_size * F.col("step"))
            last_size = size
            passed = (salted_join(pairs.select("user_id", "business_id", "n"), state.select("business_id", "step"), "business_id",
                                  salts["business_id"], ["user_id"])
                      .groupBy("user_id").agg((F.sum(F.col("n") * F.col("step")) / held).alias("passed")))
            (state.join(to_businesses(passed, "passed"), "business_id")
             .withColumn("image", F.col("diagonal") * F.col("step") - F.col("passed")).drop("passed")
             .write.parquet(f"{folder}/round-{number}"))
            state = spark.read.parquet(f"{folder}/round-{number}")
            length = size / state.agg(F.sum(F.col("step") * F.col("image"))).first()[0]
            state = state.withColumns({"quality": F.col("quality") + length * F.col("step"),
                                       "rest": F.col("rest") - length * F.col("image")}).drop("image")
    finally:
        pairs.unpersist()
    raise RuntimeError(f"ratings may still be off by {bound:.4f} stars after {most_rounds} rounds")
