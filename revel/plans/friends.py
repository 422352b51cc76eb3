"""Standing of users in the friend network."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revel.functions.text import split_list
from revel.operators.joins import join_dimension
from revel.plans.common import first_users


def friend_links(users: DataFrame) -> DataFrame:
    """``(user_id, friend_id)``, once for each friend that a user lists and that
    is a user too, other than the user."""
    first = first_users(users)
    listed = F.when(F.col("friends") == "None", F.array()).otherwise(split_list("friends"))
    pairs = first.select("user_id", F.explode(listed).alias("friend_id")).filter("friend_id != user_id")
    known = users.select(F.col("user_id").alias("friend_id")).distinct()
    return join_dimension(pairs, known, "friend_id", ["user_id"])


def friend_influence(users: DataFrame, folder: str, damping: float = 0.85, tolerance: float = 0.001,
                     most_rounds: int = 200) -> DataFrame:
    """The share of readers who end up at each user by following friends.

    A reader at a user goes on to one of the user's friends with probability
    ``damping``, or to any user where there are none; otherwise the reader
    starts anew at any user.  Rounds go on until no share changes by more than
    ``tolerance`` of itself, which leaves an error below 1% at the default.
    Every round is stored in a new sub-folder of ``folder`` and reads only the
    one before, while the links stay where they are.

    Returns ``user_id``, ``n_friends``, ``n_listed_by`` and ``influence``, which
    adds up to 1.
    """
    spark = users.sparkSession
    folder = folder.rstrip("/")
    friend_links(users).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    counts = (users.select("user_id").distinct()
              .join(links.groupBy("user_id").agg(F.count("*").alias("n_friends")), "user_id", "left")
              .join(links.groupBy(F.col("friend_id").alias("user_id")).agg(F.count("*").alias("n_listed_by")), "user_id", "left"))
    n_users = users.select("user_id").distinct().count()
    (counts.select("user_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_friends", "n_listed_by")],
                   F.lit(1.0 / max(n_users, 1)).alias("influence"), F.lit(None).cast("double").alias("before"))
     .write.parquet(f"{folder}/round-0"))

    links = links.repartition("user_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for number in range(most_rounds + 1):
            ranks = spark.read.parquet(f"{folder}/round-{number}")
            friendless, change = ranks.agg(
                F.sum(F.when(F.col("n_friends") == 0, F.col("influence"))),
                F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()
            if n_users == 0 or (change is not None and change <= tolerance):
                return ranks.drop("before")
            given = ranks.filter("n_friends > 0").select("user_id", (F.col("influence") / F.col("n_friends")).alias("each"))
            passed = links.join(given, "user_id").groupBy(F.col("friend_id").alias("user_id")).agg(F.sum("each").alias("passed"))
            everyone = (1 - damping + damping * (friendless or 0.0)) / n_users
            (ranks.join(passed, "user_id", "left")
             .select("user_id", "n_friends", "n_listed_by",
                     (F.lit(everyone) + damping * F.coalesce("passed", F.lit(0.0))).alias("influence"),
                     F.col("influence").alias("before"))
             .write.parquet(f"{folder}/round-{number + 1}"))
    finally:
        links.unpersist()
    raise RuntimeError(f"shares still change by {change:.2%} after {most_rounds} rounds")
