"""User-profile reports built from the list-valued user fields.

``elite`` holds comma-separated years, with the year 2020 written as
``20,20``; ``friends`` holds comma-and-space separated user keys or the
word ``None``.  Users are taken once per ``user_id``, the row with the
smallest ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revel.functions.text import split_list
from revel.operators.joins import join_dimension
from revel.plans.common import first_users

# The export writes 2020 as two list items, "20" and "20".
_SPLIT_2020 = r"(^|,)\s*20\s*,\s*20\s*(?=,|$)"


def elite_years(users: DataFrame) -> DataFrame:
    """One row per (user, elite year); years that are not four digits are dropped."""
    u1 = first_users(users)
    repaired = F.regexp_replace(F.col("elite"), _SPLIT_2020, "$12020")
    years = F.filter(split_list(repaired), lambda y: y.rlike(r"^[0-9]{4}$"))
    return (u1.select("user_id", F.explode(years).alias("year"))
            .select("user_id", F.col("year").cast("int").alias("year")))


USER_ELITE_YEARS_SQL = """
WITH u AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no) = 1),
e AS (SELECT user_id, regexp_replace(elite, '(^|,)\\s*20\\s*,\\s*20\\s*(,|$)', '\\12020\\2', 'g') AS r
      FROM u)
SELECT DISTINCT user_id, CAST(trim(y) AS INTEGER) AS year
FROM (SELECT user_id, unnest(string_split(r, ',')) AS y FROM e)
WHERE regexp_full_match(trim(y), '[0-9]{4}')
"""


def friend_key_coverage(users: DataFrame) -> DataFrame:
    """Per user: distinct friend keys listed, how many are users, how many are not.

    Friend lists are exploded and matched to the user keys with a join that
    salts popular friend keys, so a user listed by very many others does not
    concentrate in one task.
    """
    u1 = first_users(users)
    listed = F.when(F.col("friends") == "None", F.array()).otherwise(split_list("friends"))
    pairs = u1.select("user_id", F.explode(listed).alias("friend_id")).distinct()
    known = users.select(F.col("user_id").alias("friend_id")).distinct() \
        .withColumn("_known", F.lit(1))
    pairs = pairs.withColumn("_row", F.xxhash64("user_id", "friend_id"))
    matched = join_dimension(pairs, known, "friend_id", ["_row"], how="left")
    per_user = matched.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_friends"),
        F.count("_known").alias("n_known"))
    return (u1.select("user_id").join(per_user, "user_id", "left")
            .select("user_id",
                    F.coalesce("n_friends", F.lit(0)).cast("bigint").alias("n_friends"),
                    F.coalesce("n_known", F.lit(0)).cast("bigint").alias("n_known"),
                    (F.coalesce("n_friends", F.lit(0)) - F.coalesce("n_known", F.lit(0)))
                    .cast("bigint").alias("n_unknown")))


FRIEND_KEY_COVERAGE_SQL = """
WITH u AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no) = 1),
p AS (SELECT DISTINCT user_id, trim(f) AS friend_id
      FROM (SELECT user_id, unnest(string_split(friends, ',')) AS f FROM u WHERE friends <> 'None')
      WHERE trim(f) <> ''),
k AS (SELECT DISTINCT user_id AS friend_id FROM users)
SELECT u.user_id, coalesce(c.n, 0) AS n_friends, coalesce(c.k, 0) AS n_known,
       coalesce(c.n, 0) - coalesce(c.k, 0) AS n_unknown
FROM u LEFT JOIN (
  SELECT p.user_id, count(*) AS n, count(k.friend_id) AS k
  FROM p LEFT JOIN k ON p.friend_id = k.friend_id GROUP BY p.user_id) c
ON u.user_id = c.user_id
"""
