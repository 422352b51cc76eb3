"""Data-quality audits: rule checks, dangling keys, join fan-out and drops,
late arrivals, de-duplication and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revel.functions.dates import parse_timestamp
from revel.operators.joins import hot_key_salts, salted_join
from revel.operators.keys import first_row_with_copies
from revel.operators.ordered import running_max_before
from revel.plans.common import valid_stars

# Rule names reported by ``review_problems``, in ascending order.
REVIEW_RULES = ["bad_date", "bad_stars", "bad_votes", "null_business", "null_user"]


def review_problems(reviews: DataFrame) -> F.Column:
    """Sorted names of the basic rules a review row breaks (empty if none)."""
    def neg_or_null(c):
        return F.col(c).isNull() | (F.col(c) < 0)

    checks = {
        "bad_date": F.col("date").isNull() | parse_timestamp("date").isNull(),
        "bad_stars": ~valid_stars("stars"),
        "bad_votes": neg_or_null("useful") | neg_or_null("funny") | neg_or_null("cool"),
        "null_business": F.col("business_id").isNull(),
        "null_user": F.col("user_id").isNull(),
    }
    flagged = F.array(*[F.when(checks[r], F.lit(r)) for r in REVIEW_RULES])
    return F.filter(flagged, lambda x: x.isNotNull())


def split_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, failing rows with ``problems``)."""
    checked = reviews.withColumn("problems", review_problems(reviews))
    clean = checked.filter(F.size("problems") == 0).drop("problems")
    bad = checked.filter(F.size("problems") > 0)
    return clean, bad


QUARANTINE_BAD_REVIEWS_SQL = """
SELECT line_no, review_id, list_filter([
  CASE WHEN date IS NULL OR NOT regexp_full_match(date,
       '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
       OR coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'),
                   try_strptime(date, '%Y-%m-%dT%H:%M:%S'),
                   try_strptime(date, '%Y-%m-%d')) IS NULL THEN 'bad_date' END,
  CASE WHEN stars IS NULL OR stars NOT IN (1, 2, 3, 4, 5) THEN 'bad_stars' END,
  CASE WHEN useful IS NULL OR useful < 0 OR funny IS NULL OR funny < 0
            OR cool IS NULL OR cool < 0 THEN 'bad_votes' END,
  CASE WHEN business_id IS NULL THEN 'null_business' END,
  CASE WHEN user_id IS NULL THEN 'null_user' END], lambda x: x IS NOT NULL) AS problems
FROM reviews
WHERE date IS NULL OR stars IS NULL OR stars NOT IN (1, 2, 3, 4, 5)
   OR useful IS NULL OR useful < 0 OR funny IS NULL OR funny < 0 OR cool IS NULL OR cool < 0
   OR business_id IS NULL OR user_id IS NULL
   OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
   OR coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'), try_strptime(date, '%Y-%m-%dT%H:%M:%S'),
               try_strptime(date, '%Y-%m-%d')) IS NULL
"""


def with_key_multiplicity(reviews: DataFrame, users: DataFrame, businesses: DataFrame,
                          hot_fraction: float | None = None) -> DataFrame:
    """Reviews with ``n_user_rows`` and ``n_business_rows``: how many users and
    businesses rows carry the review's keys (0 for a null or unknown key).

    The dimension key counts are partial aggregates; the review side joins
    them with hot keys salted, so no task receives a hot key's reviews whole.
    """
    uc = (users.filter(F.col("user_id").isNotNull()).groupBy("user_id")
          .agg(F.count(F.lit(1)).alias("n_user_rows")))
    bc = (businesses.filter(F.col("business_id").isNotNull()).groupBy("business_id")
          .agg(F.count(F.lit(1)).alias("n_business_rows")))
    salts = hot_key_salts(reviews, ["business_id", "user_id"], hot_fraction)
    salt_by = ["line_no"]
    j = salted_join(reviews, bc, "business_id", salts["business_id"], salt_by, "left")
    j = salted_join(j, uc, "user_id", salts["user_id"], salt_by, "left")
    return (j.withColumn("n_user_rows", F.coalesce("n_user_rows", F.lit(0)).cast("bigint"))
             .withColumn("n_business_rows",
                         F.coalesce("n_business_rows", F.lit(0)).cast("bigint")))


def dangling_review_keys(reviews: DataFrame, users: DataFrame, businesses: DataFrame
                         ) -> DataFrame:
    """Reviews whose author or business is null or absent."""
    m = with_key_multiplicity(reviews.select("line_no", "review_id", "user_id", "business_id"),
                              users.select("user_id"), businesses.select("business_id"))
    return (m.select("line_no", "review_id",
                     (F.col("n_user_rows") == 0).alias("user_missing"),
                     (F.col("n_business_rows") == 0).alias("business_missing"))
            .filter(F.col("user_missing") | F.col("business_missing")))


DANGLING_REVIEW_KEYS_SQL = """
SELECT line_no, review_id,
       user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
         AS user_missing,
       business_id IS NULL OR business_id NOT IN
         (SELECT business_id FROM businesses WHERE business_id IS NOT NULL) AS business_missing
FROM reviews
WHERE user_id IS NULL OR business_id IS NULL
   OR user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
   OR business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)
"""


def wide_table_drop_audit(reviews: DataFrame, users: DataFrame, businesses: DataFrame
                          ) -> DataFrame:
    """Review rows kept or dropped by the wide-table join, by first reason,
    with the wide rows the kept ones yield."""
    m = with_key_multiplicity(reviews.select("line_no", "user_id", "business_id"),
                              users.select("user_id"), businesses.select("business_id"))
    outcome = (F.when(F.col("business_id").isNull(), "null_business")
               .when(F.col("n_business_rows") == 0, "unknown_business")
               .when(F.col("user_id").isNull(), "null_user")
               .when(F.col("n_user_rows") == 0, "unknown_user")
               .otherwise("kept"))
    fan = F.when(outcome == "kept", F.col("n_user_rows") * F.col("n_business_rows")).otherwise(0)
    return (m.select(outcome.alias("outcome"), fan.alias("_fan"))
            .groupBy("outcome").agg(F.count(F.lit(1)).alias("n_reviews"),
                                    F.sum("_fan").cast("bigint").alias("n_output_rows")))


WIDE_TABLE_DROP_AUDIT_SQL = """
WITH uc AS (SELECT user_id, count(*) AS nu FROM users GROUP BY user_id),
     bc AS (SELECT business_id, count(*) AS nb FROM businesses GROUP BY business_id),
     m AS (
  SELECT CASE WHEN r.business_id IS NULL THEN 'null_business'
              WHEN bc.nb IS NULL THEN 'unknown_business'
              WHEN r.user_id IS NULL THEN 'null_user'
              WHEN uc.nu IS NULL THEN 'unknown_user' ELSE 'kept' END AS outcome,
         coalesce(uc.nu, 0) * coalesce(bc.nb, 0) AS fan
  FROM reviews r LEFT JOIN uc ON r.user_id = uc.user_id
                 LEFT JOIN bc ON r.business_id = bc.business_id)
SELECT outcome, count(*) AS n_reviews,
       sum(CASE WHEN outcome = 'kept' THEN fan ELSE 0 END) AS n_output_rows
FROM m GROUP BY outcome
"""


def duplicate_key_fanout(reviews: DataFrame, users: DataFrame, businesses: DataFrame
                         ) -> DataFrame:
    """Reviews the wide-table join repeats because a key occurs more than once."""
    keyed = (reviews.filter(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
             .select("line_no", "review_id", "user_id", "business_id"))
    m = with_key_multiplicity(keyed, users.select("user_id"), businesses.select("business_id"))
    prod = F.col("n_user_rows") * F.col("n_business_rows")
    return (m.filter((F.col("n_user_rows") >= 1) & (F.col("n_business_rows") >= 1) & (prod > 1))
            .select("line_no", "review_id", "n_user_rows", "n_business_rows",
                    prod.alias("n_output_rows")))


DUPLICATE_KEY_FANOUT_SQL = """
WITH uc AS (SELECT user_id, count(*) AS nu FROM users GROUP BY user_id),
     bc AS (SELECT business_id, count(*) AS nb FROM businesses GROUP BY business_id)
SELECT r.line_no, r.review_id, uc.nu AS n_user_rows, bc.nb AS n_business_rows,
       uc.nu * bc.nb AS n_output_rows
FROM reviews r JOIN uc ON r.user_id = uc.user_id JOIN bc ON r.business_id = bc.business_id
WHERE uc.nu * bc.nb > 1
"""


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review key: the first in file order, with ``n_copies``."""
    return first_row_with_copies(reviews, "review_id")


DEDUPE_REVIEWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY line_no) AS rn,
         count(*) OVER (PARTITION BY review_id) AS n_copies
  FROM reviews) WHERE rn = 1
"""


def late_arrival_report(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Reviews written more than ``days`` before the latest date among rows
    earlier in the export, with the lag in days."""
    dated = (reviews.select("line_no", "review_id", parse_timestamp("date").alias("date"))
             .filter(F.col("date").isNotNull())
             .withColumn("_secs", F.timestamp_diff(
                 "SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("date"))))
    scanned = running_max_before(dated, "line_no", "_secs", "_max_before",
                                 bounds_of=reviews.select("line_no"))
    lag = F.col("_max_before") - F.col("_secs")
    return (scanned.filter(lag > days * 86400)
            .select("line_no", "review_id", "date", (lag / F.lit(86400.0)).alias("lag_days")))


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT line_no, review_id,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
      THEN coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'), try_strptime(date, '%Y-%m-%dT%H:%M:%S'),
                    try_strptime(date, '%Y-%m-%d')) END AS d
  FROM reviews),
m AS (SELECT line_no, review_id, d,
        max(d) OVER (ORDER BY line_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
      FROM d WHERE d IS NOT NULL)
SELECT line_no, review_id, d AS date, epoch(mx - d) / 86400.0 AS lag_days
FROM m WHERE epoch(mx - d) > 30 * 86400
"""
