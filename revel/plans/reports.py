"""Analytical reports over reviews, users and businesses.

Each report is a function of DataFrames.  Unless stated otherwise, reviews,
businesses and users are first reduced to one row per key (the copy with
the smallest ``line_no``) and ratings other than whole numbers 1 to 5 are
ignored in means.  Aggregations keyed by business or user run with
map-side partial aggregation, so a key holding a large share of the rows
adds one partial row per task, not its raw rows, to the shuffle; top-k
windows are cut to k rows per key before the shuffle.

Where a report's result can be stated in SQL, the statement for DuckDB over
views ``reviews``, ``users`` and ``businesses`` sits beside it as a
constant ending in ``_SQL``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revel.functions.dates import date_format_class, month_start, parse_timestamp
from revel.functions.text import city_key, split_list
from revel.plans.business import attribute_entries
from revel.plans.common import (first_businesses, first_reviews, first_users, rating_or_null,
                                valid_stars)

LABEL = "sentiment_analysis_of_review"

# DuckDB building blocks: one row per key, smallest line_no first.
_R1 = ("(SELECT * FROM reviews QUALIFY row_number() OVER "
       "(PARTITION BY review_id ORDER BY line_no) = 1)")
_B1 = ("(SELECT * FROM businesses QUALIFY row_number() OVER "
       "(PARTITION BY business_id ORDER BY line_no) = 1)")
_U1 = ("(SELECT * FROM users QUALIFY row_number() OVER "
       "(PARTITION BY user_id ORDER BY line_no) = 1)")
_VALID = "CASE WHEN stars IN (1, 2, 3, 4, 5) THEN stars END"
_TS = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:"
       "[0-9]{2})?') THEN coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'), "
       "try_strptime(date, '%Y-%m-%dT%H:%M:%S'), try_strptime(date, '%Y-%m-%d')) END")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def business_review_summary(wide: DataFrame) -> DataFrame:
    """Per business in the wide table: rows, mean rating and label counts."""
    lab = F.col(LABEL)
    return wide.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("stars_of_review").alias("mean_stars"),
        _count_if(lab == "positive").alias("n_positive"),
        _count_if(lab == "negative").alias("n_negative"),
        _count_if(lab == "neutral").alias("n_neutral"))


def sentiment_share_by_city(wide: DataFrame) -> DataFrame:
    """Label shares per (state, city key); the city key ignores case and padding."""
    lab = F.col(LABEL)
    labelled = F.count(lab)

    def share(v):
        return F.when(labelled > 0, _count_if(lab == v) / labelled)

    return (wide.withColumn("city_key", city_key("city"))
            .groupBy("state", "city_key").agg(
                F.count(F.lit(1)).alias("n_reviews"),
                share("positive").alias("share_positive"),
                share("negative").alias("share_negative"),
                share("neutral").alias("share_neutral")))


def star_sentiment_crosstab(labelled_reviews: DataFrame) -> DataFrame:
    """Rows per star value (null its own group) and per label."""
    lab = F.col(LABEL)
    return labelled_reviews.groupBy("stars").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        _count_if(lab == "positive").alias("n_positive"),
        _count_if(lab == "negative").alias("n_negative"),
        _count_if(lab == "neutral").alias("n_neutral"))


def sentiment_star_agreement(labelled_reviews: DataFrame) -> DataFrame:
    """Per valid rating: rows with text, and the share whose label matches
    the rating (4-5 positive, 1-2 negative, 3 neutral)."""
    s = F.col("stars")
    expected = (F.when(s >= 4, "positive").when(s <= 2, "negative").otherwise("neutral"))
    rows = labelled_reviews.filter(F.col("text").isNotNull() & valid_stars(s))
    return rows.groupBy("stars").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.coalesce(F.col(LABEL) == expected, F.lit(False)).cast("double"))
         .alias("agreement"))


def _reviews_per_business(r1: DataFrame) -> DataFrame:
    return (r1.filter(F.col("business_id").isNotNull())
            .groupBy("business_id").agg(F.count(F.lit(1)).alias("_n")))


def business_rating_drift(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Site rating against the mean of the valid review ratings present."""
    r1 = first_reviews(reviews).filter(valid_stars("stars"))
    per = r1.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"),
                                        F.avg("stars").alias("mean_review_stars"))
    b1 = first_businesses(businesses).select("business_id", F.col("stars").alias("site_stars"))
    return (per.join(b1, "business_id")
            .select("business_id", "site_stars", "n_reviews", "mean_review_stars",
                    (F.col("mean_review_stars") - F.col("site_stars")).alias("drift")))


BUSINESS_RATING_DRIFT_SQL = f"""
SELECT b.business_id, b.stars AS site_stars, count(*) AS n_reviews,
       avg(r.stars) AS mean_review_stars, avg(r.stars) - b.stars AS drift
FROM {_R1} r JOIN {_B1} b ON r.business_id = b.business_id
WHERE r.stars IN (1, 2, 3, 4, 5)
GROUP BY b.business_id, b.stars
"""


def review_count_reconciliation(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Declared review count against reviews present, per business."""
    per = _reviews_per_business(first_reviews(reviews))
    b1 = first_businesses(businesses)
    observed = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return (b1.join(per, "business_id", "left")
            .select("business_id", F.col("review_count").alias("declared"),
                    observed.alias("observed"),
                    (F.col("review_count") - observed).alias("gap")))


REVIEW_COUNT_RECONCILIATION_SQL = f"""
SELECT b.business_id, b.review_count AS declared, coalesce(c.n, 0) AS observed,
       b.review_count - coalesce(c.n, 0) AS gap
FROM {_B1} b LEFT JOIN (SELECT business_id, count(*) AS n FROM {_R1} GROUP BY business_id) c
  ON b.business_id = c.business_id
"""


def top_businesses_per_city(reviews: DataFrame, businesses: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-reviewed businesses per (state, city key), ties by id."""
    per = _reviews_per_business(first_reviews(reviews))
    b1 = (first_businesses(businesses).withColumn("city_key", city_key("city"))
          .filter(F.col("city_key").isNotNull()))
    counted = (b1.join(per, "business_id", "left")
               .withColumn("n_reviews", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")))
    w = Window.partitionBy("state", "city_key").orderBy(F.desc("n_reviews"), F.asc("business_id"))
    return (counted.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("state", "city_key", F.col("rank").cast("int"), "business_id", "name",
                    "n_reviews"))


TOP_BUSINESSES_PER_CITY_SQL = f"""
SELECT state, city_key, CAST(rank AS INTEGER) AS rank, business_id, name, n_reviews FROM (
  SELECT b.state, lower(regexp_replace(b.city, '^\\s+|\\s+$', '', 'g')) AS city_key,
         b.business_id, b.name, coalesce(c.n, 0) AS n_reviews,
         row_number() OVER (PARTITION BY b.state,
                            lower(regexp_replace(b.city, '^\\s+|\\s+$', '', 'g'))
                            ORDER BY coalesce(c.n, 0) DESC, b.business_id) AS rank
  FROM {_B1} b LEFT JOIN (SELECT business_id, count(*) AS n FROM {_R1} GROUP BY business_id) c
    ON b.business_id = c.business_id
  WHERE b.city IS NOT NULL)
WHERE rank <= 3
"""


def user_activity_summary(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Per review author: volume, breadth, mean rating, active period and the
    review count their profile declares."""
    r1 = first_reviews(reviews).filter(F.col("user_id").isNotNull())
    ts = parse_timestamp("date")
    per = r1.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct("business_id").alias("n_businesses"),
        F.avg(rating_or_null("stars")).alias("mean_stars"),
        F.min(ts).alias("first_review"),
        F.max(ts).alias("last_review"))
    u1 = first_users(users).select("user_id", F.col("review_count").alias("declared_review_count"))
    return per.join(u1, "user_id", "left")


USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT r.user_id, count(*) AS n_reviews, count(DISTINCT r.business_id) AS n_businesses,
       avg(CASE WHEN r.stars IN (1, 2, 3, 4, 5) THEN r.stars END) AS mean_stars,
       min({_TS.replace('date', 'r.date')}) AS first_review,
       max({_TS.replace('date', 'r.date')}) AS last_review,
       any_value(u.review_count) AS declared_review_count
FROM {_R1} r LEFT JOIN {_U1} u ON r.user_id = u.user_id
WHERE r.user_id IS NOT NULL
GROUP BY r.user_id
"""


def user_profile_reconciliation(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Declared review count and mean rating against the reviews present."""
    r1 = first_reviews(reviews).filter(F.col("user_id").isNotNull())
    per = r1.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"),
                                    F.avg(rating_or_null("stars")).alias("observed_mean"))
    u1 = first_users(users)
    return (u1.join(per, "user_id", "left")
            .select("user_id", F.col("review_count").alias("declared_count"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("observed_count"),
                    F.col("average_stars").alias("declared_mean"), "observed_mean",
                    (F.col("average_stars") - F.col("observed_mean")).alias("mean_gap")))


USER_PROFILE_RECONCILIATION_SQL = f"""
SELECT u.user_id, u.review_count AS declared_count, coalesce(c.n, 0) AS observed_count,
       u.average_stars AS declared_mean, c.m AS observed_mean,
       u.average_stars - c.m AS mean_gap
FROM {_U1} u LEFT JOIN (
  SELECT user_id, count(*) AS n, avg({_VALID}) AS m FROM {_R1} GROUP BY user_id) c
  ON u.user_id = c.user_id
"""


def monthly_review_volume(reviews: DataFrame) -> DataFrame:
    """Reviews and mean valid rating per calendar month of writing."""
    r1 = first_reviews(reviews).withColumn("_ts", parse_timestamp("date"))
    return (r1.filter(F.col("_ts").isNotNull())
            .groupBy(month_start("_ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.avg(rating_or_null("stars")).alias("mean_stars")))


MONTHLY_REVIEW_VOLUME_SQL = f"""
SELECT date_trunc('month', ts)::TIMESTAMP AS month, count(*) AS n_reviews,
       avg({_VALID}) AS mean_stars
FROM (SELECT *, {_TS} AS ts FROM {_R1}) WHERE ts IS NOT NULL
GROUP BY 1
"""


def category_review_counts(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses listing each category, and the reviews of those businesses."""
    b1 = first_businesses(businesses)
    cats = b1.select("business_id", F.explode(split_list("categories")).alias("category"))
    per = _reviews_per_business(first_reviews(reviews))
    return (cats.join(per, "business_id", "left")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_businesses"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_reviews")))


CATEGORY_REVIEW_COUNTS_SQL = f"""
WITH cats AS (
  SELECT DISTINCT business_id, trim(c, ' \t\n\r') AS category
  FROM (SELECT business_id, unnest(string_split(categories, ',')) AS c FROM {_B1})
  WHERE trim(c, ' \t\n\r') <> ''),
per AS (SELECT business_id, count(*) AS n FROM {_R1} GROUP BY business_id)
SELECT category, count(*) AS n_businesses, coalesce(sum(per.n), 0) AS n_reviews
FROM cats LEFT JOIN per ON cats.business_id = per.business_id
GROUP BY category
"""


def attribute_flag_ratings(businesses: DataFrame) -> DataFrame:
    """Businesses and their mean site rating per parsed (attribute, flag, value)."""
    b1 = first_businesses(businesses)
    return (attribute_entries(b1, ["stars"])
            .groupBy("attribute", "flag", "value")
            .agg(F.count(F.lit(1)).alias("n_businesses"), F.avg("stars").alias("mean_stars")))


_HOURS_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})\z"


def businesses_open_at(businesses: DataFrame, day: str = "Saturday",
                       minute: int = 21 * 60) -> DataFrame:
    """Businesses open on ``day`` at ``minute`` after midnight.

    ``H:M-H:M`` gives opening ``o`` and closing ``c`` minutes; equal means
    open all day, ``c < o`` closes after midnight.
    """
    b1 = first_businesses(businesses)
    v = F.col("hours")[day]

    def part(i):
        return F.regexp_extract(v, _HOURS_PATTERN, i).try_cast("int")

    timed = (b1.filter(v.rlike(_HOURS_PATTERN))
             .select("business_id", "name",
                     (part(1) * 60 + part(2)).cast("int").alias("open_minute"),
                     (part(3) * 60 + part(4)).cast("int").alias("close_minute")))
    o, c, t = F.col("open_minute"), F.col("close_minute"), F.lit(minute)
    is_open = (o == c) | ((o < c) & (o <= t) & (t < c)) | ((c < o) & ((t >= o) | (t < c)))
    return timed.filter(is_open)


def geo_grid_density(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Businesses and their reviews per one-degree latitude/longitude cell."""
    lat, lon = F.col("latitude"), F.col("longitude")
    b1 = (first_businesses(businesses)
          .filter(lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0)))
          .select("business_id", F.floor(lat).cast("int").alias("cell_lat"),
                  F.floor(lon).cast("int").alias("cell_lon")))
    per = _reviews_per_business(first_reviews(reviews))
    return (b1.join(per, "business_id", "left").groupBy("cell_lat", "cell_lon")
            .agg(F.count(F.lit(1)).alias("n_businesses"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_reviews")))


GEO_GRID_DENSITY_SQL = f"""
SELECT CAST(floor(b.latitude) AS INTEGER) AS cell_lat,
       CAST(floor(b.longitude) AS INTEGER) AS cell_lon,
       count(*) AS n_businesses, coalesce(sum(c.n), 0) AS n_reviews
FROM {_B1} b LEFT JOIN (SELECT business_id, count(*) AS n FROM {_R1} GROUP BY business_id) c
  ON b.business_id = c.business_id
WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL
  AND NOT (b.latitude = 0 AND b.longitude = 0)
GROUP BY 1, 2
"""


def top_useful_reviews_per_business(reviews: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` reviews with most useful votes per business (null lowest, ties by id)."""
    r1 = first_reviews(reviews).filter(F.col("business_id").isNotNull())
    w = Window.partitionBy("business_id").orderBy(F.desc_nulls_last("useful"),
                                                  F.asc("review_id"))
    return (r1.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("business_id", F.col("rank").cast("int"), "review_id", "useful", "stars"))


TOP_USEFUL_REVIEWS_PER_BUSINESS_SQL = f"""
SELECT business_id, CAST(rank AS INTEGER) AS rank, review_id, useful, stars FROM (
  SELECT business_id, review_id, useful, stars,
         row_number() OVER (PARTITION BY business_id
                            ORDER BY useful DESC NULLS LAST, review_id) AS rank
  FROM {_R1} WHERE business_id IS NOT NULL)
WHERE rank <= 3
"""


def state_star_histogram(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Valid review ratings per state (the reviewed business's), with shares."""
    r1 = first_reviews(reviews).filter(valid_stars("stars")).select("business_id", "stars")
    b1 = first_businesses(businesses).select("business_id", "state")
    # At most five rows per business reach the join, however many reviews it has.
    rated = r1.groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("n"))
    counts = (rated.join(b1, "business_id").groupBy("state", "stars")
              .agg(F.sum("n").alias("n_reviews")))
    in_state = Window.partitionBy("state")
    return counts.withColumn("share", F.col("n_reviews") / F.sum("n_reviews").over(in_state))


STATE_STAR_HISTOGRAM_SQL = f"""
SELECT state, stars, n_reviews, n_reviews / sum(n_reviews) OVER (PARTITION BY state) AS share
FROM (SELECT b.state, r.stars, count(*) AS n_reviews
      FROM {_R1} r JOIN {_B1} b ON r.business_id = b.business_id
      WHERE r.stars IN (1, 2, 3, 4, 5) GROUP BY b.state, r.stars)
"""


def date_format_profile(reviews: DataFrame) -> DataFrame:
    """How review dates are written: rows and parsed range per format."""
    ts = parse_timestamp("date")
    return (reviews.select(date_format_class("date").alias("format"), ts.alias("_ts"))
            .groupBy("format").agg(F.count(F.lit(1)).alias("n_rows"),
                                   F.min("_ts").alias("min_date"),
                                   F.max("_ts").alias("max_date")))


DATE_FORMAT_PROFILE_SQL = f"""
SELECT format, count(*) AS n_rows, min(ts) AS min_date, max(ts) AS max_date FROM (
  SELECT {_TS} AS ts,
         CASE WHEN date IS NULL THEN 'null'
              WHEN ({_TS}) IS NULL THEN 'other'
              WHEN substr(date, 11, 1) = ' ' THEN 'datetime'
              WHEN substr(date, 11, 1) = 'T' THEN 'iso_t'
              ELSE 'date_only' END AS format
  FROM reviews)
GROUP BY format
"""
