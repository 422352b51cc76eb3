"""Schemas of the review-site exports and loaders for their Parquet copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Business attributes whose values are Python dict literals.
DICT_ATTRIBUTES = ["Ambience", "GoodForMeal", "Music", "BusinessParking", "BestNights"]
# Business attributes that hold scalar literals and stay verbatim.
SCALAR_ATTRIBUTES = ["DietaryRestrictions", "WiFi", "RestaurantsPriceRange2", "Alcohol",
                     "NoiseLevel", "BikeParking"]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
])

USER_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("member_since", T.StringType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("fans", T.LongType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("elite", T.StringType()),
    T.StructField("friends", T.StringType()),
    T.StructField("compliment_hot", T.LongType()),
    T.StructField("compliment_writer", T.LongType()),
])

ATTRIBUTES_TYPE = T.StructType(
    [T.StructField(k, T.StringType()) for k in DICT_ATTRIBUTES + SCALAR_ATTRIBUTES])
HOURS_TYPE = T.StructType([T.StructField(d, T.StringType()) for d in WEEKDAYS])

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("attributes", ATTRIBUTES_TYPE),
    T.StructField("categories", T.StringType()),
    T.StructField("hours", HOURS_TYPE),
])

ENTITY_SCHEMAS = {"review": REVIEW_SCHEMA, "user": USER_SCHEMA, "business": BUSINESS_SCHEMA}


def with_line_no(schema: T.StructType) -> T.StructType:
    """The export schema plus the ``line_no`` position column of the Parquet copies."""
    return T.StructType(list(schema.fields) + [T.StructField("line_no", T.LongType())])


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (``reviews``, ``users``, ``businesses``, ``raw_lines``)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "reviews")


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "users")


def businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "businesses")


def raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "raw_lines")
