"""Referential sample: the first reviews plus exactly what they refer to."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revel.operators.keys import lookup_first_match
from revel.operators.sampling import head_in_source_order
from revel.session import checkpoint_root
from revel.sources.json_array import write_json_array
from revel.sources.json_lines import first_records, scan_json_lines
from revel.tables import ENTITY_SCHEMAS


@dataclass
class ReferentialSample:
    reviews: DataFrame
    users: DataFrame
    businesses: DataFrame

    def write_documents(self, root: str) -> dict[str, str]:
        """Write each sampled entity as one JSON array document (nulls and
        nesting kept) under ``root``; returns the folder of each entity.
        The sample holds at most ``n`` rows per entity, so one document
        each is bounded."""
        folders = {}
        for entity, df in (("review", self.reviews), ("user", self.users),
                           ("business", self.businesses)):
            folders[entity] = f"{root.rstrip('/')}/{entity}-sample"
            write_json_array(df, folders[entity], documents=1)
        return folders

    def records(self) -> DataFrame:
        """``(entity, record_key, line_no)`` for every sampled record."""
        parts = [self.reviews.select(F.lit("review").alias("entity"),
                                     F.col("review_id").alias("record_key"), "line_no"),
                 self.users.select(F.lit("user").alias("entity"),
                                   F.col("user_id").alias("record_key"), "line_no"),
                 self.businesses.select(F.lit("business").alias("entity"),
                                        F.col("business_id").alias("record_key"), "line_no")]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


def referential_sample(reviews: DataFrame, users: DataFrame, businesses: DataFrame,
                       n: int = 1000) -> ReferentialSample:
    """The ``n`` earliest reviews and, for each distinct user and business key
    they name, the earliest row with that exact key.

    Reviews with unknown or null keys stay in the sample; unknown keys give
    no dimension row.  The head is checkpointed (it is used by every
    output); each dimension is scanned once.
    """
    checkpoint_root(reviews.sparkSession)
    # At most n rows, used five times: computed once, lineage cut.
    head = head_in_source_order(reviews, n).checkpoint()
    user_keys = head.select("user_id").filter(F.col("user_id").isNotNull())
    business_keys = head.select("business_id").filter(F.col("business_id").isNotNull())
    return ReferentialSample(
        reviews=head,
        users=lookup_first_match(users, user_keys, "user_id"),
        businesses=lookup_first_match(businesses, business_keys, "business_id"))


def with_export_position(rows: DataFrame, file_col: str = "file_path",
                         line_col: str = "line_no") -> DataFrame:
    """Replace ``line_col`` with the record's position across all files of
    an export: files in path order, lines in file order.  Only the small
    table of files is ordered as a whole."""
    files = rows.groupBy(file_col).agg(F.max(line_col).alias("_lines"))
    before = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(file_col,
                           F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_off"))
    return (rows.join(offsets, file_col)
            .withColumn(line_col, F.col("_off") + F.col(line_col))
            .drop("_off", "file_name", file_col))


def _records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    rows = scan_json_lines(spark, path, schema)
    if "line_no" in schema.names:
        return rows.drop("file_name", "file_path")
    return with_export_position(rows)


def sample_exports(spark: SparkSession, reviews: str, users: str, businesses: str, n: int = 1000,
                   schemas: Mapping[str, T.StructType] = ENTITY_SCHEMAS) -> ReferentialSample:
    """``referential_sample`` straight from the JSON Lines export files.

    Of the reviews, only as many lines are read as it takes; of users and
    businesses, all.  A malformed line, or a value that does not fit its field,
    fails the job.  ``line_no`` is the record's position in its export, or the
    field of that name where ``schemas`` has one.
    """
    return referential_sample(first_records(spark, reviews, schemas["review"], n),
                              _records(spark, users, schemas["user"]),
                              _records(spark, businesses, schemas["business"]), n)


REFERENTIAL_SAMPLE_SQL = """
WITH head AS (SELECT * FROM reviews ORDER BY line_no LIMIT 1000)
SELECT 'review' AS entity, review_id AS record_key, line_no FROM head
UNION ALL
SELECT 'user', user_id, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS rn FROM users
  WHERE user_id IN (SELECT user_id FROM head)) WHERE rn = 1
UNION ALL
SELECT 'business', business_id, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY line_no) AS rn FROM businesses
  WHERE business_id IN (SELECT business_id FROM head)) WHERE rn = 1
"""
