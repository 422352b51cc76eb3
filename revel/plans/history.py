"""Every version of a record that is delivered again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def change_history(records: DataFrame, key: str, order: str,
                   rows_per_range: int = 1_000_000) -> DataFrame:
    """One row per version of each ``key``, with all columns of ``records``.

    Read in ``order`` (an integral column), a record starts a new version
    when any other column differs from the record before it of the same key;
    nulls equal nulls, and a null struct differs from a struct of nulls.  Added
    columns: ``version`` from 1, ``first_<order>`` and ``last_<order>``,
    ``n_records``, ``changed_columns`` (comma-joined, null for version 1) and
    ``is_current``.  Rows equal in ``order`` must be copies of each other.

    A key may hold most of the rows, so its records are cut into ranges of
    ``order``.  Windows run inside a range; what they need from earlier ranges
    is one row per key and range.
    """
    values = [c for c in records.columns if c not in (key, order)]
    size = records.agg(F.min(order).alias("low"), F.max(order).alias("high"),
                       F.count(F.lit(1)).alias("rows")).first()
    ranges = max(1, -(-size["rows"] // rows_per_range))
    low = size["low"] or 0
    width = max(1, -(-((size["high"] or 0) - low + 1) // ranges))
    row = F.struct(*[F.col(f"`{c}`") for c in values])
    cut = records.select(F.col(key).alias("_key"), F.col(order).alias("_order"), row.alias("_row"),
                         F.floor((F.col(order) - low) / width).alias("_range"))
    in_range = Window.partitionBy("_key", "_range").orderBy("_order")
    by_range = Window.partitionBy("_key").orderBy("_range")

    last_rows = cut.groupBy("_key", "_range").agg(F.max_by("_row", "_order").alias("_row"))
    carried = last_rows.select("_key", "_range", F.lag("_row").over(by_range).alias("_carried"))
    seen = _join_ranges(cut.withColumn("_previous", F.lag("_row").over(in_range)), carried)
    previous = F.coalesce("_previous", "_carried")
    changed = F.concat_ws(",", *[F.when(~F.col("_row")[c].eqNullSafe(F.col("_before")[c]), F.lit(c))
                                 for c in values])
    compared = (seen.withColumn("_before", previous)
                .withColumn("_changed", F.when(F.col("_before").isNotNull(), changed))
                .withColumn("_starts", (F.col("_before").isNull() | (F.col("_changed") != ""))
                            .cast("bigint"))
                .drop("_previous", "_carried", "_before"))

    starts = compared.groupBy("_key", "_range").agg(F.sum("_starts").alias("_n"))
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select("_key", "_range",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(Window.partitionBy("_key")).alias("_versions"))
    # The default frame takes in rows equal in order, so copies share a version.
    numbered = _join_ranges(compared.withColumn("_nth", F.sum("_starts").over(in_range)), offsets)
    versions = (numbered.withColumn("version", F.col("_offset") + F.col("_nth"))
                .groupBy("_key", "version")
                .agg(F.min("_order").alias(f"first_{order}"), F.max("_order").alias(f"last_{order}"),
                     F.count(F.lit(1)).alias("n_records"),
                     F.max(F.when(F.col("_starts") == 1, F.col("_changed"))).alias("changed_columns"),
                     (F.max("_versions") == F.col("version")).alias("is_current"),
                     F.any_value("_row").alias("_row")))
    return versions.select(F.col("_key").alias(key), "version", f"first_{order}", f"last_{order}",
                           "n_records", "changed_columns", "is_current",
                           *[F.col("_row")[c].alias(c) for c in values])


def _join_ranges(rows: DataFrame, per_range: DataFrame) -> DataFrame:
    """Add the columns of ``per_range`` to the rows of the same key, null keys included."""
    other = per_range.withColumnsRenamed({"_key": "_other_key", "_range": "_other_range"})
    same = (rows["_key"].eqNullSafe(other["_other_key"])
            & (rows["_range"] == other["_other_range"]))
    return rows.join(other, same).drop("_other_key", "_other_range")


BUSINESS_CHANGE_HISTORY_SQL = """
WITH seen AS (
  SELECT *, lag(line_no) OVER w IS NULL AS is_first,
    concat_ws(',', {differences}) AS changed
  FROM businesses WINDOW w AS (PARTITION BY business_id ORDER BY line_no)),
numbered AS (
  SELECT *, sum(CASE WHEN is_first OR changed <> '' THEN 1 ELSE 0 END)
    OVER (PARTITION BY business_id ORDER BY line_no) AS version
  FROM seen)
SELECT business_id, version, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
  count(*) AS n_records,
  max(CASE WHEN NOT is_first AND changed <> '' THEN changed END) AS changed_columns,
  version = max(version) OVER (PARTITION BY business_id) AS is_current,
  any_value(name) AS name, any_value(stars) AS stars, any_value(review_count) AS review_count,
  any_value(is_open) AS is_open
FROM numbered GROUP BY business_id, version
""".format(differences=", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END"
    for c in ["name", "address", "city", "state", "postal_code", "latitude", "longitude", "stars",
              "review_count", "is_open", "attributes", "categories", "hours"]))
