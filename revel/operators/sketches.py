"""One-pass, bounded-memory summaries built on Spark's sketch aggregates.

Every function is a single aggregation whose per-task state is a sketch of
fixed size, merged after a partial (map-side) aggregation, so a key holding
a large share of the rows never concentrates raw rows in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, cols: Iterable[str], max_items: int = 64,
                   tracked: int = 4096) -> tuple[int, dict[str, list[tuple[object, int]]]]:
    """Total rows and the most frequent values of each column, in one scan.

    Uses ``approx_top_k`` (a frequent-items sketch).  Estimated counts are
    within about ``3.5 / tracked`` of the row count of the true counts.
    Only ``max_items`` values per column reach the driver.
    """
    cols = list(cols)
    aggs = [F.expr(f"approx_top_k(`{c}`, {int(max_items)}, {int(tracked)})").alias(f"_top{i}")
            for i, c in enumerate(cols)]
    row = df.agg(F.count(F.lit(1)).alias("_n"), *aggs).collect()[0]
    tops = {c: [(t["item"], int(t["count"])) for t in (row[f"_top{i}"] or [])]
            for i, c in enumerate(cols)}
    return int(row["_n"]), tops


def hot_keys(df: DataFrame, cols: Iterable[str], min_fraction: float = 0.01,
             ) -> dict[str, dict[object, int]]:
    """Non-null values of each column holding at least ``min_fraction`` of rows."""
    total, tops = frequent_items(df, cols, max_items=math.ceil(1 / min_fraction) + 1)
    floor = max(1, int(total * min_fraction))
    return {c: {k: n for k, n in items if k is not None and n >= floor}
            for c, items in tops.items()}


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01,
                  error: float = 0.0005) -> DataFrame:
    """Values of ``col`` holding at least ``support`` of all rows, with counts.

    One pass with a frequent-items sketch sized so that estimates are within
    ``error`` of the row count.  A value is reported when its estimate
    reaches ``support - error``, which keeps every true heavy hitter and no
    value below ``support - 2 * error``.  Null is never reported.
    """
    # Every value whose estimate can reach the threshold has at least
    # (support - 2 * error) of the rows, so at most this many compete for it.
    k = int(math.ceil(1.0 / max(support - 2 * error, 1e-9))) + 1
    tracked = 1 << int(math.ceil(math.log2(max(4.0 / error, 64))))
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 F.expr(f"approx_top_k(`{col}`, {k}, {tracked})").alias("top"))
    items = agg.select("n_rows", F.explode("top").alias("t"))
    return (items
            .filter(F.col("t.item").isNotNull()
                    & (F.col("t.count") >= (support - error) * F.col("n_rows")))
            .select(F.col("t.item").alias(col), F.col("t.count").cast("bigint").alias("est_rows")))


def approx_distinct_per_group(df: DataFrame, group: str, col: str, out: str,
                              lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null ``col`` values per ``group`` (HLL sketch).

    The sketch ignores empty strings, so every value gets a prefix.

    Small groups are counted exactly: the sketch keeps exact coupons until it
    fills.  At ``lg_k = 14`` the relative standard error is below 1%.
    """
    return (df.filter(F.col(group).isNotNull())
              .groupBy(group)
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col)), lg_k))
                   .cast("bigint").alias(out)))


def approx_quantiles_per_group(df: DataFrame, group: str, col: str,
                               probabilities: list[float], names: list[str],
                               accuracy: int = 10000, count_col: str = "n_rows") -> DataFrame:
    """Exact row count and approximate quantiles of ``col`` per group.

    ``percentile_approx`` has rank error at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx(F.col(col), probabilities, accuracy)
    grouped = df.groupBy(group).agg(F.count(F.lit(1)).alias(count_col), q.alias("_q"))
    return grouped.select(group, count_col,
                          *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])
