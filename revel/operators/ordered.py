"""Running aggregates over a global order without a single-partition window.

A window ordered over the whole table has no partition key and runs in one
task.  ``running_max_before`` computes, for every row, the maximum of a
column over all rows earlier in the order, as a two-level scan: rows are
cut into ranges of the order column, the maximum of each range is taken in
a partial aggregation, a prefix over the (small) table of ranges gives the
maximum of everything before each range, and a window inside each range
adds the rows before it.  Every range is a separate task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(df: DataFrame, order: str, value: str, out: str,
                       rows_per_range: int = 1_000_000,
                       min_ranges: int | None = None,
                       bounds_of: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the max of ``value`` over rows with a smaller ``order``.

    ``order`` must be an integral column; rows with equal ``order`` do not
    see each other.  Null values are ignored; ``out`` is null when no
    earlier row has a value.  Ranges hold about ``rows_per_range`` rows,
    and there are at least ``min_ranges`` of them (default: the shuffle
    partition count) so the per-range windows use the whole cluster.
    ``bounds_of`` may name a cheaper frame with the same ``order`` values
    (or a superset) to size the ranges from.
    """
    source = bounds_of if bounds_of is not None else df
    bounds = source.agg(F.min(order).alias("lo"), F.max(order).alias("hi"),
                        F.count(F.lit(1)).alias("n")).collect()[0]
    if bounds["n"] == 0:
        return df.withColumn(out, F.lit(None).cast(df.schema[value].dataType))
    lo, hi, n = bounds["lo"], bounds["hi"], bounds["n"]
    if min_ranges is None:
        min_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(1, -(-n // rows_per_range), min(min_ranges, n))
    width = max(1, -(-(hi - lo + 1) // ranges))
    cut = df.withColumn("_range", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)))
    # Rows with a smaller order inside the same range; ties on order excluded.
    inside = (Window.partitionBy("_range").orderBy(order)
              .rangeBetween(Window.unboundedPreceding, -1))
    scanned = cut.withColumn("_inside", F.max(value).over(inside))
    # The per-range maxima come from the same partitioned rows (no new shuffle).
    range_max = scanned.groupBy("_range").agg(F.max(value).alias("_rmax"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = range_max.select("_range", F.max("_rmax").over(earlier).alias("_before"))
    return (scanned.join(F.broadcast(prefix), "_range")
            .withColumn(out, F.greatest("_before", "_inside"))
            .drop("_range", "_before", "_inside"))
