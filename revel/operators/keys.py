"""Key-based operators: first/last row per key, distinct keys, semi joins.

"First" and "last" follow an explicit order column (``line_no``, the
record's position in its export), never the order rows happen to be read
in.  All of them are window or join plans that Spark partitions by key;
``row_number() == 1`` filters are planned with a partial ``WindowGroupLimit``
before the shuffle, so only one row per key and map task crosses the
network.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_cols(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _ranked(df: DataFrame, key, order: Column) -> DataFrame:
    w = Window.partitionBy(*_key_cols(key)).orderBy(order)
    return df.withColumn("_rn", F.row_number().over(w))


def first_row_per_key(df: DataFrame, key, order: str = "line_no") -> DataFrame:
    """The whole row with the smallest ``order`` value for each key."""
    return _ranked(df, key, F.col(order).asc()).filter("_rn = 1").drop("_rn")


def first_of_few_copies(df: DataFrame, key: str, folder: str, order: str = "line_no",
                        max_repeated: int = 1_000_000) -> DataFrame:
    """``first_row_per_key`` for long rows of which few share a key.

    Only rows with a key that occurs again are shuffled; the others stay where they
    are read.  Those keys are stored in the new ``folder``.  If there are more than
    ``max_repeated`` of them, all rows are shuffled.
    """
    df.groupBy(F.col(key).alias("_repeated")).count().filter("count > 1").select("_repeated").write.parquet(folder)
    repeated = df.sparkSession.read.parquet(folder)
    if repeated.count() > max_repeated:
        return first_row_per_key(df, key, order)
    again = df[key].eqNullSafe(repeated["_repeated"])
    return (df.join(F.broadcast(repeated), again, "left_anti")
            .unionByName(first_row_per_key(df.join(F.broadcast(repeated), again, "left_semi"), key, order)))


def last_row_per_key(df: DataFrame, key, order: str = "line_no") -> DataFrame:
    """The whole row with the largest ``order`` value for each key."""
    return _ranked(df, key, F.col(order).desc()).filter("_rn = 1").drop("_rn")


def first_row_with_copies(df: DataFrame, key, order: str = "line_no",
                          copies_col: str = "n_copies") -> DataFrame:
    """First row per key plus the number of rows sharing its key.

    The count is a partial aggregation and the first row a cut window, so
    a key with a very large number of copies never has them gathered in one
    task; the two one-row-per-key results are then joined.  Keys are
    compared null-safely, so a null key is one group, as in ``groupBy``.
    """
    keys = _key_cols(key)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(copies_col))
    counts = counts.select(*[F.col(k).alias(f"_c_{k}") for k in keys], copies_col)
    first = first_row_per_key(df, keys, order)
    cond = None
    for k in keys:
        c = first[k].eqNullSafe(counts[f"_c_{k}"])
        cond = c if cond is None else cond & c
    return first.join(counts, cond).drop(*[f"_c_{k}" for k in keys])


def distinct_keys(df: DataFrame, kinds: Mapping[str, str], kind_col: str = "key_kind",
                  value_col: str = "key_value") -> DataFrame:
    """Distinct values of several key columns, each tagged with its kind.

    ``kinds`` maps a kind name to a column.  Each column is de-duplicated on
    its own (not as pairs); null is one value.
    """
    parts = [df.select(F.lit(kind).alias(kind_col), F.col(col).alias(value_col)).distinct()
             for kind, col in kinds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def semi_join_keys(df: DataFrame, keys: DataFrame, key: str, keys_col: str | None = None,
                   null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``keys``; each kept once.

    With ``null_safe`` a null key matches a null in ``keys``.  The key side
    is de-duplicated first (a partial aggregation), so a key repeated in a
    large share of ``keys`` rows reaches the join as one row per task, not
    as one skewed partition that a semi join could not split.
    """
    keys_col = keys_col or key
    k = keys.select(F.col(keys_col).alias("_semi_key")).distinct()
    cond = (df[key].eqNullSafe(k["_semi_key"]) if null_safe
            else df[key] == k["_semi_key"])
    return df.join(k, cond, "left_semi")


def lookup_first_match(dim: DataFrame, keys: DataFrame, key: str,
                       keys_col: str | None = None, order: str = "line_no",
                       null_safe: bool = False) -> DataFrame:
    """For each requested key, the earliest ``dim`` row with that key.

    Keys with no row give nothing.  The semi join runs before the window so
    only referenced keys are ranked.
    """
    return first_row_per_key(semi_join_keys(dim, keys, key, keys_col, null_safe), key, order)
