"""Equi-joins of a large fact table to dimensions, safe against hot keys.

A key that holds a large share of the fact rows (one business with a tenth
of all reviews, say) would put all of them into one shuffle partition of a
sort-merge join.  ``join_dimension`` counts the rows of each key, gives those
above what a task should get a number of salt values in proportion, spreads the
fact rows of such a key over the salts by a hash of stable row columns, and
replicates the matching dimension rows once per salt.  Other keys get salt 0 and
join as usual.  The extra work reads the key columns only.
"""

from __future__ import annotations

import math
from collections import OrderedDict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revel.operators.sketches import hot_keys


# For each hot key, how many salts its rows are spread over.
Salts = Mapping[object, int]


def _salts(counts: Mapping[object, int], rows_per_task: int) -> Salts | None:
    return {k: math.ceil(n / rows_per_task) for k, n in counts.items() if n > rows_per_task} or None


def _counts_above(fact: DataFrame, keys: Iterable[str], rows: int) -> dict[str, dict[object, int]]:
    """The values of each key column that more than ``rows`` rows have, with their
    counts: one for every ``rows`` rows of the table at most."""
    keys = list(keys)
    if fact.select(*keys).count() <= rows:
        return {k: {} for k in keys}
    return {k: {r[0]: r["count"] for r in fact.groupBy(k).count().filter(F.col(k).isNotNull() & (F.col("count") > rows)).collect()}
            for k in keys}


def _with_salts(df: DataFrame, key: str, salts: Salts | Column | None) -> DataFrame:
    """Add ``_salts``, the number of salts of each row's key."""
    if salts is None:
        return df.withColumn("_salts", F.lit(1))
    if isinstance(salts, Column):
        return df.withColumn("_salts", F.coalesce(F.element_at(salts, F.col(key)), F.lit(1)))
    kind = df.schema[key].dataType.simpleString()
    hot = df.sparkSession.createDataFrame(list(salts.items()), f"_hot {kind}, _salts int")
    return (df.join(F.broadcast(hot), df[key] == hot["_hot"], "left").drop("_hot")
            .withColumn("_salts", F.coalesce("_salts", F.lit(1))))


def salted_join(fact: DataFrame, dim: DataFrame, key: str, salts: Salts | Column | None,
                salt_by: Iterable[str], how: str = "inner") -> DataFrame:
    """Join on ``key`` with hot keys spread over several salt values.

    ``salts`` gives hot key values their number of salts (others use one);
    ``salt_by`` names fact columns whose hash picks a row's salt, so a
    recomputed task makes the same choice.  Null keys match nothing; an outer
    join keeps their rows and spreads them over all tasks.
    """
    if salts is None and how == "inner":
        return fact.join(dim, key, how)
    spread = F.when(F.col(key).isNull(), F.lit(1 << 16)).otherwise(F.col("_salts"))
    f = (_with_salts(fact, key, salts).withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), spread))
         .drop("_salts"))
    d = _with_salts(dim, key, salts).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")
    return f.join(d, [key, "_salt"], how).drop("_salt")


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, salt_by: Iterable[str],
                   how: str = "inner", hot_fraction: float | None = None,
                   rows_per_task: int = 1_000_000, hot: dict | None = None) -> DataFrame:
    """Join a dimension to a fact table, salting every key with more than
    ``rows_per_task`` rows.

    With ``hot_fraction`` only keys with that share of the rows are looked for,
    which takes a single pass.  ``hot`` may pass known counts and skip the search.
    """
    if hot is None:
        salts = hot_key_salts(fact, [key], hot_fraction, rows_per_task)[key]
    else:
        salts = _salts(hot, rows_per_task)
    return salted_join(fact, dim, key, salts, list(salt_by), how)


_FOUND: OrderedDict = OrderedDict()


def hot_key_salts(fact: DataFrame, keys: Iterable[str], hot_fraction: float | None = None,
                  rows_per_task: int = 1_000_000) -> dict[str, Salts | None]:
    """Salts of several key columns, for ``salted_join``; see ``join_dimension``.

    The counts are remembered per query plan (``semanticHash``) for
    the session, so reports built on the same fact plan do not repeat the
    search.  A remembered result can only be stale in balance, never in
    rows: salting joins every key correctly whatever it says.
    """
    keys = list(keys)
    memo = (fact.sparkSession.sparkContext.applicationId, fact.semanticHash(), tuple(keys),
            hot_fraction, rows_per_task)
    found = _FOUND.get(memo)
    if found is None:
        found = _counts_above(fact, keys, rows_per_task) if hot_fraction is None else hot_keys(fact, keys, min_fraction=hot_fraction)
        _FOUND[memo] = found
        while len(_FOUND) > 64:
            _FOUND.popitem(last=False)
    return {k: _salts(v, rows_per_task) for k, v in found.items()}
