"""Head-of-file and random sampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def head_in_source_order(df: DataFrame, n: int = 1000, order: str = "line_no") -> DataFrame:
    """The ``n`` rows with the smallest ``order`` value (all rows if fewer).

    Planned as ``TakeOrderedAndProject``: every task keeps its own top ``n``
    and only those meet in the final merge, so the result does not depend on
    how the input is split.
    """
    return df.orderBy(F.col(order).asc()).limit(n)


def uniform_hash(cols: list[str], seed: int) -> Column:
    """A value in [0, 1) that depends only on the row's columns and the seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def stratified_sample(df: DataFrame, strata_col: str, fractions, seed: int,
                      key_cols: list[str]) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``fractions`` is one fraction for every stratum or a mapping from
    stratum value to fraction (key ``None`` for the null stratum; strata not
    named get 0).  The draw is a hash of ``key_cols`` and the seed, so the
    same input and seed give the same rows however the data is partitioned,
    and re-running a lost task reproduces its choice.
    """
    u = uniform_hash(key_cols, seed)
    if isinstance(fractions, Mapping):
        s = F.col(strata_col)
        p = F.lit(0.0)
        for value, frac in fractions.items():
            hit = s.isNull() if value is None else (s == F.lit(value))
            p = F.when(hit, F.lit(float(frac))).otherwise(p)
    else:
        p = F.lit(float(fractions))
    return df.filter(u < p)
