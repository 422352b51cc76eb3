"""Checked projection, renaming and dropping of columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def _missing(df: DataFrame, names: Iterable[str]) -> list[str]:
    have = set(df.columns)
    return [n for n in names if n not in have]


def select_fields(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the listed columns, in the given order; a missing one is an error."""
    names = list(names)
    missing = _missing(df, names)
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[f"`{n}`" for n in names])


def rename_fields(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns.  Unlike ``withColumnsRenamed`` this refuses a missing
    source column and any result with names equal up to case."""
    missing = _missing(df, mapping)
    if missing:
        raise ValueError(f"columns not found: {missing}")
    result = [mapping.get(c, c) for c in df.columns]
    folded = [c.lower() for c in result]
    clashes = sorted({c for c in result if folded.count(c.lower()) > 1})
    if clashes:
        raise ValueError(f"renaming would create duplicate columns: {clashes}")
    return df.withColumnsRenamed(dict(mapping))


def drop_fields(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by exact name, dots taken literally; a missing one is an error."""
    names = list(names)
    missing = _missing(df, names)
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[f"`{c}`" for c in df.columns if c not in names])
