"""Nested-data helpers: struct entries and flattening."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def struct_entries(df: DataFrame, struct_col: str, keep: Iterable[str],
                   name_col: str = "key", value_col: str = "value") -> DataFrame:
    """One row per field of a struct column, null values kept.

    A null struct yields no rows.  The pairs are built from the schema, so no
    Python touches the data.
    """
    dtype = df.schema[struct_col].dataType
    if not isinstance(dtype, T.StructType):
        raise TypeError(f"{struct_col} is not a struct column")
    s = F.col(struct_col)
    pairs = F.when(s.isNotNull(), F.array(*[
        F.struct(F.lit(f.name).alias(name_col), s[f.name].cast("string").alias(value_col))
        for f in dtype.fields]))
    keep = list(keep)
    return (df.select(*keep, F.explode(pairs).alias("_entry"))
              .select(*keep, F.col(f"_entry.{name_col}"), F.col(f"_entry.{value_col}")))


def _leaves(prefix: str, col: Column, dtype: T.StructType, sep: str, lower: bool,
            presence: bool) -> list[Column]:
    out: list[Column] = []
    if presence:
        out.append(col.isNotNull().alias(f"has_{prefix}"))
    for f in dtype.fields:
        name = f"{prefix}{sep}{f.name.lower() if lower else f.name}"
        child = col[f.name]
        if isinstance(f.dataType, T.StructType):
            out.extend(_leaves(name, child, f.dataType, sep, lower, False))
        else:
            out.append(child.alias(name))
    return out


def flatten_structs(df: DataFrame, sep: str = "_", lower: bool = True,
                    presence_flags: bool = False) -> DataFrame:
    """Lift every nested field to a top-level column.

    Field ``f`` of struct ``s`` becomes ``s<sep>f`` (lower-cased when
    ``lower``).  Top-level scalars come first, in schema order, then each
    struct's leaves; with ``presence_flags`` a boolean ``has_<s>`` precedes
    the leaves of each top-level struct.  A null struct gives null leaves;
    the row count never changes.  It is a single projection.
    """
    scalars = [F.col(f"`{f.name}`") for f in df.schema.fields
               if not isinstance(f.dataType, T.StructType)]
    nested: list[Column] = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            prefix = f.name.lower() if lower else f.name
            nested.extend(_leaves(prefix, F.col(f"`{f.name}`"), f.dataType, sep, lower,
                                  presence_flags))
    return df.select(*scalars, *nested)
