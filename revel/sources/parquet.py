"""Parquet sinks with the two rerun behaviours of the review jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet_append(df: DataFrame, path: str) -> None:
    """Add the rows under ``path``; earlier runs' files stay."""
    df.write.mode("append").parquet(path)


def write_parquet_replace(df: DataFrame, path: str) -> None:
    """Replace whatever an earlier run wrote at ``path``."""
    df.write.mode("overwrite").parquet(path)


def read_parquet(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
