"""Helpers for operators that read texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 2 << 20,
                column: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of at most ``max_bytes`` of text.

    A slice always holds at least one row, so a longer text comes alone.  The
    Python objects made from a slice stay small whatever the batch size is.
    """
    for batch in batches:
        sizes = batch.column(column).nbytes
        if sizes <= max_bytes:
            if batch.num_rows:
                yield batch
            continue
        start, used = 0, 0
        for row, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            size = size or 0
            if used and used + size > max_bytes:
                yield batch.slice(start, row - start)
                start, used = row, 0
            used += size
        yield batch.slice(start)


def broadcast_if_small(table: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Mark a stored table of ids or keys for broadcast if it has at most
    ``max_rows`` rows (some 16 to 32 bytes each); otherwise leave the join to
    Spark.  Counting a stored Parquet table reads only its footers."""
    return F.broadcast(table) if table.count() <= max_rows else table


@contextmanager
def small_batches(spark: SparkSession, max_bytes: int = 4 << 20) -> Iterator[None]:
    """Within this block, hand Python workers at most about ``max_bytes`` of rows
    at once.  Spark would fill a batch with ten thousand rows, however long
    their texts are, and hold it in the executor and in the worker."""
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous = spark.conf.get(setting, None)
    spark.conf.set(setting, str(max_bytes))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, previous)


def stored(table: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Write a table to a new folder and read it back, which cuts its lineage."""
    with small_batches(table.sparkSession):
        table.write.parquet(path, compression=compression)
    return table.sparkSession.read.parquet(path)
