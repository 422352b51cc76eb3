"""Erasing users from stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revel.operators.joins import join_dimension
from revel.sources.catalog import table_location

#: Up to so many keys to erase are held by every executor.
MAX_SENT_KEYS = 1_000_000


def erase_users(spark: SparkSession, users: DataFrame, tables: Iterable[str], key: str = "user_id") -> list[str]:
    """Remove every row of ``tables`` whose ``key`` is among those of ``users``.

    The files of a table that holds such rows are all replaced; other tables are
    left alone.  Rows without a key stay.  Returns the tables written.

    What stays is first written in full beside the table, to
    ``<location>-erasure``, and removed once it is in place.  If a run fails, run
    it again before anything else writes the tables: it completes a table whose
    files were being replaced from there.  One writer at a time.
    """
    keys = users.select(key).dropna().distinct()
    # Sent to the rows where possible, so that these stay where they are read.
    few = keys.count() <= MAX_SENT_KEYS
    if few:
        keys = F.broadcast(keys)
    written = []
    for table in tables:
        beside = f"{table_location(spark, table).rstrip('/')}-erasure"
        folder = spark._jvm.org.apache.hadoop.fs.Path(beside)
        system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        stopped = system.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{beside}/_SUCCESS"))
        if stopped:
            _replace_rows(spark, table, beside)
        rows = spark.table(table)
        if not stopped and rows.select(key).join(keys, key, "left_semi").isEmpty():
            continue
        staying = (rows.join(keys, key, "left_anti") if few else
                   join_dimension(rows, keys, key, [c for c in rows.columns if c != key], how="left_anti"))
        staying.select(*rows.columns).write.mode("overwrite").parquet(beside, compression="zstd")
        _replace_rows(spark, table, beside)
        system.delete(folder, True)
        written.append(table)
    return written


def _replace_rows(spark: SparkSession, table: str, folder: str) -> None:
    spark.read.schema(spark.table(table).schema).parquet(folder).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
