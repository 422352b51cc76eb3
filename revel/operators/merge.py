"""Replacing what a catalog table shows.

New contents go to a fresh folder that the table is then pointed at, so a reader
never sees a half-written table.  Earlier folders are left in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def replace_table(spark: SparkSession, table: str, df: DataFrame, root: str) -> str:
    """Point ``table`` at a fresh folder holding ``df``.

    Readers see either the old or the new contents, never a mix; the old
    folder is left in place.  Returns the new folder.
    """
    location = f"{root.rstrip('/')}/{table.split('.')[-1]}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=location, source="parquet")
    return location
