"""A stored table with one current row per key, kept in key buckets.

Buckets are partitions of a Parquet table.  A merge reads and rewrites only the
buckets that hold keys of the batch, so its work follows the batch and not the
table.  New contents are first written in full beside the table.  A run that
stops while they replace the old ones leaves them there, and the next to open the
table puts them in place first.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revel.operators.keys import last_row_per_key
from revel.session import scratch_path
from revel.sources.catalog import ensure_database


class KeyedTable:
    """``database.table``, stored in ``folder`` with one row per ``key``.

    The folder may hold the table already, from this or an earlier session;
    ``buckets`` must then be the same.  Choose it so that a bucket holds some
    gigabytes at most.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str, table: str, key: str,
                 schema: T.StructType, buckets: int = 64):
        self.spark, self.key, self.buckets = spark, key, buckets
        self.folder = f"{folder.rstrip('/')}/{table}"
        self.name = f"`{database}`.`{table}`"
        self.columns = schema.fieldNames()
        ensure_database(spark, database, f"{folder.rstrip('/')}/{database}.db")
        if not spark.catalog.tableExists(self.name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(f"CREATE TABLE {self.name} ({columns}, bucket INT) USING parquet "
                      f"PARTITIONED BY (bucket) LOCATION '{self.folder}'")
            if self._exists(self.folder):
                spark.sql(f"MSCK REPAIR TABLE {self.name}")
        system, complete = self._path(f"{self.folder}-pending-*/touched/_SUCCESS")
        for found in system.globStatus(complete) or []:
            pending = found.getPath().getParent().getParent().toString()
            if not self._exists(f"{pending}/in-place"):
                self._put_in_place(pending)

    def bucket_of(self, key: str | Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def rows(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """The current rows with their ``bucket``; of some buckets only, if given."""
        table = self.spark.table(self.name)
        return table if buckets is None else table.filter(F.col("bucket").isin(list(buckets)))

    def merge(self, updates: DataFrame, order: str) -> int:
        """Of each key keep the row with the largest ``order``, stored or new.

        Returns the number of buckets written: none where every row is known
        already.  Null is a key like any other.
        """
        latest = last_row_per_key(updates.select(*self.columns), self.key, order)
        staged = scratch_path(self.spark, "updates")
        latest.withColumn("bucket", self.bucket_of(self.key)).write.parquet(staged)
        latest = self.spark.read.parquet(staged)
        touched = [r[0] for r in latest.select("bucket").distinct().collect()]
        known = self.rows(touched).select(F.col(self.key).alias("_key"), F.col(order).alias("_order"))
        newer = latest.join(known, latest[self.key].eqNullSafe(known["_key"]), "left").filter(
            F.col("_order").isNull() | (F.col(order) > F.col("_order"))).select(latest.columns)
        touched = [r[0] for r in newer.select("bucket").distinct().collect()]
        if touched:
            both = self.rows(touched).unionByName(latest.filter(F.col("bucket").isin(touched)))
            self.replace(last_row_per_key(both, self.key, order), touched)
        return len(touched)

    def replace(self, rows: DataFrame, touched: list[int]) -> None:
        """Make ``rows`` the whole contents of the ``touched`` buckets."""
        pending = f"{self.folder}-pending-{uuid.uuid4().hex[:12]}"
        rows = rows.select(*self.columns, "bucket").hint("rebalance", "bucket")
        rows.write.partitionBy("bucket").parquet(f"{pending}/rows")
        # Written last: its success file says that the contents are complete.
        self.spark.createDataFrame([(b,) for b in touched], "bucket int").coalesce(1).write.parquet(f"{pending}/touched")
        self._put_in_place(pending)
        system, made_here = self._path(pending)
        system.delete(made_here, True)

    def _put_in_place(self, pending: str) -> None:
        schema = self.spark.table(self.name).schema
        rows = self.spark.read.schema(schema).parquet(f"{pending}/rows")
        touched = {r[0] for r in self.spark.read.parquet(f"{pending}/touched").collect()}
        filled = {r[0] for r in rows.select("bucket").distinct().collect()}
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket")
         .parquet(self.folder))
        for bucket in touched - filled:
            rows.drop("bucket").limit(0).write.mode("overwrite").parquet(f"{self.folder}/bucket={bucket}")
        self.spark.sql(f"MSCK REPAIR TABLE {self.name}")
        self.spark.catalog.refreshTable(self.name)
        system, mark = self._path(f"{pending}/in-place")
        system.create(mark).close()

    def _path(self, path: str):
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()), hadoop

    def _exists(self, path: str) -> bool:
        system, hadoop = self._path(path)
        return system.exists(hadoop)
