"""Streaming review queries: ingest, wide-table append, monthly counts and
first-arrival de-duplication."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revel.functions.dates import month_start, parse_timestamp
from revel.functions.sentiment import Model, lexicon_model
from revel.operators.joins import Salts, salted_join
from revel.operators.merge import replace_table
from revel.plans.common import rating_or_null
from revel.plans.review import process_review
from revel.plans.wide import WIDE_COLUMNS


def review_stream(spark: SparkSession, source: str, schema: T.StructType,
                  files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stream of review rows from files arriving in ``source``."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(source)


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool,
           name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="0 seconds")
    return writer.start()


def start_review_ingest(stream: DataFrame, sink: str, checkpoint: str,
                        model_factory: Callable[[], Model] = lexicon_model,
                        available_now: bool = True) -> StreamingQuery:
    """Keep a processed review table (as ``process_review``) current.

    The file sink commits each batch in its own log, tied to the checkpoint,
    so readers of ``sink`` see every row exactly once.
    """
    return _start(process_review(stream, model_factory), sink, checkpoint, available_now)


def start_wide_table_append(stream: DataFrame, users: DataFrame, businesses: DataFrame,
                            sink: str, checkpoint: str,
                            model_factory: Callable[[], Model] = lexicon_model,
                            available_now: bool = True,
                            salts: dict[str, Salts | None] | None = None) -> StreamingQuery:
    """Join arriving reviews to the current processed user and business
    tables (stream-static inner joins) and append the wide rows.

    Adaptive skew handling does not run inside micro-batches, so hot keys
    can be salted with ``salts`` (``revel.operators.joins.hot_key_salts``
    over the reviews seen so far); other keys join as usual.
    """
    salts = salts or {}
    r = process_review(stream, model_factory).select(
        "review_id", "user_id", "business_id", "useful", "stars_of_review",
        "sentiment_analysis_of_review", "line_no")
    b = businesses.select("business_id", "business_name", "city", "state", "postal_code",
                          "latitude", "longitude", "review_count_of_business",
                          "stars_of_business")
    u = users.select("user_id", "user_name", "review_count_of_user", "cool")
    salt_by = ["review_id", "line_no"]
    wide = salted_join(r, b, "business_id", salts.get("business_id"), salt_by)
    wide = salted_join(wide, u, "user_id", salts.get("user_id"), salt_by)
    return _start(wide.select(*WIDE_COLUMNS), sink, checkpoint, available_now)


def start_monthly_counts(stream: DataFrame, table: str, root: str, checkpoint: str,
                         available_now: bool = True, state_partitions: int = 8
                         ) -> StreamingQuery:
    """Running rows and mean valid rating per month of writing, kept in ``table``.

    No watermark: a review counts however late it arrives.  The state is one
    row per month, so it is kept in ``state_partitions`` partitions whatever
    the session's shuffle setting (partial aggregation leaves at most one
    row per month and task to shuffle).  After each batch the table is
    pointed at a new folder with the complete current counts, so a replayed
    batch stores the same result and readers never see a partial one.
    """
    ts = parse_timestamp("date")
    counts = (stream.withColumn("_ts", ts).filter(F.col("_ts").isNotNull())
              .groupBy(month_start("_ts").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.sum(rating_or_null("stars")).alias("_sum"),
                   F.count(rating_or_null("stars")).alias("_n")))

    def store(batch: DataFrame, batch_id: int) -> None:
        result = batch.select(
            "month", "n_rows",
            F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("mean_stars"))
        replace_table(batch.sparkSession, table, result, root)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="0 seconds")
    # The query copies the session's settings when it starts, and a restart
    # keeps the partition count recorded in the checkpoint.
    conf = stream.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


#: Bytes of rows that a task gathers before it drops the repeats among them.
COMPACT_BYTES = 64 << 20


def first_in_batch(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Of each micro-batch, the row with the smallest ``order`` for each key.

    No state is kept: rows of a key meet in one task, which keeps the first.
    """
    def first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compact(found: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
            table = pa.Table.from_batches(found).sort_by(order)
            at = pa.table({"key": table[key], "at": pa.array(range(len(table)), pa.int64())})
            return table.take(at.group_by("key").aggregate([("at", "min")])["at_min"]).to_batches()

        found, limit = [], COMPACT_BYTES
        for batch in batches:
            found.append(batch)
            if sum(b.nbytes for b in found) > limit:
                found = compact(found)
                limit = COMPACT_BYTES + 2 * sum(b.nbytes for b in found)
        if found:
            yield from compact(found)

    return rows.repartition(key).mapInArrow(first_rows, rows.schema)


def start_dedupe(stream: DataFrame, sink: str, checkpoint: str, key: str = "review_id",
                 order: str = "line_no", available_now: bool = True) -> StreamingQuery:
    """Write the first arrival of each key, whatever the batch boundaries.

    Rows arrive in ``order``.  The keys seen so far are the query's state, kept
    on the executors' disks and saved in ``checkpoint``, so a batch costs the
    same however much came before it.  The sink takes each batch once, also if
    the query is restarted half-way.
    """
    conf = stream.sparkSession.conf
    provider = "spark.sql.streaming.stateStore.providerClass"
    previous = conf.get(provider)
    # The default keeps all keys in memory; the query takes the setting along when it starts.
    conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return _start(first_in_batch(stream, key, order).dropDuplicates([key]), sink, checkpoint, available_now)
    finally:
        conf.set(provider, previous)
