"""Streaming jobs over review files that arrive in line_no order."""

import time

from pyspark.sql import functions as F

from revel import tables
from revel.plans import audits, jobs
from revel.session import scratch_path
from revel.streaming import reviews
from revel.streaming.reviews import (review_stream, start_dedupe,
                                     start_monthly_counts,
                                     start_review_ingest)


def arrivals(spark, base, chunks=5):
    r = tables.reviews(spark, base)
    lo, hi = r.agg(F.min("line_no"), F.max("line_no")).first()
    width = (hi - lo) // chunks + 1
    folder = scratch_path(spark, "arrivals")
    for i in range(chunks):
        (r.filter((F.col("line_no") >= lo + i * width) & (F.col("line_no") < lo + (i + 1) * width))
         .coalesce(1).write.mode("append").parquet(folder))
        time.sleep(0.05)
    return folder, r.schema


def test_dedupe_stream_equals_batch(spark, odd):
    src, schema = arrivals(spark, odd)
    sink, ckpt = scratch_path(spark, "sink"), scratch_path(spark, "ckpt")
    start_dedupe(review_stream(spark, src, schema, 1), sink, ckpt).awaitTermination()
    got = sorted(map(repr, spark.read.parquet(sink).collect()))
    exp = sorted(map(repr, audits.dedupe_reviews(tables.reviews(spark, odd))
                     .drop("n_copies").collect()))
    assert got == exp


def test_dedupe_restart_neither_loses_nor_repeats(spark, odd):
    src, schema = arrivals(spark, odd, chunks=6)
    sink, ckpt = scratch_path(spark, "sink"), scratch_path(spark, "ckpt")
    q = start_dedupe(review_stream(spark, src, schema, 1), sink, ckpt, available_now=False)
    deadline = time.time() + 60
    while time.time() < deadline and not (q.lastProgress and q.lastProgress["batchId"] >= 1):
        time.sleep(0.05)
    q.stop()
    start_dedupe(review_stream(spark, src, schema, 1), sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    assert got.count() == got.select("review_id").distinct().count()
    exp = audits.dedupe_reviews(tables.reviews(spark, odd)).drop("n_copies")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, exp.collect()))


def test_copies_within_and_across_batches(spark, monkeypatch):
    monkeypatch.setattr(reviews, "COMPACT_BYTES", 1)
    source = scratch_path(spark, "arrivals")
    schema = "review_id string, text string, line_no long"
    batches = [[("a", "1", 1), ("b", "2", 2), ("a", "3", 3), (None, "4", 4)], [("b", "5", 5), ("c", "6", 6)], [("c", "7", 7), (None, "8", 8), ("a", "9", 9)]]
    for rows in batches:
        # The later copy stands first in its file.
        spark.createDataFrame(rows[::-1], schema).coalesce(1).write.mode("append").parquet(source)
        time.sleep(0.05)
    sink, ckpt = scratch_path(spark, "sink"), scratch_path(spark, "ckpt")
    stream = review_stream(spark, source, spark.createDataFrame([], schema).schema, 1)
    start_dedupe(stream, sink, ckpt).awaitTermination()
    assert {(r.review_id, r.text) for r in spark.read.parquet(sink).collect()} == {("a", "1"), ("b", "2"), ("c", "6"), (None, "4")}


def test_ingest_stream_equals_batch(spark, odd):
    src, schema = arrivals(spark, odd)
    sink, ckpt = scratch_path(spark, "sink"), scratch_path(spark, "ckpt")
    start_review_ingest(review_stream(spark, src, schema, 2), sink, ckpt).awaitTermination()
    got = sorted(map(repr, spark.read.parquet(sink).collect()))
    assert got == sorted(map(repr, jobs.process_review(spark, odd).collect()))


def test_monthly_counts_stream_equals_batch(spark, odd):
    src, schema = arrivals(spark, odd)
    root, ckpt = scratch_path(spark, "monthly"), scratch_path(spark, "ckpt")
    table = f"monthly_{root.rsplit('-', 1)[-1]}"
    start_monthly_counts(review_stream(spark, src, schema, 2), table, root, ckpt).awaitTermination()
    from revel.functions.dates import month_start, parse_timestamp
    from revel.plans.common import rating_or_null
    r = tables.reviews(spark, odd).withColumn("_ts", parse_timestamp("date"))
    exp = (r.filter(F.col("_ts").isNotNull()).groupBy(month_start("_ts").alias("month"))
           .agg(F.count("*").alias("n_rows"), F.avg(rating_or_null("stars")).alias("mean_stars")))
    def norm(rows):
        return sorted((r.month, r.n_rows, None if r.mean_stars is None else round(r.mean_stars, 9))
                      for r in rows)
    assert norm(spark.table(table).collect()) == norm(exp.collect())
