"""Exact de-duplication over an extendible-hash index on shared files.

Every text has a 64-bit key.  The index lists each key once, in buckets that
cover ranges of keys; where a bucket would hold too many keys, its range is
halved, and the directory of ranges doubles when it needs one more bit.  One
task owns each range and writes its file.  Texts whose key the index lists
more than once are then compared byte for byte, so texts that collide in the
key stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revel.llm.batches import broadcast_if_small, stored
from revel.session import scratch_path

#: The characters that do not count when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A directory never has more than 2 ** MAX_DEPTH ranges; buckets grow beyond.
MAX_DEPTH = 16


def build_directory(loads: dict[int, int], bucket_keys: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """Split overfull buckets until each holds at most ``bucket_keys`` keys.

    ``loads`` counts keys by their first ``max_depth`` bits.  Returns the
    directory: for each value of the first bits (as many as the deepest split
    needs), the number of its bucket, ascending with the key.
    """
    size = 1 << max_depth
    below = [0] * (size + 1)
    for prefix in range(size):
        below[prefix + 1] = below[prefix] + loads.get(prefix, 0)
    depth, pending, buckets = 0, [(0, 0)], []
    while pending:
        bits, number = pending.pop()
        width = size >> bits
        if bits < max_depth and below[(number + 1) * width] - below[number * width] > bucket_keys:
            pending += [(bits + 1, 2 * number + 1), (bits + 1, 2 * number)]
            depth = max(depth, bits + 1)
        else:
            buckets.append(bits)
    return [bucket for bucket, bits in enumerate(buckets) for _ in range(1 << (depth - bits))]


def write_index(entries: DataFrame, path: str, bucket_keys: int) -> None:
    """Write (key, n_rows) of every distinct key, one file for each bucket."""
    prefix = F.shiftrightunsigned("key", 64 - MAX_DEPTH)
    keys = entries.groupBy("key").agg(F.count("*").alias("n_rows")).persist()
    loads = {r[0]: r[1] for r in keys.groupBy(prefix).count().collect()}
    directory = build_directory(loads, bucket_keys)
    depth = len(directory).bit_length() - 1
    at = F.shiftrightunsigned("key", 64 - depth).cast("int") if depth else F.lit(0)
    bucket = F.element_at(F.lit(directory), at + 1) if depth else F.lit(0)
    keys.repartitionById(directory[-1] + 1, bucket).sortWithinPartitions("key").write.parquet(path)
    keys.unpersist()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_keys: int = 1 << 15, key: Column | None = None) -> DataFrame:
    """Group texts that are equal without white space; one row per row of ``docs``.

    Returns the id, ``keep_id`` (of the group, the row with most code points
    in its original text, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space.  A null text counts as
    empty; empty texts are equal to each other.  Rows that repeat an id with
    the same text count in ``group_size`` and are all ``kept`` if their id is.
    A row with a null id is never the one that stays while its group has an id.
    ``key`` replaces the 64-bit key of the column ``bare``, in tests.
    """
    spark = docs.sparkSession
    texts = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
             .select("id", F.char_length("text").alias("n_points"),
                     F.regexp_replace("text", WHITE_SPACE, "").alias("bare"))
             .withColumn("key", F.xxhash64("bare") if key is None else key))
    folder = scratch_path(spark, "exact-duplicates")
    texts.select("id", "key", "n_points", F.sha2("bare", 256).alias("sha")).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    write_index(entries, f"{folder}/index", bucket_keys)
    repeated = stored(spark.read.parquet(f"{folder}/index").filter("n_rows > 1").select("key"),
                      f"{folder}/repeated")

    (texts.join(broadcast_if_small(repeated), "key", "left_semi")
     .groupBy("key", "bare")
     .agg(F.max(F.struct(F.col("id").isNotNull(), "n_points", -F.col("id"), "id")).alias("best"),
          F.count("*").alias("size"))
     .select(F.sha2("bare", 256).alias("sha"), F.col("best.id").alias("best_id"), "size")
     .write.parquet(f"{folder}/groups"))
    groups = spark.read.parquet(f"{folder}/groups").filter("size > 1")
    return entries.join(groups, "sha", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("best_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("size").isNull() | F.col("id").eqNullSafe(F.col("best_id"))).alias("kept"),
        F.col("sha").alias("text_sha256"))
