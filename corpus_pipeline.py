"""From raw documents to token ids for training a language model.

Each stage works on what the one before kept.  The stages that filter return
the columns of ``documents`` and judge every row by itself, also where its id is
null or repeated; the last returns the token ids.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revel.llm.batches import broadcast_if_small, stored
from revel.llm.decontamination import find_benchmark_items
from revel.llm.exact_duplicates import exact_duplicates
from revel.llm.language import identify_languages, train_language_model
from revel.llm.near_duplicates import near_duplicates
from revel.llm.sentencepiece_codec import encode_texts
from revel.session import scratch_path


def _with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, a number for each row alone: its id, or a new one after all
    ids where the id is null or stands on several rows."""
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))
    unclear = stored(ids.filter("doc_id IS NULL OR rows > 1").select(F.col("doc_id").alias("unclear"), F.lit(True).alias("is_unclear")),
                     scratch_path(docs.sparkSession, "unclear-ids"))
    if unclear.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id").cast("long"))
    after = (docs.agg(F.max("doc_id")).first()[0] or 0) + 1
    marked = docs.join(broadcast_if_small(unclear), F.col("doc_id").eqNullSafe(F.col("unclear")), "left")
    key = F.when(F.col("is_unclear"), F.monotonically_increasing_id() + after).otherwise(F.col("doc_id"))
    # Stored, as the numbers could differ if the rows were read again.
    return stored(marked.select(*docs.columns, key.cast("long").alias("row_key")), scratch_path(docs.sparkSession, "row-keys"))


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """The documents whose row key is not among the rejected ones."""
    keys = stored(rejected.select("row_key").distinct(), scratch_path(docs.sparkSession, name))
    return docs.join(broadcast_if_small(keys), "row_key", "left_anti").select(*docs.columns).drop("row_key")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str, languages: Collection[str] | None = None,
                         least_score: float = 0.4) -> DataFrame:
    """Keep documents in one of ``languages`` (default: all that the labelled
    documents show).

    Documents without a letter go, and those where the best language scores below
    ``least_score``, such as random strings.  If no document is labelled, only
    those without a letter go.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    docs = _with_row_keys(docs)
    found = identify_languages(docs, model, id_col="row_key")
    known = found.lang_pred.isin(list(model.languages if languages is None else languages))
    return _without(docs, found.filter(~known | (found.score < least_score)), "other-languages")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that is equal but for white space."""
    docs = _with_row_keys(docs)
    found = exact_duplicates(docs, id_col="row_key")
    return _without(docs, found.filter(~found.kept), "exact-copies")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    docs = _with_row_keys(docs)
    found = near_duplicates(docs, id_col="row_key")
    return _without(docs, found.filter(found.row_key != found.component_id), "near-copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    docs = _with_row_keys(docs)
    return _without(docs, find_benchmark_items(docs, items, id_col="row_key"), "benchmark-leaks")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, checked by decoding them."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact de-duplication", drop_exact_duplicates),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each result stored before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"{target}/{number}")
    return docs
