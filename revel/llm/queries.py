"""The corpus operators applied to a folder of tables (``documents``,
``pages``, ``benchmark``), with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the byte-level BPE vocabulary, and which
    documents are longer than a context of 1,024 tokens."""
    from revel.llm.token_counts import count_tokens
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(_table(spark, folder, "documents"), path, limit=1024)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that
    are not held out."""
    from revel.llm.language import held_out, identify_languages, train_language_model
    docs = _table(spark, folder, "documents")
    model = train_language_model(docs.filter(~held_out()))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with the result of decoding them."""
    from revel.llm.sentencepiece_codec import encode_texts
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(_table(spark, folder, "documents"), path)


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of each other but for white space, and which
    one of each group stays."""
    from revel.llm.exact_duplicates import exact_duplicates
    return exact_duplicates(_table(spark, folder, "documents"))


#: Sites whose pages are taken (True) or refused (False).
URL_RULES = [("net/", False), ("example.net/en/", True), ("example.com/de/", False), ("org/fr/", True)]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take by their URL: by rule where one fits, otherwise by
    how much the URL looks like those that the rules accept."""
    from revel.llm.url_filter import filter_urls
    return filter_urls(_table(spark, folder, "pages"), URL_RULES)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their runs of
    five words, directly or through others."""
    from revel.llm.near_duplicates import near_duplicates
    return near_duplicates(_table(spark, folder, "documents"))


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which items of the benchmark."""
    from revel.llm.decontamination import find_benchmark_items
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes and more
    that stand earlier in the corpus."""
    from revel.llm.repeated_text import remove_repeated_text
    return remove_repeated_text(_table(spark, folder, "documents"), length=100)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    from revel.llm.main_text import extract_main_text
    return extract_main_text(_table(spark, folder, "pages"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes into a mix whose sources weigh 1, 2, 3,
    1, 2, 3 and so on in the order of their names, none repeated over three times."""
    from revel.llm.mixture import mix_sources, words_taken
    mixture = mix_sources(_table(spark, folder, "documents"), weights=(1, 2, 3), most_repeats=3)
    return words_taken(mixture).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
