"""Language identification: known words first, character n-grams for the rest.

A word the model has seen counts with its log frequency in each language.  An
unseen word is read from left to right as the longest known character n-grams,
backing off from four characters to one.  A text's language is the one with
the best total.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revel.llm.batches import text_slices

#: Stands for a text without letters, or with no text at all.
UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 4


@dataclass
class LanguageModel:
    """Log frequencies per language of words and of character n-grams.  In
    ``grams`` a word's first character follows a space.

    Words and n-grams are mapped to their rows in a table with a column for each
    language, as every worker holds the model.
    """

    languages: list[str]
    words: dict[str, int]
    word_table: np.ndarray
    grams: dict[str, int]
    gram_table: np.ndarray

    def unseen_word_scores(self, word: str) -> np.ndarray:
        total, text, at = np.zeros(len(self.languages), np.float32), " " + word, 0
        while at < len(text):
            for size in range(min(LONGEST_GRAM, len(text) - at), 0, -1):
                known = self.grams.get(text[at:at + size])
                if known is not None:
                    total = total + self.gram_table[known]
                    break
            at += size
        return total


class LanguageScorer:
    """Applies a model to texts, remembering the scores of unseen words met before.

    Their rows follow those of the model's words.
    """

    def __init__(self, model: LanguageModel, memo_words: int = 1 << 17):
        self.model, self.memo_words = model, memo_words
        self.row, self.scores = dict(model.words), model.word_table

    def _rows(self, words: list[str]) -> np.ndarray:
        new = [w for w in set(words) if w not in self.row]
        if new:
            if len(self.row) > len(self.model.words) + self.memo_words:
                self.row = dict(self.model.words)
                new = [w for w in set(words) if w not in self.row]
            start = len(self.row)
            self.row.update(zip(new, range(start, start + len(new))))
            if start + len(new) > len(self.scores):
                grown = np.zeros((start + len(new) + (1 << 14), self.scores.shape[1]), np.float32)
                grown[:start] = self.scores[:start]
                self.scores = grown
            self.scores[start:start + len(new)] = [self.model.unseen_word_scores(w) for w in new]
        return np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))

    def classify(self, text: str) -> tuple[str, float]:
        """The language and its probability for an average word of the text."""
        words = LETTERS.findall(text.lower())
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0
        rows = self._rows(words)
        mean = self.scores[rows].mean(axis=0, dtype=np.float64)
        odds = np.exp(mean - mean.max())
        return self.model.languages[int(mean.argmax())], float(1 / odds.sum())


def _log_frequencies(counts: DataFrame, languages: list[str], size: int,
                     least: int) -> tuple[dict[str, int], np.ndarray]:
    """The ``size`` most frequent items of each language in (item, lang, n) rows,
    each with its row in a table of add-half smoothed log frequencies per language.  Items are counted by length
    class by the caller; at most ``size`` rows per language reach the driver."""
    totals = counts.groupBy("lang", "item").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "item")
    frequent = totals.withColumn("rank", F.row_number().over(by_count)).filter(F.col("rank") <= size).select("item").distinct()
    wide = (totals.join(frequent, "item", "left_semi").groupBy("item")
            .agg(*[F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}")
                   for i, lang in enumerate(languages)], F.sum("n").alias("n"))
            .filter(F.col("n") >= least).drop("n"))
    found = wide.toArrow()
    table = np.column_stack([found[f"n{i}"].to_numpy() for i in range(len(languages))]).astype(np.float64) + 0.5
    return dict(zip(found["item"].to_pylist(), range(len(table)))), np.log(table / table.sum(axis=0)).astype(np.float32)


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         docs_per_language: int = 4000, max_words: int = 50_000,
                         max_grams: int = 50_000) -> LanguageModel:
    """Fit a model on labelled texts.

    Learns from the whole texts of at most about ``docs_per_language``
    documents of each language, chosen by a hash of the text; rows without a
    text or language are left out.  The model holds the ``max_words`` most
    frequent words of each language and the ``max_grams`` most frequent n-grams of
    each length, so a language with little text keeps its words.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    if not languages:
        return LanguageModel(languages, {}, np.zeros((0, 0), np.float32), {}, np.zeros((0, 0), np.float32))
    kept = F.lit(False)
    for lang in languages:
        share = min(1.0, docs_per_language / sizes[lang])
        kept |= (F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    words = (rows.filter(kept)
             .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("item"))
             .groupBy("lang", "item").agg(F.count("*").alias("n"))).persist()
    known_words, word_table = _log_frequencies(words, languages, max_words, least=3)
    marked = words.select("lang", "n", F.concat(F.lit(" "), "item").alias("item"))
    known_grams, gram_tables = {}, []
    for size in range(1, LONGEST_GRAM + 1):
        starts = F.sequence(F.lit(1), F.greatest(F.length("item") - size + 1, F.lit(1)))
        grams = marked.select("lang", "n", F.explode(F.transform(
            starts, lambda at: F.substring(F.col("item"), at, F.lit(size)))).alias("item"))
        found, table = _log_frequencies(grams.filter(F.length("item") == size), languages, max_grams, least=3)
        known_grams |= {item: row + len(known_grams) for item, row in found.items()}
        gram_tables.append(table)
    words.unpersist()
    return LanguageModel(languages, known_words, word_table, known_grams, np.concatenate(gram_tables))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text; one row per row of ``docs``.

    Returns the id, ``lang_pred`` (one of the model's languages) and ``score``,
    0 to 1.  A null text, one without letters, and any text under a model
    without languages give ``und`` and 0.  Equal scores go to the language
    with more training documents.  Only the id and the text are read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = LanguageScorer(shared.value)
        for part in text_slices(batches):
            found = [scorer.classify(t) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([f[0] for f in found]), pa.array([f[1] for f in found])],
                names=["id", "lang_pred", "score"])

    return (texts.mapInArrow(predict, f"id {id_type}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document belongs to the third that is kept for evaluation."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))
