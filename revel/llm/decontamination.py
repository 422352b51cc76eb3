"""Find benchmark items inside training documents.

An item counts as leaked if a document holds at least four fifths of its word
shingles.  Items are partitioned by size.  In each partition an item's MinHash
signature is its smallest shingle hashes, one more than the number that a
leaked item may miss, so every leaked item shows at least one of them in the
document, however long the document is.  What the signatures find is verified
against the item's whole set of shingles.  An item shorter than a shingle is looked
up as one run of its own number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revel.llm.batches import text_slices
from revel.llm.shingles import SLICE_BYTES, shingle_hashes

FILTER_BITS = 22


class ItemIndex:
    """Signatures and shingle sets of one block of items."""

    def __init__(self, texts: list[str], size: int, percent: int):
        hashes, offsets = shingle_hashes(pa.array(texts, pa.string()), size)
        self.percent = percent
        self.sets = [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
        partitions: dict[int, list[int]] = {}
        for item, known in enumerate(self.sets):
            if len(known):
                partitions.setdefault(len(known).bit_length(), []).append(item)
        keys, items = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for members in partitions.values():
            largest = max(len(self.sets[m]) for m in members)
            width = largest * (100 - percent) // 100 + 1
            for m in members:
                keys.append(self.sets[m][:width])
                items.append(np.full(len(keys[-1]), m))
        order = np.argsort(np.concatenate(keys), kind="stable")
        self.keys, self.items = np.concatenate(keys)[order], np.concatenate(items)[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    @staticmethod
    def by_length(texts: list[str], size: int, percent: int) -> list[tuple[int, list[int], ItemIndex]]:
        """(shingle size, items, their index): one for the items of ``size`` words or
        more, and one for each smaller number of words that occurs."""
        n_words = np.diff(shingle_hashes(pa.array(texts, pa.string()), 1)[1])
        found = []
        for words in np.unique(np.minimum(n_words, size)).tolist():
            items = np.flatnonzero(np.minimum(n_words, size) == words).tolist()
            if words:
                found.append((words, items, ItemIndex([texts[i] for i in items], words, percent)))
        return found

    def search(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, shingles in common) of every leak in a batch of texts."""
        at = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.keys, hashes[at], side) for side in ("left", "right"))
        at, low, high = at[high > low], low[high > low], high[high > low]
        rows = np.searchsorted(offsets, at, "right") - 1
        for row in np.unique(rows):
            found = {int(i) for a, b in zip(low[rows == row], high[rows == row]) for i in self.items[a:b]}
            whole = np.unique(hashes[offsets[row]:offsets[row + 1]])
            for item in sorted(found):
                common = len(np.intersect1d(self.sets[item], whole, assume_unique=True))
                if 100 * common >= self.percent * len(self.sets[item]):
                    yield int(row), item, common


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                         size: int = 5, percent: int = 80, block_chars: int = 1 << 25) -> DataFrame:
    """List the benchmark items that documents contain: one row per pair.

    Words stand between white space, in lower case.  Returns the ids of the
    document and the item, ``n_shared`` and ``n_shingles`` (of the item) and
    ``containment``, their ratio.  An item of fewer than ``size`` words is
    one shingle, found wherever its words follow each other.  Null or empty texts
    hold nothing and are found nowhere; repeated rows give repeated pairs.

    Items are searched in blocks of about ``block_chars`` characters, each in
    one pass over the documents, so any number of items can be searched.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.lower(item_text_col).alias("text")).filter("text != ''")
    types = texts.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    schema = f"id {types[0]}, item {types[1]}, n_shared long, n_shingles long"
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(([r["item"] for r in rows],
                                               ItemIndex.by_length([r["text"] for r in rows], size, percent)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, indexes = shared.value
            for part in text_slices(batches, SLICE_BYTES):
                hits = [(row, ids[items[item]], common, len(index.sets[item])) for words, items, index in indexes
                        for row, item, common in index.search(*shingle_hashes(part.column(1), words))]
                if hits:
                    rows, *found = zip(*hits)
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows)), *map(pa.array, found)],
                                                     names=["id", "item", "n_shared", "n_shingles"])

        found = found.unionByName(texts.mapInArrow(search, schema))
    return found.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "n_shared", "n_shingles",
                        (F.col("n_shared") / F.col("n_shingles")).alias("containment"))
