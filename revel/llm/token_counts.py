"""Exact token counts, huge documents included.

A document longer than one chunk is encoded in overlapping chunks.  Where the
pre-tokens of two neighbouring chunks start at the same characters over the
whole middle of their overlap, the encodings agree from there on, and the
counts are spliced at that boundary.  Where they do not, the overlap is
widened.  Memory is bounded by the chunk, not by the document.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revel.llm.batches import text_slices

#: A space between two visible characters: byte-level pre-tokens hold a space
#: only in front, so one always starts here whatever the rest of the text is.
WORD_START = re.compile(r"(?<=\S)(?= \S)")


class TokenCounter:
    """Counts the tokens that a ``tokenizers`` file gives for whole texts."""

    def __init__(self, path: str, chunk_chars: int = 1 << 16, overlap_chars: int = 1 << 9,
                 memo_words: int = 1 << 19):
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk_chars, overlap_chars
        self.memo_words, self.memo = memo_words, {}
        spec = json.loads(self.tokenizer.to_str())
        self.by_word = (spec["normalizer"] is None
                        and (spec["pre_tokenizer"] or {}).get("type") == "ByteLevel"
                        and not spec["pre_tokenizer"]["add_prefix_space"]
                        and not any(re.search(r"\s", t["content"]) or t["lstrip"] or t["rstrip"]
                                    or t["single_word"] for t in spec["added_tokens"]))

    def count(self, texts: list[str]) -> list[int]:
        """Token count of each text."""
        short = [t if len(t) <= self.chunk else "" for t in texts]
        counts = self._by_words(short) if self.by_word else self._lengths(short)
        return [n if len(t) <= self.chunk else self.count_in_chunks(t)
                for t, n in zip(texts, counts)]

    def _lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _by_words(self, texts: list[str]) -> list[int]:
        """Counts by words: each distinct word of the batch is encoded once."""
        split = [WORD_START.split(text) for text in texts]
        if len(self.memo) > self.memo_words:
            self.memo = {}
        memo = self.memo
        new = list(set().union(*split).difference(memo))
        memo.update(zip(new, self._lengths(new)))
        return [sum(map(memo.__getitem__, words)) for words in split]

    def _starts(self, text: str, offset: int) -> list[int]:
        """For each token, where in the document its pre-token starts; every
        pre-token's first character is a possible splice."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        starts, last, start = [], object(), 0
        for word, (begin, _) in zip(encoding.word_ids, encoding.offsets):
            if word != last:
                last, start = word, begin + offset
            starts.append(start)
        return starts

    def count_in_chunks(self, text: str) -> int:
        """Token count of one long text from overlapping chunks."""
        total, begin, end = 0, 0, min(self.chunk, len(text))
        left = self._starts(text[:end], 0)
        done = -1  # pre-tokens that start before this character are counted
        while end < len(text):
            overlap = self.overlap
            while True:
                start = max(begin, end - overlap)
                stop = min(len(text), start + max(self.chunk, 2 * overlap))
                right = self._starts(text[start:stop], start)
                splice = self._splice(left, right, start, end)
                if splice is not None:
                    break
                if start == begin:
                    # No common boundary in the whole chunk: take both as one.
                    splice = done if done >= 0 else begin
                    right = self._starts(text[begin:stop], begin)
                    break
                overlap *= 4
            total += sum(1 for s in left if done <= s < splice)
            begin, end, left, done = start, stop, right, splice
        return total + sum(1 for s in left if s >= done)

    @staticmethod
    def _splice(left: list[int], right: list[int], start: int, end: int) -> int | None:
        """The first pre-token start from which both chunks agree up to the
        last quarter of the overlap, which the left chunk may see cut."""
        low, high = start + (end - start) // 4, end - (end - start) // 4
        a = [s for s in left if low <= s < high]
        b = [s for s in right if low <= s < high]
        same = 0
        while same < min(len(a), len(b)) and a[-1 - same] == b[-1 - same]:
            same += 1
        return a[-same] if same >= 2 and len(set(a[-same:])) >= 2 else None


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every text; one row per row of ``docs``.

    Returns the id, ``n_bytes`` (UTF-8), ``n_tokens`` without added begin or
    end tokens, and ``over_limit``.  A null text counts as empty (0 tokens);
    a null id stays null; other columns are not read, so their names cannot
    clash; repeated rows are counted each.
    """
    texts = docs.select(F.col(id_col).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_path)
        for part in text_slices(batches):
            counts = counter.count(part.column(1).to_pylist())
            sizes = pc.binary_length(part.column(1)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), sizes, pa.array(counts, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    return (texts.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit)
            .withColumnRenamed("id", id_col))
