"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search keeps, for every character boundary, the last piece of the best
segmentation that ends there.  In a byte-pair vocabulary "best" is a rule, not
a sum: a segmentation is the encoding exactly if no two neighbouring pieces
would have merged differently, so each boundary has one surviving backpointer.
Only boundaries within one piece length of the front can still be extended.
When the paths from all of them meet in one boundary, the ids up to it are
final and are given out, so memory is bounded by the longest piece and not by
the text.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revel.llm.batches import text_slices

SPACE = "▁"  # how a vocabulary writes a space
ID_BYTES = 4


def _packed(piece_id: int) -> bytes:
    return piece_id.to_bytes(ID_BYTES, sys.byteorder)


class PieceCodec:
    """Encodes and decodes texts with one byte-pair ``.model`` file."""

    def __init__(self, path: str, memo_words: int = 3 << 17):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        special = {i for i in ids if self.model.is_control(i) or self.model.is_unknown(i)}
        self.bytes = {int(self.model.id_to_piece(i)[1:-1], 16): i for i in ids
                      if self.model.is_byte(i)}
        plain = [i for i in ids if i not in special and not self.model.is_byte(i)]
        self.scores = {self.model.id_to_piece(i).replace(SPACE, " "): self.model.get_score(i) for i in plain}
        if any(s != int(s) for s in self.scores.values()):
            raise ValueError(f"{path} is not a byte-pair model")
        self.ids = {self.model.id_to_piece(i).replace(SPACE, " "): i for i in plain}
        self.longest = max(map(len, self.ids))
        # Pieces that merging never builds cannot occur in an encoding.
        self.halves = {p: self._halves(p) for p in self.ids if len(p) > 1}
        self.pieces = {p: _packed(i) for p, i in self.ids.items() if len(p) == 1 or self.halves[p]}
        #: The lengths of the pieces that can end a text with each ending of four
        #: characters, longest first.
        endings: dict[str, set[int]] = {}
        for piece in self.pieces:
            if len(piece) > 3:
                end = piece[-4:]
                endings.setdefault(end, {n for n in (1, 2, 3) if end[-n:] in self.pieces}).add(len(piece))
        self.endings = {e: tuple(sorted(sizes, reverse=True)) for e, sizes in endings.items()}
        #: Finds the parts of a text that no piece can join.  If none holds a
        #: space after another character, every path meets at every word start;
        #: if none holds a line end, also on both sides of it.
        line_end = "" if any("\n" in p for p in self.pieces) else "\n"
        words_apart = not any(" " in p.lstrip(" ") for p in self.pieces)
        self.parts = re.compile(f" *[^ {line_end}]+| +|\n+" if words_apart else "(?s:.+)")
        self.names = {packed: piece for piece, packed in self.pieces.items()}
        self.fits: dict[bytes, bool] = {}
        self.memo_words, self.memo = memo_words, {}
        surface = [b""] * len(ids)
        for piece, i in self.ids.items():
            surface[i] = piece.encode()
        for value, i in self.bytes.items():
            surface[i] = bytes([value])
        surface[self.model.unk_id()] = " ⁇ ".encode()
        self.surface = surface

    def _halves(self, piece: str) -> tuple[str, ...]:
        """The two parts whose merge makes a piece, as merging goes: always the
        best-scored neighbours, leftmost first."""
        parts = list(piece)
        while len(parts) > 2:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.scores), default=None)
            if best is None:
                return ()
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts)

    def _apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay two: undo their merges, latest
        first, and see that the facing parts never had an earlier merge."""
        scores, halves = self.scores, self.halves
        if left + right in scores:
            return False
        while len(left) > 1 or len(right) > 1:
            a = scores[left] if len(left) > 1 else 1.0
            b = scores[right] if len(right) > 1 else 1.0
            if a < b:
                left = halves[left][1]
                if scores.get(left + right, a) > a:
                    return False
            else:
                right = halves[right][0]
                # At equal scores the left one of two overlapping merges is first.
                if scores.get(left + right, b - 1) >= b:
                    return False
        return True

    def best_path(self, text: str, memo: dict[str, bytes]) -> bytes:
        """The ids of the best segmentation of a text, packed.

        It is the best path to where its last piece starts, and that piece.
        Paths are found on demand and kept in ``memo`` by the text that they
        cover, as many words begin alike.
        """
        pieces, fits = self.pieces, self.fits
        end = len(text)
        for size in self.endings.get(text[-4:], (3, 2, 1)):
            start = end - size
            if start < 0:
                continue
            piece = pieces.get(text[start:])
            if piece is None:
                continue
            if not start:
                path = piece
                break
            before = memo.get(text[:start]) or self.best_path(text[:start], memo)
            pair = before[-ID_BYTES:] + piece
            apart = fits.get(pair)
            if apart is None:
                left = self.names.get(pair[:ID_BYTES])
                apart = fits[pair] = left is None or self._apart(left, text[start:])
            if apart:
                path = before + piece
                break
        else:
            # A character outside the vocabulary is a piece of its own.
            path = self._unknown(text[-1])
            if end > 1:
                path = (memo.get(text[:-1]) or self.best_path(text[:-1], memo)) + path
        memo[text] = path
        return path

    def _unknown(self, character: str) -> bytes:
        if not self.bytes:
            return _packed(self.model.unk_id())
        return b"".join(_packed(self.bytes[b]) for b in character.encode())

    def segments(self, text: str) -> Iterator[bytes]:
        """The packed ids of a normalised text, given out as they become final.

        What follows a final boundary is encoded as a text of its own: all
        that an encoding asks of its pieces, it asks of neighbours.
        """
        done, window = 0, 8 * self.longest
        while len(text) - done > window:
            memo: dict[str, bytes] = {}
            alive = set(range(window - self.longest, window + 1))
            while len(alive) > 1:
                end = max(alive)
                alive.remove(end)
                last = self.best_path(text[done:done + end], memo)[-ID_BYTES:]
                # What is no piece is one character outside the vocabulary.
                alive.add(end - len(self.names.get(last, "?")))
            meet = alive.pop()
            if meet:
                yield self.best_path(text[done:done + meet], memo)
            done += meet
            window = 8 * self.longest if meet else window + self.longest
        yield self.best_path(text[done:], {})

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text, as int32."""
        parts = self.parts.findall(self.model.normalize(text).replace(SPACE, " "))
        for memo, most in (self.memo, self.memo_words), (self.fits, self.memo_words // 2):
            if len(memo) > most:
                memo.clear()
        memo = self.memo
        for part in set(parts).difference(memo):
            if len(part) <= 64:
                self.best_path(part, memo)
        # Long parts would fill the memo and are encoded where they stand.
        return np.frombuffer(b"".join([memo.get(p) or b"".join(self.segments(p)) for p in parts]), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids.  Ids without text (begin, end) are left out."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode(errors="replace")
        return text[1:] if text[:1] == " " else text


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every text; one row per row of ``docs``.

    Returns the id, ``ids`` (array of int), ``n_tokens`` and ``round_trip``:
    whether decoding the ids gives the text back (false where the model's own
    normalisation changes it, as for the character U+2581, which it reads as a
    space).  A null text counts as empty and gives an empty array; other
    columns are not read; repeated rows are encoded each.
    """
    texts = docs.select(F.col(id_col).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model_path)
        for part in text_slices(batches):
            texts = part.column(1).to_pylist()
            ids = [codec.encode(t) for t in texts]
            same = [codec.decode(i.tolist()) == t for i, t in zip(ids, texts)]
            sizes = np.array([len(i) for i in ids], np.int32)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), lists, pa.array(sizes), pa.array(same)],
                names=["id", "ids", "n_tokens", "round_trip"])

    return (texts.mapInArrow(encode, f"id {id_type}, ids array<int>, n_tokens int, round_trip boolean")
            .withColumnRenamed("id", id_col))


def decode_ids(ids: Column, model_path: str) -> Column:
    """Column function: the text of each array of ids, null for a null array."""
    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = PieceCodec(model_path)
        for batch in batches:
            yield batch.map(lambda x: None if x is None else codec.decode(list(x)))

    return decode(ids)
