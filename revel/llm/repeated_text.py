"""Remove passages that stand earlier in the corpus, byte for byte.

Equal strings of the given length contain the same anchor: the byte run with
the smallest hash of all runs inside them.  Anchors that occur once end the
search for all strings around them.  The text around the others is brought
together by anchor, each distinct piece once with its first position, and a
suffix array of every block of pieces puts equal strings next to each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revel.llm.batches import broadcast_if_small, stored, text_slices
from revel.llm.shingles import BYTE_BASE, range_hashes
from revel.llm.suffix_array import equal_neighbours, sort_suffixes
from revel.session import scratch_path

#: Pieces around one anchor beyond this number go to several blocks, whose
#: first strings are then compared by hash.
PIECES_PER_BLOCK = 4096
BLOCK_BYTES = 1 << 20


def _anchors(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Cut the strings of ``length`` bytes of each text into runs with one anchor.

    Returns, for each run, the text's number, the first and last start of its
    strings relative to the text, the anchor's hash, and the run's first start
    in ``data``; and ``data``, all bytes.
    """
    texts = texts.cast(pa.large_binary())
    limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[limits[0]:limits[-1]]
    limits = limits - limits[0]
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none, data
    size = 2 * length // 5  # bytes of an anchor
    start = np.arange(len(data) - size + 1)
    hashes = range_hashes(data.astype(np.uint64) + np.uint64(1), start, start + size, BYTE_BASE)
    # The smallest hash of each string's runs; of equal ones the first.
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | start.astype(np.uint64)
    span, done = length - size + 1, 1
    while done < span:
        step = min(done, span - done)
        low, done = np.minimum(low[:-step], low[step:]), done + step
    row = np.repeat(np.arange(len(texts)), np.diff(limits))[:len(low)]
    inside = np.flatnonzero(np.arange(len(low)) + length <= limits[row + 1])
    row, anchor = row[inside], (low[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(inside), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(inside)) - 1 if len(first) else first
    row = row[first]
    return (row, inside[first] - limits[row], inside[last] - limits[row],
            hashes[anchor[first]].view(np.int64), inside[first], data)


def _read_anchors(docs: DataFrame, length: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1 << 20):
            yield pa.RecordBatch.from_arrays([pa.array(_anchors(part.column(1), length)[3])], names=["anchor"])
    return docs.mapInArrow(read, "anchor long")


def _read_pieces(docs: DataFrame, length: int) -> DataFrame:
    """(anchor, id, start, piece): all strings with one anchor, as one piece."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1 << 20):
            row, first, last, anchor, at, data = _anchors(part.column(1), length)
            sizes = last - first + length
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            taken = data[np.arange(offsets[-1]) + np.repeat(at - offsets[:-1], sizes)]
            pieces = pa.BinaryArray.from_buffers(pa.binary(), len(row), [
                None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), part.column(0).take(pa.array(row)), pa.array(first), pieces],
                names=["anchor", "id", "start", "piece"])
    return docs.mapInArrow(read, "anchor long, id long, start long, piece binary")


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted pieces of each text, one row each."""
    for part in text_slices(batches, 1 << 20):
        texts = part.column(1).cast(pa.large_binary())
        limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        row, wanted = part.column(2).value_lengths().to_numpy(), part.column(2).flatten()
        row = np.repeat(np.arange(len(row)), row)
        start, size = (wanted.field(name).to_numpy() for name in ("start", "size"))
        # Texts that share an id can differ in length.
        inside = np.flatnonzero(start + size <= np.diff(limits)[row])
        for some in np.array_split(inside, size.sum() // (16 << 20) + 1):
            offsets = np.concatenate([[0], np.cumsum(size[some], dtype=np.int64)])
            taken = data[np.arange(offsets[-1]) + np.repeat(limits[row[some]] + start[some] - offsets[:-1], size[some])]
            pieces = pa.BinaryArray.from_buffers(pa.binary(), len(some), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken)])
            at = pa.array(some)
            yield pa.RecordBatch.from_arrays(
                [wanted.field("block").take(at), part.column(0).take(pa.array(row[some])), wanted.field("start").take(at), pieces,
                 wanted.field("split").take(at)], names=["block", "id", "start", "piece", "split"])


def _match_block(length: int):
    """Compare the pieces of one block through a suffix array."""
    def match(block: pa.Table) -> pa.Table:
        ids, starts = (block.column(c).to_numpy() for c in ("id", "start"))
        pieces = block.column("piece").to_pylist()
        sizes = np.array([len(p) for p in pieces])
        data = np.frombuffer(b"".join(pieces), np.uint8)
        piece = np.repeat(np.arange(len(pieces)), sizes)
        offset = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order = sort_suffixes(data, length)
        order = order[offset[order] + length <= sizes[piece[order]]]
        run = np.cumsum(~equal_neighbours(data, order, length))
        owner, start = ids[piece[order]], starts[piece[order]] + offset[order]
        rank = np.lexsort((start, owner, run))
        first = np.ones(len(rank), bool)
        first[1:] = run[rank][1:] != run[rank][:-1]
        later, open_ = order[rank[~first]], order[rank[first]]
        # Later strings of one piece that start side by side are one range.
        later = np.sort(later)
        new = np.ones(len(later), bool)
        new[1:] = (later[1:] != later[:-1] + 1) | (piece[later[1:]] != piece[later[:-1]])
        begin = later[new]
        end = later[np.append(np.flatnonzero(new)[1:], len(later)) - 1] if len(later) else begin
        # First strings of an anchor that has other blocks are left to settle.
        split = block.column("split").to_numpy(zero_copy_only=False)
        open_ = open_[split[piece[open_]]]
        at = np.concatenate([begin, open_])
        stop = np.concatenate([end, open_])
        keys = [None] * len(begin) + [hashlib.sha256(data[i:i + length].tobytes()).digest()[:16] for i in open_]
        return pa.table({"id": ids[piece[at]], "begin": starts[piece[at]] + offset[at],
                         "end": starts[piece[at]] + offset[stop] + length, "string": pa.array(keys, pa.binary())})
    return match


def repeated_ranges(docs: DataFrame, length: int, folder: str) -> DataFrame:
    """(id, begin, end) of bytes covered by strings that start earlier in the
    corpus too; ranges can overlap."""
    repeated = stored(_read_anchors(docs, length).groupBy("anchor").count().filter("count > 1").select("anchor"),
                      f"{folder}/anchors")
    # Neighbouring pieces overlap, so only a hash of each goes to disk.  Pieces are
    # taken for equal if their hashes and those of their anchors are.
    pieces = stored(_read_pieces(docs, length)
                    .select("anchor", F.xxhash64("piece").alias("content"), "id", "start", F.length("piece").alias("size"))
                    .join(broadcast_if_small(repeated, 4_000_000), "anchor"), f"{folder}/pieces")
    distinct = stored(pieces.groupBy("anchor", "content")
                      .agg(F.min(F.struct("id", "start", "size")).alias("first"), F.count("*").alias("n")), f"{folder}/distinct")
    copies = (pieces.join(distinct.filter("n > 1").select("anchor", "content", F.col("first.id").alias("first_id"),
                                                          F.col("first.start").alias("first_start")), ["anchor", "content"])
              .filter("id != first_id OR start != first_start")
              .select("id", F.col("start").alias("begin"), (F.col("start") + F.col("size")).alias("end")))

    # Where one anchor has different pieces, the text of each is read again, once.
    counts = distinct.groupBy("anchor").agg(F.count("*").alias("n_pieces")).filter("n_pieces > 1")
    rivals = stored(distinct.join(counts, "anchor").select("anchor", "content", "n_pieces", "first.*"), f"{folder}/rivals")
    total = rivals.agg(F.sum("size")).first()[0] or 0
    parts = F.ceil(F.col("n_pieces") / PIECES_PER_BLOCK)
    block = F.pmod(F.xxhash64("anchor", F.pmod("content", parts)), F.lit(total // BLOCK_BYTES + 1))
    wanted = (rivals.select("id", "start", "size", block.alias("block"), (parts > 1).alias("split"))
              .groupBy("id").agg(F.collect_list(F.struct("start", "size", "block", "split")).alias("wanted")))
    matched = stored(docs.join(wanted, "id").select("id", "text", "wanted").mapInArrow(
        _cut_pieces, "block long, id long, start long, piece binary, split boolean")
                     .groupBy("block").applyInArrow(_match_block(length), "id long, begin long, end long, string binary"),
                     f"{folder}/matched")
    unsettled = matched.filter("string IS NOT NULL")
    firsts = unsettled.groupBy("string").agg(F.min(F.struct("id", "begin")).alias("first"), F.count("*").alias("n"))
    settled = (unsettled.join(firsts.filter("n > 1"), "string").filter(F.struct("id", "begin") != F.col("first")))
    return copies.unionByName(matched.filter("string IS NULL").drop("string")) \
        .unionByName(settled.select("id", "begin", "end"))


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         length: int = 100, with_text: bool = False) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts
    earlier: in a document with a smaller id, or before in the same one.

    Texts are read as UTF-8 bytes, and strings are judged on the input, not on
    what is left.  Returns one row per row of ``docs``: the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` of
    the remaining bytes, with the bytes as ``kept`` if ``with_text``.  A null
    text counts as empty.  Ids are integers, expected once; a row without an
    id is neither compared nor cut.
    """
    folder = scratch_path(docs.sparkSession, "repeated-text")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    ranges = repeated_ranges(texts.filter("id IS NOT NULL"), length, folder)
    spans = stored(ranges.groupBy("id").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("ranges"))
                   .select("id", F.col("ranges.begin").alias("begins"), F.col("ranges.end").alias("ends")),
                   f"{folder}/spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            out = []
            for text, begins, ends in zip(part.column(1).cast(pa.binary()).to_pylist(),
                                          part.column(2).to_pylist(), part.column(3).to_pylist()):
                kept, at, removed, spans = [], 0, 0, 0
                for begin, end in zip(begins or [], ends or []):
                    if begin > at or not spans:
                        kept.append(text[at:begin])
                        spans += 1
                        removed -= begin
                    else:
                        removed -= at
                    at = max(at, end)
                    removed += at
                kept = b"".join([*kept, text[at:]])
                out.append((len(text), removed, spans, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *[pa.array(c, pa.int64()) for c in columns[:3]],
                 pa.array(columns[3]), pa.array(columns[4], pa.binary())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    # A document can have any number of ranges, so their rows say little of their size.
    found = (texts.join(spans, "id", "left")
             .mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
             .withColumnRenamed("id", id_col))
    return found if with_text else found.drop("kept")
