"""Mixing of sources to target weights.

The words of a source stand one after the other and are cut into blocks of a
fixed length.  The mix is a row of slots, each filled by one block.  Every
output shard draws how many of its slots each source gets: a multinomial draw,
made under the condition that the shards together give each source exactly its
target.  A source fills its slots in passes; each pass runs through its blocks
in a pseudorandom order of its own, so no block comes again before all others
have been used.  Slots and documents meet in a join by block number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revel.llm.batches import stored
from revel.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
SLOTS_PER_SHARD = 1024
#: numpy draws hypergeometric counts from fewer items than this.
MOST_DRAWN = 10 ** 9


@dataclass
class Mixture:
    """``documents``: one row per input row with ``id``, ``source``, ``source_no``,
    ``start`` (the place of its first word among those of its source), ``size``,
    ``source_size`` and ``target``.  ``spans``: the mix, one row for each run of
    words that a slot takes from a document: ``shard``, ``slot``, ``at`` (place in
    the slot), ``id``, ``source_no``, ``start``, ``first_word``, ``n_words``."""
    documents: DataFrame
    spans: DataFrame


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight; a source gets ``most`` times its size
    at most, and what it can't take goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), {i for i, w in enumerate(weights) if w > 0}
    rest = float(sum(sizes))
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i] if full else unit * weights[i])
        if not full:
            break
        rest -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def shard_counts(slots: np.ndarray, shard: int, per_shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(slots that each source gets in this shard, slots it got in earlier ones).

    ``slots`` are the totals per source.  The row of shards is halved until one
    is left, and each half draws its part of the counts.  Every shard repeats
    the draws on its own way down, so none needs the result of another.
    """
    low, high = 0, max(1, math.ceil(slots.sum() / per_shard))
    left, before = slots.copy(), np.zeros_like(slots)
    while high - low > 1:
        middle = (low + high) // 2
        total, wanted = int(left.sum()), (middle - low) * per_shard
        if total < MOST_DRAWN:
            drawn = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(left, wanted)
        else:
            exact = [int(n) * wanted for n in left]
            drawn = np.array([x // total for x in exact])
            most_missed = sorted(range(len(exact)), key=lambda i: -(exact[i] % total))
            drawn[most_missed[:wanted - int(drawn.sum())]] += 1
        if shard < middle:
            high, left = middle, drawn
        else:
            low, before, left = middle, before + drawn, left - drawn
    return left, before


def permuted(index: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` sends ``index``.

    ``keys`` selects the permutation of each entry.  A Feistel network permutes
    the next power of four; numbers that leave the range go through it again.
    """
    bits = np.uint64(max(1, math.ceil(math.log2(max(size, 2)) / 2)))
    mask = np.uint64((1 << int(bits)) - 1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        high, low, key = out[todo] >> bits, out[todo] & mask, keys[todo].astype(np.uint64)
        for step in range(4):
            mixed = (low + np.uint64(step + 1)) * np.uint64(0x9E3779B97F4A7C15) ^ key * np.uint64(0xC2B2AE3D27D4EB4F)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            high, low = low, high ^ (mixed >> np.uint64(32) & mask)
        out[todo] = high << bits | low
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _slots(spark: SparkSession, sizes: list[int], targets: list[float], block_words: int, seed: int) -> DataFrame:
    """Which block fills each slot, and how many of its words."""
    size, wanted = np.array(sizes, dtype=np.int64), np.array([round(t) for t in targets], dtype=np.int64)
    blocks = -(-size // block_words)
    passes, rest = np.divmod(wanted, np.maximum(size, 1))
    slots = passes * blocks + -(-rest // block_words)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (int(s) for batch in batches for s in batch["id"]):
            counts, before = shard_counts(slots, shard, SLOTS_PER_SHARD, seed)
            source = np.repeat(np.arange(len(size)), counts)
            turn = np.concatenate([np.arange(b, b + n) for b, n in zip(before, counts)])
            nth_pass, at = np.divmod(turn, blocks[source])
            block = at.copy()
            for s in np.flatnonzero(counts):
                # A block that is short comes last in every pass.
                mine = np.flatnonzero((source == s) & (at < size[s] // block_words))
                block[mine] = permuted(at[mine], int(size[s] // block_words), nth_pass[mine] * len(size) + s + seed)
            words = np.minimum(block_words, size[source] - block * block_words)
            words = np.where(nth_pass == passes[source], np.minimum(words, rest[source] - at * block_words), words)
            order = np.random.default_rng([seed, shard]).permutation(len(source))
            yield pd.DataFrame({"shard": shard, "slot": np.arange(len(source)), "source_no": source[order],
                                "block": block[order], "slot_words": words[order]})

    shards = math.ceil(int(slots.sum()) / SLOTS_PER_SHARD)
    return spark.range(shards).mapInPandas(fill, "shard long, slot long, source_no int, block long, slot_words long")


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float], most_repeats: int = 3,
                block_words: int = 1024, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> Mixture:
    """Mix all documents so that each source has its weight in the result.

    The mix is as large as the input, in words: runs of characters other than
    ASCII white space.  ``weights`` maps sources to weights (others get 0), or
    lists weights that repeat over the sources in code point order, null last.
    No source gives more than ``most_repeats`` times its words; what it can't
    give, the others do.  The same rows give the same mix, however they are
    stored.  Null is a source like any other; a null or empty text has no words
    and takes no part.  Repeated rows count as often as they come.  One row for
    each source goes to the driver.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "mixture")
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
                   f"{folder}/sizes")
    # Documents of a source stand in many groups, so that no task sorts a source alone.
    groups = 256 + sized.count() // 1_000_000
    sized = sized.withColumn("part", F.pmod(F.xxhash64("id", "size"), F.lit(groups)))
    parts = stored(sized.groupBy("source", "part").agg(F.sum("size").alias("part_size")), f"{folder}/parts")
    totals = {r[0]: r[1] for r in parts.groupBy("source").agg(F.sum("part_size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] for s in names]
    chosen = [weights.get(s, 0) if isinstance(weights, Mapping) else weights[i % len(weights)]
              for i, s in enumerate(names)]
    targets = target_sizes(sizes, chosen, most_repeats)

    sources = spark.createDataFrame(list(zip(range(len(names)), names, sizes, targets)),
                                    "source_no int, name string, source_size long, target double")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (parts.withColumn("begin", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
              .join(sources, F.col("source").eqNullSafe(F.col("name")))
              .select(F.col("source").alias("name"), F.col("part").alias("of"), "begin", "source_no", "source_size", "target"))
    inside = Window.partitionBy("source", "part").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, 0)
    documents = stored(
        sized.withColumn("end", F.sum("size").over(inside))
        .join(begins, F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("of")))
        .select("id", "source", "source_no", (F.col("begin") + F.col("end") - F.col("size")).alias("start"), "size",
                "source_size", "target"), f"{folder}/documents")

    length = F.lit(block_words)
    end = F.col("start") + F.col("size")
    pieces = (documents.filter("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((end - 1) / length))))
              .select("id", "source_no", "start", "block", F.greatest(F.col("start") - F.col("block") * length, F.lit(0)).alias("at"),
                      F.greatest(F.col("block") * length - F.col("start"), F.lit(0)).alias("first_word"),
                      F.least(end - F.col("block") * length, length).alias("until")))
    # Spark takes the slots for as small as the numbers of the shards, and would broadcast them.
    slots = _slots(spark, sizes, targets, block_words, seed).hint("merge")
    spans = (slots.join(pieces, ["source_no", "block"])
             .filter("at < slot_words")
             .select("shard", "slot", "at", "id", "source_no", "start", "first_word",
                     (F.least("until", "slot_words") - F.col("at")).alias("n_words")))
    return Mixture(documents, spans)


def words_taken(mixture: Mixture) -> DataFrame:
    """The documents of a mixture with ``taken``, the words it takes from each."""
    taken = mixture.spans.groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"))
    return (mixture.documents.join(taken, ["source_no", "start"], "left")
            .withColumn("taken", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")))


def mixed_texts(docs: DataFrame, mixture: Mixture, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The words of every slot of the mix, joined by spaces: ``shard``, ``slot``,
    ``text``.  Ids must be unique and not null."""
    cuts = mixture.spans.groupBy("id").agg(F.collect_list(F.struct("shard", "slot", "at", "first_word", "n_words")).alias("cuts"))
    words = docs.select(F.col(id_col).alias("id"), F.regexp_extract_all(text_col, F.lit(f"({WORD})")).alias("words"))
    runs = words.join(cuts, "id").select(F.inline(F.transform("cuts", lambda c: F.struct(
        c["shard"].alias("shard"), c["slot"].alias("slot"), c["at"].alias("at"),
        F.array_join(F.slice("words", c["first_word"].cast("int") + 1, c["n_words"].cast("int")), " ").alias("run")))))
    return runs.groupBy("shard", "slot").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "run"))), lambda r: r["run"]), " ").alias("text"))
