"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact and partitioned vertically.  All shingles stand in one
global order, rarest first.  Two similar sets must share one of their first
few shingles, which names the pairs to look at.  The order is cut into
fragments; each fragment counts what a pair has in common there, and the
counts are summed per pair.

Three steps keep hot groups small and lose no link.  Equal sets are one set.
A set of which too large a part occurs nowhere else is similar to none and
leaves early.  And sets that share a shingle are first compared with one of
them, the pivot, not with each other; only sets that are still in different
components when few such pairs are left, or after two pivots, are compared in
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revel.llm.batches import broadcast_if_small, stored, text_slices
from revel.llm.components import connected_components
from revel.llm.shingles import SLICE_BYTES, mix, shingle_hashes
from revel.session import scratch_path

#: Sets from this size on show only shingles of the lower SHOWN part of the
#: hash range when looking for those that are too unlike all others.
LARGE_SET, SHOWN = 200, 0.35


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, and which text each belongs to."""
    hashes, offsets = shingle_hashes(texts, size)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def _read_sets(docs: DataFrame, size: int) -> DataFrame:
    """(id, n, f1, f2): size and fingerprint of every document's set."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, SLICE_BYTES):
            hashes, owner = _sets(part.column(1), size)
            prints = np.zeros((2, part.num_rows), np.uint64)
            np.add.at(prints[0], owner, hashes)
            np.add.at(prints[1], owner, mix(hashes))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.bincount(owner, minlength=part.num_rows)),
                 *[pa.array(p.view(np.int64)) for p in prints]], names=["id", "n", "f1", "f2"])
    return docs.mapInArrow(read, "id long, n long, f1 long, f2 long")


def _read_shingles(docs: DataFrame, size: int, percent: int, shown: float = 1.0) -> DataFrame:
    """(id, gram, tested) rows.  Of large sets, only shingles whose hash lies in
    the ``shown`` part of the range; ``tested`` tells those that every set of
    similar size would show too."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, SLICE_BYTES):
            hashes, owner = _sets(part.column(1), size)
            n = np.bincount(owner, minlength=part.num_rows)[owner]
            low = hashes < np.uint64(shown * (2 ** 64 - 2048))
            tested = low | (n < percent / 100 * LARGE_SET)
            keep = low | (n < LARGE_SET)
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(owner[keep])), pa.array(hashes[keep].view(np.int64)),
                 pa.array(tested[keep])], names=["id", "gram", "tested"])
    return docs.mapInArrow(read, "id long, gram long, tested boolean")


def _similar(pairs: DataFrame, segments: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar: common shingles are counted in
    each fragment and summed."""
    left = segments.select(F.col("id").alias("a"), "fragment", F.col("grams").alias("left"))
    right = segments.select(F.col("id").alias("b"), "fragment", F.col("grams").alias("right"))
    common = (pairs.join(left, "a").join(right, ["b", "fragment"])
              .select("a", "b", F.size(F.array_intersect("left", "right")).alias("n"))
              .groupBy("a", "b").agg(F.sum("n").alias("common")))
    return (common.join(sizes.select(F.col("id").alias("a"), F.col("n").alias("na")), "a")
            .join(sizes.select(F.col("id").alias("b"), F.col("n").alias("nb")), "b")
            .filter(F.lit(100) * F.col("common") >= percent * (F.col("na") + F.col("nb") - F.col("common")))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 80, fragments: int = 4) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    Words stand between white space, with A-Z as a-z; a set holds the distinct
    runs of ``size`` words, or the whole text if it has fewer.  Similarity is
    the size of the intersection over that of the union.

    Returns one row per row of ``docs``: the id, ``n_shingles`` and
    ``component_id``, the smallest id reachable over similar documents.  A
    text that is null, empty or white space has no shingles and is its own
    component.  A row with a null id is read, but gets the component of its
    equals only.  Ids are integers; a repeated id stands for the union of its
    texts' links.  Only the id and the text are read.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    entries = stored(_read_sets(texts, size), f"{folder}/entries")
    equal = stored(entries.filter("n > 0").groupBy("f1", "f2", "n").agg(F.min("id").alias("id")),
                   f"{folder}/equal")

    # Sets with too many shingles of their own leave.
    single = (_read_shingles(texts, size, percent, SHOWN).groupBy("gram")
              .agg(F.count("*").alias("df"), F.min("id").alias("id"), F.min("tested").alias("tested"))
              .filter("df = 1 AND tested").groupBy("id").agg(F.count("*").alias("own")))
    own = F.coalesce("own", F.lit(0))
    sizes = stored(equal.join(single, "id", "left").filter(F.lit(100) * (F.col("n") - own) >= percent * F.col("n"))
                   .select("id", "n"), f"{folder}/sizes")

    grams = stored(_read_shingles(texts.join(broadcast_if_small(sizes.select("id")), "id", "left_semi"), size, percent)
                   .select("id", "gram"), f"{folder}/grams")
    counts = grams.groupBy("gram").agg(F.count("*").alias("df")).filter("df > 1")
    shared = stored(grams.join(counts, "gram"), f"{folder}/shared")
    n_shared = shared.groupBy("id").agg(F.count("*").alias("n_shared"))
    # The first shingles of a set in the global order, less those of its own.
    starts = (sizes.join(n_shared, "id")
              .withColumn("first", F.floor(F.col("n") * (100 - percent) / 100) + 1 - F.col("n") + F.col("n_shared"))
              .filter("first > 0"))
    by_rarity = Window.partitionBy("id").orderBy("df", "gram")
    postings = stored(shared.join(starts.select("id", "first", "n", "n_shared"), "id")
                      .withColumn("rank", F.row_number().over(by_rarity)).filter("rank <= first")
                      .select("gram", "id", "n", "n_shared", (F.col("n_shared") - F.col("rank") + 1).alias("rest")),
                      f"{folder}/postings")
    # Where a shingle stands in the global order: by frequency, then by hash.
    place = F.col("df") + F.col("gram") / F.lit(2.0 ** 64) + 0.5
    cuts = shared.select(place.alias("place")).approxQuantile("place", [i / fragments for i in range(1, fragments)], 0.01)
    fragment = sum(((place > cut).cast("int") for cut in cuts), F.lit(0))
    segments = stored(shared.join(broadcast_if_small(stored(postings.select("id").distinct(), f"{folder}/open")),
                                  "id", "left_semi")
                      .groupBy("id", fragment.alias("fragment")).agg(F.collect_list("gram").alias("grams")),
                      f"{folder}/segments")

    def possible(left: str, right: str) -> Column:
        """Whether two sets can be similar if this is the first shingle they
        share in the global order: all they share stands from there on."""
        common = F.least(f"{left}rest", f"{right}rest")
        return 100 * common >= percent * (F.col(f"{left}n") + F.col(f"{right}n") - common)

    links = None
    labels = postings.select("id", F.col("id").alias("component")).distinct()
    last, step = False, 0
    while not last:
        at = f"{folder}/step{step}"
        now = postings.join(labels, "id")
        # The first pivot is the set with least of its own, close to most others.
        near = F.struct(F.col("n") - F.col("n_shared") if step == 0 else F.lit(0), F.xxhash64("id", F.lit(step)))
        # Lists whose sets are all in one component have nothing left to find.
        split = stored(now.groupBy("gram").agg(
            F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"),
            F.min_by(F.struct("id", "component", "n", "rest"), near).alias("pivot"))
            .filter("low < high"), f"{at}-split")
        in_pairs, in_lists = split.agg(F.sum(F.col("size") * F.col("size")), F.sum("size")).first()
        last = step == 2 or (in_pairs or 0) <= 16 * (in_lists or 0)
        if not last:
            pairs = (now.join(split.select("gram", "pivot"), "gram").filter((F.col("component") != F.col("pivot.component"))
                                                    & possible("", "pivot."))
                     .select(F.least("id", "pivot.id").alias("a"), F.greatest("id", "pivot.id").alias("b")))
        else:
            left = now.join(split.select("gram"), "gram")
            right = left.select([F.col(c).alias(f"other_{c}") for c in left.columns])
            pairs = (left.join(right, (F.col("gram") == F.col("other_gram")) & (F.col("id") < F.col("other_id"))
                               & (F.col("component") != F.col("other_component")) & possible("", "other_"))
                     .select(F.col("id").alias("a"), F.col("other_id").alias("b")))
        pairs = stored(pairs.distinct(), f"{at}-pairs")
        found = stored(_similar(pairs, segments, sizes, percent), f"{at}-links")
        if found.count():
            links = found if links is None else links.unionByName(found)
            components = connected_components(links, f"{at}-components")
            labels = stored(postings.select("id").distinct().join(components, "id", "left")
                            .select("id", F.coalesce("component", "id").alias("component")), f"{at}-labels")
        step += 1

    smallest = equal.join(labels, "id", "left").select("f1", "f2", "n", F.coalesce("component", "id").alias("component"))
    return (entries.join(smallest, ["f1", "f2", "n"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
