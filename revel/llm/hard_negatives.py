"""Hard negatives for contrastive training: rows of another label that score
almost as high as a positive.

Anchors are clustered by direction.  For each cluster the rows are sorted once
by an upper bound of their inner product with any member: two vectors can't be
closer in angle than the row's angle to the centre less the widest angle of a
member.  Every member walks this shared list from the top and stops where the
bound falls below the lowest score that it still needs, which proves that
nothing further down belongs to its result.  The rows are searched in blocks,
and each block starts with the scores that its task has found before.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revel.llm.batches import stored
from revel.session import scratch_path

#: Rows of the sorted list that are scored together.
STEP = 256
#: A search reads all rows once for queries of so many components, which each task holds in memory.
COMPONENTS_TOGETHER = 4_000_000
#: Share by which a bound is raised against rounding; small angles are exact to some 1e-8.
SLACK = 1e-7


@dataclass
class Queries:
    """What to look for: rows with the label (or, unless ``same``, with any other)
    whose inner product with the vector is between ``low`` and ``high``."""
    anchor: np.ndarray
    positive: np.ndarray
    vector: np.ndarray
    label: np.ndarray
    same: bool
    low: np.ndarray
    high: np.ndarray


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and lengths; a zero vector keeps its zeros."""
    length = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.where(length > 0, length, 1)[:, None], length


def cluster(vectors: np.ndarray, rounds: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(cluster of each vector, centres, widest angle of a member to each centre)."""
    units, length = _directions(vectors)
    centres = units[::max(1, math.isqrt(len(units)))]
    for _ in range(rounds):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = _directions(sums)[0]
    nearest = np.argmax(units @ centres.T, axis=1)
    angle = np.where(length > 0, np.arccos(np.clip(np.einsum("ij,ij->i", units, centres[nearest]), -1, 1)), 0)
    widest = np.zeros(len(centres))
    np.maximum.at(widest, nearest, angle)
    return nearest, centres, widest


class Search:
    """The best ``k`` rows of every query among all blocks given to ``add``."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.length = _directions(queries.vector)[1]
        nearest, self.centres, self.widest = cluster(queries.vector)
        # Members of a cluster share a list, and so a label where it is wanted or ruled out.
        groups, self.group = np.unique(np.stack([nearest, queries.label], axis=1), axis=0, return_inverse=True)
        self.groups = [(c, label, np.flatnonzero(self.group == g)) for g, (c, label) in enumerate(groups)]
        shape = (len(queries.anchor), k)
        self.scores, self.ids = np.full(shape, -np.inf), np.full(shape, np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        units, length = _directions(vectors)
        angles = np.arccos(np.clip(units @ self.centres.T, -1, 1))
        bounds = length[:, None] * (np.cos(np.maximum(angles - self.widest, 0)) + SLACK)
        for c, label, members in self.groups:
            mine = np.flatnonzero((labels == label) == self.queries.same)
            mine = mine[np.argsort(-bounds[mine, c])]
            self._walk(members, bounds[mine, c], ids[mine], vectors[mine])

    def _walk(self, members: np.ndarray, bound: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        for start in range(0, len(ids), STEP):
            needed = np.maximum(self.scores[members, -1], self.queries.low[members])
            members = members[self.length[members] * bound[start] >= needed]
            if not len(members):
                return
            part = slice(start, start + STEP)
            scores = self.queries.vector[members] @ vectors[part].T
            fits = ((scores >= np.maximum(self.scores[members, -1], self.queries.low[members])[:, None])
                    & (scores <= self.queries.high[members][:, None]))
            if self.queries.same:
                fits &= ids[part][None, :] != self.queries.anchor[members][:, None]
            row, column = np.nonzero(fits)
            self._keep(members[row], scores[row, column], ids[part][column])

    def _keep(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        changed = np.unique(query)
        query = np.concatenate([np.repeat(changed, self.k), query])
        scores = np.concatenate([self.scores[changed].ravel(), scores])
        ids = np.concatenate([self.ids[changed].ravel(), ids])
        order = np.lexsort((ids, -scores, query))
        query, scores, ids = query[order], scores[order], ids[order]
        first = np.searchsorted(query, changed)[:, None] + np.arange(self.k)
        self.scores[changed], self.ids[changed] = scores[first], ids[first]

    def found(self) -> pd.DataFrame:
        row, column = np.nonzero(self.scores > -np.inf)
        return pd.DataFrame({"anchor_id": self.queries.anchor[row], "positive_id": self.queries.positive[row],
                             "id": self.ids[row, column], "score": self.scores[row, column]})


def _best(rows: DataFrame, queries: DataFrame, same: bool, k: int, folder: str) -> DataFrame:
    """The ``k`` best rows of each query, over all blocks: ``anchor_id``,
    ``positive_id``, ``id``, ``score`` and ``rank``."""
    spark = rows.sparkSession
    components = queries.agg(F.sum(F.size("vector"))).first()[0] or 0
    passes = max(1, math.ceil(components / COMPONENTS_TOGETHER))
    found = None
    for number in range(passes):
        mine = queries.filter(F.pmod(F.xxhash64("anchor_id"), F.lit(passes)) == number).toPandas()
        for size, some in mine.groupby(mine["vector"].str.len()):
            some = some.sort_values(["anchor_id", "positive_id"])
            shared = spark.sparkContext.broadcast(Queries(
                some["anchor_id"].to_numpy(), some["positive_id"].to_numpy(), np.stack(some["vector"]).astype(float),
                some["label"].to_numpy(), same, some["low"].to_numpy(float), some["high"].to_numpy(float)))

            def search(batches: Iterator[pd.DataFrame], shared=shared, size=size) -> Iterator[pd.DataFrame]:
                best = None
                for batch in batches:
                    batch = batch[batch["vector"].str.len() == size]
                    if len(batch):
                        best = best or Search(shared.value, k)
                        best.add(batch["id"].to_numpy(), batch["label"].to_numpy(), np.stack(batch["vector"]).astype(float))
                if best:
                    yield best.found()

            part = f"{folder}/{number}-{size}"
            (rows.mapInPandas(search, "anchor_id long, positive_id long, id long, score double").write.parquet(part))
            found = spark.read.parquet(part) if found is None else found.union(spark.read.parquet(part))
            shared.unpersist()
    if found is None:
        found = spark.createDataFrame([], "anchor_id long, positive_id long, id long, score double")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5,
                        least_percent: int = 80, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels
    that score at least ``least_percent`` of the positive's score and at most all of it.

    A score is the inner product with the anchor; ties go to the smaller id.  The
    positives are the ``n_positives`` best other rows with the anchor's label.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score`` (doubles, exact for whole numbers).

    Rows with a null id, label or vector, or with a null or non-finite component
    take no part.  Vectors are compared with those of the same length only.  An
    anchor whose id is repeated is searched for once, with its smallest label
    and vector; as candidates, repeated rows count as often as they come.
    """
    spark = embeddings.sparkSession
    folder = scratch_path(spark, "hard-negatives")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = embeddings.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = valid.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    rows = stored(rows.hint("rebalance"), f"{folder}/rows")
    anchors = rows.filter("anchor").groupBy(F.col("id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("of"))
    anchors = stored(anchors.select("anchor_id", "of.*"), f"{folder}/anchors")
    rows = rows.drop("anchor")

    any_score = anchors.select("*", F.col("anchor_id").alias("positive_id"), F.lit(float("-inf")).alias("low"),
                               F.lit(float("inf")).alias("high"))
    positives = stored(_best(rows, any_score, True, n_positives, f"{folder}/same-label")
                       .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("high")), f"{folder}/positives")
    near = positives.join(anchors, "anchor_id").withColumn("low", F.col("high") * least_percent / 100)
    negatives = _best(rows, near.filter("low <= high"), False, n_negatives, f"{folder}/other-labels")
    return (negatives.join(positives, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                    F.col("high").alias("positive_score"), F.col("score").alias("negative_score")))
