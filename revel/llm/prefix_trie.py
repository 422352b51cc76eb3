"""The trie of conversations that begin alike, with totals for every prefix.

A conversation is a path from the root, and a prefix that several share is one
node.  The paths are cut at half their depth, and the halves again, as in a van
Emde Boas layout.  Everything above a cut gets one name, the digest of its
turns; below it, paths under the same name form the trees of a lower forest.
Digests of joined runs follow from those of the runs, so no cut waits for
another and the cuts of all depths are made in the same few jobs.  Totals go the
other way: what lies below a cut is summed once and grafted onto all turns above.

No step needs a whole conversation, or all conversations of a node, in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revel.llm.batches import stored
from revel.operators.joins import salted_join
from revel.session import scratch_path

WORD = r"[^\x20\x09-\x0D]+"
#: A cut is copied for every so many turns beside it; a stretch of turns is numbered in one task.
STRETCH = 4096
#: Conversations with neighbouring ids whose ids are joined before hashing.
IDS_TOGETHER = 4096
#: Children of a node above which their join to it is spread over several tasks.
CHILDREN_TOGETHER = 1_000_000
ROOT = "root"


def in_order(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation from 0 as ``at``; ``length`` is how
    many it has.  Turns with the same number go by role and text."""
    cut = turns.withColumn("stretch", F.floor(F.col("turn") / STRETCH))
    sizes = cut.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"))
    stretches = Window.partitionBy("conv_id").orderBy("stretch")
    begins = sizes.select("conv_id", F.col("stretch").alias("of"),
                          (F.sum("n").over(stretches) - F.col("n")).alias("begin"),
                          F.sum("n").over(Window.partitionBy("conv_id")).alias("length"))
    inside = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    numbered = cut.withColumn("nth", F.row_number().over(inside))
    return (numbered.join(begins.withColumnRenamed("conv_id", "conv"),
                          (F.col("conv_id") == F.col("conv")) & F.col("stretch").eqNullSafe(F.col("of")))
            .select("conv_id", "role", "text", (F.col("begin") + F.col("nth") - 1).alias("at"), "length"))


def _across_cuts(turns: DataFrame, sums: dict[str, Column], upward: bool) -> DataFrame:
    """For every turn, aggregate ``sums`` over all turns before it in its
    conversation, or with ``upward`` over all turns after it.

    The turns before one are the upper halves of the cuts that it lies below,
    and those after it the lower halves of the cuts that it lies above.
    """
    size = F.pow(F.lit(2), F.col("level")).cast("long")
    half = F.floor(F.col("at") / size)
    # Cuts that have turns on both sides: the lower half begins within the conversation.
    depth = F.ceil(F.log2(F.greatest("length", F.lit(2)))).cast("int")
    by_level = turns.withColumn("level", F.explode(F.sequence(F.lit(0), depth - 1))).withColumn("half", half)
    lower = F.col("half") % 2 == 1
    gives, takes = (lower, ~lower) if upward else (~lower, lower)
    crossed = F.floor(F.col("half") / 2) * 2 * size + size < F.col("length")
    other = F.col("half") + (1 if gives is not lower else -1)
    cuts = (by_level.filter(gives & crossed).groupBy("conv_id", "length", "level", other.alias("half"))
            .agg(*[total.alias(name) for name, total in sums.items()]))
    first, last = F.col("half") * size, F.least((F.col("half") + 1) * size, F.col("length")) - 1
    copies = cuts.withColumn("stretch", F.explode(F.sequence(F.floor(first / STRETCH), F.floor(last / STRETCH))))
    beside = (by_level.filter(takes & crossed)
              .select("conv_id", "at", "level", "half", F.floor(F.col("at") / STRETCH).alias("stretch")))
    return beside.join(copies.drop("length"), ["conv_id", "level", "half", "stretch"])


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of every ``node``.

    SHA-256 can only read from front to back.  Runs of ids are joined in
    parallel first; a task then passes the runs of a node through its hash one
    after the other and holds one at a time.
    """
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for row_node, ids in zip(batch["node"], batch["ids"]):
                if row_node != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = row_node, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "ends_sha256"])

    runs = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("run")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    return (runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids")
            .mapInPandas(hashes, "node string, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered
    by ``turn``, null first, and those with the same ``turn`` in an order that
    depends on their content alone.  ``conversations`` may list all ``conv_id``, those
    without turns included.  Null roles and texts are empty; rows without a
    ``conv_id`` are left out; repeated rows are turns of their own.

    Returns, with the root at depth 0: ``conv_id`` (the smallest of the node's
    conversations), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes in the subtree), ``saved_tokens`` (words of the
    subtree's turns that need no second reading when each prefix is read once)
    and ``ends_sha256`` (of the ids that end here).  Without conversations there
    is no root.
    """
    folder = scratch_path(turns.sparkSession, "prefix-trie")
    empty = F.lit("")
    turns = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    ids = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    ids = stored(ids.filter("conv_id IS NOT NULL").distinct(), f"{folder}/ids")

    # Only digests and word counts of the turns travel on.
    turn = F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text"))
    digests = turns.select("conv_id", "turn", turn.alias("role"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("text"))
    own = stored(in_order(digests).select(
        "conv_id", "at", "length", F.col("text").alias("words"), F.xxhash64("at", "role").alias("a"),
        F.xxhash64("role", "at").alias("b")), f"{folder}/turns")

    above = (_across_cuts(own, {"a": F.bit_xor("a"), "b": F.bit_xor("b")}, upward=False)
             .groupBy("conv_id", "at").agg(F.bit_xor("a").alias("up_a"), F.bit_xor("b").alias("up_b")))
    up_a, up_b = F.coalesce("up_a", F.lit(0)), F.coalesce("up_b", F.lit(0))

    def name(depth: Column, a: Column, b: Column) -> Column:
        return F.when(depth == 0, ROOT).otherwise(F.concat_ws("/", depth, F.hex(a), F.hex(b)))

    paths = stored(own.join(above, ["conv_id", "at"], "left").select(
        "conv_id", "at", "length", "words", name(F.col("at") + 1, up_a.bitwiseXOR(F.col("a")), up_b.bitwiseXOR(F.col("b"))).alias("node"),
        name(F.col("at"), up_a, up_b).alias("parent")), f"{folder}/paths")
    nodes = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("at").alias("at"), F.first("parent").alias("parent"),
        F.count("*").alias("n_convs"), (F.max("length") == F.first("at") + 1).alias("leaf")), f"{folder}/nodes")

    # A node's first conversation stands for it; the turns of the others are saved.
    firsts = nodes.select("conv_id", "at", "leaf")
    worth = stored(paths.join(firsts, ["conv_id", "at"], "left").select(
        "conv_id", "at", "length", "node", F.when(F.col("leaf").isNull(), F.col("words")).otherwise(0).alias("saved"),
        F.coalesce("leaf", F.lit(False)).cast("long").alias("leaves")), f"{folder}/worth")
    below = _across_cuts(worth, {"saved": F.sum("saved"), "leaves": F.sum("leaves")}, upward=True)
    grafted = (below.select("conv_id", "at", "saved", "leaves").unionByName(worth.select("conv_id", "at", "saved", "leaves"))
               .groupBy("conv_id", "at").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")))
    sums = (grafted.join(worth.select("conv_id", "at", "node"), ["conv_id", "at"])
            .groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves")))

    saved, leaves = worth.agg(F.sum("saved"), F.sum("leaves")).first()
    root = (ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
            .select(F.lit(ROOT).alias("node"), "conv_id", F.lit(-1).cast("long").alias("at"), F.lit(None).cast("string").alias("parent"),
                    "n_convs", F.lit(saved or 0).cast("long").alias("saved_tokens"), F.lit(leaves or 1).cast("long").alias("n_leaves")))
    totals = stored(nodes.drop("leaf").join(sums, "node").unionByName(root), f"{folder}/totals")

    children = stored(totals.filter("parent IS NOT NULL").groupBy("parent").agg(F.count("*").alias("n_children"))
                      .withColumnRenamed("parent", "node"), f"{folder}/children")
    crowded = children.filter(F.col("n_children") > CHILDREN_TOGETHER).collect()
    salts = [F.lit(x) for r in crowded for x in (r["node"], -(-r["n_children"] // CHILDREN_TOGETHER))]
    parents = totals.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    linked = salted_join(totals, parents, "parent", F.create_map(*salts) if salts else None, ["node"], "left")

    ends = (paths.filter("at = length - 1").select("node", "conv_id")
            .union(ids.join(paths.filter("at = 0"), "conv_id", "left_anti").select(F.lit(ROOT), "conv_id")))
    return (linked.join(children, "node", "left").join(_hashed_ids(ends), "node", "left")
            .select("conv_id", (F.col("at") + 1).alias("depth"), "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
