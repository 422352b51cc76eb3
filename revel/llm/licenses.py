"""Licence of every file of a source tree.

Statements that speak of a licence are compared with licence notices by the
cosine of their sparse TF-IDF vectors.  A file without a statement of its own
takes the licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revel.llm.batches import broadcast_if_small, stored
from revel.llm.licence_notices import NOTICES, RESERVED, RULES, UNVERSIONED
from revel.session import scratch_path

MENTIONS = (r"(?i)licen[sc]e|permission\s+(?:is\s+(?:hereby\s+)?granted|to\s+use)|redistribution\s+and\s+use|rights\s+(?:are\s+)?reserved|"
            r"public\s+domain|creative\s?commons|\bcc[ -]by\b|\bcc0\b|\b[al]?gpl")
#: Signs that start or end a line of a comment.
COMMENT_SIGNS = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|;+|--+|%+|<!--|dnl\b|rem\b)?[ \t]*|[ \t]*(?:\*+/|-->)?[ \t]*\r?$"
#: Licences that are quoted in full, from the grant to the end of the disclaimer.
WHOLE_TEXT = (r"(?is)(?:redistribution\s+and\s+use\s+in\s+source|permission\s+is\s+hereby\s+granted|permission\s+to\s+use,\s+copy)"
              r".*?(?:such\s+damages?|dealings\s+in\s+the\s+software|performance\s+of\s+this\s+software)")
RESERVATION = r"(?i)all\s+rights\s+(?:are\s+)?reserved"
SENTENCE_END = r"(?<=[.!?])\s+(?=\p{Lu})"
LICENCE_FILE = r"(?i)^(?:un)?(?:licen[sc]e|copying)(?:[.-].*)?$"


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), 1)


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _statements(text: Column) -> Column:
    """What a text says of licences: licences quoted in full; and of the rest
    each block, sentence and line that mentions one.  A sentence may run over
    several lines of a comment, and a line may be a statement without a stop."""
    plain = F.regexp_replace(text, COMMENT_SIGNS, "")
    rest = F.regexp_replace(plain, WHOLE_TEXT, "\n\n")
    blocks = F.filter(F.split(rest, r"\n\s*\n"), lambda block: block.rlike(MENTIONS))
    sentences = F.flatten(F.transform(blocks, lambda block: F.split(block, SENTENCE_END)))
    lines = F.flatten(F.transform(sentences, lambda sentence: F.split(sentence, r"\n")))
    parts = F.filter(F.concat(blocks, sentences, lines), lambda part: part.rlike(MENTIONS))
    return F.array_distinct(F.concat(F.regexp_extract_all(plain, F.lit(WHOLE_TEXT), 0), parts,
                                     F.regexp_extract_all(plain, F.lit(RESERVATION), 0)))


def _rank(licence: Column) -> Column:
    """Reserved rights yield to any licence, as most notices of one hold those
    words too; a licence without a version yields to one with it."""
    return F.when(licence == RESERVED, 0).when(licence.startswith(UNVERSIONED), 1).otherwise(2)


def _best() -> Column:
    return F.max(F.struct(_rank(F.col("licence")).alias("rank"), "score", "licence"))


def match_notices(statements: DataFrame, notices: Mapping[str, list[str]], least: float) -> DataFrame:
    """The best licence of each distinct ``statement``: (key, licence, score),
    with the statement's hash as ``key``, where the cosine is ``least`` or more
    and no version or clause differs.  Weights follow from how many notices and
    distinct statements that can be one of the licences hold a term."""
    spark = statements.sparkSession
    known = spark.createDataFrame([(name, text) for name, texts in notices.items() for text in texts],
                                  "licence string, notice string")
    key = F.xxhash64("statement")
    words = F.array_join(_terms(F.col("statement")), " ")

    # Licences share patterns, so each is looked for once.
    rules = {name: RULES.get(name, ([], [])) for name in notices}
    patterns = sorted({pattern for rule in rules.values() for part in rule for pattern in part})
    found = {pattern: F.col("found")[at] for at, pattern in enumerate(patterns)}

    def fits(name: str) -> Column:
        needed, barred = rules[name]
        return reduce(and_, [*[found[p] for p in needed], *[~found[p] for p in barred]], F.lit(True))

    folder = scratch_path(spark, "licence-statements")
    marked = stored(statements.select(key.alias("key"), "statement").dropDuplicates(["key"]).select("key", words.alias("words"))
                    .withColumn("found", F.array(*[F.col("words").rlike(p) for p in patterns], F.lit(True))), folder)
    possible = (marked.withColumn("licences", F.array_compact(F.array(*[F.when(fits(name), F.lit(name)) for name in notices])))
                .filter(F.size("licences") > 0).select("key", "words", "licences"))
    texts = (possible.select("key", "words")
             .unionByName(known.select(F.xxhash64("notice").alias("key"), F.array_join(_terms(F.col("notice")), " ").alias("words")))
             .dropDuplicates(["key"]))
    n = F.lit(float(texts.count()))
    # From here on a statement is its key: it can be as long as a whole file.
    terms = (texts.select("key", F.explode(F.split("words", " ")).alias("term"))
             .groupBy("key", "term").agg(F.count("*").alias("tf")))
    weights = (terms.join(terms.groupBy("term").agg(F.count("*").alias("df")), "term")
               .select("key", "term", (F.log1p("tf") * F.log1p(n / F.col("df"))).alias("w")))
    unit = (weights.join(weights.groupBy("key").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm")), "key")
            .select("key", "term", (F.col("w") / F.col("norm")).alias("w")))
    notice = known.select("licence", F.xxhash64("notice").alias("notice"))
    templates = (unit.join(F.broadcast(notice), F.col("key") == F.col("notice"))
                 .select("licence", "notice", "term", F.col("w").alias("v")))
    return (unit.join(possible.select("key", F.explode("licences").alias("licence")), "key")
            .join(templates, ["licence", "term"]).groupBy("key", "licence", "notice")
            .agg(F.sum(F.col("w") * F.col("v")).alias("score")).filter(F.col("score") >= least)
            .groupBy("key").agg(_best().alias("best"))
            .select("key", "best.licence", "best.score"))


def file_licences(files: DataFrame, path_col: str = "path", text_col: str = "text",
                  notices: Mapping[str, list[str]] = NOTICES, least: float = 0.6) -> DataFrame:
    """Find the licence of every file; one row per row of ``files``.

    Every block, sentence and line of every file is looked at, and licence
    files (``LICENSE``, ``COPYING`` and the like) also as a whole.  A licence
    counts before one whose version is left open, and both before reserved
    rights.  Returns the path, ``licence`` (an SPDX identifier),
    ``score`` of the file's best statement, and ``inherited_from``: the
    directory whose licence file decides, null where the file speaks for
    itself.  Files without either have a null licence, as have rows with a
    null path and no statement.  Equal scores go to the last licence by name.
    """
    folder = scratch_path(files.sparkSession, "licences")
    texts = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    is_licence = F.coalesce(name.rlike(LICENCE_FILE), F.lit(False))
    units = _statements(F.col("text"))
    units = F.when(is_licence, F.concat(units, F.array("text"))).otherwise(units)
    stated = stored(texts.filter(F.col("text").rlike(MENTIONS)).select("path", F.explode(units).alias("statement")).distinct(),
                    f"{folder}/statements")
    matches = match_notices(stated, notices, least)
    own = stored(stated.select("path", F.xxhash64("statement").alias("key")).join(matches, "key").groupBy("path")
                 .agg(_best().alias("own")).select("path", "own.licence", "own.score"), f"{folder}/own")

    given = (own.filter(is_licence).groupBy(_directory(F.col("path")).alias("above"))
             .agg(_best().alias("given")))
    directories = texts.select(_directory(F.col("path")).alias("directory")).filter("directory IS NOT NULL").distinct()
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.array_join(F.slice(steps, F.lit(1), k), "/"))
    nearest = stored(directories.select("directory", F.explode(above).alias("above")).distinct().join(given, "above")
                     .groupBy("directory").agg(F.max_by(F.struct("above", "given.licence"), F.length("above")).alias("near"))
                     .select("directory", "near.*"), f"{folder}/nearest")
    return (texts.select("path", _directory(F.col("path")).alias("directory"))
            .join(broadcast_if_small(own), "path", "left")
            .join(broadcast_if_small(nearest.withColumnRenamed("licence", "inherited")), "directory", "left")
            .select(F.col("path").alias(path_col), F.coalesce("licence", "inherited").alias("licence"), "score",
                    F.when(F.col("licence").isNull(), F.col("above")).alias("inherited_from")))
