"""URL filter: host and path rules, and a character language model for the rest.

URLs that a rule accepts or rejects train two variable-order Markov models of
characters.  Any other URL is judged by the difference of its log-likelihoods
under the two, per character, against a threshold calibrated on the same
training URLs.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revel.llm.batches import broadcast_if_small, stored
from revel.session import scratch_path

#: A rule: a host with the start of a path, and whether its URLs are accepted.
Rule = tuple[str, bool]

#: Characters of the longest sequence: a character and the context before it.
LONGEST = 6
#: A context is used from so many occurrences on; below, the next shorter one
#: stands for it.  So longer contexts come in as the input grows.
LEAST_SEEN = 20
#: Weight of the shorter context when a longer one is interpolated with it.
BACKOFF = 2.0
#: Tables of sequences up to this size are sent to every task.
MODEL_ROWS = 1_000_000


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the
    end, with A-Z in lower case; empty without ``://`` or a URL."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits a URL, or null.  A rule fits its host and
    all subdomains where the path starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _sequences(urls: DataFrame, keep: list[str]) -> DataFrame:
    """One row per character of a URL, with the characters before it."""
    padded = F.concat(F.lit("^" * (LONGEST - 1)), F.lower("text"))
    return (urls.withColumn("padded", padded).filter(F.length("padded") >= LONGEST)
            .select(*keep, F.explode(F.transform(F.sequence(F.lit(1), F.length("padded") - (LONGEST - 1)),
                                                 lambda at: F.substring(F.col("padded"), at, F.lit(LONGEST)))).alias("gram")))


def train_url_model(urls: DataFrame) -> DataFrame:
    """Log-likelihood ratio of each character after those before it.

    ``urls`` has ``text`` and ``accepted`` (boolean).  Each probability mixes
    the counts after the longest context that is frequent enough with those
    after the shorter ones, down to the frequencies of single characters.
    Returns (gram, ratio) for all sequences that occur in ``urls``, null
    ``accepted`` included.
    """
    path = scratch_path(urls.sparkSession, "url-model")
    grams = stored(_sequences(urls, ["accepted"]).groupBy("gram")
                   .agg(F.count_if("accepted").alias("n1"), F.count_if(~F.col("accepted")).alias("n0")), f"{path}/grams")
    size = F.explode(F.sequence(F.lit(1), F.lit(LONGEST)))
    ends = grams.select("gram", "n0", "n1", size.alias("size")).withColumn("end", F.expr("right(gram, size)"))
    counts = stored(ends.groupBy("end", "size").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), f"{path}/counts")
    context = F.expr("left(end, size - 1)")
    contexts = stored(counts.groupBy(context.alias("context"), "size").agg(F.sum("n0").alias("of0"), F.sum("n1").alias("of1"))
                      .filter((F.col("size") == 1) | (F.col("of0") + F.col("of1") >= LEAST_SEEN)), f"{path}/contexts")
    n_characters = counts.filter("size = 1").count()
    known = stored(counts.withColumn("context", context).join(broadcast_if_small(contexts, MODEL_ROWS), ["context", "size"])
                   .select("end", "size", "n0", "n1", "of0", "of1"), f"{path}/known")
    steps = (ends.select("gram", "end", "size").join(broadcast_if_small(known, MODEL_ROWS), ["end", "size"])
             .groupBy("gram").agg(F.sort_array(F.collect_list(F.struct("size", "n0", "n1", "of0", "of1"))).alias("steps")))

    def probability(kind: int) -> Column:
        def longer(shorter: Column, step: Column) -> Column:
            n, of = step[f"n{kind}"], step[f"of{kind}"]
            return F.when(step["size"] == 1, (n + 0.5) / (of + 0.5 * (n_characters + 1))).otherwise((n + BACKOFF * shorter) / (of + BACKOFF))
        return F.aggregate("steps", F.lit(0.0), longer)

    return stored(steps.select("gram", F.log(probability(1) / probability(0)).alias("ratio")), f"{path}/ratios")


def score_urls(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Mean ratio per character of each URL: (id, accepted, score)."""
    return (_sequences(urls, ["id", "accepted"]).join(broadcast_if_small(model, MODEL_ROWS), "gram")
            .groupBy("id", "accepted").agg(F.avg("ratio").alias("score")))


def calibrate(scores: DataFrame, steps: int = 200) -> float:
    """The threshold that tells accepted from rejected training URLs best: the
    highest sum of both shares judged right, in the middle of the gap.  Scores are counted in steps of
    1 / ``steps`` between -10 and 10, so few rows reach the driver."""
    step = F.floor(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), "score")) * steps).cast("int")
    rows = sorted(scores.filter(F.col("accepted").isNotNull()).groupBy(step.alias("step"))
                  .agg(F.count_if("accepted"), F.count_if(~F.col("accepted"))).collect())
    accepted, rejected = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not accepted or not rejected:
        return 0.0 if accepted == rejected else (-11.0 if accepted else 11.0)
    best, threshold, over, under, before = -1.0, 0.0, accepted, 0, rows[0][0]
    for at, good, bad in rows:
        if over / accepted + under / rejected > best:
            best, threshold = over / accepted + under / rejected, (before + at) / 2 / steps
        over, under, before = over - good, under + bad, at
    return threshold


def filter_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """Judge every URL; one row per row of ``pages``.

    Returns the id, ``host``, ``path``, ``rule`` (the longest that fits, or
    null), ``verdict`` (``allow`` or ``block``) and ``score``, the mean log
    ratio per character.  A null URL or one without ``://`` has an empty host
    and path and fits no rule; without characters the score is 0.  If no URL
    fits a rule of one kind, the verdict of the other kind holds for all
    (``allow`` if none fits any).  Repeated rows are judged alike.
    """
    verdicts = F.create_map(*[x for rule, ok in rules for x in (F.lit(rule), F.lit(ok))])
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
              .withColumns({"host": host, "path": path})
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
              .withColumn("accepted", F.element_at(verdicts, F.col("rule")))
              .withColumn("text", F.coalesce("url", F.lit(""))))
    urls = judged.select(F.xxhash64("text").alias("id"), "text", "accepted")
    model = train_url_model(urls)
    scores = score_urls(urls, model)
    threshold = calibrate(scores)
    score = F.coalesce("score", F.lit(0.0))
    return (judged.withColumn("key", F.xxhash64("text"))
            .join(scores.select(F.col("id").alias("key"), "score"), "key", "left")
            .select(F.col("id").alias(id_col), "host", "path", "rule",
                    F.when(F.coalesce("accepted", score >= threshold), "allow").otherwise("block").alias("verdict"),
                    score.alias("score")))
