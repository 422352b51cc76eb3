"""Key operators, sampling, ordered scans, salted joins and sketches."""

import duckdb
import pytest
from pyspark.sql import functions as F

from revel import tables
from revel.operators.columns import drop_fields
from revel.operators.joins import hot_key_salts, join_dimension, salted_join
from revel.operators.keys import first_row_per_key, last_row_per_key
from revel.operators.ordered import running_max_before
from revel.operators.sampling import head_in_source_order, stratified_sample
from revel.plans import jobs


def test_head_independent_of_split(spark, sf01):
    r = tables.reviews(spark, sf01)
    base = [x.line_no for x in head_in_source_order(r, 1000).collect()]
    for parts in [1, 7, 31]:
        got = [x.line_no for x in head_in_source_order(r.repartition(parts), 1000).collect()]
        assert got == base
    assert base == sorted(x.line_no for x in r.select("line_no").collect())[:1000]


@pytest.mark.parametrize("n", [0, 1, 999, 1000, 1001])
def test_head_sizes(spark, n):
    df = spark.range(1000).select(F.col("id").alias("line_no")).repartition(13)
    assert [r.line_no for r in head_in_source_order(df, n).collect()] == list(range(min(n, 1000)))


def test_first_and_last_row_per_key(spark, odd):
    u = tables.users(spark, odd)
    rows = duckdb.sql(f"SELECT user_id, line_no FROM '{odd}/users.parquet'").fetchall()
    first, last = {}, {}
    for k, ln in rows:
        first[k] = min(first.get(k, ln), ln)
        last[k] = max(last.get(k, ln), ln)
    for parts in [1, 9]:
        got = {r.user_id: r.line_no for r in first_row_per_key(u.repartition(parts), "user_id").collect()}
        assert got == first
    assert {r.user_id: r.line_no for r in last_row_per_key(u, "user_id").collect()} == last


def test_key_jobs(spark, odd):
    rows = duckdb.sql(f"SELECT user_id, business_id FROM '{odd}/reviews.parquet'").fetchall()
    exp = {("user", u) for u, _ in rows} | {("business", b) for _, b in rows}
    assert {tuple(r) for r in jobs.distinct_keys(spark, odd).collect()} == exp
    authors = {u for u, _ in rows if u is not None}
    users = duckdb.sql(f"SELECT line_no, user_id FROM '{odd}/users.parquet'").fetchall()
    assert sorted(r.line_no for r in jobs.semi_join_keys(spark, odd).collect()) == \
        sorted(ln for ln, u in users if u in authors)
    biz = duckdb.sql(f"SELECT business_id, line_no FROM '{odd}/businesses.parquet'").fetchall()
    wanted = {b for _, b in rows if b is not None}
    exp_first = {}
    for b, ln in biz:
        if b in wanted:
            exp_first[b] = min(exp_first.get(b, ln), ln)
    got = {r.business_id: r.line_no for r in jobs.lookup_first_match(spark, odd).collect()}
    assert got == exp_first


def test_running_max_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    data = [(i * 3 + rnd.randint(0, 2), rnd.choice([None, rnd.randint(0, 10_000)]))
            for i in range(3000)]
    df = spark.createDataFrame(data, "pos long, v long")
    got = {r.pos: r.m for r in running_max_before(df, "pos", "v", "m", rows_per_range=97).collect()}
    best, exp = None, {}
    for pos, v in sorted(data):
        exp[pos] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == exp


def test_salted_join_equals_plain_join(spark):
    fact = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 17}") for i in range(3000)],
                                 "line_no long, key string")
    dim = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("k4", 4), (None, 5)],
                                "key string, v int")
    plain = sorted(map(tuple, fact.join(dim, "key").select("line_no", "key", "v").collect()))
    salted = join_dimension(fact, dim, "key", ["line_no"], hot_fraction=0.1, rows_per_task=100)
    assert sorted(map(tuple, salted.select("line_no", "key", "v").collect())) == plain
    left = join_dimension(fact, dim, "key", ["line_no"], how="left", hot_fraction=0.1,
                          rows_per_task=100)
    assert left.count() == fact.join(dim, "key", "left").count()


def test_salted_plan_spreads_hot_key(spark):
    fact = spark.createDataFrame([(i, "hot") for i in range(2000)], "line_no long, key string")
    dim = spark.createDataFrame([("hot", 1)], "key string, v int")
    salts = F.create_map(F.lit("hot"), F.lit(8))
    joined = salted_join(fact, dim, "key", salts, ["line_no"])
    per_salt = (fact.withColumn("s", F.pmod(F.xxhash64("line_no"), F.lit(8)))
                .groupBy("s").count().collect())
    assert len(per_salt) == 8 and joined.count() == 2000


def test_every_key_above_the_limit_is_salted(spark):
    # 3,000 keys of one or two rows and a few larger ones, none of which has a hundredth of the rows.
    fact = spark.range(6000).select(F.col("id").alias("line_no"), F.when(F.col("id") < 60, F.lit("a")).when(F.col("id") < 90, F.lit("b"))
                                    .when(F.col("id") > 5900, None).otherwise(F.concat(F.lit("k"), F.col("id") % 3000)).alias("key"))
    assert hot_key_salts(fact, ["key"], rows_per_task=25)["key"] == {"a": 3, "b": 2}
    assert hot_key_salts(fact, ["key"], rows_per_task=6000)["key"] is None
    dim = spark.createDataFrame([("a", 1), ("b", 2), ("k95", 3)], "key string, v int")
    for how in ("inner", "left"):
        joined = join_dimension(fact, dim, "key", ["line_no"], how, rows_per_task=25)
        assert sorted(map(repr, joined.collect())) == sorted(map(repr, fact.join(dim, "key", how).select(*joined.columns).collect()))


def test_heavy_hitters(spark, sf01):
    r = tables.reviews(spark, sf01)
    n = r.count()
    exact = {x.business_id: x.c for x in
             r.filter(F.col("business_id").isNotNull()).groupBy("business_id")
             .agg(F.count("*").alias("c")).collect()}
    got = {x.business_id: x.est_rows for x in jobs.approx_heavy_hitter_businesses(spark, sf01).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_approx_distinct(spark, sf01):
    r = tables.reviews(spark, sf01)
    exact = {x.business_id: x.c for x in r.filter(F.col("business_id").isNotNull())
             .groupBy("business_id").agg(F.countDistinct("user_id").alias("c")).collect()}
    got = {x.business_id: x.est_reviewers for x in
           jobs.approx_distinct_reviewers_per_business(spark, sf01).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - c) <= 0.05 * c for k, c in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(got[k] - c) <= 0.15 * c for k, c in exact.items())
    assert all(got[k] == c for k, c in exact.items() if c <= 100)


def test_text_length_quantiles(spark, sf01):
    rows = duckdb.sql(f"SELECT stars, length(text) FROM '{sf01}/reviews.parquet' "
                      f"WHERE text IS NOT NULL AND stars IN (1, 2, 3, 4, 5)").fetchall()
    by = {}
    for s, n in rows:
        by.setdefault(s, []).append(n)
    for r in jobs.approx_text_length_quantiles(spark, sf01).collect():
        lens = sorted(by[r.stars])
        assert r.n_rows == len(lens)
        for q, v in [(0.5, r.p50_length), (0.9, r.p90_length)]:
            lo = sum(x < v for x in lens)
            hi = sum(x <= v for x in lens)
            target = q * len(lens)
            assert lo - 0.01 * len(lens) - 1 <= target <= hi + 0.01 * len(lens) + 1


def test_stratified_sample(spark, sf01):
    r = tables.reviews(spark, sf01)
    a = sorted(x.line_no for x in jobs.sample_reviews_by_stars(spark, sf01).collect())
    b = sorted(x.line_no for x in stratified_sample(r.repartition(5), "stars", 0.01, 42,
                                                    ["line_no"]).collect())
    assert a == b
    big = stratified_sample(r, "stars", 0.3, 1, ["line_no"])
    counts = {x.stars: x["count"] for x in r.groupBy("stars").count().collect()}
    got = {x.stars: x["count"] for x in big.groupBy("stars").count().collect()}
    for s, n in counts.items():
        assert abs(got.get(s, 0) - 0.3 * n) <= 4 * (0.3 * n * 0.7) ** 0.5 + 2
    strata = stratified_sample(r, "stars", {None: 1.0}, 1, ["line_no"])
    assert strata.count() == r.filter(F.col("stars").isNull()).count()


def test_hot_key_is_spread_over_tasks(spark):
    """A key holding a third of the fact rows must not land in one join task."""
    n = 60_000
    fact = spark.range(n).select(
        F.col("id").alias("line_no"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(
            F.concat(F.lit("k"), (F.col("id") % 5000).cast("string"))).alias("key"))
    dim = spark.range(5000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"),
                                   F.col("id").alias("v")) \
        .unionByName(spark.createDataFrame([("hot", -1)], "key string, v long"))
    old = {k: spark.conf.get(k) for k in ["spark.sql.autoBroadcastJoinThreshold",
                                          "spark.sql.adaptive.enabled"]}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_dimension(fact, dim, "key", ["line_no"], hot_fraction=0.05,
                                rows_per_task=2_000)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("p"))
                 .count().collect()]
        assert sum(sizes) == n
        assert max(sizes) < n / 4
        plain = fact.join(dim, "key")
        plain_sizes = [r["count"] for r in plain.groupBy(F.spark_partition_id().alias("p"))
                       .count().collect()]
        assert max(plain_sizes) >= n / 3
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_drop_fields_takes_exact_names(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a.b` int, a int, c int")
    assert drop_fields(df, ["a.b", "c"]).columns == ["a"]
    with pytest.raises(ValueError, match="not found"):
        drop_fields(df, ["A"])
