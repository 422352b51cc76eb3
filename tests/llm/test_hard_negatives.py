"""Hard negatives against a brute-force search, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revel.llm import hard_negatives as module
from revel.llm.hard_negatives import Queries, Search, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id long, score int, vector string"


def mine(spark, rows, **more):
    table = spark.createDataFrame([(i, v, label, 1, 2, "x") for i, v, label in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0, **more).collect())


def brute_force(rows, k=5):
    good = [(i, v, label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, anchor, own in good:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(anchor, v)), i, label) for i, v, label in good if len(v) == len(anchor) and i != a)
        for p, positive, _ in [s for s in scored if s[2] == own][:k]:
            fits = [s for s in scored if s[2] != own and 80 * -p <= 100 * -s[0] <= 100 * -p][:k]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Vectors round a few directions, with ties, zeros and odd values."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 6))
    vectors = np.floor(8 * (centres[rng.integers(0, 4, 900)] + 0.4 * rng.normal(size=(900, 6))))
    vectors[100:160] = vectors[7]
    vectors[200:205] = 0
    rows = [(i, [float(x) for x in v], int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0, 2.0], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0, 3.0], [1.0, 2.5]]
    return rows + [(1000 + 5 * n, v, n % 2) for n, v in enumerate(odd)] + [(2000, rows[0][1], None), (None, rows[0][1], 1)]


@pytest.mark.parametrize("together", [4_000_000, 900])
def test_equals_brute_force(spark, monkeypatch, rows, together):
    monkeypatch.setattr(module, "COMPONENTS_TOGETHER", together)
    expected = brute_force(rows)
    assert len(expected) > 500 and mine(spark, rows) == expected


def test_search_stops_before_the_end_of_the_list():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 16))
    vectors = centres[rng.integers(0, 8, 20_000)] + 0.05 * rng.normal(size=(20_000, 16))
    none = np.full(100, -np.inf)
    search = Search(Queries(np.arange(100), np.arange(100), vectors[:100], np.zeros(100, int), True, none, -none), 5)
    scored = []
    keep = search._keep
    search._keep = lambda query, scores, ids: (scored.append(len(ids)), keep(query, scores, ids))
    search.add(np.arange(20_000), np.zeros(20_000, int), vectors)
    assert len(scored) < 0.5 * len(search.groups) * 20_000 / module.STEP
    exact = np.sort(np.where(np.eye(100, 20_000, dtype=bool), -np.inf, vectors[:100] @ vectors.T))[:, :-6:-1]
    assert np.allclose(search.scores, exact)


def test_empty_tables_and_missing_partners(spark):
    assert mine(spark, []) == []
    assert mine(spark, [(0, [1.0], 1), (1, [1.0], 2)]) == []
    assert mine(spark, [(0, [2.0], 1), (1, [2.0], 1), (2, [2.0], 2), (2, [2.0], 2)]) == [(0, 1, 1, 2, 4, 4), (0, 1, 2, 2, 4, 4)]
