"""Distinctive words and the log of schema changes, against plain definitions."""

import json
import random
import re
import unicodedata
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from revel.operators.keys import first_of_few_copies
from revel.plans.exports import schema_change_log
from revel.plans.words import distinctive_review_words
from revel.session import scratch_path


def _words(text):
    return {w for w in re.split("\0+", "".join(c if unicodedata.category(c)[0] in "LM" else "\0" for c in text.lower())) if w}


def test_words_equal_their_definition(spark):
    rng = random.Random(6)
    vocabulary = ["Pie", "pie", "GREAT", "ÉCLAIR", "café", "ΟΔΟΣ'Α", "наше", "a1b", "don't", "x_y", "😀"]
    rows = [(f"r{i}", i, rng.choice(["a", "b", "c", None]), rng.choice([None, "", " ".join(rng.choices(vocabulary, k=rng.randint(1, 6)))]))
            for i in range(150)]
    reviews = spark.createDataFrame(rows + [("r1", 999, "a", "later copy")], "review_id string, line_no long, business_id string, text string")
    counted = [(b, _words(t)) for _, _, b, t in rows if b and t is not None]
    everywhere = Counter(w for _, words in counted for w in words)
    here, of = defaultdict(Counter), Counter(b for b, _ in counted)
    for b, words in counted:
        here[b].update(words)
    expected = []
    for b, found in here.items():
        excess = {w: Fraction(n) - Fraction(of[b] * everywhere[w], len(counted)) for w, n in found.items()}
        best = sorted((w for w in excess if excess[w] > 0), key=lambda w: (-excess[w], w))[:4]
        expected += [(b, k, w, found[w], pytest.approx(float(excess[w]))) for k, w in enumerate(best, 1)]
    got = distinctive_review_words(reviews, scratch_path(spark, "words"), 4)
    assert sorted(map(tuple, got.collect())) == sorted(expected, key=lambda r: r[:3])
    # Businesses with more reviews than a task should get, and tables too large to send.
    split = distinctive_review_words(reviews, scratch_path(spark, "words"), 4, rows_per_task=40, max_sent_rows=0)
    assert sorted(map(tuple, split.collect())) == sorted(expected, key=lambda r: r[:3])
    assert distinctive_review_words(reviews.limit(0), scratch_path(spark, "words")).count() == 0


def test_fields_appear_vanish_and_come_back(spark):
    # Files made up for the test; the third has no valid line.
    files = [("f9_review.json", [{"a": 1, "b": {"c": None}}, {"a": 2}]), ("f1_review.json", [{"a": 1, "d": [{"e": 1}]}]),
             ("f2_review.json", ["{'a': 1}", " "]), ("f3_review.json", [{"a": 1, "b": {}}]), ("f0_user.json", [{"a": 1}])]
    lines = [(name, body if isinstance(body, str) else "﻿" + json.dumps(body)) for name, bodies in files for body in bodies]
    table = spark.createDataFrame([(i, name, i, body) for i, (name, body) in enumerate(lines)],
                                  "line_id long, file_name string, line_no long, body string").repartition(3)
    got = {(r.entity, r.file_name[:2], r.path, r.change, r.previous_file and r.previous_file[:2]) for r in schema_change_log(table).collect()}
    assert got == {
        ("review", "f9", "a", "new", None), ("review", "f9", "b", "new", None), ("review", "f9", "b.c", "new", None),
        ("review", "f1", "b", "missing", "f9"), ("review", "f1", "b.c", "missing", "f9"), ("review", "f1", "d", "new", "f9"),
        ("review", "f2", "a", "missing", "f1"), ("review", "f2", "d", "missing", "f1"),
        ("review", "f3", "a", "back", "f2"), ("review", "f3", "b", "back", "f2"), ("user", "f0", "a", "new", None)}
    assert schema_change_log(table.limit(0)).count() == 0


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_only_repeated_keys_are_shuffled_with_their_rows(spark, most):
    rows = [("a", 3, "x"), ("a", 1, "y"), ("b", 2, "z"), (None, 5, "v"), (None, 4, "w"), ("c", 6, None), ("c", 6, None)]
    table = spark.createDataFrame(rows, "id string, line_no long, text string")
    first = first_of_few_copies(table, "id", scratch_path(spark, "repeated"), max_repeated=most)
    assert sorted(map(tuple, first.collect()), key=repr) == sorted([rows[1], rows[2], rows[4], rows[5]], key=repr)
    assert ("LeftAnti" in first._jdf.queryExecution().optimizedPlan().toString()) == (most > 0)
