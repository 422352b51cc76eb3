"""Mixing of sources, on made-up documents."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from revel.llm.mixture import mix_sources, mixed_texts, permuted, shard_counts, target_sizes, words_taken

SCHEMA = "doc_id long, text string, source string, id string, start int, size int, block int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", 1, 2, 3) for i, t, s in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    """Sources of very different sizes, one with half of all words, one in which
    a single document is longer than many blocks, one without words."""
    rng = np.random.default_rng(4)
    rows, number = [], 0
    for source, count, longest in [("b", 150, 60), ("a", 12, 9), ("é", 1, 700), (None, 20, 40), ("", 3, 1)]:
        for _ in range(count):
            rows.append((number, " \n".join(f"w{number}.{k}" for k in range(rng.integers(0, longest + 1))), source))
            number += 1
    return rows + [(number, None, "a"), (number + 1, "", "empty"), (number + 2, " \t", None)]


def test_targets_are_shared_until_none_is_above_its_limit():
    assert target_sizes([100, 10, 10], [1, 1, 1], 3) == [60, 30, 30]
    assert target_sizes([100, 100], [1, 3], 3) == [50, 150]
    assert target_sizes([90, 0, 10], [0, 1, 1], 3) == [0, 0, 30]
    assert target_sizes([], [], 3) == []


def test_shards_together_give_each_source_its_slots():
    for slots in ([5000, 3, 0, 777], [3 * 10 ** 9, 10 ** 9, 1]):
        slots = np.array(slots)
        last = -(-int(slots.sum()) // 1024) - 1
        counts, before = shard_counts(slots, last, 1024, 1)
        assert (counts + before == slots).all()
        first, none = shard_counts(slots, 0, 1024, 1)
        second, after_first = shard_counts(slots, 1, 1024, 1)
        assert not none.any() and (after_first == first).all() and first.sum() == second.sum() == 1024


def test_permutations_reach_every_index_once():
    for size in (1, 2, 5, 64, 1000):
        orders = [permuted(np.arange(size), size, np.full(size, key)) for key in (0, 1)]
        assert all(sorted(order) == list(range(size)) for order in orders)
    assert (orders[0] != orders[1]).any()


def test_every_source_gets_its_target(spark, rows):
    mixture = mix_sources(frame(spark, rows), [1, 2, 3], block_words=16)
    got = words_taken(mixture).collect()
    assert Counter(r.id for r in got) == Counter(i for i, _, _ in rows)
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    by_source = defaultdict(list)
    for r in got:
        assert r["size"] == size[r.id]
        passes = r.target // r.source_size if r.source_size else 0
        assert passes * r["size"] <= r.taken <= min(3, passes + 1) * r["size"]
        by_source[r.source].append(r)
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    sizes = [sum(r["size"] for r in by_source[s]) for s in names]
    for s, n, target in zip(names, sizes, target_sizes(sizes, [1, 2, 3] * 2, 3), strict=True):
        assert {(r.source_size, round(r.target, 6)) for r in by_source[s]} == {(n, round(target, 6))}
        assert sum(r.taken for r in by_source[s]) == round(target)
    again = words_taken(mix_sources(frame(spark, rows[::-1]), [1, 2, 3], block_words=16)).collect()
    assert sorted((r.id, r.taken) for r in again) == sorted((r.id, r.taken) for r in got)


def test_texts_hold_the_words_of_the_spans(spark, rows):
    docs = frame(spark, rows)
    mixture = mix_sources(docs, {"b": 1, None: 2.5}, block_words=16)
    texts = {(r.shard, r.slot): r.text.split() for r in mixed_texts(docs, mixture).collect()}
    words = {i: (t or "").split() for i, t, _ in rows}
    expected = defaultdict(list)
    for r in mixture.spans.orderBy("shard", "slot", "at").collect():
        assert len(expected[r.shard, r.slot]) == r["at"]
        expected[r.shard, r.slot] += words[r.id][r.first_word:r.first_word + r.n_words]
    assert texts == expected and max(map(len, texts.values())) == 16
    assert {w.split(".")[0] for run in texts.values() for w in run} <= {f"w{i}" for i, _, s in rows if s in ("b", None)}


def test_empty_table_and_repeated_rows(spark, rows):
    assert words_taken(mix_sources(frame(spark, []), [1, 2, 3])).count() == 0
    twice = words_taken(mix_sources(frame(spark, [(1, "a b", "x"), (1, "a b", "x"), (None, "c", "x")]), [1])).collect()
    assert sorted((r["size"], r.taken) for r in twice) == [(1, 1), (2, 2), (2, 2)]
