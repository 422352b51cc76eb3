"""The conversation trie against a brute-force one, on made-up chat turns."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from revel.llm import prefix_trie as module
from revel.llm.prefix_trie import prefix_trie


def brute_force(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below),
            sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def trie(spark, conversations, rng):
    rows = [(c, None if at == 0 and c % 3 == 0 else at * 7, role or None, text or None, "x", 1, 2)
            for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    # Columns with names that the operator uses itself.
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", 1, 2)],
                                  "conv_id long, turn long, role string, text string, node string, at int, length int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie(turns.repartition(5), ids).collect()), key=repr)


@pytest.mark.parametrize("stretch", [4096, 4])
def test_equals_brute_force(spark, monkeypatch, stretch):
    monkeypatch.setattr(module, "STRETCH", stretch)
    monkeypatch.setattr(module, "IDS_TOGETHER", stretch)
    monkeypatch.setattr(module, "CHILDREN_TOGETHER", stretch)
    rng = random.Random(stretch)
    turn = lambda: (rng.choice(["user", "", "assistant"]), rng.choice(["a b", "", "c\td  e", "é", " "]))
    conversations = {}
    for c in rng.sample(range(-20, 300), 50):
        like = conversations[rng.choice(list(conversations))] if conversations else []
        conversations[c] = like[:rng.randint(0, 20)] + [turn() for _ in range(rng.choice([0, 0, 1, 2, 5, 30]))]
    for c in range(1000, 1030):
        conversations[c] = [("user", "same first turn")] + [turn()] * (c % 2)
    assert trie(spark, conversations, rng) == brute_force(conversations)


def test_without_conversations_or_turns(spark):
    rng = random.Random(1)
    assert trie(spark, {}, rng) == []
    assert trie(spark, {5: [], 3: []}, rng) == brute_force({5: [], 3: []})


def test_role_and_text_are_kept_apart(spark):
    conversations = {1: [("a", "bc")], 2: [("ab", "c")], 3: [("", "abc")]}
    assert trie(spark, conversations, random.Random(1)) == brute_force(conversations)


def test_repeated_rows_are_turns_of_their_own(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a")] * 2 + [(2, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    assert sorted((r.depth, r.n_convs) for r in prefix_trie(turns).collect()) == [(0, 2), (1, 2), (2, 1)]
