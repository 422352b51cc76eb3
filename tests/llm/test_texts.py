"""Operators on documents, against brute force over small made-up rows."""

import hashlib
import itertools
import os
import pickle
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revel.llm import repeated_text
from revel.llm.batches import stored
from revel.llm.components import connected_components
from revel.llm.decontamination import find_benchmark_items
from revel.llm.exact_duplicates import build_directory, exact_duplicates
from revel.llm.language import identify_languages, train_language_model
from revel.llm.licenses import file_licences
from revel.llm.near_duplicates import near_duplicates
from revel.llm.sentencepiece_codec import PieceCodec, decode_ids, encode_texts
from revel.llm.suffix_array import equal_neighbours, sort_suffixes
from revel.llm.token_counts import TokenCounter, count_tokens
from revel.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, id string, key int, size int"


def made_up_texts(seed=5):
    """Random words with exact copies, edited copies, a passage that many texts
    share, and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7)))
    passage = " ".join(word() for _ in range(40))
    texts = [None, "", " \n\t", "One", "one", "a b c d", "A b\tc  d", "é É", passage, "x " * 300, "\0 null"]
    for _ in range(25):
        words = [word() for _ in range(rng.randint(5, 120))]
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            copy = words[:]
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
        texts.append(" ".join(words[:30]) + " " + passage + " " + word())
    rng.shuffle(texts)
    return list(enumerate(texts))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "x", 1, 2) for i, t in rows], SCHEMA).repartition(5)


def shingles(text, lower=lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)):
    words = [w for w in re.split("[\x20\x09-\x0d]+", lower(text or "")) if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes, links):
    up = {n: n for n in nodes}

    def root(n):
        while up[n] != n:
            n = up[n]
        return n
    for a, b in links:
        a, b = root(a), root(b)
        up[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_near_duplicates_equal_all_pairs(spark):
    rows = made_up_texts()
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, rows)).collect()}
    assert len(links) > 20
    assert got == {i: (len(sets[i]), want[i]) for i in sets}


def test_near_duplicates_of_unlike_sizes_at_a_lower_share(spark):
    rows = [(n, " ".join(f"w{k}" for k in range(n + 4))) for n in (150, 250)]
    got = near_duplicates(frame(spark, rows), percent=60).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {150: (150, 150), 250: (250, 150)}


def test_connected_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(50)] + [(i, i + 1) for i in range(100, 140)]
    want = smallest_reachable({n for link in links for n in link}, links)
    got = connected_components(spark.createDataFrame(links, "a long, b long"), scratch_path(spark, "components"))
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.id: r.component for r in got.collect()} == {n: want[n] for n in linked}


@pytest.mark.parametrize("bucket_keys", [1 << 15, 4])
def test_exact_duplicates(spark, bucket_keys):
    rows = made_up_texts()
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub("[\x20\x09-\x0d]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest())
            for k, g in groups.items() for _, i in g}
    got = exact_duplicates(frame(spark, rows), bucket_keys=bucket_keys)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want


def test_exact_duplicates_keeps_colliding_keys_apart(spark):
    from pyspark.sql import functions as F
    rows = [(1, "aa"), (2, "b b"), (3, "bb"), (4, "cc"), (5, "a a")]
    got = exact_duplicates(frame(spark, rows), key=F.lit(7).cast("long")).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {1: (5, 2), 5: (5, 2), 2: (2, 2), 3: (2, 2), 4: (4, 1)}


def test_directory_splits_overfull_buckets():
    assert build_directory({}, 10, 4) == [0]
    loads = {0: 6, 1: 6, 9: 3}
    directory = build_directory(loads, 10, 4)
    assert len(directory) == 16
    held = Counter()
    for prefix, n in loads.items():
        held[directory[prefix]] += n
    assert max(held.values()) <= 10
    assert directory == sorted(directory)


@pytest.mark.parametrize("pieces_per_block", [4096, 2])
def test_repeated_text_equals_scan(spark, monkeypatch, pieces_per_block):
    monkeypatch.setattr(repeated_text, "PIECES_PER_BLOCK", pieces_per_block)
    rows, length, seen, want = made_up_texts(), 40, set(), {}
    for i, text in rows:
        data = (text or "").encode()
        cut = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                cut[p:p + length] = b"\1" * length
            seen.add(data[p:p + length])
        spans = len(re.findall(b"\1+", bytes(cut)))
        want[i] = len(data), sum(cut), spans, bytes(b for b, c in zip(data, cut) if not c)
    got = repeated_text.remove_repeated_text(frame(spark, rows), length=length, with_text=True).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert all(r.kept_sha256 == hashlib.sha256(r.kept).hexdigest() for r in got)


def test_suffix_order():
    rng = random.Random(3)
    for alphabet in (b"ab", b"a", bytes(range(1, 256))):
        text = bytes(rng.choice(alphabet) for _ in range(150))
        order = sort_suffixes(np.frombuffer(text, np.uint8), 200)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    data = np.frombuffer(b"abcXabcY", np.uint8)
    order = np.array([0, 4])
    assert equal_neighbours(data, order, 3).tolist() == [False, True]
    assert equal_neighbours(data, order, 4).tolist() == [False, False]


def test_benchmark_items_equal_all_pairs(spark):
    rows = made_up_texts()
    items = [(n, " ".join((t or "").split()[3:28]).upper()) for n, t in rows[::4]] + [(900, None), (901, "one")]
    items += [(910 + k, " ".join((rows[k][1] or "").split()[7:7 + k % 4 + 1])) for k in range(40)]
    held = {i: shingles(t, str.lower) for i, t in rows}
    want = {(i, n) for n, t in items for i in held
            if shingles(t, str.lower) and len(held[i] & shingles(t, str.lower)) >= 0.8 * len(shingles(t, str.lower))}
    # Items too short for a shingle stand anywhere in a text.
    spaced = lambda t: f" {' '.join(re.split('[ \t-\r]+', t or ''))} ".lower()
    short = {(i, n) for n, t in items if 0 < len((t or "").split()) < 5 for i, text in rows if spaced(t).strip() and
             f" {spaced(t).strip()} " in spaced(text)}
    assert len(short - want) > 5
    want |= short
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_chars in (1 << 25, 500):
        got = find_benchmark_items(frame(spark, rows), bench, block_chars=block_chars).collect()
        assert len(got) == len(want) and {(r.doc_id, r.item_id) for r in got} == want


def test_language_accuracy_on_held_out_rows(spark):
    rng = random.Random(2)
    parts = {"en": "th er on an re ing".split(), "de": "sch ein ich ung der ä".split()}
    text = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randint(1, 4))) for _ in range(12))
    rows = [(i, text(lang), lang) for i in range(400) for lang in [("en", "de")[i % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.filter("doc_id < 200"))
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "12 !? _"), (903, "漢字"), (None, "sch")],
                                "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(docs.filter("doc_id >= 200").select("doc_id", "text")
                                                   .unionByName(odd), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[200:]) >= 198
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert got[903].lang_pred in ("en", "de") and got[None].lang_pred == "de"
    assert all(0 <= r.score <= 1 for r in got.values())
    few = train_language_model(docs.filter("doc_id < 200").unionByName(
        spark.createDataFrame([(1, "rare words " * 3, "fr")], docs.schema)), max_words=2)
    assert {"rare", "words"} < set(few.words) and len(few.words) == 6
    nothing = train_language_model(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_language_model_takes_little_memory(spark):
    words = ["".join(p) for p in itertools.product("abcdefghij", repeat=4)]
    docs = spark.createDataFrame([(" ".join(words) + " x" * i, "en") for i in range(3)], "text string, lang string")
    model = pickle.dumps(train_language_model(docs))
    tracemalloc.start()
    held = pickle.loads(model)
    size, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(held.words) > 9_000 and size < 200 * (len(held.words) + len(held.grams))


ODD_PARTS = ["a", "the", " ", "  ", "\n", "'s", "!!", "é", "漢", "<|endoftext|>", "<s>", "12", "aaaaaaa", "▁", "🎉",
             "====", "http", "\0"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_counts_equal_library(name):
    import tokenizers
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(4)
    texts = ["".join(rng.choice(ODD_PARTS) for _ in range(rng.randint(0, 90))) for _ in range(500)]
    library = tokenizers.Tokenizer.from_file(path)
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert TokenCounter(path).count(texts) == want
    assert TokenCounter(path, chunk_chars=60, overlap_chars=8).count(texts) == want


def test_token_count_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = count_tokens(frame(spark, [(1, None), (2, "a b"), (2, "a b"), (None, "é")]), path, limit=1).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(1, 0, 0, False), (2, 3, 2, True), (2, 3, 2, True),
                                                        (None, 2, 1, False)], key=repr)


def test_piece_codec_equals_library():
    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), random.Random(6)
    codec = PieceCodec(path)
    texts = ["".join(rng.choice(ODD_PARTS) for _ in range(rng.randint(0, 60))) for _ in range(800)]
    for text in texts + ["ab" * 2000 + "abcdefgh" * 300, "=" * 3000]:
        want = codec.model.encode(text)
        assert codec.encode(text).tolist() == want
        assert codec.decode(want) == codec.model.decode(want)


def test_piece_codec_searches_each_word_once():
    codec = PieceCodec(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    words = ["".join(letters) for letters in itertools.product("bcdfg", "aeiou", "lmn")]
    text = " ".join(f"{a}.\n{b}" for a, b in itertools.product(words, words))
    assert codec.encode(text).tolist() == codec.model.encode(text)
    # Every beginning of a word at most, after a space and after a line end.
    assert len(codec.memo) <= 2 * 5 * len(words)
    known = len(codec.memo)
    codec.encode("".join(words) * 9)
    assert len(codec.memo) == known


def test_encoded_rows_decode(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(i, t) for i, t in made_up_texts()]
    got = encode_texts(frame(spark, rows), path)
    back = {r.doc_id: r.text for r in got.select("doc_id", decode_ids(got.ids, path).alias("text")).collect()}
    assert back == {i: t or "" for i, t in rows}
    assert all(r.round_trip and r.n_tokens == len(r.ids) for r in got.collect())


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/c/y.py", None),
             ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
             ("a/b/z.py", "text. Licensed under the Apache License, Version 2.0.\ncode"), ("d/x.py", "my driving license"),
             (None, "x"), ("top.py", "")]
    got = {r.path: (r.licence, r.inherited_from) for r in
           file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", None), "a/x.py": ("MIT", "a"), "a/b/c/y.py": ("GPL-3.0", "a/b"),
                   "a/b/COPYING": ("GPL-3.0", None), "a/b/z.py": ("Apache-2.0", None), "d/x.py": (None, None),
                   None: (None, None), "top.py": (None, None)}


def test_licences_that_differ_by_version_or_clause(spark):
    bsd = ("/*\n * Copyright (c) 2019 A. B. All rights reserved.\n *\n * Redistribution and use in source and binary forms, with or without\n"
           " * modification, are permitted provided that the following conditions are\n * met:\n *\n"
           " * 1. Redistributions of source code must retain the above copyright\n * notice, this list of conditions and the following disclaimer.\n *\n"
           " * 2. Redistributions in binary form must reproduce the above copyright\n * notice, this list of conditions and the following disclaimer in the\n"
           " * documentation and/or other materials provided with the distribution.\n *\n{} * THIS SOFTWARE IS PROVIDED \"AS IS\" AND ANY EXPRESS OR "
           "IMPLIED WARRANTIES,\n * INCLUDING THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A\n * PARTICULAR PURPOSE ARE DISCLAIMED. IN NO "
           "EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE\n * FOR ANY DIRECT, INDIRECT OR CONSEQUENTIAL DAMAGES, EVEN IF ADVISED OF THE\n"
           " * POSSIBILITY OF SUCH DAMAGE.\n */\nint x;")
    names = (" * 3. Neither the name of the copyright holder nor the names of its\n * contributors may be used to endorse or promote products derived\n"
             " * from this software without specific prior written permission.\n *\n")
    gnu = ("# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as\n"
           "# published by the Free Software Foundation; either version {} of the\n# License, or (at your option) any later version.\n#\n"
           "# See the GNU General Public License for more details.\nx = 1")
    texts = {
        "BSD-2-Clause": bsd.format(""), "BSD-3-Clause": bsd.format(names), "GPL-2.0": gnu.format("", 2), "GPL-3.0": gnu.format("", 3),
        "LGPL-2.1": gnu.format("Lesser ", "2.1"), "AGPL-3.0": gnu.format("Affero ", 3),
        "MPL-2.0": "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not "
                   "distributed with this\n// file, You can obtain one at https://mozilla.org/MPL/2.0/.\n\nint x;",
        "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-4.0": "some text ***\nLicensed under CC BY-NC 4.0.",
        "CC-BY-SA-3.0": "Creative Commons Attribution-ShareAlike 3.0 Unported License", "ISC": "ISC License",
        "Apache-2.0": "# SPDX-License-Identifier: Apache-2.0\nx", "LicenseRef-Any-GPL": "Licensed under the GNU General Public License.",
        "LicenseRef-All-Rights-Reserved": "some text ***\nAll rights reserved."}
    files = [("top/LICENSE", "Released under the MIT License."), *[(f"top/{name}/x", text) for name, text in texts.items()]]
    got = {r.path: (r.licence, r.inherited_from) for r in
           file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"top/LICENSE": ("MIT", None)} | {f"top/{name}/x": (name, None) for name in texts}


def test_empty_tables(spark):
    path = os.environ["TOKENIZER_DIR"]
    none = frame(spark, [(1, "x")]).limit(0)
    bench = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(none), exact_duplicates(none), repeated_text.remove_repeated_text(none),
                   find_benchmark_items(none, bench), count_tokens(none, f"{path}/byte_bpe_50k.json"),
                   encode_texts(none, f"{path}/piece_bpe_32k.model"),
                   file_licences(none.withColumnRenamed("id", "path"))):
        assert result.count() == 0


def test_workers_get_long_texts_in_small_batches(spark, tmp_path):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes]), pa.array([batch.num_rows])], names=["bytes", "rows"])

    docs = spark.range(0, 3000, 1, 1).select("id", F.repeat(F.lit("x"), F.lit(10_000)).alias("text"))
    found = stored(docs.mapInArrow(sizes, "bytes long, rows long"), f"{tmp_path}/sizes").collect()
    assert sum(r.rows for r in found) == 3000 and max(r.bytes for r in found) < 8 << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
