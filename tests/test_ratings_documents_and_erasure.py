"""Adjusted ratings, JSON documents from exports and erased users, on made-up rows."""

import glob
import json
import random

import numpy as np
import pytest

from revel.operators.joins import join_dimension
from revel.plans.documents import document_records, exports_to_json_documents
from revel.plans.erasure import erase_users
from revel.plans.ratings import adjusted_business_ratings
from revel.session import scratch_path
from revel.sources.catalog import create_delimited_table_if_absent, ensure_database, register_parquet_table

REVIEW = "review_id string, user_id string, business_id string, stars double, line_no long"


def _solved(rows):
    users, businesses = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(rows), len(users) + len(businesses)))
    for i, (u, b, _) in enumerate(rows):
        x[i, users.index(u)] = x[i, len(users) + businesses.index(b)] = 1
    stars = np.array([r[2] for r in rows])
    found = np.linalg.solve(x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (stars - stars.mean()))
    return dict(zip(businesses, stars.mean() + found[len(users):]))


def test_adjusted_ratings_solve_their_equations(spark):
    rng = random.Random(8)
    counted = [(f"u{int(rng.random() ** 3 * 60)}", f"b{int(rng.random() ** 3 * 30)}", float(rng.randint(1, 5))) for _ in range(500)]
    # One user and one business that hardly meet anyone else settle last.
    counted += [("fan", "den", 5.0)] * 400 + [("fan", "b0", 1.0)]
    rows = [(f"r{i}", *r, i) for i, r in enumerate(counted)]
    rows += [("r0", "u1", "b1", 1.0, 9000), ("x1", None, "b1", 1.0, 9001), ("x2", "u1", None, 1.0, 9002),
             ("x3", "u1", "only", 4.5, 9003), ("x4", "u1", "b1", None, 9004)]
    reviews = spark.createDataFrame(rows, REVIEW).repartition(4)
    got = {r.business_id: r for r in adjusted_business_ratings(reviews, scratch_path(spark, "ratings")).collect()}
    want = _solved(counted)
    assert set(got) == set(want)
    for b, r in got.items():
        stars = [s for _, other, s in counted if other == b]
        assert r.n_reviews == len(stars) and r.mean_stars == pytest.approx(np.mean(stars))
        assert abs(r.adjusted_stars - want[b]) < 0.001


def test_equal_ratings_stay_and_no_reviews_give_no_rows(spark):
    reviews = spark.createDataFrame([(str(i), f"u{i % 3}", f"b{i % 4}", 4.0, i) for i in range(20)], REVIEW)
    got = adjusted_business_ratings(reviews, scratch_path(spark, "ratings")).collect()
    assert [r.adjusted_stars for r in got] == [4.0] * 4
    assert adjusted_business_ratings(reviews.limit(0), scratch_path(spark, "ratings")).count() == 0


def test_documents_hold_reviews_and_what_they_name(spark):
    bodies = {
        "p_review.json": ['﻿{"review_id": "r1", "user_id": "u1", "business_id": "b1", "text": "caf\\u00e9, a\\nb", "cool": null}',
                          "", "{'review_id': 1}", '{"review_id": 7, "user_id": 5, "text": "x", "text": "y", "more": {"a": null}}',
                          '{"review_id": "r3", "user_id": "nobody", "business_id": null} '],
        "p_user.json": ['{"user_id": "u1", "name": "Al",}', '{"user_id": "u1", "name": "Bo"}', '{"user_id": "u1", "name": "later copy"}',
                        '{"user_id": "u2", "name": "unnamed"}', '{"user_id": "5", "name": "a text"}'],
        "p_business.json": ['{"business_id": "b1", "name": null, "hours": {"Monday": "9:0-17:0"}}']}
    lines = [(file, n, body) for file, texts in bodies.items() for n, body in enumerate(texts, 1)]
    lines = spark.createDataFrame([(i, *line) for i, line in enumerate(lines)],
                                  "line_id long, file_name string, line_no long, body string").repartition(3)
    root = scratch_path(spark, "documents")
    for n, reviews in ((1, [("r1", "café, a\nb", 5)]), (None, [("r1", "café, a\nb", 5), (None, "y", 4), ("r3", None, 3)])):
        folders = exports_to_json_documents(lines, root, n)
        got = [tuple(r) for r in document_records(spark, folders).collect()]
        assert sorted(got, key=repr) == sorted([*[("review", *r) for r in reviews], ("user", "u1", "Bo", 2), ("business", "b1", None, 3)], key=repr)
    assert {(r.file_name, r.line_no) for r in spark.read.parquet(folders["quarantine"]).collect()} == {("p_review.json", 3), ("p_user.json", 1)}
    documents = [json.load(open(f, encoding="utf-8")) for f in glob.glob(f"{folders['review'].removeprefix('file:')}/part-*")]
    assert {"review_id": "r3", "user_id": "nobody", "business_id": None} in [r for d in documents for r in d]


@pytest.fixture
def stored(spark):
    """A Parquet and a comma-delimited table of the same made-up rows, in files
    without compression, so that a search through their bytes finds every text."""
    codec = "spark.sql.parquet.compression.codec"
    before = spark.conf.get(codec)
    spark.conf.set(codec, "uncompressed")
    root = scratch_path(spark, "erasure")
    database = f"erasure_{root.rsplit('-', 1)[-1]}"
    rows = spark.createDataFrame([(f"u{i % 7}" if i % 5 else None, i, None if i % 3 else 'a "b",\n') for i in range(70)],
                                 "user_id string, n long, text string").repartition(3)
    rows.write.parquet(f"{root}/rows")
    ensure_database(spark, database, f"{root}/{database}.db")
    create_delimited_table_if_absent(spark, f"{database}.wide", rows, root)
    yield [register_parquet_table(spark, database, f"{root}/rows"), f"{database}.wide"], [tuple(r) for r in rows.collect()], root
    spark.conf.set(codec, before)


def _rows(spark, table):
    return sorted(map(tuple, spark.table(table).collect()), key=repr)


def test_erased_users_are_in_no_file(spark, stored):
    tables, rows, root = stored
    ask = lambda *users: spark.createDataFrame([(u,) for u in users], "user_id string")
    assert erase_users(spark, ask("u1", "u1", None), tables) == tables
    assert erase_users(spark, ask("u1", "nobody"), tables) == []
    assert erase_users(spark, ask("u4"), tables[:1]) == tables[:1]
    assert erase_users(spark, ask("u1", "u4"), tables) == tables[1:]
    want = sorted([r for r in rows if r[0] not in ("u1", "u4")], key=repr)
    assert [_rows(spark, t) for t in tables] == [want, want]
    for file in glob.glob(f"{root.removeprefix('file:')}/**/part-*", recursive=True):
        data = open(file, "rb").read()
        assert b"u1" not in data and b"u4" not in data and b"u2" in data


def test_erasure_goes_on_where_it_stopped(spark, stored, monkeypatch):
    from revel.plans import erasure
    tables, rows, _ = stored
    ask = spark.createDataFrame([("u1",)], "user_id string")

    def stop(spark, table, folder):
        spark.createDataFrame([], spark.table(table).schema).write.insertInto(table, overwrite=True)
        raise RuntimeError("stopped")
    with monkeypatch.context() as patch:
        patch.setattr(erasure, "_replace_rows", stop)
        with pytest.raises(RuntimeError):
            erase_users(spark, ask, tables)
    assert erase_users(spark, ask, tables) == tables
    want = sorted([r for r in rows if r[0] != "u1"], key=repr)
    assert [_rows(spark, t) for t in tables] == [want, want]


@pytest.mark.parametrize("most_sent", [0, 1_000_000])
def test_few_erased_users_move_no_other_rows(spark, stored, monkeypatch, most_sent):
    from revel.plans import erasure
    tables, rows, _ = stored
    joins = []
    monkeypatch.setattr(erasure, "MAX_SENT_KEYS", most_sent, raising=False)
    monkeypatch.setattr(erasure, "join_dimension", lambda *args, **kw: joins.append(args) or join_dimension(*args, **kw))
    assert erase_users(spark, spark.createDataFrame([("u1",), (None,)], "user_id string"), tables) == tables
    want = sorted([r for r in rows if r[0] != "u1"], key=repr)
    assert [_rows(spark, t) for t in tables] == [want, want]
    assert len(joins) == (0 if most_sent else 2)
