"""JSON Lines validation and numbering, JSON array documents, coerced reads."""

import json
import os
import re

import duckdb
import pytest
from pyspark.sql import types as T

from revel import tables
from revel.plans import jobs
from revel.session import scratch_path
from revel.sources.json_array import read_json_array, read_json_coerced, write_json_array
from revel.functions.dates import parse_timestamp


def python_invalid(body):
    """Strict JSON object check with the standard library, for comparison."""
    text = body[1:] if body.startswith("﻿") else body
    if text.strip() == "":
        return False

    def refuse(x):
        raise ValueError(x)

    try:
        return not isinstance(json.loads(text, parse_constant=refuse), dict)
    except ValueError:
        return True


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_validate_raw_lines_matches_stdlib(spark, request, where):
    base = request.getfixturevalue(where)
    rows = duckdb.sql(f"SELECT line_id, body FROM '{base}/raw_lines.parquet'").fetchall()
    exp = {i for i, b in rows if python_invalid(b)}
    assert {r.line_id for r in jobs.validate_json_lines(spark, base).collect()} == exp


def test_ingest_matches_stdlib(spark, odd):
    rows = duckdb.sql(f"SELECT line_id, file_name, body FROM '{odd}/raw_lines.parquet'").fetchall()
    exp = {}
    for line_id, name, body in rows:
        entity = name.rsplit("_", 1)[-1].split(".")[0]
        if entity != "review" or python_invalid(body) or body.lstrip("﻿").strip() == "":
            continue
        d = json.loads(body.lstrip("﻿")[0:] if not body.startswith("﻿") else body[1:])
        stars = d.get("stars")
        try:
            stars = float(stars) if stars is not None and not isinstance(stars, bool) else None
        except ValueError:
            stars = None
        exp[line_id] = (d.get("review_id"), d.get("user_id"), stars, d.get("text"),
                        d.get("photo_count"))
    got = {r.line_id: (r.review_id, r.user_id, r.stars, r.text, r.photo_count)
           for r in jobs.ingest_raw_exports(spark, odd).collect()}
    assert got == exp


def test_json_array_round_trip(spark, odd):
    users = tables.users(spark, odd)
    path = scratch_path(spark, "users-json")
    write_json_array(users, path, documents=3)
    back = read_json_array(spark, path, users.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, users.collect()))
    for name in os.listdir(path[len("file:"):] if path.startswith("file:") else path):
        if name.startswith("part-"):
            full = os.path.join(path[len("file:"):] if path.startswith("file:") else path, name)
            doc = json.load(open(full, encoding="utf-8"))
            assert isinstance(doc, list)
            assert all(set(o) == set(users.columns) for o in doc)


def test_json_array_empty_and_replace(spark, odd):
    users = tables.users(spark, odd)
    path = scratch_path(spark, "users-json")
    write_json_array(users, path)
    write_json_array(users.limit(0), path)
    assert read_json_array(spark, path, users.schema).count() == 0
    local = path[len("file:"):] if path.startswith("file:") else path
    docs = [open(os.path.join(local, n), encoding="utf-8").read().strip()
            for n in os.listdir(local) if n.startswith("part-")]
    assert docs and all(d == "[]" for d in docs)


def test_nested_business_round_trip(spark, odd):
    b = tables.businesses(spark, odd)
    path = scratch_path(spark, "business-json")
    write_json_array(b, path, documents=2)
    back = read_json_array(spark, path, b.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, b.collect()))


def test_coerced_read_keeps_keys_and_types(spark):
    # Made-up review records with a zero-padded key and whole-valued stars.
    path = scratch_path(spark, "coerced")
    df = spark.createDataFrame(
        [("007", 5.0, 3, "2021-01-02 03:04:05"), ("8", 4.5, None, "bad")],
        "review_id string, stars double, useful long, date string")
    write_json_array(df, path)
    back = read_json_coerced(spark, path, df.schema, {"date": parse_timestamp})
    rows = sorted(back.collect(), key=lambda r: r.review_id)
    assert rows[0].review_id == "007" and isinstance(rows[0].stars, float)
    assert rows[1].date is None and rows[0].date.year == 2021
    assert back.schema["date"].dataType == T.TimestampNTZType()
