"""Safe dict-literal parsing agrees with Python's literal syntax on its grammar."""

import ast

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revel.functions.literals import is_literal_error, parse_dict_literal
from revel.plans import jobs

ATTRS = ["Ambience", "GoodForMeal", "Music", "BusinessParking", "BestNights"]


def literal_entries(text):
    """Expected reading: Python literal syntax, restricted to flat dicts of
    str keys and True/False/None values.  Only used to check the parser."""
    try:
        d = ast.literal_eval(text)
    except Exception:
        return None
    if not isinstance(d, dict) or not all(isinstance(k, str) for k in d):
        return None
    if not all(v is None or v is True or v is False for v in d.values()):
        return None
    return d


def parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    out = df.select("i", parse_dict_literal("v").alias("e"),
                    is_literal_error("v").alias("err")).orderBy("i").collect()
    return [(None if r.e is None else {x.flag: x.value for x in r.e}, r.err) for r in out]


def test_edge_cases(spark):
    cases = {
        "{u'a': True, u'menu': None}": {"a": True, "menu": None},
        "{'None': True, 'x-y': False}": {"None": True, "x-y": False},
        "{'a': True, 'a': False}": {"a": False},
        "{'a': True,}": {"a": True},
        '{"a": False , "B": True}': {"a": False, "B": True},
        " { 'a' :True } ": {"a": True},
    }
    got = parse(spark, list(cases))
    assert [g[0] for g in got] == list(cases.values())
    assert not any(g[1] for g in got)


def test_rejects_without_evaluating(spark):
    # Deliberately broken or hostile cell text, made up for the test.
    bad = ["", "{'a': Tr", "1+1", "{'a': 3}", "{'a': True,,}", "{,}", "__import__('os')",
           "{'a': {'b': True}}", "{'a\\'b': True}", "{b'a': True}", "{'a': true}"]
    got = parse(spark, bad)
    assert all(e is None and err for e, err in got)


def test_sentinels_are_not_errors(spark):
    got = parse(spark, ["None", "{}", None])
    assert got == [(None, False), (None, False), (None, None)] or \
        all(e is None and not err for e, err in got)


key = st.text(alphabet=st.characters(blacklist_characters="'\"\\\r\n\x00",
                                     blacklist_categories=("Cs",)), max_size=8)
value = st.sampled_from(["True", "False", "None"])
space = st.sampled_from(["", " ", "  ", "\t"])


@st.composite
def literal(draw):
    pairs = draw(st.lists(st.tuples(key, value, st.sampled_from(["'", '"']),
                                    st.booleans(), space, space), min_size=1, max_size=5))
    body = ",".join(f"{s1}{'u' if u else ''}{q}{k}{q}{s2}:{s1}{v}{s2}"
                    for k, v, q, u, s1, s2 in pairs)
    trailing = draw(st.sampled_from(["", ",", " , "]))
    return "{" + body + trailing + "}"


@settings(max_examples=20, deadline=None)
@given(st.lists(literal(), min_size=1, max_size=40))
def test_agrees_with_python_literals(spark, texts):
    got = parse(spark, texts)
    for text, (entries, err) in zip(texts, got):
        assert entries == literal_entries(text)
        assert err is False


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_table_entries_and_errors(spark, request, where):
    base = request.getfixturevalue(where)
    rows = duckdb.sql(f"SELECT line_no, business_id, attributes "
                      f"FROM '{base}/businesses.parquet'").fetchall()
    exp_entries, exp_errors = set(), set()
    for line_no, bid, attrs in rows:
        for k in ATTRS if attrs else []:
            v = attrs.get(k)
            if v is None or v in ("None", "{}"):
                continue
            d = literal_entries(v)
            if d is None:
                exp_errors.add((line_no, bid, k, v))
            else:
                exp_entries |= {(line_no, k, f, x) for f, x in d.items()}
    got = {tuple(r) for r in jobs.parse_literal_maps(spark, base).collect()}
    assert got == exp_entries
    errors = {tuple(r) for r in jobs.attribute_literal_errors(spark, base).collect()}
    assert errors == exp_errors


def test_key_discovery_counts(spark, odd):
    entries = jobs.parse_literal_maps(spark, odd)
    exp = {(r.attribute, r.flag): r.n for r in
           entries.groupBy("attribute", "flag").agg(F.count("*").alias("n")).collect()}
    got = {(r.attribute, r.flag): r.n_rows for r in
           jobs.attribute_key_discovery(spark, odd).collect()}
    assert got == exp


def test_attribute_flag_ratings(spark, odd):
    rows = duckdb.sql(f"""SELECT stars, attributes FROM '{odd}/businesses.parquet'
        QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no) = 1""").fetchall()
    groups = {}
    for stars, attrs in rows:
        for k in ATTRS if attrs else []:
            v = attrs.get(k)
            d = literal_entries(v) if v is not None and v not in ("None", "{}") else None
            for flag, value in (d or {}).items():
                groups.setdefault((k, flag, value), []).append(stars)
    exp = {key: (len(s), None if all(x is None for x in s)
                 else round(sum(x for x in s if x is not None) /
                            len([x for x in s if x is not None]), 9))
           for key, s in groups.items()}
    got = {(r.attribute, r.flag, r.value): (r.n_businesses, None if r.mean_stars is None
                                            else round(r.mean_stars, 9))
           for r in jobs.attribute_flag_ratings(spark, odd).collect()}
    assert got == exp
