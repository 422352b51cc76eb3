"""Jobs on raw exports, stored flags and record versions, on rows made up for the tests."""

import json

from pyspark.sql import functions as F

from revel import tables
from revel.plans import jobs
from revel.plans.exports import export_schema_profile
from revel.plans.history import BUSINESS_CHANGE_HISTORY_SQL, change_history
from revel.plans.ingest import ingest_entity
from revel.session import scratch_path
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark


def _save(spark, rows, schema, name):
    root = scratch_path(spark, "made-up")
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


LINES = "line_id bigint, file_name string, line_no bigint, body string"


def test_schema_profile_counts_lines_per_type(spark):
    bodies = ['{"a": 1, "a": "x", "b": {"c": null, "d": [{"e": 1}]}}', '﻿{"a": 2.5, "b.c": null}',
              "  ", '{"a": 1} tail', "[1]", '{"": true, "n": ' + "9" * 5000 + "}", None]
    lines = spark.createDataFrame(
        [(i, "x_f0_review.json", i, body) for i, body in enumerate(bodies)], LINES)
    got = {(r.path, r.json_type): (r.n_lines, r.first_line_id, r.last_line_id, r.n_records)
           for r in export_schema_profile(lines).collect()}
    assert got == {("a", "string"): (1, 0, 0, 3), ("a", "number"): (1, 1, 1, 3),
                   ("b", "object"): (1, 0, 0, 3), ("b.c", "null"): (2, 0, 1, 3),
                   ("b.d", "array"): (1, 0, 0, 3), ("", "boolean"): (1, 5, 5, 3),
                   ("n", "number"): (1, 5, 5, 3)}
    assert export_schema_profile(lines.filter("false")).count() == 0


def test_exports_to_wide_table_and_rerun(spark):
    def lines(stars):
        records = [("user", {"user_id": "u", "name": "first", "cool": "3"}),
                   ("user", {"user_id": "u", "name": "again"}),
                   ("business", {"business_id": "b", "name": "B, \"x\"\r\n", "stars": 4.5}),
                   ("review", {"review_id": "r1", "user_id": "u", "business_id": "b", "stars": stars}),
                   ("review", {"review_id": "r2", "user_id": "unknown", "business_id": "b"}),
                   ("review", {"review_id": "r3", "user_id": None, "business_id": "b"})]
        rows = [(i, f"x_{entity}.json", i, json.dumps(r)) for i, (entity, r) in enumerate(records)]
        return [*rows, (99, "x_review.json", 99, '{"review_id": "cut')]

    out = scratch_path(spark, "wide")
    place = {"output": out, "database": f"t_{out[-12:]}", "table": "wide"}
    for stars in (1, 5):  # the second delivery replaces what the table shows
        jobs.exports_to_wide_table(spark, _save(spark, lines(stars), LINES, "raw_lines"), **place)
        row, = spark.table(f"{place['database']}.wide").collect()
        assert (row.review_id, row.user_name, row.cool, row.business_name, row.stars_of_review) == \
            ("r1", "first", 3, "B, \"x\"\r\n", stars)
    bad = spark.read.parquet(f"{out}/run-*/ingested/quarantine")
    assert [r.body for r in bad.select("body").distinct().collect()] == ['{"review_id": "cut']


def test_checked_lines_are_all_kept(spark, odd):
    out = scratch_path(spark, "checked")
    bad = jobs.validate_json_lines(spark, odd, output=out)
    kept = [spark.read.parquet(f"{out}/valid/{e}").select("line_id") for e in ("review", "user", "business")]
    loaded = kept[0].union(kept[1]).union(kept[2]).union(bad.select("line_id"))
    filled = tables.raw_lines(spark, odd).filter("body RLIKE '[^\\\\s\\uFEFF]'").select("line_id")
    assert sorted(r[0] for r in loaded.collect()) == sorted(r[0] for r in filled.collect())


def test_stored_flags_keep_case_and_all_null_flags(spark):
    schema = tables.with_line_no(tables.BUSINESS_SCHEMA)
    names = tables.ATTRIBUTES_TYPE.fieldNames()

    def business(line, music):
        row = dict.fromkeys(schema.fieldNames())
        attributes = None if music is None else {**dict.fromkeys(names), "Music": music}
        return {**row, "business_id": "b", "line_no": line, "attributes": attributes}

    rows = [business(1, "{'dj': True, 'DJ': False, 'x': None}"), business(2, None), business(3, "{oops")]
    root = _save(spark, rows, schema, "businesses")
    got = {(r.line_no, r.flag_column): r.value for r in jobs.process_business_flags(spark, root).collect()}
    assert len(got) == 9
    assert got.pop((1, "attributes_music_dj")) is True
    assert got.pop((1, "attributes_music_DJ")) is False
    assert set(got.values()) == {None}
    out = scratch_path(spark, "businesses")
    jobs.process_business(spark, root, output=out)
    errors = spark.read.parquet(f"{out}/attribute-errors").collect()
    assert [(r.line_no, r.value) for r in errors] == [(3, "{oops")]
    none = _save(spark, [business(1, None)], schema, "businesses")
    assert jobs.process_business_flags(spark, none).count() == 0


def test_versions_match_definition_however_ranges_are_cut(spark):
    rows = [("a", 1, None, 1), ("a", 2, None, 1), ("a", 5, "x", 2), ("a", 5, "x", 2), ("a", 9, None, 1),
            ("b", 3, "y", 1), (None, 4, "z", 1), (None, 6, "z", 3)]
    records = spark.createDataFrame(rows, "id string, pos bigint, name string, size int")
    expected = {("a", 1): (1, 2, 2, None, False, None), ("a", 2): (5, 5, 2, "name,size", False, "x"),
                ("a", 3): (9, 9, 1, "name,size", True, None), ("b", 1): (3, 3, 1, None, True, "y"),
                (None, 1): (4, 4, 1, None, False, "z"), (None, 2): (6, 6, 1, "size", True, "z")}
    for rows_per_range in (1, 3, 1000):
        got = change_history(records, "id", "pos", rows_per_range).collect()
        assert {(r.id, r.version): (r.first_pos, r.last_pos, r.n_records, r.changed_columns,
                                    r.is_current, r.name) for r in got} == expected
        assert len(got) == len(expected)
    assert change_history(records.filter(F.lit(False)), "id", "pos").count() == 0


def test_business_versions_equal_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        got = jobs.business_change_history(spark, folder)
        assert_same_rows(rows_of_spark(got),
                         rows_of_duck(duck(folder), BUSINESS_CHANGE_HISTORY_SQL, got.columns))


def test_ingested_rows_can_be_filtered_on_every_column_with_blank_lines_present(spark):
    bodies = ['{"review_id": "a", "stars": 4.0, "useful": 5, "funny": 1, "cool": 2, "photo_count": 1}', "", " \t",
              '{"review_id": "b", "stars": "x"}', "not json"]
    lines = spark.createDataFrame([(n, "export_p01_f001_review.json", n, b) for n, b in enumerate(bodies)],
                                  "line_id long, file_name string, line_no long, body string")
    typed, _ = ingest_entity(lines, "review")
    for column in ("stars", "useful", "funny", "cool", "photo_count"):
        assert [r.review_id for r in typed.filter(F.col(column) > 0).collect()] == ["a"], column
        assert [r.review_id for r in typed.filter(F.col(column).isNull()).collect()] == ["b"], column
