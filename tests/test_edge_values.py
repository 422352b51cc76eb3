"""Values that look right at first sight, and inputs larger than usual."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revel.functions.dates import parse_timestamp
from revel.functions.literals import is_dict_literal, literal_keys
from revel.operators.joins import join_dimension
from revel.operators.sketches import approx_distinct_per_group
from revel.plans.business import discover_flag_keys
from revel.plans.ingest import ingest_entity
from revel.plans.reports import businesses_open_at
from revel.session import scratch_path
from revel.sources.catalog import create_delimited_table_if_absent, delimited_options, ensure_database, register_parquet_table
from revel.sources.json_array import read_json_array
from revel.tables import BUSINESS_SCHEMA


def test_final_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2020-01-02",), ("2020-01-02\n",), ("2020-01-02 03:04:05\n",)], "d string")
    assert [r[0] is None for r in df.select(parse_timestamp("d")).collect()] == [False, True, True]


def test_long_literal(spark):
    cell = "{" + ", ".join(f"'flag{i}': True" for i in range(20_000)) + "}"
    row = spark.createDataFrame([(cell,)], "c string").select(is_dict_literal("c"), F.size(literal_keys("c"))).first()
    assert tuple(row) == (True, 20_000)


def test_any_number_of_flags(spark):
    cells = ["{" + ", ".join(f"'f{i}_{j}': True" for j in range(100)) + "}" for i in range(15)]
    attributes = BUSINESS_SCHEMA["attributes"].dataType
    rows = [(str(i), {"Music": c}) for i, c in enumerate(cells)]
    schema = T.StructType([T.StructField("business_id", T.StringType()), T.StructField("attributes", attributes)])
    assert len(discover_flag_keys(spark.createDataFrame(rows, schema))["Music"]) == 1500


def test_empty_string_counts_as_a_value(spark):
    df = spark.createDataFrame([("b", ""), ("b", "x"), ("b", "y"), ("b", None)], "g string, u string")
    assert approx_distinct_per_group(df, "g", "u", "n").first()["n"] == 3


def test_null_keys_are_spread_and_kept(spark):
    fact = spark.range(1000).select(F.lit(None).cast("string").alias("k"), F.col("id").alias("line_no"))
    dim = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    joined = join_dimension(fact, dim, "k", ["line_no"], how="left", hot={})
    assert joined.count() == 1000 and joined.filter("v IS NOT NULL").count() == 0


def test_texts_that_look_like_null_round_trip(spark):
    root = scratch_path(spark, "marker")
    ensure_database(spark, "test_db")
    name = f"test_db.marker_{root.rsplit('-', 1)[-1]}"
    rows = [("\\N", "a"), (None, "b"), ("", "c"), ("null", "\\N"), ("\\\\N", None)]
    table = spark.createDataFrame(rows, "a string, b string")
    for replace in (False, True):
        create_delimited_table_if_absent(spark, name, table, root, replace)
        assert {tuple(r) for r in spark.table(name).collect()} == set(rows)
    marker = delimited_options(name)["nullValue"]
    with pytest.raises(Exception, match="cannot be told from null"):
        create_delimited_table_if_absent(spark, name, spark.createDataFrame([(marker, "a")], "a string, b string"), root, True)


def test_registering_again_shows_new_columns(spark):
    root = scratch_path(spark, "register")
    ensure_database(spark, "test_db")
    table = f"wider_{root.rsplit('-', 1)[-1]}"
    spark.range(3).write.parquet(root)
    register_parquet_table(spark, "test_db", root, table)
    spark.range(2).withColumn("flag", F.lit(True)).write.mode("overwrite").parquet(root)
    name = register_parquet_table(spark, "test_db", root, table)
    assert spark.table(name).columns == ["id", "flag"] and spark.table(name).filter("flag").count() == 2


def test_every_export_line_is_a_row_or_set_aside(spark):
    # Lines made up for the test.
    bodies = ['{"business_id": "a", "attributes": "None", "hours": []}', '{"business_id": "b", "stars": "4.5"}',
              '{"business_id": "c", "attributes": {"WiFi": "free"}, "stars": "NaN", "review_count": "3.0"}',
              '{"business_id": "d", "stars": "4d", "review_count": 2.5}', '{"business_id": "e"', "  "]
    lines = spark.createDataFrame([(i, "x_business.json", i, b) for i, b in enumerate(bodies)],
                                  "line_id long, file_name string, line_no long, body string")
    typed, bad = ingest_entity(lines, "business")
    got = {r.business_id: r for r in typed.collect()}
    assert set(got) == set("abcd") and [r.line_id for r in bad.collect()] == [4]
    assert got["a"].attributes is None and got["a"].hours is None and got["c"].attributes.WiFi == "free"
    assert [got[k].stars for k in "bcd"] == [4.5, None, None]
    assert [got[k].review_count for k in "cd"] == [3, None]


def test_broken_json_array_fails(spark):
    root = scratch_path(spark, "arrays")
    spark.createDataFrame([('[{"id": 1}, {"id": ',)], "v string").coalesce(1).write.text(root)
    with pytest.raises(Exception):
        read_json_array(spark, root, T.StructType([T.StructField("id", T.IntegerType())])).collect()


def test_opening_hours_with_a_line_break_are_unknown(spark):
    hours = BUSINESS_SCHEMA["hours"].dataType
    schema = BUSINESS_SCHEMA
    empty = dict.fromkeys(BUSINESS_SCHEMA.names)
    rows = [empty | {"business_id": k, "is_open": 1, "hours": dict.fromkeys(hours.names) | {"Saturday": h}}
            for k, h in (("a", "8:0-23:0"), ("b", "8:0-23:0\n"))]
    rows = [r | ({"line_no": i} if "line_no" in r else {}) for i, r in enumerate(rows)]
    df = spark.createDataFrame(rows, schema)
    df = df if "line_no" in df.columns else df.withColumn("line_no", F.monotonically_increasing_id())
    assert [r.business_id for r in businesses_open_at(df).collect()] == ["a"]
