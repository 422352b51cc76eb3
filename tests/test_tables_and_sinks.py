"""Parquet sinks, catalog registration, schema rescans and delimited tables."""

import pytest
from pyspark.sql import functions as F

from revel import tables
from revel.plans import jobs
from revel.session import scratch_path
from revel.sources.catalog import (create_delimited_table_if_absent, ensure_database,
                                   register_parquet_table, rescan_table_schema)
from revel.sources.parquet import write_parquet_replace


def test_append_doubles_and_replace_replaces(spark, odd):
    users = jobs.process_user(spark, odd)
    n = users.count()
    assert jobs.sink_parquet_append(spark, odd).count() == 2 * n
    r = tables.reviews(spark, odd)
    replaced = jobs.sink_parquet_replace(spark, odd)
    assert sorted(map(repr, replaced.collect())) == \
        sorted(map(repr, r.filter(F.col("stars") == 5).collect()))


def test_register_twice_and_repoint(spark, odd):
    b = tables.businesses(spark, odd).select("business_id", "line_no")
    root = scratch_path(spark, "reg")
    ensure_database(spark, "test_db", f"{root}/test_db.db")
    ensure_database(spark, "test_db")
    write_parquet_replace(b, f"{root}/a/business-processed")
    name = register_parquet_table(spark, "test_db", f"{root}/a/business-processed")
    assert name == "test_db.business_processed"
    assert register_parquet_table(spark, "test_db", f"{root}/a/business-processed") == name
    assert spark.table(name).count() == b.count()
    write_parquet_replace(b.limit(3), f"{root}/b/business-processed")
    register_parquet_table(spark, "test_db", f"{root}/b/business-processed")
    assert spark.table(name).count() == 3


def test_rescan_adds_and_reports(spark):
    root = scratch_path(spark, "rescan")
    spark.createDataFrame([(1, "a", 2)], "id long, name string, cool long") \
        .write.parquet(f"{root}/arrival-1")
    ensure_database(spark, "test_db")
    name = f"test_db.rescan_{root.rsplit('-', 1)[-1]}"
    spark.catalog.createTable(name, path=root, source="parquet", recursiveFileLookup="true")
    spark.createDataFrame([(2, "b", 7)], "id long, name string, photo_count long") \
        .write.parquet(f"{root}/arrival-2")
    report = rescan_table_schema(spark, name, root, [f"{root}/arrival-2"])
    assert report.added == ["photo_count"] and report.missing == ["cool"]
    rows = sorted(tuple(r) for r in spark.table(name).collect())
    assert rows == [(1, "a", 2, None), (2, "b", None, 7)]
    spark.createDataFrame([(3, "c", "x")], "id long, name string, cool string") \
        .write.parquet(f"{root}/arrival-3")
    with pytest.raises(Exception):
        rescan_table_schema(spark, name, root, [f"{root}/arrival-3"])


def test_delimited_round_trip_and_if_absent(spark):
    # Made-up names with every character that delimited text can mangle.
    values = [("0", "a lone\rreturn", 0.5), ("a", "plain", 1.5), ("b", 'with "quotes", commas', -0.1),
              ("c", "line\nbreak\r\nand\ttab", 33.123456789012), ("d", "  padded  ", None),
              ("e", "", 0.0), ("f", None, 1e-7), ("g", "\\N literal", 2.0)]
    df = spark.createDataFrame(values, "k string, name string, x double")
    root = scratch_path(spark, "ctas")
    ensure_database(spark, "test_db")
    name = f"test_db.text_{root.rsplit('-', 1)[-1]}"
    assert create_delimited_table_if_absent(spark, name, df, root)
    assert not create_delimited_table_if_absent(spark, name, df.limit(1), root)
    back = {r.k: (r.name, r.x) for r in spark.table(name).collect()}
    expected = {k: (n, x) for k, n, x in values}
    assert back == expected


def test_ctas_job_keeps_first_create(spark, odd):
    out = jobs.ctas_delimited_text(spark, odd)
    b = tables.businesses(spark, odd).select("business_id", "name", "city", "postal_code",
                                             "latitude")
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_delimited_replace_points_at_new_rows(spark):
    df = spark.createDataFrame([("a", 1.0)], "k string, x double")
    root = scratch_path(spark, "ctas")
    ensure_database(spark, "test_db")
    name = f"test_db.repl_{root.rsplit('-', 1)[-1]}"
    create_delimited_table_if_absent(spark, name, df, root)
    assert create_delimited_table_if_absent(spark, name, df.union(df), root, replace=True)
    assert spark.table(name).count() == 2


def test_sample_documents(spark, sf01):
    import json
    import os
    from revel.plans.sample import referential_sample
    s = referential_sample(tables.reviews(spark, sf01), tables.users(spark, sf01),
                           tables.businesses(spark, sf01), 50)
    folders = s.write_documents(scratch_path(spark, "sample"))
    local = folders["user"][len("file:"):] if folders["user"].startswith("file:") else folders["user"]
    docs = [n for n in os.listdir(local) if n.startswith("part-")]
    assert len(docs) == 1
    users = json.load(open(os.path.join(local, docs[0]), encoding="utf-8"))
    assert len(users) == s.users.count() and len({u["user_id"] for u in users}) == len(users)
