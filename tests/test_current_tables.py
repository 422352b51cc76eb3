"""Tables of latest records: any split into deliveries, reruns and stopped runs."""

import uuid

import pytest
from pyspark.sql import functions as F

from revel import tables
from revel.plans import jobs
from revel.plans.current import merge_into_wide_table
from revel.plans.wide import WIDE_COLUMNS
from revel.session import scratch_path
from revel.sources.keyed_table import KeyedTable
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

LATEST_WIDE_SQL = """
WITH r AS (SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no DESC) = 1),
     u AS (SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1),
     b AS (SELECT * FROM businesses QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1)
SELECT u.user_id, u.name AS user_name, u.review_count AS review_count_of_user, u.cool, r.review_id, r.useful,
       r.stars AS stars_of_review, b.business_id, b.name AS business_name, b.city, b.state, b.postal_code, b.latitude,
       b.longitude, b.review_count AS review_count_of_business, b.stars AS stars_of_business
FROM r JOIN u ON r.user_id = u.user_id JOIN b ON r.business_id = b.business_id
"""
FIXED = [c for c in WIDE_COLUMNS if c != "sentiment_analysis_of_review"]


def _names(spark):
    return scratch_path(spark, "current"), f"test_{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("cut", ["line_no % 2 = 0", "line_no < 300"])
def test_wide_table_is_the_same_for_any_split(spark, odd, cut):
    root, database = _names(spark)
    sides = [tables.reviews(spark, odd), tables.users(spark, odd), tables.businesses(spark, odd)]
    none = [df.limit(0) for df in sides]
    first, second = [df.filter(cut) for df in sides], [df.filter(f"NOT ({cut})") for df in sides]
    # The newer reviews come first, their users and businesses last.
    for delivery in ([second[0], none[1], first[2]], [first[0], first[1], none[2]], [none[0], second[1], second[2]]):
        name = merge_into_wide_table(spark, *delivery, root, database, "wide", buckets=4)
    expected = rows_of_duck(duck(odd), LATEST_WIDE_SQL, FIXED)
    assert len(expected) > 100
    assert_same_rows(rows_of_spark(spark.table(name), FIXED), expected)
    merge_into_wide_table(spark, *second, root, database, "wide", buckets=4)
    assert_same_rows(rows_of_spark(spark.table(name), FIXED), expected)


def test_reviews_are_merged_without_their_texts(spark, odd, monkeypatch):
    merged = {}

    def merge(self, rows, order):
        merged[self.key] = rows._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(KeyedTable, "merge", merge)
    root, database = _names(spark)
    merge_into_wide_table(spark, tables.reviews(spark, odd), tables.users(spark, odd), tables.businesses(spark, odd), root, database, "wide", buckets=4)
    assert "Python" in merged["review_id"] and "Window" not in merged["review_id"]


def test_latest_business_records_survive_a_new_catalogue(spark, odd):
    root, database = _names(spark)
    expected = rows_of_duck(duck(odd), jobs.LATEST_BUSINESSES_FLAT_SQL, ["business_id", "line_no", "hours_monday"])
    for _ in range(2):
        flat = jobs.upsert_business_records(spark, odd, root, database)
        assert_same_rows(rows_of_spark(flat, ["business_id", "line_no", "hours_monday"]), expected)
        spark.sql(f"DROP TABLE {database}.business_current")


def _records(spark, rows):
    return spark.createDataFrame(rows, "id string, value long, n long")


def test_only_buckets_with_news_are_written(spark):
    root, database = _names(spark)
    rows = _records(spark, [(f"k{i}", i, i) for i in range(50)] + [("k1", 9, 99), (None, 5, 5)])
    table = KeyedTable(spark, root, database, "t", "id", rows.schema, buckets=8)
    assert table.merge(rows, "n") == 8
    assert table.merge(rows, "n") == 0
    assert table.merge(_records(spark, [("k2", 7, 100), ("k3", 7, 0)]), "n") == 1
    got = {r.id: r.value for r in table.rows().collect()}
    assert got == {f"k{i}": i for i in range(50)} | {"k1": 9, "k2": 7, None: 5}


def test_a_run_that_stopped_while_replacing_is_finished_by_the_next(spark, monkeypatch):
    root, database = _names(spark)
    rows = _records(spark, [(f"k{i}", i, i) for i in range(20)])
    make = lambda: KeyedTable(spark, root, database, "t", "id", rows.schema, buckets=4)
    table = make()
    table.merge(rows, "n")

    def stop(pending):
        raise RuntimeError("stopped")

    monkeypatch.setattr(table, "_put_in_place", stop)
    with pytest.raises(RuntimeError):
        table.replace(table.rows().filter("value < 1"), [0, 1, 2, 3])
    assert table.rows().count() == 20
    assert [r.id for r in make().rows().collect()] == ["k0"]
    table = make()
    table.merge(_records(spark, [("k5", 5, 5)]), "n")
    assert make().rows().filter(F.col("bucket").isNotNull()).count() == 2
