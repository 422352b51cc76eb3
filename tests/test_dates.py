from datetime import datetime

from revel.functions.dates import date_format_class, parse_timestamp


def test_accepted_spellings(spark):
    values = ["2021-02-28 10:11:12", "2021-02-28T10:11:12", "2021-02-28", "2021-02-30",
              "2021-2-28", " 2021-02-28", "2021-02-28 10:11", "unknown", None,
              "２０２１-02-28", "2020-02-29 23:59:59", "2020-01-01 23:59:60",
              "0000-01-01", "0001-01-01"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [(r.t, r.f) for r in df.select(parse_timestamp("d").alias("t"),
                                         date_format_class("d").alias("f")).collect()]
    assert got == [
        (datetime(2021, 2, 28, 10, 11, 12), "datetime"),
        (datetime(2021, 2, 28, 10, 11, 12), "iso_t"),
        (datetime(2021, 2, 28), "date_only"),
        (None, "other"), (None, "other"), (None, "other"), (None, "other"), (None, "other"),
        (None, "null"), (None, "other"),
        (datetime(2020, 2, 29, 23, 59, 59), "datetime"),
        (None, "other"), (None, "other"), (datetime(1, 1, 1), "date_only"),
    ]


def test_independent_of_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2021-03-14 02:30:00",)], "d string")
        assert df.select(parse_timestamp("d")).first()[0] == datetime(2021, 3, 14, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
