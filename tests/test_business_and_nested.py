"""Processed businesses, struct flattening and entries, opening hours."""

import duckdb
from pyspark.sql import functions as F

from revel import tables
from revel.functions.nested import flatten_structs
from revel.plans import jobs
from revel.plans.business import BUSINESS_COLUMNS, process_business


def test_struct_entries(spark, odd):
    rows = duckdb.sql(f"SELECT line_no, hours FROM '{odd}/businesses.parquet'").fetchall()
    exp = sorted(((ln, d, v) for ln, h in rows if h is not None for d, v in h.items()), key=repr)
    got = sorted((tuple(r) for r in jobs.struct_entries_of_hours(spark, odd).collect()), key=repr)
    assert got == exp


def test_flatten_keeps_rows_and_values(spark, odd):
    b = tables.businesses(spark, odd)
    flat = jobs.flatten_business_structs(spark, odd)
    assert flat.count() == b.count()
    assert "attributes_wifi" in flat.columns and "hours_monday" in flat.columns
    assert "attributes" not in flat.columns
    pairs = {r.line_no: (r.attributes_wifi, r.hours_sunday) for r in flat.collect()}
    src = {r.line_no: (r.attributes["WiFi"] if r.attributes else None,
                       r.hours["Sunday"] if r.hours else None) for r in b.collect()}
    assert pairs == src
    flagged = flatten_structs(b, presence_flags=True)
    assert flagged.filter(~F.col("has_hours") & F.col("hours_monday").isNotNull()).count() == 0
    assert flagged.filter(F.col("has_hours")).count() == b.filter(F.col("hours").isNotNull()).count()


def test_process_business_columns_and_flags(spark, odd):
    b = tables.businesses(spark, odd)
    full = process_business(b)
    assert full.columns[:len(BUSINESS_COLUMNS)] == BUSINESS_COLUMNS
    assert full.count() == b.count()
    flags = [c for c in full.columns if c not in BUSINESS_COLUMNS]
    assert flags and all(full.schema[c].dataType.typeName() == "boolean" for c in flags)
    entries = {(r.line_no, f"attributes_{r.attribute.lower()}_{r.flag}"): r.value
               for r in jobs.parse_literal_maps(spark, odd).collect()}
    for row in full.select("line_no", *flags).collect():
        for c in flags:
            assert row[c] == entries.get((row.line_no, c))
    # BestNights text is kept only where it did not parse.
    parsed = {ln for ln, col in entries if col.startswith("attributes_bestnights_")}
    for r in full.select("line_no", "attributes_bestnights").collect():
        if r.line_no in parsed:
            assert r.attributes_bestnights is None


def test_process_business_plan_has_no_python(spark, odd):
    plan = process_business(tables.businesses(spark, odd))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def minutes(v):
    import re
    m = re.fullmatch(r"(\d{1,2}):(\d{1,2})-(\d{1,2}):(\d{1,2})", v or "")
    if not m:
        return None
    a, b, c, d = map(int, m.groups())
    return a * 60 + b, c * 60 + d


def test_businesses_open_at(spark, odd):
    rows = duckdb.sql(f"""SELECT business_id, name, hours FROM (
        SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY line_no) rn
        FROM '{odd}/businesses.parquet') WHERE rn = 1""").fetchall()
    for day, t in [("Saturday", 21 * 60), ("Monday", 0), ("Friday", 23 * 60 + 59)]:
        exp = set()
        for bid, name, hours in rows:
            oc = minutes(hours.get(day) if hours else None)
            if oc is None:
                continue
            o, c = oc
            if o == c or (o < c and o <= t < c) or (c < o and (t >= o or t < c)):
                exp.add((bid, name, o, c))
        got = {tuple(r) for r in jobs.businesses_open_at(spark, odd, day, t).collect()}
        assert got == exp


def test_source_entity_name(spark, odd):
    rows = duckdb.sql(f"SELECT file_name, count(*) FROM '{odd}/raw_lines.parquet' "
                      f"GROUP BY 1").fetchall()
    exp = {(f, f.rsplit("_", 1)[-1].split(".")[0], n) for f, n in rows}
    assert {tuple(r) for r in jobs.source_entity_name(spark, odd).collect()} == exp


def test_flags_with_quotes_and_case_clashes(spark):
    """Made-up attribute literals whose keys hold quotes, spaces and case twins."""
    from pyspark.sql import types as T
    schema = T.StructType([
        T.StructField("business_id", T.StringType()),
        T.StructField("attributes", T.StructType([T.StructField("Ambience", T.StringType())])),
        T.StructField("line_no", T.LongType())])
    rows = [("b1", ("""{"it's": True, 'x"y': False, 'a b': None}""",), 1),
            ("b2", ("{'Casual': True, 'casual': False}",), 2), ("b3", None, 3)]
    out = process_business(spark.createDataFrame(rows, schema))
    got = {r.line_no: r.asDict() for r in out.collect()}
    assert got[1]["attributes_ambience_it's"] is True
    assert got[1]['attributes_ambience_x"y'] is False
    assert got[1]["attributes_ambience_a b"] is None
    assert got[2]["attributes_ambience_Casual"] is True
    assert got[2]["attributes_ambience_casual_2"] is False
    assert all(v is None for k, v in got[3].items() if k.startswith("attributes_ambience_"))
