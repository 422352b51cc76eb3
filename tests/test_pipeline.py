"""The end-to-end flow, reruns after a stop, upserts and ingest side outputs."""

import pytest
from pyspark.sql import functions as F

from revel import tables
from revel.plans import jobs
from revel.plans.ingest import ingest_raw_exports
from revel.plans.pipeline import end_to_end
from revel.plans.wide import WIDE_COLUMNS
from revel.session import scratch_path
from revel.sources.catalog import ensure_database


class Stop(RuntimeError):
    pass


def _inputs(spark, base):
    return tables.reviews(spark, base), tables.users(spark, base), tables.businesses(spark, base)


def _rows(df):
    return sorted(map(repr, df.select(*WIDE_COLUMNS).collect()))


def test_flow_stores_wide_table(spark, odd):
    root = scratch_path(spark, "flow")
    db = f"t_{root.rsplit('-', 1)[-1]}"
    result = end_to_end(spark, *_inputs(spark, odd), root, database=db)
    assert result.created
    assert set(result.tables.values()) == {f"{db}.business_processed", f"{db}.user_processed",
                                           f"{db}.review_processed"}
    stored = spark.table(result.wide_table)
    assert stored.columns == WIDE_COLUMNS
    assert _rows(stored) == _rows(jobs.review_wide_table(spark, odd))
    again = end_to_end(spark, *_inputs(spark, odd), root, database=db)
    assert not again.created
    assert _rows(spark.table(again.wide_table)) == _rows(stored)


@pytest.mark.parametrize("stop_at", ["write:business", "write:review", "register"])
def test_rerun_after_stop(spark, odd, stop_at):
    root = scratch_path(spark, "flow")
    db = f"t_{root.rsplit('-', 1)[-1]}"

    def stop(stage):
        if stage == stop_at:
            raise Stop(stage)

    with pytest.raises(Stop):
        end_to_end(spark, *_inputs(spark, odd), root, database=db, on_stage=stop)
    assert not spark.catalog.tableExists(f"{db}.review_wide")
    result = end_to_end(spark, *_inputs(spark, odd), root, database=db)
    assert _rows(spark.table(result.wide_table)) == _rows(jobs.review_wide_table(spark, odd))
    assert spark.table(f"{db}.user_processed").count() == tables.users(spark, odd).count()


def test_ingest_sets_malformed_lines_aside(spark, odd):
    raw = tables.raw_lines(spark, odd)
    out = ingest_raw_exports(raw)
    bad = jobs.validate_json_lines(spark, odd)
    total_bad = sum(q.count() for _, q in out.values())
    assert total_bad == bad.count()
    for entity, (typed, _) in out.items():
        assert "line_id" in typed.columns
    assert out["business"][0].schema["attributes"].dataType.typeName() == "struct"


def test_flow_over_sample(spark, sf01):
    from revel.plans.sample import referential_sample
    from revel.plans.wide import review_wide_table
    from revel.plans.business import process_business
    from revel.plans.review import process_review
    from revel.plans.user import process_user
    got = jobs.end_to_end_sample(spark, sf01)
    s = referential_sample(*_inputs(spark, sf01), 1000)
    exp = review_wide_table(process_review(s.reviews), process_user(s.users),
                            process_business(s.businesses, with_flags=False))
    assert _rows(got) == _rows(exp)
    assert 0 < got.count() <= 1000 * 1


def test_sample_from_json_lines_exports(spark):
    """Made-up export files: two review files, one user file with a blank
    line, one business file; the sample follows file order across files."""
    import json
    import os
    from revel.plans.sample import sample_exports
    root = scratch_path(spark, "exports")
    local = root[len("file:"):] if root.startswith("file:") else root

    def write(folder, name, records):
        os.makedirs(os.path.join(local, folder), exist_ok=True)
        with open(os.path.join(local, folder, name), "w", encoding="utf-8") as h:
            for r in records:
                h.write(("" if r is None else json.dumps(r)) + "\n")

    write("r", "export_f000_review.json", [{"review_id": f"a{i}", "user_id": f"u{i % 3}",
                                             "business_id": "b1", "stars": 4.0}
                                            for i in range(3)])
    write("r", "export_f001_review.json", [{"review_id": "c0", "user_id": "u9",
                                             "business_id": "b2", "stars": 1.0}])
    write("u", "export_f000_user.json", [{"user_id": "u0", "name": "first"}, None,
                                         {"user_id": "u1", "name": "x"},
                                         {"user_id": "u0", "name": "later copy"}])
    write("b", "export_f000_business.json", [{"business_id": "b1", "name": "B"}])
    s = sample_exports(spark, f"{root}/r", f"{root}/u", f"{root}/b", 3)
    assert sorted(x.review_id for x in s.reviews.collect()) == ["a0", "a1", "a2"]
    assert {x.user_id: x.name for x in s.users.collect()} == {"u0": "first", "u1": "x"}
    assert [x.business_id for x in s.businesses.collect()] == ["b1"]
    whole = sample_exports(spark, f"{root}/r", f"{root}/u", f"{root}/b", 10)
    all_reviews = sorted((x.line_no, x.review_id) for x in whole.reviews.collect())
    assert [rid for _, rid in all_reviews] == ["a0", "a1", "a2", "c0"]
    write("bad", "export_f000_review.json", [{"review_id": "x"}])
    with open(os.path.join(local, "bad", "export_f000_review.json"), "a") as h:
        h.write("{'review_id': 'y'}\n")  # single quotes: not JSON
    with pytest.raises(Exception, match="malformed JSON line"):
        sample_exports(spark, f"{root}/bad", f"{root}/u", f"{root}/b")


def test_store_ingest_tables(spark, odd):
    from revel.plans.ingest import store_ingest
    folders = store_ingest(tables.raw_lines(spark, odd), scratch_path(spark, "ingest"))
    assert set(folders) == {"review", "user", "business", "quarantine"}
    bad = spark.read.parquet(folders["quarantine"])
    assert bad.count() == jobs.validate_json_lines(spark, odd).count()
    assert spark.read.parquet(folders["user"]).count() > 0
