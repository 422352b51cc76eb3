"""The command line lists jobs and runs one over an export folder."""

from revel.__main__ import main
from revel.session import scratch_path


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in out if line.strip()}
    assert {"review_wide_table", "end_to_end", "process_business"} <= names
    assert all(len(line.split()) > 1 for line in out if line.strip())


def test_run_writes_parquet(spark, odd):
    out = scratch_path(spark, "cli-drift")
    assert main(["business_rating_drift", odd, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_run_with_another_model(spark, odd):
    out = scratch_path(spark, "cli-crosstab")
    assert main(["star_sentiment_crosstab", odd, "--out", out,
                 "--model", "tests.test_sentiment_and_wide:always_negative"]) == 0
    rows = spark.read.parquet(out).collect()
    assert sum(r.n_positive for r in rows) == 0 and sum(r.n_negative for r in rows) > 0


def test_explain_prints_plan(spark, odd, capsys):
    assert main(["monthly_review_volume", odd, "--explain"]) == 0
    assert "HashAggregate" in capsys.readouterr().out
