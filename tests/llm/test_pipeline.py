"""The corpus pipeline over a small made-up folder of tables."""

import corpus_pipeline
from revel.session import scratch_path


def test_each_stage_takes_effect(spark):
    words = [f"word{i}" for i in range(60)]
    text = " ".join(words)
    leak = " ".join(f"item{i}" for i in range(20))
    rows = [(1, text, "en"), (2, text + "\n", "en"), (3, " ".join(["other", *words[1:]]), "en"), (4, "12 34", None),
            (5, f"before it {leak} after it", "en"), (6, "a clean document", "en"), (7, None, None)]
    folder = scratch_path(spark, "tables")
    (spark.createDataFrame([(i, t, lang, "src", 0) for i, t, lang in rows],
                           "doc_id long, text string, lang string, source string, n_chars long")
     .write.parquet(f"{folder}/documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert kept == [{1, 2, 3, 5, 6}, {2, 3, 5, 6}, {2, 5, 6}, {2, 6}]
    result = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in result.collect()} == {2, 6}


def test_rows_are_judged_by_themselves(spark):
    text = " ".join(f"word{i}" for i in range(40))
    leak = " ".join(f"item{i}" for i in range(20))
    near = text.replace("word0 ", "other ")
    # Made up: rows without an id, and one id on rows that differ.
    rows = [(1, text), (1, "kept beside it"), (1, "1 2 3"), (None, text), (None, f"so {leak} too"), (None, "no id but clean"), (2, near)]
    folder = scratch_path(spark, "tables")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(i, t, "en", "src", 0) for i, t in rows], schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    got = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(got, key=repr) == sorted([(1, "kept beside it"), (None, "no id but clean"), (2, near)], key=repr)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_languages_can_be_chosen(spark):
    parts = {"de": "der hund ist nicht hier", "en": "the dog is not here"}
    rows = [(i, f"{parts[lang]} " * 3, lang) for i in range(20) for lang in [("de", "en")[i % 2]]]
    docs = spark.createDataFrame(rows + [(20, "4 5", None)], "doc_id long, text string, lang string")
    keep = lambda docs, **how: {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "", **how).collect()}
    assert keep(docs) == set(range(20)) and keep(docs, languages=["de"]) == set(range(0, 20, 2))
    assert keep(docs, least_score=1.1) == set()
    assert keep(docs.drop("lang").selectExpr("*", "CAST(NULL AS STRING) AS lang")) == set(range(20))
