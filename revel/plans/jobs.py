"""Runnable jobs over a folder of review-site exports.

Every job takes a session and the folder holding ``reviews.parquet``,
``users.parquet``, ``businesses.parquet`` and ``raw_lines.parquet`` and
returns a DataFrame.  Jobs that label review text take an optional
``model_factory`` (default: the built-in lexicon classifier).  Jobs that
store tables write them under the session's checkpoint folder (see
``revel.session``), each run in a fresh sub-folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revel import tables
from revel.functions.literals import DICT_LITERAL_SQL_PATTERN
from revel.functions.nested import flatten_structs, struct_entries
from revel.functions.sentiment import Model, lexicon_model, review_sentiment
from revel.functions.text import entity_from_file_name
from revel.operators.columns import drop_fields
from revel.operators.keys import (distinct_keys as distinct_key_values,
                                  first_row_per_key as first_per_key,
                                  lookup_first_match as first_match, semi_join_keys as semi_join)
from revel.operators.sampling import head_in_source_order as head, stratified_sample
from revel.operators import sketches
from revel.plans import audits, exports, history, profiles, recatalog, reports, trained_sentiment as sentiment
from revel.plans.business import (BUSINESS_COLUMNS, attribute_entries, attribute_key_counts,
                                  attribute_literal_errors as literal_errors, discover_flag_keys,
                                  process_business as business_table, stored_flags)
from revel.plans.competition import local_competition as competition_of
from revel.plans.current import merge_into_wide_table
from revel.plans.documents import document_records, exports_to_json_documents as write_documents
from revel.plans.friends import friend_influence as influence_of
from revel.plans.ingest import store_ingest, store_typed
from revel.plans.pipeline import end_to_end as run_flow
from revel.plans.ratings import adjusted_business_ratings as adjusted_ratings
from revel.plans.review import SENTIMENT_COL, process_review as review_table
from revel.plans.sample import referential_sample as sample_of
from revel.plans.user import process_user as user_table
from revel.plans.words import distinctive_review_words as words_of
from revel.plans.wide import WIDE_COLUMNS, review_wide_table as wide_of
from revel.session import scratch_path
from revel.sources.catalog import (create_delimited_table_if_absent, ensure_database,
                                   register_parquet_table as register)
from revel.sources.json_array import read_json_array, write_json_array
from revel.sources.json_lines import validate_lines
from revel.sources.keyed_table import KeyedTable
from revel.sources.parquet import write_parquet_append, write_parquet_replace

# A callable building the sentiment classifier; see ``revel.functions.sentiment``.
ModelFactory = Callable[[], Model]


def _wide(spark: SparkSession, base_dir: str, model_factory: ModelFactory) -> DataFrame:
    return wide_of(review_table(tables.reviews(spark, base_dir), model_factory),
                   user_table(tables.users(spark, base_dir)),
                   business_table(tables.businesses(spark, base_dir), with_flags=False))


def _labelled(spark: SparkSession, base_dir: str, model_factory: ModelFactory) -> DataFrame:
    r = tables.reviews(spark, base_dir)
    return r.withColumn(SENTIMENT_COL, review_sentiment("text", model_factory))


# ---- entity jobs and the wide table -------------------------------------

def _store(spark: SparkSession, df: DataFrame, name: str, output: str | None, database: str | None = None,
           table: str | None = None) -> DataFrame:
    """Write ``df`` to ``<output>/<name>`` in place of what an earlier run left
    there, show it as ``database.table`` if a database is named, and read it back.
    Without ``output`` the run gets a folder of its own."""
    path = f"{output.rstrip('/')}/{name}" if output else scratch_path(spark, name)
    write_parquet_replace(df, path)
    if database:
        ensure_database(spark, database, f"{path}-{database}.db")
        register(spark, database, path, table or name.replace("-", "_"))
    return spark.read.parquet(path)


def process_business(spark: SparkSession, base_dir: str, output: str | None = None,
                     database: str | None = None, table: str | None = None) -> DataFrame:
    """Store the flat business table, flag columns included, and return its
    named columns.

    Attribute values that are neither sentinels nor valid literals are written
    beside it, to ``attribute-errors``.
    """
    b = tables.businesses(spark, base_dir)
    _store(spark, literal_errors(b), "attribute-errors", output)
    return _store(spark, business_table(b), "business-processed", output, database, table).select(*BUSINESS_COLUMNS)


def process_business_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the flat business table and return its flag columns as rows."""
    b = tables.businesses(spark, base_dir)
    flags = discover_flag_keys(b)
    return stored_flags(_store(spark, business_table(b, flags), "business-processed", None), flags)


def process_user(spark: SparkSession, base_dir: str, output: str | None = None,
                 database: str | None = None, table: str | None = None) -> DataFrame:
    """Store the nine-column user table and return it."""
    return _store(spark, user_table(tables.users(spark, base_dir)), "user-processed", output, database, table)


def process_review(spark: SparkSession, base_dir: str, output: str | None = None,
                   database: str | None = None, table: str | None = None,
                   model_factory: ModelFactory = lexicon_model, trained: str | None = None) -> DataFrame:
    """Store the labelled review table, in place of an earlier run's, and return it.

    ``trained`` names the folder of a model saved by ``train_sentiment_model``.
    """
    model = PipelineModel.load(trained) if trained else None
    return _store(spark, review_table(tables.reviews(spark, base_dir), model_factory, model), "review-processed",
                  output, database, table)


def train_sentiment_model(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Train a classifier on star ratings; return its labels of held-back reviews.

    Every fifth review by ``line_no`` is held back.  ``<output>/model`` gets the
    model and ``<output>/right-labels`` the share of right labels per label.
    """
    rated = sentiment.rated_reviews(tables.reviews(spark, base_dir))
    root = output.rstrip("/") if output else scratch_path(spark, "sentiment")
    sentiment.train_sentiment_model(rated.filter("line_no % 5 != 0")).write().overwrite().save(f"{root}/model")
    scored = sentiment.with_probability(rated.filter("line_no % 5 = 0"), PipelineModel.load(f"{root}/model"))
    labelled = scored.select("review_id", "expected_label",
                             F.when(F.col("p_positive") > 0.5, "positive").otherwise("negative").alias("predicted_label"),
                             "p_positive")
    labelled = _store(spark, labelled, "held-back-labels", root)
    _store(spark, sentiment.right_labels(labelled), "right-labels", root)
    return labelled


def recatalog_processed_tables(spark: SparkSession, base_dir: str, output: str | None = None,
                               database: str | None = None,
                               model_factory: ModelFactory = lexicon_model) -> DataFrame:
    """Process a delivery under the names of the last one, report its new and
    missing columns, and show what the catalogue then holds."""
    root, database = _place(spark, output, database, "delivery")
    recatalog.recatalog_processed_tables(spark, tables.reviews(spark, base_dir), tables.users(spark, base_dir),
                                         tables.businesses(spark, base_dir), root, database, model_factory=model_factory)
    return recatalog.column_fill(spark, database)


def review_wide_table(spark: SparkSession, base_dir: str,
                      model_factory: ModelFactory = lexicon_model) -> DataFrame:
    """Each review with its author and business: the 17-column analysis table."""
    return _wide(spark, base_dir, model_factory)


def end_to_end(spark: SparkSession, base_dir: str,
               model_factory: ModelFactory = lexicon_model) -> DataFrame:
    """Run the whole flow in a fresh folder and read the stored table back."""
    root = scratch_path(spark, "flow")
    database = f"review_{root.rsplit('-', 1)[-1]}"
    result = run_flow(spark, tables.reviews(spark, base_dir), tables.users(spark, base_dir),
                      tables.businesses(spark, base_dir), root, database=database,
                      model_factory=model_factory)
    return spark.table(result.wide_table)


def end_to_end_sample(spark: SparkSession, base_dir: str, n: int = 1000,
                      model_factory: ModelFactory = lexicon_model) -> DataFrame:
    """The whole flow over the referential sample of the first ``n`` reviews."""
    root = scratch_path(spark, "flow")
    database = f"review_{root.rsplit('-', 1)[-1]}"
    result = run_flow(spark, tables.reviews(spark, base_dir), tables.users(spark, base_dir),
                      tables.businesses(spark, base_dir), root, database=database, sample=n,
                      model_factory=model_factory)
    return spark.table(result.wide_table)


def exports_to_wide_table(spark: SparkSession, base_dir: str, output: str | None = None,
                          database: str | None = None, table: str = "review_wide",
                          model_factory: ModelFactory = lexicon_model) -> DataFrame:
    """Raw export lines to the stored wide table, malformed lines set aside.

    A rerun with the same ``output``, ``database`` and ``table`` replaces what the
    tables show.  Without them the run gets a folder and a database of its own.
    """
    root = output or scratch_path(spark, "exports")
    result = exports.exports_to_wide_table(
        spark, tables.raw_lines(spark, base_dir), root,
        database or f"review_{root.rsplit('-', 1)[-1]}", table, model_factory)
    return spark.table(result.wide_table)


# ---- reports --------------------------------------------------------------

def business_review_summary(spark: SparkSession, base_dir: str,
                            model_factory: ModelFactory = lexicon_model) -> DataFrame:
    """Per business in the wide table: rows, mean rating and label counts."""
    return reports.business_review_summary(_wide(spark, base_dir, model_factory))


def sentiment_share_by_city(spark: SparkSession, base_dir: str,
                            model_factory: ModelFactory = lexicon_model) -> DataFrame:
    """Share of each sentiment label per state and case-folded, trimmed city."""
    return reports.sentiment_share_by_city(_wide(spark, base_dir, model_factory))


def star_sentiment_crosstab(spark: SparkSession, base_dir: str,
                            model_factory: ModelFactory = lexicon_model) -> DataFrame:
    """Reviews per star value and sentiment label, to see where words and stars disagree."""
    return reports.star_sentiment_crosstab(_labelled(spark, base_dir, model_factory))


def sentiment_star_agreement(spark: SparkSession, base_dir: str,
                             model_factory: ModelFactory = lexicon_model) -> DataFrame:
    """Per valid rating, how often the label matches the rating (judges the classifier)."""
    return reports.sentiment_star_agreement(_labelled(spark, base_dir, model_factory))


def business_rating_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site rating against the mean rating of the reviews present, per business."""
    return reports.business_rating_drift(tables.reviews(spark, base_dir),
                                         tables.businesses(spark, base_dir))


def top_businesses_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three most-reviewed businesses per state and city."""
    return reports.top_businesses_per_city(tables.reviews(spark, base_dir),
                                           tables.businesses(spark, base_dir))


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per review author: volume, breadth, mean rating, active period, declared count."""
    return reports.user_activity_summary(tables.reviews(spark, base_dir),
                                         tables.users(spark, base_dir))


def review_count_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared review count against reviews present, per business."""
    return reports.review_count_reconciliation(tables.reviews(spark, base_dir),
                                               tables.businesses(spark, base_dir))


def monthly_review_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews and mean valid rating per calendar month of writing."""
    return reports.monthly_review_volume(tables.reviews(spark, base_dir))


def category_review_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses and reviews per business category."""
    return reports.category_review_counts(tables.reviews(spark, base_dir),
                                          tables.businesses(spark, base_dir))


def attribute_flag_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses and mean site rating per parsed attribute flag and value."""
    return reports.attribute_flag_ratings(tables.businesses(spark, base_dir))


def businesses_open_at(spark: SparkSession, base_dir: str, day: str = "Saturday",
                       minute: int = 21 * 60) -> DataFrame:
    """Businesses open on a weekday at a minute after midnight, from their hours."""
    return reports.businesses_open_at(tables.businesses(spark, base_dir), day, minute)


def geo_grid_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses and reviews per one-degree latitude/longitude cell."""
    return reports.geo_grid_density(tables.reviews(spark, base_dir),
                                    tables.businesses(spark, base_dir))


def top_useful_reviews_per_business(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three reviews with most useful votes per business."""
    return reports.top_useful_reviews_per_business(tables.reviews(spark, base_dir))


def state_star_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of valid review ratings per state."""
    return reports.state_star_histogram(tables.reviews(spark, base_dir),
                                        tables.businesses(spark, base_dir))


def user_profile_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared review count and mean rating against the reviews present, per user."""
    return reports.user_profile_reconciliation(tables.reviews(spark, base_dir),
                                               tables.users(spark, base_dir))


def date_format_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How review dates are written: rows and parsed range per spelling."""
    return reports.date_format_profile(tables.reviews(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews written over 30 days before the latest date earlier in the export."""
    return audits.late_arrival_report(tables.reviews(spark, base_dir))


def distinctive_review_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that each business's reviews use most above expectation."""
    return words_of(tables.reviews(spark, base_dir), scratch_path(spark, "review-words"))


# ---- sketches and sampling -------------------------------------------------

def approx_distinct_reviewers_per_business(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct authors per business (HLL sketch, one pass)."""
    return sketches.approx_distinct_per_group(tables.reviews(spark, base_dir), "business_id",
                                              "user_id", "est_reviewers")


def approx_text_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and approximate median and 90th percentile text length per rating."""
    r = tables.reviews(spark, base_dir)
    rows = (r.filter(F.col("text").isNotNull() & F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0))
            .select("stars", F.char_length("text").alias("len")))
    return sketches.approx_quantiles_per_group(rows, "stars", "len", [0.5, 0.9],
                                               ["p50_length", "p90_length"])


def approx_heavy_hitter_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses holding at least 1% of review rows (frequent-items sketch)."""
    return sketches.heavy_hitters(tables.reviews(spark, base_dir), "business_id", 0.01, 0.0005)


def sample_reviews_by_stars(spark: SparkSession, base_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A hash-seeded random sample with the same fraction of every star rating."""
    return stratified_sample(tables.reviews(spark, base_dir), "stars", fraction, seed,
                             ["line_no"])


def head_in_source_order(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` review records in file order."""
    return head(tables.reviews(spark, base_dir), n)


def referential_sample(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` reviews and the users and businesses they name, written
    as JSON array documents; returns which records were taken."""
    s = sample_of(tables.reviews(spark, base_dir), tables.users(spark, base_dir),
                  tables.businesses(spark, base_dir), n)
    s.write_documents(scratch_path(spark, "sample"))
    return s.records()


# ---- keys ------------------------------------------------------------------

def distinct_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct user keys and, separately, distinct business keys that reviews name."""
    return distinct_key_values(tables.reviews(spark, base_dir),
                               {"user": "user_id", "business": "business_id"})


def first_row_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest record of each user in file order."""
    return first_per_key(tables.users(spark, base_dir), "user_id")


def semi_join_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users rows whose key appears among the review authors."""
    r = tables.reviews(spark, base_dir).filter(F.col("user_id").isNotNull())
    return semi_join(tables.users(spark, base_dir), r, "user_id")


def lookup_first_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each business key reviews name, the earliest business record."""
    keys = tables.reviews(spark, base_dir).filter(F.col("business_id").isNotNull())
    return (first_match(tables.businesses(spark, base_dir), keys, "business_id")
            .select("business_id", "name", "city", "stars", "review_count", "line_no"))


def dedupe_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per review key, the first in file order, with the copy count."""
    return audits.dedupe_reviews(tables.reviews(spark, base_dir))


def _place(spark: SparkSession, output: str | None, database: str | None, name: str) -> tuple[str, str]:
    """The folder and database to store tables in: those given, or new ones."""
    root = output.rstrip("/") if output else scratch_path(spark, name)
    return root, database or f"review_{scratch_path(spark, name).rsplit('-', 1)[-1]}"


def upsert_business_records(spark: SparkSession, base_dir: str, output: str | None = None,
                            database: str | None = None, table: str = "business_current") -> DataFrame:
    """Merge all business rows into the stored table of the latest record of
    each business and show that table flat.

    With the same ``output``, ``database`` and ``table`` a later run merges into
    what is there; records that are known already change nothing.
    """
    b = tables.businesses(spark, base_dir)
    root, database = _place(spark, output, database, "upsert")
    current = KeyedTable(spark, root, database, table, "business_id", b.schema)
    current.merge(b, "line_no")
    return flatten_structs(drop_fields(current.rows(), ["bucket"]), presence_flags=True)


def current_wide_table(spark: SparkSession, base_dir: str, output: str | None = None,
                       database: str | None = None, table: str = "review_wide_current",
                       model_factory: ModelFactory = lexicon_model) -> DataFrame:
    """Merge a delivery into the stored wide table that holds each review once,
    with the latest record of its author and business."""
    root, database = _place(spark, output, database, "current")
    name = merge_into_wide_table(spark, tables.reviews(spark, base_dir), tables.users(spark, base_dir),
                                 tables.businesses(spark, base_dir), root, database, table,
                                 model_factory=model_factory)
    return spark.table(name).select(*WIDE_COLUMNS)


def business_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every version of each business with all its columns; return what
    changed, when, and the rating, review count and opening state."""
    path = scratch_path(spark, "business-versions")
    history.change_history(tables.businesses(spark, base_dir), "business_id", "line_no") \
        .write.parquet(path)
    return spark.read.parquet(path).select(
        "business_id", "version", "first_line_no", "last_line_no", "n_records", "changed_columns",
        "is_current", "name", "stars", "review_count", "is_open")


# ---- nested data and attributes -------------------------------------------

def struct_entries_of_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each business's opening-hours struct as (day, value) rows."""
    return struct_entries(tables.businesses(spark, base_dir), "hours", ["line_no"],
                          "day", "value")


def parse_literal_maps(spark: SparkSession, base_dir: str, output: str | None = None
                       ) -> DataFrame:
    """Parsed (attribute, flag, value) rows of the five dict-valued attributes;
    values outside the grammar are written to ``attribute-errors``."""
    b = tables.businesses(spark, base_dir)
    _store(spark, literal_errors(b), "attribute-errors", output)
    return attribute_entries(b, ["line_no"])


def attribute_key_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flags found per dict-valued attribute, with the rows holding each."""
    return attribute_key_counts(tables.businesses(spark, base_dir))


def attribute_literal_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dict-attribute values that are neither sentinels nor valid literals."""
    return literal_errors(tables.businesses(spark, base_dir))


def flatten_business_structs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Businesses with every struct field lifted to a top-level column."""
    return flatten_structs(tables.businesses(spark, base_dir))


# ---- quality and joins audits ---------------------------------------------

def quarantine_bad_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write clean reviews and failing reviews (with their problems) to two
    tables; return the failing ones."""
    clean, bad = audits.split_reviews(tables.reviews(spark, base_dir))
    root = scratch_path(spark, "review-checks")
    clean.write.parquet(f"{root}/clean")
    bad.write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("line_no", "review_id", "problems")


def dangling_review_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews whose author or business is null or absent."""
    return audits.dangling_review_keys(tables.reviews(spark, base_dir),
                                       tables.users(spark, base_dir),
                                       tables.businesses(spark, base_dir))


def wide_table_drop_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review rows kept or dropped by the wide-table join, by first reason."""
    return audits.wide_table_drop_audit(tables.reviews(spark, base_dir),
                                        tables.users(spark, base_dir),
                                        tables.businesses(spark, base_dir))


def duplicate_key_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reviews the wide-table join repeats because a key occurs more than once."""
    return audits.duplicate_key_fanout(tables.reviews(spark, base_dir),
                                       tables.users(spark, base_dir),
                                       tables.businesses(spark, base_dir))


# ---- raw exports -----------------------------------------------------------

def source_entity_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per export file, with the entity its name carries."""
    raw = tables.raw_lines(spark, base_dir)
    return (raw.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
            .select("file_name", entity_from_file_name("file_name").alias("entity"), "n_lines"))


def validate_json_lines(spark: SparkSession, base_dir: str, output: str | None = None
                        ) -> DataFrame:
    """Write the export lines that are not one strict JSON object to
    ``quarantine`` and return them; load the valid lines into a typed table per
    entity beside it."""
    raw = tables.raw_lines(spark, base_dir)
    root = output.rstrip("/") if output else scratch_path(spark, "checked-lines")
    validate_lines(raw).select("line_id", "file_name", "line_no", "body", "reason") \
        .write.parquet(f"{root}/quarantine")
    store_typed(raw, f"{root}/valid")
    return spark.read.parquet(f"{root}/quarantine")


def export_schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields and JSON types that the export lines of each entity hold."""
    return exports.export_schema_profile(tables.raw_lines(spark, base_dir))


def schema_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """File by file, which fields newly appear in the exports, vanish or come back."""
    return exports.schema_change_log(tables.raw_lines(spark, base_dir))


def ingest_raw_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load review, user and business export lines into typed tables, with
    malformed lines quarantined per entity; return the review table."""
    folders = store_ingest(tables.raw_lines(spark, base_dir), scratch_path(spark, "ingest"))
    return spark.read.parquet(folders["review"])


# ---- sinks and catalog -----------------------------------------------------

def sink_json_array(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write users as JSON array documents twice to one folder (the second
    write replaces the first, so rows are not doubled) and read them back."""
    users = tables.users(spark, base_dir)
    path = scratch_path(spark, "users-json")
    write_json_array(users, path)
    write_json_array(users, path)
    return read_json_array(spark, path, tables.with_line_no(tables.USER_SCHEMA))


def sink_parquet_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processed users written twice to one folder and read back (rows doubled)."""
    processed = user_table(tables.users(spark, base_dir))
    path = scratch_path(spark, "user-processed")
    write_parquet_append(processed, path)
    write_parquet_append(processed, path)
    return spark.read.parquet(path)


def sink_parquet_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """All reviews, then only 5-star reviews, written to one location and read back."""
    r = tables.reviews(spark, base_dir)
    path = scratch_path(spark, "review-processed")
    write_parquet_replace(r, path)
    write_parquet_replace(r.filter(F.col("stars") == 5), path)
    return spark.read.parquet(path)


def ctas_delimited_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create a delimited table of five business columns, then issue the same
    create with fewer rows, which does nothing because the table exists."""
    b = tables.businesses(spark, base_dir).select("business_id", "name", "city", "postal_code",
                                                  "latitude")
    root = scratch_path(spark, "ctas")
    ensure_database(spark, "review_db", f"{root}/review_db.db")
    name = f"review_db.business_text_{root.rsplit('-', 1)[-1]}"
    create_delimited_table_if_absent(spark, name, b, root)
    create_delimited_table_if_absent(spark, name, b.filter(F.col("state") == "AZ"), root)
    return spark.table(name)


def register_parquet_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five business columns as a Parquet folder registered (twice) as a table."""
    b = tables.businesses(spark, base_dir).select("business_id", "name", "city", "stars",
                                                  "line_no")
    root = scratch_path(spark, "register")
    folder = f"{root}/business-processed"
    write_parquet_replace(b, folder)
    ensure_database(spark, "review_db", f"{root}/review_db.db")
    name = register(spark, "review_db", folder)
    register(spark, "review_db", folder)
    return spark.table(name)


# ---- user profiles ---------------------------------------------------------

def user_elite_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (user, elite year)."""
    return profiles.elite_years(tables.users(spark, base_dir))


def friend_influence(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Each user's standing in the friend network; the rounds are stored in a new
    folder ``output``."""
    return influence_of(tables.users(spark, base_dir), output or scratch_path(spark, "friend-influence"))


def adjusted_business_ratings(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Each business's mean rating, corrected for its reviewers' leniency; the
    rounds are stored in a new folder ``output``."""
    return adjusted_ratings(tables.reviews(spark, base_dir), output or scratch_path(spark, "adjusted-ratings"))


def exports_to_json_documents(spark: SparkSession, base_dir: str, output: str | None = None,
                              n: int | None = None) -> DataFrame:
    """Write the export's reviews (or the first ``n``), with their users and
    businesses, as JSON array documents; return what these hold."""
    folders = write_documents(tables.raw_lines(spark, base_dir), output or scratch_path(spark, "documents"), n)
    return document_records(spark, folders)


def local_competition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per open business, the open rivals of its kind within two kilometres."""
    return competition_of(tables.businesses(spark, base_dir))


def friend_key_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, friend keys listed, how many name a user and how many do not."""
    return profiles.friend_key_coverage(tables.users(spark, base_dir))


# ---- DuckDB statements of what jobs return (views reviews, users, businesses,
# raw_lines), used to test them -----------------------------------------------

def _quoted(pattern: str) -> str:
    return pattern.replace("'", "''")


_SCALARS = ("business_id, name, address, city, state, postal_code, latitude, longitude, stars, "
            "review_count, is_open, categories, line_no")
_ATTRS = ", ".join(f"attributes.{a} AS attributes_{a.lower()}" for a in
                   ["Ambience", "GoodForMeal", "Music", "BusinessParking", "BestNights",
                    "DietaryRestrictions", "WiFi", "RestaurantsPriceRange2", "Alcohol",
                    "NoiseLevel", "BikeParking"])
_HOURS = ", ".join(f"hours.{d} AS hours_{d.lower()}" for d in tables.WEEKDAYS)

HEAD_IN_SOURCE_ORDER_SQL = "SELECT * FROM reviews ORDER BY line_no LIMIT 1000"

DISTINCT_KEYS_SQL = """
SELECT DISTINCT 'user' AS key_kind, user_id AS key_value FROM reviews
UNION ALL
SELECT DISTINCT 'business', business_id FROM reviews
"""

FIRST_ROW_PER_USER_SQL = """
SELECT * FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no) = 1
"""

USERS_WITH_REVIEWS_SQL = """
SELECT * FROM users WHERE user_id IN (SELECT user_id FROM reviews WHERE user_id IS NOT NULL)
"""

FIRST_BUSINESS_PER_REVIEWED_KEY_SQL = """
SELECT business_id, name, city, stars, review_count, line_no FROM businesses
WHERE business_id IN (SELECT business_id FROM reviews WHERE business_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no) = 1
"""

LINES_PER_EXPORT_FILE_SQL = """
SELECT file_name, split_part(string_split(file_name, '_')[-1], '.', 1) AS entity,
       count(*) AS n_lines
FROM raw_lines GROUP BY file_name
"""

HOURS_ENTRIES_SQL = "SELECT line_no, e.day, e.value FROM (SELECT line_no, unnest([" + ", ".join(
    f"{{'day': '{d}', 'value': hours.{d}}}" for d in tables.WEEKDAYS) + \
    "]) AS e FROM businesses WHERE hours IS NOT NULL)"

FLAT_BUSINESSES_SQL = f"SELECT {_SCALARS}, {_ATTRS}, {_HOURS} FROM businesses"

LATEST_BUSINESSES_FLAT_SQL = (
    f"SELECT {_SCALARS}, attributes IS NOT NULL AS has_attributes, {_ATTRS}, "
    f"hours IS NOT NULL AS has_hours, {_HOURS} FROM businesses "
    "QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1")

PROCESSED_USERS_SQL = """
SELECT user_id, name AS user_name, review_count AS review_count_of_user, member_since, useful,
       cool, funny, fans, average_stars
FROM users
"""

PROCESSED_USERS_TWICE_SQL = f"{PROCESSED_USERS_SQL} UNION ALL {PROCESSED_USERS_SQL}"

FIVE_STAR_REVIEWS_SQL = "SELECT * FROM reviews WHERE stars = 5"

ALL_USERS_SQL = "SELECT * FROM users"

BUSINESS_TEXT_COLUMNS_SQL = "SELECT business_id, name, city, postal_code, latitude FROM businesses"

BUSINESS_REGISTERED_COLUMNS_SQL = "SELECT business_id, name, city, stars, line_no FROM businesses"

OPEN_SATURDAY_NINE_PM_SQL = """
WITH b AS (
  SELECT business_id, name, hours.Saturday AS v FROM businesses
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no) = 1),
t AS (
  SELECT business_id, name,
    CAST(regexp_extract(v, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 1) AS INTEGER) * 60
    + CAST(regexp_extract(v, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 2) AS INTEGER)
      AS open_minute,
    CAST(regexp_extract(v, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 3) AS INTEGER) * 60
    + CAST(regexp_extract(v, '^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$', 4) AS INTEGER)
      AS close_minute
  FROM b WHERE regexp_full_match(v, '[0-9]{1,2}:[0-9]{1,2}-[0-9]{1,2}:[0-9]{1,2}'))
SELECT * FROM t
WHERE open_minute = close_minute
   OR (open_minute < close_minute AND open_minute <= 1260 AND 1260 < close_minute)
   OR (close_minute < open_minute AND (1260 >= open_minute OR 1260 < close_minute))
"""

_DICT = _quoted(DICT_LITERAL_SQL_PATTERN)
ATTRIBUTE_LITERAL_ERRORS_SQL = "SELECT line_no, business_id, attribute, value FROM (" + \
    " UNION ALL ".join(
        f"SELECT line_no, business_id, '{a}' AS attribute, attributes.{a} AS value "
        f"FROM businesses WHERE attributes IS NOT NULL"
        for a in tables.DICT_ATTRIBUTES) + \
    f") WHERE value IS NOT NULL AND value NOT IN ('None', '{{}}') " \
    f"AND NOT regexp_matches(value, '{_DICT}')"

PROCESSED_BUSINESSES_SQL = f"""
SELECT business_id, name AS business_name, address, city, state, postal_code, latitude,
       longitude, stars AS stars_of_business, review_count AS review_count_of_business,
       is_open, categories, line_no, {_HOURS},
       attributes.WiFi AS attributes_wifi,
       attributes.RestaurantsPriceRange2 AS attributes_restaurantspricerange2,
       attributes.Alcohol AS attributes_alcohol, attributes.NoiseLevel AS attributes_noiselevel,
       attributes.BikeParking AS attributes_bikeparking,
       attributes.DietaryRestrictions AS attributes_dietaryrestrictions,
       CASE WHEN attributes.BestNights IS NOT NULL
             AND attributes.BestNights NOT IN ('None', '{{}}')
             AND regexp_matches(attributes.BestNights, '{_DICT}')
            THEN NULL ELSE attributes.BestNights END AS attributes_bestnights
FROM businesses
"""
