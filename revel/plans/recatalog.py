"""The processing jobs run again on a newer delivery, under the same names."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revel.functions.sentiment import Model, lexicon_model
from revel.plans.business import process_business
from revel.plans.pipeline import FOLDERS
from revel.plans.review import process_review
from revel.plans.user import process_user
from revel.sources.catalog import ensure_database, register_and_report, table_name_for_folder
from revel.sources.parquet import write_parquet_replace

TABLE_NAMES = {entity: table_name_for_folder(folder) for entity, folder in FOLDERS.items()}


def recatalog_processed_tables(spark: SparkSession, reviews: DataFrame, users: DataFrame, businesses: DataFrame,
                               folder: str, database: str, names: Mapping[str, str] = TABLE_NAMES,
                               model_factory: Callable[[], Model] = lexicon_model) -> DataFrame:
    """Process a delivery, replace the stored tables with it and return how
    their columns changed: ``table_name``, ``column_name`` and ``change``.

    Columns that the delivery adds are ``new``.  Those it lacks are ``missing``;
    the tables keep them and show null.  The report is also written to
    ``column-changes``.  ``names`` gives the tables of ``business``, ``user`` and
    ``review``; all data lies in ``folder``.
    """
    ensure_database(spark, database, f"{folder.rstrip('/')}/{database}.db")
    processed = {"business": process_business(businesses), "user": process_user(users),
                 "review": process_review(reviews, model_factory)}
    changes = None
    for entity, rows in processed.items():
        path = f"{folder.rstrip('/')}/{FOLDERS[entity]}"
        write_parquet_replace(rows, path)
        found = register_and_report(spark, f"{database}.{names[entity]}", path).rows(spark, names[entity])
        changes = found if changes is None else changes.union(found)
    write_parquet_replace(changes, f"{folder.rstrip('/')}/column-changes")
    return changes


def column_fill(spark: SparkSession, database: str, names: Iterable[str] = tuple(TABLE_NAMES.values())) -> DataFrame:
    """What the catalogue shows: per table and column its type, the table's rows
    and how many have a value."""
    parts = []
    for name in names:
        table = spark.table(f"{database}.{name}")
        quoted = {f.name: F.col("`" + f.name.replace("`", "``") + "`") for f in table.schema.fields}
        filled = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                    F.count(quoted[f.name]).alias("n_filled")) for f in table.schema.fields])
        parts.append(table.agg(F.count("*").alias("n_rows"), filled.alias("columns"))
                     .select(F.lit(name).alias("table_name"), "n_rows", F.inline("columns")))
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.select("table_name", "column_name", "data_type", "n_rows", "n_filled")
