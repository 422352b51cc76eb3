"""The end-to-end flow: raw entity tables to a stored comma-delimited wide table.

1. Process businesses, users and reviews and write each as a Parquet
   folder (``business-processed``, ``user-processed``,
   ``review-processed``), replacing what an earlier attempt wrote.
2. Create the database if absent and register each folder as a table
   named after it, ``-`` turned into ``_``.
3. Join the registered tables into the wide review table and store it as a
   comma-delimited text table, created only if no table of that name
   exists.

Every stage raises on failure.  A rerun after a stop at any point gives the
same stored tables as one clean run: processed folders are overwritten,
registration is idempotent, and the wide table enters the catalog only
once all of its files are written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from revel.functions.sentiment import Model, lexicon_model
from revel.plans.business import process_business
from revel.plans.review import process_review
from revel.plans.sample import referential_sample
from revel.plans.user import process_user
from revel.plans.wide import review_wide_table
from revel.sources.catalog import (create_delimited_table_if_absent, ensure_database,
                                   register_parquet_table)
from revel.sources.parquet import write_parquet_replace

FOLDERS = {"business": "business-processed", "user": "user-processed",
           "review": "review-processed"}


@dataclass
class FlowResult:
    wide_table: str
    tables: dict[str, str]
    created: bool


def end_to_end(spark: SparkSession, reviews: DataFrame, users: DataFrame,
               businesses: DataFrame, root: str, database: str = "review_db",
               wide_table: str = "review_wide",
               model_factory: Callable[[], Model] = lexicon_model,
               on_stage: Callable[[str], None] | None = None,
               sample: int | None = None, replace: bool = False) -> FlowResult:
    """Run the whole flow under ``root``; return the stored table's name.

    ``on_stage`` is called after each stage with its name, so a caller can
    log progress or stop the flow.  With ``sample`` the flow runs on the
    referential sample of that many reviews (``revel.plans.sample``): the
    first reviews in file order and the users and businesses they name.
    ``replace`` points an existing wide table at the new result instead of
    keeping it.
    """
    def done(stage: str) -> None:
        if on_stage is not None:
            on_stage(stage)

    root = root.rstrip("/")
    if sample is not None:
        picked = referential_sample(reviews, users, businesses, sample)
        reviews, users, businesses = picked.reviews, picked.users, picked.businesses
    processed = {
        "business": process_business(businesses),
        "user": process_user(users),
        "review": process_review(reviews, model_factory),
    }
    for entity, df in processed.items():
        write_parquet_replace(df, f"{root}/{FOLDERS[entity]}")
        done(f"write:{entity}")
    ensure_database(spark, database, f"{root}/{database}.db")
    tables = {e: register_parquet_table(spark, database, f"{root}/{FOLDERS[e]}")
              for e in FOLDERS}
    done("register")
    wide = review_wide_table(spark.table(tables["review"]), spark.table(tables["user"]),
                             spark.table(tables["business"]))
    name = f"{database}.{wide_table}"
    created = create_delimited_table_if_absent(spark, name, wide, f"{root}/tables", replace)
    done("store")
    return FlowResult(wide_table=name, tables=tables, created=created)
