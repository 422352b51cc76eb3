"""Typed loading of raw JSON Lines exports, with malformed lines set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revel.sources.json_lines import coerce_fields, lenient_schema, parse_lines, validate_lines, with_entity
from revel.tables import BUSINESS_SCHEMA, REVIEW_SCHEMA, USER_SCHEMA

# Optional fields that later exports add.
REVIEW_EXTRA = [T.StructField("photo_count", T.LongType())]
INGEST_SCHEMAS = {
    "review": T.StructType(list(REVIEW_SCHEMA.fields) + REVIEW_EXTRA),
    "user": USER_SCHEMA,
    "business": BUSINESS_SCHEMA,
}


def ingest_entity(lines: DataFrame, entity: str, schema: T.StructType | None = None,
                  keep: tuple[str, ...] = ("line_id",)) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) for the export lines of one entity.

    ``lines`` has ``file_name``, ``line_no``, ``body`` and the ``keep``
    columns.  Blank lines are skipped; lines that are not one strict JSON
    object go to the quarantine with their file, line number, body and a
    reason.  Values that do not fit their field's type become null, nested
    fields included, so every other line gives a row.
    """
    schema = schema or INGEST_SCHEMAS[entity]
    mine = with_entity(lines).filter(F.col("entity") == entity).drop("entity")
    quarantine = validate_lines(mine).select(*keep, "file_name", "line_no", "body", "reason")
    parsed = parse_lines(mine, lenient_schema(schema), keep=list(keep))
    return coerce_fields(parsed, schema), quarantine


def ingest_raw_exports(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)
                       ) -> dict[str, tuple[DataFrame, DataFrame]]:
    """``ingest_entity`` for reviews, users and businesses."""
    return {e: ingest_entity(lines, e, keep=keep) for e in INGEST_SCHEMAS}


def store_typed(lines: DataFrame, root: str, keep: tuple[str, ...] = ("line_id",)) -> dict[str, str]:
    """Write the valid lines of every entity, typed, to the new folder
    ``<root>/<entity>``; returns the folders."""
    folders = {}
    for entity in INGEST_SCHEMAS:
        folders[entity] = f"{root.rstrip('/')}/{entity}"
        ingest_entity(lines, entity, keep=keep)[0].write.parquet(folders[entity])
    return folders


def store_ingest(lines: DataFrame, root: str, keep: tuple[str, ...] = ("line_id",)
                 ) -> dict[str, str]:
    """Ingest every entity and write ``<root>/<entity>`` (typed rows) for
    each, and one ``<root>/quarantine`` holding the malformed lines of all
    entities (with ``entity``, file name, line number, body and reason).
    Returns the folder of each table; none may exist before."""
    root = root.rstrip("/")
    folders = store_typed(lines, root, keep)
    tagged = with_entity(lines).filter(F.col("entity").isin(*INGEST_SCHEMAS))
    folders["quarantine"] = f"{root}/quarantine"
    (validate_lines(tagged).select(*keep, "entity", "file_name", "line_no", "body", "reason")
     .write.parquet(folders["quarantine"]))
    return folders
