"""Jobs that start from raw JSON Lines exports: what the files hold, and the
wide review table made straight from them."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revel.functions.sentiment import Model, lexicon_model
from revel.operators.keys import first_row_per_key
from revel.plans.ingest import store_ingest
from revel.plans.pipeline import FlowResult, end_to_end
from revel.sources.json_lines import parse_lines, strip_bom, with_entity

_JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object",
               list: "array", type(None): "null"}


def _fields(record: dict) -> set[tuple[str, str]]:
    """The distinct (path, JSON type) pairs of an object, nested objects entered."""
    found = set()
    open_objects = [("", record)]
    while open_objects:
        prefix, fields = open_objects.pop()
        for name, value in fields.items():
            found.add((prefix + name, _JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                open_objects.append((f"{prefix}{name}.", value))
    return found


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lines and line ids per entity, path and type of each batch; a null path
    counts the records themselves."""
    for batch in batches:
        counts: dict[tuple, list[int]] = {}
        for entity, line_id, body in zip(batch["entity"], batch["line_id"], batch["body"]):
            # Only types matter here, so numbers of any length are read as 0.
            record = json.loads(body, parse_int=lambda _: 0, parse_float=lambda _: 0.0)
            for path, kind in [(None, None), *_fields(record)]:
                if path is not None:
                    path = path.encode("utf-8", "replace").decode()
                seen = counts.setdefault((entity, path, kind), [0, line_id, line_id])
                seen[0] += 1
                seen[1], seen[2] = min(seen[1], line_id), max(seen[2], line_id)
        yield pd.DataFrame([(*k, *v) for k, v in counts.items()],
                           columns=["entity", "path", "json_type", "n", "low", "high"])


def _paths_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The distinct field paths of each file in a batch."""
    for batch in batches:
        found = set()
        for file_name, body in zip(batch["file_name"], batch["body"]):
            record = json.loads(body, parse_int=lambda _: 0, parse_float=lambda _: 0.0)
            found.update((file_name, path.encode("utf-8", "replace").decode()) for path, _ in _fields(record))
        yield pd.DataFrame(list(found), columns=["file_name", "path"])


def schema_change_log(lines: DataFrame) -> DataFrame:
    """Where fields appear in an entity's export files, vanish or come back.

    Files follow each other by their smallest ``line_id``.  A file has a field if
    any of its valid lines does, with a value or null; paths are those of
    ``export_schema_profile``.  One row per file and path: ``entity``,
    ``file_name``, ``path``, ``change`` (``new``, ``missing`` or ``back``) and
    ``previous_file``.
    """
    tagged = with_entity(lines).withColumn("text", strip_bom("body"))
    in_order = Window.partitionBy("entity").orderBy("first_line", "file_name")
    files = (tagged.groupBy("entity", "file_name").agg(F.min("line_id").alias("first_line"))
             .select("entity", "file_name", F.row_number().over(in_order).alias("number"),
                     F.lag("file_name").over(in_order).alias("previous_file"),
                     F.count("*").over(Window.partitionBy("entity")).alias("n_files")))
    valid = parse_lines(tagged, T.StructType([]), keep=["file_name", "text"]).withColumnRenamed("text", "body")
    held = valid.mapInPandas(_paths_of_files, "file_name string, path string").distinct().join(files, "file_name")
    by_path = Window.partitionBy("entity", "path").orderBy("number")
    number, before, after = F.col("number"), F.lag("number").over(by_path), F.lead("number").over(by_path)
    begins = F.when(before.isNull(), "new").when(before < number - 1, "back")
    ends = F.when(F.coalesce(after, F.col("n_files") + 1) > number + 1, "missing")
    changes = (held.select("entity", "path", F.array(F.struct(number.alias("number"), begins.alias("change")),
                                                     F.struct((number + 1).alias("number"), ends.alias("change"))).alias("changes"))
               .select("entity", "path", F.inline("changes")).filter("change IS NOT NULL"))
    return changes.join(files, ["entity", "number"]).select("entity", "file_name", "path", "change", "previous_file")


def export_schema_profile(lines: DataFrame) -> DataFrame:
    """Which fields and JSON types the export lines of each entity hold.

    One row per entity, dotted ``path`` and ``json_type``, with the lines that
    hold it, the smallest and largest ``line_id`` among them and all valid lines of
    the entity.  Blank lines and lines that are not one strict JSON object are
    left out.  Objects are entered at any depth, arrays are not.

    Fields are counted inside each batch first, so the shuffle carries one row
    per field and batch, however many lines there are.
    """
    tagged = with_entity(lines).withColumn("text", strip_bom("body"))
    valid = (parse_lines(tagged, T.StructType([]), keep=["entity", "line_id", "text"])
             .withColumnRenamed("text", "body"))
    counted = valid.mapInPandas(_count_fields, "entity string, path string, json_type string, "
                                               "n bigint, low bigint, high bigint")
    totals = counted.groupBy("entity", "path", "json_type").agg(
        F.sum("n").alias("n_lines"), F.min("low").alias("first_line_id"),
        F.max("high").alias("last_line_id"))
    # The row without a path holds the entity's records.
    records = F.max(F.when(F.col("path").isNull(), F.col("n_lines")))
    per_entity = F.broadcast(totals.groupBy(F.col("entity").alias("_entity"))
                             .agg(records.alias("n_records")))
    return (totals.filter(F.col("path").isNotNull())
            .join(per_entity, F.col("entity").eqNullSafe(F.col("_entity"))).drop("_entity"))


def exports_to_wide_table(spark: SparkSession, lines: DataFrame, root: str,
                          database: str = "review_db", wide_table: str = "review_wide",
                          model_factory: Callable[[], Model] = lexicon_model) -> FlowResult:
    """Ingest raw export lines and store the wide review table made from them.

    Each run writes a new folder under ``root``: the typed entities, the
    ``quarantine`` of malformed lines, the processed Parquet tables and the
    comma-delimited wide table.  The tables keep their names in ``database`` and
    are pointed at the newest run; folders of earlier runs are left in place.
    A user or business delivered more than once counts with its earliest line,
    so no review line is repeated.
    """
    run = f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    folders = store_ingest(lines, f"{run}/ingested")
    users = first_row_per_key(spark.read.parquet(folders["user"]), "user_id", "line_id")
    businesses = first_row_per_key(spark.read.parquet(folders["business"]), "business_id", "line_id")
    return end_to_end(spark, spark.read.parquet(folders["review"]), users, businesses, run,
                      database=database, wide_table=wide_table, model_factory=model_factory,
                      replace=True)
