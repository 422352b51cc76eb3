"""JSON array documents made from raw export lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revel.operators.keys import first_row_per_key, semi_join_keys
from revel.operators.sampling import head_in_source_order
from revel.sources.json_array import read_json_elements, write_json_elements
from revel.sources.json_lines import parse_lines, strip_bom, validate_lines, with_entity

KEYS = {"review": "review_id", "user": "user_id", "business": "business_id"}


def text_fields(json: str, *names: str) -> list[Column]:
    """Top-level fields of a JSON object that are strings; other values give null.
    Of a repeated name the last value counts."""
    parsed = F.from_json(json, T.StructType([T.StructField(n, T.VariantType()) for n in names]))
    return [F.when(F.schema_of_variant(parsed[n]) == "STRING", F.variant_get(parsed[n], "$", "string")).alias(n) for n in names]


def exports_to_json_documents(lines: DataFrame, root: str, n: int | None = None) -> dict[str, str]:
    """Write the reviews of an export, and the users and businesses they name, as
    JSON array documents; returns the folder of each entity and of ``quarantine``.

    ``lines`` has ``line_id``, ``file_name``, ``line_no`` and ``body``.  Objects
    are written as they came: null fields stay null and absent ones absent.  With
    ``n`` only the first ``n`` reviews by ``line_id`` are taken.  Each key gets its
    earliest valid line; unknown keys find nothing.  Lines that are not one JSON
    object are quarantined and blank ones skipped.  Folders of an earlier run
    under ``root`` are replaced.
    """
    spark, root = lines.sparkSession, root.rstrip("/")
    folders = {entity: f"{root}/{entity}-documents" for entity in KEYS} | {"quarantine": f"{root}/quarantine"}
    tagged = with_entity(lines).filter(F.col("entity").isin(*KEYS))
    (validate_lines(tagged).select("entity", "file_name", "line_no", "body", "reason")
     .write.mode("overwrite").parquet(folders["quarantine"]))

    # Line breaks can only stand between the fields of a valid object.
    whole = F.trim(F.regexp_replace(strip_bom("body"), r"[\r\n]+", " "))
    valid = parse_lines(tagged.withColumn("json", whole), T.StructType([]), keep=["entity", "line_id", "json"])
    reviews = valid.filter("entity = 'review'")
    write_json_elements((reviews if n is None else head_in_source_order(reviews, n, "line_id")).select("json"), folders["review"])
    named = read_json_elements(spark, folders["review"]).select(*text_fields("json", "user_id", "business_id"))
    for entity in ("user", "business"):
        key = KEYS[entity]
        records = valid.filter(F.col("entity") == entity).select("line_id", "json", *text_fields("json", key))
        found = first_row_per_key(semi_join_keys(records, named, key), key, "line_id")
        write_json_elements(found.select("json"), folders[entity])
    return folders


def document_records(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Read such documents back: per object its ``entity``, ``record_key``,
    ``content`` (a review's text, else the name) and ``n_fields``."""
    parts = []
    for entity, key in KEYS.items():
        record_key, content = text_fields("json", key, "text" if entity == "review" else "name")
        parts.append(read_json_elements(spark, folders[entity]).select(
            F.lit(entity).alias("entity"), record_key.alias("record_key"), content.alias("content"),
            F.size(F.array_distinct(F.json_object_keys("json"))).cast("long").alias("n_fields")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
