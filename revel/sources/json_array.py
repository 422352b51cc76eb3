"""JSON array documents: each file is one ``[...]`` array of objects.

Writing serialises every row to JSON on the JVM (``to_json`` keeping null
fields and nesting) and frames each partition as one array document in a
streaming per-partition pass, so no row group is ever collected in one
place.  Reading uses Spark's multi-line JSON reader; every document is
read by one task, and documents are as large as a write partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _frame(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    first = True
    for batch in batches:
        docs = batch["j"]
        if docs.empty:
            continue
        prefix = pd.Series(",\n", index=docs.index)
        if first:
            prefix.iloc[0] = "[\n"
            first = False
        yield pd.DataFrame({"value": prefix + docs})
    yield pd.DataFrame({"value": ["[]" if first else "\n]"]})


def write_json_array(df: DataFrame, path: str, mode: str = "overwrite",
                     documents: int | None = None) -> None:
    """Write ``df`` as JSON array documents under ``path``.

    Every object names every column (null written as ``null``).  One
    document per partition, or ``documents`` of them; an empty input writes
    one ``[]`` document.  The default mode replaces an earlier write.
    """
    rows = df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                               {"ignoreNullFields": "false"}).alias("j"))
    if documents:
        rows = rows.repartition(documents)
    if not rows.take(1):
        spark = df.sparkSession
        framed = spark.createDataFrame([("[]",)], "value string").coalesce(1)
    else:
        framed = rows.mapInPandas(_frame, "value string")
    framed.write.mode(mode).option("lineSep", "\n").text(path)


def write_json_elements(objects: DataFrame, path: str) -> None:
    """Write a column of JSON texts, none with a line break, as array documents in
    place of earlier ones.  Every element stands on a line of its own."""
    framed = objects.select(F.col(objects.columns[0]).alias("j")).mapInPandas(_frame, "value string")
    framed.write.mode("overwrite").option("lineSep", "\n").text(path)


def read_json_elements(spark: SparkSession, path: str) -> DataFrame:
    """The texts of the elements, as ``json``, of documents that have one on each
    line, as written here.  Unlike other documents these can be split over tasks."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.filter(~F.col("value").isin("[", ",", "]", "[]", "")).withColumnRenamed("value", "json")


def read_json_array(spark: SparkSession, path, schema: T.StructType | None = None) -> DataFrame:
    """One row per element of the top-level arrays in the documents under ``path``.
    A broken document, or a value that does not fit ``schema``, is an error."""
    reader = (spark.read.option("multiLine", "true").option("recursiveFileLookup", "true")
              .option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_json_coerced(spark: SparkSession, path, schema: T.StructType,
                      casts: Mapping[str, T.DataType | Callable[[Column], Column]],
                      multi_line: bool = True) -> DataFrame:
    """Read JSON documents with ``schema``, then apply an explicit cast map.

    Each entry of ``casts`` is a Spark type (``try_cast``) or a function of
    the column; other columns keep their declared types, so keys and text
    stay strings and whole-valued numbers keep their type.
    """
    reader = spark.read.schema(schema).option("multiLine", str(multi_line).lower())
    df = reader.option("recursiveFileLookup", "true").option("mode", "FAILFAST").json(path)
    cols = []
    for c in df.columns:
        cast = casts.get(c)
        if cast is None:
            cols.append(F.col(c))
        elif isinstance(cast, T.DataType):
            cols.append(F.col(c).try_cast(cast).alias(c))
        else:
            cols.append(cast(F.col(c)).alias(c))
    return df.select(*cols)
