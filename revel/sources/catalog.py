"""Catalog tables: databases, Parquet folders exposed by name, schema rescans
and comma-delimited text tables created only when absent."""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options under which comma-delimited text round-trips commas, quotes,
# newlines, padding and empty strings; each table adds its null marker.
DELIMITED_OPTIONS = {
    "sep": ",",
    "header": "false",
    # Otherwise the reader guesses it from the data, and a value may hold "\r".
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create ``db`` if it does not exist; an existing one is left alone."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{loc}")


def table_name_for_folder(path: str) -> str:
    """A folder's name with ``-`` turned into ``_``: ``business-processed`` ->
    ``business_processed``."""
    return posixpath.basename(path.rstrip("/")).replace("-", "_")


def register_parquet_table(spark: SparkSession, db: str, path: str,
                           table: str | None = None) -> str:
    """Expose the Parquet folder as ``db.table`` without copying data.

    Registering again refreshes the table (its files may have been replaced)
    and adds columns that the files have gained; it neither fails nor
    duplicates rows.  Returns the qualified name.
    """
    name = f"{db}.{table or table_name_for_folder(path)}"
    register_and_report(spark, name, path)
    return name


def register_and_report(spark: SparkSession, name: str, path: str) -> RescanReport:
    """``register_parquet_table`` that tells which columns are new or missing
    against what the table had before; a new table has no news."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet")
        return RescanReport()
    if table_location(spark, name).rstrip("/") != _qualified(spark, path).rstrip("/"):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
    return rescan_table_schema(spark, name, path, [path])


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds a table's files."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}").collect()
    return next((r["data_type"] for r in rows if r["col_name"] == "Location"), "")


def _qualified(spark: SparkSession, path: str) -> str:
    return path if "://" in path or path.startswith("file:") else f"file:{path}"


@dataclass
class RescanReport:
    added: list[str] = field(default_factory=list)
    missing: list[str] = field(default_factory=list)

    def rows(self, spark: SparkSession, table: str) -> DataFrame:
        """``(table_name, column_name, change)``, the change ``new`` or ``missing``."""
        changes = [(table, c, "new") for c in self.added] + [(table, c, "missing") for c in self.missing]
        return spark.createDataFrame(changes, "table_name string, column_name string, change string")


def rescan_table_schema(spark: SparkSession, table: str, location: str,
                        new_paths: list[str]) -> RescanReport:
    """Bring a registered Parquet table's schema up to date with new files.

    Columns found in the new files and not in the table are added; table
    columns that no new file has are kept (files without them read as null)
    and reported.  A type conflict between files fails in the schema merge.
    """
    reader = spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true")
    merged = reader.parquet(location).schema
    current = spark.table(table).schema
    new_cols = set(reader.parquet(*new_paths).schema.names)
    have = {f.name.lower() for f in current.fields}
    added = [f for f in merged.fields if f.name.lower() not in have]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {_quote(table)} ADD COLUMNS ({cols})")
    spark.catalog.refreshTable(table)
    missing = [f.name for f in current.fields if f.name not in new_cols]
    return RescanReport(added=[f.name for f in added], missing=missing)


def read_table(spark: SparkSession, name: str, database: str | None = None,
               alias: str | None = None) -> DataFrame:
    """A catalog table by name, resolved in ``database`` when given."""
    df = spark.table(f"{database}.{name}" if database else name)
    return df.alias(alias) if alias else df


def delimited_options(table: str) -> dict[str, str]:
    """How the files of a delimited table are written and read.

    A table has a null marker of its own, so that a text such as ``\\N``, which
    many tools write for null, stays a text.
    """
    return DELIMITED_OPTIONS | {"nullValue": "\\N-" + hashlib.sha256(table.encode()).hexdigest()[:16]}


def _without_null_marker(df: DataFrame, marker: str) -> DataFrame:
    """Fail the write where a text is the marker that stands for null."""
    error = F.raise_error(F.lit(f"the text {marker} cannot be told from null in this table"))
    return df.select(*[F.when(F.col(f"`{f.name}`") == marker, error).otherwise(F.col(f"`{f.name}`")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema.fields])


def create_delimited_table_if_absent(spark: SparkSession, table: str, df: DataFrame,
                                     root: str, replace: bool = False) -> bool:
    """Store ``df`` as a comma-delimited text table unless ``table`` exists.

    The data goes to a fresh folder under ``root``, and the table enters
    the catalog only after every file is written, so a run stopped
    part-way leaves no table behind and a later run writes it anew.  With
    ``replace`` an existing table is pointed at the new folder instead of
    being kept.  Returns True when this call wrote the table.
    """
    exists = spark.catalog.tableExists(table)
    if exists and not replace:
        return False
    options = delimited_options(table)
    df = _without_null_marker(df, options["nullValue"])
    location = f"{root.rstrip('/')}/{table.split('.')[-1]}-{uuid.uuid4().hex[:12]}"
    if exists:
        df.write.format("csv").options(**options).save(location)
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
        return True
    (df.write.format("csv").options(**options).option("path", location)
       .mode("ignore").saveAsTable(table))
    return True
