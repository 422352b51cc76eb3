"""Processed business table and the attribute-literal jobs around it.

Five attributes (``DICT_ATTRIBUTES``) hold Python dict literals.  They are
parsed by the safe grammar of ``revel.functions.literals`` into
``(flag, value)`` entries, never evaluated.  The set of flags found in the
data fixes the flat output schema: one boolean column
``attributes_<attribute>_<flag>`` per flag.  Finding the flags is one
distributed pass that returns only the distinct names to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revel.functions.literals import (is_literal_error, literal_keys, literal_words,
                                      word_to_boolean)
from revel.operators.columns import rename_fields
from revel.tables import DICT_ATTRIBUTES, WEEKDAYS

BUSINESS_RENAMES = {"name": "business_name", "review_count": "review_count_of_business",
                    "stars": "stars_of_business"}
# Scalar attributes, kept verbatim, in output order.
VERBATIM_ATTRIBUTES = ["WiFi", "RestaurantsPriceRange2", "Alcohol", "NoiseLevel", "BikeParking",
                       "DietaryRestrictions"]
# The one dict attribute whose unparsed text is kept as a column.
RESIDUAL_ATTRIBUTE = "BestNights"
BUSINESS_COLUMNS = [
    "business_id", "business_name", "address", "city", "state", "postal_code", "latitude",
    "longitude", "stars_of_business", "review_count_of_business", "is_open", "categories",
    "line_no",
    *[f"hours_{d.lower()}" for d in WEEKDAYS],
    *[f"attributes_{a.lower()}" for a in VERBATIM_ATTRIBUTES],
    f"attributes_{RESIDUAL_ATTRIBUTE.lower()}",
]


def _struct_fields(df: DataFrame, name: str) -> list[str]:
    if name not in df.columns:
        return []
    dtype = df.schema[name].dataType
    return dtype.fieldNames() if isinstance(dtype, T.StructType) else []


def _dict_attributes(df: DataFrame, attributes: Iterable[str] = DICT_ATTRIBUTES) -> list[str]:
    present = set(_struct_fields(df, "attributes"))
    return [a for a in attributes if a in present]


def attribute_entries(df: DataFrame, keep: Iterable[str]) -> DataFrame:
    """One row per parsed ``(attribute, flag, value)`` of each business row.

    Values outside the grammar, sentinels and nulls give no rows; of a
    repeated key only the last occurrence gives a row.  Built-in array
    functions only, so the plan stays in generated code.
    """
    keep = list(keep)
    per_attr = F.array(*[
        F.struct(F.lit(a).alias("attribute"),
                 literal_keys(F.col("attributes")[a]).alias("keys"),
                 literal_words(F.col("attributes")[a]).alias("words"))
        for a in _dict_attributes(df)])
    pairs = (df.select(*keep, F.explode(per_attr).alias("_a"))
             .select(*keep, F.col("_a.attribute").alias("attribute"),
                     F.col("_a.keys").alias("_keys"),
                     F.posexplode(F.arrays_zip(F.col("_a.keys").alias("k"),
                                               F.col("_a.words").alias("w")))
                     .alias("_pos", "_e")))
    last = F.array_position(F.reverse("_keys"), F.col("_e.k")) == F.size("_keys") - F.col("_pos")
    return pairs.filter(last).select(*keep, "attribute", F.col("_e.k").alias("flag"),
                                     word_to_boolean(F.col("_e.w")).alias("value"))


def attribute_literal_errors(df: DataFrame, keep: Iterable[str] = ("line_no", "business_id")
                             ) -> DataFrame:
    """Dict-attribute values that are present, not a sentinel, and fail the grammar."""
    keep = list(keep)
    per_attr = F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col("attributes")[a].alias("value"))
        for a in _dict_attributes(df)])
    return (df.select(*keep, F.explode(per_attr).alias("_a"))
              .select(*keep, "_a.attribute", "_a.value")
              .filter(is_literal_error(F.col("value"))))


def attribute_key_counts(df: DataFrame) -> DataFrame:
    """Rows whose parsed attribute contains each flag, per ``(attribute, flag)``."""
    return (attribute_entries(df, [])
            .groupBy("attribute", "flag").agg(F.count(F.lit(1)).alias("n_rows")))


def discover_flag_keys(df: DataFrame) -> dict[str, list[str]]:
    """Sorted distinct flags per dict attribute.

    Only the distinct names reach the driver, as they become columns.
    """
    found: dict[str, list[str]] = {a: [] for a in _dict_attributes(df)}
    for r in attribute_entries(df, []).select("attribute", "flag").distinct().collect():
        found[r["attribute"]].append(r["flag"])
    for flags in found.values():
        flags.sort()
    return found


def _flag_names(attribute: str, flags: list[str]) -> list[tuple[str, str]]:
    """Column names for flags, made unique when two flags differ only in case."""
    taken: set[str] = set()
    out = []
    for f in flags:
        exact = name = flag_column(attribute, f)
        n = 1
        while name.lower() in taken:
            n += 1
            name = f"{exact}_{n}"
        taken.add(name.lower())
        out.append((f, name))
    return out


def flag_column(attribute: str, flag: str) -> str:
    return f"attributes_{attribute.lower()}_{flag}"


def stored_flags(processed: DataFrame, flag_keys: dict[str, list[str]],
                 keep: Iterable[str] = ("line_no",)) -> DataFrame:
    """``(flag_column, value)`` for every row and flag column of a processed
    business table.  Flags that differ only in case are told apart here,
    although their stored columns need a number at the end."""
    keep = list(keep)
    flags = [F.struct(F.lit(flag_column(a, flag)).alias("flag_column"),
                      F.col("`" + name.replace("`", "``") + "`").alias("value"))
             for a, keys in flag_keys.items() for flag, name in _flag_names(a, keys)]
    entries = F.array(*flags).cast("array<struct<flag_column:string,value:boolean>>")
    return processed.select(*keep, F.inline(entries))


def process_business(df: DataFrame, flag_keys: dict[str, list[str]] | None = None,
                     with_flags: bool = True) -> DataFrame:
    """Flat, typed business table.

    Renames ``name``, ``review_count`` and ``stars``; lifts each weekday of
    ``hours`` and each scalar attribute to ``hours_<day>`` /
    ``attributes_<attr>`` (verbatim strings); keeps ``BestNights`` text in
    ``attributes_bestnights`` only where it did not parse; and adds one
    boolean column per parsed flag.  ``flag_keys`` skips the discovery pass;
    ``with_flags=False`` leaves the flag columns out (and skips it too).
    One row per input row.
    """
    if not with_flags:
        flag_keys = {}
    elif flag_keys is None:
        flag_keys = discover_flag_keys(df)
    renamed = rename_fields(df, {k: v for k, v in BUSINESS_RENAMES.items() if k in df.columns})
    attrs = F.col("attributes")
    dict_attrs = _dict_attributes(df)
    # Each literal is matched once; flags are then looked up in the arrays.
    parsed = renamed.select("*", *[literal_keys(attrs[a]).alias(f"_k_{a}") for a in dict_attrs],
                            *[literal_words(attrs[a]).alias(f"_w_{a}") for a in dict_attrs])
    cols = [F.col(f"`{f.name}`") for f in renamed.schema.fields
            if not isinstance(f.dataType, T.StructType)]
    hours = F.col("hours")
    cols += [hours[d].alias(f"hours_{d.lower()}") for d in _struct_fields(df, "hours")]
    present = set(_struct_fields(df, "attributes"))
    cols += [attrs[a].alias(f"attributes_{a.lower()}") for a in VERBATIM_ATTRIBUTES
             if a in present]
    if RESIDUAL_ATTRIBUTE in present:
        cols.append(F.when(F.col(f"_k_{RESIDUAL_ATTRIBUTE}").isNull(), attrs[RESIDUAL_ATTRIBUTE])
                    .alias(f"attributes_{RESIDUAL_ATTRIBUTE.lower()}"))
    for a in dict_attrs:
        for flag, name in _flag_names(a, flag_keys.get(a, [])):
            cols.append(F.expr(_flag_sql(a, flag, name)))
    return parsed.select(*cols)


def _flag_sql(attribute: str, flag: str, name: str) -> str:
    """The value of ``flag``'s last occurrence in the attribute's parsed arrays,
    as one SQL expression (one call to build, however many flags there are)."""
    literal = "'" + flag.replace("\\", "\\\\").replace("'", "\\'") + "'"
    pos = f"array_position(reverse(`_k_{attribute}`), {literal})"
    word = f"element_at(reverse(`_w_{attribute}`), CAST({pos} AS INT))"
    alias = name.replace("`", "``")
    return (f"CASE WHEN {pos} > 0 THEN (CASE {word} WHEN 'True' THEN true "
            f"WHEN 'False' THEN false END) END AS `{alias}`")
