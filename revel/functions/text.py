"""Text keys used for grouping and provenance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def city_key(c) -> Column:
    """City name with surrounding white space removed and lower-cased."""
    return F.lower(strip_space(c))


def entity_from_file_name(c) -> Column:
    """The part of a file name after its last ``_`` and before the next ``.``.

    ``export_p03_f001_review.json`` gives ``review``; with no ``.`` after the
    last ``_`` the rest of the name is taken.
    """
    return F.substring_index(F.substring_index(_col(c), "_", -1), ".", 1)


def split_list(c, sep: str = ",") -> Column:
    """Split a delimited list, trim each piece, drop empty pieces and repeats."""
    pieces = F.transform(F.split(_col(c), sep), lambda p: strip_space(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != ""))
