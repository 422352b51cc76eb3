"""Strict parsing of the date strings found in review exports.

Three spellings are accepted, each with ASCII digits and no surrounding
white space: ``YYYY-MM-DD HH:MM:SS``, ``YYYY-MM-DDTHH:MM:SS`` and
``YYYY-MM-DD`` (midnight).  A string that has the right shape but names no
real calendar time (``2021-02-30``) is unparsed.  Parsing builds the value
from its parts with ``try_make_timestamp_ntz``, so the result does not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:([ T])([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """``timestamp_ntz`` for the three accepted spellings, null otherwise.

    One pattern test and one split per value; the parts go to
    ``try_make_timestamp_ntz``, which rejects days that do not exist.
    """
    s = _col(c)
    parts = F.split(s, "[-: T]")

    def part(i, default=None):
        p = F.try_element_at(parts, F.lit(i)).try_cast("int")
        return p if default is None else F.coalesce(p, F.lit(default))

    # make_timestamp_ntz would turn second 60 into the next minute and accept
    # year 0; neither is a real calendar time here.
    return F.when(
        s.rlike(DATE_PATTERN) & (part(6, 0) < 60) & (part(1) >= 1),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4, 0), part(5, 0),
                                 part(6, 0).cast("decimal(16,6)")),
    )


def date_format_class(c) -> Column:
    """'null', 'datetime', 'iso_t', 'date_only' or 'other' for a date string."""
    s = _col(c)
    parsed = parse_timestamp(s)
    sep = F.substring(s, 11, 1)
    return (F.when(s.isNull(), "null")
            .when(parsed.isNull(), "other")
            .when(sep == " ", "datetime")
            .when(sep == "T", "iso_t")
            .otherwise("date_only"))


def month_start(ts) -> Column:
    """First day of the month, midnight, as ``timestamp_ntz`` (no time zone
    is involved, so no session setting can shift it)."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.lit(1), F.lit(0), F.lit(0),
                                F.lit(0))
