"""Shared row selections used by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revel.operators.keys import first_row_per_key

VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def valid_stars(c="stars") -> Column:
    """True for a whole-number rating from 1 to 5."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.isin(*VALID_STARS), F.lit(False))


def rating_or_null(c="stars") -> Column:
    """The rating where valid, else null (so means ignore it)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(valid_stars(col), col)


def first_reviews(reviews: DataFrame) -> DataFrame:
    """Each review once: the copy with the smallest ``line_no``."""
    return first_row_per_key(reviews, "review_id")


def first_businesses(businesses: DataFrame) -> DataFrame:
    return first_row_per_key(businesses, "business_id")


def first_users(users: DataFrame) -> DataFrame:
    return first_row_per_key(users, "user_id")
