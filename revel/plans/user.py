"""Processed user table: the nine columns the analysis needs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revel.operators.columns import rename_fields, select_fields

USER_COLUMNS = ["user_id", "name", "review_count", "member_since", "useful", "cool", "funny",
                "fans", "average_stars"]
USER_RENAMES = {"name": "user_name", "review_count": "review_count_of_user"}


def process_user(users: DataFrame) -> DataFrame:
    """Keep nine columns and give name and review count unambiguous names.

    Rows pass through as they are: re-sent users are not de-duplicated.
    """
    return rename_fields(select_fields(users, USER_COLUMNS), USER_RENAMES)
