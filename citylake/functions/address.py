"""Postal addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_zip(address, state: str = "CA") -> Column:
    """First five digits that follow ``<state>`` and one white-space character
    anywhere in the address (Unicode-aware); NULL when there is none."""
    a = F.col(address) if isinstance(address, str) else address
    return F.nullif(F.regexp_extract(a, rf"(?U){state}\s(\d{{5}})", 1), F.lit(""))


def format_address(number: Column, street: Column, city: Column, state: Column, zip_: Column) -> Column:
    """``<no> <street>, <city>, <state> <zip>, USA``; without `` <zip>`` when the
    postal code is unknown."""
    return F.concat(
        number.cast("string"), F.lit(" "), street, F.lit(", "), city, F.lit(", "), state,
        F.coalesce(F.concat(F.lit(" "), zip_), F.lit("")), F.lit(", USA"),
    )
