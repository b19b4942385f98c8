"""Text normalisation used by the staging models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean(col: str | Column) -> Column:
    """Strip leading and trailing spaces (U+0020 only; tabs are kept)."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def title_case(col: str | Column) -> Column:
    """Each space-separated word: first character upper case, the rest lower case."""
    return F.initcap(clean(col))


def join_names(first: Column, last: Column) -> Column:
    """First and last name joined by one space, skipping a NULL part; NULL if both are."""
    return F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", first, last)
    )
