"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in text hashed for a NULL part of a composite key.
NULL_SENTINEL = "_cartwheel_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the columns as text, joined by '-'.

    A single column hashes its own decimal text, so ``surrogate_key('id')`` is
    ``md5(cast(id as string))``. NULL parts hash as a fixed sentinel.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_SENTINEL)) for c in cols]
    if len(parts) == 1:
        return F.md5(parts[0])
    return F.md5(F.concat_ws("-", *parts))
