"""Folds and bounded training samples, chosen by document id and so repeatable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents of one fold: crc32 of the id's text, modulo the number of folds."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(rows: DataFrame, size: int, id_column: str = "doc_id") -> DataFrame:
    """At most ``size`` ids of ``rows``, spread evenly by the hash of the id. Small enough to broadcast."""
    return rows.orderBy(F.xxhash64(id_column), id_column).limit(size)
