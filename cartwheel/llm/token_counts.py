"""Running totals of documents and tokens by source, language and tokenizer version.

The totals are kept up to date from signed changes, without recounting: an
inserted document adds its tokens, a deleted one takes them away, and a revised
count adds the difference. A batch of changes is summed and written under its
own name; a batch that is committed again changes nothing, and an attempt that
broke off doesn't count.

Null sources and languages are groups of their own. A null text has no tokens.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.packing import VOCABULARY, tokenizer

GROUP = ["source", "lang", "tokenizer"]


def token_count(text: Column, tokenizer_dir: str | None = None) -> Column:
    """How many tokens each text has."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = tokenizer(vocabulary)
        for texts in batches:
            yield texts.map(lambda text: len(encode(text)) if isinstance(text, str) else 0).astype("int64")

    return count(text)


def insertions(
    docs: DataFrame,
    text_column: str = "text",
    source_column: str = "source",
    lang_column: str = "lang",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """The changes that add every document."""
    return docs.select(
        F.lit("insert").alias("change"),
        F.col(source_column).alias("source"),
        F.col(lang_column).alias("lang"),
        F.lit(VOCABULARY.split(".")[0]).alias("tokenizer"),
        token_count(F.col(text_column), tokenizer_dir).alias("tokens"),
        F.lit(None).cast("long").alias("previous_tokens"),
    )


def signed_totals(changes: DataFrame) -> DataFrame:
    """What a batch of changes adds to each group's totals.

    ``change`` is ``insert``, ``delete`` or ``revise``; a revision needs
    ``previous_tokens``. Other changes fail the job.
    """
    tokens, previous = (F.coalesce(F.col(c), F.lit(0)) for c in ("tokens", "previous_tokens"))
    unknown = F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null"))))
    signed = changes.select(
        *GROUP,
        F.when(F.col("change") == "insert", 1)
        .when(F.col("change") == "delete", -1)
        .when(F.col("change") == "revise", 0)
        .otherwise(unknown.cast("int"))
        .alias("documents"),
        F.when(F.col("change") == "delete", -tokens)
        .when(F.col("change") == "revise", tokens - previous)
        .otherwise(tokens)
        .alias("tokens"),
    )
    return signed.groupBy(*GROUP).agg(
        F.sum("documents").cast("long").alias("documents"), F.sum("tokens").cast("long").alias("tokens")
    )


class TokenTotals:
    """The totals kept in one folder of any file system that Spark writes to."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def _committed(self) -> dict[str, str]:
        """The folder that counts for each committed batch: its first finished attempt by name."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/*/*/_SUCCESS")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
        attempts = sorted(status.getPath().getParent().toString() for status in found)
        return {attempt.rsplit("/", 2)[1]: attempt for attempt in reversed(attempts)}

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes. False if a batch of this name was added before."""
        if not batch or "/" in batch or batch.startswith(("_", ".")):
            raise ValueError(f"not a name for a batch: {batch!r}")
        if batch in self._committed():
            return False
        signed_totals(changes).coalesce(1).write.parquet(f"{self.folder}/{batch}/{uuid.uuid4().hex}")
        return True

    def read(self) -> DataFrame:
        """The totals of all committed batches. Groups without documents and tokens are left out."""
        schema = "source string, lang string, tokenizer string, documents long, tokens long"
        batches = list(self._committed().values())
        rows = self.spark.read.schema(schema).parquet(*batches) if batches else self.spark.createDataFrame([], schema)
        totals = rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return totals.where("documents <> 0 OR tokens <> 0")
