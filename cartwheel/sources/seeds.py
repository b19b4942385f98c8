"""Seed files: small headered CSV tables loaded with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import fresh_dir


def load_seed(spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False) -> DataFrame:
    """Load a headered, comma-delimited CSV seed (a file or a folder of part files).

    With a ``schema`` every line must parse (``FAILFAST``: a bad line fails
    the job instead of being dropped). The seed is then written once as Parquet
    with all its columns, since a reader of only some columns would pass over
    faults in the others. Without a schema, types are inferred. Empty
    fields read as NULL; blanks inside text are kept. ``multi_line`` allows
    quoted line breaks at the cost of reading each file in one task.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema:
        loaded = fresh_dir(spark, "seeds")
        reader.schema(schema).option("mode", "FAILFAST").option("enforceSchema", True).csv(path).write.parquet(loaded)
        return spark.read.schema(schema).parquet(loaded)
    return reader.option("inferSchema", True).csv(path)


def write_seed(df: DataFrame, path: str) -> None:
    """Write a table as a headered CSV seed: NULL and empty text both as empty fields, blanks kept."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
