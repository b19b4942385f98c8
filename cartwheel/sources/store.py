"""Parquet table stores for jobs that rebuild, upsert, append or replace partitions.

Parquet files are immutable, Spark will not overwrite a table it is reading,
and nothing here deletes what a caller points it at. Every change is a new
folder, and readers pick the newest committed one:

* ``VersionedTable`` keeps each state of a table as ``version=N``; a rebuild
  or an upsert writes N+1, so readers never see half a write and a job that
  dies mid-write leaves the previous version current.
* ``write_partition`` gives each partition value its own versioned folder, so
  rerunning a date replaces that date only.
* ``append`` writes each batch to its own ``batch_id=<id>/append_id=<uuid>``
  folder, so concurrent writers never share a temporary folder.
* ``ChangeLog`` is a keyed sink for streams: each micro-batch attempt is
  written under its batch id, and the current table is the latest row per key
  (a replayed batch holds the same rows, so it changes nothing).
* ``CombiningTable`` is a keyed table whose rows add up instead of replacing
  each other, whatever the order and size of its loads.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartwheel.sources.files import matching


class SchemaChangeError(ValueError):
    """A delta's columns or types differ from the target table's."""


def _write_new(df: DataFrame, target: str, partition_by: tuple[str, ...] = ()) -> int:
    """Write ``df`` to a folder that must not exist yet; returns rows written, counted during the write."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return int(obs.get["rows"])


class VersionedTable:
    """A table whose states are ``<path>/version=<n>`` folders; the highest committed one is current.

    A version counts only once its write committed (Spark's ``_SUCCESS``
    marker), so a job that died mid-write leaves the previous version current;
    the next commit takes a number above every folder present.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _numbers(self, inside: str = "") -> list[int]:
        """The version numbers present, or those whose folder holds a file named ``inside``."""
        found = matching(self.spark, f"{self.path}/version=*{inside}")
        return sorted(int(m.group(1)) for f in found if (m := re.search(r"/version=(\d+)" + inside + "$", f)))

    def versions(self) -> list[int]:
        return self._numbers("/_SUCCESS")

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None, schema=None) -> DataFrame | None:
        """The current (or given) version; None before the first commit unless ``schema`` is given."""
        v = self.current_version() if version is None else version
        if v is None:
            return self.spark.createDataFrame([], schema) if schema is not None else None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(f"{self.path}/version={v}")

    def commit(self, df: DataFrame, partition_by: tuple[str, ...] = ()) -> tuple[int, int]:
        """Write ``df`` as the next version; returns (version, rows written)."""
        nxt = max(self._numbers(), default=0) + 1
        rows = _write_new(df, f"{self.path}/version={nxt}", partition_by)
        return nxt, rows

    def stage(self, delta: DataFrame) -> tuple[DataFrame, int]:
        """Write a delta beside the versions, for uses that read it more than once; returns it with its row count."""
        folder = f"{self.path}/_deltas/{uuid.uuid4().hex}"
        rows = _write_new(delta, folder)
        return self.spark.read.schema(delta.schema).parquet(folder), rows


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Rebuild the table at ``path`` as a new version and return that version read back."""
    table = VersionedTable(df.sparkSession, path)
    version, _ = table.commit(df, partition_by)
    return table.read(version, schema=df.schema if partition_by else None)


def write_counted(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> int:
    """Rebuild the table at ``path`` as a new version; returns the rows written."""
    return VersionedTable(df.sparkSession, path).commit(df, partition_by)[1]


def read_table_version(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The current version of a table written by ``write_table`` or ``write_counted``."""
    return VersionedTable(spark, path).read(schema=schema)


def materialize(
    df: DataFrame, name: str, kind: str, path: str | None = None, comments: dict[str, str] | None = None
) -> DataFrame:
    """Publish a model: ``view`` (a temporary view), ``table`` (rebuilt at ``path``) or ``ephemeral`` (inlined).

    ``comments`` become column descriptions in the schema metadata, which a
    rebuilt table keeps in its Parquet footers.
    """
    if comments:
        for col, text in comments.items():
            df = df.withMetadata(col, {"comment": text})
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind == "table":
        if path is None:
            raise ValueError("a table needs a path")
        return write_table(df, path)
    if kind == "ephemeral":
        return df
    raise ValueError(f"unknown materialization {kind!r}")


def check_schema(target: DataFrame, delta: DataFrame) -> None:
    want = [(f.name, f.dataType.simpleString()) for f in target.schema.fields]
    got = [(f.name, f.dataType.simpleString()) for f in delta.schema.fields]
    if sorted(want) != sorted(got):
        raise SchemaChangeError(f"schema changed: table has {want}, delta has {got}")


def merge_keyed(target: DataFrame | None, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``delta``, plus all of ``delta``."""
    if target is None:
        return delta
    return target.join(delta.select(*keys).distinct(), keys, "left_anti").unionByName(delta)


def upsert(table: VersionedTable, delta: DataFrame, keys: list[str], on_schema_change: str = "fail") -> DataFrame:
    """Replace rows of ``table`` with matching keys, insert the rest, and commit a new version.

    ``on_schema_change='fail'`` raises ``SchemaChangeError`` when the delta's
    columns differ from the table's. Returns the new current table, which an
    empty delta leaves as it was.
    """
    current = table.read()
    if current is not None:
        if on_schema_change == "fail":
            check_schema(current, delta)
        delta, rows = table.stage(delta.select(*current.columns))
        if not rows:
            return current
    version, _ = table.commit(merge_keyed(current, delta, keys))
    return table.read(version)


def upsert_ordered(
    table: VersionedTable, deltas: DataFrame, keys: list[str], order_col: str, on_schema_change: str = "fail"
) -> DataFrame:
    """Apply a sequence of keyed upserts, ordered by ``order_col``, in one commit.

    Equal to upserting each ``order_col`` group in turn: a key takes its row
    from the last group that holds it. The latest row per key is chosen with a
    partial aggregation, so a key present in many groups is not gathered whole.
    """
    cols = [c for c in deltas.columns if c != order_col]
    value_cols = [c for c in cols if c not in keys]
    latest = deltas.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(order_col)).alias("_row"))
    delta = latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols]).select(*cols)
    return upsert(table, delta, keys, on_schema_change)


def partition_folder(path: str, col: str, value) -> str:
    return f"{path.rstrip('/')}/{col}={value}"


def write_partition(df: DataFrame, path: str, col: str, value) -> DataFrame:
    """Write the rows for one value of ``col`` as a new version of that partition; other values are untouched.

    ``df`` must hold only rows with ``col`` equal to ``value``. Returns the
    partition as now stored, with ``col`` restored.
    """
    folder = partition_folder(path, col, value)
    table = VersionedTable(df.sparkSession, folder)
    version, _ = table.commit(df.drop(col))
    return read_partition(df.sparkSession, path, col, value, df.schema, version)


def read_partition(spark: SparkSession, path: str, col: str, value, schema, version: int | None = None) -> DataFrame:
    """The current rows of one partition (empty, with ``schema``, when nothing was written)."""
    kept = [f for f in schema.fields if f.name != col]
    table = VersionedTable(spark, partition_folder(path, col, value))
    rows = table.read(version, schema=StructType(kept))
    return rows.withColumn(col, F.lit(value).cast(schema[col].dataType)).select(*schema.fieldNames())


def append(df: DataFrame, path: str, batch_id: str) -> int:
    """Append ``df`` to the store at ``path`` under ``batch_id``; returns rows written.

    Each call writes a fresh ``append_id`` folder, so concurrent appends of the
    same batch each land in full and earlier rows are never rewritten.
    """
    return _write_new(df, f"{path.rstrip('/')}/batch_id={batch_id}/append_id={uuid.uuid4().hex}")


ROUTE = "route"


def append_routed(df: DataFrame, path: str, batch_id: str, counts: dict[str, Column]) -> dict[str, int]:
    """Append ``df`` once, split by its ``route`` column into ``route=<name>`` folders.

    Routing (for example stored versus quarantined events) costs one pass
    over the input instead of one per destination. Returns ``counts``
    observed while writing.
    """
    obs = Observation()
    observed = df.observe(obs, *[c.alias(k) for k, c in counts.items()])
    target = f"{path.rstrip('/')}/batch_id={batch_id}/append_id={uuid.uuid4().hex}"
    observed.write.mode("errorifexists").partitionBy(ROUTE).parquet(target)
    return {k: int(v) for k, v in obs.get.items()}


def read_route(spark: SparkSession, path: str, route: str, columns: list[str], schema=None) -> DataFrame:
    """The rows of one route of a routed store, with ``columns``; a store without rows needs its ``schema``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).filter(F.col(ROUTE) == route).select(*columns)


def read_store(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Every row ever appended to the store, with the store's own columns."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df.drop("batch_id", "append_id")


def _finished_attempts(spark: SparkSession, path: str, batch: str = "*") -> list[str]:
    """The folder that counts for each committed micro-batch: one whose write finished."""
    done = matching(spark, f"{path.rstrip('/')}/batch={batch}/attempt=*/_SUCCESS")
    return list({f.rsplit("/", 3)[1]: f.rsplit("/", 1)[0] for f in done}.values())


def read_batch(spark: SparkSession, path: str, batch_id: int, schema: StructType) -> DataFrame:
    """The rows of one committed micro-batch."""
    return spark.read.schema(schema).parquet(*_finished_attempts(spark, path, f"{int(batch_id):012d}"))


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of every committed micro-batch, with its number as ``batch``; None before the first."""
    attempts = _finished_attempts(spark, path)
    return spark.read.option("basePath", path).parquet(*attempts).drop("attempt") if attempts else None


def write_batch_once(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> int:
    """Write a micro-batch's rows unless that batch already committed; returns rows written (0 if skipped).

    Each attempt writes its own folder, so a replay after a failure never
    touches earlier output, and a batch that committed is not written twice.
    """
    if _finished_attempts(df.sparkSession, path, f"{int(batch_id):012d}"):
        return 0
    target = f"{path.rstrip('/')}/batch={int(batch_id):012d}/attempt={uuid.uuid4().hex}"
    return _write_new(df, target, partition_by)


class ChangeLog:
    """Keyed sink: ``write_batch`` stores a micro-batch; ``current`` keeps the latest row per key."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        target = f"{self.path}/batch={int(batch_id):012d}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(target)

    def current(self) -> DataFrame | None:
        log = read_batches(self.spark, self.path)
        if log is None:
            return None
        cols = [c for c in log.columns if c != "batch"]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_row"))
        return latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


class CombiningTable:
    """A keyed table in which rows of the same key are combined, not replaced.

    ``combine`` takes rows of the table's schema and returns one for each key. Its rule must not depend on the order or
    the grouping of rows (least, greatest, sum), so any cut of the input into loads gives the same table. Loads are
    numbered upwards and run one after another. One that finished is skipped when it is run again, so nothing is
    counted twice. ``fold`` merges the finished loads; later reads take their sum and only the loads after it.
    """

    def __init__(self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.combine = combine

    def _latest(self, part: str) -> tuple[int, str]:
        """Number and folder of the latest finished write of ``loads`` or ``folded``; -1 before the first."""
        folders = _finished_attempts(self.spark, f"{self.path}/{part}")
        return max(((int(re.search(r"/batch=(\d+)/", f).group(1)), f) for f in folders), default=(-1, ""))

    def load(self, rows: DataFrame, number: int) -> int:
        """Add the rows of load ``number`` unless it finished before; returns the keys written."""
        if number <= self._latest("folded")[0]:
            return 0
        return write_batch_once(self.combine(rows), f"{self.path}/loads", number)

    def read(self) -> DataFrame | None:
        """One row per key over all finished loads; None before the first."""
        loads = read_batches(self.spark, f"{self.path}/loads")
        if loads is None:
            return None
        last, folder = self._latest("folded")
        rows = loads.filter(F.col("batch") > last).drop("batch")
        return self.combine(rows.unionByName(self.spark.read.parquet(folder)) if folder else rows)

    def fold(self) -> None:
        """Merge all finished loads."""
        last = self._latest("loads")[0]
        if last > self._latest("folded")[0]:
            write_batch_once(self.read(), f"{self.path}/folded", last)


def rows_out_of_date(current: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``wanted`` that ``current`` lacks or holds with another value; two nulls are equal."""
    return wanted.select(*current.columns).subtract(current)
