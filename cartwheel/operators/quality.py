"""Data-quality checks: summaries, violating rows and suites.

A check yields one summary row (``check_name``, ``rows_checked``,
``rows_failed``, ``severity``, ``passed``) and, where rows can fail, the
offending rows. Value checks skip NULLs and bounds are inclusive.

Row-level rules of one table are fused into a single aggregation, so a suite
scans each table once for all of them. Key rules (uniqueness, relationships)
aggregate per key first; partial aggregation collapses a hot key before the
shuffle, so no task receives all rows of one key.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources import store

ERROR = "error"
WARNING = "warning"

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("rows_checked", T.LongType()),
        T.StructField("rows_failed", T.LongType()),
        T.StructField("severity", T.StringType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
SUMMARY_COLUMNS = [f.name for f in SUMMARY_SCHEMA.fields]


@dataclass(frozen=True)
class RowRule:
    """A rule on single rows: ``failed`` is tested on rows where ``checked`` holds."""

    name: str
    checked: Column
    failed: Column
    severity: str = ERROR
    mostly: float = 1.0


@dataclass(frozen=True)
class KeyRule:
    """Uniqueness of one column or a combination; ``skip_nulls`` ignores rows with a NULL part."""

    name: str
    cols: tuple[str, ...]
    skip_nulls: bool = True
    severity: str = ERROR


@dataclass(frozen=True)
class ParentRule:
    """Every non-NULL ``col`` has a row in ``parent`` with that ``field`` value."""

    name: str
    col: str
    parent: DataFrame
    field: str
    severity: str = ERROR


@dataclass(frozen=True)
class CountRule:
    """The table's row count lies within ``[lo, hi]``."""

    name: str
    lo: int | None = None
    hi: int | None = None
    severity: str = ERROR


@dataclass(frozen=True)
class ColumnRule:
    """A column of exactly this name is in the schema; rows are not read."""

    name: str
    col: str
    severity: str = ERROR


@dataclass(frozen=True)
class QueryRule:
    """A query that returns offending rows, with whatever columns explain them; any row is a failure."""

    name: str
    offending: DataFrame
    severity: str = ERROR


Rule = RowRule | KeyRule | ParentRule | CountRule | ColumnRule | QueryRule


# Rule constructors, named table.column.test.


def not_null(table: str, col: str) -> RowRule:
    return RowRule(f"{table}.{col}.not_null", F.lit(True), F.col(col).isNull())


def between(table: str, col: str, lo=None, hi=None, mostly: float = 1.0, severity: str = ERROR) -> RowRule:
    c = F.col(col)
    outside = F.lit(False)
    if lo is not None:
        outside = outside | (c < F.lit(lo))
    if hi is not None:
        outside = outside | (c > F.lit(hi))
    return RowRule(f"{table}.{col}.between", c.isNotNull(), outside, severity, mostly)


def regex(table: str, col: str, pattern: str) -> RowRule:
    c = F.col(col)
    return RowRule(f"{table}.{col}.regex", c.isNotNull(), ~c.rlike(pattern))


def length(table: str, col: str, n: int) -> RowRule:
    c = F.col(col)
    return RowRule(f"{table}.{col}.length", c.isNotNull(), F.char_length(c) != n)


def accepted_values(table: str, col: str, values: Sequence[str]) -> RowRule:
    c = F.col(col)
    return RowRule(f"{table}.{col}.accepted_values", c.isNotNull(), ~c.isin(list(values)))


def pair_greater(table: str, a: str, b: str, or_equal: bool = True) -> RowRule:
    ca, cb = F.col(a), F.col(b)
    ok = ca >= cb if or_equal else ca > cb
    op = ">=" if or_equal else ">"
    return RowRule(f"{table}.{a}{op}{b}", ca.isNotNull() & cb.isNotNull(), ~ok)


def is_even(table: str, col: str) -> RowRule:
    c = F.col(col)
    return RowRule(f"{table}.{col}.is_even", c.isNotNull(), (c % 2) != 0)


def unique(table: str, col: str) -> KeyRule:
    return KeyRule(f"{table}.{col}.unique", (col,), skip_nulls=True)


def unique_combination(table: str, cols: Sequence[str], label: str | None = None) -> KeyRule:
    return KeyRule(f"{table}.{label or '+'.join(cols)}.unique_combination", tuple(cols), skip_nulls=False)


def relationships(table: str, col: str, parent: DataFrame, field_name: str) -> ParentRule:
    return ParentRule(f"{table}.{col}.relationships", col, parent, field_name)


def row_count(table: str, lo: int | None = None, hi: int | None = None) -> CountRule:
    return CountRule(f"{table}.row_count", lo, hi)


def column_exists(table: str, col: str) -> ColumnRule:
    return ColumnRule(f"{table}.{col}.exists", col)


# Summaries.


def _passed(checked: Column, failed: Column, mostly: float) -> Column:
    if mostly >= 1.0:
        return failed == 0
    share = F.when(checked == 0, F.lit(1.0)).otherwise((checked - failed) / checked)
    return share >= F.lit(mostly)


def _row_summaries(df: DataFrame, rules: list[RowRule], positions: list[int]) -> DataFrame:
    aggs = []
    for i, r in enumerate(rules):
        aggs.append(F.count_if(r.checked).alias(f"c{i}"))
        aggs.append(F.count_if(r.checked & r.failed).alias(f"f{i}"))
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(r.name).alias("check_name"),
            F.col(f"c{i}").alias("rows_checked"),
            F.col(f"f{i}").alias("rows_failed"),
            F.lit(r.severity).alias("severity"),
            _passed(F.col(f"c{i}"), F.col(f"f{i}"), r.mostly).alias("passed"),
            F.lit(pos).alias("position"),
        )
        for i, (r, pos) in enumerate(zip(rules, positions))
    ]
    return one.select(F.inline(F.array(*rows)))


def key_counts(df: DataFrame, rule: KeyRule) -> DataFrame:
    keyed = df.select(*rule.cols)
    if rule.skip_nulls:
        keyed = keyed.dropna(subset=list(rule.cols))
    return keyed.groupBy(*rule.cols).agg(F.count(F.lit(1)).alias("_n"))


def key_summary(df: DataFrame, rule: KeyRule) -> DataFrame:
    """rows_checked, rows_failed (every occurrence of a repeated key) and duplicate_values."""
    counts = key_counts(df, rule)
    return counts.agg(
        F.lit(rule.name).alias("check_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("rows_failed"),
        F.count_if(F.col("_n") > 1).alias("duplicate_values"),
        F.lit(rule.severity).alias("severity"),
    ).withColumn("passed", F.col("rows_failed") == 0)


def parent_summary(df: DataFrame, rule: ParentRule) -> DataFrame:
    """rows_checked, rows_failed (child rows without a parent) and orphan_keys.

    The child side is counted per key first and the parent side reduced to
    distinct keys, so the join sees one row per key on each side.
    """
    child = df.filter(F.col(rule.col).isNotNull()).groupBy(rule.col).agg(F.count(F.lit(1)).alias("_n"))
    parents = (
        rule.parent.select(F.col(rule.field).alias(rule.col))
        .filter(F.col(rule.col).isNotNull())
        .distinct()
        .withColumn("_parent", F.lit(True))
    )
    joined = child.join(parents, rule.col, "left")
    orphan = F.col("_parent").isNull()
    return joined.agg(
        F.lit(rule.name).alias("check_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("rows_failed"),
        F.count_if(orphan).alias("orphan_keys"),
        F.lit(rule.severity).alias("severity"),
    ).withColumn("passed", F.col("rows_failed") == 0)


def count_summary(df: DataFrame, rule: CountRule) -> DataFrame:
    n = F.count(F.lit(1))
    ok = F.lit(True)
    if rule.lo is not None:
        ok = ok & (n >= rule.lo)
    if rule.hi is not None:
        ok = ok & (n <= rule.hi)
    return df.agg(
        F.lit(rule.name).alias("check_name"),
        n.alias("rows_checked"),
        F.when(ok, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("rows_failed"),
        F.lit(rule.severity).alias("severity"),
        ok.alias("passed"),
    )


def query_summary(df: DataFrame, rule: QueryRule) -> DataFrame:
    """rows_checked (of the table) and rows_failed (returned by the query), counted in one aggregation."""
    both = df.select(F.lit(0).alias("_failed")).unionByName(rule.offending.select(F.lit(1).alias("_failed")))
    return both.agg(
        F.lit(rule.name).alias("check_name"),
        F.count_if(F.col("_failed") == 0).alias("rows_checked"),
        F.count_if(F.col("_failed") == 1).alias("rows_failed"),
        F.lit(rule.severity).alias("severity"),
    ).withColumn("passed", F.col("rows_failed") == 0)


def column_summaries(spark: SparkSession, df: DataFrame, rules: list[ColumnRule], positions: list[int]) -> DataFrame:
    names = set(df.columns)
    rows = [
        (r.name, 0, 0 if r.col in names else 1, r.severity, r.col in names, pos)
        for r, pos in zip(rules, positions)
    ]
    schema = T.StructType(list(SUMMARY_SCHEMA.fields) + [T.StructField("position", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def summarize(df: DataFrame, rules: Sequence[Rule], offset: int = 0) -> DataFrame:
    """Summary rows of ``rules`` over ``df``, row rules fused into one aggregation.

    Adds a ``position`` column (rule order) for stable reporting.
    """
    spark = df.sparkSession
    parts: list[DataFrame] = []
    row_rules = [(i + offset, r) for i, r in enumerate(rules) if isinstance(r, RowRule)]
    if row_rules:
        parts.append(_row_summaries(df, [r for _, r in row_rules], [i for i, _ in row_rules]))
    col_rules = [(i + offset, r) for i, r in enumerate(rules) if isinstance(r, ColumnRule)]
    if col_rules:
        parts.append(column_summaries(spark, df, [r for _, r in col_rules], [i for i, _ in col_rules]))
    for i, r in enumerate(rules):
        pos = F.lit(i + offset).alias("position")
        if isinstance(r, KeyRule):
            parts.append(key_summary(df, r).select(*SUMMARY_COLUMNS, pos))
        elif isinstance(r, ParentRule):
            parts.append(parent_summary(df, r).select(*SUMMARY_COLUMNS, pos))
        elif isinstance(r, CountRule):
            parts.append(count_summary(df, r).select(*SUMMARY_COLUMNS, pos))
        elif isinstance(r, QueryRule):
            parts.append(query_summary(df, r).select(*SUMMARY_COLUMNS, pos))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Violating rows.


def violations(df: DataFrame, rule: Rule) -> DataFrame | None:
    """The rows of ``df`` that fail ``rule`` (repeats included), or None if rows cannot fail."""
    if isinstance(rule, RowRule):
        return df.filter(rule.checked & rule.failed)
    if isinstance(rule, KeyRule):
        dupes = key_counts(df, rule).filter(F.col("_n") > 1).drop("_n")
        base = df.dropna(subset=list(rule.cols)) if rule.skip_nulls else df
        d = dupes.select(*[F.col(c).alias(f"_k_{c}") for c in rule.cols])
        cond = [base[c].eqNullSafe(d[f"_k_{c}"]) for c in rule.cols]
        return base.join(d, cond, "left_semi")
    if isinstance(rule, ParentRule):
        parents = rule.parent.select(F.col(rule.field).alias("_parent_key")).distinct()
        child = df.filter(F.col(rule.col).isNotNull())
        return child.join(parents, child[rule.col] == parents["_parent_key"], "left_anti")
    if isinstance(rule, QueryRule):
        return rule.offending
    return None


def row_violations(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Violating rows of all row rules in one scan, tagged with ``check_name``."""
    tags = F.array_compact(F.array(*[F.when(r.checked & r.failed, F.lit(r.name)) for r in rules]))
    return df.withColumn("_failed", tags).filter(F.size("_failed") > 0).select(
        "*", F.explode("_failed").alias("check_name")
    ).drop("_failed")


# Suites.


@dataclass
class TableChecks:
    """The rules of a suite that apply to one table."""

    table: str
    df: DataFrame
    rules: list = field(default_factory=list)


def run_suite(suite: Sequence[TableChecks]) -> DataFrame:
    """One summary row per rule of every table, in declared order (``position``)."""
    parts = []
    offset = 0
    for tc in suite:
        parts.append(summarize(tc.df, tc.rules, offset))
        offset += len(tc.rules)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def suite_report(summary: DataFrame, suite_name: str) -> DataFrame:
    """checks_total, checks_passed, checks_failed and pass_rate of one suite's summary."""
    return summary.agg(
        F.lit(suite_name).alias("suite"),
        F.count(F.lit(1)).alias("checks_total"),
        F.count_if("passed").alias("checks_passed"),
        F.count_if(~F.col("passed")).alias("checks_failed"),
    ).withColumn("pass_rate", F.try_divide(F.col("checks_passed").cast("double"), F.col("checks_total")))


class QualityGateError(RuntimeError):
    """Raised by a gate when an error-level check failed."""

    def __init__(self, failed_checks: list[str]):
        super().__init__(f"error-level checks failed: {', '.join(failed_checks)}")
        self.failed_checks = failed_checks


def failed_errors(summary: DataFrame) -> list[str]:
    """Names of failed error-level checks (a few summary rows reach the driver)."""
    rows = summary.filter((F.col("severity") == ERROR) & ~F.col("passed")).select("check_name").collect()
    return sorted(r.check_name for r in rows)


def store_failures(suite: Sequence[TableChecks], path: str) -> DataFrame:
    """Write the violating rows of every failing rule under ``path/<table>``, by ``check_name``.

    Row rules of a table share one scan. Each run writes a new version of a
    table's failures, which replaces the earlier stored failures of its
    checks; passing checks store nothing. Returns (check_name, rows_stored)
    read back from what was written.
    """
    spark = suite[0].df.sparkSession
    written = []
    for tc in suite:
        row_rules = [r for r in tc.rules if isinstance(r, RowRule)]
        parts = []
        if row_rules:
            parts.append(row_violations(tc.df, row_rules))
        for r in tc.rules:
            if isinstance(r, (KeyRule, ParentRule, QueryRule)):
                parts.append(violations(tc.df, r).withColumn("check_name", F.lit(r.name)))
        if not parts:
            continue
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p, allowMissingColumns=True)
        written.append(store.write_table(rows, f"{path.rstrip('/')}/{tc.table}", partition_by=("check_name",)))
    out = None
    for back in written:
        part = back.groupBy("check_name").agg(F.count(F.lit(1)).alias("rows_stored"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "check_name string, rows_stored bigint")
    return out
