"""Check rules declared as data instead of Python: ``{"expectation_type": ..., "kwargs": {...}}``, as kept in JSON files."""

from __future__ import annotations

import inspect
import logging
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators import quality as q

log = logging.getLogger(__name__)

EXPECTATIONS: dict[str, Callable[..., q.Rule]] = {
    "expect_column_to_exist": lambda table, column: q.column_exists(table, column),
    "expect_column_values_to_not_be_null": lambda table, column: q.not_null(table, column),
    "expect_column_values_to_be_unique": lambda table, column: q.unique(table, column),
    "expect_column_values_to_be_in_set": lambda table, column, value_set: q.accepted_values(table, column, value_set),
    "expect_column_values_to_match_regex": lambda table, column, regex: q.regex(table, column, regex),
    "expect_column_value_lengths_to_equal": lambda table, column, value: q.length(table, column, value),
    "expect_column_values_to_be_between": lambda table, column, min_value=None, max_value=None, mostly=1.0: q.between(
        table, column, min_value, max_value, mostly
    ),
    "expect_table_row_count_to_be_between": lambda table, min_value=None, max_value=None: q.row_count(
        table, min_value, max_value
    ),
}


def _rule(table: str, entry: Mapping) -> q.Rule:
    if not isinstance(entry, Mapping) or set(entry) != {"expectation_type", "kwargs"}:
        raise ValueError(f"a check has an expectation_type and kwargs, and nothing else: {entry!r}")
    make = EXPECTATIONS.get(entry["expectation_type"])
    if make is None:
        raise ValueError(f"unknown expectation_type {entry['expectation_type']!r}")
    try:
        arguments = inspect.signature(make).bind(table, **entry["kwargs"]).arguments
    except TypeError as wrong:
        raise ValueError(f"{entry['expectation_type']}: {wrong}") from wrong
    if not isinstance(arguments.get("column", ""), str):
        raise ValueError(f"{entry['expectation_type']}: column has to be a name, not {arguments['column']!r}")
    return make(**arguments)


def declared_rules(table: str, suite: Mapping) -> list[q.Rule]:
    """The rules of a suite ``{"expectation_suite_name": ..., "expectations": [...]}`` for one table, in order.

    A suite with anything misplaced, misspelt or unknown is rejected (``ValueError``), never run in part.
    """
    if set(suite) != {"expectation_suite_name", "expectations"}:
        raise ValueError(f"a suite has an expectation_suite_name and expectations, and nothing else: {sorted(suite)}")
    return [_rule(table, entry) for entry in suite["expectations"]]


def _is_number(value: object) -> bool:
    return isinstance(value, (int, float)) and not isinstance(value, bool)


#: What each argument has to be, by its name.
ARGUMENT_TYPES: dict[str, Callable[[object], bool]] = {
    "column": lambda value: isinstance(value, str),
    "value_set": lambda value: isinstance(value, list) and bool(value),
    "regex": lambda value: isinstance(value, str),
    "value": lambda value: isinstance(value, int) and not isinstance(value, bool),
    "min_value": lambda value: value is None or _is_number(value),
    "max_value": lambda value: value is None or _is_number(value),
    "mostly": lambda value: _is_number(value) and 0 <= value <= 1,
}


def _fault(df: DataFrame, kind: str, arguments: Mapping) -> str | None:
    """Why a well-formed declaration can't be tested on this table, if it can't."""
    for name, value in arguments.items():
        if not ARGUMENT_TYPES[name](value):
            return f"{name} can't be {value!r}"
    column = arguments.get("column")
    if column is None or kind == "expect_column_to_exist":
        return None
    if column not in df.columns:
        return f"no column {column!r}"
    of_text = isinstance(df.schema[column].dataType, T.StringType)
    of_numbers = isinstance(df.schema[column].dataType, T.NumericType)
    if ("regex" in arguments or "value" in arguments) and not of_text:
        return f"{column} holds no text"
    if ("min_value" in arguments or "max_value" in arguments) and not of_numbers:
        return f"{column} holds no numbers"
    if not all((isinstance(v, str) and of_text) or (_is_number(v) and of_numbers) for v in arguments.get("value_set", [])):
        return f"the value_set doesn't fit the type of {column}"
    try:
        re.compile(arguments.get("regex", ""))
    except re.error as wrong:
        return f"regex: {wrong}"
    return None


def judge_declarations(df: DataFrame, table: str, declarations: Sequence) -> DataFrame:
    """Test each declaration on its own: one row per declaration, in order (``position`` from 1).

    ``status`` is 'passed' or 'failed', or 'rejected' (with NULL counts, and the reason in the log) for one that is
    malformed or doesn't fit the table. The others run nevertheless, all row checks in one scan.
    """
    rules, positions, declared = [], [], []
    for position, entry in enumerate(declarations, 1):
        kind = entry.get("expectation_type") if isinstance(entry, Mapping) else None
        declared.append((position, kind if isinstance(kind, str) else None))
        try:
            if not isinstance(kind, str) or not isinstance(entry.get("kwargs"), Mapping):
                raise ValueError("a check has an expectation_type and kwargs")
            known = set(entry["kwargs"]) <= set(ARGUMENT_TYPES)
            if known and (fault := _fault(df, kind, entry["kwargs"])):
                raise ValueError(fault)
            rules.append(_rule(table, entry))
            positions.append(position)
        except ValueError as wrong:
            log.warning("declaration %d of %s is rejected: %s", position, table, wrong)
    listed = df.sparkSession.createDataFrame(declared, "position int, expectation_type string")
    places = F.array(*(F.lit(position) for position in positions)).cast("array<int>")
    # A count that always holds stands in for a suite without a single sound declaration.
    results = q.summarize(df, rules or [q.row_count(table)]).select(
        F.get(places, F.col("position")).alias("position"),
        F.when(F.col("passed"), "passed").otherwise("failed").alias("status"),
        "rows_checked",
        "rows_failed",
    )
    return listed.join(results, "position", "left").select(
        "position", "expectation_type", F.coalesce("status", F.lit("rejected")).alias("status"), "rows_checked", "rows_failed"
    )
