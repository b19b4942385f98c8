"""Suites declared as data, and rules given as queries."""

import pytest

from cartwheel.operators import quality as q
from cartwheel.operators.declared_checks import declared_rules, judge_declarations


def suite(*entries):
    return {"expectation_suite_name": "s", "expectations": list(entries)}


def expect(kind, **kwargs):
    return {"expectation_type": kind, "kwargs": kwargs}


def test_declared_suite_runs_in_order(spark):
    df = spark.createDataFrame([(1, "AB", 5), (1, "C", 50), (None, "DE", 7)], "id int, code string, n int")
    rules = declared_rules("t", suite(
        expect("expect_column_to_exist", column="id"),
        expect("expect_column_values_to_not_be_null", column="id"),
        expect("expect_column_values_to_be_unique", column="id"),
        expect("expect_column_value_lengths_to_equal", column="code", value=2),
        expect("expect_column_values_to_be_in_set", column="code", value_set=["AB", "C", "DE"]),
        expect("expect_column_values_to_be_between", column="n", min_value=0, max_value=10, mostly=0.6),
        expect("expect_column_values_to_match_regex", column="code", regex="^[A-C]"),
        expect("expect_table_row_count_to_be_between", min_value=1, max_value=2),
    ))
    rows = q.summarize(df, rules).orderBy("position").collect()
    assert [(r.rows_failed, r.passed) for r in rows] == [
        (0, True), (1, False), (2, False), (1, False), (0, True), (1, True), (1, False), (1, False),
    ]


@pytest.mark.parametrize("wrong", [
    suite(expect("expect_column_values_to_be_purple", column="id")),
    suite(expect("expect_column_values_to_not_be_null")),
    suite(expect("expect_column_values_to_be_between", column="n", minimum=0)),
    suite(expect("expect_column_to_exist", column={"column": "n", "min_value": 0})),
    suite({**expect("expect_column_to_exist", column="id"), "column": "n"}),
    {**suite(), "kwargs": {"column": "price"}},
])
def test_malformed_suites_are_rejected(wrong):
    with pytest.raises(ValueError):
        declared_rules("t", wrong)


def test_query_rules_count_and_store_what_they_return(spark, tmp_path):
    df = spark.createDataFrame([(1, 10), (2, -3), (3, -4)], "id int, amount int")
    offending = df.groupBy().sum("amount").where("`sum(amount)` > 0")
    rules = [
        q.QueryRule("t.no_debts", df.where("amount < 0").selectExpr("id", "-amount AS debt")),
        q.QueryRule("t.total_not_positive", offending),
        q.not_null("t", "id"),
    ]
    rows = {r.check_name: r for r in q.summarize(df, rules).collect()}
    assert (rows["t.no_debts"].rows_checked, rows["t.no_debts"].rows_failed, rows["t.no_debts"].passed) == (3, 2, False)
    assert rows["t.total_not_positive"].rows_failed == 1
    stored = q.store_failures([q.TableChecks("t", df, rules)], str(tmp_path))
    assert {r.check_name: r.rows_stored for r in stored.collect()} == {"t.no_debts": 2, "t.total_not_positive": 1}
    kept = spark.read.parquet(f"{tmp_path}/t/version=1").where("check_name = 't.no_debts'")
    assert sorted(r.debt for r in kept.collect()) == [3, 4]


def test_each_declaration_is_judged_by_itself(spark):
    df = spark.createDataFrame([(1, "AB", 5), (2, "C", 50), (None, "DE", None)], "id int, code string, n int")
    between = expect("expect_column_values_to_be_between", column="n", min_value=0, max_value=10)
    declarations = {
        "passed": [
            expect("expect_column_values_to_be_in_set", column="code", value_set=["AB", "C", "DE"]),
            expect("expect_column_values_to_be_between", column="n", max_value=50),
            expect("expect_column_values_to_be_unique", column="id"),
        ],
        "failed": [between, expect("expect_column_to_exist", column="m"), expect("expect_column_values_to_not_be_null", column="id")],
        "rejected": [
            expect("expect_column_values_to_be_purple", column="id"),
            expect("expect_column_values_to_be_between", column=between),
            expect("expect_column_values_to_be_between", column="n", min_value="few"),
            expect("expect_column_values_to_be_between", column="code", min_value=1),
            expect("expect_column_values_to_be_between", column="n", min_value=1, mostly=True),
            expect("expect_column_values_to_be_in_set", column="code", value_set="AB"),
            expect("expect_column_values_to_be_in_set", column="n", value_set=["AB"]),
            expect("expect_column_values_to_match_regex", column="code", regex="("),
            expect("expect_column_value_lengths_to_equal", column="code"),
            expect("expect_column_values_to_not_be_null", column="id", colour="red"),
            expect("expect_column_values_to_not_be_null", column="absent"),
            "expect_column_to_exist", None, {"expectation_type": 5, "kwargs": {}}, {"expectation_type": "expect_column_to_exist"},
        ],
    }
    wanted = [(status, entry) for status, entries in declarations.items() for entry in entries][::-1]
    rows = judge_declarations(df, "t", [entry for _, entry in wanted]).orderBy("position").collect()
    assert [r.status for r in rows] == [status for status, _ in wanted]
    assert [r.position for r in rows] == list(range(1, len(wanted) + 1))
    assert all((r.rows_checked is None) == (r.rows_failed is None) == (r.status == "rejected") for r in rows)
    assert {(r.rows_checked, r.rows_failed) for r in rows if r.status == "failed"} == {(2, 1), (0, 1), (3, 1)}


def test_a_suite_without_a_sound_declaration(spark):
    df = spark.createDataFrame([(1,)], "id int")
    assert [tuple(r) for r in judge_declarations(df, "t", [{}]).collect()] == [(1, None, "rejected", None, None)]
    assert judge_declarations(df, "t", []).count() == 0
