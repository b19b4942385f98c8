"""Checks pass and fail on built rows and behave on empty tables."""

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.rules import EMAIL_PATTERN
from cartwheel.operators import quality as q


@pytest.fixture(scope="module")
def people(spark):
    rows = [
        (1, "a@example.com", 10, "x"),
        (2, "b@example.com", 20, "y"),
        (2, "not-an-email", -5, "z"),
        (3, None, None, None),
        (None, "c@mail.test\n", 101, "x"),
    ]
    return spark.createDataFrame(rows, "id bigint, email string, score int, tag string")


def summary(df, rules):
    return {r.check_name: r for r in q.summarize(df, rules).collect()}


def test_row_rules_fused(people):
    rules = [
        q.not_null("t", "id"),
        q.regex("t", "email", EMAIL_PATTERN),
        q.between("t", "score", 0, 100),
        q.accepted_values("t", "tag", ["x", "y"]),
        q.length("t", "tag", 1),
        q.is_even("t", "score"),
    ]
    s = summary(people, rules)
    assert (s["t.id.not_null"].rows_checked, s["t.id.not_null"].rows_failed) == (5, 1)
    assert (s["t.email.regex"].rows_checked, s["t.email.regex"].rows_failed) == (4, 2)  # trailing newline fails
    assert (s["t.score.between"].rows_checked, s["t.score.between"].rows_failed) == (4, 2)
    assert (s["t.tag.accepted_values"].rows_checked, s["t.tag.accepted_values"].rows_failed) == (4, 1)
    assert s["t.tag.length"].passed
    assert (s["t.score.is_even"].rows_failed, s["t.score.is_even"].passed) == (2, False)  # -5 and 101 are odd


def test_mostly_threshold(people):
    s = summary(people, [q.between("t", "score", 0, 100, mostly=0.5)])
    assert s["t.score.between"].passed
    s = summary(people, [q.between("t", "score", 0, 100, mostly=0.51)])
    assert not s["t.score.between"].passed


def test_key_rules(people):
    u = q.key_summary(people, q.unique("t", "id")).first()
    assert (u.rows_checked, u.rows_failed, u.duplicate_values, u.passed) == (4, 2, 1, False)
    combo = q.key_summary(people.select("id"), q.unique_combination("t", ["id"])).first()
    assert (combo.rows_checked, combo.rows_failed) == (5, 2)
    rows = q.violations(people, q.unique("t", "id")).collect()
    assert sorted(r.id for r in rows) == [2, 2]


def test_unique_combination_compares_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a bigint, b bigint")
    rule = q.unique_combination("t", ["a", "b"])
    s = q.key_summary(df, rule).first()
    assert (s.rows_failed, s.duplicate_values) == (2, 1)
    assert q.violations(df, rule).count() == 2


def test_relationships(spark, people):
    parents = spark.createDataFrame([(1,), (1,), (3,)], "pid bigint")
    rule = q.relationships("t", "id", parents, "pid")
    s = q.parent_summary(people, rule).first()
    assert (s.rows_checked, s.rows_failed, s.orphan_keys, s.passed) == (4, 2, 1, False)
    assert q.violations(people, rule).count() == 2


def test_row_count_and_columns(spark, people):
    s = summary(people, [q.row_count("t", 1, 4), q.column_exists("t", "email"), q.column_exists("t", "Email")])
    assert (s["t.row_count"].rows_checked, s["t.row_count"].rows_failed, s["t.row_count"].passed) == (5, 1, False)
    assert s["t.email.exists"].passed and not s["t.Email.exists"].passed


def test_checks_on_empty_table(spark):
    empty = spark.createDataFrame([], "id bigint, score int")
    rules = [q.not_null("t", "id"), q.between("t", "score", 0, 1, mostly=0.9), q.unique("t", "id"), q.row_count("t", 1)]
    s = summary(empty, rules)
    assert s["t.id.not_null"].passed and s["t.score.between"].passed and s["t.id.unique"].passed
    assert s["t.id.unique"].rows_checked == 0
    assert not s["t.row_count"].passed


def test_suite_order_and_report(spark, people):
    suite = [q.TableChecks("t", people, [q.not_null("t", "id"), q.unique("t", "id"), q.not_null("t", "email")])]
    res = q.run_suite(suite).orderBy("position").collect()
    assert [r.check_name for r in res] == ["t.id.not_null", "t.id.unique", "t.email.not_null"]
    rep = q.suite_report(q.run_suite(suite), "s").first()
    assert (rep.checks_total, rep.checks_passed, rep.checks_failed) == (3, 0, 3)
    assert q.failed_errors(q.run_suite(suite)) == ["t.email.not_null", "t.id.not_null", "t.id.unique"]


def test_store_failures_writes_each_failing_check(spark, people, tmp_path):
    rules = [q.not_null("t", "id"), q.unique("t", "id"), q.between("t", "score", 0, 100), q.not_null("t", "tag")]
    suite = [q.TableChecks("t", people, rules)]
    stored = {r.check_name: r.rows_stored for r in q.store_failures(suite, str(tmp_path)).collect()}
    failed = {r.check_name: r.rows_failed for r in q.run_suite(suite).collect() if r.rows_failed > 0}
    assert stored == failed
    back = spark.read.parquet(str(tmp_path / "t" / "version=1")).filter(F.col("check_name") == "t.id.unique")
    assert back.count() == 2 and set(back.columns) >= {"id", "email", "score", "tag"}
