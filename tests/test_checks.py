"""The table checks and their runner."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.ordering import asc
from tallyframe.plans.checks import (
    Check,
    ChecksFailed,
    expect_aggregate,
    expect_columns,
    expect_columns_include,
    expect_contains,
    expect_count,
    expect_value_at,
    run_checks,
    summarize,
)

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture
def people(spark):
    # Made-up staff rows, one with no age or salary.
    return spark.createDataFrame(
        [("Ottilie", 41, 38200), ("Kwame", 52, 44700), ("Ines", 63, 51900), ("Piotr", 47, 40800), ("Sol", None, None)],
        "name string, age bigint, salary bigint",
    )


def test_expectations(spark, people):
    assert expect_count(people, 5).first().passed
    assert expect_count(people, 2, F.col("age") > 47).first().actual == 2
    assert expect_columns(spark, people, ["name", "age", "salary"]).first().passed
    assert not expect_columns(spark, people, ["age", "name", "salary"]).first().passed
    include = {r.column_name: (r.present, r.passed) for r in expect_columns_include(spark, people, ["age", "Name"]).collect()}
    assert include == {"age": (True, False), "Name": (False, False)}
    assert expect_aggregate(people, F.avg("salary"), 43900, 0).first().passed
    assert expect_value_at(people, [asc("age", nulls_first=False)], 0, "name", "Ottilie").first().passed
    assert expect_value_at(people, [asc("age", nulls_first=True)], -1, "name", "Ines").first().passed
    contains = {r.value: (r.found, r.passed) for r in expect_contains(people, "name", ["Kwame", "kwame"], "age > 20").collect()}
    assert contains == {"Kwame": (True, False), "kwame": (False, False)}


def test_null_outcomes_fail(spark):
    empty = spark.createDataFrame([], "x bigint")
    assert not expect_aggregate(empty, F.avg("x"), 0, 1).first().passed
    assert not expect_value_at(empty, ["x"], 0, "x", 1).first().passed
    assert not expect_contains(empty, "x", [1]).first().passed


def _mixed_checks(people):
    return [
        Check("rows", lambda s: expect_count(people, 5)),
        Check("mean", lambda s: expect_aggregate(people, F.avg("salary"), 0, 0)),
        Check("missing", lambda s: expect_aggregate(people, F.avg("bonus"), 0, 0)),
    ]


def test_runner_reports_every_check_in_order(spark, people):
    report = run_checks(spark, _mixed_checks(people)).orderBy("position").collect()
    assert [(r.position, r.name, r.passed) for r in report] == [(1, "rows", True), (2, "mean", False), (3, "missing", False)]
    assert report[0].error is None and report[1].error is None and "bonus" in report[2].error
    totals = summarize(run_checks(spark, _mixed_checks(people))).first()
    assert (totals.passed, totals.failed, totals.total, totals.all_passed) == (1, 2, 3, False)


def test_runner_isolates_a_check_that_fails_while_running(spark, people):
    # ANSI mode makes this cast fail at run time, not while planning.
    bad = Check("runtime", lambda s: people.agg((F.max(F.col("name").cast("int")) > 0).alias("passed")))
    report = run_checks(spark, [Check("rows", lambda s: expect_count(people, 5)), bad]).orderBy("position").collect()
    assert report[0].passed and report[0].error is None
    assert not report[1].passed and report[1].error


def test_runner_raises_only_when_asked(spark, people):
    with pytest.raises(ChecksFailed):
        run_checks(spark, _mixed_checks(people), raise_on_failure=True)
    assert run_checks(spark, _mixed_checks(people)[:1], raise_on_failure=True).count() == 1


RERUN = """
import sys
from pyspark.sql import SparkSession
from tallyframe.plans.table_checks import table_check_report

def run():
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    rows = [(r.position, r.name, r.passed, r.error is None) for r in
            table_check_report(spark, sys.argv[1]).orderBy("position").collect()]
    spark.stop()
    return rows

first, second = run(), run()
assert first == second, (first, second)
print(first)
"""


def test_report_is_the_same_in_a_new_session(data_dir):
    env = dict(os.environ, PYTHONPATH=REPO)
    result = subprocess.run(
        [sys.executable, "-c", RERUN, os.path.join(data_dir, "sf0.001")],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "'roster_bonus', False, False" in result.stdout


def test_command_line_exit_status(data_dir):
    env = dict(os.environ, PYTHONPATH=REPO)
    result = subprocess.run(
        [sys.executable, "-m", "tallyframe", "check", os.path.join(data_dir, "sf0.001")],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert result.returncode == 1, result.stderr[-2000:]
    assert "FAIL roster_bonus" in result.stdout and "total" not in result.stderr


def test_expect_contains_with_a_long_value_list(spark):
    df = spark.range(0, 500).select((F.col("id") % 97).alias("v"), (F.col("id") % 2).alias("even"))
    values = list(range(90, 190))
    long_form = {r.value: r.found for r in expect_contains(df, "v", values, "even = 0").collect()}
    assert len(long_form) == len(values)
    expected = {v: any(i % 97 == v and i % 2 == 0 for i in range(500)) for v in values}
    assert long_form == expected
    assert {r.passed for r in expect_contains(df, "v", values).collect()} == {False}
    assert {r.passed for r in expect_contains(df, "v", list(range(70))).collect()} == {True}


def test_expect_contains_lists_each_value_once(spark, people):
    short = [r.value for r in expect_contains(people, "name", ["Kwame", "Kwame", "Ann"]).collect()]
    assert sorted(short) == ["Ann", "Kwame"]


@pytest.mark.parametrize("length", [0, 1, 64, 65])
def test_contains_behaves_alike_for_any_list(spark, length):
    df = spark.range(30).select(F.col("id").alias("x"))
    wanted = [str(i) for i in range(length)]
    found = expect_contains(df, "x", wanted)
    assert dict(found.dtypes)["value"] == "bigint"
    assert [(r.value, r.found, r.passed) for r in found.collect()] == [(i, i < 30, length <= 30) for i in range(length)]


def test_count_condition_reaches_the_scan(spark, tmp_path):
    spark.range(9).write.parquet(str(tmp_path / "t"))
    plan = expect_count(spark.read.parquet(str(tmp_path / "t")), 3, "id > 5")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(id,5)" in plan
