"""Joined pay reports and the payroll stream on small made-up tables."""

from __future__ import annotations

import os
import random
import statistics
import tempfile

import pytest

from tallyframe.operators.quantiles import medians, value_places, values_at
from tallyframe.operators.relational import dealt_by_key
from tallyframe.plans import pay_screen, payroll_stream, workforce


def tables(spark, **named) -> str:
    """A new folder with one Parquet table per argument, each given as (schema, rows)."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name, (schema, rows) in named.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


PAY = "emp_id long, name string, department string, salary long"
ROSTER = "emp_id long, firstname string, middlename string, lastname string, dob string, gender string, salary long"
STAFF = "emp_id long, name string, age long, salary long"


@pytest.mark.parametrize("max_rows", [1_000_000, 0], ids=["window", "range slices"])
def test_medians_and_quantiles_match_brute_force(spark, max_rows):
    rng = random.Random(2)
    rows = [(g, rng.choice([None, *range(rng.randint(1, 40))])) for g in [None, "a", "b"] for _ in range(rng.randint(1, 300))]
    rows += [("hot", 7)] * 2000 + [("hot", 8)] * 1999 + [("empty", None)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(6)
    values = {g: sorted(v for h, v in rows if h == g and v is not None) for g in {g for g, _ in rows}}
    found = {r.g: (r.n, r.median) for r in medians(df, ["g"], "v", max_rows).collect()}
    assert found == {g: (len(v), statistics.median(v)) for g, v in values.items() if v}
    first = {r.g: r.q for r in values_at(df, ["g"], "v", {"q": lambda n: n / 4}, max_rows).collect()}
    assert first == {g: v[-(-len(v) // 4) - 1] for g, v in values.items() if v}
    assert value_places(df.limit(0), ["g"], "v", max_rows).count() == 0


def test_repeated_rows_do_not_change_the_master(spark):
    roster = [(1, "Ann", "", "Lee", "1990-02-28", "F", 10), (2, "Bo", None, "Kim", "1990-02-30", " m", None)]
    roster += [(5, "Cy", None, None, "0000-01-01", "F", 1), (6, None, None, None, "1990-01-01\n", None, 1)]
    staff = [(1, "Anna", 34, 120), (3, "Dee", None, -1)]
    pay = [(1, "Ann", "Ops", 5), (1, "Ann", "ops", 5), (4, None, None, None), (1, "Ann", "Ops", 5)]
    once = tables(spark, roster=(ROSTER, roster), staff=(STAFF, staff), dept_pay=(PAY, pay))
    twice = tables(spark, roster=(ROSTER, roster * 2), staff=(STAFF, staff * 2), dept_pay=(PAY, pay * 3))
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "master")
    rows = {r.emp_id: r for r in workforce.employee_master_build(spark, once, path).collect()}
    assert rows == {r.emp_id: r for r in workforce.employee_master_build(spark, twice).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6] and spark.read.parquet(path).count() == 6
    assert (rows[1].pay_rows, rows[1].total_pay, rows[1].firstname, str(rows[1].dob)) == (2, 10, "Ann", "1990-02-28")
    assert [rows[i].bad_dob for i in (1, 2, 5, 6)] == [None, "1990-02-30", "0000-01-01", "1990-01-01\n"]
    assert (rows[3].firstname, rows[3].yearly_salary, rows[4].pay_rows, rows[4].total_pay) == ("Dee", -1, 1, None)


def test_report_deals_employees_over_a_number_of_tasks_that_grows_with_the_rows(spark):
    pay = spark.range(1000).selectExpr("id emp_id")
    assert [t.rdd.getNumPartitions() for t in dealt_by_key("emp_id", pay, pay.limit(10), max_rows_per_task=30)] == [34, 34]
    folder = tables(spark, roster=(ROSTER, [(1, "Ann", "", "Lee", None, "F", 10)]), dept_pay=(PAY, [(1, "Ann", "Ops", 5)]))
    plan = workforce.workforce_report_with_totals(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2 and "hashpartitioning(emp_id" not in plan


def test_reports_on_empty_pay_are_empty(spark):
    empty = tables(spark, roster=(ROSTER, []), staff=(STAFF, []), dept_pay=(PAY, []))
    jobs = [
        workforce.employee_master_build, workforce.department_gender_pay_gap, workforce.workforce_report_with_totals,
        pay_screen.department_pay_screen, pay_screen.company_pay_deciles, pay_screen.departments_sharing_staff,
    ]
    assert [job(spark, empty).count() for job in jobs] == [0] * len(jobs)


def test_screen_stores_sound_rows_and_quarantine(spark):
    pay = [(i, "n", "Ops", 100 + i) for i in range(20)] + [(50, "n", " OPS", 10**9), (51, "n", None, 5), (52, "n", "ops", None)]
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "screen")
    pay_screen.department_pay_screen(spark, tables(spark, dept_pay=(PAY, pay)), path)
    assert spark.read.parquet(f"{path}/sound").count() == 20
    quarantine = {r.emp_id: r.verdict for r in spark.read.parquet(f"{path}/quarantine").collect()}
    assert quarantine == {50: "outlier", 51: "no department", 52: "no salary"}


def test_payroll_stream_goes_on_where_it_stopped(spark):
    folder, path = tempfile.mkdtemp(prefix="run-"), os.path.join(tempfile.mkdtemp(prefix="run-"), "salaries")

    def arrive(*lines):
        # Made-up payroll lines.
        rows = [(n, text) for n, text in lines]
        spark.createDataFrame(rows, "line_no long, line string").coalesce(1).write.mode("append").parquet(
            os.path.join(folder, "payroll_lines.parquet")
        )

    latest = lambda: {
        r.name: (r.salary, r.line_no) for r in payroll_stream.payroll_feed_latest(spark, folder, path, files_per_batch=1).collect()
    }
    arrive((1, ""), (2, '{"name": "Ann"}'))
    assert latest() == {}
    arrive((5, '{"name": "Ann", "salary": 50}'), (3, '{"name": "Bo", "salary": 30}'))
    arrive((9, '{"salary": 90, "name": "Ann"}'), (10, '{"name": "Ann", "salary": null}'), (11, '{"name": "Bo", "sal'))
    assert latest() == {"Ann": (90, 9), "Bo": (30, 3)}
    # Late and repeated lines change nothing; new names are added.
    arrive((5, '{"name": "Ann", "salary": 50}'), (4, '{"name": "", "salary": 1}'))
    assert latest() == {"Ann": (90, 9), "Bo": (30, 3), "": (1, 4)} == latest()
    # A batch that is repeated after a stop writes its version anew.
    version = max(int(f.split("=")[1]) for f in os.listdir(path) if f.startswith("version="))
    before = payroll_stream.stored_salaries(spark, path, before=version)
    assert before.count() == 2
