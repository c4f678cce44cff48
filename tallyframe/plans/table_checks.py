"""A standing list of checks over the HR tables, and its report and totals.

The list mirrors an installation self-test, aimed at real tables: a row count, a
column list, an aggregate, a value at a position of an ordering, a ranking fact and
one deliberately broken check (a column that does not exist) that must be reported
as failed with its error while the others still run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import windows
from tallyframe.plans import department_pay, roster, staff
from tallyframe.plans.checks import (
    Check,
    expect_aggregate,
    expect_columns,
    expect_count,
    expect_value_at,
    run_checks,
    summarize,
)
from tallyframe.sources.tables import load_table


def standard_checks(tables_dir: str) -> list[Check]:
    """The six checks, in report order; each builds its outcome for a given session.

    Each table is loaded once per session for the whole list.
    """
    loaded: dict[tuple[int, str], tuple[SparkSession, DataFrame]] = {}

    def table(spark: SparkSession, name: str) -> DataFrame:
        key = (id(spark), name)
        if key not in loaded or loaded[key][0] is not spark:
            loaded[key] = (spark, load_table(spark, tables_dir, name))
        return loaded[key][1]

    def engineering_ranks(spark: SparkSession) -> DataFrame:
        flags = windows.rank_flags(
            table(spark, "dept_pay"),
            F.col("department") == F.lit("Engineering"),
            department_pay.PAY_ORDER,
            [1, 2],
        )
        return flags.select((F.col("has_rank_1") & F.col("has_rank_2")).alias("passed"))

    return [
        Check("languages_rows", lambda s: expect_count(table(s, "languages"), 62)),
        Check("roster_columns", lambda s: expect_columns(s, table(s, "roster"), roster.COLUMNS)),
        Check("staff_mean_salary", lambda s: expect_aggregate(table(s, "staff"), F.avg("salary"), 58750, 0.5)),
        Check("staff_youngest", lambda s: expect_value_at(table(s, "staff"), staff.YOUNGEST_ORDER, 0, "age", 18)),
        Check("engineering_ranks", engineering_ranks),
        Check("roster_bonus", lambda s: expect_aggregate(table(s, "roster"), F.avg("bonus"), 0, 0)),
    ]


def table_check_report(spark: SparkSession, tables_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """One row per check ``(position, name, passed, error)`` in declaration order."""
    return run_checks(spark, standard_checks(tables_dir), raise_on_failure=raise_on_failure)


def table_check_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of the check run: passed, failed, total, all_passed."""
    return summarize(table_check_report(spark, tables_dir))


TABLE_CHECK_SUMMARY_SQL = """
WITH r AS (
  SELECT (SELECT count(*) FROM languages) = 62 AS ok
  UNION ALL
  SELECT coalesce((SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
                   WHERE table_name = 'roster')
                  = ['emp_id', 'firstname', 'middlename', 'lastname', 'dob', 'gender', 'salary'], false)
  UNION ALL
  SELECT coalesce((SELECT abs(avg(salary) - 58750) <= 0.5 FROM staff), false)
  UNION ALL
  SELECT coalesce((SELECT age FROM staff ORDER BY age ASC NULLS LAST, emp_id LIMIT 1) = 18, false)
  UNION ALL
  SELECT coalesce((SELECT bool_or(rnk = 1) AND bool_or(rnk = 2) FROM (
           SELECT rank() OVER (ORDER BY salary DESC NULLS LAST) AS rnk
           FROM dept_pay WHERE department = 'Engineering')), false)
  UNION ALL
  SELECT false)
SELECT count(*) FILTER (WHERE ok) AS passed, count(*) FILTER (WHERE NOT ok) AS failed,
       count(*) AS total, count(*) FILTER (WHERE NOT ok) = 0 AS all_passed
FROM r
"""
