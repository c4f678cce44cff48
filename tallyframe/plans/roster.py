"""Jobs over ``roster``: the employee master rows.

Gender and name values are compared exactly as stored (``'M'``, ``'m'`` and
``'M '`` are different groups; the empty string is a value and NULL is a group).
Salaries are used as stored: ``-1`` and very large values are ordinary numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import aggregates, relational, sinks
from tallyframe.operators.sql import register_view, run_sql
from tallyframe.plans.checks import expect_columns
from tallyframe.sources.tables import load_by_format, load_table, table_path

TABLE = "roster"
COLUMNS = ["emp_id", "firstname", "middlename", "lastname", "dob", "gender", "salary"]


def _roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, TABLE)


GENDER_REPORT_STATEMENT = """
SELECT gender, AVG(salary) AS avg_salary, COUNT(*) AS count
FROM employees
GROUP BY gender
ORDER BY avg_salary DESC NULLS LAST
"""


def roster_gender_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the roster as ``employees`` and report mean salary and head count per
    gender with one SQL statement, highest mean first."""
    register_view(_roster(spark, tables_dir), "employees")
    return run_sql(spark, GENDER_REPORT_STATEMENT)


ROSTER_GENDER_REPORT_SQL = """
SELECT gender, avg(salary)::DOUBLE AS avg_salary, count(*) AS count
FROM roster GROUP BY gender ORDER BY avg_salary DESC NULLS LAST
"""


def roster_high_earners(spark: SparkSession, tables_dir: str, bound: int = 3500) -> DataFrame:
    """Roster rows paid strictly more than ``bound``; the comparison reaches the scan."""
    return relational.keep_greater(_roster(spark, tables_dir), "salary", bound)


ROSTER_HIGH_EARNERS_SQL = "SELECT * FROM roster WHERE salary > 3500"


def roster_high_earner_report(spark: SparkSession, tables_dir: str, bound: int = 3500) -> DataFrame:
    """Among rows paid above ``bound``: mean salary and head count per gender, highest mean first."""
    earners = roster_high_earners(spark, tables_dir, bound)
    return aggregates.ranked_report(earners, ["gender"], "salary", "avg_salary", "count")


ROSTER_HIGH_EARNER_REPORT_SQL = """
SELECT gender, avg(salary)::DOUBLE AS avg_salary, count(*) AS count
FROM roster WHERE salary > 3500 GROUP BY gender ORDER BY avg_salary DESC
"""


def roster_mean_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary per gender value."""
    return aggregates.grouped_mean(_roster(spark, tables_dir), ["gender"], "salary", "avg_salary")


ROSTER_MEAN_BY_GENDER_SQL = "SELECT gender, avg(salary)::DOUBLE AS avg_salary FROM roster GROUP BY gender"


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First name, last name and salary of every roster row; only these columns are read."""
    return relational.select_columns(_roster(spark, tables_dir), "firstname", "lastname", "salary")


SELECT_COLUMNS_SQL = "SELECT firstname, lastname, salary FROM roster"


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The leading ``n`` roster rows in employee-number order."""
    return sinks.preview(_roster(spark, tables_dir), ["emp_id"], n)


PREVIEW_ROWS_SQL = "SELECT * FROM roster ORDER BY emp_id LIMIT 20"


def schema_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster's columns: position, name, short type name, nullability."""
    return sinks.schema_table(spark, _roster(spark, tables_dir))


SCHEMA_LISTING_SQL = """
SELECT (ordinal_position - 1)::BIGINT AS position, column_name AS name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      ELSE lower(data_type) END AS type,
       is_nullable = 'YES' AS nullable
FROM information_schema.columns WHERE table_name = 'roster'
"""


def format_named_load(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """The roster loaded through the data source named ``fmt``, unchanged."""
    return load_by_format(spark, fmt, table_path(tables_dir, TABLE))


FORMAT_NAMED_LOAD_SQL = "SELECT * FROM roster"


def check_columns_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster's columns are exactly the documented list, in order."""
    return expect_columns(spark, _roster(spark, tables_dir), COLUMNS)


CHECK_COLUMNS_EXACT_SQL = """
SELECT coalesce(list(column_name ORDER BY ordinal_position)
         = ['emp_id', 'firstname', 'middlename', 'lastname', 'dob', 'gender', 'salary'], false) AS passed
FROM information_schema.columns WHERE table_name = 'roster'
"""
