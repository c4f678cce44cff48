"""Jobs over ``staff``: name, age and yearly salary per employee.

Ages and salaries are used as stored (0, negative and implausible values count);
rows sharing an emp_id are identical copies, so emp_id completes any age order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import aggregates, ordering, relational
from tallyframe.operators.ordering import asc
from tallyframe.operators.sql import register_view, run_sql
from tallyframe.plans.checks import expect_aggregate, expect_columns_include, expect_value_at
from tallyframe.sources.tables import load_table

TABLE = "staff"


def _staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, TABLE)


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every staff column: non-NULL count, mean, stddev, min and max, in one scan."""
    return aggregates.describe_columns(_staff(spark, tables_dir))


DESCRIBE_COLUMNS_SQL = """
SELECT 'emp_id' AS summary_column, count(emp_id) AS n, avg(emp_id)::DOUBLE AS mean,
       stddev_samp(emp_id - (SELECT min(emp_id) FROM staff)) AS stddev, min(emp_id)::VARCHAR AS min_value, max(emp_id)::VARCHAR AS max_value
FROM staff
UNION ALL
SELECT 'name', count(name), NULL::DOUBLE, NULL::DOUBLE, min(name), max(name) FROM staff
UNION ALL
SELECT 'age', count(age), avg(age)::DOUBLE, stddev_samp(age - (SELECT min(age) FROM staff)), min(age)::VARCHAR, max(age)::VARCHAR FROM staff
UNION ALL
SELECT 'salary', count(salary), avg(salary)::DOUBLE, stddev_samp(salary - (SELECT min(salary) FROM staff)),
       min(salary)::VARCHAR,
       max(salary)::VARCHAR FROM staff
"""


def youngest_staff_top20(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` youngest staff rows with a known age, by age then emp_id."""
    known = _staff(spark, tables_dir).where(F.col("age").isNotNull())
    return ordering.top_rows(known, [asc("age"), asc("emp_id")], n)


YOUNGEST_STAFF_TOP20_SQL = "SELECT * FROM staff WHERE age IS NOT NULL ORDER BY age, emp_id LIMIT 20"


def sort_ascending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All staff rows by age ascending, NULL ages first."""
    return ordering.sort_rows(_staff(spark, tables_dir), [asc("age")])


SORT_ASCENDING_SQL = "SELECT * FROM staff ORDER BY age ASC NULLS FIRST"


def first_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staff row with the smallest emp_id."""
    return ordering.first_row(_staff(spark, tables_dir), ["emp_id"])


FIRST_ROW_SQL = "SELECT * FROM staff ORDER BY emp_id LIMIT 1"


def extreme_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The youngest (smallest emp_id on ties) and oldest (largest emp_id on ties) staff rows."""
    return ordering.extreme_rows(_staff(spark, tables_dir), ["age", "emp_id"], ["emp_id", "name", "age"])


EXTREME_ROWS_SQL = """
(SELECT 'first' AS side, emp_id, name, age FROM staff WHERE age IS NOT NULL ORDER BY age, emp_id LIMIT 1)
UNION ALL
(SELECT 'last', emp_id, name, age FROM staff WHERE age IS NOT NULL ORDER BY age DESC, emp_id DESC LIMIT 1)
"""


def staff_older_than_28(spark: SparkSession, tables_dir: str, bound: int = 28) -> DataFrame:
    """Staff rows strictly older than ``bound``."""
    return relational.keep_greater(_staff(spark, tables_dir), "age", bound)


STAFF_OLDER_THAN_28_SQL = "SELECT * FROM staff WHERE age > 28"


def global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean staff salary over the whole table (one row, NULL when no salary is known)."""
    return aggregates.global_mean(_staff(spark, tables_dir), "salary", "mean_salary")


GLOBAL_MEAN_SQL = "SELECT avg(salary)::DOUBLE AS mean_salary FROM staff"


def register_view_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register ``jobs`` and then ``staff`` under the view name ``people``; read ``people`` back.

    The second registration replaces the first, so the result is the staff table.
    """
    register_view(load_table(spark, tables_dir, "jobs"), "people")
    register_view(_staff(spark, tables_dir), "people")
    return run_sql(spark, "SELECT * FROM people")


REGISTER_VIEW_ROUNDTRIP_SQL = "SELECT * FROM staff"


def check_aggregate(
    spark: SparkSession, tables_dir: str, value: float = 58750, tolerance: float = 0.5
) -> DataFrame:
    """The mean staff salary is within ``tolerance`` of ``value``."""
    return expect_aggregate(_staff(spark, tables_dir), F.avg("salary"), value, tolerance)


CHECK_AGGREGATE_SQL = """
SELECT avg(salary)::DOUBLE AS actual, coalesce(abs(avg(salary) - 58750) <= 0.5, false) AS passed FROM staff
"""

YOUNGEST_ORDER = [asc("age", nulls_first=False), asc("emp_id")]
OLDEST_LAST_ORDER = [asc("age", nulls_first=True), asc("emp_id")]


def check_value_at_first(spark: SparkSession, tables_dir: str, value: int = 18) -> DataFrame:
    """The first age by age (NULLs last), then emp_id, equals ``value``."""
    return expect_value_at(_staff(spark, tables_dir), YOUNGEST_ORDER, 0, "age", value)


CHECK_VALUE_AT_FIRST_SQL = """
SELECT a AS actual, coalesce(a = 18, false) AS passed
FROM (SELECT (SELECT age FROM staff ORDER BY age ASC NULLS LAST, emp_id ASC LIMIT 1) AS a)
"""


def check_value_at_last(spark: SparkSession, tables_dir: str, value: str = "Korin") -> DataFrame:
    """The name on the last row by age (NULLs first), then emp_id, equals ``value``."""
    checked = expect_value_at(_staff(spark, tables_dir), OLDEST_LAST_ORDER, -1, "name", value, also=["emp_id"])
    return checked.select(F.col("emp_id").alias("last_emp_id"), "actual", "passed")


CHECK_VALUE_AT_LAST_SQL = """
SELECT t.emp_id AS last_emp_id, t.name AS actual, coalesce(t.name = 'Korin', false) AS passed
FROM (SELECT 1 AS one) d
LEFT JOIN (SELECT emp_id, name FROM staff ORDER BY age DESC NULLS LAST, emp_id DESC LIMIT 1) t ON true
"""


def check_columns_include(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff has the columns name, age and bonus (bonus is expected to be missing)."""
    return expect_columns_include(spark, _staff(spark, tables_dir), ["name", "age", "bonus"])


CHECK_COLUMNS_INCLUDE_SQL = """
SELECT n.column_name, c.column_name IS NOT NULL AS present,
       bool_and(c.column_name IS NOT NULL) OVER () AS passed
FROM (VALUES ('name'), ('age'), ('bonus')) n(column_name)
LEFT JOIN information_schema.columns c ON c.table_name = 'staff' AND c.column_name = n.column_name
"""
