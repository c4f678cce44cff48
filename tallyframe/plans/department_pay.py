"""Jobs over ``dept_pay``: pay rows per employee and department.

``dept_pay`` is the largest table and its departments are skewed (one holds about
a tenth of all rows, and any one may hold far more). Every job here keeps a
department's rows off a single task: aggregates combine partially per task, and
the ranking jobs use the slice-and-carry operators in ``operators.windows``.
Departments are compared exactly (case and spaces matter) and NULL is a group.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the stored
tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import aggregates, ordering, windows
from tallyframe.operators.ordering import asc, desc
from tallyframe.sources.local import integer_range
from tallyframe.sources.tables import load_table

TABLE = "dept_pay"
PAY_ORDER = [desc("salary")]
UNIQUE_PAY_ORDER = [desc("salary"), asc("emp_id"), asc("name", nulls_first=True)]


def _pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, TABLE)


def department_pay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean salary and row count per department, in one pass."""
    return aggregates.grouped_stats(_pay(spark, tables_dir), ["department"], "salary", "avg_salary", "n")


DEPARTMENT_PAY_STATS_SQL = """
SELECT department, avg(salary)::DOUBLE AS avg_salary, count(*) AS n
FROM dept_pay GROUP BY department
"""


def department_pay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: rows, non-NULL salaries, mean, sample stddev, min and max salary."""
    return aggregates.numeric_profile(_pay(spark, tables_dir), ["department"], "salary")


DEPARTMENT_PAY_PROFILE_SQL = """
SELECT department, count(*) AS rows, count(salary) AS n, avg(salary)::DOUBLE AS mean,
       stddev_samp(salary) AS stddev, min(salary) AS min_salary, max(salary) AS max_salary
FROM dept_pay GROUP BY department
"""


def rank_in_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pay row with its salary rank in its department, highest first, ties sharing."""
    pay = _pay(spark, tables_dir)
    ranked = windows.rank_within(pay, ["department"], PAY_ORDER, "rank")
    return ranked.select("emp_id", "name", "department", "salary", "rank")


RANK_IN_DEPARTMENT_SQL = """
SELECT emp_id, name, department, salary,
       rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST)::INTEGER AS rank
FROM dept_pay
"""


def number_in_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pay row with its 1-based position in its department by salary, highest first.

    Ties are broken by emp_id, then name (NULL first); rows still tied are copies.
    """
    pay = _pay(spark, tables_dir)
    numbered = windows.number_within(pay, ["department"], UNIQUE_PAY_ORDER, "row_number")
    return numbered.select("emp_id", "name", "department", "salary", F.col("row_number").cast("int").alias("row_number"))


NUMBER_IN_DEPARTMENT_SQL = """
SELECT emp_id, name, department, salary,
       row_number() OVER (PARTITION BY department
                          ORDER BY salary DESC NULLS LAST, emp_id ASC, name ASC NULLS FIRST)::INTEGER
         AS row_number
FROM dept_pay
"""


def top3_paid_per_department(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Pay rows ranked within the top ``k`` of their department by salary, ties included."""
    pay = _pay(spark, tables_dir)
    top = windows.top_ranked_within(pay, ["department"], PAY_ORDER, k, "rank")
    return top.select("emp_id", "name", "department", "salary", "rank")


TOP3_PAID_PER_DEPARTMENT_SQL = """
SELECT * FROM (
  SELECT emp_id, name, department, salary,
         rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST)::INTEGER AS rank
  FROM dept_pay) WHERE rank <= 3
"""


def top_paid_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` highest-paid rows with a salary, in a fixed order."""
    pay = _pay(spark, tables_dir).where(F.col("salary").isNotNull())
    order = [desc("salary"), asc("emp_id"), asc("department", nulls_first=True), asc("name", nulls_first=True)]
    return ordering.top_rows(pay, order, n).select("emp_id", "name", "department", "salary")


TOP_PAID_ROWS_SQL = """
SELECT emp_id, name, department, salary FROM dept_pay WHERE salary IS NOT NULL
ORDER BY salary DESC, emp_id ASC, department ASC NULLS FIRST, name ASC NULLS FIRST LIMIT 100
"""


def sort_descending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pay rows, highest salary first, NULL salaries last."""
    return ordering.sort_rows(_pay(spark, tables_dir), [desc("salary")])


SORT_DESCENDING_SQL = "SELECT emp_id, name, department, salary FROM dept_pay ORDER BY salary DESC NULLS LAST"


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of pay rows, copies and NULL-bearing rows included."""
    return aggregates.row_count(_pay(spark, tables_dir), "n")


ROW_COUNT_SQL = "SELECT count(*) AS n FROM dept_pay"


def integer_range_over_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integers from 0 up, one for every pay row; executors generate them from the row count alone."""
    return integer_range(spark, _pay(spark, tables_dir).count())


INTEGER_RANGE_OVER_TABLE_SQL = "SELECT unnest(range((SELECT count(*) FROM dept_pay))) AS id"


def check_department_ranks(
    spark: SparkSession, tables_dir: str, department: str = "Engineering"
) -> DataFrame:
    """Self-check of the ranking: ``department`` holds salary ranks 1 and 2.

    ``rows`` is the number of ranked rows (the table's row count). The flags come
    from the department's two highest distinct salaries, so no department is sorted.
    """
    pay = _pay(spark, tables_dir)
    flags = windows.rank_flags(pay, F.col("department") == F.lit(department), PAY_ORDER, [1, 2], "rows")
    return flags.select(
        "rows", "has_rank_1", "has_rank_2", (F.col("has_rank_1") & F.col("has_rank_2")).alias("passed")
    )


CHECK_DEPARTMENT_RANKS_SQL = """
WITH r AS (
  SELECT department, rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) AS rnk
  FROM dept_pay)
SELECT count(*) AS rows,
       coalesce(bool_or(department = 'Engineering' AND rnk = 1), false) AS has_rank_1,
       coalesce(bool_or(department = 'Engineering' AND rnk = 2), false) AS has_rank_2,
       coalesce(bool_or(department = 'Engineering' AND rnk = 1), false)
         AND coalesce(bool_or(department = 'Engineering' AND rnk = 2), false) AS passed
FROM r
"""
