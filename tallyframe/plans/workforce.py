"""Jobs that join employees' records with their pay: ``roster``, ``staff`` and ``dept_pay``.

``emp_id`` is the key of all three. Rows of roster or staff with the same emp_id are
copies of one record; dept_pay holds several rows for an employee, exact copies among
them. Tables are reduced to one row per employee before they are joined, so that copies
never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.text import single_spaced
from tallyframe.operators.lookup import attach
from tallyframe.operators.quantiles import medians
from tallyframe.operators.relational import dealt_by_key
from tallyframe.sources.storage import new_folder, write_table
from tallyframe.sources.tables import load_table


def iso_date(text: Column) -> Column:
    """``text`` as a date if it is a real one from year 1 on, written exactly YYYY-MM-DD; else NULL."""
    written = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~text.startswith("0000")
    return F.when(written, text.try_cast("date"))


def employee_master(roster: DataFrame, staff: DataFrame, pay: DataFrame) -> DataFrame:
    """One row per employee number in any of the three tables, with a checked date of birth and total pay."""
    roster, staff, pay = dealt_by_key("emp_id", roster, staff, pay)
    people = roster.dropDuplicates(["emp_id"]).withColumnRenamed("salary", "monthly_salary")
    ages = staff.dropDuplicates(["emp_id"]).select(
        "emp_id", F.col("name").alias("staff_name"), "age", F.col("salary").alias("yearly_salary")
    )
    paid = pay.distinct().groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("pay_rows"), F.sum(F.col("salary").cast("decimal(28,0)")).alias("total_pay")
    )
    joined = (
        people.withColumn("in_roster", F.lit(True)).join(ages, "emp_id", "full").join(paid, "emp_id", "full")
    )
    born = iso_date(F.col("dob"))
    return joined.select(
        "emp_id",
        F.when(F.col("in_roster"), F.col("firstname")).otherwise(F.col("staff_name")).alias("firstname"),
        "middlename",
        "lastname",
        "gender",
        born.alias("dob"),
        F.when(born.isNull(), F.col("dob")).alias("bad_dob"),
        "age",
        "monthly_salary",
        "yearly_salary",
        F.coalesce("pay_rows", F.lit(0)).cast("bigint").alias("pay_rows"),
        F.col("total_pay").cast("decimal(38,0)").alias("total_pay"),
    )


def employee_master_build(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Build the employee master, store it at ``path`` (by default a new shared folder) and return it.

    Names come from the roster, or from staff for an employee that the roster lacks. A
    date of birth that is no real YYYY-MM-DD date is set aside as text in ``bad_dob``.
    """
    tables = (load_table(spark, tables_dir, name) for name in ("roster", "staff", "dept_pay"))
    return write_table(employee_master(*tables), path or new_folder(spark))


EMPLOYEE_MASTER_BUILD_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM roster),
s AS (SELECT DISTINCT * FROM staff),
p AS (SELECT emp_id, count(*) AS pay_rows, sum(salary)::DECIMAL(38,0) AS total_pay
      FROM (SELECT DISTINCT * FROM dept_pay) GROUP BY emp_id),
born AS (
  SELECT *, CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dob >= '0001'
                 THEN TRY_CAST(dob AS DATE) END AS d FROM r)
SELECT emp_id, CASE WHEN born.emp_id IS NULL THEN s.name ELSE firstname END AS firstname, middlename, lastname,
       gender, d AS dob, CASE WHEN d IS NULL THEN dob END AS bad_dob, age, born.salary AS monthly_salary,
       s.salary AS yearly_salary, coalesce(pay_rows, 0) AS pay_rows, total_pay
FROM born FULL JOIN s USING (emp_id) FULL JOIN p USING (emp_id)
"""


def _genders(roster: DataFrame) -> DataFrame:
    """One row per employee: emp_id and gender in upper case, without extra spaces."""
    return roster.groupBy("emp_id").agg(F.max("gender").alias("gender")).select(
        "emp_id", F.upper(single_spaced(F.col("gender"))).alias("gender")
    )


def _department() -> Column:
    return F.lower(single_spaced(F.col("department"))).alias("department")


def department_gender_pay_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap between men's and women's median pay in each department, as a share of the men's.

    Each pay row counts once, with its employee's gender from the roster. Departments
    without women's or men's pay are listed with NULLs.
    """
    pay = load_table(spark, tables_dir, "dept_pay")
    dealt, roster = dealt_by_key("emp_id", pay, load_table(spark, tables_dir, "roster"))
    rows = dealt.join(_genders(roster), "emp_id").where(F.col("gender").isin("F", "M"))
    found = medians(rows.select(_department(), "gender", "salary"), ["department", "gender"], "salary")
    of = lambda column, gender: F.max(F.when(F.col("gender") == gender, F.col(column)))
    by_department = found.groupBy("department").agg(
        of("n", "F").alias("women"), of("n", "M").alias("men"),
        of("median", "F").alias("median_women"), of("median", "M").alias("median_men"),
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return attach(pay.select(_department()).distinct(), by_department, ["department"]).select(
        "department", count("women"), count("men"), "median_women", "median_men",
        F.try_divide(F.col("median_men") - F.col("median_women"), F.col("median_men")).alias("gap"),
    )


DEPARTMENT_GENDER_PAY_GAP_SQL = """
WITH g AS (SELECT DISTINCT emp_id, upper(trim(regexp_replace(gender, ' +', ' ', 'g'), ' ')) AS gender FROM roster),
p AS (SELECT lower(trim(regexp_replace(department, ' +', ' ', 'g'), ' ')) AS department, salary, gender
      FROM dept_pay LEFT JOIN g USING (emp_id)),
m AS (SELECT department, count(salary) FILTER (gender = 'F') AS women, count(salary) FILTER (gender = 'M') AS men,
             (median(salary) FILTER (gender = 'F'))::DOUBLE AS median_women,
             (median(salary) FILTER (gender = 'M'))::DOUBLE AS median_men
      FROM p GROUP BY department)
SELECT *, (median_men - median_women) / nullif(median_men, 0) AS gap FROM m
"""


def workforce_report_with_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees and total pay by department and gender, with totals per department, per gender and in all.

    An employee of two departments counts in both, and once per gender and in the
    company. So each is marked in one department, and the totals across departments count
    only the marks.
    """
    pay, roster = dealt_by_key("emp_id", load_table(spark, tables_dir, "dept_pay"), load_table(spark, tables_dir, "roster"))
    each = (
        pay.distinct()
        .join(_genders(roster), "emp_id", "left")
        .groupBy("emp_id", _department(), "gender")
        .agg(F.sum(F.col("salary").cast("decimal(28,0)")).alias("pay"))
    )
    first = F.row_number().over(Window.partitionBy("emp_id").orderBy("department")) == 1
    pairs = each.withColumn("marked", first.cast("bigint")).groupBy("department", "gender").agg(
        F.count(F.lit(1)).alias("employees"), F.sum("marked").alias("marked"), F.sum("pay").alias("pay")
    )
    none = F.lit(None).cast("string")
    level = lambda name, department, gender, employees: F.struct(
        F.lit(name).alias("level"), department.alias("department"), gender.alias("gender"),
        F.col(employees).alias("employees"), F.col("pay").alias("pay"),
    )
    levels = F.array(
        level("department and gender", F.col("department"), F.col("gender"), "employees"),
        level("department", F.col("department"), none, "employees"),
        level("gender", none, F.col("gender"), "marked"),
        level("company", none, none, "marked"),
    )
    return pairs.select(F.inline(levels)).groupBy("level", "department", "gender").agg(
        F.sum("employees").alias("employees"), F.sum("pay").cast("decimal(38,0)").alias("total_pay")
    )


WORKFORCE_REPORT_WITH_TOTALS_SQL = """
WITH g AS (SELECT DISTINCT emp_id, upper(trim(regexp_replace(gender, ' +', ' ', 'g'), ' ')) AS gender FROM roster),
p AS (SELECT emp_id, lower(trim(regexp_replace(department, ' +', ' ', 'g'), ' ')) AS department, gender, salary
      FROM (SELECT DISTINCT * FROM dept_pay) LEFT JOIN g USING (emp_id))
SELECT CASE grouping(department, gender) WHEN 0 THEN 'department and gender' WHEN 1 THEN 'department'
            WHEN 2 THEN 'gender' ELSE 'company' END AS level,
       department, gender, count(DISTINCT emp_id) AS employees, sum(salary)::DECIMAL(38,0) AS total_pay
FROM p GROUP BY GROUPING SETS ((department, gender), (department), (gender), ()) HAVING count(*) > 0
"""
