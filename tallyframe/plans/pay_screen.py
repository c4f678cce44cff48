"""Screening the department pay, and reports on the pay that passes.

Department names differ by letter case and spaces, rows are repeated, and some salaries
are missing or absurd. The screen sorts this out once; reports build on its sound rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import single_spaced
from tallyframe.operators.lookup import attach
from tallyframe.operators.quantiles import COPIES, UPTO, value_places, values_at
from tallyframe.sources.storage import new_folder, write_table
from tallyframe.sources.tables import load_table

#: Salaries further than this many quartile distances outside the quartiles are outliers.
OUTLIER_REACH = 1.5


def clean_department(department: Column) -> Column:
    return F.lower(single_spaced(department))


def screened_pay(pay: DataFrame) -> DataFrame:
    """The distinct rows of ``pay`` after cleaning, with ``copies`` and a ``verdict``.

    Quartiles are those of a department's distinct rows; they come from value counts, so
    a department of any size is fine.
    """
    rows = (
        pay.withColumn("department", clean_department(F.col("department")))
        .groupBy("emp_id", "name", "department", "salary")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    named = rows.where(F.col("department").isNotNull())
    quartiles = values_at(named, ["department"], "salary", {"q1": lambda n: n / 4, "q3": lambda n: 3 * n / 4})
    q1, q3 = F.col("q1"), F.col("q3")
    reach = (q3 - q1) * OUTLIER_REACH
    outside = (F.col("salary") < q1 - reach) | (F.col("salary") > q3 + reach)
    verdict = (
        F.when(F.col("department").isNull(), "no department")
        .when(F.col("salary").isNull(), "no salary")
        .when(outside, "outlier")
        .otherwise("ok")
    )
    return attach(rows, quartiles.drop("n"), ["department"]).select(
        "emp_id", "name", "department", "salary", "copies", verdict.alias("verdict")
    )


def department_pay_screen(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Screen the department pay and return every distinct row with its verdict.

    Rows found sound are stored as a table at ``path``/sound and all others at
    ``path``/quarantine; ``path`` is by default a new shared folder.
    """
    path = path or new_folder(spark)
    # Written once as a whole, so that both tables come from the same pass.
    screened = write_table(screened_pay(load_table(spark, tables_dir, "dept_pay")), f"{path}/screened")
    sound = write_table(screened.where("verdict = 'ok'"), f"{path}/sound")
    return sound.union(write_table(screened.where("verdict != 'ok'"), f"{path}/quarantine"))


DEPARTMENT_PAY_SCREEN_SQL = """
WITH p AS (
  SELECT emp_id, name, lower(trim(regexp_replace(department, ' +', ' ', 'g'), ' ')) AS department, salary,
         count(*) AS copies FROM dept_pay GROUP BY ALL),
placed AS (
  SELECT department, salary, count(*) OVER (PARTITION BY department ORDER BY salary) AS upto,
         count(*) OVER (PARTITION BY department) AS n
  FROM p WHERE salary IS NOT NULL AND department IS NOT NULL),
q AS (SELECT department, min(salary) FILTER (4 * upto >= n) AS q1, min(salary) FILTER (4 * upto >= 3 * n) AS q3
      FROM placed GROUP BY department)
SELECT emp_id, name, department, salary, copies,
       CASE WHEN department IS NULL THEN 'no department' WHEN salary IS NULL THEN 'no salary'
            WHEN salary < q1 - 1.5 * (q3 - q1) OR salary > q3 + 1.5 * (q3 - q1) THEN 'outlier' ELSE 'ok' END AS verdict
FROM p LEFT JOIN q USING (department)
"""


def company_pay_deciles(spark: SparkSession, tables_dir: str, groups: int = 10) -> DataFrame:
    """Employees with sound pay in ``groups`` equal groups, lowest to highest paid.

    Employees are counted per amount of pay, and an amount on the border of two groups is
    split between them. So the employees are never numbered one by one.
    """
    sound = screened_pay(load_table(spark, tables_dir, "dept_pay")).where("verdict = 'ok'")
    pay = sound.groupBy("emp_id").agg(F.sum(F.col("salary").cast("decimal(28,0)")).cast("decimal(38,0)").alias("pay"))
    placed = value_places(pay, [], "pay")
    employees, total = placed.agg(F.max(UPTO), F.sum((F.col("pay") * F.col(COPIES)).cast("decimal(38,0)"))).first()
    employees = employees or 0
    ends = [employees * i // groups for i in range(groups + 1)]
    group = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("decile"), F.lit(ends[i]).alias("begin"), F.lit(ends[i + 1]).alias("end"))
        for i in range(groups)
    ]))
    within = F.least(UPTO, "group.end") - F.greatest(F.col(UPTO) - F.col(COPIES), F.col("group.begin"))
    return (
        placed.select("pay", COPIES, UPTO, group.alias("group"))
        .select("group.decile", "pay", within.alias("n"))
        .where("n > 0")
        .groupBy("decile")
        .agg(
            F.sum("n").alias("employees"),
            F.min("pay").alias("lowest_pay"),
            F.max("pay").alias("highest_pay"),
            F.sum((F.col("pay") * F.col("n")).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_pay"),
        )
        .withColumn("share", F.try_divide(F.col("total_pay").cast("double"), F.lit(float(total or 0))))
    )


COMPANY_PAY_DECILES_SQL = f"""
WITH e AS (SELECT emp_id, sum(salary)::DECIMAL(38,0) AS pay FROM ({DEPARTMENT_PAY_SCREEN_SQL})
           WHERE verdict = 'ok' GROUP BY emp_id),
placed AS (SELECT pay, row_number() OVER (ORDER BY pay) AS place, count(*) OVER () AS n, sum(pay) OVER () AS total FROM e),
d AS (SELECT pay, total, (SELECT min(i) FROM range(1, 11) t(i) WHERE place <= i * n // 10) AS decile FROM placed)
SELECT decile::INTEGER AS decile, count(*) AS employees, min(pay) AS lowest_pay, max(pay) AS highest_pay,
       sum(pay)::DECIMAL(38,0) AS total_pay, sum(pay)::DOUBLE / nullif(any_value(total)::DOUBLE, 0) AS share
FROM d GROUP BY decile
"""


def departments_sharing_staff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two departments with staff in common: how many employees, and how large the overlap is.

    Employees with the same set of departments are counted together first, so pairs are
    formed once per set and not once per employee.
    """
    belongs = (
        load_table(spark, tables_dir, "dept_pay")
        .select("emp_id", clean_department(F.col("department")).alias("department"))
        .where(F.col("department").isNotNull())
    )
    sets = (
        belongs.groupBy("emp_id").agg(F.sort_array(F.collect_set("department")).alias("departments"))
        .groupBy("departments").agg(F.count(F.lit(1)).alias("employees"))
    )
    pairs = (
        sets.where(F.size("departments") > 1)
        .select("employees", "departments", F.posexplode("departments").alias("at", "department_a"))
        .select("employees", "department_a", F.explode(F.expr("slice(departments, at + 2, size(departments))")).alias("department_b"))
        .groupBy("department_a", "department_b").agg(F.sum("employees").alias("shared"))
    )
    sizes = sets.select("employees", F.explode("departments").alias("department")).groupBy("department").agg(
        F.sum("employees").alias("size")
    )
    size = lambda side: sizes.select(F.col("department").alias(f"department_{side}"), F.col("size").alias(f"size_{side}"))
    combined = F.col("size_a") + F.col("size_b") - F.col("shared")
    return attach(attach(pairs, size("a"), ["department_a"]), size("b"), ["department_b"]).select(
        "department_a", "department_b", "shared", combined.alias("combined"), (F.col("shared") / combined).alias("overlap")
    )


DEPARTMENTS_SHARING_STAFF_SQL = """
WITH b AS (SELECT DISTINCT emp_id, lower(trim(regexp_replace(department, ' +', ' ', 'g'), ' ')) AS department
           FROM dept_pay WHERE department IS NOT NULL),
n AS (SELECT department, count(*) AS size FROM b GROUP BY department),
s AS (SELECT a.department AS department_a, c.department AS department_b, count(*) AS shared
      FROM b a JOIN b c USING (emp_id) WHERE a.department < c.department GROUP BY ALL)
SELECT department_a, department_b, shared, x.size + y.size - shared AS combined,
       shared / (x.size + y.size - shared) AS overlap
FROM s JOIN n x ON x.department = department_a JOIN n y ON y.department = department_b
"""
