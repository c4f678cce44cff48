"""Jobs over the smaller tables: ``products``, ``jobs``, ``languages`` and ``numbers``.

Some of these jobs bring rows to the caller and back (``rows_to_table``,
``values_to_table``, ``collect_rows``); they do so under a row cap and fail rather
than truncate above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.arithmetic import exact_square
from tallyframe.functions.python_udfs import apply_scalar, map_elements
from tallyframe.operators import aggregates, relational, sinks
from tallyframe.operators.sql import register_view, run_sql
from tallyframe.plans.checks import expect_contains, expect_count
from tallyframe.sources import local
from tallyframe.sources.tables import load_table

# ---------------------------------------------------------------- products


def _products_view(spark: SparkSession, tables_dir: str) -> None:
    register_view(load_table(spark, tables_dir, "products"), "products")


def sql_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the product list as ``products`` and select those priced above 100 in SQL."""
    _products_view(spark, tables_dir)
    return run_sql(spark, "SELECT * FROM products WHERE price > 100")


SQL_FILTER_SQL = "SELECT * FROM products WHERE price > 100"


def sql_global_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean product price through a SQL statement with an alias."""
    _products_view(spark, tables_dir)
    return run_sql(spark, "SELECT AVG(price) AS avg_price FROM products")


SQL_GLOBAL_MEAN_SQL = "SELECT avg(price)::DOUBLE AS avg_price FROM products"

# ---------------------------------------------------------------- jobs


def job_age_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean age and head count per job title, highest mean first, NULL mean last."""
    jobs = load_table(spark, tables_dir, "jobs")
    return aggregates.ranked_report(jobs, ["job"], "age", "avg_age", "count")


JOB_AGE_REPORT_SQL = """
SELECT job, avg(age)::DOUBLE AS avg_age, count(*) AS count FROM jobs GROUP BY job
ORDER BY avg_age DESC NULLS LAST
"""


def jobs_over_25(spark: SparkSession, tables_dir: str, bound: int = 25) -> DataFrame:
    """People in the jobs table strictly older than ``bound``."""
    return relational.keep_greater(load_table(spark, tables_dir, "jobs"), "age", bound)


JOBS_OVER_25_SQL = "SELECT * FROM jobs WHERE age > 25"


def check_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Among people older than 25, the job column holds both 'Developer' and 'Pilot'."""
    jobs = load_table(spark, tables_dir, "jobs")
    return expect_contains(jobs, "job", ["Developer", "Pilot"], F.col("age") > 25)


CHECK_CONTAINS_SQL = """
WITH v(value) AS (VALUES ('Developer'), ('Pilot')),
f AS (SELECT value, EXISTS (SELECT 1 FROM jobs WHERE age > 25 AND job = v.value) AS found FROM v)
SELECT value, found, bool_and(found) OVER () AS passed FROM f
"""

# ---------------------------------------------------------------- languages


def _languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "languages")


def languages_after_2000(spark: SparkSession, tables_dir: str, year: int = 2000) -> DataFrame:
    """Languages first released strictly after ``year``."""
    return relational.keep_greater(_languages(spark, tables_dir), "year", year)


LANGUAGES_AFTER_2000_SQL = "SELECT * FROM languages WHERE year > 2000"


def rows_to_table(spark: SparkSession, tables_dir: str, cap: int = sinks.DEFAULT_COLLECT_CAP) -> DataFrame:
    """Collect the languages as plain tuples and rebuild a table from them and column names.

    Types are inferred from the values; the stored types are used only when inference
    cannot decide (no rows, or a column that is NULL everywhere).
    """
    stored = _languages(spark, tables_dir).select("language", "year")
    tuples = local.gather_tuples(stored, cap)
    return local.rows_to_table(spark, tuples, ["language", "year"], fallback_schema=stored.schema)


ROWS_TO_TABLE_SQL = "SELECT language, year FROM languages"


def values_to_table(spark: SparkSession, tables_dir: str, cap: int = sinks.DEFAULT_COLLECT_CAP) -> DataFrame:
    """Collect the known release years as a list and distribute it as column ``value``."""
    known = _languages(spark, tables_dir).where(F.col("year").isNotNull())
    years = local.gather_values(known, "year", cap)
    return local.values_to_table(spark, years, T.LongType())


VALUES_TO_TABLE_SQL = "SELECT year AS value FROM languages WHERE year IS NOT NULL"


def collect_rows(spark: SparkSession, tables_dir: str, cap: int = sinks.DEFAULT_COLLECT_CAP) -> DataFrame:
    """Every language row brought to the caller, refusing if there are more than ``cap``."""
    return sinks.collect_rows(_languages(spark, tables_dir), cap)


COLLECT_ROWS_SQL = "SELECT * FROM languages"


def check_row_count(spark: SparkSession, tables_dir: str, expected: int = 62) -> DataFrame:
    """The languages table has exactly ``expected`` rows."""
    return expect_count(_languages(spark, tables_dir), expected)


CHECK_ROW_COUNT_SQL = "SELECT count(*) AS actual, count(*) = 62 AS passed FROM languages"


def check_count_where(spark: SparkSession, tables_dir: str, expected: int = 20) -> DataFrame:
    """Exactly ``expected`` languages were first released after 2000."""
    return expect_count(_languages(spark, tables_dir), expected, F.col("year") > 2000)


CHECK_COUNT_WHERE_SQL = """
SELECT count(*) FILTER (WHERE year > 2000) AS actual, count(*) FILTER (WHERE year > 2000) = 20 AS passed
FROM languages
"""

# ---------------------------------------------------------------- numbers


def _numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "numbers")


def derive_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each number with its exact 64-bit square (NULL on overflow), as a JVM expression."""
    return relational.derive(_numbers(spark, tables_dir), {"squared": exact_square("number")})


DERIVE_SQUARE_SQL = """
SELECT number,
       CASE WHEN number::HUGEINT * number::HUGEINT <= 9223372036854775807
            THEN (number::HUGEINT * number::HUGEINT)::BIGINT END AS squared
FROM numbers
"""


def scalar_udf_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each number with ``square`` applied as a Python UDF declared to return ``int``.

    Squares beyond 32 bits become NULL rather than wrapping or failing the job. The
    function is defined inline so that it travels to the executors with the job.
    """

    def square(x: int) -> int:
        return x * x

    return apply_scalar(_numbers(spark, tables_dir), square, "number", "squared", T.IntegerType())


SCALAR_UDF_SQUARE_SQL = """
SELECT number,
       CASE WHEN number::HUGEINT * number::HUGEINT <= 2147483647
            THEN (number::HUGEINT * number::HUGEINT)::INTEGER END AS squared
FROM numbers
"""


def map_square_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A square function mapped over the numbers as a collection, element by element,
    with a 64-bit result."""

    def square(x: int) -> int:
        return x * x

    return map_elements(_numbers(spark, tables_dir), "number", square, T.LongType(), "value")


MAP_SQUARE_VALUES_SQL = """
SELECT CASE WHEN number::HUGEINT * number::HUGEINT <= 9223372036854775807
            THEN (number::HUGEINT * number::HUGEINT)::BIGINT END AS value
FROM numbers
"""
