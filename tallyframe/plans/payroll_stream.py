"""Each name's latest known salary, kept up to date from a stream of payroll lines.

The stored table is a row of versions, one per batch of lines. A batch merges its lines
into the version before it and writes the next one, so a batch that is repeated after a
stop writes the same version again and readers always find a whole one. The stream's own
progress lies beside the versions; a new run goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.feeds import PAYROLL_FIELDS, PAYROLL_JSON_PARSE_SQL
from tallyframe.sources.json_lines import parse_json_lines
from tallyframe.sources.storage import new_folder
from tallyframe.sources.tables import load_table, table_path

SALARIES = "name string, salary bigint, line_no bigint"
#: Holds no rows and stands before the first batch.
EMPTY_VERSION = -1


def latest_by_name(rows: DataFrame) -> DataFrame:
    """Per name the salary of the row with the highest line_no."""
    last = F.max(F.struct("line_no", "salary"))
    return rows.groupBy("name").agg(last.alias("last")).select("name", "last.salary", "last.line_no")


def known_salaries(lines: DataFrame) -> DataFrame:
    """name, salary and line_no of the payroll lines that state both a name and a salary."""
    parsed = parse_json_lines(lines, "line", PAYROLL_FIELDS, keep=["line_no"], lenient_strings=True)
    return parsed.where("name is not null and salary is not null").select("name", "salary", "line_no")


def stored_salaries(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest version of the table at ``path``, or the newest one older than ``before``."""
    versions = spark.read.schema(f"{SALARIES}, version int").parquet(path)
    if before is not None:
        versions = versions.where(F.col("version") < before)
    newest = versions.select("version").distinct().agg(F.max("version")).first()[0]
    # With no row in any version the newest is unknown, and every one of them is empty.
    return versions.where(F.col("version") == F.lit(newest)).drop("version")


def take_in_lines(lines: DataFrame, path: str) -> None:
    """Merge all lines (line_no, line) that the stream ``lines`` offers now into the table at ``path``.

    A later call with the same ``path`` takes in what has arrived since. Lines may come in
    any order and more than once.
    """
    spark = lines.sparkSession
    spark.createDataFrame([], SALARIES).write.mode("ignore").parquet(f"{path}/version={EMPTY_VERSION}")

    def merge(batch: DataFrame, number: int) -> None:
        earlier = stored_salaries(batch.sparkSession, path, before=number)
        # Reduced before the union: a batch may hold many lines of one name.
        merged = latest_by_name(earlier.union(latest_by_name(known_salaries(batch))))
        merged.write.mode("overwrite").parquet(f"{path}/version={number}")

    query = (
        lines.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{path}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def payroll_feed_latest(
    spark: SparkSession, tables_dir: str, path: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Read the payroll lines as a stream into the table at ``path`` and return the table.

    ``path`` is by default a new shared folder. Give the same one again to take in only
    the files that were added since.
    """
    path = path or new_folder(spark)
    schema = load_table(spark, tables_dir, "payroll_lines").schema
    # As a pattern, the path may name one file as well as a folder of files.
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(
        table_path(tables_dir, "{payroll_lines}")
    )
    take_in_lines(lines, path)
    return stored_salaries(spark, path)


PAYROLL_FEED_LATEST_SQL = f"""
SELECT name, arg_max(salary, line_no) AS salary, max(line_no) AS line_no FROM ({PAYROLL_JSON_PARSE_SQL})
WHERE name IS NOT NULL AND salary IS NOT NULL GROUP BY name
"""
