"""Command line: ``python -m tallyframe check TABLES_DIR`` runs the standard table checks.

Prints the report and the totals, and exits with status 0 when every check passed,
1 otherwise. The Spark session comes from the usual ``spark-submit`` / environment
configuration.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyframe")
    commands = parser.add_subparsers(dest="command", required=True)
    check = commands.add_parser("check", help="run the standard table checks")
    check.add_argument("tables_dir", help="folder holding <table>.parquet files")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from tallyframe.plans.checks import summarize
    from tallyframe.plans.table_checks import table_check_report

    spark = SparkSession.builder.appName("tallyframe-checks").getOrCreate()
    try:
        report = table_check_report(spark, args.tables_dir)
        for row in report.orderBy("position").collect():
            status = "PASS" if row["passed"] else "FAIL"
            detail = f"  ({row['error']})" if row["error"] else ""
            print(f"{row['position']:>2} {status} {row['name']}{detail}")
        totals = summarize(report).first()
        print(f"passed {totals['passed']} / {totals['total']}, failed {totals['failed']}")
        return 0 if totals["all_passed"] else 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
