"""Named jobs over the HR tables, built from the operators, and declarative table checks.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the stored
Parquet tables under ``tables_dir``.
"""
