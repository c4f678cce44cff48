"""Result comparison for differential tests: Spark rows against DuckDB rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Sequence
from decimal import Decimal

import duckdb

TABLES = [
    "dept_pay", "roster", "staff", "products", "people_lines", "payroll_lines",
    "numbers", "jobs", "languages",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def _norm(value, digits: int):
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    return value


def normalize(rows: Sequence[tuple], digits: int = 9) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def same_multiset(actual: Sequence[tuple], expected: Sequence[tuple], digits: int = 9) -> tuple[bool, str]:
    a, e = Counter(normalize(actual, digits)), Counter(normalize(expected, digits))
    if a == e:
        return True, ""
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    return False, f"rows {sum(a.values())} vs {sum(e.values())}; missing {missing}; extra {extra}"
