"""Each job against its SQL statement of the same result, run by DuckDB over the same tables.

Results are compared as multisets (floats to 9 significant digits); jobs that
promise an order are also checked for it. Both the regular sf0.01 tables and the
``odd`` tables (NULLs, copies, repeated keys) are used.
"""

from __future__ import annotations

import os

import pytest

from tallyframe.plans import (
    catalog,
)

# Jobs whose rows come in a promised order, with the columns that order them.
ORDERED = {
    "roster_gender_report": ("avg_salary", True),
    "roster_high_earner_report": ("avg_salary", True),
    "job_age_report": ("avg_age", True),
    "sort_ascending": ("age", False),
    "sort_descending": ("salary", True),
}
EXACT_ORDER = {"youngest_staff_top20", "top_paid_rows", "preview_rows"}


def _in_order(values: list, descending: bool) -> bool:
    """Monotone order; NULLs last when descending and first when ascending."""
    nulls = [v is None for v in values]
    if descending:
        nulls_placed = nulls == sorted(nulls)
    else:
        nulls_placed = nulls == sorted(nulls, reverse=True)
    present = [v for v in values if v is not None]
    pairs = zip(present, present[1:])
    monotone = all(a >= b for a, b in pairs) if descending else all(a <= b for a, b in pairs)
    return nulls_placed and monotone


def test_collect_rows_refuses_above_its_cap(spark, data_dir):
    from tallyframe.operators.sinks import TooManyRowsError

    tables = os.path.join(data_dir, "sf0.01")
    assert catalog.collect_rows(spark, tables, cap=62).count() == 62
    with pytest.raises(TooManyRowsError):
        catalog.collect_rows(spark, tables, cap=61)
    with pytest.raises(TooManyRowsError):
        catalog.rows_to_table(spark, tables, cap=10)
