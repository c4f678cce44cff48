"""tallyframe: table reports, rankings, JSON Lines parsing and table checks on Spark.

Every operator is a plain function from Spark DataFrames to a DataFrame, running on
the caller's own session, on one machine or a cluster. Subpackages:

* ``sources``   -- stored tables, format-named loads, caller-side rows, JSON Lines
* ``operators`` -- projections, filters, aggregates, orderings, rankings, sinks, SQL
* ``functions`` -- column expressions and guarded Python UDFs
* ``plans``     -- the named jobs over the HR tables, and declarative table checks

The most used functions are importable from the package itself.
"""

from tallyframe.functions.arithmetic import exact_square
from tallyframe.functions.python_udfs import apply_scalar, map_elements, scalar_udf
from tallyframe.operators.aggregates import (
    describe_columns,
    global_mean,
    grouped_mean,
    grouped_stats,
    numeric_profile,
    ranked_report,
    row_count,
)
from tallyframe.operators.ordering import (
    SortKey,
    asc,
    desc,
    extreme_rows,
    first_row,
    row_at,
    sort_rows,
    top_rows,
    value_at,
)
from tallyframe.operators.relational import derive, keep_greater, keep_where, select_columns
from tallyframe.operators.sinks import collect_capped, collect_rows, preview, schema_table
from tallyframe.operators.sql import register_view, run_sql
from tallyframe.operators.windows import (
    number_within,
    rank_flags,
    rank_within,
    top_numbered_within,
    top_ranked_within,
)
from tallyframe.plans.checks import (
    Check,
    expect_aggregate,
    expect_columns,
    expect_columns_include,
    expect_contains,
    expect_count,
    expect_value_at,
    run_checks,
    summarize,
)
from tallyframe.sources.local import integer_range, rows_to_table, values_to_table
from tallyframe.sources.tables import load_by_format, load_table

__version__ = "0.1.0"

__all__ = [
    "Check", "SortKey", "apply_scalar", "asc", "collect_capped", "collect_rows", "derive", "desc",
    "describe_columns", "exact_square", "expect_aggregate", "expect_columns", "expect_columns_include",
    "expect_contains", "expect_count", "expect_value_at", "extreme_rows", "first_row", "global_mean",
    "grouped_mean", "grouped_stats", "integer_range", "keep_greater", "keep_where",
    "load_by_format", "load_table", "map_elements", "number_within", "numeric_profile",
    "preview", "rank_flags", "rank_within", "ranked_report", "register_view",
    "row_at", "row_count", "rows_to_table", "run_checks", "run_sql", "scalar_udf", "schema_table",
    "select_columns", "sort_rows", "summarize", "top_numbered_within", "top_ranked_within", "top_rows",
    "value_at", "values_to_table",
]
