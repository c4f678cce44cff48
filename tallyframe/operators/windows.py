"""Ranking and numbering within groups, safe against a group holding much of the table.

A plain ``Window.partitionBy(group)`` sorts each group inside one task, so one
department with a third of all rows becomes one task with a third of the data.
These operators avoid that:

* ``number_within`` range-partitions rows on ``(group, order)``. A large group is
  cut into consecutive ranges (slices) handled by different tasks; each task numbers
  its own slice, and a small broadcast table adds the rows of the same group in
  earlier slices. ``running_count`` does the same with a per-slice window and a
  carry table bounded by the slice count, for weighted counts and for inputs with
  too many groups to broadcast one row per group.
* ``rank_within`` first pre-aggregates rows into ``(group, value)`` counts. The rank
  of a value is 1 plus the rows of higher values: a window over the counts when
  their table is proven small, else a running count over range slices of it. The
  ranks are joined back onto the rows, broadcast when small.
* ``top_ranked_within`` keeps only the ``k`` highest distinct values per group,
  with a per-task group limit before the shuffle, so the lookup is tiny and the rows
  are never shuffled. ``top_numbered_within`` keeps the first ``k`` rows per group
  the same way.
* ``rank_flags`` answers "which ranks exist in one group" from the top ``k``
  distinct values alone.

Rows that tie on every order key get consecutive numbers in an open order, which is
only well defined when such rows are identical; callers order by enough keys. Such
ties, copies included, are still spread over slices: a per-row id is the last range
key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS, attach, materialize, fits_broadcast
from tallyframe.operators.ordering import SortKey, asc

_PID = "__slice"
_LOCAL = "__local"
_SPAN = "__span"
_CARRY = "__carry"
_COUNT = "__rows"
_UPTO = "__upto"
# A per-row id appended as the last range key, so that rows equal on every key
# (copies) can still be cut into different slices.
_TIE = "__tie"


DEFAULT_SLICES = 200


def slice_count(spark: SparkSession) -> int:
    """Number of range slices: the session's shuffle partition count when it is a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_SLICES))
    try:
        return max(1, int(value))
    except ValueError:
        return DEFAULT_SLICES


def group_limit_threshold(spark: SparkSession) -> int:
    """The largest k for which Spark plans ``row_number() <= k`` with a per-task limit."""
    value = spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000")
    try:
        return int(value)
    except ValueError:
        return 1000


def _group_keys(groups: Sequence[str]) -> list[Column]:
    return [asc(g, nulls_first=True).expr() for g in groups]


def range_slices(df: DataFrame, keys: Sequence[Column], slices: int) -> DataFrame:
    """``df`` range-partitioned on ``keys`` into ``slices`` slices, for use by several branches.

    The numbering operators read the slices twice (rows and a run table), and both
    reads must see the same slice boundaries. Spark reuses the one range exchange for
    both when exchange reuse is on (the default) and both need the same columns; a hash
    of all columns among the keys makes sure that neither branch drops one. With reuse
    off, or with a column that cannot be hashed, each copy would sample its own
    boundaries, so the slices are written once to the checkpoint folder instead, keeping
    their partitioning, and both branches read that.
    """
    hashable = not any(kind in df.schema.simpleString() for kind in ("map<", "variant"))
    whole_row = [F.xxhash64(*[F.col(f"`{c}`") for c in df.columns if c != _TIE])] if hashable else []
    ranged = df.repartitionByRange(slices, *keys, *whole_row, F.col(_TIE))
    reuse = df.sparkSession.conf.get("spark.sql.exchange.reuse", "true").strip().lower() == "true"
    if reuse and hashable:
        return ranged
    written, ok = materialize(ranged)
    if not ok:
        raise RuntimeError(
            "range-sliced numbering needs spark.sql.exchange.reuse=true or a spark.checkpoint.dir"
        )
    return written


def running_count(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[SortKey],
    output: str,
    weight: str | None = None,
    num_slices: int | None = None,
) -> DataFrame:
    """Append ``output``: rows (or the sum of ``weight``) in the same group up to and
    including this row, in ``order``.

    With no weight this is ``row_number``. Work per task is bounded by one range of
    the sorted data, whatever the size of the largest group.
    """
    slices = num_slices or slice_count(df.sparkSession)
    order_exprs = [k.expr() for k in order]
    tied = df.withColumn(_TIE, F.monotonically_increasing_id())
    ranged = range_slices(tied, [*_group_keys(groups), *order_exprs], slices).withColumn(
        _PID, F.spark_partition_id()
    )
    local_window = Window.partitionBy(_PID, *groups).orderBy(*order_exprs, F.col(_TIE))
    if weight is None:
        local = F.row_number().over(local_window).cast("bigint")
        span = F.count(F.lit(1))
    else:
        local = F.sum(F.col(weight)).over(
            local_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        span = F.sum(F.col(weight))
    numbered = ranged.withColumn(_LOCAL, local)

    earlier = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carries = (
        ranged.groupBy(_PID, *groups)
        .agg(span.alias(_SPAN))
        .withColumn(_CARRY, F.sum(_SPAN).over(earlier))
        .where(F.col(_CARRY) > 0)
        .select(_PID, *groups, _CARRY)
    )
    # Only the first group of a slice can continue from earlier slices, so the
    # carry table has fewer rows than there are slices.
    joined = attach(numbered, carries, [_PID, *groups], how="left", bounded=True)
    total = F.col(_LOCAL) + F.coalesce(F.col(_CARRY), F.lit(0))
    return joined.withColumn(output, total).drop(_PID, _LOCAL, _CARRY, _TIE)


_OFFSET = "__offset"
_ROW_ID = "__row_id"


def _numbered_in_sorted_slices(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[SortKey],
    output: str,
    slices: int,
) -> DataFrame:
    """Row numbers from sorted range slices and a broadcast table of group runs.

    A run is the part of one group inside one slice. Each slice is sorted locally,
    and a row's position in it comes from ``monotonically_increasing_id``, whose
    documented layout keeps the partition index in the upper bits and the record
    number in the lower 33. The run table, computed from the same slices without
    sorting them, gives each run's start within its slice (rows of earlier groups
    there) and its carry (rows of the same group in earlier slices). One shuffle, one
    sort, and every task handles exactly one slice. The caller guarantees the run
    table (at most slices + groups rows) is small enough to broadcast.
    """
    keys = [*_group_keys(groups), *[k.expr() for k in order]]
    ranged = range_slices(df.withColumn(_TIE, F.monotonically_increasing_id()), keys, slices)
    positioned = ranged.sortWithinPartitions(*keys, F.col(_TIE)).withColumns(
        {_PID: F.spark_partition_id(), _ROW_ID: F.monotonically_increasing_id()}
    )
    within_slice = Window.partitionBy(_PID).orderBy(*_group_keys(groups)).rowsBetween(Window.unboundedPreceding, -1)
    across_slices = Window.partitionBy(*groups).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        ranged.withColumn(_PID, F.spark_partition_id())
        .groupBy(_PID, *groups)
        .agg(F.count(F.lit(1)).alias(_SPAN))
        .withColumn(_OFFSET, F.coalesce(F.sum(_SPAN).over(within_slice), F.lit(0)))
        .withColumn(_CARRY, F.coalesce(F.sum(_SPAN).over(across_slices), F.lit(0)))
        .select(_PID, *groups, _OFFSET, _CARRY)
    )
    joined = attach(positioned, runs, [_PID, *groups], how="inner", bounded=True)
    in_slice = F.col(_ROW_ID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    number = in_slice - F.col(_OFFSET) + 1 + F.col(_CARRY)
    return joined.withColumn(output, number).drop(_PID, _ROW_ID, _OFFSET, _CARRY, _TIE)


def number_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[SortKey],
    output: str = "row_number",
    num_slices: int | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Append a 1-based ``bigint`` position of each row within its group, in ``order``.

    The number of distinct groups is counted first (one narrow aggregate, stopped
    past the limit). When the run table is then proven small, rows are numbered in
    sorted range slices with one shuffle (``_numbered_in_sorted_slices``); otherwise
    ``running_count`` numbers them with a per-slice window.
    """
    slices = num_slices or slice_count(df.sparkSession)
    room = max_broadcast_rows - slices
    if not groups:
        few_groups = room > 0
    else:
        few_groups = room > 0 and df.select(*groups).distinct().limit(room + 1).count() <= room
    if few_groups:
        return _numbered_in_sorted_slices(df, groups, order, output, slices)
    return running_count(df, groups, order, output, num_slices=slices)


def top_numbered_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[SortKey],
    k: int,
    output: str = "row_number",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based position.

    Planned with Spark's group limit: every task keeps at most ``k`` rows per group
    before the shuffle, so a group's final sort sees at most ``k`` rows per task.
    Spark applies that limit only up to ``spark.sql.optimizer.windowGroupLimitThreshold``
    (1000 by default); a larger ``k`` numbers the rows in range slices instead.
    """
    if k > group_limit_threshold(df.sparkSession):
        numbered = number_within(df, groups, order, output)
        return numbered.where(F.col(output) <= k)
    position = F.row_number().over(Window.partitionBy(*groups).orderBy(*[key.expr() for key in order]))
    return df.withColumn(output, position).where(F.col(output) <= k)


def _ranks_from_counts(
    counts: DataFrame,
    groups: Sequence[str],
    order: Sequence[SortKey],
    output: str,
    num_slices: int | None,
    small: bool,
) -> DataFrame:
    values = [k.column for k in order]
    if small:
        # The whole counts table is within the broadcast limit, so even one group's
        # distinct values are a bounded amount of work for one task.
        before = Window.partitionBy(*groups).orderBy(*[k.expr() for k in order]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        rank = (F.coalesce(F.sum(_COUNT).over(before), F.lit(0)) + 1).cast("int")
        return counts.select(*groups, *values, rank.alias(output))
    upto = running_count(counts, groups, order, _UPTO, weight=_COUNT, num_slices=num_slices)
    rank = (F.col(_UPTO) - F.col(_COUNT) + 1).cast("int")
    return upto.select(*groups, *values, rank.alias(output))


def value_ranks(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[SortKey],
    output: str = "rank",
    num_slices: int | None = None,
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """One row per distinct ``(group, order values)`` with its rank: 1 + rows ordered before it.

    Ties share a rank and leave a gap after them; NULL values take the place their
    ``SortKey`` gives them. Rows are first counted per distinct value. When that
    table holds at most ``max_rows`` rows (checked, after writing it to the
    checkpoint folder when one is set) ranks come from a window over it; otherwise
    from a running count over range slices of it.
    """
    values = [k.column for k in order]
    counts = df.groupBy(*groups, *values).agg(F.count(F.lit(1)).alias(_COUNT))
    counts, _ = materialize(counts)
    small = fits_broadcast(counts, max_rows)
    return _ranks_from_counts(counts, groups, order, output, num_slices, small)


def rank_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[SortKey],
    output: str = "rank",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    num_slices: int | None = None,
) -> DataFrame:
    """Append ``rank`` (as SQL ``rank()``) of each row within its group, in ``order``.

    The rank lookup has one row per distinct (group, value). When its size is within
    ``max_broadcast_rows`` (checked) it is broadcast onto the rows, which are then
    never shuffled; otherwise the join shuffles and adaptive execution splits skew.
    """
    values = [k.column for k in order]
    counts = df.groupBy(*groups, *values).agg(F.count(F.lit(1)).alias(_COUNT))
    counts, _ = materialize(counts)
    small = fits_broadcast(counts, max_broadcast_rows)
    ranks = _ranks_from_counts(counts, groups, order, output, num_slices, small)
    keys = [*groups, *values]
    if small:
        return attach(df, ranks, keys, how="inner", bounded=True)
    return attach(df, ranks, keys, how="inner", max_broadcast_rows=max_broadcast_rows)


def top_value_ranks(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[SortKey],
    k: int,
    output: str = "rank",
) -> DataFrame:
    """The distinct ``(group, order values)`` whose rank is at most ``k``, with that rank.

    A value ranked ``r`` is at least the r-th highest distinct value of its group, so
    only the ``k`` highest distinct values can qualify. Those are picked with
    ``row_number() <= k`` over the pre-aggregated counts, which Spark turns into a
    per-task group limit before the shuffle: each task sends at most ``k`` values per
    group, however large the group. Ranks follow from the counts of those few values.
    """
    if k > group_limit_threshold(df.sparkSession):
        return value_ranks(df, groups, order, output).where(F.col(output) <= k)
    values = [key.column for key in order]
    order_exprs = [key.expr() for key in order]
    counts = df.groupBy(*groups, *values).agg(F.count(F.lit(1)).alias(_COUNT))
    by_group = Window.partitionBy(*groups).orderBy(*order_exprs)
    leading = counts.withColumn("__pos", F.row_number().over(by_group)).where(F.col("__pos") <= k)
    before = by_group.rowsBetween(Window.unboundedPreceding, -1)
    rank = (F.coalesce(F.sum(_COUNT).over(before), F.lit(0)) + 1).cast("int")
    return leading.select(*groups, *values, rank.alias(output)).where(F.col(output) <= k)


def top_ranked_within(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[SortKey],
    k: int,
    output: str = "rank",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Rows whose rank within their group is at most ``k``, ties included, with the rank.

    The rank lookup has at most ``k`` values per group (``top_value_ranks``), so it is
    broadcast and the rows are filtered in place by the join, without a shuffle.
    """
    ranks = top_value_ranks(df, groups, order, k, output)
    keys = [*groups, *[key.column for key in order]]
    return attach(df, ranks, keys, how="inner", max_broadcast_rows=max_broadcast_rows)


def rank_flags(
    df: DataFrame,
    where: Column,
    order: Sequence[SortKey],
    ranks: Sequence[int],
    rows_name: str = "rows",
) -> DataFrame:
    """One row: the row count of ``df`` and, per wanted rank r, whether some row
    selected by ``where`` has rank r under ``order``.

    Ranks up to r are fixed by the r highest distinct values, so only those are kept
    (a bounded top-k over pre-aggregated counts of the selected rows). The row count reads
    no column.
    """
    values = [k.column for k in order]
    grouped = df.where(where).groupBy(*values).agg(F.count(F.lit(1)).alias(_COUNT))
    deepest = max(ranks) if ranks else 1
    top = grouped.orderBy(*[k.expr() for k in order]).limit(deepest)
    before = Window.orderBy(*[k.expr() for k in order]).rowsBetween(Window.unboundedPreceding, -1)
    ranked = top.withColumn("__rank", F.coalesce(F.sum(_COUNT).over(before), F.lit(0)) + 1)
    flags = ranked.agg(
        *[F.coalesce(F.bool_or(F.col("__rank") == r), F.lit(False)).alias(f"has_rank_{r}") for r in ranks]
    )
    total = df.agg(F.count(F.lit(1)).alias(rows_name))
    flag_names = [f"has_rank_{r}" for r in ranks]
    stacked = total.select(
        F.coalesce(F.col(rows_name), F.lit(0)).alias(rows_name),
        *[F.lit(None).cast("boolean").alias(n) for n in flag_names],
    ).unionByName(flags.select(F.lit(None).cast("bigint").alias(rows_name), *flag_names))
    return stacked.agg(
        F.max(rows_name).alias(rows_name),
        *[F.max(n).alias(n) for n in flag_names],
    )
