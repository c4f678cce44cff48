"""Operators on small tables built in the tests, including NULLs, ties and empty input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.operators import aggregates, ordering, relational, sinks, windows
from tallyframe.operators.ordering import asc, desc
from tallyframe.operators.sql import register_view, run_sql

# Made-up staff rows.
STAFF = [("Ottilie", 41, 38200), ("Kwame", 52, 44700), ("Ines", 63, 51900), ("Piotr", 47, 40800)]


@pytest.fixture
def staff(spark):
    return spark.createDataFrame(STAFF, ["name", "age", "salary"])


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], "name string, age bigint, salary bigint")


def test_strict_filter_drops_the_bound_and_null(spark, staff):
    assert relational.keep_greater(staff, "age", 47).count() == 2
    with_null = spark.createDataFrame([(None,), (29,), (28,)], "age bigint")
    assert [r.age for r in relational.keep_greater(with_null, "age", 28).collect()] == [29]


def test_select_keeps_order_and_duplicates(staff):
    assert relational.select_columns(staff, "salary", "name", "salary").columns == ["salary", "name", "salary"]


def test_global_mean_and_empty_input(staff, empty):
    assert aggregates.global_mean(staff, "salary").first()["mean"] == 43900.0
    rows = aggregates.global_mean(empty, "salary").collect()
    assert len(rows) == 1 and rows[0]["mean"] is None
    assert aggregates.row_count(empty).first()["n"] == 0
    assert aggregates.grouped_stats(empty, ["name"], "salary").count() == 0


def test_grouped_report_null_key_is_a_group_and_null_mean_last(spark):
    rows = [("M", 3000), ("M", 4000), ("F", 5000), (None, 100), ("X", None), ("F", 4000)]
    df = spark.createDataFrame(rows, "gender string, salary bigint")
    report = aggregates.ranked_report(df, ["gender"], "salary", "avg_salary", "count").collect()
    assert [(r.gender, r.avg_salary, r["count"]) for r in report] == [
        ("F", 4500.0, 2),
        ("M", 3500.0, 2),
        (None, 100.0, 1),
        ("X", None, 1),
    ]


def test_describe_people_profile(spark):
    # Made-up people rows: one without an age.
    people = spark.createDataFrame([("Runa", None), ("Emre", 58), ("Ilse", 44)], "name string, age bigint")
    profile = {r.summary_column: r for r in aggregates.describe_columns(people, ["age", "name"]).collect()}
    age, name = profile["age"], profile["name"]
    assert (age.n, age.mean, age.min_value, age.max_value) == (2, 51.0, "44", "58")
    assert age.stddev == pytest.approx(9.8995, abs=1e-4)
    assert (name.n, name.mean, name.stddev, name.min_value, name.max_value) == (3, None, None, "Emre", "Runa")


def test_describe_single_value_and_empty(spark, empty):
    one = spark.createDataFrame([(5,)], "x bigint")
    row = aggregates.describe_columns(one).first()
    assert (row.n, row.mean, row.stddev, row.min_value) == (1, 5.0, None, "5")
    rows = aggregates.describe_columns(empty).collect()
    assert all(r.n == 0 and r.mean is None and r.min_value is None for r in rows)


def test_sort_ends_and_nulls(spark, staff):
    ordered = ordering.sort_rows(staff, ["age"]).collect()
    assert ordered[0].name == "Ottilie" and ordered[-1].name == "Ines"
    df = spark.createDataFrame([(2,), (None,), (1,), (3,)], "v bigint")
    assert [r.v for r in ordering.sort_rows(df, [asc("v")]).collect()] == [None, 1, 2, 3]
    assert [r.v for r in ordering.sort_rows(df, [desc("v")]).collect()] == [3, 2, 1, None]


def test_sort_range_partitions_on_a_tie_breaker(spark):
    df = spark.range(0, 4000, numPartitions=8).select((F.col("id") % 1 + 7).alias("v"), "id")
    plan = ordering.sort_rows(df, ["v"])._jdf.queryExecution().executedPlan().toString()
    # The per-row id follows the sort key, so one hot value can be cut into many ranges.
    assert "rangepartitioning(v#" in plan and "__tie_breaker" in plan.split("rangepartitioning(")[1].split(")")[0]
    assert [r.id for r in ordering.sort_rows(df, ["v"], split_ties=False).limit(1).collect()] != []


def test_first_row_value_at_and_empty(spark, staff, empty):
    assert ordering.first_row(staff, ["age"]).first().name == "Ottilie"
    assert ordering.first_row(empty, ["age"]).count() == 0
    last = ordering.value_at(staff, [asc("age")], -1, ["name"]).collect()
    assert [r.name for r in last] == ["Ines"]
    second = ordering.value_at(staff, [asc("age")], 1, ["name"]).first()
    assert second.name == "Piotr"
    nothing = ordering.value_at(empty, [asc("age")], 0, ["name"]).collect()
    assert len(nothing) == 1 and nothing[0].name is None


def test_extreme_rows_ties_and_nulls(spark):
    rows = [(1, "a", 30), (2, "b", 20), (3, "c", 20), (4, "d", 40), (5, "e", 40), (6, "f", None)]
    df = spark.createDataFrame(rows, "emp_id bigint, name string, age bigint")
    ends = {r.side: r.emp_id for r in ordering.extreme_rows(df, ["age", "emp_id"], ["emp_id", "name", "age"]).collect()}
    assert ends == {"first": 2, "last": 5}
    only_nulls = spark.createDataFrame([(1, "a", None)], "emp_id bigint, name string, age bigint")
    assert ordering.extreme_rows(only_nulls, ["age", "emp_id"], ["emp_id"]).count() == 0


def test_top_rows_plans_as_take_ordered(spark, staff):
    plan = ordering.top_rows(staff, [desc("salary")], 2)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


# Made-up pay rows in two departments.
DEPARTMENTS = [("Ottilie", "Harbour", 310), ("Kwame", "Harbour", 480), ("Ines", "Archive", 920), ("Piotr", "Archive", 770)]


def test_rank_in_two_departments(spark):
    df = spark.createDataFrame(DEPARTMENTS, ["name", "department", "salary"])
    ranked = windows.rank_within(df, ["department"], [desc("salary")])
    assert sorted((r.name, r["rank"]) for r in ranked.collect()) == [
        ("Ines", 1), ("Kwame", 1), ("Ottilie", 2), ("Piotr", 2),
    ]


def test_rank_and_number_tell_ties_apart(spark):
    df = spark.createDataFrame([(1, "d", 9), (2, "d", 9), (3, "d", 5)], "emp_id bigint, department string, salary bigint")
    ranks = sorted(r["rank"] for r in windows.rank_within(df, ["department"], [desc("salary")]).collect())
    assert ranks == [1, 1, 3]
    numbered = windows.number_within(df, ["department"], [desc("salary"), asc("emp_id")])
    assert sorted((r.emp_id, r.row_number) for r in numbered.collect()) == [(1, 1), (2, 2), (3, 3)]


def test_rank_nulls_sort_last_and_null_group(spark):
    rows = [("a", 10), ("a", None), ("a", None), ("a", 5), (None, 1), (None, None)]
    df = spark.createDataFrame(rows, "department string, salary bigint")
    ranked = sorted(
        ((r.department or "", r.salary if r.salary is not None else -1, r["rank"]))
        for r in windows.rank_within(df, ["department"], [desc("salary")]).collect()
    )
    assert ranked == [("", -1, 2), ("", 1, 1), ("a", -1, 3), ("a", -1, 3), ("a", 5, 2), ("a", 10, 1)]


def _brute_force_numbers(rows):
    """Brute-force numbering: sort each group in Python."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for key, members in groups.items():
        members.sort(key=lambda r: (-r[1], r[2]))
        for i, r in enumerate(members, start=1):
            out[r[2]] = i
    return out


def test_running_count_across_many_slices_with_a_hot_group(spark):
    rng = random.Random(7)
    # One group holds most rows, so it is cut across many slices.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randrange(5)}", rng.randrange(50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, value bigint, id bigint")
    numbered = windows.number_within(df, ["grp"], [desc("value"), asc("id")], num_slices=16)
    got = {r.id: r.row_number for r in numbered.collect()}
    assert got == _brute_force_numbers(rows)
    ranks = windows.rank_within(df, ["grp"], [desc("value")], num_slices=16)
    for r in ranks.collect():
        expected = 1 + sum(1 for g, v, _ in rows if g == r.grp and v > r.value)
        assert r["rank"] == expected


def test_top_ranked_keeps_ties(spark):
    rows = [("d", 9), ("d", 9), ("d", 8), ("d", 7), ("d", 6), ("e", None), ("e", None)]
    df = spark.createDataFrame(rows, "department string, salary bigint")
    top = sorted(
        (r.department, r.salary if r.salary is not None else -1, r["rank"])
        for r in windows.top_ranked_within(df, ["department"], [desc("salary")], 3).collect()
    )
    assert top == [("d", 8, 3), ("d", 9, 1), ("d", 9, 1), ("e", -1, 1), ("e", -1, 1)]


@pytest.mark.parametrize(
    "salaries,flags",
    [([9, 5], (True, True)), ([9, 9, 5], (True, False)), ([9], (True, False)), ([None, None], (True, False)),
     ([9, None], (True, True)), ([], (False, False))],
)
def test_rank_flags(spark, salaries, flags):
    rows = [("Eng", s) for s in salaries] + [("Other", 1), ("Other", 2)]
    df = spark.createDataFrame(rows, "department string, salary bigint")
    out = windows.rank_flags(df, F.col("department") == "Eng", [desc("salary")], [1, 2]).first()
    assert (out.has_rank_1, out.has_rank_2) == flags
    assert out.rows == len(rows)


def test_collect_cap_refuses_instead_of_truncating(spark):
    df = spark.range(10)
    assert len(sinks.collect_capped(df, 10)) == 10
    with pytest.raises(sinks.TooManyRowsError):
        sinks.collect_capped(df, 9)
    assert sinks.collect_rows(df, 10).count() == 10


def test_preview_and_schema_table(spark, staff):
    assert [r.name for r in sinks.preview(staff, ["age"], 2).collect()] == ["Ottilie", "Piotr"]
    listing = [tuple(r) for r in sinks.schema_table(spark, staff).collect()]
    assert listing == [(0, "name", "string", True), (1, "age", "bigint", True), (2, "salary", "bigint", True)]


def test_sql_view_replacement_and_report(spark):
    # Made-up roster rows.
    rows = [("Noor", "F", 910), ("Tariq", "M", 420), ("Emre", "M", 560), ("Vera", "F", 730), ("Lio", "F", 860)]
    register_view(spark.createDataFrame([(1,)], "x int"), "employees_t")
    register_view(spark.createDataFrame(rows, ["firstname", "gender", "salary"]), "employees_t")
    report = run_sql(
        spark,
        "SELECT gender, AVG(salary) AS avg_salary, COUNT(*) AS count FROM employees_t "
        "GROUP BY gender ORDER BY avg_salary DESC",
    ).collect()
    assert [(r.gender, round(r.avg_salary, 4), r["count"]) for r in report] == [("F", 833.3333, 3), ("M", 490.0, 2)]
    filtered = run_sql(spark, "SELECT * FROM employees_t WHERE salary > :bound", {"bound": 500})
    assert filtered.count() == 4


def test_rank_without_a_checkpoint_folder(spark, monkeypatch):
    from tallyframe.operators import lookup

    monkeypatch.setattr(lookup, "checkpoint_folder", lambda session: None)
    df = spark.createDataFrame(DEPARTMENTS, ["name", "department", "salary"])
    ranked = windows.rank_within(df, ["department"], [desc("salary")])
    assert "ExistingRDD" not in ranked._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.name, r["rank"]) for r in ranked.collect()) == [
        ("Ines", 1), ("Kwame", 1), ("Ottilie", 2), ("Piotr", 2),
    ]
    top = windows.top_ranked_within(df, ["department"], [desc("salary")], 1)
    assert sorted(r.name for r in top.collect()) == ["Ines", "Kwame"]


def test_describe_keeps_precision_for_large_close_values(spark):
    base = 5_000_000_000_000
    values = [base + i * 7 for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    row = aggregates.describe_columns(df).first()
    mean = sum(values) / len(values)
    exact = (sum((v - mean) ** 2 for v in values) / (len(values) - 1)) ** 0.5
    assert row.stddev == pytest.approx(exact, rel=1e-12)


def test_range_slices_split_a_hot_group(spark):
    rng = random.Random(11)
    # Made-up pay rows: 70% fall in one department.
    rows = [("hot" if rng.random() < 0.7 else f"d{rng.randrange(8)}", rng.randrange(1000), i) for i in range(8000)]
    df = spark.createDataFrame(rows, "grp string, value bigint, id bigint")
    keys = [F.col("grp").asc_nulls_first(), F.col("value").desc_nulls_last(), F.col("id").asc_nulls_first()]
    sizes = [r["count"] for r in df.repartitionByRange(16, *keys).groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 0.2 * len(rows)


def test_views_and_strict_bounds(spark):
    # Made-up goods, trades and ferries.
    goods = spark.createDataFrame([("lamp oil", 12), ("rope", 31), ("tar", 20)], ["product", "price"])
    register_view(goods, "goods_t")
    assert run_sql(spark, "SELECT * FROM goods_t WHERE price > 12").count() == 2
    assert run_sql(spark, "SELECT AVG(price) AS avg_price FROM goods_t").first().avg_price == 21.0
    trades = spark.createDataFrame([("Sefa", 58, "cooper"), ("Runa", 22, "miller"), ("Ilse", 37, "tanner")], ["who", "age", "trade"])
    assert [r.who for r in relational.keep_greater(trades, "age", 37).collect()] == ["Sefa"]
    ferries = spark.createDataFrame([("Tern", 2011), ("Gannet", 1987), ("Skua", 2006), ("Auk", 1999)], ["ferry", "built"])
    assert sorted(r.ferry for r in relational.keep_greater(ferries, "built", 2000).collect()) == ["Skua", "Tern"]


def test_top_numbered_within_uses_a_group_limit(spark):
    rows = [("a", 5, 1), ("a", 9, 2), ("a", 9, 3), ("a", 1, 4), ("b", 2, 5), (None, 3, 6), (None, 4, 7)]
    df = spark.createDataFrame(rows, "grp string, v bigint, id bigint")
    top = windows.top_numbered_within(df, ["grp"], [desc("v"), asc("id")], 2)
    assert sorted((r.grp or "", r.id, r.row_number) for r in top.collect()) == [
        ("", 6, 2), ("", 7, 1), ("a", 2, 1), ("a", 3, 2), ("b", 5, 1),
    ]
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()


def test_window_operators_on_empty_and_single_row_tables(spark):
    empty = spark.createDataFrame([], "grp string, v bigint")
    assert windows.number_within(empty, ["grp"], [desc("v")]).count() == 0
    assert windows.rank_within(empty, ["grp"], [desc("v")]).count() == 0
    assert windows.top_ranked_within(empty, ["grp"], [desc("v")], 3).count() == 0
    one = spark.createDataFrame([(None, None)], "grp string, v bigint")
    assert [r.row_number for r in windows.number_within(one, ["grp"], [desc("v")]).collect()] == [1]
    assert [r["rank"] for r in windows.rank_within(one, ["grp"], [desc("v")]).collect()] == [1]


@pytest.mark.parametrize("limit", [20, 1_000_000])
def test_number_within_both_paths(spark, limit):
    rng = random.Random(3)
    # Made-up rows: one large group and several small ones, some NULL keys and values.
    rows = [
        (rng.choice(["big"] * 6 + ["a", "b", None]), rng.choice([None, *range(30)]), i) for i in range(2000)
    ]
    df = spark.createDataFrame(rows, "grp string, value bigint, id bigint")
    numbered = windows.number_within(
        df, ["grp"], [desc("value"), asc("id")], num_slices=8, max_broadcast_rows=limit
    )
    got = {r.id: r.row_number for r in numbered.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))
        expected.update({r[2]: i for i, r in enumerate(members, start=1)})
    assert got == expected


def test_global_numbering_and_ranking_without_groups(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "v bigint, id bigint")
    numbered = sorted((r.row_number, r.v, r.id) for r in windows.number_within(df, [], [desc("v"), asc("id")]).collect())
    assert [n for n, _, _ in numbered] == list(range(1, 51))
    assert [(v, i) for _, v, i in numbered] == sorted(((r[0], r[1]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    ranks = {(r.v, r["rank"]) for r in windows.rank_within(df, [], [desc("v")]).collect()}
    assert ranks == {(v, 1 + sum(1 for i in range(50) if i % 7 > v)) for v in range(7)}


@pytest.mark.parametrize("limit", [5, 1_000_000])
def test_rank_within_both_paths(spark, limit):
    rng = random.Random(5)
    # Made-up rows: one large group, NULL keys and values, many ties.
    rows = [(rng.choice(["big"] * 5 + ["a", None]), rng.choice([None, *range(12)]), i) for i in range(1500)]
    df = spark.createDataFrame(rows, "grp string, value bigint, id bigint")
    ranked = windows.rank_within(df, ["grp"], [desc("value")], num_slices=8, max_broadcast_rows=limit)
    got = {r.id: r["rank"] for r in ranked.collect()}

    def before(a, b):
        if a is None:
            return False
        return b is None or a > b

    expected = {i: 1 + sum(1 for g2, v2, _ in rows if g2 == g and before(v2, v)) for g, v, i in rows}
    assert got == expected


def test_numbering_without_exchange_reuse_reads_written_slices(spark):
    rng = random.Random(9)
    # Made-up rows: a large group and a small one.
    rows = [(rng.choice(["big", "big", "small"]), rng.randrange(40), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, value bigint, id bigint")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = windows.number_within(df, ["grp"], [desc("value"), asc("id")], num_slices=12)
        ranked = windows.rank_within(df, ["grp"], [desc("value")], num_slices=12, max_broadcast_rows=3)
        got_numbers = {r.id: r.row_number for r in numbered.collect()}
        got_ranks = {r.id: r["rank"] for r in ranked.collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got_numbers == _brute_force_numbers(rows)
    assert got_ranks == {i: 1 + sum(1 for g2, v2, _ in rows if g2 == g and v2 > v) for g, v, i in rows}


def test_describe_skips_nested_columns_by_default(spark):
    df = spark.createDataFrame([(1, "a", {"k": 1}, [1, 2])], "n bigint, s string, m map<string,int>, a array<int>")
    assert [r.summary_column for r in aggregates.describe_columns(df).collect()] == ["n", "s"]


def test_numbering_splits_a_group_of_copies(spark):
    # Made-up rows: 3,000 identical copies in one group, plus a few other rows.
    rows = [("hot", 5, 1)] * 3000 + [("hot", 7, 2), ("cold", 1, 3), ("cold", 1, 4)]
    df = spark.createDataFrame(rows, "grp string, value bigint, id bigint")
    for limit in (1_000_000, 3):
        numbered = windows.number_within(df, ["grp"], [desc("value"), asc("id")], num_slices=8, max_broadcast_rows=limit)
        got = sorted((r.grp, r.row_number) for r in numbered.collect())
        assert got == sorted([("hot", n) for n in range(1, 3002)] + [("cold", 1), ("cold", 2)])
    keys = [F.col("grp"), F.col("value").desc(), F.col("id"), F.monotonically_increasing_id()]
    sizes = [r["count"] for r in df.repartitionByRange(8, *keys).groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 1000


def test_value_at_deep_positions_use_global_numbering(spark, monkeypatch):
    rows = [(i % 13, i) for i in range(300)]
    df = spark.createDataFrame(rows, "v bigint, id bigint")
    order = [desc("v"), asc("id")]
    expected = sorted(rows, key=lambda r: (-r[0], r[1]))
    shallow = {p: ordering.value_at(df, order, p, ["id"]).first().id for p in (0, 5, 120, -1, -7)}
    monkeypatch.setattr(ordering, "TOP_K_POSITIONS", 2)
    deep = {p: ordering.value_at(df, order, p, ["id"]).first().id for p in (0, 5, 120, -1, -7)}
    assert shallow == deep == {p: expected[p][1] for p in (0, 5, 120, -1, -7)}
    assert ordering.value_at(df, order, 400, ["id"]).first().id is None


def test_large_k_routes_through_slices(spark, monkeypatch):
    rng = random.Random(21)
    # Made-up rows with ties and NULLs in two groups.
    rows = [(rng.choice(["a", "b"]), rng.choice([None, *range(8)]), i) for i in range(400)]
    df = spark.createDataFrame(rows, "grp string, v bigint, id bigint")
    order = [desc("v"), asc("id")]
    small_k = {
        "rows": [r.id for r in ordering.top_rows(df, order, 150).collect()],
        "numbered": sorted(r.id for r in windows.top_numbered_within(df, ["grp"], order, 60).collect()),
        "ranked": sorted(r.id for r in windows.top_ranked_within(df, ["grp"], [desc("v")], 60).collect()),
    }
    monkeypatch.setattr(ordering, "TOP_K_POSITIONS", 10)
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "5")
    try:
        large_k = {
            "rows": [r.id for r in ordering.top_rows(df, order, 150).collect()],
            "numbered": sorted(r.id for r in windows.top_numbered_within(df, ["grp"], order, 60).collect()),
            "ranked": sorted(r.id for r in windows.top_ranked_within(df, ["grp"], [desc("v")], 60).collect()),
        }
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    assert small_k == large_k
    expected = [r[2] for r in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[2]))[:150]]
    assert small_k["rows"] == expected


@pytest.mark.parametrize("limit", [1_000_000, 0])
def test_numbering_a_large_stored_table_with_columns_outside_the_keys(spark, tmp_path, limit):
    # Made-up rows on disk; the text column is neither group nor order.
    n = 400_000
    path = str(tmp_path / "rows")
    spark.range(n).select(
        (F.col("id") % 3).alias("grp"), F.xxhash64("id").alias("v"), F.concat(F.lit("note "), F.col("id")).alias("note")
    ).write.parquet(path)
    df = spark.read.parquet(path)
    plain = df.withColumn("expected", F.row_number().over(Window.partitionBy("grp").orderBy(F.desc("v")))).select("v", "expected")
    numbered = windows.number_within(df, ["grp"], [desc("v")], max_broadcast_rows=limit)
    joined = numbered.join(plain, "v")
    assert joined.where("row_number = expected and note is not null").count() == n
    if limit:
        values = [r.v for r in df.select("v").orderBy("v").collect()]
        top = [r.v for r in ordering.top_rows(df, [asc("v")], 150_000).collect()]
        assert top == values[:150_000]
        for position in (50_000, 200_000, -150_000):
            row = ordering.row_at(df, [asc("v")], position).first()
            assert row.v == values[position] and row.note.startswith("note ")


def test_leading_nulls_do_not_change_the_spread(spark):
    values = [(9_000_000_000_000 + i * 3,) for i in range(500)]
    plain = spark.createDataFrame(values, "x bigint")
    padded = spark.createDataFrame([(None,)] * 2000 + values, "x bigint")
    assert aggregates.describe_columns(padded).first().stddev == aggregates.describe_columns(plain).first().stddev


def test_wide_lookups_are_not_broadcast(spark):
    from tallyframe.operators.lookup import fits_broadcast

    wide = spark.range(100).select(F.repeat(F.lit("x"), 1000).alias("key"))
    assert fits_broadcast(wide, 100) and not fits_broadcast(wide, 99) and not fits_broadcast(wide, 100, max_bytes=50_000)
