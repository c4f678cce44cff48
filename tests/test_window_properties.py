"""Ranking and numbering on random small tables, checked against brute force."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.operators import windows
from tallyframe.operators.ordering import asc, desc

# Made-up rows: a group key (NULL allowed), a value (NULL allowed) and a tie-breaking id.
ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(-3, 3))),
    min_size=0,
    max_size=40,
)


def _desc_nulls_last(v):
    return (v is None, -(v or 0))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, slices=st.integers(1, 6), limit=st.sampled_from([3, 1_000_000]))
def test_window_operators_match_brute_force(spark, rows, slices, limit):
    data = [(g, v, i) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "grp string, v bigint, id bigint")

    numbered = windows.number_within(
        df, ["grp"], [desc("v"), asc("id")], num_slices=slices, max_broadcast_rows=limit
    )
    expected_numbers = {}
    for key in {g for g, _, _ in data}:
        members = sorted((r for r in data if r[0] == key), key=lambda r: (_desc_nulls_last(r[1]), r[2]))
        expected_numbers.update({r[2]: n for n, r in enumerate(members, start=1)})
    assert {r.id: r.row_number for r in numbered.collect()} == expected_numbers

    def rank_of(g, v):
        return 1 + sum(1 for g2, v2, _ in data if g2 == g and _desc_nulls_last(v2) < _desc_nulls_last(v))

    ranked = windows.rank_within(df, ["grp"], [desc("v")], num_slices=slices, max_broadcast_rows=limit)
    assert {r.id: r["rank"] for r in ranked.collect()} == {i: rank_of(g, v) for g, v, i in data}

    top = windows.top_ranked_within(df, ["grp"], [desc("v")], 2, max_broadcast_rows=limit)
    assert sorted(r.id for r in top.collect()) == sorted(i for g, v, i in data if rank_of(g, v) <= 2)
