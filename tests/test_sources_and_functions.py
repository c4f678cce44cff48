"""Sources (ranges, caller rows, JSON Lines) and column functions on small test tables."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.arithmetic import exact_square
from tallyframe.functions.python_udfs import apply_scalar, map_elements
from tallyframe.sources import local
from tallyframe.sources.tables import load_by_format

EDGE_NUMBERS = [1, 2, 5, 46340, 46341, 3037000499, 3037000500, -3037000500, -(2**63), 2**63 - 1, 0, None]


def test_integer_range(spark):
    rows = local.integer_range(spark, 5).collect()
    assert [r.id for r in rows] == [0, 1, 2, 3, 4]
    assert local.integer_range(spark, 2, 8, 3).count() == 2


def test_rows_to_table_infers_and_keeps_empty_strings(spark):
    rows = [("Tariq", "", "Oyelaran", "1968-11-23", "M", 910), ("Vera", "Lind", "", "1983-02-07", "F", 640)]
    cols = ["firstname", "middlename", "lastname", "dob", "gender", "salary"]
    df = local.rows_to_table(spark, rows, cols)
    assert df.columns == cols
    assert dict(df.dtypes)["salary"] == "bigint" and dict(df.dtypes)["dob"] == "string"
    first = df.collect()[0]
    assert first.middlename == "" and first.firstname == "Tariq"


def test_rows_to_table_with_a_null_column_needs_a_schema(spark):
    df = local.rows_to_table(spark, [("a", None)], "label string, n bigint")
    assert df.first().n is None


def test_values_to_table(spark):
    df = local.values_to_table(spark, [3, 1, 2, 2], T.LongType())
    assert df.columns == ["value"] and sorted(r.value for r in df.collect()) == [1, 2, 2, 3]


def _squares(limit):
    out = []
    for x in EDGE_NUMBERS:
        if x is None:
            out.append((x, None))
        else:
            sq = x * x
            out.append((x, sq if -limit - 1 <= sq <= limit else None))
    return out


def test_exact_square_is_exact_and_null_on_overflow(spark):
    df = spark.createDataFrame([(x,) for x in EDGE_NUMBERS], "number bigint")
    got = sorted(((r.number, r.squared) for r in df.select("number", exact_square("number").alias("squared")).collect()),
                 key=repr)
    assert got == sorted(_squares(2**63 - 1), key=repr)


def test_exact_square_stays_in_the_jvm(spark):
    df = spark.createDataFrame([(3,)], "number bigint").select(exact_square("number"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scalar_udf_int_result_never_wraps(spark):
    df = spark.createDataFrame([(x,) for x in EDGE_NUMBERS], "number bigint")

    def square(x):
        return x * x

    out = apply_scalar(df, square, "number", "squared", T.IntegerType())
    assert dict(out.dtypes)["squared"] == "int"
    got = sorted(((r.number, r.squared) for r in out.collect()), key=repr)
    assert got == sorted(_squares(2**31 - 1), key=repr)


def test_map_elements_over_a_collection(spark):
    df = spark.createDataFrame([(x,) for x in EDGE_NUMBERS], "number bigint")

    def square(x):
        return x * x

    out = map_elements(df, "number", square, T.LongType())
    assert out.columns == ["value"]
    got = sorted((r.value for r in out.collect()), key=repr)
    assert got == sorted((s for _, s in _squares(2**63 - 1)), key=repr)


# Made-up feed lines covering each parsing rule.
LINES = [
    '{"name": "Alice", "age": 25}',
    '{"age":30,"name":"Bob"}',
    '   ',
    '',
    '{"name": "Cara"}',
    '{"name": "Dan", "age": null}',
    '{"name": "Eve", "age": "31"}',
    '{"name": "Finn", "age": 30.5}',
    '{"name": "Gus", "age": 99999999999999999999}',
    '{"name": 5, "age": 1}',
    '{"name": "  PADDED ", "age": 7, "city": "Nowhere"}',
    '{"name": "K\\u00e1ra", "age": -9223372036854775808}',
    '  {"name": "Spaced", "age": 3}  ',
    'not json: {"name": "X", "age": 1}',
    '{"name": "Cut", "a',
    '[1, 2]',
    '42',
    '{"Name": "Case", "AGE": 1}',
    '{"name": {"first": "N"}, "age": true}',
]


def _expected(line: str):
    """Expected fields computed with Python's json module."""
    if line.strip() == "":
        return None
    try:
        value = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return (None, None, line)
    if not isinstance(value, dict):
        return (None, None, line)
    name = value.get("name")
    age = value.get("age")
    name = name if isinstance(name, str) else None
    ok_age = isinstance(age, int) and not isinstance(age, bool) and -(2**63) <= age < 2**63
    return (name, age if ok_age else None, None)


def test_json_format_load_equals_direct_reader(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "people.jsonl")
    with open(path, "w", encoding="utf-8") as handle:
        # Made-up people records, one missing its age.
        handle.write('{"name":"Runa"}\n{"name":"Emre", "age":58}\n\n{"name":"Ilse", "age":44}\n')
    by_name = load_by_format(spark, "json", path, "name string, age bigint")
    direct = spark.read.json(path, schema="name string, age bigint")
    assert sorted(map(tuple, by_name.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)
    assert by_name.count() == 3
    inferred = load_by_format(spark, "json", path)
    assert inferred.columns == ["age", "name"]
    assert inferred.where(F.col("age").isNull()).count() == 1


def test_rows_to_table_falls_back_only_when_inference_fails(spark):
    fallback = "label string, n bigint"
    assert local.rows_to_table(spark, [], ["label", "n"], fallback_schema=fallback).count() == 0
    only_nulls = local.rows_to_table(spark, [("a", None)], ["label", "n"], fallback_schema=fallback)
    assert only_nulls.dtypes == [("label", "string"), ("n", "bigint")]
    inferred = local.rows_to_table(spark, [("a", 1.5)], ["label", "n"], fallback_schema=fallback)
    assert inferred.dtypes == [("label", "string"), ("n", "double")]
    with pytest.raises((TypeError, ValueError)):
        local.rows_to_table(spark, [], ["label", "n"])


def test_range_partitions_and_value_types(spark):
    ranged = local.integer_range(spark, 0, 100, 1, num_partitions=4)
    assert ranged.select(F.spark_partition_id()).distinct().count() == 4 and ranged.count() == 100
    assert local.values_to_table(spark, [1, 2]).dtypes == [("value", "bigint")]
    assert local.values_to_table(spark, ["x"], "string", column="label").dtypes == [("label", "string")]


def test_load_by_format_passes_reader_options(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "langs.csv")
    with open(path, "w", encoding="utf-8") as handle:
        # Made-up rows in the shape of a small language list.
        handle.write("language,year\nSpark,2014\nPython,1991\n")
    df = load_by_format(spark, "csv", path, "language string, year bigint", {"header": "true"})
    assert sorted(map(tuple, df.collect())) == [("Python", 1991), ("Spark", 2014)]
