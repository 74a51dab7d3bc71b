"""Declarative features on six invoice rows made up for the test."""

import pytest
from pyspark.sql import functions as F

from lapsewatch.operators.dsl import FeatureSpec, run_specs

from helpers import by_key


@pytest.fixture(scope="module")
def rows(spark):
    data = [(1, "2024-01-01", 100, "X", 1), (1, "2024-02-01", 200, "Y", 2), (1, "2024-03-01", 150, "X", 3),
            (2, "2024-01-15", 50, "X", 1), (2, "2024-03-15", 75, "Z", 2), (3, "2024-02-15", 300, "Y", 5)]
    df = spark.createDataFrame(data, "dealer_id BIGINT, day STRING, amt BIGINT, product STRING, qty BIGINT")
    return df.withColumn("d", F.to_date("day"))


def spec(name, op, **params):
    return {"name": name, "operation": op, "params": params}


def test_each_operation(rows):
    specs = [
        spec("total", "aggregate", column="amt", func="sum"),
        spec("recent", "aggregate_window", column="amt", func="sum", window_days=30),
        spec("share", "ratio", numerator={"column": "amt", "func": "sum", "window_days": 30}, denominator={"column": "amt", "func": "sum"}),
        spec("big", "conditional_count", condition="amt > 100"),
        spec("xs", "conditional_count", condition="product == 'X'"),
        spec("kinds", "nunique", column="product"),
        spec("gmax", "gap_stat", stat="max"),
        spec("gmean", "gap_stat", stat="mean"),
        spec("qtrend", "trend", column="qty", func="mean"),
    ]
    f = by_key(run_specs(rows, specs)[0])
    assert [f[k].total for k in (1, 2, 3)] == [450, 125, 300]
    assert [f[k].recent for k in (1, 2, 3)] == [150, 75, 300]
    assert abs(f[1].share - 150 / 450) < 1e-12 and abs(f[2].share - 75 / 125) < 1e-12
    assert [f[k].big for k in (1, 2, 3)] == [2, 0, 1]
    assert [f[k].xs for k in (1, 2, 3)] == [2, 1, 0]
    assert [f[k].kinds for k in (1, 2, 3)] == [2, 2, 1]
    assert [f[k].gmax for k in (1, 2, 3)] == [31, 60, None]
    assert f[1].gmean == 30.0 and f[2].gmean == 60.0
    # mid = 2024-02-07 12:00: dealer 1 halves {1, 2} and {3}
    assert f[1].qtrend == 3.0 - 1.5


def test_excluded_and_invalid_specs_are_skipped(rows):
    specs = [spec("keep", "aggregate", column="amt", func="max"), spec("drop_me", "aggregate", column="amt", func="min"),
             spec("bad_col", "aggregate", column="nope", func="sum"), spec("bad_func", "aggregate", column="amt", func="mode"),
             spec("bad_cond", "conditional_count", condition="amt >> 3"), spec("text_order", "conditional_count", condition="amt > 'x'")]
    table, warnings = run_specs(rows, specs, exclude=("drop_me",))
    assert set(table.columns) == {"dealer_id", "keep"}
    assert len(warnings) == 4


def test_unknown_operation_raises(rows):
    with pytest.raises(ValueError):
        run_specs(rows, [spec("x", "pivot", column="amt")])


def test_params_as_json_text():
    s = FeatureSpec.of({"name": "a", "operation": "aggregate", "params_json": '{"column": "amt", "func": "sum"}'})
    assert s.params == {"column": "amt", "func": "sum"}
