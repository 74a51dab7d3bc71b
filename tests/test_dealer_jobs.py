"""Networks with circles, role checks and readiness on thin data; all rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import events
from lapsewatch.operators.labels import prediction_labels
from lapsewatch.operators.network import distributors
from lapsewatch.operators.schemes import scheme_uplift
from lapsewatch.plans.monitoring import readiness
from lapsewatch.plans.roles import role_features


def follow(parents, dealer):
    path, at = [dealer], parents[dealer]
    while at not in path:
        if parents.get(at) is None:
            return at, len(path)
        path.append(at)
        at = parents[at]
    return min(path[path.index(at):]), None


@pytest.mark.parametrize("seed", range(3))
def test_distributors_of_chains_trees_and_circles(spark, seed):
    chance = random.Random(seed)
    parents = {i: i - 1 for i in range(101, 140)} | {100: None, 1: 1, 2: 3, 3: 2, 4: 2, 5: 4, 60: 999} | {i: i - 1 for i in range(301, 340)} | {300: 339, 340: 320}
    parents |= {i: chance.choice([None, *range(500, 560)]) for i in range(500, 560)}
    rows = list(parents.items())
    chance.shuffle(rows)
    got = {r[0]: (r[1], r[2]) for r in distributors(spark.createDataFrame(rows, "dealer_id long, parent_dealer_id long")).collect()}
    assert got == {d: follow(parents, d) for d, p in parents.items() if p is not None}


def test_distributors_of_no_dealers(spark):
    assert distributors(spark.createDataFrame([(1, None)], "dealer_id long, parent_dealer_id long")).count() == 0


TRADES = [(1, dt.datetime(2024, 1, 1, 12), 5.0, "a"), (1, dt.datetime(2024, 1, 3, 11), None, "b"), (2, dt.datetime(2024, 1, 4, 10), 1.0, None),
          (2, dt.datetime(2024, 1, 20), 1.0, "a"), (3, dt.datetime(2024, 1, 20), 1.0, "a"), (None, dt.datetime(2025, 1, 1), 1.0, "a")]
ROLES = {"who": "customer_id", "at": "transaction_date", "worth": "amount", "kind": "category"}


def test_role_features_count_whole_days_and_ignore_names(spark):
    df = spark.createDataFrame(TRADES, "who long, at timestamp_ntz, worth double, kind string")
    rows = sorted(map(tuple, role_features(df, ROLES, 10).collect()))
    assert rows == [(1, 0, 2, 5.0, 5.0, 2, None, 1), (2, 0, 1, 1.0, 1.0, 0, None, 0)]
    renamed = df.toDF("customer_id", "t", "cutoff", "seen")
    assert sorted(map(tuple, role_features(renamed, dict(zip(renamed.columns, ROLES.values())), 10).collect())) == rows


@pytest.mark.parametrize(("roles", "problem"), [
    (ROLES | {"gone": "channel"}, "no such column: gone"), (ROLES | {"kind": "customer_id"}, "two columns for customer_id"), ({"who": "customer_id"}, "no column for transaction_date")])
def test_wrong_roles_are_rejected(spark, roles, problem):
    with pytest.raises(ValueError, match=problem):
        role_features(spark.createDataFrame(TRADES, "who long, at timestamp_ntz, worth double, kind string"), roles, 10)


def test_readiness_names_what_fails(spark):
    none = {r["check"]: r for r in readiness(prediction_labels(events(spark, []), 90)).collect()}
    assert {r["verdict"] for r in none.values()} == {"not_modelable"} and not any(r["passed"] for r in none.values())
    assert none["churn_rate"]["value"] is None and none["observation_rows"]["value"] == 0
    rows = [(i, "2024-01-01", 1.0) for i in range(20)] + [(i, "2024-12-01", 1.0) for i in range(15)]
    few = {r["check"]: r for r in readiness(prediction_labels(events(spark, rows), 90)).collect()}
    assert {r["verdict"] for r in few.values()} == {"usable_with_warnings"}
    assert [c for c, r in few.items() if not r["passed"]] == ["dealers_for_window_choice"]
    assert few["churn_rate"]["value"] == 0.25


SCHEME_LINES = [
    (1, "2024-01", "Festival offer", 10.0), (1, "2024-01", "NA", 5.0), (1, "2024-02", None, 7.0), (1, "2024-03", " FESTIVAL\u00a0offer", None),
    (1, None, "festival offer", 4.0), (1, None, "never dated", 0.0), (2, "2024-01", "festival offer", 90.0), (2, "2024-01", "slab", 10.0), (None, "2024-01", "slab", 3.0),
]


def test_lines_without_a_month_count_as_a_month_without_scheme(spark):
    lines = spark.createDataFrame(SCHEME_LINES, "dealer_id long, posting_month string, scheme_name string, net_amount double")
    assert sorted(map(tuple, scheme_uplift(lines).collect())) == [("festival offer", 1, 7.5, 5.5, 2.0), ("slab", 0, None, None, None)]


def test_months_with_and_without_a_scheme_come_from_one_pass(spark):
    lines = spark.createDataFrame(SCHEME_LINES, "dealer_id long, posting_month string, scheme_name string, net_amount double")
    assert scheme_uplift(lines)._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 1
