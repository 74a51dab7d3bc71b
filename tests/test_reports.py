"""Reports on given scores and outcomes; all dealers and figures are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import events
from lapsewatch.plans import call_sheet, engagement, hindsight, policy, steering

DAY = dt.date(2025, 6, 30)


def ago(n: int) -> str:
    return str(DAY - dt.timedelta(days=n))


def pair_auc(rows):
    pairs = [(a, b) for a, x in rows for b, y in rows if x and not y]
    return sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in pairs) / len(pairs)


def test_outcomes_by_name(spark):
    rows = [(1, ago(95), 1.0), (2, ago(100), 1.0), (2, ago(3), 1.0), (3, ago(90), 1.0), (4, ago(120), 1.0), (4, ago(89), 1.0), (5, ago(180), 1.0), (6, ago(1), 1.0)]
    day = DAY - dt.timedelta(days=90)
    scores = spark.createDataFrame([(i, 0.5 + 0.1 * (i < 3)) for i in range(1, 7)], "dealer_id long, churn_probability double")
    names = spark.createDataFrame([(1, "One")], "dealer_id long, dealer_name string")
    got = {r["dealer_id"]: (r["dealer_name"], r["outcome"]) for r in hindsight.named_outcomes(scores, hindsight.orders_around(events(spark, rows), day), names, day).collect()}
    assert got == {1: ("One", "caught"), 2: (None, "false_alarm"), 3: (None, "missed"), 4: (None, "stayed")}


def test_contact_outcomes_have_all_six_rows(spark):
    rows = [("High", DAY, DAY, 5.0), ("High", DAY, None, 0.0), ("Low", None, DAY, 2.0)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in hindsight.contact_outcomes(spark.createDataFrame(rows, "risk_tier string, first_visit date, first_order date, revenue double")).collect()}
    assert len(got) == 6 and got["High", True] == (2, 1, 0.5, 5.0) and got["Low", False] == (1, 1, 1.0, 2.0) and got["Medium", True] == (0, 0, None, 0.0)


def test_calibration_rises_and_keeps_the_mean(spark):
    chance = random.Random(3)
    rows = [(p, int(chance.random() < p * p)) for p in (chance.random() for _ in range(600))]
    scored = spark.createDataFrame(rows, "churn_probability double, churn_label int")
    got = sorted((r["churn_probability"], r["calibrated_probability"]) for r in hindsight.Calibration(scored)(scored).collect())
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(got, got[1:])) and all(0 <= c <= 1 for _, c in got)
    assert sum(c for _, c in got) / 600 == pytest.approx(sum(y for _, y in rows) / 600, abs=0.01)
    one_class = scored.withColumn("churn_label", F.lit(1))
    assert all(r["calibrated_probability"] == r["churn_probability"] for r in hindsight.Calibration(one_class)(one_class).collect())


def test_call_sheet_order_and_reasons(spark):
    scores = spark.createDataFrame([(i, 0.5) for i in range(1, 26)] + [(30, 0.4), (31, 0.9)], "dealer_id long, churn_probability double")
    worth = spark.createDataFrame([(i, 10.0 + (i > 20)) for i in range(1, 26)] + [(30, 99.0), (31, -1.0)], "dealer_id long, revenue double")
    master = spark.createDataFrame([(i, "n", "rep", "t") for i in range(1, 25)], "dealer_id long, dealer_name string, sales_rep_id string, territory string")
    chosen = call_sheet.most_worth_a_call(scores, worth, master)
    ranks = {r["dealer_id"]: (r["territory"], r["rank"]) for r in chosen.collect()}
    assert len(ranks) == 21 and ranks[25] == ("UNKNOWN", 1) and [ranks[i][1] for i in (21, 24, 1, 16)] == [1, 4, 5, 20]
    dated = lambda rows, columns: spark.createDataFrame(rows, "dealer_id long, day string" + columns).withColumn("d", F.to_date("day"))
    lines = dated([(1, ago(0), "a"), (1, ago(100), "a"), (1, ago(110), "a"), (2, ago(5), "a"), (2, ago(95), "b"), (2, ago(95), "c")], ", sku_id string")
    points = dated([(1, ago(95), 5), (2, ago(1), 5)], ", points_earned long")
    credit = spark.createDataFrame([(1, DAY - dt.timedelta(days=40), "Y"), (1, DAY, None), (2, DAY, " y ")], "dealer_id long, as_of_date date, block_flag string")
    got = dict(map(tuple, call_sheet.reasons(spark.createDataFrame([(1,), (2,), (3,)], "dealer_id long"), lines, points, dated([(2, ago(89))], ""), dated([(1, ago(89)), (2, ago(90))], ""), credit).collect()))
    assert got == {1: ["orders", "loyalty"], 2: ["products", "service", "visits", "credit"], 3: ["visits"]}


def test_engagement_counts_contractors_with_points_once(spark):
    rows = [(1, ago(1), 7, 5, None), (1, ago(2), 7, 5, 3), (1, ago(3), 8, 0, None), (1, ago(90), 9, 2, None), (1, ago(200), 10, 2, None)]
    ledger = spark.createDataFrame(rows, "dealer_id long, day string, member_id long, points_earned long, points_redeemed long").withColumn("d", F.to_date("day"))
    visits = spark.createDataFrame([(2, ago(29)), (2, ago(31)), (2, ago(90))], "dealer_id long, day string").withColumn("d", F.to_date("day"))
    got = {r["dealer_id"]: r for r in engagement.engagement(ledger, visits, DAY).collect()}
    assert tuple(got[1][c] for c in ("contractors_now", "contractors_before", "points_now", "redeemed_now", "visits_now")) == (1, 1, 10, 3, 0)
    assert tuple(got[2][c] for c in ("contractors_now", "visits_month", "visits_now", "visits_before")) == (0, 1, 2, 1)


def test_policy_needs_three_periods_and_a_better_list(spark):
    rows = [("gradient_boosting", 0.8, 2.0, 1.5, 0.1)] * 3 + [("random_forest", 0.9, 2.0, 1.5, 0.2)] * 3 + [("logistic_regression", 0.9, 9.0, 1.5, 0.1)] * 2
    frame = lambda r: spark.createDataFrame(r, "candidate string, auc double, lift double, baseline_lift double, brier double")
    got = {r["candidate"]: (r["windows"], r["passed"], r["selected"]) for r in policy.policy(frame(rows)).collect()}
    assert got == {"gradient_boosting": (3, True, False), "random_forest": (3, True, True), "logistic_regression": (2, False, False)}
    assert [tuple(r)[1:] for r in policy.policy(frame([])).collect()] == [(0, None, None, None, None, False, False)] * 3


def test_search_stops_on_thin_data(spark):
    rows = [(i, ago(200), 1.0) for i in range(9)] + [(i, ago(0), 1.0) for i in range(4)]
    assert [tuple(r) for r in steering.steered_search(events(spark, rows)).collect()] == [(1, None, None, None, None, None, None, "failed")]


def test_criteria():
    good = {"auc": 0.8, "f1": 0.5, "top_importance": 0.5, "n_strong": 3}
    assert steering.accepted(good, steering.CRITERIA) and not steering.accepted(good | {"top_importance": 0.51}, steering.CRITERIA)
    assert not steering.accepted(good, steering.CRITERIA | {"auc": 0.81})
