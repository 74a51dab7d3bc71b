"""Scoring rules on probabilities and metrics made up for the test."""

from pyspark.sql import functions as F

from lapsewatch.plans.scoring import (ACTION_DEFAULT, ACTION_LOYALTY_POINTS, ACTION_PAYMENT_TERMS, ACTION_VISIT, action_for,
                                      calibration, feature_tier, lift_at, quality_rules, risk_tier, tier_counts)
from lapsewatch.plans.training import composite


def test_risk_tier_boundaries(spark):
    probs = [0.71, 0.70, 0.50, 0.40, 0.30, 0.0, 1.0]
    got = [r[0] for r in spark.createDataFrame([(p,) for p in probs], "p DOUBLE").select(risk_tier("p")).collect()]
    assert got == ["High", "Medium", "Medium", "Low", "Low", "Low", "High"]


def test_tier_counts_always_three_tiers(spark):
    df = spark.createDataFrame([(0.9,), (0.95,)], "churn_probability DOUBLE")
    got = {r.risk_tier: r.dealers for r in tier_counts(df).collect()}
    assert got == {"High": 2, "Medium": 0, "Low": 0, "Total": 2}


def test_quality_rules(spark):
    rows = [("good", 0.85, 0.7, 0.3, 5), ("weak_auc", 0.55, 0.7, 0.3, 5), ("weak_f1", 0.85, 0.3, 0.3, 5),
            ("concentrated", 0.85, 0.7, 0.85, 5), ("narrow", 0.85, 0.7, 0.3, 2), ("bad", 0.5, 0.1, 0.9, 1)]
    df = spark.createDataFrame(rows, "model STRING, auc DOUBLE, f1 DOUBLE, top_importance DOUBLE, n_strong INT")
    got = {r.model: (list(r.issues), r.verdict) for r in quality_rules(df).collect()}
    assert got["good"] == ([], "acceptable")
    assert got["weak_auc"] == (["auc below 0.7"], "leakage")
    assert got["narrow"] == (["fewer than 3 features with importance >= 0.05"], "leakage")
    assert got["bad"][0] == ["auc below 0.7", "f1 below 0.5", "top importance above 0.50",
                             "fewer than 3 features with importance >= 0.05"]


def test_composite_score():
    assert abs(composite(0.9, 0.8, 0.7, 0.6) - (0.27 + 0.24 + 0.14 + 0.12)) < 1e-12


def test_actions_follow_first_matching_driver(spark):
    df = spark.createDataFrame([("points_earned_trend", 3), ("visit_count", 3), ("payment_terms_days", 4), ("recency", 1)],
                               "f STRING, t INT")
    got = [r[0] for r in df.select(F.coalesce(action_for(F.col("f"), F.col("t")), F.lit(ACTION_DEFAULT))).collect()]
    assert got == [ACTION_LOYALTY_POINTS, ACTION_VISIT, ACTION_PAYMENT_TERMS, ACTION_DEFAULT]


def test_feature_tiers():
    assert feature_tier("recency") == 1 and feature_tier("basket_diversity") == 2
    assert feature_tier("csat_trend") == 3 and feature_tier("something_else") == 4
    assert feature_tier("net_amount_mean") == 1 and feature_tier("category_diversity") == 2
    assert feature_tier("scheme_name_shift") == 4
    roles = {"amount": "amount", "amount_tax": "other", "visit_date": "visit_date"}
    assert feature_tier("amount_tax_mean", roles) == 1  # the first prefix in column order wins
    assert feature_tier("visit_date_recency", roles) == 3


def test_lift_and_calibration_on_given_scores(spark):
    rows = [(i, p, l) for i, (p, l) in enumerate([(0.95, 1), (0.9, 1), (0.8, 0), (0.6, 1), (0.5, 0), (0.3, 0), (0.2, 0),
                                                  (0.1, 0), (0.05, 0), (1.0, 1)], start=1)]
    df = spark.createDataFrame(rows, "dealer_id BIGINT, p DOUBLE, label INT")
    lift = {round(r.share, 2): r for r in lift_at(df).collect()}
    assert lift[0.1].top_n == 1 and lift[0.1].precision == 1.0 and lift[0.1].lift == 1.0 / 0.4
    assert lift[0.2].top_n == 2 and lift[0.2].recall == 0.5
    cal = {r.bin: r for r in calibration(df).collect()}
    assert cal[9].dealers == 3 and abs(cal[9].observed_rate - 1.0) < 1e-12
    brier = sum((p - l) ** 2 for _, p, l in rows) / len(rows)
    assert all(abs(r.brier - brier) < 1e-12 for r in cal.values())
