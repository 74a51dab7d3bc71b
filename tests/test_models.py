"""Model-level thresholds on planted-signal data built here (made-up dealers: churners slow down, then stop)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lapsewatch.operators.labels import prediction_labels
from lapsewatch.plans.matrix import invoice_matrix, observation_setup
from lapsewatch.plans.training import SCORED_PER_TASK, fit_models, importances


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(42)
    start = dt.date(2023, 1, 1)
    rows = []
    for dealer in range(1, 121):
        churner = dealer % 2 == 0
        stop = 420 + rnd.randint(0, 150) if churner else 730
        day = rnd.randint(0, 20)
        while day < stop:
            gap = rnd.randint(5, 15) if not churner or day < stop - 200 else rnd.randint(15, 40)
            rows.append((dealer, start + dt.timedelta(days=day), float(rnd.randint(500, 5000)), f"S{rnd.randint(1, 12)}",
                         rnd.randint(1, 9), "Paint", "rep", "Pune"))
            day += gap
    df = spark.createDataFrame(rows, "dealer_id BIGINT, d DATE, net_amount DOUBLE, sku_id STRING, quantity BIGINT, "
                                     "category STRING, order_source STRING, city STRING")
    return df.cache()


def test_planted_churners_are_found(spark, planted):
    labels = prediction_labels(planted, 90).select("dealer_id", "churn_label")
    cutoff = prediction_labels(planted, 90).select("cutoff_date").first()[0]
    obs = planted.where(F.col("d") <= F.lit(cutoff))
    matrix = invoice_matrix(obs).join(labels, "dealer_id")
    feats = [c for c in matrix.columns if c not in ("dealer_id", "churn_label")]
    ts = fit_models(matrix, feats)
    for name, r in ts.results.items():
        assert r["auc"] >= 0.8, (name, r)
        assert abs(r["composite"] - (0.3 * r["auc"] + 0.3 * r["f1"] + 0.2 * r["precision"] + 0.2 * r["recall"])) < 1e-12
        imp = importances(ts.models[name], ts.features)
        assert abs(sum(v for _, v in imp) - 1.0) < 1e-9


def test_dealers_are_spread_evenly_over_scoring_tasks(spark):
    n = 3 * SCORED_PER_TASK
    matrix = spark.range(n).selectExpr("id dealer_id", "cast(id % 100 as double) a", "cast(id % 100 < 30 as int) churn_label")
    rows = fit_models(matrix, ["a"], trees=1, depth=1).assembled
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == n and len(sizes) == 3 and max(sizes) < 1.2 * SCORED_PER_TASK


def test_features_are_computed_from_dates_parsed_once(spark, sf0001):
    rows, _, _ = observation_setup(spark, sf0001)
    assert all("/dated_lines/" in f for f in rows.inputFiles())


def test_features_start_from_lines_summed_per_day_once(spark, planted):
    files = invoice_matrix(planted).inputFiles()
    assert any("/dealer_days/" in f for f in files)
